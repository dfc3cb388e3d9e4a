"""Country deep-dive reports: paid-search spend, lead funnels, channel mix and landing pages.

Two generic builders carry most reports:

* :func:`paid_search_summary` sums spend and attributed leads of the spend
  table for one country, engine and brand slice by period;
* :func:`lead_funnel` counts distinct people (or lead records) and converters
  of the current leads for one country and channel slice by period.

The named reports below fix their parameters and read a table folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.functions import dates
from leadscope.functions.classify import brand_flag, classify_product
from leadscope.functions.text import is_local_page, resolve_source, url_path
from leadscope.operators import filters as flt
from leadscope.operators.measures import count_identities, funnel_counts, ratio, rounded_sums
from leadscope.plans import sqlparts as q
from leadscope.rules import DEFAULT_RULES, FIVE_RULES, SEVEN_RULES, ProductRule, Rules, months_between
from leadscope.sources.tables import tables_of

DEFAULT_COUNTRY = "Italy"


# ---------------------------------------------------------------- spend table


def with_channel(themes: DataFrame) -> DataFrame:
    return themes.withColumn("channel", resolve_source("source_primary", "source_fallback"))


def paid_search_summary(
    themes: DataFrame,
    country: str,
    channel: str,
    brand: bool,
    by_product: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Attributed leads and USD spend of one country, engine and brand slice, by period."""
    df = with_channel(themes).where(
        (F.col("country") == country)
        & (F.col("channel") == channel)
        & flt.theme_brand(brand, rules)
        & (F.col("lead_type") == rules.lead_type)
        & flt.theme_years(rules)
    )
    df = df.withColumn("yr", dates.theme_period("date_text", rules.periods)).where(F.col("yr") != "other")
    keys = ["yr", "product"] if by_product else ["yr"]
    return rounded_sums(df, keys, {"leads": F.col("attributed_leads"), "spend_usd": F.col("cost_usd")})


def spend_summary(themes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every country's paid spend and attributed leads by engine, brand flag and period, in one pass."""
    df = with_channel(themes).where(
        (F.col("lead_type") == rules.lead_type)
        & F.col("channel").isin(*rules.paid_channels)
        & flt.theme_years(rules)
        & F.col("theme").isNotNull()
    )
    df = df.select(
        "country",
        "channel",
        brand_flag("theme", rules).alias("brand_flag"),
        dates.theme_period("date_text", rules.periods).alias("yr"),
        "attributed_leads",
        "cost_usd",
    ).where(F.col("yr") != "other")
    return rounded_sums(
        df,
        ["country", "channel", "brand_flag", "yr"],
        {"leads": F.col("attributed_leads"), "spend_usd": F.col("cost_usd")},
    )


def brand_share(themes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Brand and non-brand paid spend per campaign country and month, and the brand share of the two."""
    df = with_channel(themes).where(
        (F.col("lead_type") == rules.lead_type)
        & F.col("channel").isin(*rules.paid_channels)
        & F.col("theme").isNotNull()
    )
    brand = flt.theme_brand(True, rules)
    agg = df.groupBy(dates.iso_month_key("date_text").alias("ym"), "country").agg(
        F.coalesce(F.sum(F.when(brand, F.col("cost_usd"))), F.lit(0)).cast("decimal(28,2)").alias("brand_usd"),
        F.coalesce(F.sum(F.when(~brand, F.col("cost_usd"))), F.lit(0)).cast("decimal(28,2)").alias("nonbrand_usd"),
    )
    total = (F.col("brand_usd") + F.col("nonbrand_usd")).cast("decimal(28,2)")
    return agg.withColumn("brand_share_pct", ratio(F.col("brand_usd") * 100, total, 1, 1, decimal_inputs=True))


CPL_KEYS = ("yr", "country", "channel", "brand_flag", "product")


def cost_per_lead_summary(
    themes: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple[str, ...] = CPL_KEYS
) -> DataFrame:
    """Exact spend and attributed leads, and cost per lead, by any of period, country, engine, brand flag, product."""
    df = with_channel(themes).where(
        (F.col("lead_type") == rules.lead_type) & F.col("channel").isin(*rules.paid_channels)
    )
    df = df.select(
        dates.theme_period("date_text", rules.periods).alias("yr"),
        "country",
        "channel",
        brand_flag("theme", rules).alias("brand_flag"),
        "product",
        "cost_usd",
        "attributed_leads",
    ).where(F.col("yr") != "other")
    agg = df.groupBy(*by).agg(F.sum("cost_usd").alias("spend_usd"), F.sum("attributed_leads").alias("leads"))
    return agg.withColumn("cpl_usd", ratio(F.col("spend_usd"), F.col("leads"), 1, 2, decimal_inputs=True))


def monthly_product_spend_summary(
    themes: DataFrame,
    country: str = DEFAULT_COUNTRY,
    channel: str | None = None,
    products: tuple[str, ...] = ("ADAP", "ADMP", "ADSSP", "ELA"),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    channel = channel or rules.google_paid
    months = months_between(rules.trend_first_month, rules.trend_last_month)
    df = with_channel(themes).where(
        (F.col("country") == country)
        & (F.col("channel") == channel)
        & flt.theme_brand(False, rules)
        & (F.col("lead_type") == rules.lead_type)
        & F.col("product").isin(*products)
        & flt.theme_months(months)
    )
    df = df.withColumn("ym", dates.iso_month_key("date_text"))
    return rounded_sums(df, ["ym", "product"], {"leads": F.col("attributed_leads"), "spend_usd": F.col("cost_usd")})


# ----------------------------------------------------------------- lead table


def qualified_country_leads(leads: DataFrame, country: str | None, rules: Rules) -> DataFrame:
    cond = flt.qualified_lead(rules)
    if country is not None:
        cond = cond & flt.lead_country_is(country)
    return leads.where(cond)


def lead_funnel(
    leads: DataFrame,
    country: str | None,
    channels: tuple[str, ...] | None,
    brand: bool | None,
    search_only: bool,
    groups: dict[str, Column],
    rules: Rules = DEFAULT_RULES,
    identity: str = "email",
) -> DataFrame:
    """Distinct identities and converters of qualified current leads, by period and ``groups``.

    ``brand`` selects brand themes (True), non-brand themes (False) or all rows
    (None); ``search_only`` drops display and performance-max first touches.
    """
    cond = F.lit(True)
    if channels is not None:
        cond = cond & F.col("channel").isin(*channels)
    cond = cond & flt.theme_brand(brand, rules)
    if search_only:
        cond = cond & flt.search_campaign(rules)
    df = qualified_country_leads(leads, country, rules).where(cond & flt.lead_years(rules))
    df = df.select(
        dates.lead_period("created_text", rules.periods).alias("yr"),
        *[c.alias(n) for n, c in groups.items()],
        identity,
        "conversion_status",
    ).where(F.col("yr") != "other")
    return funnel_counts(df, ["yr", *groups], identity, flt.converted(rules))


def product_funnel(
    leads: DataFrame, country: str, channel: str, brand: bool, rule_set: tuple[ProductRule, ...], rules: Rules
) -> DataFrame:
    out = lead_funnel(
        leads, country, (channel,), brand, True, {"product_group": classify_product("theme", rule_set)}, rules
    )
    return out.select("yr", "product_group", "total_leads", "convs")


def monthly_funnel(
    leads: DataFrame, country: str, channel: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Distinct non-brand lead records and conversions by month of the parsed creation date."""
    created = dates.parse_crm_date("created_text")
    first = dates.month_start(rules.trend_first_month)
    last = dates.month_end(rules.trend_last_month)
    df = qualified_country_leads(leads, country, rules).where(
        (F.col("channel") == channel)
        & flt.theme_brand(False, rules)
        & flt.search_campaign(rules)
        & created.between(first, last)
    )
    df = df.select(F.date_format(created, "yyyy-MM").alias("ym"), "lead_id", "conversion_status")
    return funnel_counts(df, ["ym"], "lead_id", flt.converted(rules), "leads", "convs")


def _landing_page_counts(leads: DataFrame, by: list[str], page_type: Column, rules: Rules, min_leads: int) -> DataFrame:
    """Lead records and conversions per period of organic landing paths, from ``min_leads`` leads on."""
    df = leads.where(F.col("channel").isin(*rules.organic_narrow) & flt.lead_years(rules) & F.col("landing_url").isNotNull())
    year = dates.crm_year("created_text")
    h1 = dates.parse_crm_date("created_text").between(dates.month_start("2026-01"), dates.month_end("2026-06"))
    df = df.select(
        *by,
        url_path("landing_url").alias("url_path"),
        page_type.alias("page_type"),
        "lead_id",
        (year == "2024").alias("in_2024"),
        (year == "2025").alias("in_2025"),
        h1.alias("in_h12026"),
        flt.converted(rules).alias("conv"),
    )
    counted = count_identities(
        df,
        [*by, "url_path", "page_type"],
        "lead_id",
        {
            "leads_2024": F.col("in_2024"),
            "leads_2025": F.col("in_2025"),
            "leads_h12026": F.col("in_h12026"),
            "conv_2024": F.col("in_2024") & F.col("conv"),
            "conv_2025": F.col("in_2025") & F.col("conv"),
            "conv_h12026": F.col("in_h12026") & F.col("conv"),
        },
    )
    return counted.where(F.col("leads_2024") + F.col("leads_2025") + F.col("leads_h12026") >= min_leads)


def landing_page_ranking(
    leads: DataFrame,
    country: str,
    prefix: str,
    min_leads: int = 5,
    k: int = 40,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Organic landing paths by lead records per period, top ``k`` by 2025 leads.

    Without a ``prefix`` the country has no pages of its own, and all are global.
    """
    page_type = F.lit("Global")
    if prefix:
        page_type = F.when(is_local_page("landing_url", (prefix,)), F.lit(f"Local /{prefix}/")).otherwise(page_type)
    kept = _landing_page_counts(qualified_country_leads(leads, country, rules), [], page_type, rules, min_leads)
    return kept.orderBy(
        F.col("leads_2025").desc(), F.col("url_path").asc_nulls_first(), F.col("page_type").asc_nulls_first()
    ).limit(k)


def page_type_column(rules: Rules) -> Column:
    return (
        F.when(is_local_page("landing_url", rules.locale_prefixes), F.lit("Local (any country page)"))
        .otherwise(F.lit("Global (EN)"))
    )


# ------------------------------------------------------------ named reports


def _spend(spark, root, channel_attr, brand, by_product, country, rules):
    t = tables_of(spark, root)
    out = paid_search_summary(t.themes(), country, getattr(rules, channel_attr), brand, by_product, rules)
    cols = ["yr", "product", "leads", "spend_usd"] if by_product else ["yr", "leads", "spend_usd"]
    return out.select(*cols)


def google_nonbrand_spend(spark: SparkSession, root: str, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Google non-brand attributed leads and spend of one country by period."""
    return _spend(spark, root, "google_paid", False, False, country, rules)


def google_nonbrand_spend_by_product(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Google non-brand attributed leads and spend of one country by period and product."""
    return _spend(spark, root, "google_paid", False, True, country, rules)


def google_brand_spend(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Google brand attributed leads and spend of one country by period."""
    return _spend(spark, root, "google_paid", True, False, country, rules)


def google_brand_spend_by_product(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Google brand attributed leads and spend of one country by period and product."""
    return _spend(spark, root, "google_paid", True, True, country, rules)


def bing_nonbrand_spend(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Bing non-brand attributed leads and spend of one country by period."""
    return _spend(spark, root, "bing_paid", False, False, country, rules)


def bing_nonbrand_spend_by_product(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Bing non-brand attributed leads and spend of one country by period and product."""
    return _spend(spark, root, "bing_paid", False, True, country, rules)


def bing_brand_spend(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Bing brand attributed leads and spend of one country by period."""
    return _spend(spark, root, "bing_paid", True, False, country, rules)


def monthly_product_spend(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Monthly Google non-brand attributed leads and spend of one country for four products."""
    return monthly_product_spend_summary(tables_of(spark, root).themes(), country, rules=rules).select(
        "ym", "product", "leads", "spend_usd"
    )


def cost_per_lead(spark, root, rules: Rules = DEFAULT_RULES):
    """USD cost per attributed lead by period, country, engine, brand flag and product."""
    return cost_per_lead_summary(tables_of(spark, root).themes(), rules).select(
        "yr", "country", "channel", "brand_flag", "product", "spend_usd", "leads", "cpl_usd"
    )


def spend_summary_all_countries(spark, root, rules: Rules = DEFAULT_RULES):
    """Every country's paid spend and attributed leads by engine, brand flag and period."""
    return spend_summary(tables_of(spark, root).themes(), rules).select(
        "country", "channel", "brand_flag", "yr", "leads", "spend_usd"
    )


def brand_spend_share(spark, root, rules: Rules = DEFAULT_RULES):
    """Brand and non-brand paid spend per campaign country and month, with the brand share in percent."""
    return brand_share(tables_of(spark, root).themes(), rules).select(
        "ym", "country", "brand_usd", "nonbrand_usd", "brand_share_pct"
    )


def paid_funnel_by_engine_brand(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Distinct paid-search people and converters of one country by period, engine and brand flag."""
    out = lead_funnel(
        tables_of(spark, root).leads(),
        country,
        rules.paid_channels,
        None,
        True,
        {"engine": F.col("channel"), "brand_flag": brand_flag("theme", rules)},
        rules,
    )
    return out.select("yr", "engine", "brand_flag", "total_leads", "convs")


def google_nonbrand_funnel_by_product(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Google non-brand people and converters of one country by period and seven-rule product."""
    return product_funnel(tables_of(spark, root).leads(), country, rules.google_paid, False, SEVEN_RULES, rules)


def google_brand_funnel_by_product(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Google brand people and converters of one country by period and five-rule product."""
    return product_funnel(tables_of(spark, root).leads(), country, rules.google_paid, True, FIVE_RULES, rules)


def bing_nonbrand_funnel_by_product(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Bing non-brand people and converters of one country by period and five-rule product."""
    return product_funnel(tables_of(spark, root).leads(), country, rules.bing_paid, False, FIVE_RULES, rules)


def bing_brand_funnel(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Bing brand people and converters of one country by period."""
    out = lead_funnel(tables_of(spark, root).leads(), country, (rules.bing_paid,), True, True, {}, rules)
    return out.select("yr", "total_leads", "convs")


def channel_mix_first_touch(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """People and converters of one country by period and first-touch channel (NULL is a group)."""
    out = lead_funnel(tables_of(spark, root).leads(), country, None, None, False, {"channel": F.col("channel")}, rules)
    return out.select("yr", "channel", "total_leads", "convs")


def channel_mix_traffic_group(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """People and converters of one country by period and the newer traffic-source grouping."""
    out = lead_funnel(
        tables_of(spark, root).leads(), country, None, None, False, {"traffic_group": F.col("traffic_group")}, rules
    )
    return out.select("yr", "traffic_group", "total_leads", "convs")


def seo_local_vs_global(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Organic people and converters of one country on local versus global landing pages, by period."""
    out = lead_funnel(
        tables_of(spark, root).leads(), country, rules.organic_wide, None, False, {"page_type": page_type_column(rules)},
        rules,
    )
    return out.select("yr", "page_type", "total_leads", "convs")


def channel_profile(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Which first-touch channels occur among one country's qualified leads, with distinct people."""
    leads = tables_of(spark, root).leads()
    df = qualified_country_leads(leads, country, rules).where(flt.lead_years(rules))
    out = count_identities(df.select("channel", "email"), ["channel"], "email", {"leads": F.lit(True)})
    return out.select("channel", "leads")


def top_paid_themes(spark, root, country: str = DEFAULT_COUNTRY, k: int = 50, rules: Rules = DEFAULT_RULES):
    """The ``k`` paid channel and theme pairs of one country with the most distinct people."""
    leads = tables_of(spark, root).leads()
    df = qualified_country_leads(leads, country, rules).where(
        F.col("channel").isin(*rules.paid_channels) & flt.lead_years(rules)
    )
    out = funnel_counts(
        df.select("channel", "theme", "email", "conversion_status"),
        ["channel", "theme"],
        "email",
        flt.converted(rules),
        "leads",
        "convs",
    )
    return (
        out.orderBy(F.col("leads").desc(), F.col("channel").asc_nulls_first(), F.col("theme").asc_nulls_first())
        .limit(k)
        .select("channel", "theme", "leads", "convs")
    )


def google_nonbrand_monthly_funnel(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Monthly distinct Google non-brand lead records and conversions of one country."""
    return monthly_funnel(tables_of(spark, root).leads(), country, rules.google_paid, rules).select("ym", "leads", "convs")


def bing_nonbrand_monthly_funnel(spark, root, country: str = DEFAULT_COUNTRY, rules: Rules = DEFAULT_RULES):
    """Monthly distinct Bing non-brand lead records and conversions of one country."""
    return monthly_funnel(tables_of(spark, root).leads(), country, rules.bing_paid, rules).select("ym", "leads", "convs")


def top_landing_pages(
    spark, root, country: str = DEFAULT_COUNTRY, prefix: str = "it", k: int = 40, rules: Rules = DEFAULT_RULES
):
    """Top organic landing paths of one country by 2025 lead records, with a local-page flag."""
    return landing_page_ranking(tables_of(spark, root).leads(), country, prefix, 5, k, rules).select(
        "url_path", "page_type", "leads_2024", "leads_2025", "leads_h12026", "conv_2024", "conv_2025", "conv_h12026"
    )


def country_landing_pages(spark, root, k: int = 40, rules: Rules = DEFAULT_RULES):
    """The landing-page report of every country in one pass, each with its own page prefix."""
    leads = tables_of(spark, root).leads().where(flt.qualified_lead(rules) & F.col("country").isNotNull())
    leads = leads.withColumn("country", F.lower("country"))
    page_type = F.lit("Global")
    for name, prefix in rules.country_prefixes.items():
        own = (F.col("country") == name) & is_local_page("landing_url", (prefix,))
        page_type = F.when(own, F.lit(f"Local /{prefix}/")).otherwise(page_type)
    pages = _landing_page_counts(leads, ["country"], page_type, rules, 5)
    best = Window.partitionBy("country").orderBy(
        F.col("leads_2025").desc(), F.col("url_path").asc_nulls_first(), F.col("page_type").asc_nulls_first()
    )
    return pages.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).drop("place")


def funnel_summary_all_countries(spark, root, rules: Rules = DEFAULT_RULES):
    """Every country's paid-search people and converters by engine, brand flag and period, in one pass."""
    out = lead_funnel(
        tables_of(spark, root).leads(),
        None,
        rules.paid_channels,
        None,
        True,
        {
            "country": F.lower(F.col("country")),
            "engine": F.col("channel"),
            "brand_flag": brand_flag("theme", rules),
        },
        rules,
    )
    return out.select("country", "yr", "engine", "brand_flag", "total_leads", "convs")


def locale_page_mix_all_countries(spark, root, rules: Rules = DEFAULT_RULES):
    """Every country's organic people and converters on local versus global pages, by period."""
    out = lead_funnel(
        tables_of(spark, root).leads(),
        None,
        rules.organic_wide,
        None,
        False,
        {"country": F.lower(F.col("country")), "page_type": page_type_column(rules)},
        rules,
    )
    return out.select("country", "yr", "page_type", "total_leads", "convs")


# ------------------------------------------------------------ reference SQL (DuckDB)


GOOGLE_NONBRAND_SPEND_SQL = q.spend_sql("Italy", "google / cpc", False, False)
GOOGLE_NONBRAND_SPEND_BY_PRODUCT_SQL = q.spend_sql("Italy", "google / cpc", False, True)
GOOGLE_BRAND_SPEND_SQL = q.spend_sql("Italy", "google / cpc", True, False)
GOOGLE_BRAND_SPEND_BY_PRODUCT_SQL = q.spend_sql("Italy", "google / cpc", True, True)
BING_NONBRAND_SPEND_SQL = q.spend_sql("Italy", "bing / cpc", False, False)
BING_NONBRAND_SPEND_BY_PRODUCT_SQL = q.spend_sql("Italy", "bing / cpc", False, True)
BING_BRAND_SPEND_SQL = q.spend_sql("Italy", "bing / cpc", True, False)

MONTHLY_PRODUCT_SPEND_SQL = f"""
WITH {q.DISTINCT_THEMES}
SELECT substr(Date, 1, 7) AS ym, Product AS product,
       {q.rounded('Valid_Sales_Leads_First_Source')} AS leads, {q.rounded('Cost')} AS spend_usd
FROM dth
WHERE CampaignCountry = 'Italy' AND {q.CHANNEL} = 'google / cpc' AND {q.NON_BRAND_THEME}
  AND Lead_Type = 'All Leads' AND Product IN ('ADAP', 'ADMP', 'ADSSP', 'ELA')
  AND substr(Date, 1, 7) BETWEEN '2024-01' AND '2026-06'
GROUP BY 1, 2
"""

COST_PER_LEAD_SQL = f"""
WITH {q.DISTINCT_THEMES},
f AS (
  SELECT {q.THEME_PERIOD} AS yr, CampaignCountry AS country, {q.CHANNEL} AS channel,
         CASE WHEN Theme IN {q.BRAND} THEN 'Brand' ELSE 'Non-Brand' END AS brand_flag,
         Product AS product, Cost, Valid_Sales_Leads_First_Source AS l
  FROM dth WHERE Lead_Type = 'All Leads' AND {q.CHANNEL} IN {q.PAID}
)
SELECT yr, country, channel, brand_flag, product,
       CAST(sum(Cost) AS DECIMAL(28, 2)) AS spend_usd, CAST(sum(l) AS DECIMAL(28, 2)) AS leads,
       {q.exact_ratio('sum(Cost) * 100', 'sum(l) * 100', 1, 2)} AS cpl_usd
FROM f WHERE yr IS NOT NULL GROUP BY ALL
"""

SPEND_SUMMARY_ALL_COUNTRIES_SQL = f"""
WITH {q.DISTINCT_THEMES},
f AS (
  SELECT CampaignCountry AS country, {q.CHANNEL} AS channel,
         CASE WHEN Theme IN {q.BRAND} THEN 'Brand' ELSE 'Non-Brand' END AS brand_flag,
         {q.THEME_PERIOD} AS yr, Valid_Sales_Leads_First_Source AS l, Cost AS c
  FROM dth WHERE Lead_Type = 'All Leads' AND {q.CHANNEL} IN {q.PAID} AND {q.THEME_YEARS} AND Theme IS NOT NULL
)
SELECT country, channel, brand_flag, yr, {q.rounded('l')} AS leads, {q.rounded('c')} AS spend_usd
FROM f WHERE yr IS NOT NULL GROUP BY ALL
"""

_BRAND_FLAG = f"CASE WHEN FIRST_SRC_THEME IN {q.BRAND} THEN 'Brand' ELSE 'Non-Brand' END"

PAID_FUNNEL_BY_ENGINE_BRAND_SQL = q.funnel_sql(
    f"FIRST_SRC_GRP IN {q.PAID} AND {q.SEARCH_TYPE}", {"engine": "FIRST_SRC_GRP", "brand_flag": _BRAND_FLAG}
)
GOOGLE_NONBRAND_FUNNEL_BY_PRODUCT_SQL = q.funnel_sql(
    f"FIRST_SRC_GRP = 'google / cpc' AND {q.NON_BRAND_LEAD} AND {q.SEARCH_TYPE}",
    {"product_group": q.product_case(SEVEN_RULES)},
)
GOOGLE_BRAND_FUNNEL_BY_PRODUCT_SQL = q.funnel_sql(
    f"FIRST_SRC_GRP = 'google / cpc' AND FIRST_SRC_THEME IN {q.BRAND} AND {q.SEARCH_TYPE}",
    {"product_group": q.product_case(FIVE_RULES)},
)
BING_NONBRAND_FUNNEL_BY_PRODUCT_SQL = q.funnel_sql(
    f"FIRST_SRC_GRP = 'bing / cpc' AND {q.NON_BRAND_LEAD} AND {q.SEARCH_TYPE}",
    {"product_group": q.product_case(FIVE_RULES)},
)
BING_BRAND_FUNNEL_SQL = q.funnel_sql(
    f"FIRST_SRC_GRP = 'bing / cpc' AND FIRST_SRC_THEME IN {q.BRAND} AND {q.SEARCH_TYPE}", {}
)
CHANNEL_MIX_FIRST_TOUCH_SQL = q.funnel_sql("TRUE", {"channel": "FIRST_SRC_GRP"})
CHANNEL_MIX_TRAFFIC_GROUP_SQL = q.funnel_sql("TRUE", {"traffic_group": "NEW_TRAFFIC_SRC_GRP"})
_PAGE_TYPE = f"CASE WHEN {q.LOCAL_ANY} THEN 'Local (any country page)' ELSE 'Global (EN)' END"
SEO_LOCAL_VS_GLOBAL_SQL = q.funnel_sql(f"FIRST_SRC_GRP IN {q.ORGANIC_WIDE}", {"page_type": _PAGE_TYPE})

CHANNEL_PROFILE_SQL = f"""
WITH {q.CURRENT_LEADS}
SELECT FIRST_SRC_GRP AS channel, CAST(COUNT(DISTINCT Email) AS BIGINT) AS leads
FROM cur WHERE {q.QUALIFIED} AND lower(COMMON_COUNTRY_NAME) = 'italy' AND {q.LEAD_YEARS}
GROUP BY 1
"""

TOP_PAID_THEMES_SQL = f"""
WITH {q.CURRENT_LEADS}
SELECT FIRST_SRC_GRP AS channel, FIRST_SRC_THEME AS theme, CAST(COUNT(DISTINCT Email) AS BIGINT) AS leads,
       CAST(COUNT(DISTINCT CASE WHEN {q.CONVERTED} THEN Email END) AS BIGINT) AS convs
FROM cur WHERE {q.QUALIFIED} AND lower(COMMON_COUNTRY_NAME) = 'italy' AND FIRST_SRC_GRP IN {q.PAID} AND {q.LEAD_YEARS}
GROUP BY 1, 2
ORDER BY leads DESC, channel ASC NULLS FIRST, theme ASC NULLS FIRST
LIMIT 50
"""


def _monthly_funnel_sql(channel: str) -> str:
    return f"""
WITH {q.CURRENT_LEADS},
f AS (
  SELECT {q.parsed('Created_Time')} AS created, ID, Conversion FROM cur
  WHERE {q.QUALIFIED} AND lower(COMMON_COUNTRY_NAME) = 'italy' AND FIRST_SRC_GRP = '{channel}'
    AND {q.NON_BRAND_LEAD} AND {q.SEARCH_TYPE}
)
SELECT strftime(created, '%Y-%m') AS ym, CAST(COUNT(DISTINCT ID) AS BIGINT) AS leads,
       CAST(COUNT(DISTINCT CASE WHEN {q.CONVERTED} THEN ID END) AS BIGINT) AS convs
FROM f WHERE created BETWEEN DATE '2024-01-01' AND DATE '2026-06-30' GROUP BY 1
"""


GOOGLE_NONBRAND_MONTHLY_FUNNEL_SQL = _monthly_funnel_sql("google / cpc")
BING_NONBRAND_MONTHLY_FUNNEL_SQL = _monthly_funnel_sql("bing / cpc")

TOP_LANDING_PAGES_SQL = f"""
WITH {q.CURRENT_LEADS},
f AS (
  SELECT regexp_replace(NULLIF(regexp_extract(lower(FIRST_SRC_URL_CLEANED), '^/[^?#]*'), ''), '/$', '') AS url_path,
         CASE WHEN regexp_matches(lower(FIRST_SRC_URL_CLEANED), '^/it(/|$)') THEN 'Local /it/' ELSE 'Global' END AS page_type,
         ID, substr(Created_Time, 8, 4) AS y,
         {q.parsed('Created_Time')} BETWEEN DATE '2026-01-01' AND DATE '2026-06-30' AS h1,
         {q.CONVERTED} AS cv
  FROM cur
  WHERE {q.QUALIFIED} AND lower(COMMON_COUNTRY_NAME) = 'italy' AND FIRST_SRC_GRP IN {q.ORGANIC_NARROW}
    AND {q.LEAD_YEARS} AND FIRST_SRC_URL_CLEANED IS NOT NULL
),
g AS (
  SELECT url_path, page_type,
    CAST(COUNT(DISTINCT CASE WHEN y = '2024' THEN ID END) AS BIGINT) AS leads_2024,
    CAST(COUNT(DISTINCT CASE WHEN y = '2025' THEN ID END) AS BIGINT) AS leads_2025,
    CAST(COUNT(DISTINCT CASE WHEN h1 THEN ID END) AS BIGINT) AS leads_h12026,
    CAST(COUNT(DISTINCT CASE WHEN y = '2024' AND cv THEN ID END) AS BIGINT) AS conv_2024,
    CAST(COUNT(DISTINCT CASE WHEN y = '2025' AND cv THEN ID END) AS BIGINT) AS conv_2025,
    CAST(COUNT(DISTINCT CASE WHEN h1 AND cv THEN ID END) AS BIGINT) AS conv_h12026
  FROM f GROUP BY 1, 2
)
SELECT * FROM g WHERE leads_2024 + leads_2025 + leads_h12026 >= 5
ORDER BY leads_2025 DESC, url_path ASC NULLS FIRST, page_type ASC NULLS FIRST LIMIT 40
"""

FUNNEL_SUMMARY_ALL_COUNTRIES_SQL = "SELECT country, yr, engine, brand_flag, total_leads, convs FROM ({})".format(
    q.funnel_sql(
        f"FIRST_SRC_GRP IN {q.PAID} AND {q.SEARCH_TYPE}",
        {"country": "lower(COMMON_COUNTRY_NAME)", "engine": "FIRST_SRC_GRP", "brand_flag": _BRAND_FLAG},
        country=None,
    )
)
LOCALE_PAGE_MIX_ALL_COUNTRIES_SQL = "SELECT country, yr, page_type, total_leads, convs FROM ({})".format(
    q.funnel_sql(
        f"FIRST_SRC_GRP IN {q.ORGANIC_WIDE}",
        {"country": "lower(COMMON_COUNTRY_NAME)", "page_type": _PAGE_TYPE},
        country=None,
    )
)

BRAND_SPEND_SHARE_SQL = f"""
WITH {q.DISTINCT_THEMES},
g AS (
  SELECT substr(Date, 1, 7) AS ym, CampaignCountry AS country,
         CAST(COALESCE(sum(Cost) FILTER (WHERE Theme IN {q.BRAND}), 0) AS DECIMAL(28, 2)) AS brand_usd,
         CAST(COALESCE(sum(Cost) FILTER (WHERE Theme NOT IN {q.BRAND}), 0) AS DECIMAL(28, 2)) AS nonbrand_usd
  FROM dth WHERE Lead_Type = 'All Leads' AND {q.CHANNEL} IN {q.PAID} AND Theme IS NOT NULL
  GROUP BY 1, 2
)
SELECT *, {q.exact_ratio('brand_usd * 10000', '(brand_usd + nonbrand_usd) * 100', 1, 1)} AS brand_share_pct FROM g
"""

REFERENCE_SQL = {
    "brand_spend_share": BRAND_SPEND_SHARE_SQL,
    "google_nonbrand_spend": GOOGLE_NONBRAND_SPEND_SQL,
    "google_nonbrand_spend_by_product": GOOGLE_NONBRAND_SPEND_BY_PRODUCT_SQL,
    "google_brand_spend": GOOGLE_BRAND_SPEND_SQL,
    "google_brand_spend_by_product": GOOGLE_BRAND_SPEND_BY_PRODUCT_SQL,
    "bing_nonbrand_spend": BING_NONBRAND_SPEND_SQL,
    "bing_nonbrand_spend_by_product": BING_NONBRAND_SPEND_BY_PRODUCT_SQL,
    "bing_brand_spend": BING_BRAND_SPEND_SQL,
    "monthly_product_spend": MONTHLY_PRODUCT_SPEND_SQL,
    "cost_per_lead": COST_PER_LEAD_SQL,
    "spend_summary_all_countries": SPEND_SUMMARY_ALL_COUNTRIES_SQL,
    "paid_funnel_by_engine_brand": PAID_FUNNEL_BY_ENGINE_BRAND_SQL,
    "google_nonbrand_funnel_by_product": GOOGLE_NONBRAND_FUNNEL_BY_PRODUCT_SQL,
    "google_brand_funnel_by_product": GOOGLE_BRAND_FUNNEL_BY_PRODUCT_SQL,
    "bing_nonbrand_funnel_by_product": BING_NONBRAND_FUNNEL_BY_PRODUCT_SQL,
    "bing_brand_funnel": BING_BRAND_FUNNEL_SQL,
    "channel_mix_first_touch": CHANNEL_MIX_FIRST_TOUCH_SQL,
    "channel_mix_traffic_group": CHANNEL_MIX_TRAFFIC_GROUP_SQL,
    "seo_local_vs_global": SEO_LOCAL_VS_GLOBAL_SQL,
    "channel_profile": CHANNEL_PROFILE_SQL,
    "top_paid_themes": TOP_PAID_THEMES_SQL,
    "google_nonbrand_monthly_funnel": GOOGLE_NONBRAND_MONTHLY_FUNNEL_SQL,
    "bing_nonbrand_monthly_funnel": BING_NONBRAND_MONTHLY_FUNNEL_SQL,
    "top_landing_pages": TOP_LANDING_PAGES_SQL,
    "funnel_summary_all_countries": FUNNEL_SUMMARY_ALL_COUNTRIES_SQL,
    "locale_page_mix_all_countries": LOCALE_PAGE_MIX_ALL_COUNTRIES_SQL,
}
