"""DataFrame-to-DataFrame building blocks over canonical tables.

The reports compose these; users compose them into their own analyses. Each
is a thin declarative step (a projection, a filter, a join or an aggregate)
that Catalyst can push down, prune and fuse with its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadscope.functions import classify, dates, text
from leadscope.operators import filters as flt
from leadscope.operators import measures
from leadscope.operators.compare import yoy_band as _band
from leadscope.operators.compare import yoy_label, yoy_pct
from leadscope.rules import DEFAULT_RULES, Period, ProductRule, Rules, comparison_months

# ---------------------------------------------------------------- projections


def normalize_lead_dates(leads: DataFrame) -> DataFrame:
    """Adds ``created_date`` and ``conversion_date`` parsed from the CRM text (NULL when invalid)."""
    return leads.withColumns(
        {
            "created_date": dates.parse_crm_date("created_text"),
            "conversion_date": dates.parse_crm_date("conversion_text"),
        }
    )


def month_keys(df: DataFrame, col: str, layout: str = "crm") -> DataFrame:
    """Adds text ``year`` and ``ym`` keys: ``crm`` text by position, ``iso`` prefixes, or a ``date`` column."""
    if layout == "crm":
        return df.withColumns({"year": dates.crm_year(col), "ym": dates.crm_month_key(col)})
    if layout == "iso":
        return df.withColumns({"year": dates.iso_year(col), "ym": dates.iso_month_key(col)})
    if layout == "date":
        return df.withColumns({"year": F.date_format(col, "yyyy"), "ym": dates.date_month_key(col)})
    raise ValueError(f"unknown layout {layout!r}")


def bucket_theme_periods(themes: DataFrame, periods: tuple[Period, ...] = DEFAULT_RULES.periods) -> DataFrame:
    """Adds ``yr``: the first period holding the row's month, else ``other``."""
    return themes.withColumn("yr", dates.theme_period("date_text", periods))


def bucket_lead_periods(leads: DataFrame, periods: tuple[Period, ...] = DEFAULT_RULES.periods) -> DataFrame:
    """Adds ``yr`` for leads: whole years by year text, part years by parsed date, else ``other``."""
    return leads.withColumn("yr", dates.lead_period("created_text", periods))


def resolve_source(themes: DataFrame) -> DataFrame:
    """Adds ``channel``: the new source column unless NULL, else the old one (empty text kept)."""
    return themes.withColumn("channel", text.resolve_source("source_primary", "source_fallback"))


def flag_brand(df: DataFrame, col: str = "theme", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``brand_flag``: ``Brand`` or ``Non-Brand`` (a NULL theme is ``Non-Brand``)."""
    return df.withColumn("brand_flag", classify.brand_flag(col, rules))


def classify_product(leads: DataFrame, rule_set: tuple[ProductRule, ...], col: str = "theme") -> DataFrame:
    """Adds ``product_group`` from ordered theme rules; an unmatched theme keeps its own text."""
    return leads.withColumn("product_group", classify.classify_product(col, rule_set))


def classify_family(leads: DataFrame, col: str = "theme") -> DataFrame:
    """Adds ``family`` (IDM, SIEM or NULL) and ``subgroup`` from the theme."""
    return leads.withColumns(
        {"family": classify.classify_family(col, None), "subgroup": classify.classify_subgroup(col, None)}
    )


def assign_region(leads: DataFrame, roster_countries: DataFrame) -> DataFrame:
    """Adds the report ``region`` of the lead's country (exact match); unlisted countries get NULL.

    The country dimension is fixed in size; Spark broadcasts it by its
    measured size and falls back to a shuffle join if it ever grows.
    """
    return leads.join(roster_countries.select("country", "region"), "country", "left")


def classify_locale(
    leads: DataFrame,
    prefixes: tuple[str, ...] = DEFAULT_RULES.locale_prefixes,
    labels: tuple[str, str] = ("Local (any country page)", "Global (EN)"),
) -> DataFrame:
    """Adds ``page_type``: the local label for a locale-prefixed landing URL, else the global one."""
    local, global_ = labels
    return leads.withColumn(
        "page_type", F.when(text.is_local_page("landing_url", prefixes), F.lit(local)).otherwise(F.lit(global_))
    )


def canonical_url_path(leads: DataFrame) -> DataFrame:
    """Adds ``url_path``: lower-cased, cut at ``?``/``#``, one trailing slash removed."""
    return leads.withColumn("url_path", text.url_path("landing_url"))


def normalize_name_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    """Adds ``<col>_key`` for each name column: lower-cased, spaces and tabs trimmed."""
    return df.withColumns({f"{c}_key": text.name_key(c) for c in cols})


def conversion_lag(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Adds ``lag_days``: calendar days to conversion, NULL unless converted with both dates valid."""
    created = dates.parse_crm_date("created_text")
    conv = dates.parse_crm_date("conversion_text")
    return leads.withColumn("lag_days", F.when(flt.converted(rules), F.datediff(conv, created)))


# ---------------------------------------------------------------- filters


def qualified_leads(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return leads.where(flt.qualified_lead(rules))


def base_leads(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return leads.where(flt.base_lead(rules))


def filter_geography(
    df: DataFrame,
    countries: tuple[str, ...] | None = None,
    region: str | None = None,
    fold_case: bool = False,
) -> DataFrame:
    """Countries (exact, or lower-cased with ``fold_case``) and/or a CRM region."""
    cond = F.lit(True)
    if countries is not None:
        c = F.lower(F.col("country")) if fold_case else F.col("country")
        values = [x.lower() for x in countries] if fold_case else list(countries)
        cond = cond & c.isin(*values)
    if region is not None:
        cond = cond & (F.col("crm_region") == region)
    return df.where(cond)


def filter_channel(df: DataFrame, channels: tuple[str, ...], col: str = "channel") -> DataFrame:
    return df.where(F.col(col).isin(*channels))


def filter_brand(df: DataFrame, col: str = "theme", brand: bool = False, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Brand themes, or non-brand themes; a NULL theme passes neither."""
    return df.where(flt.theme_brand(brand, rules, col))


def search_campaigns(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drops display and performance-max first touches; an unknown type stays."""
    return leads.where(flt.search_campaign(rules))


def filter_lead_type(themes: DataFrame, lead_type: str = DEFAULT_RULES.lead_type) -> DataFrame:
    return themes.where(F.col("lead_type") == lead_type)


def filter_period(
    df: DataFrame,
    years: tuple[str, ...] | None = None,
    months: tuple[str, ...] | None = None,
    between: tuple[str, str] | None = None,
    year_col: str = "year",
    month_col: str = "ym",
) -> DataFrame:
    """Rows whose year is in a set, whose month is in a set, or whose month lies in an inclusive range."""
    cond = F.lit(True)
    if years is not None:
        cond = cond & F.col(year_col).isin(*years)
    if months is not None:
        cond = cond & F.col(month_col).isin(*months)
    if between is not None:
        cond = cond & F.col(month_col).between(*between)
    return df.where(cond)


def filter_season(
    leads: DataFrame, years: tuple[str, ...], first_month: int, last_month: int
) -> DataFrame:
    """The same months (by creation text) in each of the given years."""
    month = dates.crm_month_number("created_text").cast("int")
    return leads.where(dates.crm_year("created_text").isin(*years) & month.between(first_month, last_month))


def exclude_markets(df: DataFrame, col: str = "country", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drops the excluded markets, and NULL countries with them."""
    return df.where(flt.not_excluded_market(col, rules))


def filter_products(df: DataFrame, products: tuple[str, ...], fold_case: bool = False) -> DataFrame:
    """Product codes: lower-cased comparison for the lead table, exact for the spend table."""
    return df.where(flt.lead_products(products) if fold_case else flt.theme_products(products))


def exclude_spend(themes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drops the known duplicate spend (listed products, and NULL products, in the affected months)."""
    return themes.where(flt.not_duplicate_spend(rules))


def search_network_stats(ad_stats: DataFrame, since: str | None = None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    since = since or rules.stats_since
    return ad_stats.where(
        F.col("network").isin(*rules.search_networks) & (F.col("date") >= F.lit(since).cast("date"))
    )


def require_values(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.na.drop(subset=cols)


# ---------------------------------------------------------------- joins


def attach_ad_names(stats: DataFrame, ad_groups: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Joins distinct (id, name key) pairs of both dimensions; a renamed id yields one row per name."""
    ck = campaigns.where(F.col("campaign_name").isNotNull()).select(
        "campaign_id", text.name_key("campaign_name").alias("campaign_key")
    ).distinct()
    gk = ad_groups.where(F.col("ad_group_name").isNotNull()).select(
        "ad_group_id", text.name_key("ad_group_name").alias("ad_group_key")
    ).distinct()
    return stats.join(ck, "campaign_id").join(gk, "ad_group_id")


def theme_name_pairs(themes: DataFrame, country: str, product: str, channel: str) -> DataFrame:
    """Normalised (campaign, ad group) name keys the spend table uses for one country, product and channel."""
    t = themes.where(
        (F.col("country") == country)
        & (F.col("product") == product)
        & (text.resolve_source("source_primary", "source_fallback") == channel)
    )
    return t.select(text.name_key("campaign_name").alias("ck"), text.name_key("ad_group_name").alias("gk")).distinct()


def match_theme_ads(
    named_stats: DataFrame, themes: DataFrame, country: str, product: str, channel: str
) -> DataFrame:
    """Keeps statistics whose (campaign, ad group) key pair the spend table uses for the slice, without their names.

    A renamed ad matches under several names but counts once: its rows are told apart by all their other columns.
    """
    pairs = theme_name_pairs(themes, country, product, channel).withColumnsRenamed(
        {"ck": "campaign_key", "gk": "ad_group_key"}
    )
    return named_stats.join(pairs, ["campaign_key", "ad_group_key"], "left_semi").drop("campaign_key", "ad_group_key").distinct()


def align_to_roster(
    roster: DataFrame,
    lead_aggregate: DataFrame | None = None,
    spend_aggregate: DataFrame | None = None,
    fill: int = 0,
) -> DataFrame:
    """Roster rows with lead measures (by ``region``) and spend measures (by ``themes_key`` = ``country``).

    Missing or NULL measures become ``fill``; keys outside the roster vanish.
    """
    out = roster
    added: list[str] = []
    if lead_aggregate is not None:
        out = out.join(lead_aggregate, "region", "left")
        added += [c for c in lead_aggregate.columns if c != "region"]
    if spend_aggregate is not None:
        out = out.join(spend_aggregate.withColumnRenamed("country", "themes_key"), "themes_key", "left")
        added += [c for c in spend_aggregate.columns if c != "country"]
    return out.fillna(fill, subset=added)


def align_prior_period(df: DataFrame, keys: list[str], measures_: list[str], side_col: str = "side") -> DataFrame:
    """Current and prior values side by side: ``m`` from side ``cur`` and ``m_prior`` from side ``prior``."""
    aggs = []
    for m in measures_:
        aggs.append(F.max(F.when(F.col(side_col) == "cur", F.col(m))).alias(m))
        aggs.append(F.max(F.when(F.col(side_col) == "prior", F.col(m))).alias(f"{m}_prior"))
    return df.groupBy(*keys).agg(*aggs)


def densify(df: DataFrame, axes: dict[str, list], fill: int = 0) -> DataFrame:
    """Every combination of the (small, literal) axis values, with ``fill`` where ``df`` has no row."""
    spark = df.sparkSession
    grid = spark.range(1).select()
    for name, values in axes.items():
        grid = grid.select("*", F.explode(F.array(*[F.lit(v) for v in values])).alias(name))
    measures_ = [c for c in df.columns if c not in axes]
    return grid.join(df, list(axes), "left").fillna(fill, subset=measures_)


# ---------------------------------------------------------------- aggregations


def spend_and_leads(themes: DataFrame, by: list[str]) -> DataFrame:
    """Attributed leads and USD spend per group, summed exactly and rounded to whole numbers."""
    return measures.rounded_sums(themes, by, {"leads": F.col("attributed_leads"), "spend_usd": F.col("cost_usd")})


def funnel_counts(
    leads: DataFrame, by: list[str], identity: str = "email", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Distinct identities and those with any converted row, per group (NULL identities not counted)."""
    return measures.funnel_counts(leads, by, identity, flt.converted(rules))


def period_pivot_counts(
    leads: DataFrame,
    by: list[str],
    periods: dict[str, Column],
    identity: str = "lead_id",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """One distinct-identity column ``leads_<p>`` and one converter column ``conv_<p>`` per period condition."""
    conv = flt.converted(rules)
    ms: dict[str, Column] = {}
    for p, cond in periods.items():
        ms[f"leads_{p}"] = cond
    for p, cond in periods.items():
        ms[f"conv_{p}"] = cond & conv
    return measures.count_identities(leads, by, identity, ms)


def horizon_counts(
    leads: DataFrame, by: list[str], horizons: tuple[int, ...] = (30, 60, 90), identity: str = "clean_email"
) -> DataFrame:
    """Distinct identities, and those with a row whose ``lag_days`` lies in 0..N, per horizon N."""
    ms = {"leads": F.lit(True)}
    for n in horizons:
        ms[f"convs_{n}d"] = F.col("lag_days").between(0, n)
    return measures.count_identities(leads, by, identity, ms)


def distinct_keys(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*cols).distinct()


def preaggregate_ad_stats(stats: DataFrame) -> DataFrame:
    """Sums per month, campaign and ad group, micros kept as whole numbers."""
    return stats.groupBy(dates.date_month_key("date").alias("ym"), "campaign_id", "ad_group_id").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("cost_micros").alias("cost_micros"),
    )


def click_metrics(stats: DataFrame, by: list[str]) -> DataFrame:
    """Clicks, impressions, whole-currency spend, cost per click and click-through rate per group."""
    agg = stats.groupBy(*by).agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"), F.sum("cost_micros").alias("cost_micros")
    )
    m = measures.click_metrics(F.col("clicks"), F.col("impressions"), F.col("cost_micros"))
    return agg.select(*by, "clicks", "impressions", *[c.alias(n) for n, c in m.items()])


def filter_groups(agg: DataFrame, condition: Column) -> DataFrame:
    """A condition on aggregated columns (SQL ``HAVING``)."""
    return agg.where(condition)


def distinct_totals(
    leads: DataFrame, by: list[str], total_over: list[str], identity: str, ms: dict[str, Column], total_label: str
) -> DataFrame:
    """Group counts plus a total over ``total_over`` counted afresh, so an identity in two groups counts once.

    Both levels come from one shuffle of (keys, identity) rows through
    grouping sets; the total rows carry ``total_label`` in the ``total_over`` columns.
    """
    rest = [c for c in by if c not in total_over]
    per_identity = leads.groupBy(*by, identity).agg(
        *[F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(n) for n, c in ms.items()]
    )
    has = F.col(identity).isNotNull()
    sums = [F.coalesce(F.sum(F.when(has, F.col(n))), F.lit(0)).cast("bigint").alias(n) for n in ms]
    detail = per_identity.groupBy(*by).agg(*sums)
    total_rows = per_identity.groupBy(*rest, identity).agg(*[F.max(n).alias(n) for n in ms])
    totals = total_rows.groupBy(*rest).agg(*sums).select(
        *[F.lit(total_label).alias(c) for c in total_over], *rest, *ms
    )
    return detail.select(*by, *ms).unionByName(totals.select(*by, *ms))


def additive_subtotals(agg: DataFrame, levels: list[str], ms: list[str]) -> DataFrame:
    """Adds subtotal rows (NULL in the rolled-up levels) that sum the group rows."""
    return agg.rollup(*levels).agg(*[F.sum(m).cast("bigint").alias(m) for m in ms])


def crosstab_metrics(
    agg: DataFrame, rows: list[str], column: str, values: list[str], ms: list[str]
) -> DataFrame:
    """Metrics to rows and ``column`` values to columns: one row per (rows, metric), one column per value."""
    long = agg.unpivot(ids=[*rows, column], values=ms, variableColumnName="metric", valueColumnName="value")
    return long.groupBy(*rows, "metric").pivot(column, values).agg(F.first("value"))


# ---------------------------------------------------------------- ordering


def sort_report(df: DataFrame, keys: list[Column | str]) -> DataFrame:
    return df.orderBy(*keys)


def top_k(df: DataFrame, measure: str, k: int, tie_break: list[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties by ``tie_break`` ascending with NULLs first."""
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc_nulls_first() for c in tie_break]).limit(k)


def roster_order(df: DataFrame, roster: DataFrame, key: str = "region") -> DataFrame:
    """Business order: rows sorted by the roster position of their region (others last)."""
    pos = roster.select(F.col("region").alias(key), "position")
    return df.join(pos, key, "left").orderBy(F.col("position").asc_nulls_last(), key).drop("position")


# ---------------------------------------------------------------- comparison metrics


def conversion_rate(agg: DataFrame, convs: str = "convs", leads: str = "leads", name: str = "conv_pct") -> DataFrame:
    """Conversions over leads in percent, one decimal; NULL without leads."""
    return agg.withColumn(name, measures.ratio(F.col(convs), F.col(leads), 100, 1))


def tag_comparison_periods(df: DataFrame, month: str, ytd: bool = False, month_col: str = "ym") -> DataFrame:
    """Adds ``side``: ``cur`` for the month (or January..month), ``prior`` for the same months a year earlier."""
    cur, prior = comparison_months(month, ytd)
    side = F.when(F.col(month_col).isin(*cur), F.lit("cur")).when(F.col(month_col).isin(*prior), F.lit("prior"))
    return df.withColumn("side", side).where(F.col("side").isNotNull())


def yoy_change(df: DataFrame, ms: list[str]) -> DataFrame:
    """Adds ``m_yoy_pct`` for each measure with a ``m_prior`` column; NULL when the prior is 0."""
    return df.withColumns({f"{m}_yoy_pct": yoy_pct(F.col(m), F.col(f"{m}_prior")) for m in ms})


def yoy_band(df: DataFrame, ms: list[str], threshold: float = DEFAULT_RULES.yoy_band_pct) -> DataFrame:
    return df.withColumns({f"{m}_band": _band(F.col(f"{m}_yoy_pct"), threshold) for m in ms})


def display_labels(df: DataFrame, ms: list[str], currency: dict[str, str] | None = None) -> DataFrame:
    """Adds ``m_label`` text per measure: thousands-separated value with its year-over-year percent."""
    currency = currency or {}
    return df.withColumns(
        {
            f"{m}_label": yoy_label(F.col(m), F.col(f"{m}_prior"), F.col(f"{m}_yoy_pct"), currency.get(m, ""))
            for m in ms
        }
    )


def report_completeness(report: DataFrame, roster: DataFrame, key: str = "region") -> DataFrame:
    """Roster rows missing from a report."""
    return roster.join(report.select(key).distinct(), key, "left_anti")
