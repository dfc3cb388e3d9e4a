"""Regional year-over-year scorecards, their components, and product-family mixes.

A scorecard compares seven measures of 20 report regions between a period
and the same period a year earlier. Instead of one query per measure and
period, each fact table is aggregated once: every row is tagged with the
comparison sides it belongs to (current, prior; or several scorecards at
once), and conditional measures are computed per (side, region). The small
results are then laid against the roster, which always yields its 20 rows.

Lead measures count distinct people (``clean_email``) by *creation* month;
spend measures are rounded sums of the spend table by campaign country,
joined to the roster through each region's ``themes_key``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.functions import dates
from leadscope.functions.classify import classify_family, classify_subgroup, is_non_brand
from leadscope.functions.text import resolve_source
from leadscope.operators import filters as flt
from leadscope.operators.compare import yoy_columns, yoy_label
from leadscope.operators.measures import count_identities, ratio, round_whole
from leadscope.plans import sqlparts as q
from leadscope.rules import DEFAULT_RULES, FAMILY_RULES, SUBGROUP_RULES, Rules, comparison_months, months_between
from leadscope.sources.tables import creation_month, tables_of

SPEND_MEASURES = ("spend_usd", "sem_leads")
SCORECARD_MEASURES = ("q_leads", "q_convs", "all_leads", "all_convs", "spend_usd", "sem_leads", "sem_convs")
FAMILIES = ("IDM", "SIEM")


# ------------------------------------------------------------------ tagging


def tag_rows(df: DataFrame, month_key: Column, sides: dict[str, tuple[str, ...]]) -> DataFrame:
    """Adds ``side``: one copy of the row per side whose month list holds its month.

    A row outside every list is dropped. Sides may overlap (a month scorecard
    and a year-to-date one share their month), so a row may be copied; the
    input is filtered to the union of the lists first.
    """
    all_months = sorted({m for ms in sides.values() for m in ms})
    tags = F.array_compact(F.array(*[F.when(month_key.isin(*ms), F.lit(s)) for s, ms in sides.items()]))
    return df.where(month_key.isin(*all_months)).withColumn("side", F.explode(tags))


def lead_family(rules: Rules) -> Column:
    """IDM or SIEM from the lead's product code (lower-cased); NULL for other products."""
    p = F.lower(F.col("product"))
    out = None
    for fam, products in rules.lead_family_products.items():
        out = F.when(p.isin(*products), F.lit(fam)) if out is None else out.when(p.isin(*products), F.lit(fam))
    return out


def spend_family(rules: Rules) -> Column:
    p = F.col("product")
    out = None
    for fam, products in rules.spend_family_products.items():
        out = F.when(p.isin(*products), F.lit(fam)) if out is None else out.when(p.isin(*products), F.lit(fam))
    return out


# ------------------------------------------------------------- lead measures


def region_lead_measures(
    leads: DataFrame,
    roster_countries: DataFrame,
    sides: dict[str, tuple[str, ...]] | None,
    by_family: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Distinct people per (side, region[, family]) for the six lead measures, in one pass.

    With ``sides=None`` the creation month itself is the side (one row per
    region and month present).
    """
    ym = creation_month(leads)
    df = leads.where(flt.base_lead(rules))
    if sides is None:
        df = df.withColumn("side", ym)
    else:
        df = tag_rows(df, ym, sides)
    keys = ["side", "region"]
    if by_family:
        df = df.withColumn("family", lead_family(rules)).where(F.col("family").isNotNull())
        keys = ["family", *keys]
    df = df.join(roster_countries.select("country", "region"), "country")
    qualified = flt.qualified_lead(rules)
    conv = flt.converted(rules)
    paid = (
        qualified
        & F.col("channel").isin(*rules.paid_channels)
        & is_non_brand("theme", rules)
        & flt.search_campaign(rules)
    )
    measures = {
        "q_leads": qualified,
        "q_convs": qualified & conv,
        "all_leads": F.lit(True),
        "all_convs": conv,
        "sem_leads": paid,
        "sem_convs": paid & conv,
    }
    presence = {"q_rows": qualified, "sem_rows": paid}
    return count_identities(df, keys, "clean_email", measures, presence)


# ------------------------------------------------------------ spend measures


def with_resolved_channel(themes: DataFrame) -> DataFrame:
    return themes.withColumn("channel", resolve_source("source_primary", "source_fallback"))


def country_spend_measures(
    themes: DataFrame,
    sides: dict[str, tuple[str, ...]] | None,
    by_family: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rounded spend and attributed leads per (side, campaign country[, family]).

    Overall: paid channels, non-brand; spend without the known duplicates and
    with no lead-type filter, attributed leads of the lead-type slice. Per
    family: the family's products, non-brand, the lead-type slice, outside the
    excluded markets, no channel filter and no duplicate exclusion.
    """
    ym = dates.iso_month_key("date_text")
    df = with_resolved_channel(themes).where(is_non_brand("theme", rules))
    df = df.withColumn("side", ym) if sides is None else tag_rows(df, ym, sides)
    keys = ["side", "country"]
    lead_type = F.col("lead_type") == rules.lead_type
    if by_family:
        df = df.withColumn("family", spend_family(rules)).where(
            F.col("family").isNotNull() & lead_type & flt.not_excluded_market("country", rules)
        )
        keys = ["family", *keys]
        spend_cond = F.lit(True)
        leads_cond = F.lit(True)
    else:
        df = df.where(F.col("channel").isin(*rules.paid_channels))
        spend_cond = flt.not_duplicate_spend(rules, ym)
        leads_cond = lead_type
    return df.groupBy(*keys).agg(
        round_whole(F.sum(F.when(spend_cond, F.col("cost_usd")))).alias("spend_usd"),
        round_whole(F.sum(F.when(leads_cond, F.col("attributed_leads")))).alias("sem_leads"),
    )


# ------------------------------------------------------------- scorecard


def _pivot_sides(df: DataFrame, keys: list[str], measures: tuple[str, ...], sides: dict[str, str]) -> DataFrame:
    """Long (side) rows to one row per key with a column per measure and side suffix."""
    aggs = []
    for m in measures:
        for side, suffix in sides.items():
            aggs.append(F.max(F.when(F.col("side") == side, F.col(m))).alias(m + suffix))
    return df.groupBy(*keys).agg(*aggs)


def _card(lead_m, spend_m, roster, name: str, by_family: bool, rules: Rules) -> DataFrame:
    fam = ["family"] if by_family else []
    suffixes = {f"{name}|cur": "", f"{name}|prior": "_prior"}
    lead_w = _pivot_sides(lead_m, [*fam, "region"], ("q_leads", "q_convs", "all_leads", "all_convs", "sem_convs"), suffixes)
    spend_w = _pivot_sides(spend_m, [*fam, "themes_key"], SPEND_MEASURES, suffixes)
    base = roster.select("position", "region", "owner", "themes_key")
    if by_family:
        base = base.withColumn("family", F.explode(F.array(*[F.lit(f) for f in FAMILIES])))
    out = base.join(lead_w, [*fam, "region"], "left").join(spend_w, [*fam, "themes_key"], "left")
    cols = []
    for m in SCORECARD_MEASURES:
        cur = F.coalesce(F.col(m), F.lit(0)).cast("bigint")
        pri = F.coalesce(F.col(m + "_prior"), F.lit(0)).cast("bigint")
        cols.extend(yoy_columns(m, cur, pri, rules.yoy_band_pct))
    return out.select(*fam, F.col("position").cast("int").alias("position"), "region", "owner", *cols)


def scorecard_set(
    leads: DataFrame,
    themes: DataFrame,
    roster: DataFrame,
    roster_countries: DataFrame,
    specs: dict[str, tuple[tuple[str, ...], tuple[str, ...]]],
    by_family: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Several scorecards (name -> (current months, prior months)) from one aggregate per fact table.

    Every fact row is tagged with each card side its month belongs to, so a
    month card and a year-to-date card share one scan and one shuffle; when
    their results are written together, Spark reuses the shared exchanges.
    """
    sides = {}
    for name, (current, prior) in specs.items():
        sides[f"{name}|cur"] = tuple(current)
        sides[f"{name}|prior"] = tuple(prior)
    lead_m = region_lead_measures(leads, roster_countries, sides, by_family, rules)
    spend_m = country_spend_measures(themes, sides, by_family, rules).withColumnRenamed("country", "themes_key")
    return {name: _card(lead_m, spend_m, roster, name, by_family, rules) for name in specs}


def scorecard(
    leads: DataFrame,
    themes: DataFrame,
    roster: DataFrame,
    roster_countries: DataFrame,
    month: str,
    ytd: bool = False,
    by_family: bool = False,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The 20-region (or 20 x family) year-over-year scorecard for a month or January..month."""
    specs = {"card": comparison_months(month, ytd)}
    return scorecard_set(leads, themes, roster, roster_countries, specs, by_family, rules)["card"]


def monthly_history(
    leads: DataFrame,
    themes: DataFrame,
    roster: DataFrame,
    roster_countries: DataFrame,
    first_month: str = "2023-10",
    last_month: str = "2026-09",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """The seven measures for every region and month in one pass per fact table; zeros where empty."""
    months = months_between(first_month, last_month)
    lead_m = region_lead_measures(leads, roster_countries, None, False, rules).where(F.col("side").isin(*months))
    spend_m = country_spend_measures(themes, None, False, rules).where(F.col("side").isin(*months))
    grid = roster.select("position", "region", "themes_key").withColumn(
        "side", F.explode(F.array(*[F.lit(m) for m in months]))
    )
    out = grid.join(lead_m.drop("sem_leads"), ["region", "side"], "left").join(
        spend_m.withColumnRenamed("country", "themes_key"), ["themes_key", "side"], "left"
    )
    return out.select(
        F.col("position").cast("int").alias("position"),
        "region",
        F.col("side").alias("ym"),
        *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in SCORECARD_MEASURES],
    )


# ------------------------------------------------------------ family mixes


def qualified_in_month(leads: DataFrame, month: str, rules: Rules) -> DataFrame:
    return leads.where(flt.qualified_lead(rules) & (creation_month(leads) == month))


def family_mix_counts(leads: DataFrame, month: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """People and converters by theme family and subgroup, outside the excluded markets, with additive totals."""
    df = qualified_in_month(leads, month, rules).where(flt.not_excluded_market("country", rules))
    df = df.select(
        classify_family("theme", None).alias("family"),
        classify_subgroup("theme", None).alias("subgroup"),
        "email",
        "conversion_status",
    ).where(F.col("family").isNotNull())
    groups = count_identities(
        df, ["family", "subgroup"], "email", {"leads": F.lit(True), "convs": flt.converted(rules)}
    )
    totals = groups.rollup("family", "subgroup").agg(
        F.sum("leads").cast("bigint").alias("leads"), F.sum("convs").cast("bigint").alias("convs")
    )
    return totals.withColumn("conv_pct", ratio(F.col("convs"), F.col("leads"), 100, 1))


def family_region_counts(
    leads: DataFrame, roster_countries: DataFrame, month: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """IDM and SIEM people and converters per report region, plus a ``Total`` row of column sums."""
    df = qualified_in_month(leads, month, rules).join(roster_countries.select("country", "region"), "country")
    df = df.select(
        "region", classify_family("theme", None).alias("family"), "email", "conversion_status"
    ).where(F.col("family").isNotNull())
    counted = count_identities(df, ["region", "family"], "email", {"leads": F.lit(True), "convs": flt.converted(rules)})
    wide = counted.groupBy("region").agg(
        *[
            F.coalesce(F.sum(F.when(F.col("family") == fam, F.col(m))), F.lit(0)).cast("bigint").alias(f"{fam.lower()}_{m}")
            for fam in FAMILIES
            for m in ("leads", "convs")
        ]
    )
    cols = ["idm_leads", "idm_convs", "siem_leads", "siem_convs"]
    total = wide.groupBy().agg(*[F.sum(c).cast("bigint").alias(c) for c in cols]).select(
        F.lit("Total").alias("region"), *cols
    )
    # The total row exists only when some region has rows.
    total = total.where(F.col("idm_leads").isNotNull())
    return wide.select("region", *cols).unionByName(total)


# ------------------------------------------------------------ named reports
# The five components take a product family (IDM or SIEM), by the rules of the family scorecard.


def _tables(spark: SparkSession, root):
    return tables_of(spark, root)


def _lead_component(spark, root, month, ytd_months, measures, rules, family):
    t = _tables(spark, root)
    months = tuple(ytd_months) if ytd_months else (month,)
    out = region_lead_measures(t.leads(), t.roster_countries(), {"cur": months}, family is not None, rules)
    if family is not None:
        out = out.where(F.col("family") == family)
    return out.select("region", *[F.col(src).alias(dst) for src, dst in measures.items()])


def _family_spend(themes, months, family, measure, rules):
    out = country_spend_measures(themes, {"cur": months}, True, rules)
    return out.where(F.col("family") == family).select("country", measure)


def region_qualified_funnel(
    spark: SparkSession, root: str, month: str = "2026-06", months=None, rules: Rules = DEFAULT_RULES, family: str | None = None
):
    """Distinct qualified people and converters by report region for a month (or month list)."""
    out = _lead_component(spark, root, month, months, {"q_leads": "leads", "q_convs": "convs", "q_rows": "q_rows"}, rules, family)
    return out.where(F.col("q_rows") == 1).drop("q_rows")


def region_all_funnel(
    spark: SparkSession, root: str, month: str = "2026-06", months=None, rules: Rules = DEFAULT_RULES, family: str | None = None
):
    """Distinct people and converters by report region under the base hygiene rule only."""
    return _lead_component(spark, root, month, months, {"all_leads": "leads", "all_convs": "convs"}, rules, family)


def region_paid_conversions(
    spark: SparkSession, root: str, month: str = "2026-06", months=None, rules: Rules = DEFAULT_RULES, family: str | None = None
):
    """Distinct non-brand paid-search qualified people and converters by report region."""
    out = _lead_component(
        spark, root, month, months, {"sem_leads": "sem_leads", "sem_convs": "sem_convs", "sem_rows": "sem_rows"}, rules, family
    )
    return out.where(F.col("sem_rows") == 1).drop("sem_rows")


def region_paid_spend(
    spark: SparkSession, root: str, month: str = "2026-06", months=None, rules: Rules = DEFAULT_RULES, family: str | None = None
):
    """Non-brand paid-search USD spend per campaign country, without the known duplicate spend."""
    t = _tables(spark, root)
    ms = tuple(months) if months else (month,)
    if family is not None:
        return _family_spend(t.themes(), ms, family, "spend_usd", rules)
    ym = dates.iso_month_key("date_text")
    df = with_resolved_channel(t.themes()).where(
        ym.isin(*ms)
        & is_non_brand("theme", rules)
        & F.col("channel").isin(*rules.paid_channels)
        & flt.not_duplicate_spend(rules, ym)
    )
    return df.groupBy("country").agg(round_whole(F.sum("cost_usd")).alias("spend_usd"))


def region_paid_leads(
    spark: SparkSession, root: str, month: str = "2026-06", months=None, rules: Rules = DEFAULT_RULES, family: str | None = None
):
    """Non-brand paid-search attributed leads per campaign country."""
    t = _tables(spark, root)
    ms = tuple(months) if months else (month,)
    if family is not None:
        return _family_spend(t.themes(), ms, family, "sem_leads", rules)
    df = with_resolved_channel(t.themes()).where(
        dates.iso_month_key("date_text").isin(*ms)
        & is_non_brand("theme", rules)
        & F.col("channel").isin(*rules.paid_channels)
        & (F.col("lead_type") == rules.lead_type)
    )
    return df.groupBy("country").agg(round_whole(F.sum("attributed_leads")).alias("sem_leads"))


def family_regional_components(
    spark: SparkSession, root: str, month: str = "2026-06", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The five components of a month for every product family in one table, from one aggregate per fact table."""
    t = _tables(spark, root)
    sides = {"cur": (month,)}
    none = F.lit(None).cast("bigint")

    def part(component, leads=none, convs=none, spend=none):
        return F.struct(
            F.lit(component).alias("component"), leads.alias("leads"), convs.alias("convs"), spend.alias("spend_usd")
        )

    people = region_lead_measures(t.leads(), t.roster_countries(), sides, True, rules)
    parts = F.array_compact(F.array(
        F.when(F.col("q_rows") == 1, part("region_qualified_funnel", F.col("q_leads"), F.col("q_convs"))),
        part("region_all_funnel", F.col("all_leads"), F.col("all_convs")),
        F.when(F.col("sem_rows") == 1, part("region_paid_conversions", F.col("sem_leads"), F.col("sem_convs"))),
    ))
    lead_rows = people.select("family", F.col("region").alias("place"), F.explode(parts).alias("p"))
    spend = country_spend_measures(t.themes(), sides, True, rules)
    parts = F.array(part("region_paid_spend", spend=F.col("spend_usd")), part("region_paid_leads", F.col("sem_leads")))
    spend_rows = spend.select("family", F.col("country").alias("place"), F.explode(parts).alias("p"))
    rows = lead_rows.unionByName(spend_rows)
    return rows.select("family", "p.component", "place", "p.leads", "p.convs", "p.spend_usd")


def region_scorecard_month(spark: SparkSession, root: str, month: str = "2026-06", rules: Rules = DEFAULT_RULES):
    """Twenty-region scorecard of a month against the same month a year earlier."""
    t = _tables(spark, root)
    return scorecard(t.leads(), t.themes(), t.roster(), t.roster_countries(), month, False, False, rules)


def region_scorecard_ytd(spark: SparkSession, root: str, month: str = "2026-06", rules: Rules = DEFAULT_RULES):
    """Twenty-region scorecard of January..month against the same months a year earlier."""
    t = _tables(spark, root)
    return scorecard(t.leads(), t.themes(), t.roster(), t.roster_countries(), month, True, False, rules)


def family_scorecard(spark: SparkSession, root: str, month: str = "2026-06", rules: Rules = DEFAULT_RULES):
    """The month scorecard computed separately for the IDM and SIEM families (40 rows)."""
    t = _tables(spark, root)
    return scorecard(t.leads(), t.themes(), t.roster(), t.roster_countries(), month, False, True, rules)


def region_monthly_history(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES):
    """The seven scorecard measures for every region and month of the data."""
    t = _tables(spark, root)
    return monthly_history(t.leads(), t.themes(), t.roster(), t.roster_countries(), rules=rules)


def family_mix(spark: SparkSession, root: str, month: str = "2026-07", rules: Rules = DEFAULT_RULES):
    """People, converters and conversion rate by product family and subgroup, with additive totals."""
    return family_mix_counts(_tables(spark, root).leads(), month, rules).select(
        "family", "subgroup", "leads", "convs", "conv_pct"
    )


def family_by_region(spark: SparkSession, root: str, month: str = "2026-07", rules: Rules = DEFAULT_RULES):
    """IDM and SIEM people and converters per report region, with a total row."""
    t = _tables(spark, root)
    return family_region_counts(t.leads(), t.roster_countries(), month, rules)


def report_completeness_check(spark: SparkSession, root: str, month: str = "2026-07", rules: Rules = DEFAULT_RULES):
    """Roster regions missing from the family-by-region report of a month."""
    t = _tables(spark, root)
    report = family_region_counts(t.leads(), t.roster_countries(), month, rules).where(F.col("region") != "Total")
    return t.roster().join(report.select("region"), "region", "left_anti").select("position", "region", "owner")


def display_labels(card: DataFrame, measures: tuple[str, ...] = SCORECARD_MEASURES) -> DataFrame:
    """One row per region and measure with the cell's display text and band."""
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.col(m).alias("value"),
                    F.col(f"{m}_prior").alias("prior"),
                    F.col(f"{m}_yoy_pct").alias("pct"),
                    F.col(f"{m}_band").alias("band"),
                )
                for m in measures
            ]
        )
    )
    long = card.select("region", cells.alias("c")).select("region", "c.*")
    label = F.when(
        F.col("measure") == "spend_usd", yoy_label(F.col("value"), F.col("prior"), F.col("pct"), "$")
    ).otherwise(yoy_label(F.col("value"), F.col("prior"), F.col("pct")))
    return long.select("region", "measure", label.alias("label"), "band")


def scorecard_display_labels(spark: SparkSession, root: str, month: str = "2026-06", rules: Rules = DEFAULT_RULES):
    """Display text of each month-scorecard cell: thousands-separated value with its year-over-year percent."""
    return display_labels(region_scorecard_month(spark, root, month, rules))


# ------------------------------------------------------------ reference SQL (DuckDB)


def _lead_region_sql(where: str, leads_name: str, convs_name: str, months=("2026-06",)) -> str:
    return f"""
WITH {q.CURRENT_LEADS},
f AS (
  SELECT rc.region, NON_JUNK_EMAIL AS e, Conversion FROM cur
  JOIN roster_countries rc ON rc.country = cur.COMMON_COUNTRY_NAME
  WHERE {where} AND {q.crm_ym()} IN {q.sql_list(months)}
)
SELECT region, CAST(COUNT(DISTINCT e) AS BIGINT) AS {leads_name},
       CAST(COUNT(DISTINCT CASE WHEN {q.CONVERTED} THEN e END) AS BIGINT) AS {convs_name}
FROM f GROUP BY region
"""


REGION_QUALIFIED_FUNNEL_SQL = _lead_region_sql(q.QUALIFIED, "leads", "convs")
REGION_ALL_FUNNEL_SQL = _lead_region_sql(q.BASE, "leads", "convs")
REGION_PAID_CONVERSIONS_SQL = _lead_region_sql(q.PAID_LEAD, "sem_leads", "sem_convs")

REGION_PAID_SPEND_SQL = f"""
WITH {q.DISTINCT_THEMES}
SELECT CampaignCountry AS country, {q.rounded('Cost')} AS spend_usd FROM dth
WHERE substr(Date, 1, 7) = '2026-06' AND {q.NON_BRAND_THEME} AND {q.CHANNEL} IN {q.PAID} AND NOT {q.DUPLICATE_SPEND}
GROUP BY 1
"""

REGION_PAID_LEADS_SQL = f"""
WITH {q.DISTINCT_THEMES}
SELECT CampaignCountry AS country, {q.rounded('Valid_Sales_Leads_First_Source')} AS sem_leads FROM dth
WHERE substr(Date, 1, 7) = '2026-06' AND {q.NON_BRAND_THEME} AND {q.CHANNEL} IN {q.PAID} AND Lead_Type = 'All Leads'
GROUP BY 1
"""

REGION_SCORECARD_MONTH_SQL = q.scorecard_sql(("2026-06",), ("2025-06",))
REGION_SCORECARD_YTD_SQL = q.scorecard_sql(months_between("2026-01", "2026-06"), months_between("2025-01", "2025-06"))
FAMILY_SCORECARD_SQL = q.scorecard_sql(("2026-06",), ("2025-06",), family=True)


def _history_sql() -> str:
    months = months_between("2023-10", "2026-09")
    values = ", ".join(f"('{m}')" for m in months)
    return f"""
WITH {q.CURRENT_LEADS}, {q.DISTINCT_THEMES},
lx AS (SELECT *, {q.crm_ym()} AS side FROM cur),
lm AS (
  SELECT side, rc.region,
    COUNT(DISTINCT CASE WHEN {q.QUALIFIED} THEN NON_JUNK_EMAIL END) AS q_leads,
    COUNT(DISTINCT CASE WHEN {q.QUALIFIED} AND {q.CONVERTED} THEN NON_JUNK_EMAIL END) AS q_convs,
    COUNT(DISTINCT NON_JUNK_EMAIL) AS all_leads,
    COUNT(DISTINCT CASE WHEN {q.CONVERTED} THEN NON_JUNK_EMAIL END) AS all_convs,
    COUNT(DISTINCT CASE WHEN {q.PAID_LEAD} AND {q.CONVERTED} THEN NON_JUNK_EMAIL END) AS sem_convs
  FROM lx JOIN roster_countries rc ON rc.country = lx.COMMON_COUNTRY_NAME
  WHERE {q.BASE} GROUP BY 1, 2
),
sm AS (
  SELECT substr(Date, 1, 7) AS side, CampaignCountry AS k,
    CAST(round(sum(CASE WHEN NOT {q.DUPLICATE_SPEND} THEN Cost END), 0) AS BIGINT) AS spend_usd,
    CAST(round(sum(CASE WHEN Lead_Type = 'All Leads' THEN Valid_Sales_Leads_First_Source END), 0) AS BIGINT) AS sem_leads
  FROM dth WHERE {q.NON_BRAND_THEME} AND {q.CHANNEL} IN {q.PAID} GROUP BY 1, 2
),
grid AS (SELECT r.*, m.ym FROM region_roster r, (VALUES {values}) m(ym))
SELECT g.position, g.region, g.ym,
  CAST(COALESCE(l.q_leads, 0) AS BIGINT) AS q_leads, CAST(COALESCE(l.q_convs, 0) AS BIGINT) AS q_convs,
  CAST(COALESCE(l.all_leads, 0) AS BIGINT) AS all_leads, CAST(COALESCE(l.all_convs, 0) AS BIGINT) AS all_convs,
  CAST(COALESCE(s.spend_usd, 0) AS BIGINT) AS spend_usd, CAST(COALESCE(s.sem_leads, 0) AS BIGINT) AS sem_leads,
  CAST(COALESCE(l.sem_convs, 0) AS BIGINT) AS sem_convs
FROM grid g LEFT JOIN lm l ON l.region = g.region AND l.side = g.ym
LEFT JOIN sm s ON s.k = g.themes_key AND s.side = g.ym
"""


REGION_MONTHLY_HISTORY_SQL = _history_sql()


def _labels_sql() -> str:
    parts = []
    for m in SCORECARD_MEASURES:
        cur = "'$' || " if m == "spend_usd" else ""
        num = f"{cur}format('{{:,}}', {m})"
        p = f"{m}_yoy_pct"
        label = (
            f"CASE WHEN {m} = 0 THEN '—' WHEN {m}_prior = 0 THEN {num} "
            f"ELSE {num} || ' (' || (CASE WHEN {p} >= 0 THEN '+' ELSE '-' END) "
            f"|| CAST(CAST(abs(round_even({p}, 0)) AS BIGINT) AS VARCHAR) || '%)' END"
        )
        parts.append(f"SELECT region, '{m}' AS measure, {label} AS label, {m}_band AS band FROM card")
    return f"WITH card AS ({REGION_SCORECARD_MONTH_SQL})\n" + "\nUNION ALL\n".join(parts)


SCORECARD_DISPLAY_LABELS_SQL = _labels_sql()

_FAMILY_CASE = q.product_case(FAMILY_RULES, otherwise="NULL")
_SUBGROUP_CASE = q.product_case(SUBGROUP_RULES, otherwise="NULL")

FAMILY_MIX_SQL = f"""
WITH {q.CURRENT_LEADS},
f AS (
  SELECT {_FAMILY_CASE} AS family, {_SUBGROUP_CASE} AS subgroup, Email, Conversion FROM cur
  WHERE {q.QUALIFIED} AND {q.crm_ym()} = '2026-07' AND COMMON_COUNTRY_NAME IS NOT NULL
    AND COMMON_COUNTRY_NAME NOT IN {q.EXCLUDED}
),
g AS (
  SELECT family, subgroup, COUNT(DISTINCT Email) AS leads, COUNT(DISTINCT CASE WHEN {q.CONVERTED} THEN Email END) AS convs
  FROM f WHERE family IS NOT NULL GROUP BY 1, 2
),
t AS (
  SELECT * FROM g
  UNION ALL SELECT family, NULL, sum(leads), sum(convs) FROM g GROUP BY family
  UNION ALL SELECT NULL, NULL, sum(leads), sum(convs) FROM g HAVING count(*) > 0
)
SELECT family, subgroup, CAST(leads AS BIGINT) AS leads, CAST(convs AS BIGINT) AS convs,
       {q.exact_ratio('convs', 'leads', 100, 1)} AS conv_pct
FROM t
"""

FAMILY_BY_REGION_SQL = f"""
WITH {q.CURRENT_LEADS},
f AS (
  SELECT rc.region, {_FAMILY_CASE} AS family, Email, Conversion FROM cur
  JOIN roster_countries rc ON rc.country = cur.COMMON_COUNTRY_NAME
  WHERE {q.QUALIFIED} AND {q.crm_ym()} = '2026-07'
),
w AS (
  SELECT region,
    CAST(COUNT(DISTINCT CASE WHEN family = 'IDM' THEN Email END) AS BIGINT) AS idm_leads,
    CAST(COUNT(DISTINCT CASE WHEN family = 'IDM' AND {q.CONVERTED} THEN Email END) AS BIGINT) AS idm_convs,
    CAST(COUNT(DISTINCT CASE WHEN family = 'SIEM' THEN Email END) AS BIGINT) AS siem_leads,
    CAST(COUNT(DISTINCT CASE WHEN family = 'SIEM' AND {q.CONVERTED} THEN Email END) AS BIGINT) AS siem_convs
  FROM f WHERE family IS NOT NULL GROUP BY region
)
SELECT * FROM w
UNION ALL
SELECT 'Total', CAST(sum(idm_leads) AS BIGINT), CAST(sum(idm_convs) AS BIGINT), CAST(sum(siem_leads) AS BIGINT),
       CAST(sum(siem_convs) AS BIGINT) FROM w HAVING count(*) > 0
"""

REPORT_COMPLETENESS_CHECK_SQL = f"""
WITH fr AS ({FAMILY_BY_REGION_SQL})
SELECT position, region, owner FROM region_roster WHERE region NOT IN (SELECT region FROM fr)
"""

def _family_lead_part(component: str, where: str) -> str:
    return f"""
SELECT family, '{component}' AS component, region AS place, COUNT(DISTINCT NON_JUNK_EMAIL) AS leads,
       COUNT(DISTINCT CASE WHEN {q.CONVERTED} THEN NON_JUNK_EMAIL END) AS convs, CAST(NULL AS BIGINT) AS spend_usd
FROM l WHERE {where} GROUP BY ALL"""


FAMILY_REGIONAL_COMPONENTS_SQL = f"""
WITH {q.CURRENT_LEADS}, {q.DISTINCT_THEMES},
l AS (
  SELECT cur.*, rc.region AS region, {q.lead_family_case()} AS family
  FROM (SELECT * EXCLUDE (Region) FROM cur) cur JOIN roster_countries rc ON rc.country = cur.COMMON_COUNTRY_NAME
  WHERE {q.BASE} AND {q.crm_ym()} = '2026-06' AND {q.lead_family_case()} IS NOT NULL
),
s AS (
  SELECT {q.spend_family_case()} AS family, CampaignCountry AS place, {q.rounded('Cost')} AS spend,
         {q.rounded('Valid_Sales_Leads_First_Source')} AS attributed
  FROM dth WHERE substr(Date, 1, 7) = '2026-06' AND {q.spend_family_case()} IS NOT NULL AND {q.NON_BRAND_THEME}
    AND Lead_Type = 'All Leads' AND CampaignCountry NOT IN {q.EXCLUDED}
  GROUP BY ALL
)
{_family_lead_part('region_qualified_funnel', q.QUALIFIED)}
UNION ALL {_family_lead_part('region_all_funnel', 'true')}
UNION ALL {_family_lead_part('region_paid_conversions', q.PAID_LEAD)}
UNION ALL SELECT family, 'region_paid_spend', place, NULL, NULL, spend FROM s
UNION ALL SELECT family, 'region_paid_leads', place, attributed, NULL, NULL FROM s
"""

REFERENCE_SQL = {
    "family_regional_components": FAMILY_REGIONAL_COMPONENTS_SQL,
    "region_qualified_funnel": REGION_QUALIFIED_FUNNEL_SQL,
    "region_all_funnel": REGION_ALL_FUNNEL_SQL,
    "region_paid_spend": REGION_PAID_SPEND_SQL,
    "region_paid_leads": REGION_PAID_LEADS_SQL,
    "region_paid_conversions": REGION_PAID_CONVERSIONS_SQL,
    "region_scorecard_month": REGION_SCORECARD_MONTH_SQL,
    "region_scorecard_ytd": REGION_SCORECARD_YTD_SQL,
    "family_scorecard": FAMILY_SCORECARD_SQL,
    "region_monthly_history": REGION_MONTHLY_HISTORY_SQL,
    "scorecard_display_labels": SCORECARD_DISPLAY_LABELS_SQL,
    "family_mix": FAMILY_MIX_SQL,
    "family_by_region": FAMILY_BY_REGION_SQL,
    "report_completeness_check": REPORT_COMPLETENESS_CHECK_SQL,
}


def approx_region_month_counts(
    leads: DataFrame, roster_countries: DataFrame, rules: Rules = DEFAULT_RULES, lg_k: int = 14
) -> DataFrame:
    """Approximate distinct qualified people and converters per report region and creation month.

    DataSketches HLL sketches (``2**lg_k`` buckets, about 0.8% relative error
    at ``lg_k=14``) are built per group inside each task and merged after the
    shuffle, so identities are never shuffled and the cost does not grow with
    the number of people per group. Small groups are held as exact hash lists
    by the sketch, so their estimate is exact, and an empty set estimates 0.
    """
    df = leads.where(flt.qualified_lead(rules)).join(roster_countries.select("country", "region"), "country")
    email = F.concat(F.lit("="), F.col("clean_email"))  # the sketch passes over empty text
    conv_email = F.when(flt.converted(rules), email)
    sketches = df.groupBy("region", creation_month(df).alias("ym")).agg(
        F.hll_sketch_agg(email, lg_k).alias("people"),
        F.hll_sketch_agg(conv_email, lg_k).alias("converters"),
    )
    return sketches.select(
        "region",
        "ym",
        F.hll_sketch_estimate("people").cast("double").alias("approx_leads"),
        F.hll_sketch_estimate("converters").cast("double").alias("approx_convs"),
    )


def approx_region_month_leads(spark: SparkSession, root, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approximate distinct qualified people and converters per report region and creation month."""
    t = _tables(spark, root)
    return approx_region_month_counts(t.leads(), t.roster_countries(), rules)
