"""Conversion cohorts: how many January-July leads converted within 30, 60 and 90 days.

A person counts in a horizon when any of their rows has a conversion lag from
0 to N days inclusive. The per-country cohorts and the regional total are
separate distinct counts: a person in two countries counts once in the total.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.functions import dates
from leadscope.operators import filters as flt
from leadscope.operators.measures import count_identities, ratio
from leadscope.plans import sqlparts as q
from leadscope.rules import DEFAULT_RULES, Rules
from leadscope.sources.tables import tables_of


def conversion_lag(rules: Rules) -> Column:
    """Calendar days from creation to conversion; NULL unless converted and both dates parse."""
    created = dates.parse_crm_date("created_text")
    conv = dates.parse_crm_date("conversion_text")
    return F.when(flt.converted(rules), F.datediff(conv, created))


def cohort_leads(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Qualified current leads of the cohort region and season, with their year and lag."""
    df = leads.where(
        flt.qualified_lead(rules) & (F.col("crm_region") == rules.cohort_region) & flt.lead_season(rules)
    )
    return df.select(
        "country",
        dates.crm_year("created_text").alias("yr"),
        "clean_email",
        "created_text",
        conversion_lag(rules).alias("lag"),
    )


def horizon_measures(rules: Rules) -> dict[str, Column]:
    lag = F.col("lag")
    out = {"leads": F.lit(True)}
    for n in rules.cohort_horizons:
        out[f"convs_{n}d"] = lag.between(0, n)
    return out


def horizon_counts(df: DataFrame, by: list[str], rules: Rules = DEFAULT_RULES) -> DataFrame:
    return count_identities(df, by, "clean_email", horizon_measures(rules))


def _count_cols(rules: Rules) -> list[str]:
    return ["leads", *[f"convs_{n}d" for n in rules.cohort_horizons]]


def cohorts_by_country(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    df = cohort_leads(leads, rules).where(F.col("country").isin(*rules.cohort_countries))
    return horizon_counts(df, ["country", "yr"], rules).select("country", "yr", *_count_cols(rules))


def cohorts_total(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    out = horizon_counts(cohort_leads(leads, rules), ["yr"], rules)
    return out.select(F.lit(rules.cohort_total_label).alias("country"), "yr", *_count_cols(rules))


def cohort_cells(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per-country cohorts of the listed countries and the recounted regional total, from one shuffle.

    The (country, year, person) flags are computed once over the whole region;
    the listed countries are counted from them directly, and the total
    regroups them by (year, person), so a person in two countries counts once.
    """
    ms = horizon_measures(rules)
    per_person = cohort_leads(leads, rules).groupBy("country", "yr", "clean_email").agg(
        *[F.max(F.coalesce(c, F.lit(False)).cast("int")).alias(n) for n, c in ms.items()]
    )
    has = F.col("clean_email").isNotNull()
    counts = [F.coalesce(F.sum(F.when(has, F.col(n))), F.lit(0)).cast("bigint").alias(n) for n in ms]
    by_country = per_person.where(F.col("country").isin(*rules.cohort_countries)).groupBy("country", "yr").agg(*counts)
    total = (
        per_person.groupBy("yr", "clean_email")
        .agg(*[F.max(n).alias(n) for n in ms])
        .groupBy("yr")
        .agg(*counts)
        .select(F.lit(rules.cohort_total_label).alias("country"), "yr", *ms)
    )
    return by_country.select("country", "yr", *ms).unionByName(total)


def cohort_grid(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every listed country and the total, for every cohort year; zeros where empty, with rates."""
    cells = cohort_cells(leads, rules)
    spark = leads.sparkSession
    axes = (
        spark.range(1)
        .select(F.explode(F.array(*[F.lit(c) for c in (*rules.cohort_countries, rules.cohort_total_label)])).alias("country"))
        .select("country", F.explode(F.array(*[F.lit(y) for y in rules.cohort_years])).alias("yr"))
    )
    counts = _count_cols(rules)
    dense = axes.join(cells, ["country", "yr"], "left").select(
        "country", "yr", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )
    rates = [ratio(F.col(f"convs_{n}d"), F.col("leads"), 100, 1).alias(f"rate_{n}d") for n in rules.cohort_horizons]
    return dense.select("*", *rates)


def report_sheet(grid: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The cohort grid as display text: a row per metric and year, a column per country and one for the total.

    Conversion cells read ``12 (4.5%)``; the rate is rounded once, in whole
    numbers, with halves to even. A dash stands where there were no leads at all.
    """
    tenths, rest = F.expr("n * 1000 div leads"), F.col("n") * 1000 % F.col("leads")
    up = (2 * rest > F.col("leads")) | ((2 * rest == F.col("leads")) & (tenths % 2 == 1))
    rounded = tenths + up.cast("long")
    rate = F.concat(F.expr("n || ' ('"), F.format_string("%d.%d%%)", F.floor(rounded / 10), rounded % 10))
    cell = (
        F.when(F.col("metric") == "Leads", F.col("n").cast("string"))
        .when(F.col("leads") == 0, F.lit("—"))
        .otherwise(rate)
    )
    metrics = {"Leads": "leads", **{f"{d}d Convs": f"convs_{d}d" for d in rules.cohort_horizons}}
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(c).alias("n")) for m, c in metrics.items()])
    long = grid.select("country", "yr", "leads", F.explode(cells).alias("c")).select("country", "yr", "leads", "c.*")
    countries = (*rules.cohort_countries, rules.cohort_total_label)
    return long.withColumn("cell", cell).groupBy("metric", "yr").agg(
        *[F.max(F.when(F.col("country") == c, F.col("cell"))).alias(c.lower().replace(" ", "_")) for c in countries]
    )


def maturity_counts(leads: DataFrame, as_of: date | str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per country and year, people with a row whose conversion window of N days closed by ``as_of``."""
    df = cohort_leads(leads, rules).where(F.col("country").isin(*rules.cohort_countries))
    created = dates.parse_crm_date("created_text")
    cutoff = F.lit(str(as_of)).cast("date")
    measures = {"leads": F.lit(True)}
    for n in rules.cohort_horizons:
        measures[f"mature_{n}d"] = F.date_add(created, n) <= cutoff
    out = count_identities(df, ["country", "yr"], "clean_email", measures)
    return out.select("country", "yr", *measures)


def lag_quantiles(leads: DataFrame, rules: Rules = DEFAULT_RULES, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 90th-percentile conversion lag per country (mergeable sketches).

    ``percentile_approx`` keeps a quantile summary per group whose rank error
    is at most ``n / accuracy``: 0.1% at the default, ten times inside a 1%
    rank tolerance, with a summary small enough to hold for every country in
    every task. No group is sorted and no lag list is collected.
    """
    lag = conversion_lag(rules)
    df = leads.where(flt.qualified_lead(rules)).select("country", lag.alias("lag")).where(F.col("lag") >= 0)
    return df.groupBy("country").agg(
        F.count("*").alias("n"),
        F.percentile_approx("lag", 0.5, accuracy).cast("int").alias("lag_p50"),
        F.percentile_approx("lag", 0.9, accuracy).cast("int").alias("lag_p90"),
    )


# ------------------------------------------------------------ named reports


def conversion_cohorts(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """30, 60 and 90-day conversion cohorts of the listed APAC countries by creation year."""
    return cohorts_by_country(tables_of(spark, root).leads(), rules)


def conversion_cohorts_total(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The same cohorts for the whole region, recounted (not a sum of countries)."""
    return cohorts_total(tables_of(spark, root).leads(), rules)


def conversion_cohort_matrix(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Dense country-and-total by year cohort grid with conversion rates."""
    return cohort_grid(tables_of(spark, root).leads(), rules)


def cohort_report_sheet(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The conversion cohorts as readers see them: metrics and years down, countries across."""
    return report_sheet(cohort_grid(tables_of(spark, root).leads(), rules), rules)


def cohort_maturity(
    spark: SparkSession, root: str, as_of: str = "2026-07-31", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Per cohort and horizon, how many people have had the full conversion window by ``as_of``."""
    return maturity_counts(tables_of(spark, root).leads(), as_of, rules)


def conversion_lag_quantiles(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Approximate median and 90th-percentile days to convert per country."""
    return lag_quantiles(tables_of(spark, root).leads(), rules)


# ------------------------------------------------------------ reference SQL (DuckDB)

CONVERSION_COHORTS_SQL = f"""
WITH {q.COHORT_BASE}
SELECT country, yr, {q.COHORT_COUNTS} FROM f WHERE country IN {q.COHORT_COUNTRIES} GROUP BY 1, 2
"""

CONVERSION_COHORTS_TOTAL_SQL = f"""
WITH {q.COHORT_BASE}
SELECT 'APAC Total' AS country, yr, {q.COHORT_COUNTS} FROM f GROUP BY 2
"""

CONVERSION_COHORT_MATRIX_SQL = f"""
WITH {q.COHORT_BASE},
cells AS (
  SELECT country, yr, {q.COHORT_COUNTS} FROM f WHERE country IN {q.COHORT_COUNTRIES} GROUP BY 1, 2
  UNION ALL
  SELECT 'APAC Total', yr, {q.COHORT_COUNTS} FROM f GROUP BY 2
),
axes AS (
  SELECT c.country, y.yr
  FROM (VALUES ('Vietnam'), ('Singapore'), ('Philippines'), ('Indonesia'), ('Malaysia'), ('Thailand'), ('APAC Total')) c(country),
       (VALUES ('2024'), ('2025'), ('2026')) y(yr)
),
d AS (
  SELECT a.country, a.yr, CAST(COALESCE(leads, 0) AS BIGINT) AS leads, CAST(COALESCE(convs_30d, 0) AS BIGINT) AS convs_30d,
         CAST(COALESCE(convs_60d, 0) AS BIGINT) AS convs_60d, CAST(COALESCE(convs_90d, 0) AS BIGINT) AS convs_90d
  FROM axes a LEFT JOIN cells c ON c.country = a.country AND c.yr = a.yr
)
SELECT *, {q.exact_ratio('convs_30d', 'leads', 100, 1)} AS rate_30d, {q.exact_ratio('convs_60d', 'leads', 100, 1)} AS rate_60d,
       {q.exact_ratio('convs_90d', 'leads', 100, 1)} AS rate_90d
FROM d
"""

_SHEET_CELL = """CASE WHEN metric = 'Leads' THEN CAST(n AS VARCHAR) WHEN leads = 0 THEN '—'
  ELSE n || ' (' || CAST(round_even(CAST(n * 100 AS DECIMAL(18, 4)) / leads, 1) AS DECIMAL(18, 1)) || '%)' END"""

COHORT_REPORT_SHEET_SQL = f"""
WITH grid AS ({CONVERSION_COHORT_MATRIX_SQL}),
l AS (
  SELECT country, yr, leads, 'Leads' AS metric, leads AS n FROM grid
  UNION ALL SELECT country, yr, leads, '30d Convs', convs_30d FROM grid
  UNION ALL SELECT country, yr, leads, '60d Convs', convs_60d FROM grid
  UNION ALL SELECT country, yr, leads, '90d Convs', convs_90d FROM grid
),
c AS (SELECT country, yr, metric, {_SHEET_CELL} AS cell FROM l)
SELECT metric, yr, max(cell) FILTER (country = 'Vietnam') AS vietnam, max(cell) FILTER (country = 'Singapore') AS singapore,
  max(cell) FILTER (country = 'Philippines') AS philippines, max(cell) FILTER (country = 'Indonesia') AS indonesia,
  max(cell) FILTER (country = 'Malaysia') AS malaysia, max(cell) FILTER (country = 'Thailand') AS thailand,
  max(cell) FILTER (country = 'APAC Total') AS apac_total
FROM c GROUP BY ALL
"""

COHORT_MATURITY_SQL = f"""
WITH {q.COHORT_BASE}
SELECT country, yr, CAST(COUNT(DISTINCT e) AS BIGINT) AS leads,
  CAST(COUNT(DISTINCT CASE WHEN {q.parsed('Created_Time')} + INTERVAL 30 DAY <= DATE '2026-07-31' THEN e END) AS BIGINT) AS mature_30d,
  CAST(COUNT(DISTINCT CASE WHEN {q.parsed('Created_Time')} + INTERVAL 60 DAY <= DATE '2026-07-31' THEN e END) AS BIGINT) AS mature_60d,
  CAST(COUNT(DISTINCT CASE WHEN {q.parsed('Created_Time')} + INTERVAL 90 DAY <= DATE '2026-07-31' THEN e END) AS BIGINT) AS mature_90d
FROM f WHERE country IN {q.COHORT_COUNTRIES} GROUP BY 1, 2
"""

REFERENCE_SQL = {
    "conversion_cohorts": CONVERSION_COHORTS_SQL,
    "conversion_cohorts_total": CONVERSION_COHORTS_TOTAL_SQL,
    "conversion_cohort_matrix": CONVERSION_COHORT_MATRIX_SQL,
    "cohort_report_sheet": COHORT_REPORT_SHEET_SQL,
    "cohort_maturity": COHORT_MATURITY_SQL,
}
