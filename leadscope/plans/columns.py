"""Row-level derived tables: parsed dates, month keys, landing paths, theme labels, regions and lags.

Each is a projection of the current leads (or of every export for the date
table), computed as a table job so downstream reports can read the derived
columns instead of deriving them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.functions import dates
from leadscope.functions.classify import classify_family, classify_product, classify_subgroup
from leadscope.functions.text import is_local_page, url_path
from leadscope.operators import filters as flt
from leadscope.plans import sqlparts as q
from leadscope.plans.cohorts import conversion_lag
from leadscope.rules import DEFAULT_RULES, FAMILY_RULES, FIVE_RULES, SEVEN_RULES, SUBGROUP_RULES, Rules
from leadscope.sources.tables import tables_of


def lead_dates(exports: DataFrame) -> DataFrame:
    """Parsed creation and conversion dates for every distinct (id, export time)."""
    pairs = exports.select("lead_id", "modified_at", "created_text", "conversion_text").distinct()
    return pairs.select(
        F.col("lead_id").alias("ID"),
        F.col("modified_at").alias("Modified_Time"),
        dates.parse_crm_date("created_text").alias("created_date"),
        dates.parse_crm_date("conversion_text").alias("conversion_date"),
    )


def normalize_lead_dates(spark: SparkSession, root: str) -> DataFrame:
    """Parsed creation and conversion dates of every lead export row."""
    return lead_dates(tables_of(spark, root).lead_exports())


def month_keys(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return leads.select(
        F.col("lead_id").alias("ID"),
        dates.crm_year("created_text").alias("year"),
        dates.crm_month_key("created_text").alias("ym"),
        dates.lead_period("created_text", rules.periods).alias("period"),
    )


def lead_month_keys(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Text year and creation month keys of every current lead, without date validation."""
    return month_keys(tables_of(spark, root).leads(), rules)


def landing_paths(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return leads.where(F.col("landing_url").isNotNull()).select(
        F.col("lead_id").alias("ID"),
        url_path("landing_url").alias("url_path"),
        is_local_page("landing_url", rules.locale_prefixes).alias("is_local"),
    )


def canonical_landing_paths(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Canonical landing path and local-page flag of every current lead with a landing URL."""
    return landing_paths(tables_of(spark, root).leads(), rules)


def theme_labels(themes: DataFrame) -> DataFrame:
    """Product labels of each distinct theme under the three rule sets."""
    t = themes.select("theme").where(F.col("theme").isNotNull()).distinct()
    return t.select(
        "theme",
        classify_product("theme", SEVEN_RULES).alias("product7"),
        classify_product("theme", FIVE_RULES).alias("product5"),
        classify_family("theme").alias("family"),
        classify_subgroup("theme").alias("subgroup"),
    )


def classify_themes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct keyword theme seen in the lead table with its product, family and subgroup labels."""
    return theme_labels(tables_of(spark, root).lead_exports())


def lead_regions(leads: DataFrame, roster_countries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report region of each lead (NULL for unlisted countries) and whether its market is excluded."""
    rc = roster_countries.select("country", "region")
    c = F.col("country")
    return leads.select(F.col("lead_id").alias("ID"), "country").join(rc, "country", "left").select(
        "ID", "country", "region", F.when(c.isNotNull(), c.isin(*rules.excluded_markets)).alias("excluded")
    )


def assign_lead_regions(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The report region of every current lead from its country."""
    t = tables_of(spark, root)
    return lead_regions(t.leads(), t.roster_countries(), rules)


def conversion_lags(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    lag = F.when(flt.converted(rules), conversion_lag(rules).cast("int"))
    return leads.select(F.col("lead_id").alias("ID"), lag.alias("lag_days"))


def lead_conversion_lags(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Days from creation to conversion of every current lead; NULL unless converted (negative lags kept)."""
    return conversion_lags(tables_of(spark, root).leads(), rules)


# ------------------------------------------------------------ reference SQL (DuckDB)

NORMALIZE_LEAD_DATES_SQL = f"""
SELECT DISTINCT ID, Modified_Time, {q.parsed('Created_Time')} AS created_date, {q.parsed('ConversionDate')} AS conversion_date
FROM leads
"""

LEAD_MONTH_KEYS_SQL = f"""
WITH {q.CURRENT_LEADS}
SELECT ID, substr(Created_Time, 8, 4) AS year, {q.crm_ym()} AS ym, COALESCE({q.LEAD_PERIOD}, 'other') AS period FROM cur
"""

CANONICAL_LANDING_PATHS_SQL = f"""
WITH {q.CURRENT_LEADS}
SELECT ID,
  regexp_replace(NULLIF(regexp_extract(lower(FIRST_SRC_URL_CLEANED), '^/[^?#]*'), ''), '/$', '') AS url_path,
  {q.LOCAL_ANY} AS is_local
FROM cur WHERE FIRST_SRC_URL_CLEANED IS NOT NULL
"""

CLASSIFY_THEMES_SQL = f"""
SELECT theme,
  {q.product_case(SEVEN_RULES, 'theme')} AS product7,
  {q.product_case(FIVE_RULES, 'theme')} AS product5,
  {q.product_case(FAMILY_RULES, 'theme', "'OTHER'")} AS family,
  {q.product_case(SUBGROUP_RULES, 'theme', "'OTHER'")} AS subgroup
FROM (SELECT DISTINCT FIRST_SRC_THEME AS theme FROM leads WHERE FIRST_SRC_THEME IS NOT NULL)
"""

ASSIGN_LEAD_REGIONS_SQL = f"""
WITH {q.CURRENT_LEADS}
SELECT ID, COMMON_COUNTRY_NAME AS country, rc.region,
  CASE WHEN COMMON_COUNTRY_NAME IS NULL THEN NULL ELSE COMMON_COUNTRY_NAME IN {q.EXCLUDED} END AS excluded
FROM cur LEFT JOIN roster_countries rc ON rc.country = cur.COMMON_COUNTRY_NAME
"""

LEAD_CONVERSION_LAGS_SQL = f"""
WITH {q.CURRENT_LEADS}
SELECT ID, CASE WHEN {q.CONVERTED} THEN CAST(date_diff('day', {q.parsed('Created_Time')}, {q.parsed('ConversionDate')}) AS INTEGER) END AS lag_days
FROM cur
"""

REFERENCE_SQL = {
    "normalize_lead_dates": NORMALIZE_LEAD_DATES_SQL,
    "lead_month_keys": LEAD_MONTH_KEYS_SQL,
    "canonical_landing_paths": CANONICAL_LANDING_PATHS_SQL,
    "classify_themes": CLASSIFY_THEMES_SQL,
    "assign_lead_regions": ASSIGN_LEAD_REGIONS_SQL,
    "lead_conversion_lags": LEAD_CONVERSION_LAGS_SQL,
}
