"""Data-quality audits of the source tables and cross-checks between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.functions import dates
from leadscope.functions.classify import is_non_brand
from leadscope.functions.text import resolve_source
from leadscope.operators import filters as flt
from leadscope.operators.measures import count_identities, ratio, round_whole
from leadscope.plans import sqlparts as q
from leadscope.plans.cohorts import conversion_lag
from leadscope.rules import DEFAULT_RULES, Rules
from leadscope.sources.tables import flag, tables_of


def source_column_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per month, how the channel is filled across the old and new source column names."""
    themes = tables_of(spark, root).themes()
    p, f = F.col("source_primary"), F.col("source_fallback")
    unresolved = (p.isNull() & f.isNull()) | (p == "")
    return themes.groupBy(dates.iso_month_key("date_text").alias("ym")).agg(
        F.count("*").alias("rows"),
        F.count(p).alias("primary"),
        F.count(F.when(p.isNull() & f.isNotNull(), 1)).alias("fallback_only"),
        F.count(F.when(p == "", 1)).alias("empty_primary"),
        F.count(F.when(p.isNull() & f.isNull(), 1)).alias("neither"),
        F.coalesce(F.sum(F.when(unresolved, F.col("cost_usd"))), F.lit(0).cast("decimal(28,2)"))
        .cast("decimal(28,2)")
        .alias("cost_unresolved"),
    )


def duplicate_spend_audit(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Size of the known duplicate spend by month and product, flagged where the scorecard excludes it."""
    themes = tables_of(spark, root).themes()
    months = rules.duplicate_spend_months()
    ym = dates.iso_month_key("date_text")
    df = themes.where(
        ym.isin(*months)
        & is_non_brand("theme", rules)
        & resolve_source("source_primary", "source_fallback").isin(*rules.paid_channels)
    )
    out = df.groupBy(ym.alias("ym"), "product").agg(F.sum("cost_usd").alias("spend_usd"))
    product = F.col("product")
    excluded = product.isNull() | product.isin(*rules.duplicate_spend_products)
    return out.select("ym", "product", "spend_usd", F.coalesce(excluded, F.lit(False)).alias("excluded"))


def attributed_rate(leads: DataFrame, themes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """CRM paid conversions over spend-table attributed leads per country and year."""
    crm = leads.where(
        flt.qualified_lead(rules)
        & F.col("channel").isin(*rules.paid_channels)
        & is_non_brand("theme", rules)
        & flt.search_campaign(rules)
        & flt.lead_years(rules)
    ).select("country", dates.crm_year("created_text").alias("yr"), "email", "conversion_status")
    convs = count_identities(crm, ["country", "yr"], "email", {"convs": flt.converted(rules)})
    spend = themes.where(
        (F.col("lead_type") == rules.lead_type)
        & resolve_source("source_primary", "source_fallback").isin(*rules.paid_channels)
        & is_non_brand("theme", rules)
        & flt.theme_years(rules)
    )
    attributed = spend.groupBy("country", dates.iso_year("date_text").alias("yr")).agg(
        round_whole(F.sum("attributed_leads")).alias("attributed")
    )
    j = convs.alias("c").join(
        attributed.alias("a"),
        F.col("c.country").eqNullSafe(F.col("a.country")) & (F.col("c.yr") == F.col("a.yr")),
        "full",
    )
    c = F.coalesce(F.col("c.convs"), F.lit(0)).cast("bigint")
    a = F.coalesce(F.col("a.attributed"), F.lit(0)).cast("bigint")
    return j.select(
        F.coalesce(F.col("c.country"), F.col("a.country")).alias("country"),
        F.coalesce(F.col("c.yr"), F.col("a.yr")).alias("yr"),
        c.alias("convs"),
        a.alias("attributed"),
        ratio(c, a, 100, 1).alias("rate_pct"),
    )


def attributed_conversion_rate(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """CRM paid-search conversions divided by spend-table attributed leads, per country and year."""
    t = tables_of(spark, root)
    return attributed_rate(t.leads(), t.themes(), rules)


def spend_per_conversion(leads: DataFrame, themes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """USD paid-search spend per CRM paid-search conversion, per campaign country and year.

    Both fact tables are aggregated on their own (distinct converters per
    country and year; exact spend per country and year) and only the small
    results are joined, NULL country included.
    """
    crm = leads.where(
        flt.qualified_lead(rules)
        & F.col("channel").isin(*rules.paid_channels)
        & flt.search_campaign(rules)
        & flt.lead_years(rules)
    ).select("country", dates.crm_year("created_text").alias("yr"), "email", "conversion_status")
    convs = count_identities(crm, ["country", "yr"], "email", {"convs": flt.converted(rules)})
    spend = themes.where(
        (F.col("lead_type") == rules.lead_type)
        & resolve_source("source_primary", "source_fallback").isin(*rules.paid_channels)
        & flt.theme_years(rules)
    ).groupBy("country", dates.iso_year("date_text").alias("yr")).agg(
        F.sum("cost_usd").cast("decimal(28,2)").alias("spend_usd")
    )
    j = convs.alias("c").join(
        spend.alias("s"), F.col("c.country").eqNullSafe(F.col("s.country")) & (F.col("c.yr") == F.col("s.yr")), "full"
    )
    c = F.coalesce(F.col("c.convs"), F.lit(0)).cast("bigint")
    sp = F.coalesce(F.col("s.spend_usd"), F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)")
    return j.select(
        F.coalesce(F.col("c.country"), F.col("s.country")).alias("country"),
        F.coalesce(F.col("c.yr"), F.col("s.yr")).alias("yr"),
        sp.alias("spend_usd"),
        c.alias("convs"),
        ratio(sp, c.cast("decimal(20,0)"), 1, 2, decimal_inputs=True).alias("cost_per_conv_usd"),
    )


def cost_per_conversion(spark: SparkSession, root, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """USD paid-search spend per CRM paid-search conversion, per campaign country and year."""
    t = tables_of(spark, root)
    return spend_per_conversion(t.leads(), t.themes(), rules)


PROFILE_FLAGS = ("no_email", "bad_created", "converted_no_date", "negative_lag", "qualified")


def quality_profile(exports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: repeats, superseded states, missing identities, bad dates and hygiene outcomes.

    The export log is read once. Each row's outcomes become bits of a number, so all three groupings (copies of an
    export, exports of a lead, leads) stay numeric and are combined before each shuffle. Rows with one lead id and
    export time are copies of each other.
    """
    created = dates.parse_crm_date("created_text")
    conv = flt.converted(rules)
    found = dict(zip(PROFILE_FLAGS, (
        F.col("email").isNull(),
        created.isNull(),
        conv & dates.parse_crm_date("conversion_text").isNull(),
        conversion_lag(rules) < 0,
        flt.qualified_lead(rules),
    ), strict=True))
    bits = sum((F.when(cond, 1 << i).otherwise(0) for i, cond in enumerate(found.values())), F.lit(0))
    at = F.coalesce("modified_at", F.lit("0001-01-01").cast("timestamp"))
    states = exports.select("lead_id", at.alias("at"), bits.alias("bits")).groupBy("lead_id", "at").agg(
        F.count("*").alias("copies"), F.max("bits").alias("bits")
    )
    leads = states.groupBy("lead_id").agg(
        F.sum("copies").alias("copies"), F.count("*").alias("states"), F.max_by("bits", "at").alias("bits")
    )

    def total(name: str):
        return F.coalesce(F.sum(name), F.lit(0)).cast("bigint")

    return leads.agg(
        total("copies").alias("rows"),
        (total("copies") - total("states")).alias("exact_repeats"),
        F.count("*").cast("bigint").alias("ids"),
        (total("states") - F.count("*")).cast("bigint").alias("superseded"),
        *[F.count(F.when(F.col("bits").bitwiseAND(1 << i) != 0, 1)).alias(name) for i, name in enumerate(found)],
    )


def lead_quality_profile(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One-row data-quality profile of the lead export table."""
    return quality_profile(tables_of(spark, root).lead_exports(), rules)


IDENTITY_KEYS = ("email", "clean_email", "email_folded")


def identity_comparison(leads: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Qualified lead counts per country under each identity key, in one shuffle.

    Every row emits a (key kind, key) pair per personal identity and one for its lead id. Leads have one row per id, so
    that last pair carries no key: it is only counted, and each task sends one row per country for it.
    """
    df = leads.where(flt.qualified_lead(rules) & flt.lead_years(rules))
    keys = F.array(
        F.struct(F.lit("id").alias("kind"), F.lit(None).cast("string").alias("key")),
        F.struct(F.lit("email").alias("kind"), F.col("email").alias("key")),
        F.struct(F.lit("clean_email").alias("kind"), F.col("clean_email").alias("key")),
        F.struct(F.lit("email_folded").alias("kind"), F.lower(F.trim(F.col("email"))).alias("key")),
    )
    counted = df.select(
        F.lower(F.col("country")).alias("country"), flag(flt.converted(rules)).alias("conv"), F.explode(keys).alias("k")
    ).groupBy("country", "k.kind", "k.key").agg(F.count("*").alias("n"), F.sum("conv").alias("convs"))
    by_id, known = F.col("kind") == "id", F.col("key").isNotNull()

    def total(value):
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    def people(kind: str, cond=F.lit(True)):
        return F.count(F.when((F.col("kind") == kind) & known & cond, 1))

    return counted.groupBy("country").agg(
        total(F.when(by_id, F.col("n"))).alias("by_id"),
        *[people(k).alias(f"by_{k}") for k in IDENTITY_KEYS],
        total(F.when(by_id, F.col("convs"))).alias("conv_by_id"),
        *[people(k, F.col("convs") > 0).alias(f"conv_by_{k}") for k in IDENTITY_KEYS],
    )


def identity_key_comparison(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Qualified lead counts per country under each of the identity keys the reports use."""
    return identity_comparison(tables_of(spark, root).leads(), rules)


def late_conversions(exports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per creation month of the newest export, ids converted only in a later export, and reverted ids."""
    per_id = exports.groupBy("lead_id").agg(
        F.min_by("conversion_status", "modified_at").alias("first_status"),
        F.max_by("conversion_status", "modified_at").alias("last_status"),
        F.max_by("created_text", "modified_at").alias("created_text"),
    )
    first_conv = F.coalesce(F.col("first_status") == rules.converted, F.lit(False))
    last_conv = F.coalesce(F.col("last_status") == rules.converted, F.lit(False))
    return per_id.groupBy(dates.crm_month_key("created_text").alias("ym")).agg(
        F.count("*").alias("ids"),
        F.count(F.when(~first_conv & last_conv, 1)).alias("late_converted"),
        F.count(F.when(first_conv & ~last_conv, 1)).alias("reverted"),
    )


def late_conversion_audit(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per creation month, leads whose conversion arrived in a later export than their first one."""
    return late_conversions(tables_of(spark, root).lead_exports(), rules)


def brand_variant_audit(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Themes that speak of the brand but aren't on the brand list, with the spend and leads they count as non-brand."""
    t = tables_of(spark, root)
    variant = F.lower("theme").contains("brand") & is_non_brand("theme", rules)
    listed = F.col("lead_type") == rules.lead_type
    spend = t.themes().where(variant).groupBy("theme").agg(
        F.sum(F.when(listed, F.col("cost_usd"))).alias("spend_usd"),
        F.sum(F.when(listed, F.col("attributed_leads"))).alias("attributed_leads"),
    )
    people = count_identities(t.leads().where(variant), ["theme"], "email", {"crm_leads": flt.qualified_lead(rules)})
    return spend.join(people, "theme", "full").select(
        "theme",
        *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(28,2)").alias(c) for c in ("spend_usd", "attributed_leads")],
        F.coalesce("crm_leads", F.lit(0)).alias("crm_leads"),
    )


# ------------------------------------------------------------ reference SQL (DuckDB)

SOURCE_COLUMN_DRIFT_SQL = f"""
WITH {q.DISTINCT_THEMES}
SELECT substr(Date, 1, 7) AS ym, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE Source_Medium IS NOT NULL) AS BIGINT) AS "primary",
  CAST(count(*) FILTER (WHERE Source_Medium IS NULL AND Source___Medium IS NOT NULL) AS BIGINT) AS fallback_only,
  CAST(count(*) FILTER (WHERE Source_Medium = '') AS BIGINT) AS empty_primary,
  CAST(count(*) FILTER (WHERE Source_Medium IS NULL AND Source___Medium IS NULL) AS BIGINT) AS neither,
  CAST(COALESCE(sum(Cost) FILTER (WHERE (Source_Medium IS NULL AND Source___Medium IS NULL) OR Source_Medium = ''), 0)
       AS DECIMAL(28, 2)) AS cost_unresolved
FROM dth GROUP BY 1
"""

DUPLICATE_SPEND_AUDIT_SQL = f"""
WITH {q.DISTINCT_THEMES}
SELECT substr(Date, 1, 7) AS ym, Product AS product, CAST(sum(Cost) AS DECIMAL(28, 2)) AS spend_usd,
       (Product IS NULL OR Product IN ('ELA', 'LOG360', 'LOG360CLOUD')) AS excluded
FROM dth
WHERE substr(Date, 1, 7) BETWEEN '2026-01' AND '2026-06' AND {q.NON_BRAND_THEME} AND {q.CHANNEL} IN {q.PAID}
GROUP BY 1, 2
"""

ATTRIBUTED_CONVERSION_RATE_SQL = f"""
WITH {q.CURRENT_LEADS}, {q.DISTINCT_THEMES},
c AS (
  SELECT COMMON_COUNTRY_NAME AS country, substr(Created_Time, 8, 4) AS yr,
         COUNT(DISTINCT CASE WHEN {q.CONVERTED} THEN Email END) AS convs
  FROM cur WHERE {q.PAID_LEAD} AND {q.LEAD_YEARS} GROUP BY 1, 2
),
a AS (
  SELECT CampaignCountry AS country, substr(Date, 1, 4) AS yr, {q.rounded('Valid_Sales_Leads_First_Source')} AS attributed
  FROM dth WHERE Lead_Type = 'All Leads' AND {q.CHANNEL} IN {q.PAID} AND {q.NON_BRAND_THEME} AND {q.THEME_YEARS}
  GROUP BY 1, 2
),
j AS (
  SELECT COALESCE(c.country, a.country) AS country, COALESCE(c.yr, a.yr) AS yr,
         CAST(COALESCE(c.convs, 0) AS BIGINT) AS convs, CAST(COALESCE(a.attributed, 0) AS BIGINT) AS attributed
  FROM c FULL OUTER JOIN a ON c.country IS NOT DISTINCT FROM a.country AND c.yr = a.yr
)
SELECT *, {q.exact_ratio('convs', 'attributed', 100, 1)} AS rate_pct FROM j
"""

LEAD_QUALITY_PROFILE_SQL = f"""
WITH {q.CURRENT_LEADS},
d AS (SELECT DISTINCT * FROM leads)
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM leads) AS rows,
  (SELECT CAST(count(*) AS BIGINT) FROM leads) - (SELECT count(*) FROM d) AS exact_repeats,
  (SELECT CAST(count(DISTINCT ID) AS BIGINT) FROM leads) AS ids,
  (SELECT count(*) FROM (SELECT DISTINCT ID, Modified_Time FROM leads)) - (SELECT count(DISTINCT ID) FROM leads) AS superseded,
  CAST(count(*) FILTER (WHERE Email IS NULL) AS BIGINT) AS no_email,
  CAST(count(*) FILTER (WHERE {q.parsed('Created_Time')} IS NULL) AS BIGINT) AS bad_created,
  CAST(count(*) FILTER (WHERE {q.CONVERTED} AND {q.parsed('ConversionDate')} IS NULL) AS BIGINT) AS converted_no_date,
  CAST(count(*) FILTER (WHERE {q.CONVERTED} AND {q.parsed('ConversionDate')} < {q.parsed('Created_Time')}) AS BIGINT)
    AS negative_lag,
  CAST(count(*) FILTER (WHERE {q.QUALIFIED}) AS BIGINT) AS qualified
FROM cur
"""

IDENTITY_KEY_COMPARISON_SQL = f"""
WITH {q.CURRENT_LEADS}
SELECT lower(COMMON_COUNTRY_NAME) AS country,
  CAST(COUNT(DISTINCT ID) AS BIGINT) AS by_id,
  CAST(COUNT(DISTINCT Email) AS BIGINT) AS by_email,
  CAST(COUNT(DISTINCT NON_JUNK_EMAIL) AS BIGINT) AS by_clean_email,
  CAST(COUNT(DISTINCT lower(trim(Email))) AS BIGINT) AS by_email_folded,
  CAST(COUNT(DISTINCT CASE WHEN {q.CONVERTED} THEN ID END) AS BIGINT) AS conv_by_id,
  CAST(COUNT(DISTINCT CASE WHEN {q.CONVERTED} THEN Email END) AS BIGINT) AS conv_by_email,
  CAST(COUNT(DISTINCT CASE WHEN {q.CONVERTED} THEN NON_JUNK_EMAIL END) AS BIGINT) AS conv_by_clean_email,
  CAST(COUNT(DISTINCT CASE WHEN {q.CONVERTED} THEN lower(trim(Email)) END) AS BIGINT) AS conv_by_email_folded
FROM cur WHERE {q.QUALIFIED} AND {q.LEAD_YEARS}
GROUP BY 1
"""

LATE_CONVERSION_AUDIT_SQL = f"""
WITH firsts AS (
  SELECT ID, Conversion AS first_status FROM leads
  QUALIFY row_number() OVER (PARTITION BY ID ORDER BY Modified_Time ASC) = 1
),
lasts AS (
  SELECT ID, Conversion AS last_status, Created_Time FROM leads
  QUALIFY row_number() OVER (PARTITION BY ID ORDER BY Modified_Time DESC) = 1
)
SELECT {q.crm_ym('l.Created_Time')} AS ym, CAST(count(*) AS BIGINT) AS ids,
  CAST(count(*) FILTER (WHERE f.first_status IS DISTINCT FROM 'converted' AND l.last_status = 'converted') AS BIGINT)
    AS late_converted,
  CAST(count(*) FILTER (WHERE f.first_status = 'converted' AND l.last_status IS DISTINCT FROM 'converted') AS BIGINT)
    AS reverted
FROM firsts f JOIN lasts l USING (ID)
GROUP BY 1
"""

COST_PER_CONVERSION_SQL = f"""
WITH {q.CURRENT_LEADS}, {q.DISTINCT_THEMES},
c AS (
  SELECT COMMON_COUNTRY_NAME AS country, substr(Created_Time, 8, 4) AS yr,
         COUNT(DISTINCT CASE WHEN {q.CONVERTED} THEN Email END) AS convs
  FROM cur WHERE {q.QUALIFIED} AND FIRST_SRC_GRP IN {q.PAID} AND {q.SEARCH_TYPE} AND {q.LEAD_YEARS} GROUP BY 1, 2
),
s AS (
  SELECT CampaignCountry AS country, substr(Date, 1, 4) AS yr, sum(Cost) AS spend
  FROM dth WHERE Lead_Type = 'All Leads' AND {q.CHANNEL} IN {q.PAID} AND {q.THEME_YEARS} GROUP BY 1, 2
),
j AS (
  SELECT COALESCE(c.country, s.country) AS country, COALESCE(c.yr, s.yr) AS yr,
         CAST(COALESCE(s.spend, 0) AS DECIMAL(28, 2)) AS spend_usd, CAST(COALESCE(c.convs, 0) AS BIGINT) AS convs
  FROM c FULL OUTER JOIN s ON c.country IS NOT DISTINCT FROM s.country AND c.yr = s.yr
)
SELECT *, {q.exact_ratio('spend_usd * 100', 'convs * 100', 1, 2)} AS cost_per_conv_usd FROM j
"""

BRAND_VARIANT_AUDIT_SQL = f"""
WITH {q.CURRENT_LEADS}, {q.DISTINCT_THEMES},
v AS (
  SELECT theme FROM (SELECT Theme AS theme FROM themes UNION SELECT FIRST_SRC_THEME FROM cur)
  WHERE theme ILIKE '%brand%' AND theme NOT IN {q.BRAND}
),
s AS (
  SELECT Theme AS theme, sum(Cost) AS c, sum(Valid_Sales_Leads_First_Source) AS n
  FROM dth WHERE Lead_Type = 'All Leads' GROUP BY 1
),
l AS (SELECT FIRST_SRC_THEME AS theme, COUNT(DISTINCT Email) AS n FROM cur WHERE {q.QUALIFIED} GROUP BY 1)
SELECT v.theme, CAST(COALESCE(s.c, 0) AS DECIMAL(28, 2)) AS spend_usd,
       CAST(COALESCE(s.n, 0) AS DECIMAL(28, 2)) AS attributed_leads, COALESCE(l.n, 0) AS crm_leads
FROM v LEFT JOIN s ON s.theme = v.theme LEFT JOIN l ON l.theme = v.theme
"""

REFERENCE_SQL = {
    "brand_variant_audit": BRAND_VARIANT_AUDIT_SQL,
    "cost_per_conversion": COST_PER_CONVERSION_SQL,
    "source_column_drift": SOURCE_COLUMN_DRIFT_SQL,
    "duplicate_spend_audit": DUPLICATE_SPEND_AUDIT_SQL,
    "attributed_conversion_rate": ATTRIBUTED_CONVERSION_RATE_SQL,
    "lead_quality_profile": LEAD_QUALITY_PROFILE_SQL,
    "identity_key_comparison": IDENTITY_KEY_COMPARISON_SQL,
    "late_conversion_audit": LATE_CONVERSION_AUDIT_SQL,
}
