"""Search-term and impression-share reports of the ad platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.operators.measures import round_whole
from leadscope.rules import DEFAULT_RULES, Rules
from leadscope.sources.tables import distinct_rows, read_source


def search_term_performance(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Clicks, spend and attributed leads per search term and keyword theme.

    ``wasted`` marks terms that cost money and brought no lead; ``brand_flag`` tells the advertiser's brand themes from
    look-alikes that merely contain the word.
    """
    term = F.trim(F.regexp_replace(F.lower("search_term"), "[ \\t]+", " "))
    themes = read_source(spark, root, "ad_group_themes").select("ad_group_id", "theme")
    sums = (
        distinct_rows(read_source(spark, root, "search_terms"))
        .groupBy(term.alias("term"), "ad_group_id")
        .agg(
            F.sum("metrics_clicks").alias("clicks"),
            F.sum("metrics_impressions").alias("impressions"),
            F.sum("metrics_cost_micros").alias("micros"),
            F.sum("attributed_leads").alias("leads"),
            F.min("segments_date").alias("first_date"),
        )
        .join(themes, "ad_group_id", "left")
        .groupBy("term", "theme")
        .agg(*(F.sum(c).alias(c) for c in ("clicks", "impressions", "micros", "leads")), F.min("first_date").alias("first_date"))
    )
    brand = F.when(F.col("theme").isin(*rules.brand_themes), "Brand").when(F.lower("theme").contains("brand"), "Look-alike")
    return sums.select(
        "term",
        "theme",
        "clicks",
        "impressions",
        round_whole(F.col("micros").cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(10,0)")).alias("spend_inr"),
        F.col("leads").cast("decimal(28,2)").alias("leads"),
        "first_date",
        ((F.col("micros") > 0) & (F.col("leads") == 0)).alias("wasted"),
        brand.otherwise("Non-Brand").alias("brand_flag"),
    )


def impression_share_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly search impression share per campaign country, and the shares lost to budget and to ad rank, in percent.

    Each row weighs by the impressions its ads were eligible for.
    """
    share = F.col("metrics_search_impression_share").cast("double")
    countries = read_source(spark, root, "campaign_countries").select("campaign_id", "country")
    rows = distinct_rows(read_source(spark, root, "impression_share")).where(share > 0)
    rows = rows.withColumn("eligible", F.col("metrics_impressions") / share).join(countries, "campaign_id", "left")

    def lost(name: str) -> F.Column:
        part = F.col(f"metrics_search_{name}_lost_impression_share").cast("double")
        weight = F.sum(F.when(part.isNotNull(), F.col("eligible")))
        return F.when(weight != 0, 100 * F.sum(part * F.col("eligible")) / weight)

    total = F.sum("eligible")
    return rows.groupBy(F.date_format("segments_date", "yyyy-MM").alias("ym"), "country").agg(
        F.sum("metrics_impressions").alias("impressions"),
        F.when(total != 0, 100 * F.sum("metrics_impressions") / total).alias("share_pct"),
        lost("budget").alias("lost_budget_pct"),
        lost("rank").alias("lost_rank_pct"),
    )


SEARCH_TERM_PERFORMANCE_SQL = """
SELECT trim(regexp_replace(lower(search_term), '[ \t]+', ' ', 'g')) AS term, theme,
  CAST(sum(metrics_clicks) AS BIGINT) AS clicks, CAST(sum(metrics_impressions) AS BIGINT) AS impressions,
  CAST(round(CAST(sum(metrics_cost_micros) AS DECIMAL(38,6)) / 1000000) AS BIGINT) AS spend_inr,
  CAST(sum(attributed_leads) AS DECIMAL(28,2)) AS leads, min(segments_date) AS first_date,
  sum(metrics_cost_micros) > 0 AND sum(attributed_leads) = 0 AS wasted,
  CASE WHEN theme IN ('AD360 - Branding', 'AD360 Branding', 'Branding', 'Cloud Branding', 'cloud branding',
    'ELA - Branding', 'Log360 - Branding') THEN 'Brand' WHEN lower(theme) LIKE '%brand%' THEN 'Look-alike'
    ELSE 'Non-Brand' END AS brand_flag
FROM (SELECT DISTINCT * FROM search_terms) LEFT JOIN ad_group_themes USING (ad_group_id) GROUP BY 1, 2
"""
IMPRESSION_SHARE_TREND_SQL = """
WITH r AS (
  SELECT strftime(segments_date, '%Y-%m') AS ym, country, metrics_impressions AS i,
    metrics_impressions / CAST(metrics_search_impression_share AS DOUBLE) AS e,
    CAST(metrics_search_budget_lost_impression_share AS DOUBLE) AS b,
    CAST(metrics_search_rank_lost_impression_share AS DOUBLE) AS k
  FROM (SELECT DISTINCT * FROM impression_share) LEFT JOIN campaign_countries USING (campaign_id)
  WHERE metrics_search_impression_share > 0)
SELECT ym, country, CAST(sum(i) AS BIGINT) AS impressions, 100 * sum(i) / nullif(sum(e), 0) AS share_pct,
  100 * sum(b * e) / nullif(sum(e) FILTER (b IS NOT NULL), 0) AS lost_budget_pct,
  100 * sum(k * e) / nullif(sum(e) FILTER (k IS NOT NULL), 0) AS lost_rank_pct
FROM r GROUP BY 1, 2
"""
REFERENCE_SQL = {
    "search_term_performance": SEARCH_TERM_PERFORMANCE_SQL,
    "impression_share_trend": IMPRESSION_SHARE_TREND_SQL,
}
