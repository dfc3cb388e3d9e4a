"""Ad-platform statistics: monthly and daily roll-ups, click metrics, name dimensions and orphan audits.

Statistics are summed to (month, campaign, ad group) before any join, so the
joins against the name dimensions see one row per key, not one per day and
network. The dimensions never grow with the data; Spark broadcasts them when
their measured size is under the broadcast threshold and falls back to a
sort-merge join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.functions import dates
from leadscope.functions.text import name_key
from leadscope.operators import filters as flt
from leadscope.operators.frames import preaggregate_ad_stats, theme_name_pairs
from leadscope.operators.measures import click_metrics
from leadscope.plans import sqlparts as q
from leadscope.rules import DEFAULT_RULES, Rules
from leadscope.sources.tables import tables_of


def search_stats(stats: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return stats.where(flt.search_network_stats(rules))


def with_click_metrics(df: DataFrame) -> DataFrame:
    m = click_metrics(F.col("clicks"), F.col("impressions"), F.col("cost_micros"))
    return df.select("*", *[c.alias(n) for n, c in m.items()])


def name_keys(ad_groups: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Distinct (kind, id, name key) with the first and last snapshot holding that key."""
    c = campaigns.select(
        F.lit("campaign").alias("kind"), F.col("campaign_id").alias("id"), "campaign_name", "snapshot_date"
    ).withColumnRenamed("campaign_name", "name")
    g = ad_groups.select(
        F.lit("ad_group").alias("kind"), F.col("ad_group_id").alias("id"), "ad_group_name", "snapshot_date"
    ).withColumnRenamed("ad_group_name", "name")
    both = c.unionByName(g).where(F.col("name").isNotNull())
    return both.groupBy("kind", "id", name_key("name").alias("name_key")).agg(
        F.min("snapshot_date").alias("first_seen"), F.max("snapshot_date").alias("last_seen")
    )


def matching_ad_pairs(
    id_pairs: DataFrame, ad_groups: DataFrame, campaigns: DataFrame, name_pairs: DataFrame
) -> DataFrame:
    """The (campaign_id, ad_group_id) pairs, among ``id_pairs``, whose names match a (campaign, ad group) key pair.

    Any snapshot's name counts. Only distinct id pairs are expanded by their
    names, so a renamed campaign never multiplies the statistics.
    """
    ck = campaigns.where(F.col("campaign_name").isNotNull()).select(
        "campaign_id", name_key("campaign_name").alias("ck")
    ).distinct()
    gk = ad_groups.where(F.col("ad_group_name").isNotNull()).select(
        "ad_group_id", name_key("ad_group_name").alias("gk")
    ).distinct()
    named = id_pairs.join(ck, "campaign_id").join(gk, "ad_group_id")
    return named.join(name_pairs, ["ck", "gk"], "left_semi").select("campaign_id", "ad_group_id").distinct()


def ad_performance_by_month(
    stats: DataFrame,
    ad_groups: DataFrame,
    campaigns: DataFrame,
    themes: DataFrame,
    country: str = "Italy",
    product: str = "ADAP",
    channel: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    channel = channel or rules.google_paid
    per_key = preaggregate_ad_stats(search_stats(stats, rules))
    ids = per_key.select("campaign_id", "ad_group_id").distinct()
    ok = matching_ad_pairs(ids, ad_groups, campaigns, theme_name_pairs(themes, country, product, channel))
    kept = per_key.join(ok, ["campaign_id", "ad_group_id"], "left_semi")
    monthly = kept.groupBy("ym").agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"), F.sum("cost_micros").alias("cost_micros")
    )
    return with_click_metrics(monthly)


# ------------------------------------------------------------ named reports


def ad_stats_monthly(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly search-network clicks, impressions and cost micros per campaign and ad group."""
    out = preaggregate_ad_stats(search_stats(tables_of(spark, root).ad_stats(), rules))
    return out.select("ym", "campaign_id", "ad_group_id", "clicks", "impressions", "cost_micros")


def click_metrics_by_campaign(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Monthly search-network spend, cost per click and click-through rate per campaign."""
    stats = search_stats(tables_of(spark, root).ad_stats(), rules)
    monthly = stats.groupBy(dates.date_month_key("date").alias("ym"), "campaign_id").agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"), F.sum("cost_micros").alias("cost_micros")
    )
    return with_click_metrics(monthly).select(
        "ym", "campaign_id", "clicks", "impressions", "spend_inr", "avg_cpc_inr", "ctr_pct"
    )


def network_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Daily clicks, impressions, cost micros and active campaigns by ad network."""
    stats = tables_of(spark, root).ad_stats()
    return stats.groupBy("date", "network").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("cost_micros").alias("cost_micros"),
        F.count_distinct("campaign_id").alias("campaigns"),
    )


def ad_name_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """De-duplicated id to name-key dimensions of campaigns and ad groups across snapshots."""
    t = tables_of(spark, root)
    return name_keys(t.ad_groups(), t.campaigns()).select("kind", "id", "name_key", "first_seen", "last_seen")


def orphan_stats(stats: DataFrame, ad_groups: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per month, statistics whose ad group or campaign id is absent from the dimensions."""
    known_groups = ad_groups.select("ad_group_id").distinct().withColumn("group_known", F.lit(True))
    known_campaigns = campaigns.select("campaign_id").distinct().withColumn("campaign_known", F.lit(True))
    s = stats.join(known_groups, "ad_group_id", "left").join(known_campaigns, "campaign_id", "left")
    og = F.col("group_known").isNull()
    oc = F.col("campaign_known").isNull()
    out = s.groupBy(dates.date_month_key("date").alias("ym")).agg(
        F.sum(og.cast("bigint")).alias("orphan_group_rows"),
        F.sum(oc.cast("bigint")).alias("orphan_campaign_rows"),
        F.coalesce(F.sum(F.when(og | oc, F.col("cost_micros"))), F.lit(0)).cast("bigint").alias("orphan_cost_micros"),
        F.count_distinct(F.when(og, F.col("ad_group_id"))).alias("orphan_groups"),
    )
    return out.where((F.col("orphan_group_rows") > 0) | (F.col("orphan_campaign_rows") > 0))


def orphan_ad_stats_audit(spark: SparkSession, root: str) -> DataFrame:
    """Statistics whose ad group or campaign id has no row in the name dimensions, by month."""
    t = tables_of(spark, root)
    return orphan_stats(t.ad_stats(), t.ad_groups(), t.campaigns()).select(
        "ym", "orphan_group_rows", "orphan_campaign_rows", "orphan_cost_micros", "orphan_groups"
    )


def monthly_ad_performance(
    spark: SparkSession, root: str, country: str = "Italy", product: str = "ADAP", rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Monthly clicks, impressions, INR spend, CPC and CTR of the search ads one country's product themes use."""
    t = tables_of(spark, root)
    # Only distinct name pairs are read from the spend rows, so their exact repeats need no removal.
    out = ad_performance_by_month(t.ad_stats(), t.ad_groups(), t.campaigns(), t.theme_rows(), country, product, None, rules)
    return out.select("ym", "clicks", "impressions", "spend_inr", "avg_cpc_inr", "ctr_pct")


# ------------------------------------------------------------ reference SQL (DuckDB)

AD_STATS_MONTHLY_SQL = f"""
WITH {q.DISTINCT_STATS}
SELECT strftime(segments_date, '%Y-%m') AS ym, campaign_id, ad_group_id,
       CAST(sum(metrics_clicks) AS BIGINT) AS clicks, CAST(sum(metrics_impressions) AS BIGINT) AS impressions,
       CAST(sum(metrics_cost_micros) AS BIGINT) AS cost_micros
FROM dst WHERE {q.SEARCH_STATS} GROUP BY 1, 2, 3
"""

CLICK_METRICS_BY_CAMPAIGN_SQL = f"""
WITH {q.DISTINCT_STATS}
SELECT strftime(segments_date, '%Y-%m') AS ym, campaign_id,
       CAST(sum(metrics_clicks) AS BIGINT) AS clicks, CAST(sum(metrics_impressions) AS BIGINT) AS impressions,
       {q.click_metric_cols()}
FROM dst WHERE {q.SEARCH_STATS} GROUP BY 1, 2
"""

NETWORK_DAILY_STATS_SQL = f"""
WITH {q.DISTINCT_STATS}
SELECT segments_date AS date, segments_ad_network_type AS network,
       CAST(sum(metrics_clicks) AS BIGINT) AS clicks, CAST(sum(metrics_impressions) AS BIGINT) AS impressions,
       CAST(sum(metrics_cost_micros) AS BIGINT) AS cost_micros, CAST(COUNT(DISTINCT campaign_id) AS BIGINT) AS campaigns
FROM dst GROUP BY 1, 2
"""

AD_NAME_DIMENSIONS_SQL = f"""
WITH n AS (
  SELECT 'campaign' AS kind, campaign_id AS id, {q.name_key('campaign_name')} AS name_key, snapshot_date
  FROM campaigns WHERE campaign_name IS NOT NULL
  UNION ALL
  SELECT 'ad_group', ad_group_id, {q.name_key('ad_group_name')}, snapshot_date
  FROM ad_groups WHERE ad_group_name IS NOT NULL
)
SELECT kind, id, name_key, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen FROM n GROUP BY 1, 2, 3
"""

ORPHAN_AD_STATS_AUDIT_SQL = f"""
WITH {q.DISTINCT_STATS},
f AS (
  SELECT strftime(segments_date, '%Y-%m') AS ym, ad_group_id, metrics_cost_micros,
         ad_group_id NOT IN (SELECT ad_group_id FROM ad_groups) AS og,
         campaign_id NOT IN (SELECT campaign_id FROM campaigns) AS oc
  FROM dst
)
SELECT ym, CAST(count(*) FILTER (WHERE og) AS BIGINT) AS orphan_group_rows,
       CAST(count(*) FILTER (WHERE oc) AS BIGINT) AS orphan_campaign_rows,
       CAST(COALESCE(sum(metrics_cost_micros) FILTER (WHERE og OR oc), 0) AS BIGINT) AS orphan_cost_micros,
       CAST(COUNT(DISTINCT ad_group_id) FILTER (WHERE og) AS BIGINT) AS orphan_groups
FROM f GROUP BY ym HAVING count(*) FILTER (WHERE og OR oc) > 0
"""

MONTHLY_AD_PERFORMANCE_SQL = f"""
WITH {q.DISTINCT_STATS},
p AS (
  SELECT DISTINCT {q.name_key('CampaignName')} AS ck, {q.name_key('AdGroupName')} AS gk FROM themes
  WHERE CampaignCountry = 'Italy' AND Product = 'ADAP' AND {q.CHANNEL} = 'google / cpc'
),
ck AS (SELECT DISTINCT campaign_id, {q.name_key('campaign_name')} AS ck FROM campaigns WHERE campaign_name IS NOT NULL),
gk AS (SELECT DISTINCT ad_group_id, {q.name_key('ad_group_name')} AS gk FROM ad_groups WHERE ad_group_name IS NOT NULL),
ok AS (SELECT DISTINCT ck.campaign_id, gk.ad_group_id FROM ck JOIN p ON ck.ck = p.ck JOIN gk ON gk.gk = p.gk),
k AS (
  SELECT s.* FROM dst s
  WHERE {q.SEARCH_STATS}
    AND EXISTS (SELECT 1 FROM ok WHERE ok.campaign_id = s.campaign_id AND ok.ad_group_id = s.ad_group_id)
)
SELECT strftime(segments_date, '%Y-%m') AS ym, CAST(sum(metrics_clicks) AS BIGINT) AS clicks,
       CAST(sum(metrics_impressions) AS BIGINT) AS impressions, {q.click_metric_cols()}
FROM k GROUP BY 1
"""

REFERENCE_SQL = {
    "ad_stats_monthly": AD_STATS_MONTHLY_SQL,
    "click_metrics_by_campaign": CLICK_METRICS_BY_CAMPAIGN_SQL,
    "network_daily_stats": NETWORK_DAILY_STATS_SQL,
    "ad_name_dimensions": AD_NAME_DIMENSIONS_SQL,
    "orphan_ad_stats_audit": ORPHAN_AD_STATS_AUDIT_SQL,
    "monthly_ad_performance": MONTHLY_AD_PERFORMANCE_SQL,
}
