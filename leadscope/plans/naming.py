"""Ad statistics under the names that campaigns and ad groups had on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.sources.tables import tables_of


def named_spans(snapshots: DataFrame, key: str, name: str) -> DataFrame:
    """The days on which each name was in force: key, name, ``since`` and ``until`` (exclusive; NULL while it lasts).

    A snapshot without a name says nothing. Successive snapshots with one name make one span, so the result
    has a row per rename, not per snapshot.
    """
    in_time = Window.partitionBy(key).orderBy("snapshot_date")
    seen = snapshots.where(F.col(name).isNotNull()).select(key, name, "snapshot_date").distinct()
    renamed = seen.withColumn("before", F.lag(name).over(in_time)).where(F.col("before").isNull() | (F.col("before") != F.col(name)))
    return renamed.select(key, name, F.col("snapshot_date").alias("since"), F.lead("snapshot_date").over(in_time).alias("until"))


def with_names_on_day(stats: DataFrame, snapshots: DataFrame, key: str, name: str) -> DataFrame:
    """``stats`` (with a ``date``) and the latest name known that day; NULL before the first one.

    Spans of one key don't overlap, so each row keeps its number. The join is on the key, with the day as a
    further condition: no row meets more than the few names of its own campaign or ad group.
    """
    spans = named_spans(snapshots, key, name).withColumnRenamed(key, "_key")
    now = (F.col(key) == F.col("_key")) & (F.col("date") >= F.col("since")) & (F.col("until").isNull() | (F.col("date") < F.col("until")))
    return stats.join(spans, now, "left").drop("_key", "since", "until")


def ad_names_on_day(spark: SparkSession, root) -> DataFrame:
    """Daily clicks, impressions and cost of every ad group, under the names in force that day.

    A rename leaves the days before it as they were, and so does any later snapshot.
    """
    t = tables_of(spark, root)
    daily = t.ad_stats().groupBy("date", "campaign_id", "ad_group_id").agg(
        *(F.sum(c).alias(c) for c in ("clicks", "impressions", "cost_micros"))
    )
    named = with_names_on_day(daily, t.campaigns(), "campaign_id", "campaign_name")
    named = with_names_on_day(named, t.ad_groups(), "ad_group_id", "ad_group_name")
    return named.select("date", "campaign_id", "ad_group_id", "campaign_name", "ad_group_name", "clicks", "impressions", "cost_micros")


AD_NAMES_ON_DAY_SQL = """
WITH s AS (
  SELECT segments_date AS date, campaign_id, ad_group_id, CAST(sum(metrics_clicks) AS BIGINT) AS clicks,
    CAST(sum(metrics_impressions) AS BIGINT) AS impressions, CAST(sum(metrics_cost_micros) AS BIGINT) AS cost_micros
  FROM (SELECT DISTINCT * FROM ad_stats) GROUP BY ALL),
c AS (
  SELECT date, s.campaign_id, max_by(campaign_name, snapshot_date) AS campaign_name
  FROM (SELECT DISTINCT date, campaign_id FROM s) s JOIN campaigns n
    ON n.campaign_id = s.campaign_id AND snapshot_date <= date AND campaign_name IS NOT NULL GROUP BY ALL),
g AS (
  SELECT date, s.ad_group_id, max_by(ad_group_name, snapshot_date) AS ad_group_name
  FROM (SELECT DISTINCT date, ad_group_id FROM s) s JOIN ad_groups n
    ON n.ad_group_id = s.ad_group_id AND snapshot_date <= date AND ad_group_name IS NOT NULL GROUP BY ALL)
SELECT date, campaign_id, ad_group_id, campaign_name, ad_group_name, clicks, impressions, cost_micros
FROM s LEFT JOIN c USING (date, campaign_id) LEFT JOIN g USING (date, ad_group_id)
"""
REFERENCE_SQL = {"ad_names_on_day": AD_NAMES_ON_DAY_SQL}
