"""Streaming roll-ups of the ad statistics and the spend table, with re-deliveries counted once.

Each micro-batch adds its rows to a row store partitioned by month, then
totals the distinct rows of the months it touched and replaces their totals.
Late rows count however late they are, and the stream itself keeps no state:
a batch reads only the months it touches, a repeated batch changes nothing,
and a stream started over existing totals, with a new checkpoint, continues them.

Months rather than days keep the number of files small when one delivery
restates a long history. ``<result>/rows`` holds the rows and ``<result>/totals`` the totals.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadscope.functions.dates import date_month_key, iso_month_key
from leadscope.sources.schemas import to_canonical
from leadscope.streaming.files import file_stream, start_batches

DAILY_SPEND_SCHEMA = "date date, campaign_id long, clicks long, impressions long, cost_micros long"
MONTHLY_SPEND_SCHEMA = "ym string, country string, spend_usd decimal(28,2), leads decimal(28,2)"


def daily_totals(stats: DataFrame) -> DataFrame:
    """Daily sums per campaign of (canonical) statistics rows."""
    return stats.groupBy("date", "campaign_id").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("impressions").alias("impressions"),
        F.sum("cost_micros").alias("cost_micros"),
    )


def monthly_totals(themes: DataFrame) -> DataFrame:
    """Monthly spend and attributed leads per campaign country of (canonical) spend rows."""
    return themes.groupBy(iso_month_key("date_text").alias("ym"), "country").agg(
        F.sum("cost_usd").cast("decimal(28,2)").alias("spend_usd"),
        F.sum("attributed_leads").cast("decimal(28,2)").alias("leads"),
    )


def touched_rows(batch: DataFrame, period: Column, store: str) -> DataFrame | None:
    """Add the batch to the row store; return all distinct rows of its periods, or None for an empty batch.

    The list of periods is bounded by the calendar. It reaches the scan as
    constants, so that only their folders are listed and read. An empty period
    and a missing one share a folder.
    """
    rows = batch.withColumn("period", period.cast("string"))
    periods = {row["period"] or None for row in rows.select("period").distinct().collect()}
    if not periods:
        return None
    rows.distinct().hint("rebalance", F.col("period")).write.mode("append").partitionBy("period").parquet(store)
    known = [p for p in periods if p is not None]
    touched = F.col("period").isin(*known) if known else F.lit(False)
    if None in periods:
        touched = touched | F.col("period").isNull()
    return batch.sparkSession.read.schema(rows.schema).parquet(store).where(touched).distinct()


def _start(
    stream: DataFrame, table: str, period: Column, totals: Callable[[DataFrame], DataFrame], total_period: Column,
    result: str, checkpoint: str, available_now: bool,
) -> StreamingQuery:
    def update(batch: DataFrame, epoch_id: int) -> None:
        rows = touched_rows(to_canonical(batch, table), period, f"{result}/rows")
        if rows is not None:
            found = totals(rows).withColumn("period", total_period)
            (
                found.hint("rebalance", F.col("period"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("period")
                .parquet(f"{result}/totals")
            )

    return start_batches(stream, update, checkpoint, available_now)


def start_daily_spend(
    spark: SparkSession, source_dir: str, result: str, checkpoint: str,
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Stream ad statistics files from ``source_dir`` into daily per-campaign totals at ``result``."""
    stream = file_stream(spark, "ad_stats", source_dir, max_files)
    month = date_month_key("date")
    return _start(stream, "ad_stats", month, daily_totals, month, result, checkpoint, available_now)


def read_daily_spend(spark: SparkSession, result: str) -> DataFrame:
    return spark.read.schema(DAILY_SPEND_SCHEMA).parquet(f"{result}/totals").drop("period")


def start_monthly_spend(
    spark: SparkSession, source_dir: str, result: str, checkpoint: str,
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Stream spend files from ``source_dir`` into monthly per-country totals at ``result``."""
    stream = file_stream(spark, "themes", source_dir, max_files)
    month = iso_month_key("date_text")
    return _start(stream, "themes", month, monthly_totals, F.col("ym"), result, checkpoint, available_now)


def read_monthly_spend(spark: SparkSession, result: str) -> DataFrame:
    return spark.read.schema(MONTHLY_SPEND_SCHEMA).parquet(f"{result}/totals").drop("period")
