"""Streaming lead exports: a current-state table and a region-by-month funnel kept current.

Both queries read export files as they arrive and handle each micro-batch in
``foreachBatch``:

* the current state merges the batch into the snapshot table
  (:mod:`leadscope.sinks.snapshots`); a replayed batch brings nothing newer and
  changes nothing, a new checkpoint continues the table it finds, and late,
  older exports never win;
* the funnel merges the batch into such a table too and then recounts the months from it: one row per lead, only
  the columns it needs, and no older exports to sort out. A batch that stopped half-way merges nothing new when it is
  repeated, and counts again.
  A person whose newer export moves them to another month or region is thereby
  retracted from the old group. A month left without rows gets a marker row,
  because a dynamic overwrite with no rows would keep the stale partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from leadscope.functions import dates
from leadscope.operators import filters as flt
from leadscope.operators.measures import count_identities
from leadscope.rules import DEFAULT_RULES, Rules
from leadscope.sinks.snapshots import has_table, read_lead_snapshots, upsert_lead_snapshots
from leadscope.sources.schemas import to_canonical
from leadscope.streaming.files import file_stream, start_batches

FUNNEL_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("leads", T.LongType()),
        T.StructField("convs", T.LongType()),
        T.StructField("marker", T.BooleanType()),
        T.StructField("ym", T.StringType()),
    ]
)


def start_lead_state(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str,
    max_files: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep the current state of every lead at ``target`` from export files arriving in ``source_dir``."""

    def merge(batch: DataFrame, epoch_id: int) -> None:
        upsert_lead_snapshots(batch, target)

    return start_batches(file_stream(spark, "leads", source_dir, max_files), merge, checkpoint, available_now)


def region_month_funnel(current: DataFrame, roster_countries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Distinct qualified people and converters per report region and creation month (canonical current leads)."""
    df = current.where(flt.qualified_lead(rules)).join(roster_countries.select("country", "region"), "country")
    df = df.select("region", dates.crm_month_key("created_text").alias("ym"), "clean_email", "conversion_status")
    return count_identities(
        df, ["region", "ym"], "clean_email", {"leads": F.lit(True), "convs": flt.converted(rules)}
    )


def start_region_funnel(
    spark: SparkSession, source_dir: str, roster_countries: DataFrame, state: str, result: str, checkpoint: str,
    max_files: int | None = None, available_now: bool = True, rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Keep the region-by-month qualified funnel at ``result`` current as lead exports arrive."""
    regions = roster_countries.select("country", "region")

    def update(batch: DataFrame, epoch_id: int) -> None:
        spark_ = batch.sparkSession
        upsert_lead_snapshots(batch, state)
        counts = region_month_funnel(to_canonical(read_lead_snapshots(spark_, state), "leads"), regions, rules).persist()
        try:
            known = read_region_funnel(spark_, result).select("ym").distinct().collect() if has_table(spark_, result) else []  # one per month
            months = spark_.createDataFrame(known, "ym string")
            left = months.join(counts.select("ym").distinct(), months["ym"].eqNullSafe(counts["ym"]), "left_anti")
            markers = left.select(
                F.lit(None).cast("string").alias("region"),
                F.lit(None).cast("long").alias("leads"),
                F.lit(None).cast("long").alias("convs"),
                F.lit(True).alias("marker"),
                "ym",
            )
            out = counts.select("region", "leads", "convs", F.lit(False).alias("marker"), "ym").unionByName(markers)
            (
                out.repartition("ym")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("ym")
                .parquet(result)
            )
        finally:
            counts.unpersist()

    return start_batches(file_stream(spark, "leads", source_dir, max_files), update, checkpoint, available_now)


def read_region_funnel(spark: SparkSession, result: str) -> DataFrame:
    rows = spark.read.schema(FUNNEL_SCHEMA).parquet(result)
    return rows.where(~F.col("marker")).select("region", "ym", "leads", "convs")
