"""A current-state lead table kept from batches of lead exports: one stored row per lead id, its newest export.

Leads are dealt into buckets by their id. A merge rewrites only the buckets in which the batch brings a new lead or a
newer export, as one new folder ``merge=<number>``; the newest finished folder of each bucket is the current state.
Spark marks a folder as finished in a single step, so a merge that fails half-way changes nothing, and a reader that
started before a merge keeps its files. A batch merged again brings nothing newer and writes nothing, and batches may
come in any order.

Folders that later merges replaced stay until their owner removes them (:func:`replaced_folders` lists them). One merge
at a time may write to a table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.sources.schemas import LEADS_COLUMNS, check_schema, source_schema
from leadscope.sources.tables import latest_per_key

SOURCE_COLUMNS = [src for src, _, _ in LEADS_COLUMNS]
BUCKETS = 64
# A larger bucket is stored as several files of about so many leads, each written by its own task.
FILE_ROWS = 1 << 18


def _folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none where it doesn't exist."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(hadoop_path) if s.isDirectory()] if fs.exists(hadoop_path) else []


def has_table(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def _stored_buckets(spark: SparkSession, target: str) -> tuple[int | None, dict[int, str]]:
    """How many buckets the table has, and the current folder of each bucket with rows."""
    counts = [int(name.partition("=")[2]) for name in _folders(spark, target) if name.startswith("buckets=")]
    if not counts:
        return None, {}
    found: dict[int, str] = {}
    base = f"{target}/buckets={counts[0]}"
    for merge in sorted(_folders(spark, base), reverse=True):
        if len(found) == counts[0]:
            break
        if has_table(spark, f"{base}/{merge}/_SUCCESS"):
            for name in _folders(spark, f"{base}/{merge}"):
                found.setdefault(int(name.partition("=")[2]), f"{base}/{merge}/{name}")
    return counts[0], found


def replaced_folders(spark: SparkSession, target: str) -> list[str]:
    """Bucket folders that no reader starting now uses: replaced by a later merge, or left by an interrupted one."""
    count, current = _stored_buckets(spark, target)
    base = f"{target}/buckets={count}"
    stored = [f"{base}/{merge}/{name}" for merge in _folders(spark, base) for name in _folders(spark, f"{base}/{merge}")]
    return sorted(set(stored) - set(current.values()))


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    schema = source_schema("leads")
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def read_lead_snapshots(spark: SparkSession, target: str) -> DataFrame:
    """The current state as stored: one row per lead id, in source columns; no rows where nothing was merged yet."""
    return _read(spark, list(_stored_buckets(spark, target)[1].values())).select(*SOURCE_COLUMNS)


def _bucket(count: int) -> Column:
    return F.pmod(F.xxhash64("ID"), F.lit(count)).cast("int")


def _stamps(rows: DataFrame, new: bool) -> DataFrame:
    return rows.select("ID", "Modified_Time", F.lit(new).alias("new"))


def _changes(batch: DataFrame, folders: dict[int, str], count: int) -> tuple[dict[int, int], int]:
    """The buckets in which the batch has a new lead or a newer export, with their number of leads; and the most exports of one lead.

    Only ids and times are compared, and only those in the buckets of the batch's leads.
    """
    touched = {r["b"] for r in batch.select(_bucket(count).alias("b")).distinct().collect()}  # one per bucket
    stored = _read(batch.sparkSession, [path for b, path in folders.items() if b in touched])
    at, was = (F.max(F.when(F.col("new") == new, F.col("Modified_Time"))) for new in (True, False))
    leads = _stamps(batch, True).union(_stamps(stored, False)).groupBy("ID").agg(
        at.alias("at"), was.alias("was"), F.count_if("new").alias("exports"), F.count_if(~F.col("new")).alias("stored")
    )
    newer = (F.col("stored") == 0) | (F.col("at") > F.col("was")) | (F.col("was").isNull() & F.col("at").isNotNull())
    found = leads.groupBy(_bucket(count).alias("b")).agg(
        F.count("*").alias("leads"), F.max("exports").alias("exports"), F.coalesce(F.bool_or(newer), F.lit(False)).alias("newer")
    ).collect()  # one per bucket
    return {r["b"]: r["leads"] for r in found if r["newer"]}, max((r["exports"] for r in found), default=0)


def upsert_lead_snapshots(batch: DataFrame, target: str, buckets: int = BUCKETS) -> int:
    """Merge one batch of lead exports (source columns) into the table at ``target``, created if absent.

    ``buckets`` counts only when the table is created: choose it so that rewriting one bucket for a small batch is
    cheap. Returns how many buckets were rewritten; 0 if the batch held nothing new. Whole rows move once, to the task
    that writes their part of a bucket.
    """
    spark = batch.sparkSession
    check_schema(batch, "leads")
    batch = batch.select(*SOURCE_COLUMNS)
    count, folders = _stored_buckets(spark, target)
    count = count or buckets
    changed, exports = _changes(batch, folders, count)
    if changed:
        if exports > FILE_ROWS:  # a lead exported so often is cut down before its rows meet in one task
            batch = latest_per_key(batch, "ID", "Modified_Time")
        base = f"{target}/buckets={count}"
        number = max([int(name.partition("=")[2]) for name in _folders(spark, base)], default=0) + 1
        stored = _read(spark, [path for b, path in folders.items() if b in changed]).select(*SOURCE_COLUMNS)
        rows = stored.union(batch.where(_bucket(count).isin(*changed)))
        files = -(-max(changed.values()) // FILE_ROWS)
        rows = rows.withColumn("bucket", _bucket(count))
        rows = rows.withColumn("file", F.col("bucket") * files + F.pmod(F.hash("ID"), F.lit(files)))
        # One task per file: what a task reads follows the size of a file, not that of the table.
        rows = rows.repartitionById(count * files, "file")
        latest_per_key(rows, ["bucket", "file", "ID"], "Modified_Time").drop("file").write.partitionBy("bucket").parquet(
            f"{base}/merge={number:09d}"
        )
    return len(changed)
