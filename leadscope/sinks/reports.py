"""A long-form report store: every report shares one schema, partitioned by report and period.

A report row becomes one stored row per measure column::

    report, period, row_key, metric, value_num, value_text

Numbers go to ``value_num`` (as doubles), text to ``value_text``. Writes
replace only the (report, period) partitions present in the written rows
(dynamic partition overwrite), so rewriting a report leaves every other report
and period untouched, and writing the same rows twice equals writing them
once. An empty report is refused: a dynamic overwrite with no rows would
silently keep the stale partition. A job that stores many reports, some of
which may have become empty, adds :func:`partition_marks`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("row_key", T.StringType(), True),
        T.StructField("metric", T.StringType(), True),
        T.StructField("value_num", T.DoubleType(), True),
        T.StructField("value_text", T.StringType(), True),
        T.StructField("report", T.StringType(), True),
        T.StructField("period", T.StringType(), True),
    ]
)
LONG_COLUMNS = ("report", "period", "row_key", "metric", "value_num", "value_text")


class EmptyReportError(ValueError):
    """Raised instead of writing a report without rows."""


def _is_numeric(t: T.DataType) -> bool:
    return isinstance(t, T.NumericType)


def row_key(cols: list[str]) -> Column:
    """Key columns joined by ``|``; a NULL part is written as empty text."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)


def to_long(
    df: DataFrame,
    report: str,
    period: str,
    key_cols: list[str],
    drop_cols: tuple[str, ...] = (),
) -> DataFrame:
    """One row per report row and per measure column (every column not a key or dropped)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    measures = [c for c in df.columns if c not in key_cols and c not in drop_cols]
    if not measures:
        raise ValueError("a report needs at least one measure column")
    cells = []
    for m in measures:
        numeric = _is_numeric(types[m])
        cells.append(
            F.struct(
                F.lit(m).alias("metric"),
                (F.col(m).cast("double") if numeric else F.lit(None).cast("double")).alias("value_num"),
                (F.lit(None).cast("string") if numeric else F.col(m).cast("string")).alias("value_text"),
            )
        )
    long = df.select(row_key(key_cols).alias("row_key"), F.explode(F.array(*cells)).alias("c"))
    return long.select(
        F.lit(report).alias("report"),
        F.lit(period).alias("period"),
        "row_key",
        "c.metric",
        "c.value_num",
        "c.value_text",
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def write_reports(long: DataFrame, store: str, fmt: str = "parquet") -> list[tuple[str, str]]:
    """Replace the (report, period) partitions present in ``long``; create the store if absent.

    Raises :class:`EmptyReportError` on empty input, leaving the store unchanged.
    Into an existing store the rows are written in one pass and counted while
    they are written (a dynamic overwrite without rows replaces no partition);
    a store is only created once the report is known to have rows. Returns
    the (report, period) partitions written, gathered while writing.
    """
    spark = long.sparkSession
    if not _exists(spark, store) and long.isEmpty():
        raise EmptyReportError("refusing to write an empty report")
    written = Observation("report_rows")
    (
        long.select(*LONG_COLUMNS)
        .observe(
            written,
            F.count(F.lit(1)).alias("rows"),
            F.collect_set(F.struct("report", "period")).alias("parts"),
        )
        .hint("rebalance", F.col("report"), F.col("period"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("report", "period")
        .format(fmt)
        .options(**({"header": "true"} if fmt == "csv" else {}))
        .save(store)
    )
    metrics = written.get
    if metrics["rows"] == 0:
        raise EmptyReportError("refusing to write an empty report")
    return sorted((p["report"], p["period"]) for p in metrics["parts"])


def partition_marks(spark: SparkSession, reports: list[str], period: str) -> DataFrame:
    """One row without a metric per report, to replace its old rows even if it has no new ones; readers skip it."""
    return spark.createDataFrame(
        [(report, period, None, None, None, None) for report in reports],
        "report string, period string, row_key string, metric string, value_num double, value_text string",
    )


def write_report(
    df: DataFrame, path: str, report: str, period: str, key_cols: list[str],
    drop_cols: tuple[str, ...] = (), fmt: str = "parquet",
) -> None:
    """Persist one report in long form under ``path`` (Parquet or CSV), replacing its (report, period)."""
    write_reports(to_long(df, report, period, key_cols, drop_cols), path, fmt)


def replace_report(df: DataFrame, path: str, report: str, period: str, key_cols: list[str]) -> DataFrame:
    """Replace one report and period in the store, keep all others, and return the stored rows."""
    write_report(df, path, report, period, key_cols)
    return read_report(df.sparkSession, path, report, period)


def read_reports(spark: SparkSession, store: str, fmt: str = "parquet") -> DataFrame:
    """The store's rows under the declared schema (partition values stay strings)."""
    reader = spark.read.schema(REPORT_SCHEMA).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(store).where(F.col("metric").isNotNull()).select(*LONG_COLUMNS)


def read_report(spark: SparkSession, store: str, report: str, period: str | None = None) -> DataFrame:
    """Rows of one report (and period); the partition filters prune the scan to those folders."""
    df = read_reports(spark, store).where(F.col("report") == report)
    if period is not None:
        df = df.where(F.col("period") == period)
    return df
