"""Scans of the source tables, and the two de-duplications every report relies on.

* ``themes`` and ``ad_stats`` rows are sometimes re-delivered verbatim; an exact
  repeat must count once (:func:`distinct_rows`).
* ``leads`` is an export log: a lead id is exported again whenever it changes.
  Reports use each id's newest export only (:func:`current_leads`).

Both reduce rows inside each input task before their shuffle (a partial
aggregate, a partial window group limit), so a key repeated in a third of all
rows is collapsed map-side.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.functions.dates import crm_month_key
from leadscope.sources.schemas import TABLE_COLUMNS, to_canonical


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table (as delivered, source column names) from ``root``, with all files it has now."""
    return spark.read.parquet(table_path(root, name))


def scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table, check its declared schema and rename to canonical columns."""
    return to_canonical(read_source(spark, root, name), name)


def scan_leads(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "leads")


def scan_themes(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "themes")


def scan_ads(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The ad statistics and the two name dimensions (ad groups, campaigns)."""
    return scan(spark, root, "ad_stats"), scan(spark, root, "ad_groups"), scan(spark, root, "campaigns")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact repeats once. A hash aggregate on every column, partial before the shuffle."""
    return df.distinct()


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows that tie on the key and ``order_col`` must be identical (the export
    log promises this), so the choice among them does not matter. Planned as
    ``row_number() = 1``, Spark inserts a partial ``WindowGroupLimit`` before
    the shuffle: each input task keeps only its newest row per key, so a key
    repeated in a third of all rows is cut down map-side, and columns a report
    does not read are pruned through the window down to the scan.
    """
    keys = [key] if isinstance(key, str) else list(key)
    newest_first = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") == 1).drop("_rank")


def current_leads(leads: DataFrame) -> DataFrame:
    """Each lead id's newest export (canonical columns)."""
    return latest_per_key(leads, "lead_id", "modified_at")


@dataclass
class TableSet:
    """The source tables of one data folder, scanned on demand.

    ``leads_current`` and ``dedupe`` exist for stores already de-duplicated by
    the ingest jobs: a current-state lead table or distinct spend and
    statistics tables need not be reduced again. ``paths`` points single
    tables elsewhere (for example ``{"leads": <current-state table>}``).
    """

    spark: SparkSession
    root: str
    leads_current: bool = False
    dedupe: bool = True
    frames: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)
    scans: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def _scan(self, name: str) -> DataFrame:
        """The scan of a table, made once for as long as this object lives."""
        if name not in self.scans:
            self.scans[name] = self._new_scan(name)
        return self.scans[name]

    def _new_scan(self, name: str) -> DataFrame:
        if name in self.paths:
            raw = self.spark.read.parquet(self.paths[name])
            extra = [CREATED_MONTH] if name == "leads" and CREATED_MONTH in raw.columns else []
            return to_canonical(raw, name, keep=extra)
        return scan(self.spark, self.root, name)

    def raw(self, name: str) -> DataFrame:
        if name in self.paths:
            return self.spark.read.parquet(self.paths[name])
        return read_source(self.spark, self.root, name)

    def with_frame(self, name: str, df: DataFrame) -> TableSet:
        """A copy whose ``name`` accessor returns ``df`` (for example, materialised current leads)."""
        return TableSet(self.spark, self.root, self.leads_current, self.dedupe, {**self.frames, name: df}, self.paths)

    def leads(self) -> DataFrame:
        if "leads" in self.frames:
            return self.frames["leads"]
        df = self._scan("leads")
        return df if self.leads_current else current_leads(df)

    def lead_exports(self) -> DataFrame:
        """Every export row, superseded states included."""
        return self._scan("leads")

    def themes(self) -> DataFrame:
        if "themes" in self.frames:
            return self.frames["themes"]
        df = self._scan("themes")
        return distinct_rows(df) if self.dedupe else df

    def theme_rows(self) -> DataFrame:
        """Spend rows as delivered, repeats included (for questions that repeats cannot change)."""
        if "themes" in self.frames:
            return self.frames["themes"]
        return self._scan("themes")

    def ad_stats(self) -> DataFrame:
        if "ad_stats" in self.frames:
            return self.frames["ad_stats"]
        df = self._scan("ad_stats")
        return distinct_rows(df) if self.dedupe else df

    def ad_groups(self) -> DataFrame:
        return self._scan("ad_groups")

    def campaigns(self) -> DataFrame:
        return self._scan("campaigns")

    def roster(self) -> DataFrame:
        return self._scan("region_roster")

    def roster_countries(self) -> DataFrame:
        return self._scan("roster_countries")


CREATED_MONTH = "created_ym"


def creation_month(leads: DataFrame) -> Column:
    """The creation month key of lead rows: the partition column of a month-partitioned store if present.

    The stored column holds the same text key (``crm_month_key``) computed at
    write time, so filters on it prune the store's month folders.
    """
    return F.col(CREATED_MONTH) if CREATED_MONTH in leads.columns else crm_month_key("created_text")


def tables_of(spark: SparkSession, source: str | TableSet) -> TableSet:
    """A :class:`TableSet` for a data folder, or the given one unchanged."""
    return source if isinstance(source, TableSet) else TableSet(spark, source)


def flag(cond: Column) -> Column:
    """A predicate as 0/1, NULL counting as false."""
    return F.coalesce(cond, F.lit(False)).cast("int")


__all__ = [
    "TABLE_COLUMNS",
    "TableSet",
    "current_leads",
    "distinct_rows",
    "flag",
    "latest_per_key",
    "read_source",
    "scan",
    "scan_ads",
    "scan_leads",
    "scan_themes",
    "table_path",
    "tables_of",
    "creation_month",
]
