"""Remove lines that a site repeats over its pages: menus, notices, licence lines.

A line is boilerplate if the share of the site's pages that hold it is above a ratio, the same one for small and large
sites. At most (lines per page) / ratio lines of a site can be, so the lists joined back to the pages stay short whatever
the number of pages. Copies of one text count as one page: they repeat a document, not a menu.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.batches import whole_row, with_text

RATIO = 0.05
_BROADCAST_LINES = 1_000_000


def _hashes(text: Column) -> Column:
    return F.transform(F.split(text, "\n", -1), lambda line: F.xxhash64(F.trim(line)))


def boilerplate(pages: DataFrame, ratio: float) -> DataFrame:
    """Columns host and lines: hashes of the lines on over `ratio` of the host's pages, and on two pages at least.

    Pages of equal text count once.
    """
    page = F.xxhash64("text").alias("page")
    texts = pages.select("host", page, F.array_distinct(_hashes(F.col("text"))).alias("held"))
    held = texts.groupBy("host", "page").agg(F.first("held").alias("held")).select("host", F.explode("held").alias("line"))
    counts = held.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > 1)
    sites = pages.select(F.col("host").alias("site"), page).distinct().groupBy("site").agg(F.count("*").alias("pages"))
    common = counts.join(sites, F.expr("host <=> site")).where(F.col("n") > ratio * F.col("pages"))
    return common.groupBy("host").agg(F.collect_set("line").alias("lines"))


def drop_boilerplate(docs: DataFrame, host: Column | str = "source", ratio: float = RATIO) -> DataFrame:
    """Every row of `docs` with boilerplate lines taken out of `text`; all columns stay.

    Lines are compared without outer spaces; blank lines are kept. `host` names the site; null is one site. A page
    counts once for a line that it repeats. n_chars, where there is such a column, is that of the text kept. Null texts
    stay null. A page that would lose all its lines stays whole, since they may be a text with many near copies. Texts
    don't move unless the sites have over a million such lines in all.
    """
    site = (F.col(host) if isinstance(host, str) else host).cast("string")
    known = boilerplate(docs.select(site.alias("host"), "text"), ratio).checkpoint()
    if (known.agg(F.sum(F.size("lines"))).first()[0] or 0) <= _BROADCAST_LINES:
        known = F.broadcast(known)
    joined = docs.select(whole_row(docs), site.alias("site")).join(known, F.expr("site <=> host"), "left")
    text = F.col("row.text")
    kept = F.filter(
        F.split(text, "\n", -1), lambda line: (F.trim(line) == "") | ~F.array_contains(F.col("lines"), F.xxhash64(F.trim(line)))
    )
    some = F.col("lines").isNotNull() & F.exists(kept, lambda line: F.trim(line) != "")
    return with_text(joined, docs, F.when(some, F.array_join(kept, "\n")).otherwise(text))


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines its source repeats on over 5% of its documents."""
    return drop_boilerplate(spark.read.parquet(f"{root}/documents.parquet"))
