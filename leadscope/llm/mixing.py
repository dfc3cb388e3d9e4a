"""Mix sources to target weights: whole passes over a source first, then a weighted sample of it.

Each document gets an exponential key divided by its quality weight (Efraimidis-Spirakis), so better documents tend to
come first. A source's words are summed in key order up to its budget. Keys are cut into slices, and only the slice in
which the budget ends is sorted, so no source is ever sorted by one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.llm.batches import map_texts, whole_row, with_text
from leadscope.llm.repetition import SYMBOLS
from leadscope.llm.words import per_text, split_words

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])
_SLICE_ROWS = 2000
_BROADCAST_SOURCES = 100_000


def share_out(sizes: dict[str | None, int], weights: tuple[float, ...], most: float) -> dict[str | None, float]:
    """Split the total size over the sources by repeating weights, in code point order with null last.

    No source gets over `most` times its size; what it can't take is shared again by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    out: dict[str | None, float] = {}
    left, open_ = float(sum(sizes.values())), names
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if unit * weight[s] > most * sizes[s]]
        if not full:
            return out | {s: unit * weight[s] for s in open_}
        out |= {s: float(most * sizes[s]) for s in full}
        left -= sum(out[s] for s in full)
        open_ = [s for s in open_ if s not in out]
    return out


def measure(docs: DataFrame) -> DataFrame:
    """Words and quality weight (1 for text without markup symbols, 0.05 at least) of each row, with id, source and text hash."""

    def work(part: pa.RecordBatch) -> dict:
        words = split_words(part.column("text"))
        symbols = per_text(_SYMBOL[words.data], words.offsets)
        weight = np.maximum(0.05, 1 - symbols / np.maximum(words.counts, 1))
        same = {name: part.column(name) for name in ("doc_id", "source", "text_key")}
        return same | {"size": words.counts, "quality": weight}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(
        docs.select("doc_id", F.col("source").cast("string").alias("source"), F.xxhash64("text").alias("text_key"), "text"),
        work,
        f"doc_id {kind}, source string, text_key long, size long, quality double",
    )


def _key(seed: int) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "text_key"), 11) + 0.5) / 2.0**53
    return -F.log(uniform) / F.col("quality")


def mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3, seed: int = 0) -> DataFrame:
    """How many words the mix takes of every row of `docs` (columns doc_id, source, text).

    Returns doc_id, source, text_key (a hash of the text), size (words), source_size, target (words of its source in the
    mix) and taken. A source
    whose target is above its size is first taken whole as often as it fits; the rest comes from the sample, whose last
    document is cut where the budget ends. Rows alike in id, source and text share one place in the sample order; ids may be
    null or repeated. Null texts have no words, a null source is a source. One row per source reaches the driver.
    """
    spark = docs.sparkSession
    sized = measure(docs).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r["source"]: r["size"] for r in totals}
    targets = share_out(sizes, weights, most)
    slices = max([1, *(-(-r["n"] // _SLICE_ROWS) for r in totals)])
    rows = []
    for source, size in sizes.items():
        budget = round(targets[source])
        passes = min(budget // size, int(most)) if size else 0
        rows.append((source, size, targets[source], passes, budget - passes * size))
    per_source = F.broadcast if len(rows) <= _BROADCAST_SOURCES else lambda frame: frame
    plan = spark.createDataFrame(rows, "source string, source_size long, target double, passes long, rest long")

    keyed = sized.withColumn("key", _key(seed)).withColumn("slice", F.floor(F.col("key") / (1 + F.col("key")) * slices))
    upto = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        keyed.groupBy("source", "slice")
        .agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(upto), F.lit(0)))
        .alias("s")
        .join(plan.alias("p"), F.expr("s.source <=> p.source"))
        .where("rest > before AND rest <= before + words")
        .select("s.source", "slice", "before", "rest")
    )
    places = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "text_key").rowsBetween(Window.unboundedPreceding, -1)
    end = (
        keyed.alias("k")
        .join(per_source(last.alias("l")), F.expr("k.source <=> l.source AND k.slice = l.slice"))
        .select("k.*", "before", "rest")
        .withColumn("before", F.col("before") + F.coalesce(F.sum("size").over(places), F.lit(0)))
        .where("rest > before AND rest <= before + size")
        .select("source", F.struct("key", "doc_id", "text_key").alias("end"), (F.col("rest") - F.col("before")).alias("cut"))
    )
    ends = plan.alias("p").join(end.alias("e"), F.expr("p.source <=> e.source"), "left").select("p.*", "end", "cut")
    place = F.struct("key", "doc_id", "text_key")
    part = F.when(place < F.col("end"), F.col("size")).when(place == F.col("end"), F.col("cut")).otherwise(0)
    return (
        keyed.alias("k")
        .join(per_source(ends.alias("p")), F.expr("k.source <=> p.source"))
        .select("doc_id", "k.source", "text_key", "size", "source_size", "target", (F.col("passes") * F.col("size") + part).alias("taken"))
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: each row of `docs` as often as it is taken, with the same columns.

    The copy on which a source's budget ends keeps only its first words. Rows are told apart by id, source and text, so
    those with a null or repeated id are each taken by their own count. n_chars, where there is such a column, is that of
    the text kept. Other columns stay as they are.
    """
    same = ("doc_id", "source", "text_key")
    taken = mix(docs, **settings).where("taken > 0").dropDuplicates(same).select(*same, "size", "taken")
    own = F.struct(F.col("doc_id"), F.col("source").cast("string").alias("source"), F.xxhash64("text").alias("text_key"))
    copies = (
        docs.select(whole_row(docs), own.alias("own"))
        .join(taken, [F.col(f"own.{name}").eqNullSafe(taken[name]) for name in same])
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")))))
    )
    words = F.regexp_extract_all("row.text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    left = F.col("taken") - (F.col("copy") - 1) * F.col("size")
    text = F.when(left < F.col("size"), F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")).otherwise(F.col("row.text"))
    return with_text(copies, docs, text)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of the sources takes of every document."""
    return mix(spark.read.parquet(f"{root}/documents.parquet")).drop("text_key")
