"""Near-duplicate embeddings, found through the order of their nearest reference points.

Reference points (pivots) are centres of dense spots of a bounded sample. Each vector is described by its nearest pivots,
closest first. An inverted list per pivot holds the vectors that it describes; vectors that share enough pivots are
compared. Vectors so close to one pivot that any two of them must be alike need no comparison: they are counted as one
core. So the many near copies of one vector cost work in proportion to their number.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.batches import map_batches
from leadscope.llm.components import components, spanning_roots
from leadscope.llm.vectors import matrix, usable

BLOCK = 1024
_PAIRS = 1 << 16


@dataclass(frozen=True)
class Pivots:
    """Unit vectors, rarest first: those that fewer vectors have among their nearest."""

    points: np.ndarray
    nearest: int
    core: float  # vectors with at least this cosine to a pivot are alike for certain

    def describe(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest pivots of each vector, closest first, and the pivot in whose core it lies, or -1."""
        close = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ self.points.T
        best = np.argpartition(-close, self.nearest - 1, 1)[:, : self.nearest]
        score = np.take_along_axis(close, best, 1)
        best = np.take_along_axis(best, np.argsort(-score, 1, kind="stable"), 1)
        return best, np.where(score.max(1) >= self.core, best[:, 0], -1)


def choose_pivots(sample: np.ndarray, count: int, nearest: int, cosine: float) -> Pivots:
    """At most `count` pivots that lie apart, each moved to the middle of the sampled vectors that are alike to it."""
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    left, points = np.ones(len(unit), bool), []
    while left.any() and len(points) < count:
        close = unit @ unit[int(np.argmax(left))]
        middle = unit[close >= cosine].sum(0)
        points.append(middle / np.linalg.norm(middle))
        left &= close < 0.8
    found = Pivots(np.array(points), min(nearest, len(points)), float(np.sqrt((1 + cosine) / 2)) + 1e-9)
    used = np.bincount(found.describe(unit)[0].ravel(), minlength=len(points))
    return Pivots(found.points[np.argsort(used, kind="stable")], found.nearest, found.core)


def alike(own: pd.DataFrame, pivot: int, shared: int, cosine: float, across: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one pivot's list with a cosine of `cosine` or more.

    Pairs are compared if they share `shared` pivots and this is the first that they share, so that no other list tells
    of them again; those of one core are left out. With `across`, only pairs of a marked and an unmarked row count.
    """
    near, core = np.stack(own["pivots"]), own["core"].to_numpy()
    kinds, at = np.unique(near, return_inverse=True)
    has = np.zeros((len(own), len(kinds)), np.float32)
    has[np.arange(len(own))[:, None], at.reshape(near.shape)] = 1
    before = has[:, : np.searchsorted(kinds, pivot)]
    pairs = (has @ has.T >= shared) & (before @ before.T == 0)
    pairs &= (core[:, None] != core) | (core[:, None] < 0)
    if across is not None:
        pairs &= across[:, None] != across
    a, b = np.nonzero(np.triu(pairs, 1))
    vectors = np.stack(own["embedding"]).astype(np.float64)
    norm = np.sqrt((vectors * vectors).sum(1))
    good = np.zeros(len(a), bool)
    for k in range(0, len(a), _PAIRS):
        i, j = a[k : k + _PAIRS], b[k : k + _PAIRS]
        good[k : k + _PAIRS] = np.einsum("ij,ij->i", vectors[i], vectors[j]) / (norm[i] * norm[j]) >= cosine
    return a[good], b[good]


def _deal(posts: DataFrame) -> DataFrame:
    """Tasks for the pivots' lists: column task for each row of `posts` (columns node, label, pivot, core).

    Short lists share tasks. A list of over BLOCK vectors is cut into parts, two of which meet in a task. Large cores have
    parts of their own, which needn't meet each other.
    """
    team = F.when(F.col("n") > BLOCK, F.col("core")).otherwise(-1)
    sizes = posts.groupBy("label", "pivot", "core").agg(F.count("*").alias("n")).withColumn("team", team)
    teams = sizes.groupBy("label", "pivot", "team").agg(F.sum("n").alias("n"))
    lists = teams.groupBy("label", "pivot").agg(
        F.sum("n").alias("members"), F.sort_array(F.collect_list(F.struct("team", F.ceil(F.col("n") / BLOCK).cast("int").alias("parts")))).alias("teams")
    )
    lists = lists.where("members > 1").checkpoint()
    tasks = max(1, (lists.agg(F.sum("members")).first()[0] or 0) // (8 * BLOCK))
    joined = posts.join(lists, ["label", "pivot"])
    own = F.when(F.exists("teams", lambda t: t.team == F.col("core")), F.col("core")).otherwise(-1)
    everyone = F.flatten(F.transform("teams", lambda t: F.transform(F.sequence(F.lit(0), t.parts - 1), lambda k: F.struct(t.team.alias("team"), k.alias("part")))))
    parts = F.element_at(F.filter("teams", lambda t: t.team == F.col("own")), 1).parts
    part = F.struct(F.col("own").alias("team"), F.pmod(F.xxhash64("node"), parts).cast("int").alias("part"))
    nobody = F.struct(F.lit(-2).alias("team"), F.lit(0).alias("part"))

    def task(block: Column, first: Column, second: Column) -> Column:
        return F.struct(block.cast("long").alias("block"), first.alias("first"), second.alias("second"))

    small = F.array(task(F.pmod(F.xxhash64("label", "pivot"), F.lit(tasks)), nobody, nobody))
    partners = F.filter("everyone", lambda t: (t.team != F.col("own")) | (t.team == -1))
    large = F.transform(partners, lambda t: task(F.xxhash64("label", "pivot"), F.least(t, "part"), F.greatest(t, "part")))
    cut = joined.where(F.col("members") > BLOCK).withColumn("own", own).withColumn("everyone", everyone).withColumn("part", part)
    columns = F.col("node"), F.col("pivot")
    return joined.where(F.col("members") <= BLOCK).select(*columns, F.lit(False).alias("second"), F.explode(small).alias("task")).union(
        cut.select(*columns, "part", F.explode(large).alias("task")).select(*columns, F.col("part") != F.col("task.first"), "task")
    )


def near_vectors(
    rows: DataFrame, cosine: float = 0.93, nearest: int = 8, shared: int = 3, most_pivots: int = 4096
) -> DataFrame:
    """Links between the vectors of `rows` (columns vec_id, an integer, embedding and label) of one label.

    Two vectors are linked if their cosine is `cosine` or more and `shared` of their `nearest` pivots are the same.
    Vectors without enough common pivots are missed; none below `cosine` is linked. Returns for every row: vec_id, n_links
    (other rows linked directly), component_id (smallest vec_id reachable by links, its own included) and kept (whether
    that is its own).

    A row without label, or whose vector is null, empty, zero or holds null or non-finite entries, has no links. Vectors
    of another length than most link with equal ones only. Repeated rows are linked with each other; rows of one vec_id
    with different vectors count as linked. Other columns are ignored. The number of pivots follows the square root of the
    number of distinct vectors, up to `most_pivots`; they are chosen from a sample of four times as many.
    """
    spark = rows.sparkSession
    good = usable(F.col("embedding")) & F.exists("embedding", lambda c: c != 0) & F.col("label").isNotNull()
    keys = [F.xxhash64(F.lit(k), "label", "embedding").alias(f"key{k}") for k in (1, 2)]
    used = rows.select("vec_id", "embedding", "label").where(good).select("*", *keys)
    classes = (
        used.groupBy("key1", "key2")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .checkpoint()
    )
    count = min(most_pivots, max(64, 2 ** int(np.ceil(np.log2(2 * max(classes.count(), 1) ** 0.5)))))
    sample = classes.select("embedding").orderBy(F.xxhash64("embedding"), "embedding").limit(4 * count).collect()
    sizes = np.array([len(r[0]) for r in sample], int)
    if not len(sizes):
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size = int(np.bincount(sizes).argmax())
    chosen = choose_pivots(np.array([r[0] for r in sample if len(r[0]) == size], np.float64), count, nearest, cosine)
    shared, points = min(shared, chosen.nearest), spark.sparkContext.broadcast(chosen)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, core = points.value.describe(matrix(batch.column("embedding")))
            cut = np.arange(0, best.size + 1, best.shape[1], dtype=np.int32)
            lists = pa.ListArray.from_arrays(cut, best.astype(np.int32).ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(core.astype(np.int32))], [*batch.schema.names, "pivots", "core"])

    whole = classes.where(F.size("embedding") == size).select("node", "copies", "label", "embedding")
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in whole.schema)
    described = map_batches(whole, describe, f"{kinds}, pivots array<int>, core int").checkpoint()
    first = F.slice(F.array_sort("pivots"), 1, chosen.nearest - shared + 1)  # vectors that share enough have one of these in common
    dealt = _deal(described.select("node", "label", "core", F.explode(first).alias("pivot")))

    def link(own: pd.DataFrame) -> pd.DataFrame:
        found = []
        cut = own["across"].iloc[0]
        for (_, pivot), group in own.groupby(["label", "pivot"], sort=False):
            if len(group) > 1:
                a, b = alike(group, pivot, shared, cosine, group["second"].to_numpy() if cut else None)
                node, copies = group["node"].to_numpy(), group["copies"].to_numpy()
                found.append(pd.DataFrame({"node": np.append(node[a], node[b]), "links": np.append(copies[b], copies[a]), "other": np.append(node[b], node[a])}))
        if not found:
            return pd.DataFrame({"node": [], "links": [], "root": []})
        every = pd.concat(found).groupby("node", as_index=False).agg(links=("links", "sum"), other=("other", "min"))
        pairs = pd.concat(found)
        node, root = spanning_roots(pairs["node"].to_numpy(), pairs["other"].to_numpy())
        return every[["node", "links"]].merge(pd.DataFrame({"node": node, "root": root}), on="node")

    met = described.join(dealt, "node").select("node", "copies", "label", "embedding", "pivots", "core", "pivot", "second", "task")
    met = met.withColumn("across", F.col("task.first") != F.col("task.second"))
    links = met.groupBy("task").applyInPandas(link, "node long, links long, root long").checkpoint()

    cores = described.where("core >= 0").groupBy("label", "core").agg(F.sum("copies").alias("total"), F.min("node").alias("root"))
    within = described.where("core >= 0").join(cores, ["label", "core"]).select("node", (F.col("total") - F.col("copies")).alias("links"), "root")
    every = links.unionByName(within)
    groups = components(every.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = every.groupBy("node").agg(F.sum("links").alias("links")).join(groups, "node")
    named = classes.join(counted, "node", "left").select(
        "key1", "key2", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("component_id")
    )
    keyed = rows.select("vec_id", *(F.when(good, k).alias(f"own{i}") for i, k in enumerate(keys, 1)))
    joined = keyed.join(named, F.expr("own1 = key1 AND own2 = key2"), "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")
    )


def near_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return near_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
