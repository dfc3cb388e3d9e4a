"""Groups of near-duplicate texts by the Jaccard similarity of their word n-grams, found with prefix trees.

Texts with equal n-gram sets form one class. A text or class can only have a partner if enough of its n-grams occur
elsewhere, which a sketch tells without missing any: first for the texts, by half of their n-grams, so that only texts with
copies store theirs, and then for the classes. The n-grams left are put in one global order; classes that share
one of their rarest n-grams (their prefix) may be similar and meet in one block. In a block the sets are stored in a
trie, common n-grams first. A walk over the trie counts, for all sets at once, how much they share with the path so
far, and turns back where the lengths left can't reach the similarity any more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.batches import map_batches, map_texts
from leadscope.llm.components import components
from leadscope.llm.sketch import marked, maybe_repeated, mostly_repeated, text_size
from leadscope.llm.words import inside, mix, split_words, window_hashes

BLOCK = 1024
_BROADCAST_IDS = 1_000_000


def shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every distinct run of `size` words, A-Z folded; a shorter text is one run."""
    words = split_words(column, lower=True)
    hashes, counts = words.hashes(), words.counts
    starts = inside(words.first, size)
    texts, found = [np.searchsorted(words.first, starts, "right") - 1], [window_hashes(hashes, size, seed=size)[starts]]
    for short in range(1, size):
        few = np.flatnonzero(counts == short)
        if len(few):
            texts.append(few)
            found.append(window_hashes(hashes, short, seed=short)[words.first[few]])
    text, run = np.concatenate(texts), np.concatenate(found)
    order = np.lexsort((run, text))
    text, run = text[order], run[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (text[1:] != text[:-1])
    return text[new], run[new]


class Forest:
    """Groups that merge; each is named by its smallest member."""

    def __init__(self, count: int) -> None:
        self.up = list(range(count))

    def find(self, a: int) -> int:
        while self.up[a] != a:
            self.up[a] = a = self.up[self.up[a]]
        return a

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        self.up[max(a, b)] = min(a, b)


def trie_join(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> list[int]:
    """Group sets linked by a Jaccard similarity of `percent` or more; returns the smallest member of each one's group.

    `sizes` are the full sizes; the sets may lack elements that no other set has.
    """
    lengths = np.array([len(s) for s in sets])
    values, code, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.lexsort((values, -counts))] = np.arange(len(values))  # common ones first, so that paths are shared
    owner = np.repeat(np.arange(len(sets)), lengths)
    order = np.lexsort((rank[code], owner))
    paths = np.split(rank[code][order], np.cumsum(lengths)[:-1])
    leaves = sorted(range(len(sets)), key=lambda k: paths[k].astype(">u4").tobytes())
    paths, sizes, lengths = [paths[k] for k in leaves], np.asarray(sizes)[leaves], lengths[leaves]
    place = np.empty(len(leaves), np.int64)
    place[leaves] = np.arange(len(leaves))
    held = np.lexsort((place[owner], rank[code]))
    holders, begins = place[owner][held], np.append(0, np.cumsum(np.bincount(rank[code], minlength=len(values))))

    def shared(a: np.ndarray, b: np.ndarray) -> int:
        n = min(len(a), len(b))
        other = np.flatnonzero(a[:n] != b[:n])
        return int(other[0]) if len(other) else n

    def walk(overlap: np.ndarray, run: np.ndarray) -> np.ndarray:
        some = begins[run + 1] - begins[run]
        at = np.repeat(begins[run] - np.cumsum(some) + some, some) + np.arange(int(some.sum()))
        return overlap + np.bincount(holders[at], minlength=len(paths))

    common = np.array([shared(a, b) for a, b in zip(paths, paths[1:], strict=False)] + [0])
    groups, numbers = Forest(len(sets)), np.arange(len(paths))
    stack = [(0, np.zeros(len(paths), np.int64))]  # depth in the trie, and what every set shares with the path to it
    k = 0
    while k < len(paths):
        depth, overlap = stack[-1]
        if common[k] > depth:  # a node with several leaves below
            overlap = walk(overlap, paths[k][depth : common[k]])
            depth = int(common[k])
            stack.append((depth, overlap))
            end = k + 1 + int(np.argmax(common[k:] < depth))
            left = np.minimum(lengths - overlap, lengths[k:end].max() - depth)
            able = (100 + percent) * (overlap + left) >= percent * (sizes + sizes[k:end].min())
            if able[k:end].sum() <= 1 and not able[end:].any():  # `able` is sure only of sets that meet one in the subtree
                k = end - 1
                while stack[-1][0] > common[k]:
                    stack.pop()
                k += 1
                continue
        total = walk(overlap, paths[k][depth:])
        alike = ((100 + percent) * total >= percent * (sizes + sizes[k])) & (numbers > k)
        for other in np.flatnonzero(alike):
            groups.join(leaves[k], leaves[other])
        while stack[-1][0] > common[k]:
            stack.pop()
        k += 1
    return [groups.find(k) for k in range(len(sets))]


def near_groups(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Near-duplicate group of every row of `docs` (columns doc_id, an integer, and text).

    Texts link if their sets of `words`-word runs have a Jaccard similarity of `percent` / 100 or more. Returns doc_id,
    n_shingles (set size) and component_id: the smallest doc_id reachable by links, its own included. A null text or
    one without words has no runs and no links. Repeated rows are equal texts, and each is returned.
    """
    context = docs.sparkSession.sparkContext

    def hashed(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The text number and hash of each run, each text's number of runs, and two hashes of its whole set."""
        text, run = shingles(part.column("text"), words)
        n = np.bincount(text, minlength=part.num_rows)
        begin = np.append(0, np.cumsum(n))
        sums = [np.append(np.uint64(0), np.cumsum(mix(run + np.uint64(seed)))) for seed in (1, 2)]
        return text, run, n, *((s[begin[1:]] - s[begin[:-1]]).view(np.int64) for s in sums)

    def spare(n: np.ndarray) -> np.ndarray:
        """How many of the runs of a set may be missing from a similar one."""
        return np.where(n > 0, (100 - percent) * n // 100, -1)

    def halves(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        text, run, n, a, _ = hashed(part)
        half = run & np.uint64(1) == 0
        return a, spare(n), text[half], run[half]

    paired = context.broadcast(marked(mostly_repeated(docs.select("text"), halves, text_size(docs) / 12)))

    def work(part: pa.RecordBatch) -> dict:
        text, run, n, a, b = hashed(part)
        able = (n > 0) & maybe_repeated(paired.value, a.view(np.uint64))
        cut = np.append(0, np.cumsum(np.where(able, n, 0))).astype(np.int32)
        return {
            "doc_id": part.column("doc_id"),
            "n_shingles": n,
            "a": pa.array(a, mask=~able),
            "b": b,
            "runs": pa.ListArray.from_arrays(cut, run[able[text]].view(np.int64)),
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = map_texts(
        docs.select("doc_id", "text"), work, f"doc_id {kind}, n_shingles long, a long, b long, runs array<long>"
    ).checkpoint()
    classes = rows.where("a IS NOT NULL").groupBy("a", "b", "n_shingles").agg(F.min("doc_id").alias("node"), F.first("runs").alias("runs"))
    classes = classes.checkpoint()

    def whole(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        n, runs = part.column("n_shingles").to_numpy(), part.column("runs")
        return part.column("a").to_numpy(), spare(n), np.repeat(np.arange(len(n)), n), runs.flatten().to_numpy().view(np.uint64)

    items = classes.agg(F.sum("n_shingles")).first()[0] or 0
    linked = context.broadcast(marked(mostly_repeated(classes.select("a", "n_shingles", "runs"), whole, items)))

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield part.filter(pa.array(maybe_repeated(linked.value, part.column("a").to_numpy().view(np.uint64))))

    able = map_batches(classes.select("a", "node", "n_shingles", "runs"), near, f"a long, node {kind}, n_shingles long, runs array<long>")

    # The rarest runs first; those of one class only count in its size. A run's number starts with how common it is (the
    # logarithm, in a byte) and goes on with 56 bits of its hash, so that numbers alone give the order.
    held = able.select("node", "n_shingles", F.explode("runs").alias("run"))
    spread = held.groupBy("run").agg(F.count("*").alias("n")).where("n > 1")
    common = F.least(F.floor(4 * F.log2("n")), F.lit(127))
    number = F.shiftleft(common, 56).bitwiseOR(F.shiftrightunsigned("run", 8))
    sets = held.join(spread, "run").groupBy("node", "n_shingles").agg(F.sort_array(F.collect_list(number)).alias("runs"))
    least = F.ceil(F.col("n_shingles") * percent / 100).cast("int")
    sets = sets.withColumn("prefix", F.size("runs") - least + 1).where("prefix > 0").checkpoint()
    starts = sets.select("node", F.explode(F.slice("runs", F.lit(1), F.col("prefix"))).alias("run"))
    meets = starts.groupBy("run").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    blocks = components(starts.join(meets, "run").select(F.col("node").alias("a"), "b"))

    links = join_blocks(sets, blocks.checkpoint(), percent)
    groups = components(links)
    named = classes.select("a", "b", "n_shingles", "node").join(groups, "node", "left").select(
        F.col("a").alias("_a"), F.col("b").alias("_b"), F.col("n_shingles").alias("_n"), F.coalesce("root", "node").alias("component_id")
    )
    return rows.join(named, F.expr("a = _a AND b = _b AND n_shingles = _n"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def join_blocks(sets: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Links (columns a, b) that connect the similar sets of each block.

    Small blocks share tasks. A block of over BLOCK sets is cut into parts, and no task holds more than two of them. At
    first every part only meets part 0, which joins the many copies of one text into one group, in work that grows with
    their number. Sets of that group need not meet again; the others then meet each other and the group.
    """
    sized = blocks.join(blocks.groupBy("root").agg(F.count("*").alias("members")), "root")
    tasks = max(1, blocks.count() // (BLOCK // 2))
    parts = F.ceil(F.col("members") / BLOCK).cast("int")
    part = F.pmod(F.xxhash64("node"), parts).cast("int")
    partners = F.when(part == 0, F.sequence(F.lit(1), parts - 1)).otherwise(F.array(F.lit(0)))
    small = F.array(F.struct(F.pmod(F.xxhash64("root"), F.lit(tasks)).alias("block"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    dealt = sized.select("node", F.explode(F.when(parts > 1, _meetings(part, partners)).otherwise(small)).alias("task"))
    links = _link(sets, dealt, percent).checkpoint()

    large = sized.where(F.col("members") > BLOCK)
    if large.isEmpty():
        return links
    grouped = large.join(components(links).withColumnRenamed("root", "group"), "node", "left").withColumn("group", F.coalesce("group", "node"))
    main = (
        grouped.groupBy("root", "group")
        .agg(F.count("*").alias("n"))
        .groupBy("root")
        .agg(F.max(F.struct("n", "group")).alias("main"))
    )
    inside, outside = F.col("main.n"), F.col("members") - F.col("main.n")
    first, rest = F.ceil(inside / BLOCK).cast("int"), F.ceil(outside / BLOCK).cast("int")
    member = F.col("group") == F.col("main.group")
    part = F.when(member, F.pmod(F.xxhash64("node"), first)).otherwise(first + F.pmod(F.xxhash64("node"), rest)).cast("int")
    partners = F.sequence(F.when(member, first).otherwise(F.lit(0)), first + rest - 1)
    left = grouped.join(main, "root").where(outside > 0)
    dealt = left.select("node", F.explode(_meetings(part, F.filter(partners, lambda k: k != part))).alias("task"))
    return links.union(_link(sets, dealt, percent))


def _meetings(part: Column, partners: Column) -> Column:
    """The tasks in which a part of a block (column root) meets each of its partners."""
    return F.transform(partners, lambda k: F.struct(F.col("root").alias("block"), F.least(k, part).alias("i"), F.greatest(k, part).alias("j")))


def _link(sets: DataFrame, dealt: DataFrame, percent: int) -> DataFrame:
    """Links between the similar sets of each task; `dealt` has a row for each node and task."""

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("node", ignore_index=True)
        found = trie_join(list(group["runs"]), group["n_shingles"].to_numpy(), percent)
        out = pd.DataFrame({"a": group["node"], "b": group["node"].to_numpy()[found]})
        return out[out["a"] != out["b"]]

    rows = sets.join(dealt, "node").select("node", "n_shingles", "runs", "task")
    return rows.groupBy("task.block", "task.i", "task.j").applyInPandas(link, "a long, b long")


def keep_first(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """The rows of `docs` without those that a row of smaller doc_id in their near-duplicate group stands for."""
    later = near_groups(docs, words, percent).where("doc_id <> component_id").select("doc_id").checkpoint()
    if later.count() <= _BROADCAST_IDS:  # then no text moves
        later = F.broadcast(later)
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_groups(spark.read.parquet(f"{root}/documents.parquet"))
