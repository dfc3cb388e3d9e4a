"""Ranked lexical search: the best documents for each query text, exactly, through ball trees.

A document is a sparse vector with one entry per term, a query has a weight per term, and a score is their inner product.
Each task puts its documents into ball trees. No document in a ball scores above query x centre + length of the query x
radius, nor above the query's product with how far the ball reaches along each term, which is the closer bound where
documents share few terms. A query opens the most promising balls first and stops when no other can reach its best
documents any more.
The bounds are rounded up; scores are whole numbers and are worked out exactly for the documents of an opened leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.llm.batches import map_batches, map_texts
from leadscope.llm.words import split_words

LEAF = 16
TREE = 4096
QUERY_TEXT = 1 << 20
_NOT_A_TERM = np.ones(256, bool)
_NOT_A_TERM[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False
_NO_ID = np.iinfo(np.int64).max


def _spans(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


def _entries(first: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The places of all entries of some rows, one row after the other."""
    size = first[rows + 1] - first[rows]
    return np.repeat(first[rows] - np.cumsum(size) + size, size) + np.arange(int(size.sum()))


@dataclass(frozen=True)
class Queries:
    """Queries as sparse vectors over the terms that they hold; `first` tells where each one begins."""

    first: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    importance: np.ndarray  # by term

    def products(self, vector: np.ndarray) -> np.ndarray:
        """Inner product of each query with a vector that has an entry per term."""
        upto = _spans(self.weights / np.sqrt(np.maximum(self.importance, 1))[self.terms] * vector[self.terms])
        return upto[self.first[1:]] - upto[self.first[:-1]]

    def lengths(self) -> np.ndarray:
        upto = _spans(self.weights**2 / np.maximum(self.importance, 1)[self.terms])
        return np.sqrt(np.maximum(upto[self.first[1:]] - upto[self.first[:-1]], 0))


class BallTree:
    """A ball tree over documents (whole-number entries `values` of `terms`; `first` tells where each document begins).

    For the balls, entries are multiplied by the root of their term's importance and the queries divided by it. Inner products
    stay the same, and rare terms, which decide a ranking, also decide which documents share a ball.
    """

    def __init__(self, first: np.ndarray, terms: np.ndarray, values: np.ndarray, queries: Queries) -> None:
        self.first, self.terms, self.values, self.queries = first, terms, values, queries
        self.scaled = values * np.sqrt(np.maximum(queries.importance, 1))[terms]
        self.squares = np.add.reduceat(self.scaled**2, first[:-1])
        self.below: list[tuple[int, int] | np.ndarray] = []
        self.bounds: list[np.ndarray] = []
        self.lengths = queries.lengths()
        self._grow(np.arange(len(first) - 1))

    def _distances(self, entries: np.ndarray, rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        """Squared distance of each row to a point."""
        begin = _spans(self.first[rows + 1] - self.first[rows])[:-1]
        return self.squares[rows] + point @ point - 2 * np.add.reduceat(self.scaled[entries] * point[self.terms[entries]], begin)

    def _point(self, row: int) -> np.ndarray:
        own = slice(self.first[row], self.first[row + 1])
        point = np.zeros(len(self.queries.importance))
        point[self.terms[own]] = self.scaled[own]
        return point

    def _grow(self, rows: np.ndarray) -> int:
        entries = _entries(self.first, rows)
        centre = np.bincount(self.terms[entries], self.scaled[entries], len(self.queries.importance)) / len(rows)
        apart = self._distances(entries, rows, centre)
        slack = 1e-9 * (self.squares[rows].max() + centre @ centre)  # more than rounding can lose
        radius = math.sqrt(max(apart.max(), 0) + slack)
        number = len(self.below)
        self.below.append(rows)
        reach = np.zeros(len(centre))
        np.maximum.at(reach, self.terms[entries], self.scaled[entries])
        ball = self.queries.products(centre) + self.lengths * radius
        self.bounds.append(np.minimum(ball, self.queries.products(reach)) * (1 + 1e-9) + 1)
        if len(rows) > LEAF:
            one = self._distances(entries, rows, self._point(rows[int(apart.argmax())]))
            other = self._distances(entries, rows, self._point(rows[int(one.argmax())]))
            order = np.argsort(one - other, kind="stable")
            self.below[number] = self._grow(rows[order[: len(rows) // 2]]), self._grow(rows[order[len(rows) // 2 :]])
        return number

    def search(self, ids: np.ndarray, best: list[tuple[np.ndarray, np.ndarray]], k: int) -> int:
        """Bring `best` (scores and ids of each query, highest first) up to date; returns the number of leaves opened."""
        weight, opened = np.zeros(len(self.queries.importance), np.int64), 0
        bounds = np.array(self.bounds)
        for q in range(len(best)):
            own = slice(self.queries.first[q], self.queries.first[q + 1])
            weight[self.queries.terms[own]] = self.queries.weights[own]
            scores, found = best[q]
            limit = scores[-1] if len(scores) == k else 1
            bound = bounds[:, q]
            heap = [(-bound[0], 0)]
            while heap and -heap[0][0] >= limit:
                below = self.below[heappop(heap)[1]]
                if isinstance(below, tuple):
                    for child in below:
                        if bound[child] >= limit:
                            heappush(heap, (-bound[child], child))
                    continue
                opened += 1
                entries = _entries(self.first, below)
                begin = _spans(self.first[below + 1] - self.first[below])[:-1]
                new = np.add.reduceat(self.values[entries] * weight[self.terms[entries]], begin)
                good = new >= limit
                if good.any():
                    scores, found = np.append(scores, new[good]), np.append(found, ids[below[good]])
                    order = np.lexsort((found, -scores))[:k]
                    scores, found = scores[order], found[order]
                    limit = scores[-1] if len(scores) == k else 1
            best[q] = scores, found
            weight[self.queries.terms[own]] = 0
        return opened


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Where the terms of each text begin, and the hash of every term; A-Z folded."""
    words = split_words(column, lower=True, breaks=_NOT_A_TERM)
    return words.first, words.hashes()


def _search_block(docs: DataFrame, items: pa.Table, k: int) -> DataFrame:
    """Best documents of a bounded block of queries: item (its number), doc_id, score; up to `k` from every task."""
    spark = docs.sparkSession
    first, hashes = _terms(items["text"].combine_chunks() if items["text"].num_chunks else pa.array([], pa.string()))
    known, at = np.unique(hashes, return_inverse=True)
    vocabulary = spark.sparkContext.broadcast(known)

    def read(part: pa.RecordBatch) -> dict:
        begin, found = _terms(part.column("text"))
        place = np.minimum(np.searchsorted(vocabulary.value, found), max(len(vocabulary.value) - 1, 0))
        held = np.flatnonzero(vocabulary.value[place] == found) if len(vocabulary.value) else np.zeros(0, np.int64)
        text = np.searchsorted(begin, held, "right") - 1
        pair, times = np.unique(text << 32 | place[held], return_counts=True)
        cut = np.searchsorted(pair >> 32, np.arange(part.num_rows + 1)).astype(np.int32)
        return {
            "doc_id": part.column("doc_id"),
            "n": np.diff(begin),
            "terms": pa.ListArray.from_arrays(cut, (pair & 0xFFFFFFFF).astype(np.int32)),
            "times": pa.ListArray.from_arrays(cut, times.astype(np.int32)),
        }

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=len(known))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": some, "df": total[some]})

    sparse = map_texts(docs.select("doc_id", "text"), read, "doc_id long, n long, terms array<int>, times array<int>").checkpoint()
    count, length = sparse.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = map_batches(sparse.select("terms"), spread, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    importance = np.zeros(len(known), np.int64)
    importance[held["term"].to_numpy()] = [math.floor(1000 * math.log((2 * count + 2) / (2 * df + 1))) for df in held["df"].to_pylist()]
    pair, times = np.unique(np.repeat(np.arange(len(items)), np.diff(first)) << 32 | at, return_counts=True)
    term = pair & 0xFFFFFFFF
    queries = spark.sparkContext.broadcast(
        Queries(np.searchsorted(pair >> 32, np.arange(len(items) + 1)), term, times * importance[term], importance)
    )

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(items)
        for batch in batches:
            batch = batch.filter(pa.array(batch.column("terms").value_lengths().to_numpy() > 0))
            for at in range(0, batch.num_rows, TREE):
                own = batch.slice(at, TREE)
                size = own.column("terms").value_lengths().to_numpy()
                m = 75 + 25 * own.column("n").to_numpy() * count // length
                times = own.column("times").flatten().to_numpy().astype(np.int64)
                values = 1_000_000_000 * times // (1000 * times + 12 * np.repeat(m, size))
                tree = BallTree(_spans(size), own.column("terms").flatten().to_numpy(), values, queries.value)
                tree.search(own.column("doc_id").fill_null(_NO_ID).to_numpy(), best, k)
        for item, (scores, found) in enumerate(best):
            yield pa.RecordBatch.from_pydict(
                {"item": np.full(len(scores), item), "doc_id": pa.array(found, mask=found == _NO_ID), "score": scores}
            )

    return map_batches(sparse.where("size(terms) > 0"), search, "item long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The `k` documents of `docs` (doc_id, an integer, and text) that score highest for each row of `items` (item_id, text).

    Terms are runs of digits, letters and characters outside ASCII, A-Z folded. A document scores, for each term of the item,
    repeats included, the term's importance (higher for rarer terms) times a share that rises with the term's count in the
    document and falls with the document's length. Returns item_id, rank (from 1), doc_id and score; equal scores rank by
    doc_id, null last. Documents with score 0 aren't returned, so null and empty texts never are.

    Items are searched about a million characters at a time; each such block reads the documents once. Repeated rows of
    `items` count once; rows that share an item_id but not the text are each ranked on their own. Repeated documents are
    each ranked. Other columns are ignored.
    """
    spark = docs.sparkSession
    item_type = items.schema["item_id"].dataType
    found, block, size = [], [], 0

    def run(block: list) -> DataFrame:
        table = pa.table({"text": pa.array([r["text"] for r in block], pa.string())})
        names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(block)], f"item long, item_id {item_type.simpleString()}")
        best = _search_block(docs, table, k)
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")

    for row in items.select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator():
        if block and size + len(row["text"] or "") > QUERY_TEXT:
            found.append(run(block))
            block, size = [], 0
        block.append(row)
        size += len(row["text"] or "")
    found.append(run(block))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return best_documents(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
