"""Toxicity scores from the nearest labelled examples.

Texts are compared by the TF-IDF cosine of all their terms: words of any length, the beginnings of longer words (so that
inflected forms meet) and pairs of characters in scripts without spaces. Every term counts in a text's length, also one
that no example has. Terms that tell toxic from clean examples apart weigh more; none is left out. The neighbours are
exact, found through a block-max index: similar examples lie in one block, and for each common term the index keeps the
largest weight in every block. With the short lists of the other terms, these bound what a block can reach, so only blocks
that may hold one of the nearest examples are compared term by term. The
neighbours' votes, weighted by closeness, give a score that is calibrated on the examples themselves (each left out of
its own vote).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.batches import map_batches, map_texts, slices
from leadscope.llm.examples import chosen, fold, training_labels
from leadscope.llm.words import mix, split_words

BLOCK = 32
COMMON = 1024  # so many of the most common terms have a weight, often 0, for every example: no lists, but small matrices
TEXTS = 64
BEGINNING = 5
TELLING = 25.0  # how much more a term weighs for each step of certainty that toxic and clean examples differ in it
_HASH_BITS = np.uint64(44)
_HASH = (np.uint64(1) << _HASH_BITS) - np.uint64(1)
_BREAK = np.ones(256, bool)
_BREAK[[*range(48, 58), *range(97, 123), *range(128, 256)]] = False


def _unspaced(data: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces begin: Thai, Lao, Burmese, Khmer, kana and Chinese characters."""
    after = np.append(data[1:], np.uint8(0)) if len(data) else data
    south = (data == 0xE0) & (after >= 0xB8) & (after <= 0xBB) | (data == 0xE1) & ((after >= 0x80) & (after <= 0x82) | (after >> 1 == 0x4F))
    east = (data == 0xE3) & (after > 0x80) | (data >= 0xE4) & (data <= 0xE9) | (data == 0xF0) & (after >= 0xA0)
    return np.flatnonzero(south | east)


def text_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of every distinct term of the texts, by text; A-Z folded."""
    words = split_words(column, lower=True, breaks=_BREAK)
    text, long = words.documents(), words.ends - words.starts > BEGINNING
    begun = replace(words, starts=words.starts[long], ends=words.starts[long] + BEGINNING)
    at = _unspaced(words.data)
    size = np.where(words.data[at] == 0xF0, 4, 3)
    code = np.zeros(len(at), np.uint64)
    for k in range(4):
        code = code << np.uint64(8) | np.where(k < size, words.data[np.minimum(at + k, len(words.data) - 1)], 0).astype(np.uint64)
    owner = np.searchsorted(words.offsets, at, "right") - 1
    pair = np.flatnonzero((at[1:] == at[:-1] + size[:-1]) & (owner[1:] == owner[:-1]))
    texts = np.concatenate([text, text[long], owner[pair]]).astype(np.uint64)
    hashes = np.concatenate([words.hashes(), begun.hashes(), mix(code[pair] << np.uint64(32) | code[pair + 1])])
    keys, counts = np.unique(texts << _HASH_BITS | hashes & _HASH, return_counts=True)
    return (keys >> _HASH_BITS).astype(np.int64), (keys & _HASH).astype(np.int64), counts


def _spread(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each begin to its end, and how many each has."""
    size = end - begin
    return np.repeat(begin - np.cumsum(size) + size, size) + np.arange(int(size.sum())), size


def similar_order(weights: np.ndarray) -> np.ndarray:
    """An order in which similar rows stand together: halves that lie nearer to one of two far rows, again and again."""

    def split(rows: np.ndarray) -> list[np.ndarray]:
        if len(rows) <= BLOCK:
            return [rows]

        def close(row: int) -> np.ndarray:
            return (weights @ weights[row])[rows]

        one = close(rows[int(np.argmin(close(rows[0])))])
        by = np.argsort(close(rows[int(np.argmin(one))]) - one, kind="stable")
        half = len(rows) // 2 // BLOCK * BLOCK or BLOCK
        return split(rows[by[:half]]) + split(rows[by[half:]])

    return np.concatenate(split(np.arange(len(weights))))


@dataclass
class Index:
    """Labelled examples by term; terms are numbered from the most common one on."""

    hashes: np.ndarray  # sorted
    numbers: np.ndarray  # the term of each hash
    importance: np.ndarray  # by term, and last that of a term no example has
    ids: np.ndarray
    places: np.ndarray  # of the examples in the order of their ids
    labels: np.ndarray
    common: np.ndarray  # weights of the first terms: block x term x example
    peaks: np.ndarray  # the largest of them: term x block
    begins: np.ndarray  # where the list of each other term begins, and the end
    examples: np.ndarray
    weights: np.ndarray
    curve: tuple[float, float]
    neighbours: int

    def vectors(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text number, term and unit-length TF-IDF weight of every term of the texts that an example has."""
        return self.weigh(*text_terms(column), len(column))

    def weigh(self, text: np.ndarray, found: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """`vectors` from the output of `text_terms` for `n` texts."""
        term = np.full(len(found), len(self.hashes))
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            term = np.where(self.hashes[place] == found, self.numbers[place], term)
        weight = (1 + np.log(counts)) * self.importance[term]
        norm = np.sqrt(np.bincount(text, weight * weight, n))
        known = term < len(self.hashes)
        return text[known], term[known], (weight / norm[text])[known]

    def post(self, example: np.ndarray, term: np.ndarray, weight: np.ndarray) -> None:
        """Build the matrices of the common terms and the lists of the others."""
        blocks, dense = len(self.ids) // BLOCK + 1, min(COMMON, len(self.hashes))
        often = term < dense
        self.common = np.zeros((blocks, dense, BLOCK), np.float32)
        self.common[example[often] // BLOCK, term[often], example[often] % BLOCK] = weight[often]
        self.peaks = np.ascontiguousarray(self.common.max(2).T)
        order = np.lexsort((example[~often], term[~often]))
        self.examples, self.weights = example[~often][order].astype(np.int32), weight[~often][order].astype(np.float32)
        self.begins = np.searchsorted(term[~often][order], np.arange(len(self.hashes) + 1)).astype(np.int32)

    def nearest(self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, count: int, k: int):
        """The k examples of highest cosine for each of `count` texts: (similarities, example numbers).

        Equally close examples come in the order of their ids.
        """
        best, which = np.zeros((count, k)), np.full((count, k), -1)
        for at in range(0, count if len(self.ids) else 0, TEXTS):
            rows = min(TEXTS, count - at)
            own = slice(*np.searchsorted(text, [at, at + rows]))
            scores, listed = self._scores(text[own] - at, term[own], weight[own], rows, k)
            limit = np.partition(scores, -k, 1)[:, -k] if k < len(self.ids) else np.zeros(rows)
            row, example = np.nonzero((scores >= limit[:, None] - 2e-6) & (scores > 0))
            close = listed[row, example] + self._common_part(text[own] - at, term[own], weight[own], row, example)
            close = np.round(close, 6)  # rounding errors don't decide between equally close examples
            order = np.lexsort((self.places[example], -close, row))
            row, example, close = row[order], example[order], close[order]
            place = np.arange(len(row)) - np.searchsorted(row, row)
            some = place < k
            best[at + row[some], place[some]], which[at + row[some], place[some]] = close[some], example[some]
        return best, which

    def _common_part(
        self, text: np.ndarray, term: np.ndarray, weight: np.ndarray, row: np.ndarray, example: np.ndarray
    ) -> np.ndarray:
        """What the common terms add to the cosine of each pair of text and example, in double precision.

        Each text is taken by itself, so its result doesn't depend on the texts beside it.
        """
        often = term < self.common.shape[1]
        text, term, weight = text[often], term[often], weight[often].astype(float)
        part = np.zeros(len(row))
        for one in np.unique(row):
            own, pairs = slice(*np.searchsorted(text, [one, one + 1])), slice(*np.searchsorted(row, [one, one + 1]))
            block, place = np.divmod(example[pairs, None], BLOCK)
            part[pairs] = self.common[block, term[own], place] @ weight[own]
        return part

    def _scores(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, rows: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Cosines of the examples in all blocks that may hold one of the k nearest; elsewhere no more than them.

        They are in single precision. The part of the terms that aren't common comes beside them in double precision.
        """
        blocks, n = len(self.common), len(self.ids)
        often = term < self.common.shape[1]
        dense = np.zeros((rows, self.common.shape[1]), np.float32)
        dense[row[often], term[often]] = weight[often]
        row, term, weight = row[~often], term[~often], weight[~often]
        entry, size = _spread(self.begins[term], self.begins[term + 1])
        at = np.repeat(row * (blocks * BLOCK), size) + self.examples[entry]
        listed = np.bincount(at, self.weights[entry] * np.repeat(weight, size), rows * blocks * BLOCK)
        listed = listed.reshape(rows, blocks * BLOCK)
        scores = listed.astype(np.float32)
        bound = dense @ self.peaks + scores.reshape(rows, blocks, BLOCK).max(2) + 2e-6  # more than rounding can lose
        # The most promising blocks first: they hold k examples, whose closeness the others have to reach.
        first = min(blocks, -(-k // BLOCK) + 1)
        wanted = np.zeros((rows, blocks), bool)
        np.put_along_axis(wanted, np.argpartition(-bound, first - 1, 1)[:, :first], True, 1)
        self._compare(dense, wanted, scores)
        if k < n:
            least = np.partition(scores, -k, 1)[:, -k]  # what is known of the others is no more than they reach
            self._compare(dense, ~wanted & (bound >= least[:, None]), scores)
        else:
            self._compare(dense, ~wanted, scores)
        return scores[:, :n], listed

    def _compare(self, dense: np.ndarray, wanted: np.ndarray, scores: np.ndarray) -> None:
        """Add what the common terms contribute in the wanted blocks of each text."""
        for block in np.flatnonzero(wanted.any(0)):
            own = np.flatnonzero(wanted[:, block])
            scores[own, block * BLOCK : (block + 1) * BLOCK] += dense[own] @ self.common[block]

    def votes(self, best: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Closeness-weighted share of toxic neighbours; far neighbours leave it near 0."""
        toxic = self.labels[which] * (which >= 0) if len(self.labels) else np.zeros_like(best)
        near = best * best
        return (near * toxic).sum(1) / (near.sum(1) + 0.05 * best.shape[1])

    def score(self, votes: np.ndarray) -> np.ndarray:
        slope, level = self.curve
        return 1 / (1 + np.exp(-(slope * votes + level)))


def calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve from votes to probabilities (Newton steps on a damped likelihood)."""
    x = np.stack([votes, np.ones(len(votes))], 1)
    w = np.array([0.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (labels - p) - 0.01 * w)
    return float(w[0]), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 6000, neighbours: int = 16) -> Index:
    """Index labelled texts: `docs` (doc_id, text) that have a row in `labels` (doc_id, label 0/1).

    At most `max_examples` are used, chosen by a hash of their id; repeated texts count once, as toxic if half of their
    labels or more say so. Their terms, not their texts, reach the driver. Without examples every text gets the score 0.5.
    """

    def rows(part: pa.RecordBatch) -> dict:
        text, found, counts = text_terms(part.column("text"))
        cut = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
        return {
            "id": part.column("id").cast(pa.string()),
            "label": part.column("label"),
            "term": pa.ListArray.from_arrays(cut, found),
            "n": pa.ListArray.from_arrays(cut, counts.astype(np.int32)),
        }

    toxic = (F.avg("label") >= 0.5).cast("int").alias("label")
    examples = chosen(docs, labels, max_examples).groupBy("text").agg(F.min("id").alias("id"), toxic)
    held = map_texts(examples, rows, "id string, label int, term array<long>, n array<int>").toArrow().sort_by("id")
    toxic, ids, none = held["label"].to_numpy() > 0, np.array(held["id"].to_pylist(), str), np.zeros(0, np.int64)
    example = np.repeat(np.arange(len(ids), dtype=np.int32), pa.compute.list_value_length(held["term"]).to_numpy())
    found, counts = (pa.compute.list_flatten(held[name]).to_numpy() for name in ("term", "n"))
    del held

    hashes, code, spread = np.unique(found, return_inverse=True, return_counts=True)
    numbers = np.empty(len(hashes), np.int64)
    numbers[np.argsort(-spread, kind="stable")] = np.arange(len(hashes))
    a = np.bincount(code, toxic[example], len(hashes))
    b = spread - a
    odds = np.log((a + 0.5) / (toxic.sum() + 1)) - np.log((b + 0.5) / ((~toxic).sum() + 1))
    sure = np.abs(odds) / np.sqrt(1 / (a + 0.5) + 1 / (b + 0.5))
    telling = 1 + TELLING * np.maximum(0, sure - 2.5) * (np.abs(odds) > 2)
    del code
    importance = np.full(len(hashes) + 1, 1 + np.log(len(ids) + 1))
    importance[numbers] = (1 + np.log((len(ids) + 1) / (spread + 1))) * telling
    index = Index(hashes, numbers, importance, ids, none, toxic.astype(np.int64), none, none, none, none, none, (0.0, 0.0), neighbours)
    if not len(ids):
        return index

    parts = []
    for at in range(0, len(ids), TEXTS):  # in small parts, since the driver also holds the rest
        own = slice(*np.searchsorted(example, [at, at + TEXTS]))
        text, term, weight = index.weigh(example[own] - at, found[own], counts[own], min(TEXTS, len(ids) - at))
        parts.append(((text + at).astype(np.int32), term.astype(np.int32), weight.astype(np.float32)))
    del example, found, counts
    text, term, weight = (np.concatenate(column) for column in zip(*parts, strict=True))
    del parts
    often = np.zeros((len(ids), min(COMMON, len(hashes))), np.float32)
    some = term < often.shape[1]
    often[text[some], term[some]] = weight[some]
    order = similar_order(often)
    del often, some
    index.places, index.ids, index.labels = order, ids[order], index.labels[order]
    text = np.argsort(order).astype(np.int32)[text]
    order = np.argsort(text, kind="stable")
    text, term, weight = text[order], term[order], weight[order]
    del order
    index.post(text, term, weight)
    best, which = np.zeros((len(ids), neighbours + 1)), np.zeros((len(ids), neighbours + 1), int)
    for at in range(0, len(ids), 16):
        own = slice(*np.searchsorted(text, [at, at + 16]))
        few = min(16, len(ids) - at)
        best[at : at + few], which[at : at + few] = index.nearest(text[own] - at, term[own], weight[own], few, neighbours + 1)
    own = which == np.arange(len(ids))[:, None]
    own[~own.any(1), -1] = True
    index.curve = calibrate(index.votes(best[~own].reshape(len(ids), -1), which[~own].reshape(len(ids), -1)), index.labels)
    return index


def score(docs: DataFrame, index: Index, evidence: int = 3) -> DataFrame:
    """Score every row of `docs` (columns doc_id, text).

    Returns doc_id, score (0 to 1) and the ids and similarities of the `evidence` closest examples. Null and empty
    texts and texts that share no term with an example have no neighbours and get the score of no evidence. Repeated rows
    are each scored; other columns of `docs` are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def work(part: pa.RecordBatch) -> dict:
        own = shared.value
        text, term, weight = own.vectors(part.column("text"))
        best, which = own.nearest(text, term, weight, part.num_rows, own.neighbours)
        some = which[:, :evidence] >= 0
        cut = np.append(0, np.cumsum(some.sum(1))).astype(np.int32)
        return {
            "doc_id": part.column("doc_id"),
            "score": own.score(own.votes(best, which)),
            "nearest": pa.ListArray.from_arrays(cut, pa.array([str(own.ids[i]) for i in which[:, :evidence][some]], pa.string())),
            "similarity": pa.ListArray.from_arrays(cut, best[:, :evidence][some]),
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(
        docs.select("doc_id", "text"), work, f"doc_id {kind}, score double, nearest array<string>, similarity array<double>"
    )


def keep_clean(docs: DataFrame, index: Index, below: float) -> DataFrame:
    """The rows of `docs` whose text scores below `below`, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for part in slices(batch):
                text, term, weight = own.vectors(part.column("text"))
                votes = own.votes(*own.nearest(text, term, weight, part.num_rows, own.neighbours))
                yield part.filter(pa.array(own.score(votes) < below))

    return map_batches(docs, run, docs.schema)


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled rows outside the held-out fold."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    index = fit(docs, training_labels(spark.read.parquet(f"{root}/labels.parquet"), "toxic"))
    return score(docs, index).select(
        "doc_id",
        (fold(4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "nearest",
        "similarity",
    )
