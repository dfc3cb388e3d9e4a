"""Quality classifier: histogram gradient-boosted trees over statistics of whole texts.

Statistics are cut into at most 64 bins; each tree picks its splits from histograms of gradients. The fitted trees are
complete binary trees flattened into arrays, so a batch of texts walks all of them with numpy look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.batches import map_texts
from leadscope.llm.examples import chosen, fold, training_labels
from leadscope.llm.words import SPACE, per_text, split_words

_BYTES = np.arange(256)
_CLASSES = (
    (_BYTES >= 65) & (_BYTES <= 90),
    (_BYTES >= 48) & (_BYTES <= 57),
    np.isin(_BYTES, list(b".,;:?!'\"()-")),
    np.isin(_BYTES, list(b"!")),
    np.isin(_BYTES, list(b"#*$%&|<>@^~=+_\\/{}[]")),
    _BYTES == 10,
    _BYTES >= 128,
)


def statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics per text: sizes, shares of kinds of characters, and how varied and repeated its words are."""
    words = split_words(column)
    n, size = words.counts, np.diff(words.offsets)
    some, long = np.maximum(n, 1), np.maximum(size, 1)
    hashes, text = words.hashes(), words.documents()
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    order = np.lexsort((hashes, text))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    kinds = [per_text(kind[words.data], words.offsets) / long for kind in _CLASSES]
    plain = per_text(~(_CLASSES[2] | _CLASSES[4])[words.data[words.ends - 1]], words.first) / some
    letters = per_text(~SPACE[words.data], words.offsets) / some
    rest = [np.log1p(n), np.log1p(size), letters, per_text(again, words.first) / some, np.bincount(text, new, len(n)) / some, plain]
    return np.stack([*rest, *kinds], 1)


@dataclass
class Trees:
    """`feature` and `cut` of each inner node and `value` of each leaf, one row per tree; node k has children 2k+1 and 2k+2."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    level: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.level), np.arange(len(x))
        depth = int(np.log2(self.value.shape[1])) if len(self.value) else 0
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += value[node - (value.size - 1)]
        return 1 / (1 + np.exp(-total))


def boost(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64) -> Trees:
    """Fit boosted trees for logistic loss. One label only, or no row, gives a constant score."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    inner, leaves = 2**depth - 1, 2**depth
    out = Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, leaves)), float(np.log(share / (1 - share))))
    if not 0 < y.sum() < len(y):
        return out
    cuts = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    binned = np.stack([np.searchsorted(c, x[:, f], "left") for f, c in enumerate(cuts)], 1)
    total, found = np.full(len(y), out.level), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        feature, cut = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            own, best = node - first, np.full(count, 1e-6)
            split = np.full(count, bins)
            for f, c in enumerate(cuts):
                key = own * bins + binned[:, f]
                g = np.bincount(key, gradient, count * bins).reshape(count, bins).cumsum(1)
                h = np.bincount(key, weight, count * bins).reshape(count, bins).cumsum(1)
                right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + 1) + right_g**2 / (right_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = np.where((h > 1) & (right_h > 1), gain, 0)[:, : len(c)]
                if not gain.shape[1]:
                    continue
                at = gain.argmax(1)
                top = gain[np.arange(count), at]
                for k in np.flatnonzero(top > best):
                    best[k], feature[first + k], cut[first + k], split[k] = top[k], f, c[at[k]], at[k]
            node = 2 * node + 1 + (binned[np.arange(len(y)), feature[node]] > split[own])
        leaf = node - inner
        value = rate * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, weight, leaves) + 1)
        total += value[leaf]
        found.append((feature, cut, value))
    out.feature, out.cut, out.value = (np.stack(part) for part in zip(*found, strict=True))
    return out


def fit(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000) -> Trees:
    """Learn from the `docs` (doc_id, text) that have a row in `labels` (doc_id, label 0/1).

    At most `max_examples` are used, chosen by a hash of their id. Only their statistics reach the driver.
    """

    def work(part: pa.RecordBatch) -> dict:
        x = statistics(part.column("text"))
        return {"label": part.column("label"), "x": pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(pa.list_(pa.float64()))}

    rows = map_texts(chosen(docs, labels, max_examples).select("text", "label"), work, "label int, x array<double>").toPandas()
    x = np.array(rows["x"].tolist()).reshape(len(rows), len(_CLASSES) + 6)
    return boost(x, (rows["label"].to_numpy() > 0).astype(float))


def score(docs: DataFrame, trees: Trees) -> DataFrame:
    """Score every row of `docs` (columns doc_id, text): doc_id and score (0 to 1). Null texts count as empty.

    Repeated rows are each scored; other columns are ignored.
    """

    def work(part: pa.RecordBatch) -> dict:
        return {"doc_id": part.column("doc_id"), "score": trees.score(statistics(part.column("text")))}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), work, f"doc_id {kind}, score double")


def quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from the labelled rows outside the held-out fold."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    trees = fit(docs, training_labels(spark.read.parquet(f"{root}/labels.parquet"), "quality"))
    return score(docs, trees).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )
