"""Language identification: multinomial naive Bayes over hashed character n-grams.

The n-gram counts of all training texts are summed by Spark into one matrix of languages by buckets, whose size depends
on neither. Its log-probabilities are broadcast, and whole batches of texts are scored by table look-ups.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.batches import map_texts
from leadscope.llm.examples import fold
from leadscope.llm.words import mix, text_bytes

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    found = np.zeros(0x110000, np.uint32)
    for point in range(0x110000):
        c = chr(point)
        if c.isalpha():
            low = c.lower()
            found[point] = ord(low) if len(low) == 1 else point
    return found


def ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every 1 to 3-gram that ends in a letter, and which texts have a letter."""
    data, offsets = text_bytes(column)
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    letters = _letters()[points].astype(np.uint64)
    text = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
    kept = letters > 0
    texts, buckets, run = [], [], letters.copy()
    for order in ORDERS:
        if order > 1:
            back = np.zeros(len(letters), np.uint64)
            back[order - 1 :] = letters[: -(order - 1)]
            back[order - 1 :][text[order - 1 :] != text[: -(order - 1)]] = 0
            run = run | back << np.uint64(21 * (order - 1))
        texts.append(text[kept])
        buckets.append((mix(run[kept] + np.uint64(order)) % np.uint64(BUCKETS)).astype(np.int64))
    return np.concatenate(texts), np.concatenate(buckets), np.bincount(text[kept], minlength=len(begins) - 1) > 0


def fit(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability for each bucket, from all rows with a text and a lang.

    The last row of the matrix holds the log share of each language's texts. No usable row gives no language.
    """

    def count(part: pa.RecordBatch) -> dict:
        names = part.column("lang").dictionary_encode()
        text, bucket, _ = ngrams(part.column("text"))
        code = np.asarray(names.indices)
        found = np.bincount(code[text] * (BUCKETS + 1) + bucket, minlength=len(names.dictionary) * (BUCKETS + 1))
        found[BUCKETS :: BUCKETS + 1] = np.bincount(code, minlength=len(names.dictionary))
        some = np.flatnonzero(found)
        return {"lang": names.dictionary.take(some // (BUCKETS + 1)), "bucket": some % (BUCKETS + 1), "n": found[some]}

    used = examples.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sums = map_texts(used, count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(sums["lang"].unique())
    counts = np.zeros((len(langs), BUCKETS + 1))
    counts[np.searchsorted(langs, sums["lang"]), sums["bucket"]] = sums["n"]
    grams = np.log((counts[:, :-1] + 0.5) / (counts[:, :-1].sum(1, keepdims=True) + 0.5 * BUCKETS))
    share = np.log(counts[:, -1:] / max(counts[:, -1].sum(), 1))
    return langs, np.ascontiguousarray(np.hstack([grams, share]).T)


def identify(docs: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """Language of every row of `docs` (columns doc_id, text): doc_id, lang_pred, score (posterior probability).

    A null text or one without a letter is `und` with score 0, and so is every text if no language was learned. Ties go
    to the first language by name. Repeated rows are each scored; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)
    names = np.array([*langs, "und"], dtype=object)

    def work(part: pa.RecordBatch) -> dict:
        table = shared.value
        text, bucket, some = ngrams(part.column("text"))
        if not len(langs):
            some[:] = False
        total = np.stack([np.bincount(text, table[:-1, k][bucket], len(some)) for k in range(len(langs))] or [np.zeros(len(some))], 1)
        total = total + table[-1] if len(langs) else total
        best = total.argmax(1)
        sure = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
        return {"doc_id": part.column("doc_id"), "lang_pred": pa.array(names[np.where(some, best, len(langs))], pa.string()), "score": np.where(some, sure, 0.0)}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), work, f"doc_id {kind}, lang_pred string, score double")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold (remainder 0 of 5)."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return identify(docs, *fit(docs.where(fold(5) != 0))).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score"
    )
