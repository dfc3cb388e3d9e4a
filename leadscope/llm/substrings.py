"""Remove passages that repeat an earlier one: every word in a window of words seen before.

Two passes over the texts. The first sketches how often windows occur: each window counts under its anchor, the run of
half its words with the smallest hash, so equal windows count together and a count is never too low. The second groups
only the windows that may repeat, by their 128-bit hash, and finds the first place of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadscope.llm.batches import map_texts
from leadscope.llm.sketch import cells_for, maybe_repeated, repeated_cells, text_size
from leadscope.llm.words import Words, inside, split_words, window_hashes

_NO_ID = -(2**63)


def _sliding(best: np.ufunc, values: np.ndarray, count: int) -> np.ndarray:
    """The `best` of every `count` consecutive values."""
    done = 1
    while done < count:
        step = min(done, count - done)
        values = best(values[:-step], values[step:]) if step else values
        done += step
    return values


def anchors(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window of `size` words within one text, and the anchors found, once for each place."""
    short = size // 2
    runs = window_hashes(hashes, short, seed=11)
    reach = size - short + 1
    starts = inside(words.first, size)
    if not len(starts):
        return starts.astype(np.uint64), starts.astype(np.uint64)
    least = _sliding(np.minimum, runs, reach)
    valid = np.zeros(len(runs) + reach - 1, np.uint64)
    valid[reach - 1 + starts] = least[starts]
    chosen = _sliding(np.maximum, valid, reach)[: len(runs)] == runs
    return least[starts], runs[chosen]


def join_words(words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of the kept words with a space after each, and the offsets between texts."""
    starts, sizes = words.starts[keep], (words.ends - words.starts)[keep] + 1
    upto = np.append(0, np.cumsum(sizes))
    at = np.repeat(starts - upto[:-1], sizes) + np.arange(int(upto[-1]))
    out = np.append(words.data, np.uint8(32))[at]
    out[upto[1:] - 1] = 32
    return out, upto[np.append(0, np.cumsum(keep))[words.first]]


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """Runs of windows that repeat an earlier one: doc_id, start, count (rows per document in any order).

    Within a few megabytes of text only the first place of a window is compared with the rest of the corpus, so a
    window in a third of all documents makes few rows.
    """

    def counted(part: pa.RecordBatch) -> np.ndarray:
        words = split_words(part.column("text"))
        return anchors(words, words.hashes(), size)[1]

    bits = repeated_cells(docs.select("text"), counted, cells_for(2 * text_size(docs) / 6 / (size / 4 + 1)), rows=2)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def candidates(part: pa.RecordBatch) -> dict:
        words = split_words(part.column("text"))
        hashes = words.hashes()
        near = maybe_repeated(shared.value, anchors(words, hashes, size)[0], rows=2)
        starts = inside(words.first, size)[near]
        text = np.searchsorted(words.first, starts, "right") - 1
        ids = np.asarray(part.column("doc_id").fill_null(_NO_ID), np.int64)[text]
        begin = starts - words.first[text]
        a = window_hashes(hashes, size, seed=1)[starts]
        b = window_hashes(words.hashes(seed=2)[: len(hashes)], size, seed=2)[starts]
        order = np.lexsort((begin, ids, b, a))
        a, b, ids, begin = a[order], b[order], ids[order], begin[order]
        new = np.ones(len(a), bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        first = np.flatnonzero(new)[np.cumsum(new) - 1]
        again = (ids != ids[first]) | (begin != begin[first])
        # repeats within this part need no further look: join them into runs
        late = np.lexsort((begin[again], ids[again]))
        run_id, run_at = ids[again][late], begin[again][late]
        head = np.ones(len(late), bool)
        head[1:] = (run_id[1:] != run_id[:-1]) | (run_at[1:] > run_at[:-1] + 1)
        heads = np.flatnonzero(head)
        lengths = run_at[np.append(heads[1:], len(late))[: len(heads)] - 1] - run_at[heads] + 1
        return {
            "a": np.concatenate([a[new].view(np.int64), run_id[heads]]),
            "b": np.concatenate([b[new].view(np.int64), run_at[heads]]),
            "doc_id": np.concatenate([ids[new], run_id[heads]]),
            "start": np.concatenate([begin[new], run_at[heads]]).astype(np.int32),
            "count": np.concatenate([np.ones(new.sum(), np.int32), lengths.astype(np.int32)]),
            "again": np.repeat([False, True], [int(new.sum()), len(heads)]),
        }

    found = map_texts(
        docs.select("doc_id", "text"),
        candidates,
        "a long, b long, doc_id long, start int, count int, again boolean",
        limit=4 << 20,
    )
    earliest = F.min(F.struct("doc_id", "start")).over(Window.partitionBy("a", "b", "again"))
    return found.withColumn("first", earliest).where(F.col("again") | (F.struct("doc_id", "start") != F.col("first"))).select(
        "doc_id", "start", "count"
    )


def remove_repeats(docs: DataFrame, size: int = 20) -> DataFrame:
    """Take out of every row of `docs` (columns doc_id, text) the words in windows of `size` words seen earlier.

    Earlier means a smaller doc_id (an integer; null comes first), or an earlier place in the same document. Windows
    are judged on the texts as given. Returns doc_id, n_words, n_removed and text: the words left, joined by one space.
    Null texts have no words. Rows with one doc_id count as the same document.
    """
    runs = (
        repeated_windows(docs, size)
        .groupBy(F.col("doc_id").alias("_id"))
        .agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))
    )
    rows = docs.select("doc_id", "text").join(runs, F.coalesce("doc_id", F.lit(_NO_ID)) == F.col("_id"), "left")

    def work(part: pa.RecordBatch) -> dict:
        words = split_words(part.column("text"))
        change = np.zeros(len(words.starts) + 1, np.int64)
        starts, counts = part.column("starts"), part.column("counts")
        lengths = np.asarray(pa.compute.list_value_length(starts).fill_null(0))
        begin = np.asarray(starts.flatten(), np.int64) + np.repeat(words.first[:-1], lengths)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + np.asarray(counts.flatten(), np.int64) + size - 1, -1)
        keep = np.cumsum(change)[:-1] == 0
        left, offsets = join_words(words, keep)
        whole = left.tobytes()
        texts = [whole[a : max(a, b - 1)] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        kept = np.diff(np.append(0, np.cumsum(keep))[words.first])
        return {
            "doc_id": part.column("doc_id"),
            "n_words": words.counts,
            "n_removed": words.counts - kept,
            "text": pa.array(texts, pa.binary()).cast(pa.string()),
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(rows.select("doc_id", "text", "starts", "counts"), work, f"doc_id {kind}, n_words long, n_removed long, text string")


def substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word counts and the digest of what is left without repeated 20-word windows."""
    left = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
