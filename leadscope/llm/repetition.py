"""Quality rules with a suffix array: how much of a text repeats itself.

The suffixes of all texts of a batch are sorted by prefix doubling over word hashes (texts never mix). The longest
common prefix of neighbouring suffixes gives every maximal repeated run of words; the union of their spans is the
repeated part of the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadscope.llm.batches import map_texts
from leadscope.llm.words import LINE_END, SPACE, per_text, split_words

# Characters that mark tables, templates and markup rather than prose.
SYMBOLS = "#*$%&|<>"
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in SYMBOLS])


def longest_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on also start elsewhere in the same text (longest such run).

    `words` are hashes, `text` the ascending text number of each.
    """
    n = len(words)
    if not n:
        return np.zeros(0, np.int64)
    order = np.lexsort((words, text))
    new = np.ones(n, bool)
    new[1:] = (words[order[1:]] != words[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    rank = np.empty(n + 1, np.int64)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    rank[n] = -1
    stop = np.searchsorted(text, text, "right")
    levels, step = [rank.copy()], 1
    tied = np.ones(n, bool)
    while True:
        tied = new.copy()
        tied[:-1] &= new[1:]
        at = np.flatnonzero(~tied)  # places in the order whose suffix isn't alone in its group
        if not len(at):
            break
        suffix = order[at]
        further = np.where(suffix + step < stop[suffix], suffix + step, n)
        key = rank[suffix] * (n + 2) + levels[-1][further] + 1
        sort = np.argsort(key, kind="stable")
        order[at], key = suffix[sort], key[sort]
        new[at[1:]] = key[1:] != key[:-1]
        new[at[0]] = True
        rank[order[at]] = np.maximum.accumulate(np.where(new, np.arange(n), 0))[at]
        levels.append(rank.copy())
        step *= 2
    left, right = order[:-1].copy(), order[1:].copy()
    common = np.zeros(n - 1, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        same = levels[k][left] == levels[k][right]
        same &= (left < n) & (right < n)
        moved = np.flatnonzero(same)
        common[moved] += 1 << k
        for side in (left, right):
            to = side[moved] + (1 << k)
            side[moved] = np.where(to < stop[np.minimum(side[moved], n - 1)], to, n)
    longest = np.zeros(n, np.int64)
    longest[order[1:]] = common
    longest[order[:-1]] = np.maximum(longest[order[:-1]], common)
    return longest


def covered(longest: np.ndarray, first: np.ndarray, shortest: int) -> np.ndarray:
    """How many words of each text lie in repeated runs of at least `shortest` words."""
    begin = np.flatnonzero(longest >= shortest)
    change = np.zeros(len(longest) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, begin + longest[begin], -1)
    return per_text(np.cumsum(change)[:-1] > 0, first)


def repetition_rules(
    docs: DataFrame, shortest: int = 10, max_covered: float = 0.15, max_longest: int = 50, min_words: int = 10
) -> DataFrame:
    """Text statistics and verdicts for every row of `docs` (columns doc_id, text).

    Base rules fail a text with fewer than `min_words` words, or with over a fifth of its words in 5-word windows found
    twice or more. Other texts are kept unless repeated runs of at least `shortest` words cover over `max_covered` of
    them, or one run of over `max_longest` words repeats. A null text has no words and fails. Repeated rows are each
    judged; other columns are ignored.
    """

    def work(part: pa.RecordBatch) -> dict:
        words = split_words(part.column("text"))
        n = words.counts
        data = words.data
        lines = split_words(part.column("text"), breaks=LINE_END)
        letters = np.append(0, np.cumsum(~SPACE[data]))
        filled = letters[lines.ends] > letters[lines.starts]
        line_text, line = lines.documents()[filled], lines.hashes()[filled]
        order = np.lexsort((line, line_text))
        again = (line[order][1:] == line[order][:-1]) & (line_text[order][1:] == line_text[order][:-1])
        longest = longest_repeats(words.hashes(), words.documents())
        windows = covered(longest, words.first, 5)
        spans = covered(longest, words.first, shortest)
        most = np.zeros(len(n), np.int64)
        np.maximum.at(most, words.documents(), longest)
        failed = (n < min_words) | (100 * windows > 20 * n)
        return {
            "doc_id": part.column("doc_id"),
            "n_words": n,
            "word_chars": per_text(~SPACE[data] & ((data & 0xC0) != 0x80), words.offsets),
            "n_symbols": per_text(_SYMBOL[data], words.offsets),
            "n_dup_lines": np.bincount(line_text[order][1:][again], minlength=len(n)),
            "n_repeat_words": windows,
            "base_failed": failed,
            "kept": ~failed & (spans <= max_covered * n) & (most <= max_longest),
            "covered_words": spans,
            "longest_repeat": most,
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(
        docs.select("doc_id", "text"),
        work,
        f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, covered_words long, longest_repeat long",
    )


def repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition statistics and verdict of every document."""
    return repetition_rules(spark.read.parquet(f"{root}/documents.parquet"))
