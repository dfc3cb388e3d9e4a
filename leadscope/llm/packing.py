"""Pack tokenised documents into sequences of a fixed length by bounded-space best fit.

Only the first piece of a long document may be short, so each document leaves one piece to place. A task keeps a fixed
number of open sequences; a bit set of their free space finds the tightest one that fits, and when all are in use the
fullest closes.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.batches import map_batches, map_texts

# How a byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(2)
def library(vocabulary: str):
    """The tokenizers library's own tokenizer; made only where a text needs it, as it holds much memory."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary)


@lru_cache(2)
def encoder(vocabulary: str):
    """A function from text to token ids for the contents of a byte-level BPE tokenizer file.

    The ids are those of the tokenizers library; texts that hold one of its special tokens go through that library.
    """
    import tiktoken

    spec = json.loads(vocabulary)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the file
    letters = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
    special = [t["content"] for t in spec["added_tokens"]]
    ranks = {bytes(letters[c] for c in t): k for t, k in spec["model"]["vocab"].items() if t not in special}
    fast = tiktoken.Encoding("text", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        if any(t in text for t in special):
            return library(vocabulary).encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    cuts = np.append(0, np.cumsum([len(p) for p in parts])).astype(np.int32)
    return pa.ListArray.from_arrays(cuts, np.concatenate([np.zeros(0, "<u4"), *parts]).view(np.int32))


def pieces(docs: DataFrame, tokenizer: str, length: int = 1024, end: int = 2, with_ids: bool = False) -> DataFrame:
    """Tokenise every row of `docs` (columns doc_id, text) and cut documents longer than `length`.

    `tokenizer` is the path of a tokenizer file, readable on the driver. Returns doc_id, piece, start, length,
    ids_crc32, and ids if asked for. The id `end` closes each document, so a null or empty text has one token.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(part: pa.RecordBatch) -> dict:
        encode = encoder(vocabulary.value)
        out = defaultdict(list)
        for row, text in enumerate(part.column("text")):
            ids = np.array([*encode(text.as_py() or ""), end], "<u4")
            cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
            for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                for name, value in (("row", row), ("piece", k), ("start", a), ("length", b - a), ("crc", zlib.crc32(ids[a:b]))):
                    out[name].append(value)
                if with_ids:
                    out["ids"].append(ids[a:b])
        found = {
            "doc_id": part.column("doc_id").take(pa.array(out["row"], pa.int64())),
            "piece": pa.array(out["piece"], pa.int32()),
            "start": pa.array(out["start"], pa.int64()),
            "length": pa.array(out["length"], pa.int64()),
            "ids_crc32": pa.array(out["crc"], pa.int64()),
        }
        return found | ({"ids": _lists(out["ids"])} if with_ids else {})

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return map_texts(docs.select("doc_id", "text"), work, schema)


class Bins:
    """Open sequences by free space; at most `limit` are open."""

    def __init__(self, length: int, limit: int) -> None:
        self.length, self.limit, self.made, self.open, self.free = length, limit, 0, 0, 0
        self.by_free: dict[int, list[int]] = defaultdict(list)

    def _take(self, free: int) -> int:
        found = self.by_free[free].pop()
        if not self.by_free[free]:
            self.free ^= 1 << free
        self.open -= 1
        return found

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset of a piece of `size` tokens: the tightest open fit, or a new sequence."""
        fits = self.free >> size
        if fits:
            free = size + (fits & -fits).bit_length() - 1
            at = self._take(free)
        else:
            free, at, self.made = self.length, self.made, self.made + 1
        if rest := free - size:
            if self.open == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            self.by_free[rest].append(at)
            self.free |= 1 << rest
            self.open += 1
        return at, self.length - free


def pack(cut: DataFrame, length: int = 1024, open_sequences: int = 1024) -> DataFrame:
    """Add sequence_id and offset to pieces (columns doc_id, piece, length and any others).

    Pieces are dealt out and ordered by a hash of their document, so a repeated task packs alike. Each task leaves at
    most `open_sequences` sequences unfilled.
    """
    names = cut.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, base = Bins(length, open_sequences), TaskContext.get().partitionId() << 40
        for batch in batches:
            found = np.array([bins.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(found[:, 0] + base), pa.array(found[:, 1])],
                names=[*names, "sequence_id", "offset"],
            )

    order = F.xxhash64(F.col("doc_id").cast("string"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema) + ", sequence_id long, offset long"
    return map_batches(cut.repartition(order).sortWithinPartitions(order, "doc_id", "piece", "start", "length"), run, schema)


def packing(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 1024 tokens. `tokenizer` defaults to byte_bpe_50k.json in $TOKENIZER_DIR."""
    return pack(pieces(spark.read.parquet(f"{root}/documents.parquet"), tokenizer or default_tokenizer()))


def default_tokenizer() -> str:
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
