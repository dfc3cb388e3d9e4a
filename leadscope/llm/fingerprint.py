"""Short digests of documents that stay close when the text changes a little.

Triplets of bytes taken from eight neighbouring places are hashed into 256 buckets. The digest holds, in two bits per
bucket, the quartile its count falls in, and a logarithmic code of the length. Texts too short for a triplet are read as
if zero bytes followed them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from leadscope.llm.batches import map_texts
from leadscope.llm.words import mix, text_bytes

BUCKETS = 256
PLACES = (3, 7)


def digests(column: pa.Array) -> np.ndarray:
    """One row of 65 bytes per text: the length code, then the quartiles of the buckets."""
    data, offsets = text_bytes(column)
    n, sizes = len(offsets) - 1, np.diff(offsets)
    a, b = PLACES
    text = np.repeat(np.arange(n + 1), np.append(sizes, b))  # the last is no text, so that each place has others after it
    wide = np.append(data, np.zeros(b, np.uint8)).astype(np.uint64)
    many = len(data)

    def after(step: int) -> np.ndarray:
        return np.where(text[step : many + step] == text[:many], wide[step : many + step], np.uint64(0))

    whole = (text[b:] == text[:many]) | (sizes <= b)[text[:many]]
    triplets = mix(wide[:many] | after(a) << np.uint64(8) | after(b) << np.uint64(16) | np.uint64(1 << 24))
    keys = text[:many] * BUCKETS + (triplets % np.uint64(BUCKETS)).astype(np.int64)
    counts = np.bincount(keys[whole], minlength=n * BUCKETS).reshape(n, BUCKETS)
    edges = np.sort(counts, 1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartiles = (counts[:, :, None] > edges[:, None, :]).sum(2).astype(np.uint8).reshape(n, -1, 4)
    packed = (quartiles << np.array([6, 4, 2, 0], np.uint8)).sum(2, dtype=np.uint8)
    length = np.minimum(255, np.round(8 * np.log2(1 + np.diff(offsets)))).astype(np.uint8)
    return np.hstack([length[:, None], packed])


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, falling with the quartile steps and the ratio of lengths between them, 0 at least.

    The full distance is the number of steps to expect between the two if their buckets were dealt at random, as in
    unrelated texts: 1.25 a bucket for long texts, fewer for short ones, which leave most buckets empty.
    """
    shifts = np.array([6, 4, 2, 0], np.uint8)
    left, right = ((x[:, 1:, None] >> shifts & 3).reshape(len(x), BUCKETS).astype(int) for x in (a, b))
    steps = np.abs(left - right).sum(1)
    # steps between two levels are the borders that lie between them
    over_left, over_right = (np.stack([(x > level).mean(1) for level in range(3)]) for x in (left, right))
    chance = BUCKETS * (over_left * (1 - over_right) + over_right * (1 - over_left)).sum(0)
    lengths = np.abs(a[:, 0].astype(int) - b[:, 0])
    return np.maximum(0, 1 - steps / np.maximum(chance, 1) - lengths / 100)


def _hex(found: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in found], pa.string())


def fingerprints(docs: DataFrame, against: dict[str, str] | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fingerprint `text` of every row of `docs`, and compare it with other text columns of the row.

    `against` maps a name to a text column. Returns doc_id and fingerprint, and for each name its digest
    `<name>_fingerprint` and its likeness `near_<name>` (0 to 1). `keep` names columns to carry along. Null texts count as empty; repeated rows are each
    fingerprinted; other columns are ignored.
    """
    against = against or {}

    def work(part: pa.RecordBatch) -> dict:
        own = digests(part.column("text"))
        out = {"doc_id": part.column("doc_id"), "fingerprint": _hex(own)}
        for name, column in against.items():
            other = digests(part.column(column))
            out |= {f"{name}_fingerprint": _hex(other), f"near_{name}": likeness(own, other)}
        return out | {name: part.column(name) for name in keep}

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, fingerprint string" + "".join(f", {n}_fingerprint string, near_{n} double" for n in against)
    rows = docs.select("doc_id", "text", *dict.fromkeys(against.values()), *keep)
    return map_texts(rows, work, schema + "".join(f", {n} {rows.schema[n].dataType.simpleString()}" for n in keep))
