"""A count-min sketch that tells which values may occur twice or more in a whole DataFrame.

Each task sketches its rows as the sorted cells its values fall in. The sketches are merged cell range by cell range,
and one bit per cell remains: whether two values or more met there. A value whose bit is unset is surely unique.

Where there are too many values for one set of bits, :func:`mostly_repeated` asks about whole sets of values instead: the
tasks that merge the cells also tell each set how many of its values are unique, so no task needs all the bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadscope.llm.batches import map_batches, slices
from leadscope.llm.words import mix

_RANGE_BITS = 20
_PENDING = 1 << 22
_OWNER_BITS = np.uint64(24)


def cells_for(items: float, most: int = 1 << 29) -> int:
    """A power of two of cells, about four per item. Never over `most` (64 MB of bits), which only adds false alarms."""
    return min(most, 1 << max(_RANGE_BITS, int(np.ceil(np.log2(max(4 * items, 1))))))


def text_size(docs: DataFrame) -> int:
    """Bytes of all texts."""
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def _short(cells: np.ndarray) -> bytes:
    """Sorted cells of one range as the steps between them: a byte each, after a 255 for every 255 cells left out."""
    steps = np.diff(cells, prepend=0)
    ends = np.cumsum(steps // 255 + 1)
    out = np.full(ends[-1], 255, np.uint8)
    out[ends - 1] = steps % 255
    return out.tobytes()


def _long(held: pa.Buffer) -> np.ndarray:
    steps = np.frombuffer(held, np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps < 255]


def _cells(values: np.ndarray, cells: int, rows: int) -> list[np.ndarray]:
    """The cell of each value in each row of the sketch; the rows lie end to end."""
    each = np.uint64(cells // rows)
    return [(values if row == 0 else mix(values + np.uint64(row))) % each + np.uint64(row) * each for row in range(rows)]


def repeated_cells(
    docs: DataFrame, values: Callable[[pa.RecordBatch], np.ndarray], cells: int, rows: int = 1
) -> np.ndarray:
    """Bits of the cells in which two of the 64-bit `values` of the batches of `docs` meet, or more.

    With several `rows` each value has a cell in every row, and a false alarm needs a clash in all of them.
    """

    def held(pending: list[np.ndarray]) -> pa.RecordBatch:
        found = np.sort(np.concatenate(pending))
        cuts = np.searchsorted(found, np.arange(0, cells + 1, 1 << _RANGE_BITS))
        some = np.flatnonzero(np.diff(cuts))
        short = [_short(found[cuts[k] : cuts[k + 1]].astype(np.int64) - (int(k) << _RANGE_BITS)) for k in some]
        return pa.RecordBatch.from_pydict({"part": pa.array(some, pa.int64()), "cells": pa.array(short, pa.binary())})

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch) if "text" in batch.schema.names else [batch]:
                pending.append(np.concatenate(_cells(values(part), cells, rows)).astype(np.uint32))
                if sum(map(len, pending)) >= _PENDING:
                    yield held(pending)
                    pending = []
        if pending:
            yield held(pending)

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, once, twice = None, None, None

        def bits() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"part": [now], "bits": [np.packbits(twice, bitorder="little").tobytes()]})

        for batch in batches:
            for part, held in zip(batch.column("part").to_pylist(), batch.column("cells"), strict=True):
                if part != now:
                    if now is not None:
                        yield bits()
                    now, once, twice = part, np.zeros(1 << _RANGE_BITS, bool), np.zeros(1 << _RANGE_BITS, bool)
                at = _long(held.as_buffer())
                twice[at[once[at]]] = True
                twice[at[1:][at[1:] == at[:-1]]] = True
                once[at] = True
        if now is not None:
            yield bits()

    merged = (
        map_batches(docs, sketch, "part long, cells binary")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(merge, "part long, bits binary")
        .checkpoint()
    )
    out = np.zeros(cells // 8, np.uint8)
    size = (1 << _RANGE_BITS) // 8
    for row in merged.coalesce(4).toLocalIterator():  # a quarter at a time; in all as many bits as cells, whatever the input
        out[row["part"] * size : (row["part"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return out


def maybe_repeated(bits: np.ndarray, values: np.ndarray, rows: int = 1) -> np.ndarray:
    """Whether each value may occur twice or more."""
    found = np.ones(len(values), bool)
    for cell in _cells(values, len(bits) * 8, rows):
        found &= (bits[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return found


def marked(keys: DataFrame) -> np.ndarray:
    """Bits that :func:`maybe_repeated` finds set for each 64-bit hash in the column `key`, and for few others."""
    return repeated_cells(keys, lambda part: np.repeat(part.column("key").to_numpy().view(np.uint64), 2), cells_for(4 * keys.count()))


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their first bytes together, then their second ones and so on; small numbers compress well so."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(held: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(held, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def mostly_repeated(
    rows: DataFrame, sets: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]], items: float
) -> DataFrame:
    """Keys (column `key`) of the sets in which no more values than allowed are surely unique among all sets.

    For a batch of `rows`, `sets` returns each row's 64-bit key and how many of its values may be unique (negative: leave
    the row out), and then the row number and the 64-bit hash of every value. There are about `items` values in all.
    Cells grow with them, about eight for each. A task sends its cells range by range, with the rows they belong to, and gets
    back which of these rows have a cell to themselves.
    """
    bits = min(max(_RANGE_BITS, int(np.ceil(np.log2(max(8 * items, 1))))), 64 - int(_OWNER_BITS))
    width = min(max(_RANGE_BITS, bits - 12), 24)  # of a range; they get wider before they get many
    schema = "part long, batch long, cells binary, owners binary"

    def held(pending: list[tuple], number: int) -> pa.RecordBatch:
        keys, spare, _, values = (np.concatenate(c) for c in zip(*pending, strict=True))
        before = np.cumsum([0, *(len(p[0]) for p in pending)])
        owners = np.concatenate([p[2] + n for p, n in zip(pending, before, strict=False)]).astype(np.uint64)
        found = np.sort((values >> np.uint64(64 - bits)) << _OWNER_BITS | owners)
        cells = (found >> _OWNER_BITS).astype(np.int64)
        new = np.append(True, cells[1:] != cells[:-1])[: len(cells)]
        alone = new & np.append(new[1:], True)[: len(cells)]
        owners = np.where(alone, (found & np.uint64((1 << int(_OWNER_BITS)) - 1)).astype(np.int64) + 1, 0)[new]  # 0: met here already
        cells = cells[new]
        cuts = np.searchsorted(cells, np.arange((1 << (bits - width)) + 1) << width)
        some = np.flatnonzero(np.diff(cuts))
        steps = [_planes(np.diff(cells[cuts[k] : cuts[k + 1]], prepend=k << width)) for k in some]
        return pa.RecordBatch.from_pydict({
            "part": pa.array([-1 - number, *some], pa.int64()),  # the first row has the keys, and only passes through
            "batch": pa.array([number] * (len(some) + 1), pa.int64()),
            "cells": pa.array([keys.astype(np.int64).tobytes(), *steps], pa.binary()),
            "owners": pa.array([spare.astype(np.int64).tobytes(), *(_planes(owners[cuts[k] : cuts[k + 1]]) for k in some)], pa.binary()),
        })

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[tuple] = []
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch) if "text" in batch.schema.names else [batch]:
                pending.append(sets(part))
                if sum(len(p[3]) + len(p[0]) for p in pending) >= _PENDING:
                    yield held(pending, number)
                    pending, number = [], number + 1
        if pending:
            yield held(pending, number)

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, met = None, []

        def unique() -> pa.RecordBatch:
            once, twice = np.zeros(1 << width, bool), np.zeros(1 << width, bool)
            for _, at, owners in met:
                twice[at[once[at] | (owners == 0)]] = True
                once[at] = True
            left = [_planes(owners[~twice[at]]) for _, at, owners in met]
            return pa.RecordBatch.from_pydict(
                {"part": [now] * len(met), "batch": [number for number, *_ in met], "cells": pa.array([None] * len(met), pa.binary()), "owners": left}
            )

        for batch in batches:
            parts = batch.column("part").to_numpy()
            yield batch.slice(0, int((parts < 0).sum()))
            for k in np.flatnonzero(parts >= 0):
                if parts[k] != now:
                    if met:
                        yield unique()
                    now, met = int(parts[k]), []
                cells, owners = (_numbers(batch.column(c)[k].as_buffer()) for c in ("cells", "owners"))
                met.append((batch.column("batch")[k].as_py(), np.cumsum(cells), owners))
        if met:
            yield unique()

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = spare = np.zeros(0, np.int64)
        for batch in batches:
            for k, part in enumerate(batch.column("part").to_pylist()):
                held = batch.column("owners")[k].as_buffer()
                if part < 0:
                    yield pa.RecordBatch.from_pydict({"key": keys[spare >= 0]})
                    keys, spare = np.frombuffer(batch.column("cells")[k].as_buffer(), np.int64), np.frombuffer(held, np.int64).copy()
                else:
                    spare -= np.bincount(_numbers(held) - 1, minlength=len(spare))
        yield pa.RecordBatch.from_pydict({"key": keys[spare >= 0]})

    answers = map_batches(rows, send, schema).repartition("part").sortWithinPartitions("part").mapInArrow(answer, schema)
    return answers.repartition("batch").sortWithinPartitions("batch", "part").mapInArrow(judge, "key long").checkpoint()
