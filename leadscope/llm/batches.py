"""Run a function over Arrow batches of a DataFrame, a megabyte of text at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def slices(batch: pa.RecordBatch, text: str = "text", limit: int = TEXT_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most `limit` bytes of text each; a longer text stands alone."""
    sizes = np.asarray(pa.compute.binary_length(batch.column(text)).fill_null(0), np.int64)
    upto = np.cumsum(sizes)
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(upto, (upto[at - 1] if at else 0) + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def map_batches(frame: DataFrame, run: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """`mapInArrow` with batches of about BATCH_BYTES, so that long texts don't fill an executor's memory.

    This is a setting of the session; a value that the session already has stays.
    """
    if frame.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        frame.sparkSession.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return frame.mapInArrow(run, schema)


def map_texts(
    frame: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str, text: str = "text", limit: int = TEXT_BYTES
) -> DataFrame:
    """Apply `work` to slices of the batches of `frame`; it returns the output columns by name."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, limit):
                yield pa.RecordBatch.from_pydict(work(part))

    return map_batches(frame, run, schema)


def whole_row(docs: DataFrame) -> Column:
    """All columns as one struct, so that columns added beside it can't clash with any of their names."""
    return F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row")


def with_text(frame: DataFrame, docs: DataFrame, text: Column) -> DataFrame:
    """The columns of `docs` from a frame with `whole_row`, with a new text and, where there is such a column, its n_chars."""
    new = {"text": text}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return frame.select(*(new.get(name, F.col("row")[name]).alias(name) for name in docs.columns))
