"""Whiten embeddings: independent directions of unit variance, fitted without letting frequent vectors count twice.

Equal vectors form one group, and each group is fitted and whitened once. Every task multiplies its own centred vectors;
only the sums of these products, one row per dimension, are brought together. The decomposition itself depends on the
number of dimensions alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.batches import map_batches
from leadscope.llm.vectors import matrix, usable


def _exact_squares(n: int, x: np.ndarray, total: np.ndarray) -> pa.Array:
    """Sum over the dimensions of (n x - total) ** 2 for each row of x, in integers of any size."""
    most = n * int(np.abs(x).max(initial=0)) + int(np.abs(total.astype(object)).max())
    kind = np.int64 if x.shape[1] * most * most < 2**63 else object
    apart = n * x.astype(kind) - total.astype(kind)
    return pa.array([int(v) for v in (apart * apart).sum(1)], pa.decimal128(38, 0))


def _products(groups: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Sum over `groups` (columns x, weight) of weight * (x - mean)(x - mean)'."""
    size = len(mean)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            apart = matrix(batch.column("x")) - mean
            total += (apart * batch.column("weight").to_numpy()[:, None]).T @ apart
        if total.any():
            cut = np.arange(0, size * size + 1, size, dtype=np.int32)
            yield pa.RecordBatch.from_pydict({"i": np.arange(size), "row": pa.ListArray.from_arrays(cut, total.ravel())})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"i": [rows["i"].iloc[0]], "row": [np.sum(np.stack(rows["row"]), 0)]})

    schema = "i long, row array<double>"
    out = np.zeros((size, size))
    for row in map_batches(groups.select("x", "weight"), work, schema).groupBy("i").applyInPandas(add, schema).collect():
        out[row["i"]] = row["row"]
    return out


def whiten(rows: DataFrame, most: int = 4, scale: int = 256, count_copies: bool = False) -> DataFrame:
    """Project every usable vector of `rows` (columns vec_id, embedding) on the `most` directions of largest variance.

    Entries are first made whole numbers, floor(scale * entry). The fit counts each distinct vector once, or with
    `count_copies` as often as it occurs. Returns vec_id, n (the weight of the fit), deviation (exact squared distance
    from the mean, times n ** 2), whitened and explained (one entry per direction: the coordinate and the share of
    the variance), and identity_error (largest entry by which the covariance of `whitened` differs from the identity).

    Rows whose vector is null, empty, or holds null or non-finite entries are left out, and so are vectors of another
    length than most. Directions without variance are left out, so equal vectors alone get empty lists. Repeated rows are
    each returned. Other columns are ignored. The sums of each dimension's products meet on the driver: their size is that
    of the covariance matrix, whatever the number of rows.
    """
    spark = rows.sparkSession
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    used = rows.where(usable(F.col("embedding"))).select("vec_id", whole.alias("x"))
    weight = F.count("*") if count_copies else F.lit(1).cast("long")
    groups = used.groupBy("x").agg(weight.alias("weight")).checkpoint()

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("x").value_lengths().to_numpy()
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                x, times = matrix(own.column("x"), np.int64), own.column("weight").to_numpy()
                yield pa.RecordBatch.from_pydict(
                    {"size": np.full(size, size, np.int64), "i": np.arange(size), "n": np.full(size, times.sum()), "total": times @ x}
                )

    found = map_batches(groups, sums, "size long, i long, n long, total long").groupBy("size", "i").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    found = found.where("n > 0").toPandas().sort_values(["n", "size", "i"], ascending=[False, True, True])
    schema = "x array<bigint>, deviation decimal(38,0), whitened array<double>"
    fields = ("vec_id", "n", "deviation", "whitened", "explained", "identity_error")
    if found.empty:
        return used.select("vec_id", *(F.lit(None).cast(t).alias(c) for c, t in zip(fields[1:], ("long", "decimal(38,0)", "array<double>", "array<double>", "double"))))
    size, n = int(found["size"].iloc[0]), int(found["n"].iloc[0])
    total = found.loc[found["size"] == size, "total"].to_numpy(np.int64)
    mean = total / n
    groups = groups.where(F.size("x") == size)
    spread, directions = np.linalg.eigh(_products(groups, mean) / n)
    spread, directions = spread[::-1], directions[:, ::-1]
    some = int((spread[:most] > 1e-12 * max(spread.sum(), 1e-300)).sum())
    project = spark.sparkContext.broadcast(directions[:, :some] / np.sqrt(spread[:some]))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("x"), np.int64)
            cut = np.arange(0, some * len(x) + 1, some, dtype=np.int32) if some else np.zeros(len(x) + 1, np.int32)
            flat = ((x - mean) @ project.value).ravel()
            yield pa.RecordBatch.from_pydict(
                {"x": batch.column("x"), "deviation": _exact_squares(n, x, total), "whitened": pa.ListArray.from_arrays(cut, flat)}
            )

    done = map_batches(groups.select("x"), work, schema)
    error = _identity_error(done if not count_copies else done.join(groups, "x"), some, count_copies)
    return used.join(done, "x").select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.array(*(F.lit(float(e / spread.sum())) for e in spread[:some])).cast("array<double>").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )


def _identity_error(done: DataFrame, some: int, count_copies: bool) -> float:
    """Largest entry of the covariance of `whitened` minus the identity."""
    at = [F.col("whitened")[k] for k in range(some)]
    pairs = [(i, j) for i in range(some) for j in range(i + 1)]
    if not pairs:
        return 0.0

    def over(a: Column, b: Column) -> Column:
        if not count_copies:
            return F.covar_pop(a, b)
        n = F.sum("weight")
        return F.sum(a * b * F.col("weight")) / n - F.sum(a * F.col("weight")) / n * (F.sum(b * F.col("weight")) / n)

    found = done.agg(*(over(at[i], at[j]).alias(f"c{k}") for k, (i, j) in enumerate(pairs))).first()
    return float(max(abs(found[k] - (i == j)) for k, (i, j) in enumerate(pairs)))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Whitened coordinates of every embedding, one row per component."""
    done = whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
    return done.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "one")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        F.col("one.whitened").alias("whitened"),
        F.col("one.explained").alias("explained"),
        "identity_error",
    )
