"""Whitening: turn embeddings so that their leading directions are uncorrelated with variance one.

Vectors are fitted as whole numbers of 1/256, every distinct vector once, so
that copies do not pull the directions towards themselves. Spark adds up sums
and the covariance in tasks; only one number per pair of dimensions reaches the
driver, where ``spectrum`` finds the leading directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.frames import with_column_result
from shopflow.llm.spectrum import leading_eigenpairs
from shopflow.session import work_path

SCALE = 256
LONG_MAX = 2**63 - 1
WHITE = T.StructType([T.StructField("deviation", T.LongType()), T.StructField("components", T.ArrayType(T.DoubleType()))])


@dataclass(frozen=True)
class Whitening:
    """A fit: ``n`` distinct vectors with ``sums`` per dimension, and their leading directions.

    ``values`` are the variances along the rows of ``directions``; ``total`` is
    the variance of all dimensions together. ``identity_error`` is the largest
    difference between the covariance of the whitened vectors and the identity.
    """

    n: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    total: float
    identity_error: float


def steps(vector: Column) -> Column:
    """A vector in whole steps of 1/256; null if it is null or any component is null or not finite."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(fine, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _covariance(vectors: DataFrame, n: int, centre: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors' components along the rows of ``directions``."""
    size = len(directions)
    row, column = np.triu_indices(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            turned = (_matrix(batch.column(0)) - centre) @ directions.T
            total += turned.T @ turned
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(column), pa.array(total[row, column])], ["i", "j", "v"])

    entries = vectors.mapInArrow(run, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    whole = np.zeros((size, size))
    whole[entries["i"], entries["j"]] = whole[entries["j"], entries["i"]] = entries["v"] / n
    return whole


def fit(df: DataFrame, vector: str = "embedding", components: int = 4) -> Whitening | None:
    """Learn the leading directions of all distinct vectors of ``df``.

    Unusable vectors take no part (see ``steps``), nor do vectors of another
    length than most; of equally frequent lengths the larger one counts.
    Without any vector the result is None. Directions without variance are left
    out, so there can be fewer than ``components``.
    """
    spark = df.sparkSession
    path = work_path(spark, "distinct_vectors")
    df.select(steps(F.col(f"`{vector}`")).alias("x")).where("x IS NOT NULL").distinct().write.parquet(path)
    distinct = spark.read.schema("x array<bigint>").parquet(path)
    common = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return None
    n, size = common["count"], common["size"]
    vectors = distinct.where(F.size("x") == size)
    # Decimal sums cannot overflow.
    by_place = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(19,0)")).alias("s")).collect()
    sums = np.zeros(size, object)
    for r in by_place:
        sums[r["pos"]] = int(r["s"])
    centre = (sums / n).astype(float)
    covariance = _covariance(vectors, n, centre, np.eye(size))
    values, directions = leading_eigenpairs(covariance, components)
    error = 0.0
    if len(values):
        white = _covariance(vectors, n, centre, directions / np.sqrt(values)[:, None])
        error = float(np.abs(white - np.eye(len(values))).max())
    return Whitening(n, sums, values, directions, float(np.trace(covariance)), error)


def whiten(df: DataFrame, model: Whitening, vector: str = "embedding", result: str = "white") -> DataFrame:
    """Add a struct column: ``deviation`` of a vector from the mean, and its whitened ``components``.

    ``deviation`` is the exact sum of ``(n * x - sums) ** 2`` over the
    dimensions, null where it exceeds a long. Rows keep their place and their
    copies; the struct is null for unusable vectors and those of another length.
    """
    n, sums, size = model.n, model.sums, len(model.sums)
    centre = (sums / n).astype(float)
    turn = (model.directions / np.sqrt(model.values)[:, None]).T

    def run(vectors: pa.Array) -> pa.Array:
        usable = vectors.is_valid().to_numpy(zero_copy_only=False)
        x = _matrix(vectors.drop_null()) if usable.any() else np.zeros((0, size), np.int64)
        far = (n * x.astype(float) - sums.astype(float))
        if size and len(x) and max(np.abs(far).max() ** 2 * size, n * float(np.abs(x).max())) >= 2**62:
            exact = [sum((n * a - s) ** 2 for a, s in zip(row, sums)) for row in x.tolist()]
            exact = [v if v <= LONG_MAX else None for v in exact]
        else:
            exact = ((n * x - sums.astype(np.int64)) ** 2).sum(axis=1)
        white = (x - centre) @ turn
        ends = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
        found = pa.StructArray.from_arrays([pa.array(exact, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))],
                                           ["deviation", "components"])
        place = np.cumsum(usable) - 1
        return found.take(pa.array(place, mask=~usable))

    whole = steps(F.col(f"`{vector}`"))
    return with_column_result(df, F.when(F.size(whole) == size, whole), result, WHITE, run)
