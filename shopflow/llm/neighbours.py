"""Nearest neighbours by inner product with rotated one-bit codes.

Vectors are centred, scaled to length one, padded with zeros and turned by a
random rotation; one bit per padded dimension keeps the signs. With two
correction numbers per vector the bits give an unbiased estimate of its inner
product with a query, and a bound on the error, which shrinks with the root of
the code's length. Some vectors with the best estimates are compared exactly,
then all whose upper bound reaches the k-th best of these. Codes lie in blocks
of some thousand vectors and queries in blocks of a thousand; every pair of
blocks is a row of work of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.joins import join_small

SEED = 7
# Error bound in standard deviations of the estimate.
BOUND = 2.5
# Bits of a code per dimension of a vector.
BITS = 4
# Vectors compared exactly before the others, as a multiple of k.
FIRST = 4
QUERY_BLOCK = 1024
QUERIES_AT_ONCE = 128
EXACT_PAIRS = 2048

CODED = "ids array<bigint>, codes binary, lengths array<double>, agreement array<double>, vectors binary"


def rotation(dimensions: int) -> np.ndarray:
    """The rows of a fixed random rotation that vectors padded to ``BITS`` times their length meet."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((BITS * dimensions, dimensions)))
    return (q * np.sign(np.diag(r))).T


def usable(vector: Column) -> Column:
    """Not null, not all zero, and every component a finite number."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(values: pa.ListArray) -> np.ndarray:
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, residual length and agreement of each residual with its own code."""
    rest = vectors - centre
    length = np.sqrt((rest * rest).sum(axis=1))
    turned = rest @ turn / np.maximum(length, 1e-300)[:, None]
    agreement = np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[1])
    return np.packbits(turned > 0, axis=1), length, np.maximum(agreement, 1e-9)


def exact_scores(queries: np.ndarray, query: np.ndarray, vectors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Inner product of every pair of positions, a cache-sized run of pairs at a time."""
    out = np.empty(len(query))
    for i in range(0, len(out), EXACT_PAIRS):
        run = slice(i, i + EXACT_PAIRS)
        out[run] = (queries[query[run]] * vectors[vector[run]]).sum(axis=1)
    return out


def search_block(queries: np.ndarray, query_ids: np.ndarray, block: dict, centre: np.ndarray, turn: np.ndarray,
                 k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query id, vector id, exact score) of the k best of one block for every query."""
    ids, vectors = block["ids"], block["vectors"]
    size = turn.shape[1]
    signs = np.unpackbits(block["codes"], axis=1, count=size).astype(np.float32) * 2 - 1
    scale = (block["lengths"] / block["agreement"] / np.sqrt(size)).astype(np.float32)
    spread = (block["lengths"] * np.sqrt(np.maximum(1 - block["agreement"] ** 2, 0)) / block["agreement"] / np.sqrt(max(size - 1, 1))).astype(np.float32)
    first = min(FIRST * k, len(ids))
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        own, own_ids = queries[at:at + QUERIES_AT_ONCE], query_ids[at:at + QUERIES_AT_ONCE]
        estimate = (own @ turn).astype(np.float32) @ signs.T * scale + (own @ centre).astype(np.float32)[:, None]
        estimate[own_ids[:, None] == ids] = -np.inf
        least = np.full(len(own), np.finfo(np.float32).min)
        if len(ids) > k + 1:
            # Exact scores of the best estimates tell what the others must be able to reach.
            best = np.argpartition(estimate, len(ids) - first, axis=1)[:, len(ids) - first:]
            score = exact_scores(own, np.repeat(np.arange(len(own)), first), vectors, best.ravel()).reshape(best.shape)
            score[own_ids[:, None] == ids[best]] = -np.inf
            least = np.partition(score, first - k, axis=1)[:, first - k]
        estimate += (BOUND * np.sqrt((own * own).sum(axis=1))).astype(np.float32)[:, None] * spread
        query, vector = np.nonzero(estimate >= (least - 1e-5 * np.abs(least)).astype(np.float32)[:, None])
        score = exact_scores(own, query, vectors, vector)
        order = np.lexsort((ids[vector], -score, query))
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < k
        yield own_ids[query[best]], ids[vector[best]], score[best]


def nearest(vectors: DataFrame, is_query: Column, k: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the largest inner product per query row.

    A query is not its own neighbour. Ties go to the smaller key. Rows without
    a key, and vectors that are null, all zero, hold a null or non-finite
    component or have another length than most, take no part. Only the mean
    vector reaches the driver.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("v")))
    common = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").first()
    size = common["d"] if common else 1
    rows = rows.where(F.size("v") == size)
    means = rows.select(F.posexplode("v")).groupBy("pos").agg(F.avg("col").alias("m")).orderBy("pos").collect()
    centre, turn = np.array([r["m"] for r in means] or [0.0]), rotation(size)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            own = _matrix(batch.column("v"))
            bits, length, agreement = encode(own, centre, turn)
            ends = pa.array([0, len(own)], pa.int32())
            listed = lambda a: pa.ListArray.from_arrays(ends, a)
            yield pa.RecordBatch.from_arrays(
                [listed(batch.column("id")), pa.array([bits.tobytes()], pa.binary()), listed(pa.array(length)), listed(pa.array(agreement)),
                 pa.array([own.tobytes()], pa.binary())], ["ids", "codes", "lengths", "agreement", "vectors"])

    asked = rows.where("q").select("id", "v")
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = (asked.groupBy(F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
             .agg(F.collect_list(F.struct("id", "v")).alias("rows"))
             .select("block", F.col("rows.id").alias("query_ids"), F.flatten("rows.v").alias("queries")))
    work = rows.select("id", "v").mapInArrow(code, CODED).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                part = lambda name: batch.column(name)[i]
                numbers = lambda name: part(name).values.to_numpy(zero_copy_only=False)
                ids = numbers("ids")
                block = {"ids": ids, "lengths": numbers("lengths"), "agreement": numbers("agreement"),
                         "codes": np.frombuffer(part("codes").as_py(), np.uint8).reshape(len(ids), -1),
                         "vectors": np.frombuffer(part("vectors").as_py()).reshape(len(ids), -1)}
                queries = numbers("queries").reshape(-1, size)
                for found in search_block(queries, numbers("query_ids"), block, centre, turn, k):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    found = join_small(work, asked, "block").mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
