"""Row positions without a global sort, and seeded sampling with replacement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.joins import join_small

_LOCAL_BITS = 33


def with_row_index(df: DataFrame, name: str = "row_index") -> tuple[DataFrame, int]:
    """Number the rows 0..N-1 in scan order, and return N.

    ``monotonically_increasing_id`` packs (partition, position in partition);
    the per-partition counts (one small row per partition) give each
    partition's offset. No row moves: there is no sort and no shuffle of the
    data, and the numbering is stable for a given input layout.
    """
    mid = F.monotonically_increasing_id()
    tagged = df.withColumn("_mid", mid)
    tagged = tagged.withColumns({"_part": F.shiftright(F.col("_mid"), _LOCAL_BITS),
                                 "_local": F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)})
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per input partition reaches this window.
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    indexed = join_small(tagged, offsets.select("_part", "_offset"), "_part")
    indexed = indexed.withColumn(name, F.col("_offset") + F.col("_local"))
    return indexed.drop("_mid", "_part", "_local", "_offset"), int(total)


def uniform_unit(seed: int, draw: Column) -> Column:
    """A uniform double in [0, 1) fixed by ``seed`` and the draw number."""
    bits = F.xxhash64(F.lit(seed), draw).bitwiseAND((1 << 53) - 1)
    return bits.cast("double") / float(1 << 53)


def sample_with_replacement(df: DataFrame, n: int | None, seed: int = 1, draw_col: str = "draw") -> DataFrame:
    """Exactly ``n`` rows drawn uniformly with replacement, tagged 0..n-1.

    ``n=None`` draws as many rows as the table holds.

    Each draw picks a row position from a seeded hash, independent of how the
    draws are partitioned; the draws are joined to the numbered rows on
    position, so a row drawn k times appears k times.
    """
    indexed, total = with_row_index(df, "_pos")
    if total == 0:
        raise ValueError("cannot sample from an empty table")
    spark = df.sparkSession
    n = total if n is None else n
    draws = spark.range(n).select(F.col("id").alias(draw_col))
    draws = draws.withColumn("_pos", F.floor(uniform_unit(seed, F.col(draw_col)) * total).cast("bigint"))
    return join_small(indexed, draws, "_pos").drop("_pos")
