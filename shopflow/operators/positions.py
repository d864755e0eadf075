"""Running sums and positions in a global order, without a one-task window.

A window ordered over a whole table runs in one task. Here the order is cut
into ordered buckets of bounded size (for example a file and a block of its
line numbers): running sums are computed inside each bucket in parallel, each
bucket's offset comes from the small table of bucket totals, and the two are
added. The bucket totals table has one row per bucket; it is broadcast when
its measured size allows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.operators.joins import join_small

# Rows per ordered bucket when ordering by a dense integer (line numbers, seq).
BUCKET_ROWS = 1 << 20


def prefix_sums(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str | Column],
                buckets: Sequence[Column], values: Mapping[str, Column],
                inclusive: bool = False) -> DataFrame:
    """Add, per name in ``values``, the sum of that value over earlier rows.

    Rows are ordered by ``order_by`` within each ``partition_by`` group; the
    ``buckets`` expressions must be non-decreasing along that order. With
    ``inclusive`` the row's own value is counted too.
    """
    part = list(partition_by)
    bcols = [f"_b{i}" for i in range(len(buckets))]
    x = df.withColumns({**{b: e for b, e in zip(bcols, buckets)},
                        **{f"_v_{n}": v for n, v in values.items()}})
    keys = part + bcols
    totals = x.groupBy(*keys).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    before = Window.partitionBy(*part).orderBy(*bcols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, *[F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}")
                                     for n in values])
    end = 0 if inclusive else -1
    inside = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, end)
    x = x.withColumns({f"_w_{n}": F.coalesce(F.sum(f"_v_{n}").over(inside), F.lit(0)) for n in values})
    joined = join_small(x, offsets, keys)
    out = joined.withColumns({n: (F.col(f"_o_{n}") + F.col(f"_w_{n}")).cast("bigint") for n in values})
    drop = bcols + [f"_{k}_{n}" for n in values for k in ("v", "w", "o")]
    return out.drop(*drop)


def line_buckets(file_col: str = "file_name", line_col: str = "line_no") -> list[Column]:
    """Ordered buckets for (file, line number) order: a file and a block of lines."""
    return [F.col(file_col), F.floor(F.col(line_col) / BUCKET_ROWS)]


def integer_buckets(col: str) -> list[Column]:
    """Ordered buckets for a dense integer order such as a delivery sequence."""
    return [F.floor(F.col(col) / BUCKET_ROWS)]
