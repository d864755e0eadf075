"""Value counts, top-k and shares for report charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.labels import report_label, share_half_up


def value_counts(df: DataFrame, column: str | Column, keep_nulls_as_unknown: bool = True,
                 label: str = "label") -> DataFrame:
    """Rows per value as ``(label, n)``.

    With ``keep_nulls_as_unknown`` a null counts as 'Unknown'; otherwise nulls
    are left out. Values are compared exactly: case and spaces matter.
    """
    c = F.col(column) if isinstance(column, str) else column
    if keep_nulls_as_unknown:
        base = df.select(report_label(c).alias(label))
    else:
        base = df.select(c.cast("string").alias(label)).filter(F.col(label).isNotNull())
    return base.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def top_k(counts: DataFrame, k: int, label: str = "label") -> DataFrame:
    """The k most frequent labels; ties go to the smaller label (binary order).

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each partition
    keeps its own k best and only those reach the final merge.
    """
    return counts.orderBy(F.desc("n"), F.asc(label)).limit(k)


def with_share(top: DataFrame) -> DataFrame:
    """Add ``pct``: each row's share of the rows kept, half up to 0.1.

    The window has no partition key on purpose: it only ever sees the k rows
    a top-k kept.
    """
    with_total = top.withColumn("_total", F.sum("n").over(Window.partitionBy()))
    return with_total.withColumn("pct", share_half_up(F.col("n"), F.col("_total"))).drop("_total")


def distribution(df: DataFrame, column: str, k: int, share: bool = True) -> DataFrame:
    """Top-k labels of a column with counts, and their share of the k if asked."""
    top = top_k(value_counts(df, column), k)
    out = with_share(top) if share else top
    return out.select("label", "n", "pct") if share else out.select("label", "n")
