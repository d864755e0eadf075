"""Approximate aggregates: distinct counts and heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct ``value`` count per ``group`` (HyperLogLog++).

    Each task builds one sketch per group and only sketches are shuffled, so a
    group holding most rows costs no more than any other.
    """
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("distinct"))


def _prune(counts: dict, k: int) -> dict:
    """Misra-Gries step: subtract the (k+1)-th largest count, keep positives."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def _partition_summary(column: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        rows = 0
        for batch in batches:
            rows += len(batch)
            for key, c in batch[column].value_counts(dropna=False).items():
                counts[key] = counts.get(key, 0) + int(c)
            counts = _prune(counts, k)
        labels = [None if isinstance(x, float) else x for x in counts]
        yield pd.DataFrame({"label": labels, "n": list(counts.values()), "rows": [0] * len(counts)})
        yield pd.DataFrame({"label": [None], "n": [0], "rows": [rows]})
    return run


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, error: float = 0.005) -> DataFrame:
    """Labels above ``support`` of all rows with undercounting estimates.

    Misra-Gries summaries with k = ceil(1/error) counters are built per
    partition (Arrow batches, vectorized counting) and merged: counters are
    summed per label across partitions and pruned once more. An estimate
    never overcounts and undercounts by less than ``error`` of all rows, so
    keeping estimates above ``error * rows`` returns every label above
    ``support`` and none below ``error``.
    """
    k = math.ceil(1 / error)
    labels = df.select(F.col(column).cast("string").alias(column))
    # One pass: each partition yields its summary and its row count.
    summaries = labels.mapInPandas(_partition_summary(column, k), "label string, n long, rows long")
    summaries = summaries.persist()
    total = summaries.agg(F.sum("rows")).first()[0] or 0
    merged = summaries.filter(F.col("rows") == 0).groupBy("label").agg(F.sum("n").alias("n"))
    kth = merged.orderBy(F.desc("n")).limit(k + 1).collect()
    cut = kth[k]["n"] if len(kth) > k else 0
    pruned = merged.select("label", (F.col("n") - F.lit(cut)).alias("n_est"))
    return pruned.filter(F.col("n_est") > F.lit(error * total))
