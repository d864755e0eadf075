"""Evaluate costly column expressions once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), 0)


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns computed exactly once per row, even when later filtered on.

    The optimizer pushes a filter below a projection by copying the
    projected expression into the filter, so a parse used in both would run
    twice. Produced by a one-row generator instead, the new columns are not
    expressions the filter can copy: it stays above and reads the values.
    """
    packed = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
