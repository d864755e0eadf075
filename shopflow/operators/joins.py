"""Joins whose broadcast side is measured before it is broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side we broadcast: rows and serialized bytes.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def value_bytes(value: Column, data_type: T.DataType) -> Column:
    """Bytes of a value: text by its length, arrays, maps and structs by all they hold, others 8."""
    if isinstance(data_type, (T.StringType, T.BinaryType)):
        size = F.octet_length(value).cast("bigint")
    elif isinstance(data_type, T.MapType):
        pair = T.StructType([T.StructField("key", data_type.keyType), T.StructField("value", data_type.valueType)])
        return value_bytes(F.map_entries(value), T.ArrayType(pair))
    elif isinstance(data_type, T.ArrayType):
        if isinstance(data_type.elementType, (T.StringType, T.BinaryType, T.MapType, T.ArrayType, T.StructType)):
            size = F.aggregate(value, F.lit(0).cast("bigint"), lambda n, v: n + value_bytes(v, data_type.elementType))
        else:
            size = F.array_size(value).cast("bigint") * 8
    elif isinstance(data_type, T.StructType):
        size = sum((value_bytes(value[f.name], f.dataType) for f in data_type.fields), F.lit(0).cast("bigint"))
    elif isinstance(data_type, T.VariantType):
        size = F.octet_length(F.to_json(value)).cast("bigint")
    else:
        return F.lit(8).cast("bigint")
    return F.coalesce(size, F.lit(0)) + 8


def _row_bytes(df: DataFrame) -> Column:
    return sum((value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(0).cast("bigint"))


def broadcast_fits(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                   max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Measure a candidate broadcast side: row count and payload bytes."""
    stats = small.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(small)).alias("b")).first()
    return stats["n"] <= max_rows and (stats["b"] or 0) <= max_bytes


def join_small(big: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
               max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Join with ``small`` broadcast when its measured size allows it.

    Beyond the bound the join is a shuffle join; adaptive execution then
    splits skewed partitions of ``big`` (a hot key) across tasks.
    """
    if broadcast_fits(small, max_rows, max_bytes):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
