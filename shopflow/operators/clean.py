"""Row and column cleaning operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.labels import UNKNOWN
from shopflow.functions.text import normalize_null_tokens as _null_tokens

NULL_TOKENS = ("", "null", "nan")


def drop_header_rows(df: DataFrame, column: str, token: str = "processed") -> DataFrame:
    """Remove header lines read as data; null lines go too."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) != token))


def select_expected_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Exactly ``names`` in that order; fails if any is missing."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing expected columns: {missing}")
    return df.select(*names)


def mask_column(df: DataFrame, column: str, value: str = "metadata") -> DataFrame:
    """Overwrite a column with a constant, nulls included."""
    return df.withColumn(column, F.lit(value))


def fill_nulls(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls in the named columns with the given values."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
                           for c, v in values.items()})


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any of ``subset`` (all columns by default)."""
    return df.na.drop("any", subset=list(subset) if subset else None)


def fill_unknown(df: DataFrame) -> DataFrame:
    """Every null in a string column becomes 'Unknown'; other types keep nulls."""
    return df.withColumns({f.name: F.coalesce(F.col(f.name), F.lit(UNKNOWN))
                           for f in df.schema.fields if isinstance(f.dataType, T.StringType)})


def normalize_null_tokens(df: DataFrame, columns: Sequence[str],
                          tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Turn the exact null tokens ('', 'null', 'nan') into real nulls."""
    return df.withColumns({c: _null_tokens(F.col(c), tuple(tokens)) for c in columns})


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Convert columns to declared types; unconvertible values become null."""
    return df.withColumns({f.name: F.col(f.name).try_cast(f.dataType)
                           for f in schema.fields if f.name in df.columns})


def null_profile(df: DataFrame) -> DataFrame:
    """Nulls per column as ``(column_name, null_count)``, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "null_count")


def flatten_struct(df: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Promote a struct column's fields to top-level columns (``keep`` first)."""
    return df.select(*keep, f"{column}.*")
