"""Run a function on a text column in Arrow batches and keep every other column."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.words import SLICE_BYTES, slices


# Rows per Arrow batch; texts can be long, and batches count in every executor's memory.
TEXT_ROWS = 2000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def text_batches(docs: DataFrame) -> DataFrame:
    """Lower the session's Arrow batches to ``TEXT_ROWS`` rows; returns ``docs`` itself."""
    conf = docs.sparkSession.conf
    if not 0 < int(conf.get(BATCH_SETTING)) <= TEXT_ROWS:
        conf.set(BATCH_SETTING, str(TEXT_ROWS))
    return docs


_HELPERS: dict[str, object] = {}


def worker_helper(name: str, build: Callable[[], object]) -> object:
    """A large object that a Python worker keeps from one partition to the next; a new name replaces it."""
    if name not in _HELPERS:
        _HELPERS.clear()
        _HELPERS[name] = build()
    return _HELPERS[name]


def drop_helpers() -> None:
    """Free what earlier operators left in this Python worker."""
    if _HELPERS:
        _HELPERS.clear()
        release_memory()


def release_memory() -> None:
    """Return what this Python worker has freed to the system.

    Workers outlive a partition and wait for other work; without this they
    hold what Arrow and the C library keep in reserve.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def with_text_result(df: DataFrame, text: str, result: str, result_type: T.StructType,
                     function: Callable[[pa.Array], list[pa.Array]], slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Add a struct column ``result`` computed from whole texts.

    ``function`` gets the texts of some rows and returns one Arrow array per
    field of ``result_type``. A column already named ``result`` is replaced.
    """
    kept = [c for c in df.columns if c != result]
    names = result_type.fieldNames()
    packed = text_batches(df).select(F.col(f"`{text}`").alias("text"),
                       F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)]).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_helpers()
        for batch in batches:
            for part in slices(batch, size=slice_bytes):
                found = pa.StructArray.from_arrays(function(part.column("text")), names)
                yield pa.RecordBatch.from_arrays([part.column("row"), found], ["row", "found"])
        release_memory()

    schema = T.StructType([T.StructField("row", packed.schema["row"].dataType), T.StructField("found", result_type)])
    out = packed.mapInArrow(run, schema)
    return out.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(kept)], F.col("found").alias(result))


def with_column_result(df: DataFrame, column: Column, result: str, result_type: T.DataType,
                       function: Callable[[pa.Array], pa.Array], drop: Sequence[str] = ()) -> DataFrame:
    """Add the column ``result``, which ``function`` computes from a whole Arrow batch of ``column``.

    A column already named ``result`` is replaced; all others but those in ``drop`` are kept.
    """
    kept = [c for c in df.columns if c != result and c not in drop]
    packed = df.select(column.alias("value"), F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)]).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("row"), function(batch.column("value"))], ["row", "found"])
        release_memory()

    schema = T.StructType([T.StructField("row", packed.schema["row"].dataType), T.StructField("found", result_type)])
    out = packed.mapInArrow(run, schema)
    return out.select(*[F.col(f"row.c{i}").alias(c) for i, c in enumerate(kept)], F.col("found").alias(result))
