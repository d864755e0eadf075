"""Keyed tables: last write wins, column families and cell views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.entities import Entity


def latest_by_key(df: DataFrame, key: str | Sequence[str], order: str | Sequence[str],
                  keep_order: bool = False) -> DataFrame:
    """One row per key: the row that is last by ``order``.

    Built as a grouped ``max_by`` so every map task first reduces its own rows
    per key (partial aggregation); a key holding a large share of the rows
    never sends more than one row per task through the shuffle. Rows with a
    null key are left out. Rows tied on ``order`` must be copies of each other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    orders = [order] if isinstance(order, str) else list(order)
    values = [c for c in df.columns if c not in keys and (keep_order or c not in orders)]
    order_col = F.struct(*orders) if len(orders) > 1 else F.col(orders[0])
    payload = F.struct(*[F.col(c) for c in values]) if values else F.lit(True)
    filtered = df
    for k in keys:
        filtered = filtered.filter(F.col(k).isNotNull())
    agg = filtered.groupBy(*keys).agg(F.max_by(payload, order_col).alias("_last"))
    return agg.select(*keys, *[F.col("_last")[c].alias(c) for c in values])


def key_not_blank(c: Column) -> Column:
    """A text key that is neither null nor empty."""
    return c.isNotNull() & (c != "")


def upsert_last_write_wins(current: DataFrame | None, updates: DataFrame, key: str,
                           seq: str) -> DataFrame:
    """Merge updates into a keyed table: new keys are inserted, later rows win.

    Both inputs carry the ordering column ``seq``; the result keeps it so the
    merge can be applied again with later batches. Applying a batch twice, or
    the same rows split into batches in order, gives the same table.

    The batch is reduced to one row per key first, then joins the table in one
    reduction, so each side is read once.
    """
    winners = latest_by_key(updates, key, seq, keep_order=True)
    if current is None:
        return winners
    return latest_by_key(current.unionByName(winners), key, seq, keep_order=True)


def nest_column_families(df: DataFrame, entity: Entity, key_alias: str | None = None) -> DataFrame:
    """Row key plus one struct column per family, fields in schema order."""
    cols = [F.col(entity.key).alias(key_alias or entity.key)]
    for family, names in entity.families().items():
        cols.append(F.struct(*[F.col(n) for n in names]).alias(family))
    return df.select(*cols)


def flatten_column_families(df: DataFrame, entity: Entity) -> DataFrame:
    """Inverse of ``nest_column_families``: key and fields in schema order."""
    cols = []
    for f in entity.fields:
        cols.append(F.col(f.name) if f.family is None else F.col(f"{f.family}.{f.name}"))
    return df.select(*cols)


def rows_to_cells(df: DataFrame, entity: Entity) -> DataFrame:
    """One ``(row_key, family, qualifier, value)`` cell per non-null field.

    Values become text; a null field gives no cell and an empty string gives
    an empty cell.
    """
    cells = F.array(*[
        F.struct(F.lit(f.family).alias("family"), F.lit(f.name).alias("qualifier"),
                 F.col(f.name).cast("string").alias("value"))
        for f in entity.value_fields
    ])
    return (df.select(F.col(entity.key).cast("string").alias("row_key"), F.inline(cells))
              .filter(F.col("value").isNotNull()))


def cells_to_rows(cells: DataFrame, entity: Entity) -> DataFrame:
    """Rebuild wide text rows from cells; a field without a cell is null.

    A pivot over the known qualifiers runs as one grouped aggregation; each
    row key has at most one cell per qualifier.
    """
    names = [f.name for f in entity.value_fields]
    return (cells.groupBy("row_key").pivot("qualifier", names)
                 .agg(F.first("value", ignorenulls=True))
                 .select("row_key", *names))


def label_columns(df: DataFrame, entity: Entity, names: list[str] | None = None) -> DataFrame:
    """Project to display labels: each field renamed to its entity label."""
    labels = {f.name: f.label for f in entity.fields}
    return df.select(*[F.col(n).alias(labels[n]) for n in (names or entity.names)])


def keyed_table_scan(table: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Scan a nested keyed table by a ``family:qualifier -> label`` mapping.

    Every row comes back with the mapped cells under their labels; a cell
    missing from the table schema is null, and the row key is left out.
    Only the mapped family fields are read from the files.
    """
    present = {f.name: {s.name for s in f.dataType.fields} for f in table.schema.fields
               if hasattr(f.dataType, "fields")}
    cols = []
    for cell, label in mapping.items():
        family, qualifier = cell.split(":", 1)
        if qualifier in present.get(family, set()):
            cols.append(F.col(f"{family}.{qualifier}").alias(label))
        else:
            cols.append(F.lit(None).cast("string").alias(label))
    return table.select(*cols)
