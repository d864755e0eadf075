"""Keyed-table maintenance: upserts, column families and the cell view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.entities import CLICK_STREAM, CUSTOMER, FEEDS, PRODUCT, TRANSACTIONS, Entity, from_wire_schemas
from shopflow.operators import clean
from shopflow.operators.keyed import (cells_to_rows, keyed_table_scan, label_columns, nest_column_families,
                                      rows_to_cells)
from shopflow.plans import keyed_tables as kt
from shopflow.session import work_path
from shopflow.sinks import keyed_store
from shopflow.sources.tables import read_table


def apply_updates(table_path: str, updates: DataFrame, key: str, seq: str = "seq") -> DataFrame:
    """Merge a batch of updates into the keyed table at ``table_path`` and read it back.

    Only the buckets that hold a changed key are read and written.
    """
    keyed_store.upsert(updates, table_path, key, seq)
    return keyed_store.read(updates.sparkSession, table_path)


def upsert_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the customer feed into an empty keyed customer table and read it back."""
    feed = read_table(spark, tables_dir, "customer_feed")
    table = apply_updates(work_path(spark, "customer_table"), feed, "customer_id")
    return table.select(*CUSTOMER.names)


def product_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed products with one struct column per column family."""
    entity = from_wire_schemas(read_table(spark, tables_dir, "wire_schemas"))["product"]
    return nest_column_families(kt.product_table(spark, tables_dir), entity)


def product_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed products exploded into (row_key, family, qualifier, value) cells."""
    entity = from_wire_schemas(read_table(spark, tables_dir, "wire_schemas"))["product"]
    return rows_to_cells(kt.product_table(spark, tables_dir), entity)


def product_rows_from_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide text product rows rebuilt from their cells."""
    entity = from_wire_schemas(read_table(spark, tables_dir, "wire_schemas"))["product"]
    return cells_to_rows(product_cells(spark, tables_dir), entity)


def products_unknown_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed products with null text fields shown as 'Unknown'."""
    return clean.fill_unknown(kt.product_table(spark, tables_dir))


_P = kt.PRODUCT_TABLE_SQL
_VALUE_FIELDS = [f for f in PRODUCT.value_fields]
UPSERT_CUSTOMERS_SQL = f"SELECT {', '.join(CUSTOMER.names)} FROM ({kt.CUSTOMER_TABLE_SQL})"
PRODUCT_FAMILIES_SQL = (
    "SELECT id, " + ", ".join(
        "struct_pack(" + ", ".join(f"{n} := {n}" for n in names) + f") AS {fam}"
        for fam, names in PRODUCT.families().items()) + f" FROM ({_P})")
PRODUCT_CELLS_SQL = " UNION ALL ".join(
    f"SELECT CAST(id AS VARCHAR) AS row_key, '{f.family}' AS family, '{f.name}' AS qualifier, "
    f"CAST({f.name} AS VARCHAR) AS value FROM ({_P}) WHERE {f.name} IS NOT NULL" for f in _VALUE_FIELDS)
PRODUCT_ROWS_FROM_CELLS_SQL = (
    f"SELECT CAST(id AS VARCHAR) AS row_key, " +
    ", ".join(f"CAST({f.name} AS VARCHAR) AS {f.name}" for f in _VALUE_FIELDS) +
    f" FROM ({_P}) WHERE " + " OR ".join(f"{f.name} IS NOT NULL" for f in _VALUE_FIELDS))
PRODUCTS_UNKNOWN_FILLED_SQL = (
    "SELECT id, " + ", ".join(
        (f"year" if f.name == "year" else f"coalesce({f.name}, 'Unknown') AS {f.name}")
        for f in _VALUE_FIELDS) + f" FROM ({_P})")


def display_columns(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Keyed table of a topic's feed with every column under its display label."""
    entity = from_wire_schemas(read_table(spark, tables_dir, "wire_schemas"))[topic]
    return label_columns(kt.keyed_table(spark, tables_dir, FEEDS[topic]), entity)


def product_display_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed products with every column under its display label."""
    return display_columns(spark, tables_dir, "product")


def customer_display_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed customers with every column under its display label."""
    return display_columns(spark, tables_dir, "customer")


def booking_display_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed bookings with every column under its display label."""
    return display_columns(spark, tables_dir, "transactions")


def session_display_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last click of every session with every column under its display label."""
    return display_columns(spark, tables_dir, "click_stream")


def scan_loaded_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-load the product CSV files, then scan the keyed table by cell mapping.

    The mapping names each family:qualifier cell with its display label; the
    'metadata:price' cell is absent from the table and comes back null.
    """
    from shopflow.plans.source_files import load_lines, source_lines
    entity = from_wire_schemas(read_table(spark, tables_dir, "wire_schemas"))["product"]
    path = work_path(spark, "scanned_product_table")
    load_lines(source_lines(spark, tables_dir, "product/"), entity, path).count()
    table = keyed_store.read(spark, path)
    mapping = {f"{f.family}:{f.name}": f.label for f in entity.value_fields}
    mapping["metadata:price"] = "Price"
    return keyed_table_scan(table, mapping)




def _display_sql(entity: Entity, table: str) -> str:
    return "SELECT " + ", ".join(f'{f.name} AS "{f.label}"' for f in entity.fields) + f" FROM ({table})"


PRODUCT_DISPLAY_COLUMNS_SQL = _display_sql(PRODUCT, _P)
CUSTOMER_DISPLAY_COLUMNS_SQL = _display_sql(CUSTOMER, kt.CUSTOMER_TABLE_SQL)
BOOKING_DISPLAY_COLUMNS_SQL = _display_sql(TRANSACTIONS, kt.BOOKING_TABLE_SQL)
SESSION_DISPLAY_COLUMNS_SQL = _display_sql(CLICK_STREAM, kt.SESSION_TABLE_SQL)
