"""Published outputs: CSV exports and stored report results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.entities import CUSTOMER
from shopflow.plans import dashboard
from shopflow.plans import keyed_tables as kt
from shopflow.session import shared_dir, work_path
from shopflow.sinks.csv import read_csv, write_csv
from shopflow.sinks.materialize import materialized
from shopflow.sources.tables import read_table


def export_customers_csv(spark: SparkSession, tables_dir: str, mode: str = "errorifexists",
                         path: str | None = None) -> DataFrame:
    """The keyed customer table written as CSV with a header, read back.

    ``mode`` is error-if-exists (default), overwrite or append; nulls and
    empty strings stay distinct through the files.
    """
    table = kt.customer_table(spark, tables_dir).select(*CUSTOMER.names)
    out = path or work_path(spark, "customers_csv")
    write_csv(table, out, mode=mode)
    return read_csv(spark, out, table.schema)


def payment_method_report_stored(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Payment method report served from the report store while the feed is unchanged."""
    feed = read_table(spark, tables_dir, "booking_feed")
    root = store or f"{shared_dir(spark)}/shopflow-reports"

    def build(source: DataFrame) -> DataFrame:
        bookings = kt.keyed_from_feed(source, "booking_id", True, ["payment_method"])
        return dashboard.payment_method_report(bookings)

    result, _ = materialized(root, "payment_method_distribution", feed, build)
    return result
