"""Approximate reports for very large feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.labels import report_label
from shopflow.operators.sketches import approx_distinct_by, heavy_hitters
from shopflow.sources.tables import read_table


def approx_distinct_sessions_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sessions per traffic source over all click deliveries."""
    clicks = read_table(spark, tables_dir, "click_feed").select(
        report_label(F.col("traffic_source")).alias("label"), "session_id")
    return approx_distinct_by(clicks, "label", "session_id").select(
        "label", F.col("distinct").alias("sessions"))


def approx_top_sub_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sub-categories above 1% of product deliveries, with estimated counts.

    Repeated deliveries (equal seq) count once; deduplication by seq is a
    grouped aggregation, so copies collapse map-side.
    """
    products = read_table(spark, tables_dir, "product_feed").select("seq", "subCategory")
    deliveries = products.groupBy("seq").agg(F.first("subCategory").alias("subCategory"))
    labelled = deliveries.select(report_label(F.col("subCategory")).alias("subCategory"))
    return heavy_hitters(labelled, "subCategory", support=0.01, error=0.005).select(
        "label", F.col("n_est").cast("bigint").alias("n_est"))
