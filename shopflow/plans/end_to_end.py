"""End-to-end pipelines: raw input to keyed tables to every dashboard number."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.entities import ENTITIES, from_wire_schemas
from shopflow.functions.text import normalize_null_tokens
from shopflow.plans.dashboard import dashboard_numbers
from shopflow.plans.source_files import load_lines, source_lines
from shopflow.session import work_path
from shopflow.sources.tables import read_table
from shopflow.streaming import jobs
from shopflow.streaming.sources import table_stream_path


def ingest_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every message into the keyed tables, then compute the dashboard."""
    entities = from_wire_schemas(read_table(spark, tables_dir, "wire_schemas"))
    root = work_path(spark, "ingest_dashboard")
    paths = jobs.upsert_keyed_tables(spark, table_stream_path(tables_dir, "topic_messages"), root, entities)
    tables = {}
    for topic, entity in entities.items():
        table = jobs.keyed_table(spark, paths[topic], entity)
        if table is None:
            table = spark.createDataFrame([], entity.text_schema())
        else:
            table = table.withColumnRenamed("row_key", entity.key).drop("arrival")
            # Missing text travels as the word nan; reports count it as unknown.
            table = table.withColumns({f.name: normalize_null_tokens(F.col(f.name), ("nan",)) for f in entity.value_fields
                                       if f.wire_type != "double"})
        tables[topic] = table
    return dashboard_numbers(tables["customer"], tables["product"], tables["transactions"],
                             tables["click_stream"])


def bulk_load_to_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-load the four source CSV sets into keyed tables, then compute the dashboard.

    Loaded fields are text; empty fields are '' and count as their own label.
    """
    root = work_path(spark, "bulk_dashboard")

    def load(name: str) -> DataFrame:
        lines = source_lines(spark, tables_dir, f"{name}/")
        return load_lines(lines, ENTITIES[name], f"{root}/{name}")

    # The four loads are independent Spark jobs; submitting them together lets
    # small ones share the cluster instead of waiting in line.
    with ThreadPoolExecutor(max_workers=len(ENTITIES)) as pool:
        tables = dict(zip(ENTITIES, pool.map(load, ENTITIES)))
    customers = tables["customer"].withColumn("customer_id", F.col("customer_id").cast("bigint"))
    return dashboard_numbers(customers, tables["product"], tables["transactions"], tables["click_stream"])
