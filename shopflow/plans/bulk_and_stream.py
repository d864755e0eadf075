"""Keyed tables filled from source files first and from the message stream afterwards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.entities import Entity, from_wire_schemas
from shopflow.functions.text import decimal_or_null
from shopflow.plans import sql_text as q
from shopflow.plans.source_files import parse_for_load, source_lines
from shopflow.plans.streams import STREAM_TO_KEYED_TABLES_SQL
from shopflow.session import work_path
from shopflow.sources.csv_lines import data_lines
from shopflow.sources.tables import read_table
from shopflow.streaming import jobs
from shopflow.streaming.sources import table_stream_path


def start_from_lines(lines: DataFrame, entity: Entity, out: str) -> None:
    """Store the accepted CSV lines of an entity as the first rows of its streamed table.

    Keys and numbers are written as the stream writes them. Rejected lines are
    kept beside the tables with their reason.
    """
    parsed = parse_for_load(data_lines(lines), entity)
    key = F.col("row_key").cast("string")
    reason = F.coalesce("reject", F.when(F.coalesce(key, F.lit("nan")) == "nan", F.lit("bad_key")))
    rejected = parsed.where(reason.isNotNull()).select("file_name", "line_no", F.col("text").alias("line"), reason.alias("reason"))
    rejected.write.mode("overwrite").parquet(f"{out}/line_rejects/topic={entity.name}")
    fields = [(decimal_or_null(F.col(f.name)) if f.wire_type == "double" else F.col(f.name)).alias(f.name) for f in entity.value_fields]
    accepted = parsed.where(reason.isNull()).select(key.alias("row_key"), jobs.arrival("file_name", "line_no").alias("arrival"), *fields)
    jobs.start_keyed_table(accepted, out, entity)


def bulk_then_stream_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each row of the four keyed tables comes from after a bulk load and the stream.

    Every message is later than every line; the last record per key replaces
    earlier ones whole.
    """
    out = work_path(spark, "bulk_and_stream")
    entities = from_wire_schemas(read_table(spark, tables_dir, "wire_schemas"))
    for name, entity in entities.items():
        start_from_lines(source_lines(spark, tables_dir, f"{name}/"), entity, out)
    paths = jobs.upsert_keyed_tables(spark, table_stream_path(tables_dir, "topic_messages"), out, entities)
    origin = F.when(F.col("arrival.file_name").isNull(), "stream").otherwise("bulk")
    places = [F.col(f"arrival.{c}").alias(c) for c in ("file_name", "line_no", "partition", "offset")]
    tables = [jobs.keyed_table(spark, path, entities[topic]).select(F.lit(topic).alias("topic"), "row_key", origin.alias("origin"), *places)
              for topic, path in paths.items()]
    return reduce(DataFrame.unionByName, tables)


# DuckDB text of the same result, for checking it.
BULK_THEN_STREAM_TABLES_SQL = f"""
WITH {q.source_lines_cte(None)},
k AS (SELECT file_name, line_no, entity AS topic, CASE
 WHEN entity = 'customer' AND n >= 15 OR entity = 'product' AND n >= 10 THEN CAST({q.integral_key('f[1]')} AS VARCHAR)
 WHEN entity = 'transactions' AND n >= 14 THEN f[3] WHEN entity = 'click_stream' THEN f[1] END AS row_key FROM d),
b AS (SELECT * FROM k WHERE row_key NOT IN ('', 'nan')
 QUALIFY row_number() OVER (PARTITION BY topic, row_key ORDER BY file_name DESC, line_no DESC) = 1),
s AS ({STREAM_TO_KEYED_TABLES_SQL})
SELECT topic, row_key, 'stream' AS origin, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS BIGINT) AS line_no, partition, "offset" FROM s
UNION ALL SELECT topic, row_key, 'bulk', file_name, line_no, NULL, NULL FROM b ANTI JOIN s USING (topic, row_key)"""
