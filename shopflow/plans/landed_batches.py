"""Landed files that a restart wrote twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators.joins import join_small
from shopflow.plans.landing import HEADER_WORD, landed
from shopflow.session import work_path


def repeated_files(lines: DataFrame) -> DataFrame:
    """(topic, file_name, original_file, records) of every file that copies another one.

    Copies have the same topic and the same payload at the same lines. Of each
    group the first file by name stays. Only a 128-bit hash per line is
    shuffled, and files are compared by the sums of these. Files without any
    record are no copies.
    """
    text = F.coalesce(F.concat(F.lit("="), "payload"), F.lit("-"))
    digest = F.md5(F.concat_ws(":", "line_no", text))
    number = lambda start: F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(20,0)")
    record = F.col("payload").isNotNull() & (F.col("payload") != HEADER_WORD)
    # Grouped by line first: a line that is stored twice counts once.
    each = lines.groupBy("topic", "file_name", "line_no").agg(*[F.max(c).alias(n) for n, c in (("x", number(1)), ("y", number(17)), ("record", record))])
    files = each.groupBy("topic", "file_name").agg(F.count("*").alias("n"), F.sum("x").alias("x"), F.sum("y").alias("y"), F.count_if("record").alias("records"))
    first = F.min("file_name").over(Window.partitionBy("topic", "n", "x", "y"))
    return (files.where("records > 0").withColumn("original_file", first).where("file_name <> original_file")
            .select("topic", "file_name", "original_file", "records"))


def without_repeated_files(lines: DataFrame, repeated: DataFrame) -> DataFrame:
    return join_small(lines, repeated.select("topic", "file_name"), ["topic", "file_name"], "left_anti").select(*lines.columns)


def remove_repeated_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the landed lines without batches that were landed twice; returns the files left out."""
    lines = landed(spark, tables_dir)
    out = work_path(spark, "landed_once")
    repeated_files(lines).write.parquet(f"{out}/removed")
    removed = spark.read.parquet(f"{out}/removed")
    without_repeated_files(lines, removed).write.partitionBy("topic").parquet(f"{out}/lines")
    return removed


REMOVE_REPEATED_BATCHES_SQL = f"""
WITH f AS (SELECT topic, file_name, list((line_no, payload) ORDER BY line_no) AS body,
 count(*) FILTER (payload <> '{HEADER_WORD}') AS records FROM (SELECT DISTINCT * FROM landing_lines) GROUP BY ALL),
g AS (SELECT *, min(file_name) OVER (PARTITION BY topic, body) AS original_file FROM f WHERE records > 0)
SELECT topic, file_name, original_file, records FROM g WHERE file_name <> original_file"""
