"""Landed records carried into the keyed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.entities import ENTITIES, TRANSACTIONS, Entity
from shopflow.operators.messages import KEY_NULL_TOKENS
from shopflow.plans.landing import landed, parse_landed, repair_transactions_of
from shopflow.session import work_path
from shopflow.sinks import keyed_store


def _row_key(entity: Entity) -> Column:
    """The key as text; null where a record has none."""
    key = F.col(entity.key).cast("string")
    return F.when(~key.isin(*KEY_NULL_TOKENS), key)


def load_landed(lines: DataFrame, entity: Entity, table_path: str) -> DataFrame:
    """Upsert one topic's landed records into the keyed table at ``table_path``.

    Transactions are repaired first. The last record per key in landing order
    (file, line) replaces earlier ones whole, so loading the same lines again
    changes nothing. Lines that do not parse and records without a key are
    written beside the table with their reason.
    """
    spark = lines.sparkSession
    version = len(keyed_store.versions(spark, table_path))
    accepted, rejected = parse_landed(lines, entity)
    if entity.name == TRANSACTIONS.name:
        accepted = repair_transactions_of(accepted)
    rows = accepted.withColumn("row_key", _row_key(entity))
    keyless = rows.filter(F.col("row_key").isNull()).select(
        "file_name", "line_no", F.to_json(F.struct(*entity.names)).alias("payload"), F.lit("bad_key").alias("reason"))
    rejected.unionByName(keyless).write.mode("overwrite").parquet(f"{table_path}_rejects/load={version}")
    families = [F.struct(*names).alias(family) for family, names in entity.families().items()]
    updates = rows.filter(F.col("row_key").isNotNull()).select(
        "row_key", F.struct("file_name", "line_no").alias("arrival"), *families)
    keyed_store.upsert(updates, table_path, "row_key", "arrival")
    return keyed_store.read(spark, table_path)


def landed_to_keyed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which landed record each row of the four keyed tables comes from."""
    root = work_path(spark, "landed_tables")
    tables = [load_landed(landed(spark, tables_dir, name), entity, f"{root}/{name}").select(
        F.lit(name).alias("topic"), "row_key", "arrival.file_name", "arrival.line_no") for name, entity in ENTITIES.items()]
    return reduce(DataFrame.unionByName, tables)
