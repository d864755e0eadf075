"""Streaming jobs over a dataset folder's message table.

Each job streams the ``topic_messages`` table from its first message, with its
output and checkpoint in a new folder under the shared folder, and returns the
final result read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.entities import CLICK_STREAM, from_wire_schemas
from shopflow.session import work_path
from shopflow.sources.tables import read_table
from shopflow.streaming import jobs, payments
from shopflow.streaming.sources import table_stream_path

_KNOWN = "('customer', 'product', 'transactions', 'click_stream')"


def _source(tables_dir: str) -> str:
    return table_stream_path(tables_dir, "topic_messages")


def topic_stream_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of every topic, captured from the stream unchanged."""
    return jobs.capture_stream(spark, _source(tables_dir), work_path(spark, "captured"))


def stream_fan_out_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of known topics appended per micro-batch to one folder per topic."""
    return jobs.fan_out_by_topic(spark, _source(tables_dir), work_path(spark, "fan_out"))


def stream_ingest_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continuous ingest: decode by topic schema and land per topic."""
    entities = from_wire_schemas(read_table(spark, tables_dir, "wire_schemas"))
    return jobs.ingest_landing(spark, _source(tables_dir), work_path(spark, "landing"), entities)


def stream_to_keyed_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streamed messages upserted into the four keyed tables; winner per key."""
    entities = from_wire_schemas(read_table(spark, tables_dir, "wire_schemas"))
    paths = jobs.upsert_keyed_tables(spark, _source(tables_dir), work_path(spark, "keyed"), entities)
    return jobs.keyed_positions(spark, paths, entities)


def stream_click_sessions_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click messages upserted by session: each session keeps its last event."""
    return jobs.click_sessions(spark, _source(tables_dir), work_path(spark, "click_sessions"))


def stream_event_name_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of click events per event name over the whole stream."""
    return jobs.event_name_counts(spark, _source(tables_dir), work_path(spark, "event_counts"))


def stream_payment_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings and failed payments per day and payment method over the whole stream."""
    return payments.payment_failures(spark, _source(tables_dir), work_path(spark, "payment_failures"))


_MSG = "(SELECT topic, partition, \"offset\", \"timestamp\", decode(value) AS v FROM topic_messages)"
_OBJ = "(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE FALSE END)"
_NUM = "('DOUBLE', 'UBIGINT', 'BIGINT')"


def _num_key(field: str) -> str:
    d = f"TRY_CAST(j ->> '{field}' AS DOUBLE)"
    return (f"CASE WHEN json_type(j -> '{field}') IN {_NUM} AND {d} = floor({d}) "
            f"THEN CAST(CAST({d} AS BIGINT) AS VARCHAR) END")


TOPIC_STREAM_SOURCE_SQL = "SELECT topic, partition, \"offset\", value, \"timestamp\" FROM topic_messages"
STREAM_FAN_OUT_BY_TOPIC_SQL = (f"SELECT topic, partition, \"offset\", decode(value) AS value FROM topic_messages "
                               f"WHERE topic IN {_KNOWN}")
STREAM_TO_KEYED_TABLES_SQL = (
    f"WITH j AS (SELECT topic, partition, \"offset\", \"timestamp\", CAST(CASE WHEN {_OBJ} THEN v END AS JSON) AS j "
    f"FROM {_MSG} WHERE topic IN {_KNOWN} AND {_OBJ}), k AS (SELECT topic, partition, \"offset\", \"timestamp\", "
    f"CASE topic WHEN 'customer' THEN {_num_key('customer_id')} WHEN 'product' THEN {_num_key('id')} "
    f"WHEN 'transactions' THEN j ->> 'booking_id' ELSE j ->> 'session_id' END AS row_key FROM j) "
    f"SELECT topic, row_key, partition, \"offset\" FROM k WHERE row_key IS NOT NULL AND row_key NOT IN ('', 'nan') "
    f"QUALIFY row_number() OVER (PARTITION BY topic, row_key ORDER BY \"timestamp\" DESC, partition DESC, "
    f"\"offset\" DESC) = 1")
STREAM_CLICK_SESSIONS_KEYED_SQL = (
    f"WITH j AS (SELECT partition, \"offset\", \"timestamp\", CAST(CASE WHEN {_OBJ} THEN v END AS JSON) AS j "
    f"FROM {_MSG} WHERE topic = 'click_stream' AND {_OBJ}) SELECT "
    + ", ".join(f"j ->> '{n}' AS {n}" for n in CLICK_STREAM.names)
    + " FROM j WHERE json_type(j -> 'session_id') = 'VARCHAR' AND (j ->> 'session_id') <> '' QUALIFY row_number() OVER (PARTITION BY j ->> 'session_id' "
    "ORDER BY \"timestamp\" DESC, partition DESC, \"offset\" DESC) = 1")
STREAM_EVENT_NAME_COUNTS_SQL = (
    f"SELECT coalesce(CASE WHEN json_type(j -> 'event_name') = 'VARCHAR' THEN j ->> 'event_name' END, 'Unknown') "
    f"AS label, CAST(count(*) AS BIGINT) AS n "
    f"FROM (SELECT CAST(CASE WHEN {_OBJ} THEN v END AS JSON) AS j FROM {_MSG} WHERE topic = 'click_stream' "
    f"AND {_OBJ}) GROUP BY 1")
STREAM_PAYMENT_FAILURES_SQL = (
    f"WITH j AS (SELECT partition, \"offset\", \"timestamp\", CAST(CASE WHEN {_OBJ} THEN v END AS JSON) AS j "
    f"FROM {_MSG} WHERE topic = 'transactions' AND {_OBJ}), b AS (SELECT * FROM j WHERE json_type(j -> 'booking_id') = 'VARCHAR' "
    f"AND (j ->> 'booking_id') NOT IN ('', 'nan') QUALIFY row_number() OVER (PARTITION BY j ->> 'booking_id' "
    f"ORDER BY \"timestamp\" DESC, partition DESC, \"offset\" DESC) = 1) "
    f"SELECT CAST(\"timestamp\" AS DATE) AS day, coalesce(nullif(j ->> 'payment_method', 'nan'), 'Unknown') AS payment_method, "
    f"count(*) AS bookings, count(*) FILTER ((j ->> 'payment_status') = 'Failed') AS failed, "
    f"CAST(coalesce(sum(CAST(j ->> 'total_amount' AS DECIMAL(38, 6))) FILTER ((j ->> 'payment_status') = 'Failed' "
    f"AND json_type(j -> 'total_amount') IN {_NUM}), 0) AS DOUBLE) AS failed_amount FROM b GROUP BY 1, 2")
