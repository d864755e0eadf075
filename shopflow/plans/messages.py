"""Jobs over the topic message stream read as a table, and the producer job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.entities import CUSTOMER, ENTITIES, FEEDS, TRANSACTIONS, from_wire_schemas
from shopflow.functions.json import is_object, parse_numbers, parse_object
from shopflow.functions.text import integral_key
from shopflow.operators.clean import NULL_TOKENS
from shopflow.operators.messages import decode_record, conform_records, decode_by_topic, encode_rows, value_text
from shopflow.operators.once import with_columns_once
from shopflow.operators.sampling import sample_with_replacement
from shopflow.session import work_path
from shopflow.sources.tables import read_table
from shopflow.streaming.sources import ENVELOPE_SCHEMA, publish_messages

KNOWN_TOPICS = tuple(ENTITIES)


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_messages")


def distinct_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topics present in the stream with their number of messages."""
    return messages(spark, tables_dir).groupBy("topic").agg(F.count(F.lit(1)).alias("n"))


def filter_topic(df: DataFrame, topic: str) -> DataFrame:
    """Messages of exactly one topic (case and spaces matter)."""
    return df.filter(F.col("topic") == topic)


def product_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The messages of the 'product' topic, unchanged."""
    return filter_topic(messages(spark, tables_dir), "product").select("partition", "offset", "value")


def decode_all_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message decoded by its topic's wire schema; unknown or bad ones flagged."""
    entities = from_wire_schemas(read_table(spark, tables_dir, "wire_schemas"))
    decoded = decode_by_topic(messages(spark, tables_dir), entities)
    return decoded.select("topic", "partition", "offset", "ok", "record")


def decode_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction messages as typed rows; messages that do not decode are left out.

    customer_id must be an integral JSON number or null; other numbers stay
    doubles and text stays as sent ('nan' included).
    """
    text = value_text(F.col("value"))
    entity = TRANSACTIONS
    doubles = [f.name for f in entity.fields if f.wire_type == "double"]
    df = with_columns_once(filter_topic(messages(spark, tables_dir), entity.name).select(
        "partition", "offset", "value"), {"t": parse_object(text, entity.names), "d": parse_numbers(text, doubles)})
    cid_text, cid_num = F.col("t.customer_id"), F.col("d.customer_id")
    customer_id = integral_key(cid_text)
    cid_ok = cid_text.isNull() | (cid_num.isNotNull() & customer_id.isNotNull())
    cols = []
    for f in entity.fields:
        if f.name == "customer_id":
            cols.append(customer_id.alias(f.name))
        elif f.wire_type == "double":
            cols.append(F.col(f"d.{f.name}").alias(f.name))
        else:
            cols.append(F.col(f"t.{f.name}").alias(f.name))
    return df.filter(is_object(F.col("t")) & cid_ok).select("partition", "offset", *cols)


def encode_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One customer-topic message per customer feed row, repeats included."""
    return encode_rows(read_table(spark, tables_dir, "customer_feed"), CUSTOMER)


def conformed_customers(customer_messages: DataFrame) -> DataFrame:
    """Customer messages as wire records with every schema field, and ``ok``.

    ``ok`` tells whether the required customer_id is present and a number.
    Messages that are not one JSON object are left out.
    """
    record = decode_record(value_text(F.col("value")), CUSTOMER)
    decoded = with_columns_once(customer_messages.select("partition", "offset", "value"), {"r": record})
    return conform_records(decoded.filter("r IS NOT NULL").select("partition", "offset", "r.*"), CUSTOMER)


def conform_customer_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer JSON message: ok when its customer_id is present and a number."""
    return conformed_customers(filter_topic(messages(spark, tables_dir), "customer")).select("partition", "offset", "ok")


def sample_clicks(spark: SparkSession, tables_dir: str, n: int = 10000, seed: int = 1) -> DataFrame:
    """``n`` click rows drawn with replacement, as the producer feeds a topic."""
    clicks = read_table(spark, tables_dir, "click_feed")
    return sample_with_replacement(clicks, n, seed).select(*clicks.columns, "draw")


def sampled_messages(spark: SparkSession, tables_dir: str, seed: int = 1,
                     draws: dict[str, int] | None = None) -> DataFrame:
    """Draw rows from each feed with replacement, conform and encode them.

    ``draws`` gives the number of draws per entity (default: the feed's own
    row count). Conforming drops draws without a key and nulls metadata tokens.
    """
    entities = from_wire_schemas(read_table(spark, tables_dir, "wire_schemas"))
    out = None
    for name, entity in entities.items():
        feed = read_table(spark, tables_dir, FEEDS[name])
        drawn = sample_with_replacement(feed, (draws or {}).get(name), seed)
        tokens = {"event_metadata": NULL_TOKENS} if name == "click_stream" else None
        conformed = conform_records(drawn, entity, null_tokens=tokens)
        key = F.col(entity.key)
        keep = key.isNotNull() & (key != "") if entity.key in ("booking_id", "session_id") else key.isNotNull()
        msgs = encode_rows(conformed.filter(keep), entity)
        out = msgs if out is None else out.unionByName(msgs)
    return out


def publish_sampled_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer job: sampled, conformed, encoded rows published per topic.

    Messages are appended as envelopes to one folder per topic, where the
    stream jobs can read them; the count per topic is written beside them as
    the send report. Returns the published messages.
    """
    out = work_path(spark, "published_messages")
    report = publish_messages(sampled_messages(spark, tables_dir), path=out)
    report.write.mode("overwrite").json(out + "_report")
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(out).select("topic", "value")


_MSG = "(SELECT topic, partition, \"offset\", decode(value) AS v FROM topic_messages)"
_OBJ = "(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE FALSE END)"
_NUM = "('DOUBLE', 'UBIGINT', 'BIGINT')"
DISTINCT_TOPICS_SQL = "SELECT topic, CAST(count(*) AS BIGINT) AS n FROM topic_messages GROUP BY topic"
PRODUCT_MESSAGES_SQL = "SELECT partition, \"offset\", value FROM topic_messages WHERE topic = 'product'"
CONFORM_CUSTOMER_MESSAGES_SQL = (
    f"SELECT partition, \"offset\", coalesce(json_type(CAST(CASE WHEN {_OBJ} THEN v END AS JSON) -> 'customer_id') "
    f"IN {_NUM}, FALSE) AS ok "
    f"FROM {_MSG} WHERE topic = 'customer' AND {_OBJ}")
DECODE_TRANSACTIONS_SQL = (
    f"WITH j AS (SELECT partition, \"offset\", CAST(CASE WHEN {_OBJ} THEN v END AS JSON) AS j FROM {_MSG} "
    f"WHERE topic = 'transactions' AND {_OBJ}), t AS (SELECT *, json_type(j -> 'customer_id') AS ct, "
    f"TRY_CAST(j ->> 'customer_id' AS DOUBLE) AS cd FROM j) "
    f"SELECT partition, \"offset\", " + ", ".join(
        ("CAST(CASE WHEN ct IN " + _NUM + " THEN cd END AS BIGINT) AS customer_id") if f.name == "customer_id"
        else (f"CASE WHEN json_type(j -> '{f.name}') IN {_NUM} THEN TRY_CAST(j ->> '{f.name}' AS DOUBLE) END "
              f"AS {f.name}") if f.wire_type == "double"
        else f"j ->> '{f.name}' AS {f.name}" for f in TRANSACTIONS.fields)
    + f" FROM t WHERE ct IS NULL OR ct = 'NULL' OR (ct IN {_NUM} AND cd = floor(cd))")
