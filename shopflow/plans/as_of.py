"""Bookings with the customer's details as they were known at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.json import is_object, json_string_field, parse_numbers, parse_object
from shopflow.functions.text import integral_key
from shopflow.operators.messages import KEY_NULL_TOKENS, value_text
from shopflow.operators.once import with_columns_once
from shopflow.plans.messages import filter_topic, messages

DETAILS = ("home_country", "device_type")


def _opened(df: DataFrame, topic: str) -> DataFrame:
    """Messages of a topic that are one JSON object, with their integral customer_id and the parsed value ``v``."""
    text = value_text(F.col("value"))
    rows = with_columns_once(filter_topic(df, topic).select("partition", "offset", "timestamp", "value"), {
        "t": parse_object(text, ["customer_id"]), "n": parse_numbers(text, ["customer_id"]), "v": F.try_parse_json(text)})
    number = F.when(F.col("n.customer_id").isNotNull(), integral_key(F.col("t.customer_id")))
    return rows.where(is_object(F.col("t"))).withColumn("customer_id", number)


def _text(name: str) -> Column:
    value = json_string_field(F.col("v"), name)
    return F.when(value != "nan", value)


def bookings_as_of(df: DataFrame) -> DataFrame:
    """Every booking message with the customer record that was the latest at its time.

    A customer record holds from its timestamp until the next one of the same
    customer, so the join finds at most one for a booking. Only the records are
    put in order per customer; a heavy buyer's bookings may be split over many
    tasks.
    """
    order = Window.partitionBy("customer_id").orderBy("timestamp", "partition", "offset")
    customers = _opened(df, "customer").where("customer_id IS NOT NULL").select(
        "customer_id", F.col("timestamp").alias("since"), F.lead("timestamp").over(order).alias("until"),
        F.col("partition").alias("customer_partition"), F.col("offset").alias("customer_offset"), *[_text(n).alias(n) for n in DETAILS])
    booking = json_string_field(F.col("v"), "booking_id")
    bookings = _opened(df, "transactions").select("partition", "offset", "timestamp", booking.alias("booking_id"), "customer_id")
    bookings = bookings.where(~F.col("booking_id").isin(*KEY_NULL_TOKENS))
    known = bookings.alias("b").join(customers.alias("c"), (F.col("b.customer_id") == F.col("c.customer_id")) & (F.col("since") <= F.col("timestamp"))
                                     & (F.col("until").isNull() | (F.col("timestamp") < F.col("until"))), "left")
    return known.select("partition", "offset", "booking_id", "b.customer_id", "customer_partition", "customer_offset", *DETAILS)


def enrich_bookings_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking messages of the stream table with the customer's details at that moment."""
    return bookings_as_of(messages(spark, tables_dir))


_ID = ("CASE WHEN json_type(j, '$.customer_id') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(j ->> '$.customer_id' AS DOUBLE) = floor(CAST(j ->> '$.customer_id' AS DOUBLE)) "
       "THEN CAST(CAST(j ->> '$.customer_id' AS DOUBLE) AS BIGINT) END")
_STRING = "CASE WHEN json_type(j, '$.{0}') = 'VARCHAR' THEN nullif(j ->> '$.{0}', 'nan') END"
ENRICH_BOOKINGS_AS_OF_SQL = f"""
WITH m AS (SELECT topic, partition, "offset", timestamp, CASE WHEN json_valid(decode(value)) THEN CAST(decode(value) AS JSON) END AS j FROM topic_messages),
o AS (SELECT *, {_ID} AS customer_id FROM m WHERE json_type(j) = 'OBJECT'),
c AS (SELECT *, {", ".join(f"{_STRING.format(n)} AS {n}" for n in DETAILS)} FROM o WHERE topic = 'customer' AND customer_id IS NOT NULL),
b AS (SELECT *, {_STRING.format("booking_id")} AS booking_id FROM o WHERE topic = 'transactions')
SELECT b.partition, b."offset", booking_id, b.customer_id, c.partition AS customer_partition, c."offset" AS customer_offset, home_country, device_type
FROM b LEFT JOIN c ON c.customer_id = b.customer_id AND c.timestamp <= b.timestamp WHERE booking_id <> ''
QUALIFY row_number() OVER (PARTITION BY b.partition, b."offset" ORDER BY c.timestamp DESC NULLS LAST, c.partition DESC, c."offset" DESC) = 1"""
