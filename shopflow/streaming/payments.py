"""Live payment monitor: bookings and failed payments per day and payment method.

Checkpointed state holds, per booking, what its last message counts as. Each
micro-batch first reduces its messages to one per booking, puts those that are
later into the state and stores the counts over all bookings as a new version
under its own number, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.json import is_object, json_string_field, parse_numbers, parse_object
from shopflow.operators.messages import KEY_NULL_TOKENS, value_text
from shopflow.operators.once import with_columns_once
from shopflow.sinks import versioned
from shopflow.streaming.jobs import run_stream
from shopflow.streaming.sources import message_stream

COUNTS = "day date, payment_method string, bookings bigint, failed bigint, failed_amount double"
ORDER = ["micros", "partition", "offset"]
COUNTED = ["day", "payment_method", "failed", "failed_amount"]


def booking_messages(messages: DataFrame) -> DataFrame:
    """Messages of bookings with their order and what each would count as."""
    text = value_text(F.col("value"))
    names = ["payment_method", "payment_status"]
    rows = with_columns_once(messages.where("topic = 'transactions'"), {
        "booking_id": json_string_field(F.try_parse_json(text), "booking_id"), "r": parse_object(text, names),
        "n": parse_numbers(text, ["total_amount"])})
    rows = rows.where(is_object(F.col("r")) & F.col("booking_id").isNotNull() & ~F.col("booking_id").isin(*KEY_NULL_TOKENS))
    failed = F.coalesce(F.col("r.payment_status") == "Failed", F.lit(False))
    method = F.when(F.col("r.payment_method") != "nan", F.col("r.payment_method"))
    # Amounts are decimals, so that their sum does not depend on the order of the bookings.
    amount = F.coalesce(F.when(failed, F.col("n.total_amount")).try_cast("decimal(38,6)"), F.lit(0))
    return rows.select("booking_id", F.unix_micros("timestamp").alias("micros"), "partition", "offset",
                       F.to_date(F.to_utc_timestamp("timestamp", F.current_timezone())).alias("day"),
                       F.coalesce(method, F.lit("Unknown")).alias("payment_method"), failed.alias("failed"),
                       amount.cast("decimal(38,6)").alias("failed_amount"))


def payment_failures(spark: SparkSession, source: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow the booking messages and return the counts so far.

    Messages may come in any order and late; the last by timestamp, partition
    and offset decides what a booking counts as. A stopped job continues from
    its checkpoint under ``out``.
    """
    rows = booking_messages(message_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    last = rows.groupBy("booking_id").agg(F.max(F.struct(*ORDER, *COUNTED)).alias("last"))

    def store(batch: DataFrame, batch_id: int) -> None:
        totals = batch.select("last.*").groupBy("day", "payment_method").agg(
            F.count("*").alias("bookings"), F.count_if("failed").alias("failed"), F.sum("failed_amount").cast("double").alias("failed_amount"))
        versioned.write_version(totals, f"{out}/counts", batch_id)

    run_stream(last.writeStream.outputMode("complete").foreachBatch(store), f"{out}/_checkpoint")
    return current_counts(spark, out)


def current_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts after the last finished micro-batch; none before the first."""
    counts = versioned.read_latest(spark, f"{out}/counts")
    return spark.createDataFrame([], COUNTS) if counts is None else counts
