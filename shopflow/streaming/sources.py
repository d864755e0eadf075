"""The message stream: Kafka when configured, else a file stream of envelopes.

Both give ``(topic, partition, offset, key, value, timestamp)`` rows from the
earliest offset. Envelope files are the messages stored as Parquet; new files
in the folder are new messages, and the checkpoint records which were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ENVELOPE_SCHEMA = ("topic string, partition int, offset bigint, key binary, value binary, "
                   "timestamp timestamp")
ENVELOPE_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def message_stream(spark: SparkSession, path: str | None = None, pattern: str = ".*",
                   kafka_options: dict[str, str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to every topic whose whole name matches ``pattern``.

    With ``kafka_options`` (for example ``kafka.bootstrap.servers``) the source
    is Kafka with ``subscribePattern``; otherwise ``path`` is a folder or glob
    of envelope files. ``max_files_per_trigger`` bounds each micro-batch.
    """
    if kafka_options:
        reader = (spark.readStream.format("kafka").options(**kafka_options)
                  .option("subscribePattern", pattern).option("startingOffsets", "earliest"))
        return reader.load().select(*ENVELOPE_COLUMNS)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path).select(*ENVELOPE_COLUMNS)
    if pattern != ".*":
        df = df.filter(F.col("topic").rlike(f"^(?:{pattern})$"))
    return df


def table_stream_path(tables_dir: str, name: str) -> str:
    """Stream path of one table file: a one-file glob (file streams need a folder or glob)."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def publish_messages(messages: DataFrame, path: str | None = None,
                     kafka_options: dict[str, str] | None = None, partitions: int = 3) -> DataFrame:
    """Publish ``(topic, value)`` messages; returns what was sent per topic.

    With ``kafka_options`` the messages go to Kafka, which assigns partitions
    and offsets. Otherwise they are appended as envelope files under ``path``
    (one folder per topic) that ``message_stream`` reads: the partition comes
    from a hash of the value, and offsets continue after the largest offset
    already published. Offsets are unique and rising but not dense, so they
    are assigned in the same pass that writes the messages.
    """
    if kafka_options:
        messages.select("topic", "value").write.format("kafka").options(**kafka_options).save()
        return messages.groupBy("topic").agg(F.count(F.lit(1)).alias("sent"))
    spark = messages.sparkSession
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    exists = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(root)
    start = 0
    if exists:
        last = spark.read.schema(ENVELOPE_SCHEMA).parquet(path).agg(F.max("offset")).first()[0]
        start = 0 if last is None else last + 1
    envelopes = messages.select(
        "topic", F.pmod(F.xxhash64("value"), F.lit(partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + F.lit(start)).alias("offset"), F.lit(None).cast("binary").alias("key"),
        "value", F.current_timestamp().alias("timestamp"))
    envelopes.write.mode("append").partitionBy("topic").parquet(path)
    written = spark.read.schema(ENVELOPE_SCHEMA).parquet(path).filter(F.col("offset") >= start)
    return written.groupBy("topic").agg(F.count(F.lit(1)).alias("sent"))
