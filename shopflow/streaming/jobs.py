"""Streaming ingest jobs: land, fan out, upsert keyed tables, count events.

Every job takes the stream's source and an output root; its checkpoint lives
under the root, so running it again resumes after the last committed batch.
Sinks are either Spark's file sink (exactly-once through its commit log) or
``foreachBatch`` writers that key every write by batch id, so a replayed batch
overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.entities import CLICK_STREAM, ENTITIES, NUMERIC_KEYS, Entity
from shopflow.functions.json import is_object, json_string_field, parse_object
from shopflow.operators.keyed import latest_by_key
from shopflow.operators.messages import decode_by_topic, decode_record, row_key_text, value_text
from shopflow.operators.once import with_columns_once
from shopflow.sinks import keyed_store, versioned
from shopflow.streaming.sources import message_stream

KEY_NULL_TOKENS = ("", "nan")


# How the stream jobs run. By default each run processes everything available
# and stops (catch-up runs, also used by the tests); set a processing-time
# trigger, for example {"processingTime": "30 seconds"}, to keep a job running
# as a service. A running service is not awaited; its sinks fill as batches
# commit.
TRIGGER: dict = {"availableNow": True}


def run_stream(writer, checkpoint: str) -> bool:
    """Start the query with ``TRIGGER``; a catch-up run is awaited to the end.

    Returns whether the stream has ended.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(**TRIGGER).start()
    if not (TRIGGER.get("availableNow") or TRIGGER.get("once")):
        return False
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return True


# --- source and fan-out --------------------------------------------------------

def capture_stream(spark: SparkSession, source: str, out: str, pattern: str = ".*",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to all topics matching ``pattern`` and keep every message unchanged."""
    stream = message_stream(spark, source, pattern, max_files_per_trigger=max_files_per_trigger)
    run_stream(stream.writeStream.format("parquet").option("path", f"{out}/messages"), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/messages").select("topic", "partition", "offset", "value", "timestamp")


def fan_out_by_topic(spark: SparkSession, source: str, out: str, topics=tuple(ENTITIES),
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each micro-batch's messages of known topics to one folder per topic.

    The file sink writes only non-empty partitions and commits each batch once,
    so empty batches write nothing and a rerun adds no duplicates.
    """
    stream = message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    known = stream.filter(F.col("topic").isin(*topics)).select(
        "topic", "partition", "offset", value_text(F.col("value")).alias("value"))
    run_stream(known.writeStream.format("parquet").partitionBy("topic").option("path", f"{out}/topics"),
         f"{out}/_checkpoint")
    return (spark.read.schema("partition int, offset bigint, value string, topic string")
            .parquet(f"{out}/topics").select("topic", "partition", "offset", "value"))


# --- decode and land -----------------------------------------------------------

def ingest_landing(spark: SparkSession, source: str, out: str, entities: Mapping[str, Entity] = ENTITIES,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode each message by its topic's schema and land it in a folder per topic.

    Messages of unknown topics or that do not decode go to rejects with a
    reason. Each batch writes under its own batch id, so a replay after a
    restart rewrites the same folders: nothing is lost or repeated.
    """
    stream = message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    decoded = decode_by_topic(stream, entities)

    def land(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.filter("ok").select("topic", "partition", "offset", F.col("record").alias("processed"))
        good.write.mode("overwrite").partitionBy("topic").parquet(f"{out}/landed/batch_id={batch_id}")
        reason = F.when(~F.col("topic").isin(*entities), F.lit("unknown_topic")).otherwise(F.lit("bad_payload"))
        bad = batch.filter(~F.col("ok")).select("topic", "partition", "offset", reason.alias("reason"))
        bad.write.mode("overwrite").parquet(f"{out}/rejects/batch_id={batch_id}")
        batch.unpersist()

    run_stream(decoded.writeStream.foreachBatch(land), f"{out}/_checkpoint")
    return (spark.read.schema("partition int, offset bigint, processed string, batch_id bigint, topic string")
            .parquet(f"{out}/landed").select("topic", "partition", "offset", "processed"))


# Batches whose changes wait before they are folded into the keyed tables.
FOLD_BATCHES = 20


# --- keyed tables --------------------------------------------------------------

# Where a stored row comes from, in order: lines of files sort before messages, which alone have a timestamp.
ARRIVAL = {"timestamp": "timestamp", "partition": "int", "offset": "bigint", "file_name": "string", "line_no": "bigint"}


def arrival(*names: str) -> Column:
    """The arrival of a row that has the columns ``names``; other parts are null."""
    return F.struct(*[(F.col(n) if n in names else F.lit(None)).cast(t).alias(n) for n, t in ARRIVAL.items()])


def start_keyed_table(rows: DataFrame, out: str, entity: Entity) -> None:
    """Give the table of ``entity`` its first rows, before any message is read.

    ``rows`` has row_key, arrival and the entity's fields; the last row per key
    is stored. Once the table has a version, a repeated call changes nothing.
    """
    path = f"{out}/tables/{entity.name}"
    if not keyed_store.versions(rows.sparkSession, path):
        keyed_store.upsert(_nested(rows, entity), path, "row_key", "arrival")


def _keyed_rows(stream: DataFrame, entity: Entity, null_tokens, string_key: bool = False) -> DataFrame:
    """Decodable messages of one topic with their row key and arrival order.

    With ``string_key`` a text key must be a JSON string in the message.
    """
    text = value_text(F.col("value"))
    columns = {"r": decode_record(text, entity)}
    if string_key:
        columns["_sk"] = json_string_field(F.try_parse_json(text), entity.key)
    rows = with_columns_once(stream.filter(F.col("topic") == entity.name).select(
        "partition", "offset", "timestamp", "value"), columns)
    key = row_key_text(F.col("r"), entity, NUMERIC_KEYS[entity.name])
    if not NUMERIC_KEYS[entity.name]:
        key = F.when(~F.col(f"r.{entity.key}").isin(*null_tokens), key)
    if string_key:
        key = F.when(F.col("_sk").isNotNull(), key)
    return rows.select(F.col("r").isNotNull().alias("ok"), key.alias("row_key"), arrival("timestamp", "partition", "offset").alias("arrival"),
                       *[F.col(f"r.{f.name}").alias(f.name) for f in entity.value_fields])


def _nested(df: DataFrame, entity: Entity) -> DataFrame:
    fams = [F.struct(*[F.col(n) for n in names]).alias(fam) for fam, names in entity.families().items()]
    return df.select("row_key", "arrival", *fams)


def _flat(df: DataFrame, entity: Entity) -> DataFrame:
    cols = [F.col(f"{f.family}.{f.name}").alias(f.name) for f in entity.value_fields]
    return df.select("row_key", "arrival", *cols)


def fold_changes(spark: SparkSession, path: str, own: set[int]) -> None:
    """Merge the changes stored beside the table at ``path`` into it.

    The table's manifest lists the changes that it holds. Only these are
    removed, and only if they are among ``own``, those that this run wrote: a
    change stored while the merge runs is on no list yet and waits for the next
    one. Merging a change twice gives the same table.
    """
    changes = f"{path}_changes"
    present = versioned.committed_versions(spark, changes)
    manifest = keyed_store.read_manifest(spark, path)
    held = set(present) & set(manifest.folded if manifest else ())
    new = [v for v in present if v not in held]
    if new:
        rows = spark.read.parquet(*[versioned.version_path(changes, v) for v in new])
        held = set(keyed_store.upsert(rows, path, "row_key", "arrival", folded=held | set(new)).folded)
    for version in held & own:
        versioned.remove_version(spark, changes, version)
        own.discard(version)


def upsert_keyed_tables(spark: SparkSession, source: str, out: str,
                        entities: Mapping[str, Entity] = ENTITIES, null_tokens=KEY_NULL_TOKENS,
                        max_files_per_trigger: int | None = None, string_key: bool = False) -> dict[str, str]:
    """Carry streamed messages into one keyed table per entity; latest arrival wins.

    Arrival order is (timestamp, partition, offset), so late messages cannot
    overwrite newer ones whatever batch they come in. A batch writes only its own
    winners, as changes numbered by the batch, and nothing for topics without
    rows; a replayed batch whose changes are committed is skipped. Every
    ``FOLD_BATCHES`` batches and once the stream has ended, changes are merged
    into the buckets of the table that they touch (see ``fold_changes``). Rejects (no key,
    bad key, bad payload) are written first, with their reason, so that a crash
    in between repeats them instead of losing them. Returns the table paths by topic.
    """
    stream = message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    stream = stream.filter(F.col("topic").isin(*entities))
    paths = {t: f"{out}/tables/{t}" for t in entities}
    # Changes that this run has written and not yet folded.
    written: dict[str, set[int]] = {t: set() for t in entities}

    def merge_one(batch: DataFrame, batch_id: int, topic: str) -> None:
        entity = entities[topic]
        path = f"{paths[topic]}_changes"
        if batch.filter(F.col("topic") == topic).isEmpty() or batch_id in versioned.committed_versions(spark, path):
            return
        rows = _keyed_rows(batch, entity, null_tokens, string_key).persist()
        accepted = F.col("ok") & F.col("row_key").isNotNull()
        good = rows.filter(accepted).drop("ok")
        reason = F.when(~F.col("ok"), F.lit("bad_payload")).otherwise(F.lit("bad_key"))
        bad = rows.filter(~accepted).select("arrival", reason.alias("reason"))
        bad.write.mode("overwrite").parquet(f"{out}/rejects/topic={topic}/batch_id={batch_id}")
        winners = latest_by_key(good, "row_key", "arrival", keep_order=True)
        versioned.write_version(_nested(winners, entity), path, batch_id)
        written[topic].add(batch_id)
        rows.unpersist()

    def fold(topic: str) -> None:
        fold_changes(spark, paths[topic], written[topic])

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        # Each entity's table is independent; their jobs run side by side.
        with ThreadPoolExecutor(max_workers=len(entities)) as pool:
            list(pool.map(lambda t: merge_one(batch, batch_id, t), list(entities)))
            if batch_id % FOLD_BATCHES == FOLD_BATCHES - 1:
                list(pool.map(fold, list(entities)))
        batch.unpersist()

    if run_stream(stream.writeStream.foreachBatch(merge), f"{out}/_checkpoint"):
        with ThreadPoolExecutor(max_workers=len(entities)) as pool:
            list(pool.map(fold, list(entities)))
    return paths


def keyed_table(spark: SparkSession, path: str, entity: Entity) -> DataFrame | None:
    table = keyed_store.read(spark, path)
    return None if table is None else _flat(table, entity)


def keyed_positions(spark: SparkSession, paths: Mapping[str, str],
                    entities: Mapping[str, Entity] = ENTITIES) -> DataFrame:
    """Per (topic, row_key): partition and offset of the winning message."""
    out = None
    for topic, path in paths.items():
        table = keyed_table(spark, path, entities[topic])
        if table is None:
            continue
        part = table.select(F.lit(topic).alias("topic"), "row_key",
                            F.col("arrival.partition").alias("partition"), F.col("arrival.offset").alias("offset"))
        out = part if out is None else out.unionByName(part)
    if out is None:
        out = spark.createDataFrame([], "topic string, row_key string, partition int, offset bigint")
    return out


def click_sessions(spark: SparkSession, source: str, out: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming upsert of click messages into the session-keyed click table."""
    paths = upsert_keyed_tables(spark, source, out, {"click_stream": CLICK_STREAM}, null_tokens=("",),
                                max_files_per_trigger=max_files_per_trigger, string_key=True)
    table = keyed_table(spark, paths["click_stream"], CLICK_STREAM)
    if table is None:
        return spark.createDataFrame([], ", ".join(f"{n} string" for n in CLICK_STREAM.names))
    return table.select(F.col("row_key").alias("session_id"), *[f.name for f in CLICK_STREAM.value_fields])


# --- running counts --------------------------------------------------------------

def event_name_counts(spark: SparkSession, source: str, out: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of click events per event name, kept in checkpointed state.

    The aggregation state lives in the checkpoint; each batch emits the labels
    whose counts changed (update mode) and the writer stores them as a new
    version of the counts table, so the table always holds the latest counts.
    """
    stream = message_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    text = value_text(F.col("value"))
    clicks = stream.filter(F.col("topic") == "click_stream").filter(is_object(parse_object(text, [])))
    labels = clicks.select(F.try_parse_json(text).alias("v")).select(
        F.coalesce(json_string_field(F.col("v"), "event_name"), F.lit("Unknown")).alias("label"))
    counts = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    path = f"{out}/counts"

    def store(batch: DataFrame, batch_id: int) -> None:
        if batch_id in versioned.committed_versions(spark, path):
            return
        current = versioned.read_latest(spark, path, before=batch_id)
        fresh = batch.select("label", "n", F.lit(batch_id).alias("batch_id"))
        merged = fresh if current is None else current.unionByName(fresh)
        versioned.write_version(latest_by_key(merged, "label", "batch_id", keep_order=True), path, batch_id)

    run_stream(counts.writeStream.outputMode("update").foreachBatch(store), f"{out}/_checkpoint")
    table = versioned.read_latest(spark, path)
    if table is None:
        return spark.createDataFrame([], "label string, n bigint")
    return table.select("label", "n")
