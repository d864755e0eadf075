"""Topic messages: decode by the topic's wire schema, encode rows as messages.

A message is ``(topic, partition, offset, value, timestamp)`` where ``value``
is UTF-8 JSON text of one record in its topic's wire schema. Several schemas
share one stream, so a decoded record travels as JSON text until the stream
is split by topic; typed columns appear per topic.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.entities import Entity
from shopflow.functions.json import is_object, parse_numbers, parse_object, to_json_keep_nulls
from shopflow.functions.text import integral_key
from shopflow.operators.once import once, with_columns_once

# Row keys are stored as text: numeric keys as their integral value.
KEY_NULL_TOKENS = ("", "nan")


def value_text(value: Column) -> Column:
    """A message value as text; null if it is not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def decode_record(text: Column, entity: Entity) -> Column:
    """A struct of wire-typed fields; null for text that is not one JSON object.

    Numbers must be JSON numbers; a number field holding anything else is null.
    """
    doubles = [f.name for f in entity.fields if f.wire_type == "double"]
    fields = lambda texts, numbers: F.when(is_object(texts), F.struct(*[
        (numbers if f.wire_type == "double" else texts)[f.name].alias(f.name) for f in entity.fields]))
    if not doubles:
        return parse_object(text, entity.names)
    return once(parse_object(text, entity.names), lambda t: once(parse_numbers(text, doubles), lambda n: fields(t, n)))


def decode_by_topic(messages: DataFrame, entities: Mapping[str, Entity]) -> DataFrame:
    """Decode every message by the schema its topic names.

    Adds ``ok`` (known topic and a JSON object) and ``record`` (JSON text of the
    decoded record with every schema field, nulls written out; null when not
    ok). Unknown topics are not ok. Each value is parsed once, with the union
    of all topics' fields; the topic then picks which fields form its record.
    """
    names: list[str] = []
    doubles: list[str] = []
    for entity in entities.values():
        names += [f.name for f in entity.fields if f.name not in names]
        doubles += [f.name for f in entity.fields if f.wire_type == "double" and f.name not in doubles]
    text = value_text(F.col("value"))
    parsed = with_columns_once(messages, {"_t": parse_object(text, names),
                                          "_d": parse_numbers(text, doubles)})
    known = F.col("topic").isin(*entities)
    ok = known & is_object(F.col("_t"))
    record = F.lit(None).cast("string")
    for topic, entity in entities.items():
        fields = [(F.col(f"_d.{f.name}") if f.wire_type == "double" else F.col(f"_t.{f.name}")).alias(f.name)
                  for f in entity.fields]
        record = F.when(F.col("topic") == topic, to_json_keep_nulls(F.struct(*fields))).otherwise(record)
    return (parsed.withColumns({"ok": F.coalesce(ok, F.lit(False)), "record": F.when(ok, record)})
                  .drop("_t", "_d"))


def row_key_text(record: Column, entity: Entity, numeric_key: bool) -> Column:
    """The record's row key as text; null when missing, '', 'nan' or non-integral."""
    raw = record[entity.key]
    if numeric_key:
        return integral_key(raw.cast("string")).cast("string")
    return F.when(raw.isNotNull() & ~raw.isin(*KEY_NULL_TOKENS), raw)


def encode_rows(df: DataFrame, entity: Entity, topic: str | None = None, codec: str = "json") -> DataFrame:
    """One message per row: ``topic`` and ``value`` holding the wire fields.

    ``json`` (default) writes UTF-8 JSON with nulls as JSON null, so decoding
    gives every field back. ``avro`` writes one bare Avro record in the wire
    schema and needs the spark-avro package on the classpath.
    """
    record = F.struct(*[F.col(n) for n in entity.names])
    if codec == "avro":
        from pyspark.sql.avro.functions import to_avro
        wire = F.struct(*[F.col(f.name).cast("double" if f.wire_type == "double" else "string").alias(f.name)
                          for f in entity.fields])
        value = to_avro(wire, entity.avro_schema_json())
    elif codec == "json":
        value = F.encode(to_json_keep_nulls(record), "UTF-8")
    else:
        raise ValueError(f"unknown codec {codec!r}")
    return df.select(F.lit(topic or entity.name).alias("topic"), value.alias("value"))


def decode_avro(messages: DataFrame, entity: Entity) -> DataFrame:
    """Decode bare Avro records of one topic; undecodable values give nulls.

    Needs the spark-avro package on the classpath.
    """
    from pyspark.sql.avro.functions import from_avro
    decoded = from_avro(F.col("value"), entity.avro_schema_json(), {"mode": "PERMISSIVE"})
    return messages.select("partition", "offset", decoded.alias("r")).select("partition", "offset", "r.*")


def conform_records(records: DataFrame, entity: Entity, required: tuple[str, ...] | None = None,
                    null_tokens: Mapping[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Conform decoded records: absent fields null, token values null, ``ok`` flag.

    ``ok`` is true when every required field (the row key by default) is present.
    """
    required = required or (entity.key,)
    cols = {}
    for f in entity.fields:
        c = F.col(f.name) if f.name in records.columns else F.lit(None).cast(entity.feed_type(f.name))
        tokens = (null_tokens or {}).get(f.name)
        if tokens:
            c = F.when(~c.isin(*tokens), c)
        cols[f.name] = c
    ok = F.lit(True)
    for r in required:
        ok = ok & cols[r].isNotNull()
    return records.withColumns(cols).withColumn("ok", ok)
