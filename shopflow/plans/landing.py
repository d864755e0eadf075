"""Jobs over landed per-topic files: one JSON record per line.

Landed files start with the header word 'processed'. Some lines are written
double-escaped (every quote as \\"); such a line is repaired by removing every
backslash, but only when it does not parse as it is, so valid escapes in good
lines survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.entities import CLICK_STREAM, CUSTOMER, PRODUCT, TRANSACTIONS, Entity
from shopflow.functions.json import parse_with_retry
from shopflow.functions.text import decimal_or_null, integral_key
from shopflow.operators import clean
from shopflow.operators.once import with_columns_once
from shopflow.session import work_path
from shopflow.sinks.csv import CSV_OPTIONS, read_csv, unescaped, write_csv
from shopflow.sources.csv_lines import read_text_lines, with_fields
from shopflow.sources.tables import read_table

HEADER_WORD = "processed"
# Wire fields that hold integral ids and are typed bigint once parsed.
INTEGRAL_FIELDS = {"customer": ("customer_id",), "product": ("id",), "transactions": ("customer_id",),
                   "click_stream": ()}


def landed(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "landing_lines")
    return df.filter(F.col("topic") == topic) if topic else df


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines without the header word lines and null lines."""
    return clean.drop_header_rows(landed(spark, tables_dir), "payload", HEADER_WORD).select(
        "topic", "file_name", "line_no", "payload")


def scan_positional(spark: SparkSession, tables_dir: str, topic: str = "customer") -> DataFrame:
    """Landed lines of one topic read without a header: header lines are data."""
    return landed(spark, tables_dir, topic).select(F.col("payload").alias("_c0"))


def read_parts_positional(spark: SparkSession, path: str, width: int = 1) -> DataFrame:
    """Read landed part files that have no header: (file_name, line_no, _c0, _c1, ...).

    ``path`` is a folder or a glob. Every line is data and keeps its file and
    its number there, also where a large file is read by many tasks. Fields
    beyond ``width`` are left out and missing ones are null, as is the mark for
    null that ``write_csv`` uses.
    """
    lines = with_fields(read_text_lines(spark, path), "line")
    field = lambda i: F.nullif(F.get("fields", F.lit(i)), F.lit(CSV_OPTIONS["nullValue"]))
    return lines.select("file_name", "line_no", *[unescaped(field(i)).alias(f"_c{i}") for i in range(width)])


def parse_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each landed line parses: 1 as is, 2 after removing backslashes, 0 never."""
    lines = clean.drop_header_rows(landed(spark, tables_dir), "payload", HEADER_WORD)
    return lines.select("file_name", "line_no", "topic", parse_with_retry(F.col("payload"), [])["attempt"].alias("attempt"))


def _with_attempt(lines: DataFrame, names) -> DataFrame:
    """Add ``attempt`` and the parsed record ``r``, parsing each line once."""
    parsed = with_columns_once(lines, {"_parsed": parse_with_retry(F.col("payload"), names)})
    return parsed.select(*lines.columns, "_parsed.attempt", F.col("_parsed.record").alias("r"))


def landing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines that are null or not a JSON object even after the repair."""
    lines = landed(spark, tables_dir).filter(
        F.col("payload").isNull() | (F.col("payload") != HEADER_WORD))
    judged = _with_attempt(lines, [])
    reason = (F.when(F.col("payload").isNull(), F.lit("null_payload"))
              .when(F.col("attempt") == 0, F.lit("bad_json")))
    return (judged.select("topic", "file_name", "line_no", "payload", reason.alias("reason"))
                  .filter(F.col("reason").isNotNull()))


def typed_fields(record: Column, entity: Entity) -> list[Column]:
    """Record text fields typed by the wire schema: numbers as doubles,
    integral ids as bigint (null when not integral)."""
    out = []
    for f in entity.fields:
        v = record[f.name]
        if f.name in INTEGRAL_FIELDS[entity.name]:
            v = integral_key(v)
        elif f.wire_type == "double":
            v = decimal_or_null(v)
        out.append(v.alias(f.name))
    return out


def merged_schema(entity: Entity) -> T.StructType:
    fields = [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    for f in entity.fields:
        t = (T.LongType() if f.name in INTEGRAL_FIELDS[entity.name]
             else T.DoubleType() if f.wire_type == "double" else T.StringType())
        fields.append(T.StructField(f.name, t))
    return T.StructType(fields)


def parsed_lines(lines: DataFrame, entity: Entity) -> DataFrame:
    """Landed lines (file_name, line_no, payload) with ``attempt`` and the parsed record ``r``."""
    body = clean.drop_header_rows(lines, "payload", HEADER_WORD).select("file_name", "line_no", "payload")
    return _with_attempt(body, entity.names)


def split_parsed(parsed: DataFrame, entity: Entity) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with typed fields, rejected lines with reason) of ``parsed_lines``."""
    typed = parsed.filter(F.col("attempt") > 0).select(
        "file_name", "line_no", F.struct(*typed_fields(F.col("r"), entity)).alias("record"))
    accepted = clean.flatten_struct(typed, "record", keep=["file_name", "line_no"])
    rejected = parsed.filter(F.col("attempt") == 0).select(
        "file_name", "line_no", "payload", F.lit("bad_json").alias("reason"))
    return accepted, rejected


def parse_landed(lines: DataFrame, entity: Entity) -> tuple[DataFrame, DataFrame]:
    """(accepted rows with typed fields, rejected lines with reason)."""
    return split_parsed(parsed_lines(lines, entity), entity)


def merge_lines(lines: DataFrame, entity: Entity, out: str, repair: bool = False) -> DataFrame:
    """Landed lines of one topic merged into one typed table with a header.

    Accepted rows are written as CSV into few large files, rejected lines
    beside them; the result is the merged table read back. Parsed lines are
    kept in executor storage until both are written, so each is parsed once;
    what a lost executor held is parsed again.
    """
    spark = lines.sparkSession
    parsed = parsed_lines(lines, entity).persist()
    accepted, rejected = split_parsed(parsed, entity)
    if repair:
        accepted = repair_transactions_of(accepted)
    # Rebalanced by the size of what is written, whatever the number of input parts.
    write_csv(accepted.hint("rebalance"), out, mode="overwrite" if repair else "errorifexists")
    rejected.write.mode("errorifexists").parquet(out + "_rejects")
    parsed.unpersist()
    return read_csv(spark, out, merged_schema(entity))


def merge_topic(spark: SparkSession, tables_dir: str, entity: Entity, repair: bool = False) -> DataFrame:
    """Merge the landed parts of one topic; see ``merge_lines``."""
    return merge_lines(landed(spark, tables_dir, entity.name), entity, work_path(spark, f"merged_{entity.name}"), repair)


def repair_transactions_of(merged: DataFrame) -> DataFrame:
    """Mask product metadata, drop rows missing any field but promo_code, fix order."""
    masked = clean.mask_column(merged, "product_metadata", "metadata")
    required = [n for n in TRANSACTIONS.names if n != "promo_code"]
    return clean.select_expected_columns(clean.drop_null_rows(masked, required),
                                         ["file_name", "line_no", *TRANSACTIONS.names])


def merge_click_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed click-stream parts merged into one six-column table; duplicates kept."""
    return merge_topic(spark, tables_dir, CLICK_STREAM)


def merge_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed customer parts merged into one 15-column table."""
    return merge_topic(spark, tables_dir, CUSTOMER)


def merge_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed product parts merged into one 10-column table."""
    return merge_topic(spark, tables_dir, PRODUCT)


def merge_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed transaction parts merged into one 14-column table."""
    return merge_topic(spark, tables_dir, TRANSACTIONS)


def repair_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged transactions repaired: metadata masked, incomplete rows dropped."""
    return merge_topic(spark, tables_dir, TRANSACTIONS, repair=True)


def compact_click_parts(spark: SparkSession, tables_dir: str, files: int = 1,
                        mode: str = "errorifexists") -> DataFrame:
    """Landed click lines rewritten as exactly ``files`` CSV files, read back.

    Compaction to one file runs in one task by design; pass more files for
    large inputs.
    """
    lines = clean.drop_header_rows(landed(spark, tables_dir, "click_stream"), "payload", HEADER_WORD)
    out = work_path(spark, "compacted_click_stream")
    write_csv(lines.select("payload"), out, mode=mode, files=files)
    return read_csv(spark, out, T.StructType([T.StructField("payload", T.StringType())]))


def publish(df: DataFrame, destination: str, mode: str = "errorifexists") -> DataFrame:
    """Copy a dataset unchanged to any Hadoop-compatible location and read it back."""
    df.write.mode(mode).parquet(destination)
    return df.sparkSession.read.parquet(destination)


def publish_merged_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merged click table published to shared storage and read back."""
    merged = merge_click_stream(spark, tables_dir)
    return publish(merged, work_path(spark, "published_click_stream"))


# --- DuckDB text of the same jobs ---------------------------------------------

def _obj(expr: str) -> str:
    return f"(CASE WHEN json_valid({expr}) THEN json_type({expr}) = 'OBJECT' ELSE FALSE END)"


_REPAIRED = "replace(payload, '\\', '')"
ATTEMPT_SQL_EXPR = (f"CASE WHEN {_obj('payload')} THEN 1 WHEN {_obj(_REPAIRED)} THEN 2 ELSE 0 END")
DEC_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _typed_sql(entity: Entity) -> str:
    cols = []
    for f in entity.fields:
        v = f"(j ->> '{f.name}')"
        if f.name in INTEGRAL_FIELDS[entity.name]:
            dec = f"TRY_CAST({v} AS DECIMAL(38,6))"
            cols.append(f"CASE WHEN regexp_matches({v}, '{DEC_RE}') AND {dec} = floor({dec}) "
                        f"THEN CAST({dec} AS BIGINT) END AS {f.name}")
        elif f.wire_type == "double":
            cols.append(f"CASE WHEN regexp_matches({v}, '{DEC_RE}') THEN TRY_CAST({v} AS DOUBLE) END AS {f.name}")
        else:
            cols.append(f"{v} AS {f.name}")
    return ", ".join(cols)


def merge_sql(entity: Entity) -> str:
    return (f"WITH a AS (SELECT file_name, line_no, payload, {ATTEMPT_SQL_EXPR} AS attempt FROM landing_lines "
            f"WHERE topic = '{entity.name}' AND payload IS NOT NULL AND payload <> '{HEADER_WORD}'), "
            f"p AS (SELECT file_name, line_no, CAST(CASE WHEN attempt = 1 THEN payload ELSE {_REPAIRED} END AS JSON) AS j "
            f"FROM a WHERE attempt > 0) SELECT file_name, line_no, {_typed_sql(entity)} FROM p")


DROP_HEADER_ROWS_SQL = ("SELECT topic, file_name, line_no, payload FROM landing_lines "
                        f"WHERE payload IS NOT NULL AND payload <> '{HEADER_WORD}'")
SCAN_POSITIONAL_SQL = "SELECT payload AS _c0 FROM landing_lines WHERE topic = 'customer'"
PARSE_ATTEMPTS_SQL = (f"SELECT file_name, line_no, topic, CAST({ATTEMPT_SQL_EXPR} AS INTEGER) AS attempt "
                      f"FROM landing_lines WHERE payload IS NOT NULL AND payload <> '{HEADER_WORD}'")
LANDING_REJECTS_SQL = (
    f"SELECT topic, file_name, line_no, payload, CASE WHEN payload IS NULL THEN 'null_payload' "
    f"ELSE 'bad_json' END AS reason FROM landing_lines WHERE payload IS NULL OR "
    f"(payload <> '{HEADER_WORD}' AND {ATTEMPT_SQL_EXPR} = 0)")
MERGE_CLICK_STREAM_SQL = merge_sql(CLICK_STREAM)
MERGE_CUSTOMER_SQL = merge_sql(CUSTOMER)
MERGE_PRODUCT_SQL = merge_sql(PRODUCT)
MERGE_TRANSACTIONS_SQL = merge_sql(TRANSACTIONS)
REPAIR_TRANSACTIONS_SQL = (
    "SELECT file_name, line_no, " + ", ".join(
        "'metadata' AS product_metadata" if n == "product_metadata" else n for n in TRANSACTIONS.names)
    + f" FROM ({MERGE_TRANSACTIONS_SQL}) WHERE "
    + " AND ".join(f"{n} IS NOT NULL" for n in TRANSACTIONS.names if n not in ("promo_code", "product_metadata")))
COMPACT_CLICK_PARTS_SQL = ("SELECT payload FROM landing_lines WHERE topic = 'click_stream' "
                           f"AND payload IS NOT NULL AND payload <> '{HEADER_WORD}'")
PUBLISH_MERGED_CLICKS_SQL = MERGE_CLICK_STREAM_SQL
