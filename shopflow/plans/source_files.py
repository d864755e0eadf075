"""Jobs over raw source CSV files: scans, rejects, bulk loads and profiles.

Input is the files as numbered lines (``source_lines``). Line 1 of a file is
its header; empty lines carry nothing. Fields are split on commas outside
double quotes.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.entities import (CLICK_STREAM, CUSTOMER, ENTITIES, PRODUCT, TRANSACTIONS, Entity, column_spec,
                               from_column_spec, from_wire_schemas)
from shopflow.functions.text import (DECIMAL_NUMBER, csv_fields, field_at, integral_key, null_if_empty,
                                     strip_trailing_cr)
from shopflow.plans import sql_text as q
from shopflow.session import work_path
from shopflow.sinks import keyed_store
from shopflow.sources.csv_lines import data_lines, entity_of, line_bytes, with_clean_line, with_fields
from shopflow.sources.tables import read_table


def source_lines(spark: SparkSession, tables_dir: str, prefix: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, "source_lines")
    return df.filter(F.col("file_name").startswith(prefix)) if prefix else df


# --- field splitting and scans ------------------------------------------------

def split_lines(lines: DataFrame) -> DataFrame:
    """Every line (headers too) split into unquoted fields, with the count."""
    texts = lines.select("file_name", "line_no", strip_trailing_cr(F.col("line")).alias("text"))
    return with_fields(texts).select("file_name", "line_no", "fields", "n_fields")


def parse_delimited_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line split into its fields, respecting quotes, and counted."""
    return split_lines(source_lines(spark, tables_dir))


def columns_by_header(lines: DataFrame, names: list[str]) -> list[Column]:
    """Fields picked by the file's header names; absent or empty gives null."""
    hn = csv_fields(F.col("header"))
    return [null_if_empty(F.get(F.col("fields"), F.array_position(hn, n).cast("int") - 1)).alias(n)
            for n in names]


def scan_with_header(lines: DataFrame, names: list[str]) -> DataFrame:
    """CSV rows with columns named by each file's header; header copies are data."""
    rows = data_lines(lines, drop_header_copies=False)
    return rows.select(*columns_by_header(rows, names))


def csv_scan_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product CSV files read by header, every column as text."""
    return scan_with_header(source_lines(spark, tables_dir, "product/"), PRODUCT.names)


def infer_column_types(rows: DataFrame, width: int, missing=("", "nan")) -> list[str]:
    """Per position: 'double' if every present value is a decimal number, else 'string'.

    Empty fields and 'nan' count as missing, as CSV readers treat them.

    One aggregation pass; only ``width`` flags reach the driver.
    """
    flags = []
    for i in range(width):
        v = F.get(F.col("fields"), i)
        present = v.isNotNull() & ~v.isin(*missing)
        flags.append(F.bool_and(~present | v.rlike(DECIMAL_NUMBER)).alias(f"c{i}"))
    got = rows.agg(*flags).first()
    return ["double" if got[f"c{i}"] in (True, None) else "string" for i in range(width)]


def csv_scan_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer CSV rows of full width with inferred column types."""
    rows = data_lines(source_lines(spark, tables_dir, "customer/"))
    rows = rows.filter(F.col("n_fields") == F.size(csv_fields(F.col("header"))))
    types = infer_column_types(rows, CUSTOMER.width)
    cols = []
    for i, (name, t) in enumerate(zip(CUSTOMER.names, types)):
        v = null_if_empty(F.get(F.col("fields"), i))
        cols.append((v.try_cast("double") if t == "double" else v).alias(name))
    return rows.select(*cols)


def split_by_width(rows: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """(rows of at most ``width`` fields, rows with more)."""
    return rows.filter(F.col("n_fields") <= width), rows.filter(F.col("n_fields") > width)


def csv_scan_skip_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction CSV rows; lines with too many fields dropped, short ones padded."""
    rows = data_lines(source_lines(spark, tables_dir, "transactions/"))
    ok, _ = split_by_width(rows, TRANSACTIONS.width)
    return ok.select("file_name", "line_no", *[null_if_empty(field_at(F.col("fields"), i)).alias(n)
                                               for i, n in enumerate(TRANSACTIONS.names)])


def csv_malformed_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The transaction CSV lines the header-based scan drops, with the reason."""
    rows = data_lines(source_lines(spark, tables_dir, "transactions/"))
    _, bad = split_by_width(rows, TRANSACTIONS.width)
    return bad.select("file_name", "line_no", F.col("text").alias("line"),
                      F.lit("too_many_fields").alias("reason"))


# --- bulk loads ---------------------------------------------------------------

def _load_exprs(entity: Entity, key: str | None = None) -> dict[str, Column]:
    """Field values, ``row_key`` and ``reject`` (null if accepted) for one entity's load."""
    f = F.col("fields")
    n = F.col("n_fields")
    if entity.click_defaults:
        key = key or entity.key
        defaults = entity.click_defaults
        values = {"session_id": F.get(f, 0)}
        for i, name in enumerate(entity.names[1:], start=1):
            v = F.when(n > i, F.get(f, i)).otherwise(F.lit(defaults[i]))
            if name == "event_metadata":
                v = F.when(v == "", F.lit(defaults[i])).otherwise(v)
            values[name] = v
        reject = F.when(values["session_id"] == "", F.lit("empty_key"))
        if key == "event_id":
            reject = reject.when((n > 3) & (F.get(f, 3) == ""), F.lit("empty_key"))
        row_key = values[key]
    else:
        values = {name: F.get(f, i) for i, name in enumerate(entity.names)}
        raw_key = values[entity.key]
        reject = F.when(n < entity.width, F.lit("too_few_fields")).when(raw_key == "", F.lit("empty_key"))
        if entity.numeric_key:
            row_key = integral_key(raw_key)
            reject = reject.when(row_key.isNull(), F.lit("bad_key"))
        else:
            row_key = raw_key
    return {**values, "row_key": row_key, "reject": reject}


def _reject_expr(entity: Entity) -> Column:
    return _load_exprs(entity)["reject"]


def parse_for_load(rows: DataFrame, entity: Entity, key: str | None = None) -> DataFrame:
    """Validate data lines for a keyed load: adds ``reject`` (null if accepted),
    ``row_key`` and the entity's fields as text (empty fields stay '')."""
    return rows.withColumns(_load_exprs(entity, key))


def load_lines(lines: DataFrame, entity: Entity, table_path: str, key: str | None = None,
               sep: str = ",") -> DataFrame:
    """Bulk-load CSV lines into the keyed table at ``table_path``.

    Accepted lines become rows keyed by ``key``; in arrival order (load, file,
    line) the last write per key wins. Rejected lines are written beside the
    table with their reason. Each load writes a new committed version, so
    loading the same files again leaves the table's rows unchanged.
    """
    spark = lines.sparkSession
    key = key or entity.key
    parsed = parse_for_load(data_lines(lines, sep=sep), entity, key)
    load_no = len(keyed_store.versions(spark, table_path))
    arrival = F.struct(F.lit(load_no).alias("load"), F.col("file_name"), F.col("line_no"))
    cols = [F.col("row_key").alias("_key")]
    cols += [F.col("row_key").alias(n) if n == key else F.col(n) for n in entity.names]
    accepted = parsed.filter(F.col("reject").isNull()).select(*cols, arrival.alias("arrival"))
    keyed_store.upsert(_nest(accepted, entity), table_path, "_key", "arrival")
    rejects = parsed.filter(F.col("reject").isNotNull()).select(
        "file_name", "line_no", F.col("text").alias("line"), F.col("reject").alias("reason"))
    rejects.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}_rejects/load={load_no}")
    return _unnest(keyed_store.read(spark, table_path), entity).select(*entity.names)


def _nest(df: DataFrame, entity: Entity) -> DataFrame:
    cols = [F.col("_key"), F.col(entity.key), F.col("arrival")]
    for family, names in entity.families().items():
        cols.append(F.struct(*[F.col(n) for n in names]).alias(family))
    return df.select(*cols)


def _unnest(df: DataFrame, entity: Entity) -> DataFrame:
    cols = [F.col("_key"), F.col("arrival")]
    for f in entity.fields:
        cols.append(F.col(f.name) if f.family is None else F.col(f"{f.family}.{f.name}").alias(f.name))
    return df.select(*cols)


def bulk_load(spark: SparkSession, tables_dir: str, entity: Entity, key: str | None = None) -> DataFrame:
    lines = source_lines(spark, tables_dir, f"{entity.name}/")
    return load_lines(lines, entity, work_path(spark, f"{entity.name}_table"), key)


def load_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer CSV files upserted into the keyed customer table by customer_id."""
    return bulk_load(spark, tables_dir, CUSTOMER)


def load_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product CSV files upserted into the keyed product table by id."""
    return bulk_load(spark, tables_dir, PRODUCT)


def load_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction CSV files upserted into the keyed booking table by booking_id."""
    return bulk_load(spark, tables_dir, TRANSACTIONS)


def load_click_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click CSV files into the session-keyed click table (last event per session)."""
    return bulk_load(spark, tables_dir, CLICK_STREAM)


def load_click_stream_by_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click CSV files keyed by event_id, so every distinct event is kept."""
    return bulk_load(spark, tables_dir, CLICK_STREAM, key="event_id")


def load_by_column_spec(lines: DataFrame, spec, table_path: str, name: str = "table",
                        key_name: str = "row_key", sep: str = ",") -> DataFrame:
    """Load any delimited file into a keyed table from a positional column spec.

    ``spec`` lists, per field position, ``ROW_KEY`` or ``family:qualifier``.
    Lines shorter than the spec are rejected, as are lines with an empty key.
    """
    return load_lines(lines, from_column_spec(name, spec, key_name), table_path, sep=sep)


def load_transactions_by_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction CSV files loaded through the positional spec of their wire schema."""
    wire = from_wire_schemas(read_table(spark, tables_dir, "wire_schemas"))["transactions"]
    lines = source_lines(spark, tables_dir, "transactions/")
    return load_by_column_spec(lines, column_spec(wire), work_path(spark, "spec_table"),
                               name="transactions", key_name=wire.key)


def load_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity, lines a bulk load accepts (before key collapse) and rejects.

    One pass over all files: each line is judged by its own entity's rules.
    """
    rows = data_lines(source_lines(spark, tables_dir))
    ok = F.lit(None).cast("boolean")
    for entity in ENTITIES.values():
        ok = F.when(F.col("entity") == entity.name, _reject_expr(entity).isNull()).otherwise(ok)
    return (rows.select("entity", ok.alias("ok")).filter(F.col("ok").isNotNull())
                .groupBy("entity").agg(F.count_if(F.col("ok")).alias("accepted"),
                                       F.count_if(~F.col("ok")).alias("rejected")))


# --- profiles -----------------------------------------------------------------

def table_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity: files, data lines, bytes of all lines and largest data line."""
    lines = source_lines(spark, tables_dir).select(
        entity_of(F.col("file_name")).alias("entity"), "file_name", "line_no",
        line_bytes(F.col("line")).alias("b"))
    data = F.col("line_no") != 1
    return lines.groupBy("entity").agg(
        F.count_distinct("file_name").alias("files"),
        F.count_if(data).alias("lines"),
        F.sum("b").alias("bytes"),
        F.max(F.when(data, F.col("b"))).alias("max_line_bytes"))


TARGET_TOTAL_BYTES = 3 * 1024 ** 3


def scale_plan_of(lines: DataFrame, target_bytes: int = TARGET_TOTAL_BYTES) -> DataFrame:
    """Target row count per entity so all entities together reach ``target_bytes``."""
    per = lines.select(entity_of(F.col("file_name")).alias("entity"),
                       (F.col("line_no") != 1).alias("data"), line_bytes(F.col("line")).alias("b")
                       ).groupBy("entity").agg(F.count_if("data").alias("rows"), F.sum("b").alias("bytes"))
    # One row per entity reaches this window.
    total = F.sum("bytes").over(Window.partitionBy())
    factor = F.lit(float(target_bytes)) / total
    return (per.withColumn("factor", factor)
               .withColumn("target_rows", F.floor(F.col("rows") * F.col("factor")).cast("bigint")))


def scale_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity: rows, bytes, the common factor to 3 GiB, and target rows."""
    return scale_plan_of(source_lines(spark, tables_dir))


def infer_schemas_of(lines: DataFrame) -> DataFrame:
    """Wire type per source column: 'double' for numbers or booleans, else 'string'.

    Column names come from the header of each entity's first file. One
    grouped aggregation computes every entity's column flags in a single
    pass; only the flags reach the driver. An entity without data lines is
    refused.
    """
    spark = lines.sparkSession
    rows = data_lines(lines)
    rows = rows.filter(F.col("n_fields") == F.size(csv_fields(F.col("header"))))
    headers = (with_clean_line(lines.filter(F.col("line_no") == 1))
               .groupBy("entity").agg(F.min_by(F.col("text"), F.col("file_name")).alias("header"))
               .select("entity", csv_fields(F.col("header")).alias("names")).collect())
    width = max((len(h["names"]) for h in headers), default=0)
    flags = []
    for i in range(width):
        v = F.get(F.col("fields"), i)
        typed = v.isin("", "nan") | v.rlike(DECIMAL_NUMBER) | v.isin("true", "false")
        flags.append(F.bool_and(typed).alias(f"c{i}"))
    stats = {r["entity"]: r for r in rows.groupBy("entity").agg(F.count(F.lit(1)).alias("n"), *flags).collect()}
    out = []
    for h in sorted(headers, key=lambda r: r["entity"]):
        st = stats.get(h["entity"])
        if st is None or st["n"] == 0:
            raise ValueError(f"entity {h['entity']} has no data lines to infer a schema from")
        for i, name in enumerate(h["names"]):
            t = "double" if st[f"c{i}"] in (True, None) else "string"
            out.append((f"{h['entity']}_schema", i, name, t))
    return spark.createDataFrame(out, "schema_name string, position int, field_name string, wire_type string")


def record_schema_documents(schemas: DataFrame) -> dict[str, str]:
    """One record schema document (JSON) per schema, from inferred rows."""
    docs: dict[str, list] = {}
    for r in schemas.orderBy("schema_name", "position").collect():
        docs.setdefault(r["schema_name"], []).append({"name": r["field_name"], "type": r["wire_type"]})
    return {name: json.dumps({"type": "record", "name": name, "fields": fields}, indent=2)
            for name, fields in docs.items()}


def infer_wire_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred wire schema of every source entity, also written as documents."""
    schemas = infer_schemas_of(source_lines(spark, tables_dir))
    docs = record_schema_documents(schemas)
    out = work_path(spark, "schemas")
    spark.createDataFrame([(n, d) for n, d in docs.items()], "schema_name string, document string") \
        .coalesce(1).write.mode("overwrite").json(out)
    return schemas


# --- DuckDB text of the same jobs ---------------------------------------------

def _cols(entity: Entity, key_expr: str | None = None) -> str:
    out = []
    for i, n in enumerate(entity.names, start=1):
        out.append(f"{key_expr} AS {n}" if key_expr and n == entity.key else f"f[{i}] AS {n}")
    return ", ".join(out)


def _keyed_load_sql(entity: Entity, prefix: str) -> str:
    kpos = entity.key_position + 1
    key = q.integral_key(f"f[{kpos}]") if entity.key != "booking_id" else f"f[{kpos}]"
    return (f"WITH {q.source_lines_cte(prefix)}, a AS (SELECT *, {key} AS k FROM d "
            f"WHERE n >= {entity.width} AND f[{kpos}] <> '') "
            f"SELECT {_cols(entity, 'k')} FROM a WHERE k IS NOT NULL "
            f"QUALIFY row_number() OVER (PARTITION BY k ORDER BY file_name DESC, line_no DESC) = 1")


def _click_values() -> str:
    d = CLICK_STREAM.click_defaults
    cols = ["f[1] AS session_id"]
    for i, n in enumerate(CLICK_STREAM.names[1:], start=1):
        if n == "event_metadata":
            cols.append(f"CASE WHEN n > {i} AND f[{i + 1}] <> '' THEN f[{i + 1}] ELSE '{d[i]}' END AS {n}")
        else:
            cols.append(f"CASE WHEN n > {i} THEN f[{i + 1}] ELSE '{d[i]}' END AS {n}")
    return ", ".join(cols)


PARSE_DELIMITED_LINES_SQL = (
    f"SELECT file_name, line_no, {q.csv_fields('text')} AS fields, "
    f"CAST(len({q.csv_raw('text')}) AS INTEGER) AS n_fields "
    f"FROM (SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS text FROM source_lines)")
CSV_SCAN_HEADER_SQL = (
    f"WITH {q.source_lines_cte('product/', drop_header_copies=False)} SELECT "
    + ", ".join(f"nullif(f[list_position(hf, '{n}')], '') AS {n}" for n in PRODUCT.names)
    + f" FROM (SELECT d.*, {q.csv_fields('header')} AS hf FROM d)")
_DOUBLE_COLS = {"customer_id", "home_location_lat", "home_location_long"}
CSV_SCAN_INFERRED_SQL = (
    f"WITH {q.source_lines_cte('customer/')} SELECT "
    + ", ".join((f"TRY_CAST(nullif(f[{i}], '') AS DOUBLE) AS {n}" if n in _DOUBLE_COLS
                 else f"nullif(f[{i}], '') AS {n}") for i, n in enumerate(CUSTOMER.names, start=1))
    + f" FROM d WHERE n = len({q.csv_raw('header')})")
CSV_SCAN_SKIP_MALFORMED_SQL = (
    f"WITH {q.source_lines_cte('transactions/')} SELECT file_name, line_no, "
    + ", ".join(f"nullif(f[{i}], '') AS {n}" for i, n in enumerate(TRANSACTIONS.names, start=1))
    + f" FROM d WHERE n <= {TRANSACTIONS.width}")
CSV_MALFORMED_REPORT_SQL = (
    f"WITH {q.source_lines_cte('transactions/')} SELECT file_name, line_no, text AS line, "
    f"'too_many_fields' AS reason FROM d WHERE n > {TRANSACTIONS.width}")
LOAD_CUSTOMER_SQL = _keyed_load_sql(CUSTOMER, "customer/")
LOAD_PRODUCT_SQL = _keyed_load_sql(PRODUCT, "product/")
LOAD_TRANSACTIONS_SQL = _keyed_load_sql(TRANSACTIONS, "transactions/")
LOAD_CLICK_STREAM_SQL = (
    f"WITH {q.source_lines_cte('click_stream/')} SELECT {_click_values()} FROM d WHERE f[1] <> '' "
    f"QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) = 1")
LOAD_CLICK_STREAM_BY_EVENT_SQL = (
    f"WITH {q.source_lines_cte('click_stream/')}, v AS (SELECT file_name, line_no, {_click_values()} "
    f"FROM d WHERE f[1] <> '' AND NOT (n > 3 AND f[4] = '')) "
    f"SELECT session_id, event_name, event_time, event_id, traffic_source, event_metadata FROM v "
    f"QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY file_name DESC, line_no DESC) = 1")
LOAD_ROW_COUNTS_SQL = (
    f"WITH {q.source_lines_cte(None)}, j AS (SELECT entity, CASE "
    f"WHEN entity = 'customer' THEN n >= 15 AND {q.integral_key('f[1]')} IS NOT NULL "
    f"WHEN entity = 'product' THEN n >= 10 AND {q.integral_key('f[1]')} IS NOT NULL "
    f"WHEN entity = 'transactions' THEN n >= 14 AND f[3] <> '' "
    f"WHEN entity = 'click_stream' THEN f[1] <> '' END AS ok FROM d) "
    f"SELECT entity, CAST(count_if(ok) AS BIGINT) AS accepted, CAST(count_if(NOT ok) AS BIGINT) AS rejected "
    f"FROM j GROUP BY entity")
TABLE_SIZE_PROFILE_SQL = (
    "SELECT split_part(file_name, '/', 1) AS entity, CAST(count(DISTINCT file_name) AS BIGINT) AS files, "
    "CAST(count_if(line_no <> 1) AS BIGINT) AS lines, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes, "
    "CAST(max(CASE WHEN line_no <> 1 THEN octet_length(encode(line)) + 1 END) AS BIGINT) AS max_line_bytes "
    "FROM source_lines GROUP BY 1")
SCALE_PLAN_SQL = (
    "WITH p AS (SELECT split_part(file_name, '/', 1) AS entity, CAST(count_if(line_no <> 1) AS BIGINT) AS rows, "
    "CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes FROM source_lines GROUP BY 1) "
    f"SELECT entity, rows, bytes, {float(TARGET_TOTAL_BYTES)} / sum(bytes) OVER () AS factor, "
    f"CAST(floor(rows * ({float(TARGET_TOTAL_BYTES)} / sum(bytes) OVER ())) AS BIGINT) AS target_rows FROM p")
INFER_WIRE_SCHEMA_SQL = (
    f"WITH {q.source_lines_cte(None)}, "
    f"hd AS (SELECT entity, arg_min(text, file_name) AS header FROM l WHERE line_no = 1 GROUP BY entity), "
    f"hn AS (SELECT entity, generate_subscripts(fl, 1) AS pos, unnest(fl) AS field_name "
    f"FROM (SELECT entity, {q.csv_fields('header')} AS fl FROM hd)), "
    f"dv AS (SELECT entity, generate_subscripts(f, 1) AS pos, unnest(f) AS v FROM d "
    f"WHERE n = len({q.csv_raw('header')})), "
    f"fl AS (SELECT entity, pos, bool_and(v IN ('', 'nan') OR regexp_matches(v, '{q.DECIMAL_RE}') "
    f"OR v IN ('true', 'false')) AS ok FROM dv GROUP BY ALL) "
    f"SELECT hn.entity || '_schema' AS schema_name, CAST(hn.pos - 1 AS INTEGER) AS position, field_name, "
    f"CASE WHEN coalesce(ok, TRUE) THEN 'double' ELSE 'string' END AS wire_type "
    f"FROM hn LEFT JOIN fl USING (entity, pos)")
SCAN_LOADED_PRODUCTS_SQL = (
    f"SELECT " + ", ".join(f'{f.name} AS "{f.label}"' for f in PRODUCT.value_fields)
    + f', CAST(NULL AS VARCHAR) AS "Price" FROM ({LOAD_PRODUCT_SQL})')
