"""Jobs on small made-up inputs with broken ids, messages and line ends."""

import json

from pyspark.sql import functions as F

from shopflow.entities import CLICK_STREAM, CUSTOMER, PRODUCT
from shopflow.functions.text import integral_key
from shopflow.functions.json import is_object, parse_object, parse_product_lines
from shopflow.plans.landed_tables import load_landed
from shopflow.plans.landing import merged_schema, parse_landed
from shopflow.plans.messages import conformed_customers
from shopflow.plans.sizing import chunk_lines
from shopflow.plans.source_files import load_by_column_spec, load_lines
from shopflow.sinks.csv import read_csv, write_csv
from shopflow.sinks import keyed_store, versioned
from shopflow.streaming import jobs
from shopflow.streaming.sources import ENVELOPE_SCHEMA

BAD_IDS = ["99999999999999999999", "1e20", "1e40", "12.0000001"]


def test_ids_out_of_range_or_with_fraction_are_null(spark):
    df = spark.createDataFrame([(v,) for v in [*BAD_IDS, "12.0", "7"]], "v string")
    assert [r.k for r in df.select(integral_key(F.col("v")).alias("k")).collect()] == [None] * 4 + [12, 7]


def test_bad_ids_reject_the_line_not_the_load(spark, tmp_path):
    rows = [("product/a.csv", 1, ",".join(PRODUCT.names))]
    rows += [("product/a.csv", i, f"{v},a,b,c,d,e,f,g,h,i") for i, v in enumerate([*BAD_IDS, "5.0"], start=2)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert [int(r.id) for r in load_lines(lines, PRODUCT, str(tmp_path / "t")).collect()] == [5]
    rejects = spark.read.parquet(str(tmp_path / "t_rejects"))
    assert {(r.line_no, r.reason) for r in rejects.collect()} == {(i, "bad_key") for i in range(2, 6)}


def test_only_one_whole_json_object_counts(spark):
    texts = ['{"id":1.0}{"id":2.0}', '{"id":1.0} junk', "{'id':1.0}", "[1]", "5", "null", "", '{"id":1', None, '{"id":1.0}', ' {} ']
    df = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    got = [r.ok for r in df.select(is_object(parse_object(F.col("t"), ["id"])).alias("ok")).collect()]
    assert got == [False] * 9 + [True, True]


# Texts that are no single JSON value but would pass if they were only pasted into another object or array.
SPLICED = ['{"id":1.0},"x":2', '{"id":1.0},"value":{"id":2.0}', '{"id":1.0},"_read_to_the_end":true} junk', '{"id":1.0}] junk', '{"id":1.0}]} junk',
           '{"id":1.0},{"_end":1}]} junk', '{"id":1.0},{"_end":1}', '{"id":1.0},', ',{"id":1.0}', '{"id":1.0},null', '[{"id":1.0}]', 'null', '']


def test_text_spliced_into_a_record_is_rejected_everywhere(spark, tmp_path):
    texts = [*SPLICED, '{"id":5.0,"usage":"]} \\"}"}']
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, payload string")
    accepted, rejected = parse_landed(lines, PRODUCT)
    assert [(r.id, r.usage) for r in accepted.collect()] == [(5, ']} "}')]
    assert sorted(r.line_no for r in rejected.collect()) == list(range(len(SPLICED)))
    sent = lines.select(F.lit("product").alias("topic"), F.lit(0).alias("partition"), F.col("line_no").alias("offset"),
                        F.lit(None).cast("binary").alias("key"), F.encode("payload", "UTF-8").alias("value"),
                        F.timestamp_seconds("line_no").alias("timestamp"))
    sent.coalesce(1).write.parquet(str(tmp_path / "in"))
    assert [r.offset for r in jobs.ingest_landing(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()] == [len(SPLICED)]
    assert spark.read.parquet(str(tmp_path / "out/rejects")).count() == len(SPLICED)


def test_product_text_must_be_one_array(spark):
    line = '{"product_id":1,"quantity":2,"item_price":3.5}'
    texts = [f"[{line}]", f"[{line}],1", f"[{line}] junk", f"[{line}]]}} junk", line, "[]", "[5]", "", None, "5", '"a"']
    df = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    got = [r.p for r in df.select(parse_product_lines(F.col("t")).alias("p")).collect()]
    assert [None if p is None else [tuple(x) for x in p] for p in got] == [[(1, 2, 3.5)], None, None, None, None, [], [(None,) * 3], None, None, None, None]


def test_csv_keeps_line_ends_and_backslashes(spark, tmp_path):
    texts = ["a\nb", "a\r\nb", 'say "x"', "\\N", "\\n", "c:\\new\\\\", "", None, " , "]
    df = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    write_csv(df, str(tmp_path / "x"))
    assert [r.t for r in read_csv(spark, str(tmp_path / "x"), df.schema).orderBy("n").collect()] == texts


def test_merged_text_with_line_ends_reads_back(spark, tmp_path):
    record = {"id": 3.0, "productDisplayName": "line1\nline2\\N"}
    lines = spark.createDataFrame([("f", 2, json.dumps(record))], "file_name string, line_no long, payload string")
    write_csv(parse_landed(lines, PRODUCT)[0], str(tmp_path / "m"))
    rows = read_csv(spark, str(tmp_path / "m"), merged_schema(PRODUCT)).collect()
    assert [(r.id, r.productDisplayName) for r in rows] == [(3, record["productDisplayName"])]


def test_stream_writes_only_topics_with_rows_and_keeps_rejects(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    value = lambda **v: json.dumps(v)
    df = spark.createDataFrame(
        [("product", 0, 0, None, value(id=1.0, gender="a").encode(), 1), ("product", 0, 1, None, value(id=1e20).encode(), 2),
         ("product", 0, 2, None, b'{"id":2.0}{"id":3.0}', 3), ("product", 0, 3, None, value(id=1.0, gender="b").encode(), 4)],
        "topic string, partition int, offset long, key binary, value binary, s int")
    df = df.withColumn("timestamp", F.timestamp_seconds("s")).drop("s").select(*ENVELOPE_NAMES)
    df.coalesce(1).write.parquet(str(tmp_path / "in"))
    committed = versioned.write_version

    def crash(*args):
        raise RuntimeError("made-up crash before the commit")

    monkeypatch.setattr(versioned, "write_version", crash)
    try:
        jobs.upsert_keyed_tables(spark, str(tmp_path / "in"), out)
    except Exception:
        pass
    monkeypatch.setattr(versioned, "write_version", committed)
    paths = jobs.upsert_keyed_tables(spark, str(tmp_path / "in"), out)
    rows = jobs.keyed_table(spark, paths["product"], PRODUCT).collect()
    assert [(r.row_key, r.gender) for r in rows] == [("1", "b")]
    assert keyed_store.read(spark, paths["customer"]) is None
    assert versioned.committed_versions(spark, paths["product"] + "_changes") == []
    reasons = spark.read.parquet(f"{out}/rejects").select("arrival.offset", "reason").collect()
    assert sorted(map(tuple, reasons)) == [(1, "bad_key"), (2, "bad_payload")]


ENVELOPE_NAMES = [f.split()[0] for f in ENVELOPE_SCHEMA.split(",")] if isinstance(ENVELOPE_SCHEMA, str) else ENVELOPE_SCHEMA.names


def test_spec_with_a_repeated_qualifier_and_a_known_name(spark, tmp_path):
    rows = [("t/a.csv", 1, "k,x,y"), ("t/a.csv", 2, "r1,left,right")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    for name in ("table", "click_stream"):
        got = load_by_column_spec(lines, ["ROW_KEY", "f1:v", "f2:v"], str(tmp_path / name), name=name).collect()
        assert [tuple(r) for r in got] == [("r1", "left", "right")]


def test_conformed_record_has_every_field(spark):
    values = ['{"customer_id": 4.0, "first_name": "Ann", "home_location_lat": 1.5}', '{"customer_id": "NaN"}', '{"first_name": "x"}', "no json"]
    df = spark.createDataFrame([(0, i, v.encode()) for i, v in enumerate(values)], "partition int, offset long, value binary")
    rows = conformed_customers(df).orderBy("offset").collect()
    assert [r.ok for r in rows] == [True, False, False]
    assert set(CUSTOMER.names) < set(rows[0].asDict())
    assert (rows[0].customer_id, rows[0].first_name, rows[0].home_location_lat, rows[0].email) == (4.0, "Ann", 1.5, None)


def test_one_long_line_does_not_make_chunks_small(spark):
    rows = [("p/a.csv", 1, "h")] + [("p/a.csv", i, "x" * 99) for i in range(2, 202)] + [("p/a.csv", 300, "y" * 990)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string").selectExpr(
        "'p' AS entity", "*", "octet_length(line) + 1 AS bytes")
    chunks = chunk_lines(lines, 1000).groupBy("chunk").agg(F.sum(F.length("line") + 1).alias("b")).collect()
    assert len(chunks) <= 4 * 21 and all(r.b <= 998 for r in chunks)


def test_landed_rows_keep_the_last_record_per_key(spark, tmp_path):
    body = lambda s, e: json.dumps({"session_id": s, "event_name": e})
    rows = [("a", 1, "processed"), ("a", 2, body("s1", "x")), ("b", 2, body("s1", None)), ("a", 3, body("nan", "x")), ("a", 4, "{")]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, payload string")
    for _ in range(2):
        table = load_landed(lines, CLICK_STREAM, str(tmp_path / "t")).collect()
        assert [(r.row_key, r.arrival.file_name, r.arrival.line_no) for r in table] == [("s1", "b", 2)]
    reasons = spark.read.parquet(str(tmp_path / "t_rejects")).where("load = 0").select("line_no", "reason").collect()
    assert sorted(map(tuple, reasons)) == [(3, "bad_key"), (4, "bad_json")]
