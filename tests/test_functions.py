"""Column functions and operators on small rows built here, odd rows included."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopflow.functions.json import parse_with_retry
from shopflow.functions.labels import share_half_up
from shopflow.functions.text import csv_fields, integral_key, raw_fields
from shopflow.functions.time import age_in_year, parse_iso_timestamp
from shopflow.operators.distributions import distribution
from shopflow.operators.keyed import latest_by_key, upsert_last_write_wins
from shopflow.operators.positions import prefix_sums
from shopflow.operators.sampling import with_row_index
from shopflow.plans.sizing import scale_rows

LONG = "x" * 50000


@pytest.mark.parametrize("line,fields", [
    ("a,b,c", ["a", "b", "c"]),
    ("a,,c,", ["a", "", "c", ""]),
    ("", [""]),
    (",", ["", ""]),
    ('"x, y",z', ["x, y", "z"]),
    ('"he said ""hi""",2', ['he said "hi"', "2"]),
    ('"",b', ["", "b"]),
    ('a"b,c"d,e', ['a"b,c"d', "e"]),
    (LONG + ",y", [LONG, "y"]),
])
def test_csv_fields(spark, line, fields):
    row = spark.createDataFrame([(line,)], "line string").select(
        csv_fields(F.col("line")).alias("f"), F.size(raw_fields(F.col("line"))).alias("n")).first()
    assert row.f == fields and row.n == len(fields)


def test_iso_timestamps(spark):
    import datetime as dt
    cases = {
        "2019-01-06T04:04:33Z": dt.datetime(2019, 1, 6, 4, 4, 33),
        "2019-01-06T04:04:33.123456Z": dt.datetime(2019, 1, 6, 4, 4, 33, 123456),
        "2019-01-06T04:04:33+07:00": dt.datetime(2019, 1, 5, 21, 4, 33),
        "2019-01-06 04:04:33": dt.datetime(2019, 1, 6, 4, 4, 33),
        "2019-01-06": dt.datetime(2019, 1, 6),
        "2019-1-6": None, "1987-02-30": None, "not-a-date": None, "": None, "yesterday": None, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", F.date_format(parse_iso_timestamp(F.col("s")),
                                                          "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).collect()}
    for k, want in cases.items():
        assert got[k] == (want.strftime("%Y-%m-%d %H:%M:%S.%f") if want else None), k


def test_age_ignores_month_and_day(spark):
    df = spark.createDataFrame([("2000-12-31",), ("not-a-date",), ("1987-02-30",), ("1990-05-01T00:00:00Z",),
                                ("",), (None,)], "b string")
    got = [r.a for r in df.select(age_in_year(F.col("b"), 2024).alias("a")).collect()]
    assert got == [24, None, None, 34, None, None]


def test_json_repair_only_on_failure(spark):
    # Made-up landed lines: valid with escapes, double-escaped, junk, truncated.
    rows = [('{"a": "caf\\u00e9 \\"x\\""}',), ('{\\"a\\": \\"b\\"}',), ("{a=1, b=oops}",), ('{"a": "tru',)]
    parsed = parse_with_retry(F.col("p"), ["a"])
    attempt, rec = parsed["attempt"], parsed["record"]
    got = spark.createDataFrame(rows, "p string").select(attempt.alias("n"), rec["a"].alias("a")).collect()
    assert [r.n for r in got] == [1, 2, 0, 0]
    assert got[0].a == 'café "x"' and got[1].a == "b"


def test_integral_keys(spark):
    vals = ["12", "12.0", "12.5", "", "1.2345678E7", "abc", None, "-3"]
    got = [r.k for r in spark.createDataFrame([(v,) for v in vals], "v string")
           .select(integral_key(F.col("v")).alias("k")).collect()]
    assert got == [12, 12, None, None, 12345678, None, None, -3]


def test_latest_by_key_hot_key_nulls_and_copies(spark):
    rows = [(i, "hot", f"v{i}") for i in range(3000)] + [(5000, None, "lost"), (7, "k", "a"), (9, "k", "b"),
                                                          (9, "k", "b")]
    df = spark.createDataFrame(rows, "seq long, key string, v string").repartition(5)
    got = {r.key: r.v for r in latest_by_key(df, "key", "seq").collect()}
    assert got == {"hot": "v2999", "k": "b"}


def test_upsert_batches_equal_one_batch_and_twice_changes_nothing(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randrange(20), f"v{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "seq long, id long, v string")
    once = upsert_last_write_wins(None, df, "id", "seq")
    table = None
    for lo in range(0, 200, 37):
        table = upsert_last_write_wins(table, df.filter((F.col("seq") >= lo) & (F.col("seq") < lo + 37)), "id", "seq")
    twice = upsert_last_write_wins(once, df, "id", "seq")
    assert sorted(once.collect()) == sorted(table.collect()) == sorted(twice.collect())


def test_share_of_rows_shown(spark):
    df = spark.createDataFrame([("F",)] * 6 + [("M",)] * 3 + [(None,)], "g string")
    got = {r.label: (r.n, r.pct) for r in distribution(df, "g", 2).collect()}
    assert got == {"F": (6, 66.7), "M": (3, 33.3)}
    halves = spark.createDataFrame([(1, 16), (1, 8), (3, 8)], "n long, t long")
    assert [r.p for r in halves.select(share_half_up(F.col("n"), F.col("t")).alias("p")).collect()] == [6.3, 12.5, 37.5]


def test_empty_distribution_keeps_schema(spark):
    df = spark.createDataFrame([], "g string")
    out = distribution(df, "g", 4)
    assert out.count() == 0 and out.columns == ["label", "n", "pct"]


def test_prefix_sums_match_brute_force(spark):
    rnd = random.Random(7)
    rows = [(f"f{rnd.randrange(4)}", i, rnd.randrange(100)) for i in range(500)]
    df = spark.createDataFrame(rows, "file string, line long, w long").repartition(6)
    got = prefix_sums(df, [], ["file", "line"], [F.col("file"), F.floor(F.col("line") / 17)], {"s": F.col("w")})
    brute = df.withColumn("b", F.coalesce(F.sum("w").over(Window.orderBy("file", "line").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0)))
    assert sorted((r.file, r.line, r.s) for r in got.collect()) == sorted(
        (r.file, r.line, r.b) for r in brute.collect())


def test_row_index_is_dense(spark):
    df = spark.range(1000).repartition(7)
    indexed, n = with_row_index(df, "i")
    assert n == 1000 and sorted(r.i for r in indexed.collect()) == list(range(1000))


def test_scale_rows_with_repeated_deliveries(spark):
    # seq 2 is delivered 5 times; rows equal in seq are copies.
    rows = [(1, "a"), (2, "b"), (2, "b"), (2, "b"), (2, "b"), (2, "b"), (3, "c"), (4, "d")]
    df = spark.createDataFrame(rows, "seq long, v string").repartition(3)
    ordered = sorted(rows)
    for factor in (2.5, 0.5, 1.0, 0.3):
        m = int(len(rows) * factor)
        whole, rem = divmod(m, len(rows))
        want = sorted([r + (c,) for c in range(whole) for r in ordered] + [r + (whole,) for r in ordered[:rem]])
        got = sorted(tuple(r) for r in scale_rows(df, factor).collect())
        assert got == want, factor


def test_scale_rows_small_table_example(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in range(1, 5)], "seq long, v string")
    assert scale_rows(df, 2.5).count() == 10
    assert sorted(r.seq for r in scale_rows(df, 0.5).collect()) == [1, 2]


def test_avro_schema_document_lists_wire_fields():
    import json
    from shopflow.entities import CLICK_STREAM
    doc = json.loads(CLICK_STREAM.avro_schema_json())
    assert doc["name"] == "click_stream_schema" and [f["name"] for f in doc["fields"]] == CLICK_STREAM.names
    assert doc["fields"][5]["type"] == ["null", "string"]
