"""Bulk loads on small made-up CSV files with odd lines."""

from pyspark.sql import functions as F

from shopflow.entities import CLICK_STREAM, CUSTOMER
from shopflow.plans.source_files import load_lines
from shopflow.sinks import keyed_store


def _lines(spark, name, rows):
    return spark.createDataFrame([(name, i + 1, r) for i, r in enumerate(rows)],
                                 "file_name string, line_no long, line string")


def test_click_defaults_and_last_event_per_session(spark, tmp_path):
    # Made-up click file: short rows, an empty key, a repeated header and a blank line.
    header = ",".join(CLICK_STREAM.names)
    lines = _lines(spark, "click_stream/a.csv", [header, "s1,click", "s2,,,,,", "s3,view,t,e1,WEB,m",
                                                 "s3,purchase,t2,e2,WEB,", ",x,y,z,w,v", header, ""])
    got = {r.session_id: tuple(r) for r in load_lines(lines, CLICK_STREAM, str(tmp_path / "t")).collect()}
    assert got["s1"] == ("s1", "click", "1970-01-01T00:00:00Z", "UNKNOWN_EVENT_ID", "UNKNOWN_SOURCE", "event")
    assert got["s2"] == ("s2", "", "", "", "", "event")
    assert got["s3"][1] == "purchase" and got["s3"][5] == "event"
    assert set(got) == {"s1", "s2", "s3"}
    rejects = spark.read.parquet(str(tmp_path / "t") + "_rejects").collect()
    assert [r.reason for r in rejects] == ["empty_key"]


def test_customer_keys_and_reload(spark, tmp_path):
    # Made-up customer file: keys 12 and 12.0, a short row, empty and fractional keys, an extra field.
    header = ",".join(CUSTOMER.names)
    base = ["F", "L", "u", "e", "F", "2000-01-01", "iOS", "d", "v", "1.5", "2.5", '"City, Province"', "C", "2020-01-01"]
    rows = [header, "12," + ",".join(base), "12.0," + ",".join(["G"] + base[1:]), header,
            "13," + ",".join(base[:-1]), "," + ",".join(base), "1.5," + ",".join(base), "14," + ",".join(base) + ",extra"]
    lines = _lines(spark, "customer/a.csv", rows)
    path = str(tmp_path / "c")
    first = {r.customer_id: r for r in load_lines(lines, CUSTOMER, path).collect()}
    assert set(first) == {12, 14}
    assert first[12].first_name == "G" and first[12].home_location == "City, Province"
    reasons = sorted(r.reason for r in spark.read.parquet(path + "_rejects").collect())
    assert reasons == ["bad_key", "empty_key", "too_few_fields"]
    again = {r.customer_id: tuple(r) for r in load_lines(lines, CUSTOMER, path).collect()}
    assert again == {k: tuple(v) for k, v in first.items()}
    assert keyed_store.versions(spark, path) == [0, 1]
    table = keyed_store.read(spark, path)
    assert set(table.columns) >= {"personal_info", "device_info", "location_info"}
    assert table.select(F.col("personal_info.first_name")).count() == 2


def test_read_text_lines_numbers_lines_across_splits(spark, tmp_path):
    from shopflow.sources.csv_lines import read_text_lines
    # Made-up files: one large enough to be split, one with CRLF and blank lines.
    big = [f'{i},name {i},"quoted, {i}"' for i in range(60000)]
    (tmp_path / "big.csv").write_text("\n".join(big) + "\n", encoding="utf-8")
    (tmp_path / "small.csv").write_bytes(b"h1,h2\r\na,b\r\n\r\nc,d\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024))
    try:
        got = read_text_lines(spark, str(tmp_path / "*.csv")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(r.file_name.rsplit("/", 1)[-1], []).append((r.line_no, r.line))
    assert sorted(by_file["big.csv"]) == [(i + 1, line) for i, line in enumerate(big)]
    assert sorted(by_file["small.csv"]) == [(1, "h1,h2"), (2, "a,b"), (3, ""), (4, "c,d")]
