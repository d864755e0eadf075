"""Helpers that run without Spark: Arrow copy generation, sketch pruning, specs, SQL text."""

import pandas as pd
import pyarrow as pa
import pytest

from shopflow.entities import CUSTOMER, ROW_KEY, TRANSACTIONS, column_spec, from_column_spec
from shopflow.operators.sketches import _partition_summary, _prune
from shopflow.plans import sql_text
from shopflow.sinks.text import _copies_generator


def _batches(lines, size=2):
    for i in range(0, len(lines), size):
        chunk = lines[i:i + size]
        yield pa.RecordBatch.from_pydict({"file_name": ["f"] * len(chunk), "line_no": list(range(len(chunk))),
                                          "line": chunk, "bytes": [len(x.encode()) + 1 for x in chunk]})


def _emit(gen, lines):
    out = []
    for b in gen(_batches(lines)):
        out += b.column(0).to_pylist()
    return out


def test_copies_then_leading_rows():
    lines = ["a", "bb", "ccc", "dddd", "e"]
    got = _emit(_copies_generator("H", 2, 3, None), lines)
    assert got == ["H"] + lines + lines + lines[:3]


def test_copies_then_longest_prefix_within_bytes():
    lines = ["a", "bb", "ccc", "dddd"]          # bytes 2, 3, 4, 5
    got = _emit(_copies_generator("H", 1, None, 9), lines)
    assert got == ["H"] + lines + ["a", "bb", "ccc"]
    assert _emit(_copies_generator("H", 0, None, 1), lines) == ["H"]


def test_empty_block_writes_only_the_header():
    assert _emit(_copies_generator("H", 3, 2, None), []) == ["H"]


def test_misra_gries_prune_never_overcounts():
    counts = {"a": 10, "b": 7, "c": 3, "d": 1}
    assert _prune(counts, 2) == {"a": 7, "b": 4}
    assert _prune(counts, 4) == counts


def test_partition_summary_reports_rows_and_bounded_counters():
    data = ["hot"] * 50 + [f"r{i}" for i in range(30)] + ["warm"] * 10
    frames = list(_partition_summary("v", 3)(iter([pd.DataFrame({"v": data[:45]}), pd.DataFrame({"v": data[45:]})])))
    summary, total = frames
    assert int(total["rows"].iloc[0]) == len(data)
    assert len(summary) <= 3 and summary.set_index("label")["n"]["hot"] <= 50


def test_column_spec_round_trip():
    spec = column_spec(TRANSACTIONS)
    assert spec[2] == ROW_KEY and spec[0] == "transaction_details:created_at"
    entity = from_column_spec("transactions", spec, "booking_id")
    assert entity.names == TRANSACTIONS.names and entity.families() == TRANSACTIONS.families()
    with pytest.raises(ValueError):
        from_column_spec("x", ["a:b", "c:d"])


def test_avro_schema_types():
    import json
    doc = json.loads(CUSTOMER.avro_schema_json())
    assert doc["fields"][0] == {"name": "customer_id", "type": "double"}


@pytest.mark.parametrize("line,fields", [
    ("a,b,c", ["a", "b", "c"]),
    ("a,,c,", ["a", "", "c", ""]),
    ("", [""]),
    (",", ["", ""]),
    ('"x, y",z', ["x, y", "z"]),
    ('"he said ""hi""",2', ['he said "hi"', "2"]),
    ('"",b', ["", "b"]),
    ('a"b,c"d,e', ['a"b,c"d', "e"]),
])
def test_duckdb_csv_split_matches_the_rules(line, fields):
    import duckdb
    con = duckdb.connect()
    got = con.execute(f"SELECT {sql_text.csv_fields('t')}, len({sql_text.csv_raw('t')}) FROM (SELECT ? AS t)",
                      [line]).fetchall()[0]
    assert got[0] == fields and got[1] == len(fields)


def test_duckdb_iso_timestamps_follow_the_rules():
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cases = {
        "2019-01-06T04:04:33Z": "2019-01-06 04:04:33", "2019-01-06T04:04:33.123456Z": "2019-01-06 04:04:33.123456",
        "2019-01-06T04:04:33+07:00": "2019-01-05 21:04:33", "2019-01-06 04:04:33": "2019-01-06 04:04:33",
        "2019-01-06": "2019-01-06 00:00:00", "2019-1-6": None, "1987-02-30": None, "not-a-date": None, "": None,
    }
    for text, want in cases.items():
        got = con.execute(f"SELECT CAST({sql_text.utc(sql_text.iso_ts('t'))} AS VARCHAR) FROM (SELECT ? AS t)",
                          [text]).fetchall()[0][0]
        assert got == want, text


def test_duckdb_integral_keys():
    import duckdb
    con = duckdb.connect()
    vals = ["12", "12.0", "12.5", "", "1.2345678E7", "abc", "-3"]
    got = [con.execute(f"SELECT {sql_text.integral_key('t')} FROM (SELECT ? AS t)", [v]).fetchall()[0][0]
           for v in vals]
    assert got == [12, 12, None, None, 12345678, None, -3]


def test_half_up_share_formula_against_exact_arithmetic():
    import duckdb
    from fractions import Fraction
    con = duckdb.connect()
    for n, total in [(1, 16), (1, 8), (3, 8), (2, 3), (1, 3), (956, 1434), (5, 200), (1, 2000)]:
        got = con.execute(f"SELECT CAST((2000 * {n} + {total}) // (2 * {total}) AS DOUBLE) / 10").fetchall()[0][0]
        tenths = Fraction(1000 * n, total)
        want = float(int(tenths + Fraction(1, 2))) / 10
        assert got == want, (n, total)


def test_entities_agree_with_the_wire_schema_table():
    import os
    from shopflow.entities import ENTITIES
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = pd.read_parquet(f"{root}/wire_schemas.parquet").sort_values(["topic", "position"])
    for topic, rows in table.groupby("topic"):
        entity = ENTITIES[topic]
        assert entity.schema_name == rows.schema_name.iloc[0]
        assert entity.names == list(rows.field_name)
        assert [f.wire_type for f in entity.fields] == list(rows.wire_type)
        assert [f.label for f in entity.fields] == list(rows.label)
        assert [f.family for f in entity.fields] == [None if pd.isna(x) else x for x in rows.family]
        assert entity.key == rows[rows.family.isna()].field_name.iloc[0]


def test_version_paths_sort_by_number():
    from shopflow.sinks.versioned import version_path
    paths = [version_path("/t", v) for v in (10, 2, 1)]
    assert sorted(paths) == [version_path("/t", v) for v in (1, 2, 10)]
