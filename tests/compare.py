"""Exact, order-insensitive comparison of a Spark result with DuckDB SQL."""

import math

_DUCK_TO_SPARK = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
                  "BOOLEAN": "boolean", "BLOB": "binary", "TIMESTAMP WITH TIME ZONE": "timestamp",
                  "TIMESTAMP": "timestamp_ntz", "VARCHAR[]": "array<string>"}


def _duck_type(t: str) -> str:
    t = str(t)
    if t.upper().startswith("STRUCT("):
        inner = t[len("STRUCT("):-1]
        parts, depth, cur = [], 0, ""
        for ch in inner:
            if ch == "," and depth == 0:
                parts.append(cur.strip())
                cur = ""
                continue
            depth += ch == "("
            depth -= ch == ")"
            cur += ch
        parts.append(cur.strip())
        fields = []
        for p in parts:
            name, typ = p.split(" ", 1)
            fields.append(f"{name.strip(chr(34))}:{_duck_type(typ)}")
        return "struct<" + ",".join(fields) + ">"
    return _DUCK_TO_SPARK.get(t, t.lower())


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, repr(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (3, bytes(v).hex())
    if hasattr(v, "isoformat"):
        ts = v
        if getattr(ts, "tzinfo", None) is not None:
            ts = ts.replace(tzinfo=None) - ts.utcoffset()
        return (4, ts.isoformat())
    if isinstance(v, dict):
        return (5, repr([_norm(x) for x in v.values()]))
    if isinstance(v, (list, tuple)):
        return (5, repr([_norm(x) for x in v]))
    return (6, repr(v))


def spark_rows(df):
    return sorted(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel, sorted(tuple(_norm(v) for v in r) for r in rel.fetchall())


def assert_same(spark_df, con, sql, check_types=True):
    rel, expected = duck_rows(con, sql)
    assert spark_df.columns == list(rel.columns), (spark_df.columns, rel.columns)
    if check_types:
        got = [f.dataType.simpleString() for f in spark_df.schema.fields]
        want = [_duck_type(t) for t in rel.types]
        assert [g.lower() for g in got] == [w.lower() for w in want], (got, want)
    actual = spark_rows(spark_df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    if actual != expected:
        diff = [(a, e) for a, e in zip(actual, expected) if a != e][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")


def assert_same_summary(spark_df, con, sql, group_cols):
    """Compare large results by per-group row count, line-number sum and byte sum."""
    from pyspark.sql import functions as F
    g = list(group_cols)
    got = sorted(tuple(r) for r in spark_df.groupBy(*g).agg(
        F.count(F.lit(1)), F.sum("line_no"), F.sum(F.octet_length("line"))).collect())
    keys = ", ".join(g)
    want = sorted(tuple(r) for r in con.sql(
        f"SELECT {keys}, count(*), sum(line_no), sum(octet_length(encode(line))) FROM ({sql}) GROUP BY {keys}"
    ).fetchall())
    assert got == want, (got[:5], want[:5])
