"""The measured size of a broadcast side."""

from pyspark.sql import functions as F

from shopflow.operators.joins import broadcast_fits


def test_arrays_and_nested_fields_count_in_full(spark):
    big = spark.range(20).select("id", F.array_repeat(F.lit(1.5), 10_000).alias("v"))
    assert broadcast_fits(big, max_bytes=20 * 81_000) and not broadcast_fits(big, max_bytes=20 * 79_000)
    word = F.repeat(F.lit("x"), 1000)
    for nested in (F.array(word, word), F.struct(word, word), F.create_map(word, word), F.array(F.struct(F.array(word), word)), F.parse_json(F.lit(f'"{"x" * 2000}"'))):
        df = spark.range(10).select(nested.alias("n"))
        assert broadcast_fits(df, max_bytes=10 * 2100) and not broadcast_fits(df, max_bytes=10 * 1990)
    nulls = spark.createDataFrame([(None, None, None)], "a array<string>, s struct<x: int, y: array<int>>, m map<string, int>")
    assert broadcast_fits(nulls, max_bytes=100)
    assert broadcast_fits(spark.range(0))
