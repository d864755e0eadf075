"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.session import work_path


def _pointed(pairs: DataFrame) -> DataFrame:
    """Pairs from the larger node to the smaller one, each once."""
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _attach(pairs: DataFrame) -> DataFrame:
    """Every neighbour ``b`` of ``a``, and ``a`` itself, linked to the smallest of them."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    linked = pairs.join(least, "a")
    return linked.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component): the smallest node that each linked node reaches, itself included.

    Nodes are linked to the smallest node near them until every component is a
    star. The number of passes grows with the logarithm of the longest path,
    and each pass is written to the shared folder, which cuts its lineage. A
    node with very many links is reduced before each shuffle and its join may be
    split. Null nodes have no links.
    """
    spark = links.sparkSession
    found = _pointed(links.select(F.col(a).alias("a"), F.col(b).alias("b")))
    before = None
    while True:
        path = work_path(spark, "components")
        found.write.parquet(path)
        found = spark.read.parquet(path)
        now = tuple(found.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())
        if now == before:
            break
        before = now
        # Links of a node to larger ones move to the smallest node near it, then links to smaller ones do.
        both = found.union(found.select("b", "a"))
        outer = both.join(both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m")), "a")
        outer = _pointed(outer.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        found = _pointed(_attach(outer))
    nodes = found.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(found.select("b", "b").distinct())
