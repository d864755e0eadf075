"""Keyed tables in hash buckets, each bucket with its own version.

An upsert reads and writes only the buckets that hold its keys. Their new rows
go to ``data/v=<version>/bucket=<n>``; then one small file ``manifest/<version>``
says in which version every bucket now lies. That file appears whole or not at
all, so readers see the old or the new table and never a mix, and a write that
was cut short leaves the table as it was. Data of earlier versions stays, as
readers may still be using it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.keyed import latest_by_key, upsert_last_write_wins

# Average size of a bucket's files beyond which the next upsert deals the table into more buckets.
BUCKET_BYTES = 512 * 1024 ** 2
BUCKET = "_bucket"


@dataclass
class Manifest:
    """Where the rows of one table version lie.

    ``places`` and ``sizes`` give the version and the bytes of each bucket that
    has rows. ``folded`` is a list that callers keep of the inputs already in
    the table.
    """

    version: int
    buckets: int
    schema: dict
    places: dict[int, int] = field(default_factory=dict)
    sizes: dict[int, int] = field(default_factory=dict)
    folded: list[int] = field(default_factory=list)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    at = jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at, jvm


def versions(spark: SparkSession, path: str) -> list[int]:
    """Committed versions of a table, ascending."""
    fs, folder, _ = _fs(spark, f"{path}/manifest")
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(int(name) for name in names if name.isdigit())


def read_manifest(spark: SparkSession, path: str) -> Manifest | None:
    """The newest manifest; None for a table without any version."""
    committed = versions(spark, path)
    if not committed:
        return None
    fs, file, jvm = _fs(spark, f"{path}/manifest/{committed[-1]}")
    stream = fs.open(file)
    try:
        found = json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
    for name in ("places", "sizes"):
        found[name] = {int(k): v for k, v in found[name].items()}
    return Manifest(**found)


def _commit(spark: SparkSession, path: str, manifest: Manifest) -> None:
    fs, draft, jvm = _fs(spark, f"{path}/manifest/_{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(json.dumps(asdict(manifest)).encode()))
    stream.close()
    if not fs.rename(draft, jvm.org.apache.hadoop.fs.Path(f"{path}/manifest/{manifest.version}")):
        raise RuntimeError(f"version {manifest.version} of {path} could not be committed")


def _read(spark: SparkSession, path: str, manifest: Manifest, buckets: Iterable[int]) -> DataFrame:
    schema = T.StructType.fromJson(manifest.schema)
    files = [f"{path}/data/v={manifest.places[b]}/{BUCKET}={b}" for b in sorted(buckets)]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def read(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest version of a table, or None."""
    manifest = read_manifest(spark, path)
    return None if manifest is None else _read(spark, path, manifest, manifest.places)


def bucket_of(key: str, buckets: int) -> Column:
    """The bucket of a row.

    This is also how a shuffle on ``key`` deals rows to as many partitions, so
    that an aggregated table is written with one file per bucket.
    """
    return F.pmod(F.hash(F.col(key)), F.lit(buckets)).cast("int")


def upsert(updates: DataFrame, path: str, key: str, order: str, folded: Iterable[int] = (), buckets: int | None = None,
           bucket_bytes: int = BUCKET_BYTES) -> Manifest:
    """Merge ``updates`` into the table at ``path``: per key, the row that is last by ``order`` stays.

    Rows without a key are left out. A new table gets ``buckets`` buckets, by
    default as many as the session has shuffle partitions. Once buckets hold
    more than ``bucket_bytes`` on average, the whole table is written anew with
    at least twice as many. Returns the manifest of the new version.
    """
    spark = updates.sparkSession
    old = read_manifest(spark, path)
    if old is None:
        count = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        new = Manifest(0, count, {})
        merged = latest_by_key(updates, key, order, keep_order=True)
        winners = None
    else:
        new = Manifest(old.version + 1, old.buckets, {}, dict(old.places), dict(old.sizes))
        winners = latest_by_key(updates, key, order, keep_order=True).persist()
        if sum(old.sizes.values()) > old.buckets * bucket_bytes:
            while sum(old.sizes.values()) > new.buckets * bucket_bytes / 2:
                new.buckets *= 2
            new.places, new.sizes = {}, {}
            touched = set(old.places)
        else:
            touched = {r[0] for r in winners.select(bucket_of(key, old.buckets)).distinct().collect()} & set(old.places)
        merged = upsert_last_write_wins(_read(spark, path, old, touched), winners, key, order)
    new.schema = merged.schema.jsonValue()
    new.folded = sorted(folded)
    data = f"{path}/data/v={new.version}"
    merged.withColumn(BUCKET, bucket_of(key, new.buckets)).write.mode("overwrite").partitionBy(BUCKET).parquet(data)
    if winners is not None:
        winners.unpersist()
    fs, folder, _ = _fs(spark, data)
    written = [int(name.split("=")[1]) for name in (s.getPath().getName() for s in fs.listStatus(folder)) if name.startswith(f"{BUCKET}=")]
    size = fs.getContentSummary(folder).getLength() // max(1, len(written))
    new.places.update(dict.fromkeys(written, new.version))
    new.sizes.update(dict.fromkeys(written, size))
    _commit(spark, path, new)
    return new
