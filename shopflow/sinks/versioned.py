"""Keyed tables stored as immutable versions on any Hadoop file system.

Spark cannot overwrite a path it is reading, and a half-written folder must
never be visible. Each write therefore goes to a new folder ``v=<version>``;
Spark's committer writes ``_SUCCESS`` only after every task has committed, so
readers take the newest version that has the marker and see either the old or
the new table, never a mix. Re-running a write for a version that is already
committed is a no-op, which makes replays of a streaming batch safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_versions(spark: SparkSession, table_path: str) -> list[int]:
    """Versions of a table whose write has committed, ascending."""
    fs, root, jvm = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def version_path(table_path: str, version: int) -> str:
    return f"{table_path.rstrip('/')}/{_PREFIX}{version:020d}"


def latest_version(spark: SparkSession, table_path: str) -> int | None:
    versions = committed_versions(spark, table_path)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, table_path: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version (older than ``before`` if given), or None."""
    versions = [v for v in committed_versions(spark, table_path) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(version_path(table_path, versions[-1]))


def write_version(df: DataFrame, table_path: str, version: int) -> bool:
    """Write ``df`` as ``version``; returns False if it was already committed."""
    spark = df.sparkSession
    if version in committed_versions(spark, table_path):
        return False
    df.write.mode("overwrite").parquet(version_path(table_path, version))
    return True


def remove_version(spark: SparkSession, table_path: str, version: int) -> None:
    """Delete one version folder; the caller removes only what it wrote itself."""
    fs, folder, _ = _fs(spark, version_path(table_path, version))
    fs.delete(folder, True)
