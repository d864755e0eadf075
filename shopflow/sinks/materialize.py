"""Stored report results, reused while their input is unchanged.

A report is stored under its name and an input version. The version is a
fingerprint of the input files (path, length, modification time) taken from
the file system listing, so no data is read to decide; a changed input gets
a new version and is computed afresh. Stored results are ordinary committed
Parquet folders (``_SUCCESS`` present), so a half-written result is never
served.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def input_version(df: DataFrame) -> str:
    """Fingerprint of the files a DataFrame reads."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha256()
    folders: dict[str, set[str]] = {}
    for f in df.inputFiles():
        folder, _, name = f.rpartition("/")
        folders.setdefault(folder, set()).add(unquote(name))
    # One listing per folder instead of one call per file.
    for folder, names in sorted(folders.items()):
        p = jvm.org.apache.hadoop.fs.Path(folder)
        for st in p.getFileSystem(conf).listStatus(p):
            if st.getPath().getName() in names:
                digest.update(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()}\n".encode())
    return digest.hexdigest()[:32]


def _committed(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def materialized(store: str, name: str, source: DataFrame,
                 build: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, bool]:
    """The report ``build(source)``, served from ``store`` when already computed.

    Returns ``(result, reused)``.
    """
    spark = source.sparkSession
    path = f"{store.rstrip('/')}/{name}/version={input_version(source)}"
    if _committed(spark, path):
        return spark.read.parquet(path), True
    build(source).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), False
