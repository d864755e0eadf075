"""CSV files with a header that keep nulls and empty strings apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Every record is one line: backslashes and line ends inside text are written as
# \\, \n and \r. Null is written as \N and empty strings quoted, so both survive a round
# trip; spaces around values are data and are never trimmed.
CSV_OPTIONS = {"header": "true", "nullValue": "\\N", "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
WRITE_OPTIONS = {**CSV_OPTIONS, "emptyValue": '""'}
READ_OPTIONS = {**CSV_OPTIONS, "emptyValue": ""}
WRITE_MODES = ("error", "errorifexists", "overwrite", "append", "ignore")


def escaped(text: Column) -> Column:
    """Text without line ends, from which ``unescaped`` restores the original."""
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescaped(text: Column) -> Column:
    pieces = F.transform(F.split(text, r"\\\\"), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(F.instr(text, "\\") > 0, F.array_join(pieces, "\\")).otherwise(text)


def _texts(df: DataFrame, change) -> DataFrame:
    return df.withColumns({f.name: change(F.col(f"`{f.name}`")) for f in df.schema.fields if isinstance(f.dataType, T.StringType)})


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", files: int | None = None) -> None:
    """Write CSV with a header line in every file.

    ``files`` fixes the number of output files (a round-robin repartition
    spreads rows evenly); by default every partition writes its own file.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown write mode {mode!r}")
    out = _texts(df, escaped)
    out = out.repartition(files) if files else out
    out.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back with its declared schema."""
    return _texts(spark.read.options(**READ_OPTIONS).schema(schema).csv(path), unescaped)


def data_files(spark: SparkSession, path: str, suffix: str = ".csv") -> list[str]:
    """Data files of an output folder (hidden and marker files left out)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().toString() for s in fs.listStatus(p)
                  if s.getPath().getName().endswith(suffix) and not s.getPath().getName().startswith(("_", ".")))
