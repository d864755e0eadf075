"""Raw CSV files held as lines: ``(file_name, line_no, line)``.

Files are read line by line so they stay splittable at any size; fields are
split with the quote-aware expression in ``functions.text``. Line 1 of each
file is its header. A file's entity is its path before the first '/'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import csv_fields, fields_from_raw, raw_fields, strip_trailing_cr
from shopflow.operators.joins import join_small
from shopflow.operators.once import with_columns_once


def entity_of(file_name: Column) -> Column:
    return F.substring_index(file_name, "/", 1)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``(file_name, line_no, line)``, numbering lines exactly.

    Files are read by Spark's splittable text reader, so a large file is
    spread over many tasks. Rows of one split arrive in file order; a split
    is identified by its file and block start, and line numbers are running
    counts over (block start, position in split), computed per split and
    offset by the counts of the earlier splits of the same file.
    """
    from shopflow.operators.positions import prefix_sums
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"))
    numbered = prefix_sums(raw, ["file_name"], ["_block", "_pos"], [F.col("_block")],
                           {"line_no": F.lit(1)}, inclusive=True)
    return numbered.select("file_name", "line_no", "line")


def with_clean_line(lines: DataFrame) -> DataFrame:
    """Add ``entity`` and ``text`` (the line without its trailing CR)."""
    return lines.withColumns({"entity": entity_of(F.col("file_name")),
                              "text": strip_trailing_cr(F.col("line"))})


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header text (line 1, CR removed)."""
    return (lines.filter(F.col("line_no") == 1)
                 .select("file_name", strip_trailing_cr(F.col("line")).alias("header")))


def with_headers(lines: DataFrame) -> DataFrame:
    """Attach each file's header; the header table is broadcast when it fits."""
    return join_small(lines, file_headers(lines), "file_name", "left")


def with_fields(df: DataFrame, text_col: str = "text", sep: str = ",") -> DataFrame:
    """Add ``fields`` (unquoted) and ``n_fields`` parsed once per line.

    The split runs inside a one-row generator: filters on the fields then
    stay above it instead of being pushed below with the split expression
    copied into them, so each line is split exactly once.
    """
    text = F.col(text_col)
    split = with_columns_once(df, {"_raw": raw_fields(text, sep)})
    return split.withColumns({"fields": fields_from_raw(text, F.col("_raw")),
                              "n_fields": F.size("_raw")}).drop("_raw")


def data_lines(lines: DataFrame, drop_header_copies: bool = True, sep: str = ",") -> DataFrame:
    """Lines that hold data: not line 1, not empty and, if asked, not a header copy.

    Adds ``entity``, ``text``, ``header``, ``fields`` (unquoted) and ``n_fields``.
    """
    df = with_clean_line(with_headers(lines)).filter((F.col("line_no") != 1) & (F.col("text") != ""))
    if drop_header_copies:
        df = df.filter(F.col("header").isNull() | (F.col("text") != F.col("header")))
    return with_fields(df, "text", sep)


def header_names(header: Column) -> Column:
    return csv_fields(header)


def line_bytes(line: Column) -> Column:
    """Bytes of a line in its file: UTF-8 length plus the newline."""
    return (F.octet_length(line) + 1).cast("bigint")
