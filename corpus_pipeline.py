"""A training corpus from raw documents: five stages, each writing what the next one reads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import decontaminate, jobs, language, mixing, near_copies, tokens
from shopflow.operators.joins import join_small
from shopflow.session import work_path
from shopflow.sources.tables import read_table

# Smallest share of the letters that the main language must have.
MAIN_LANGUAGE = 0.35


def free_name(docs: DataFrame, name: str) -> str:
    """``name`` with as many underscores in front as no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name = f"_{name}"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters or without a main language.

    Null, empty and blank texts have no letters and go. Repeated rows share one
    verdict. Of an empty table nothing is learned and nothing is left.
    """
    model, found = language.train(docs), free_name(docs, "language_found")
    judged = language.identify(docs, model, result=found)
    kept = (F.col(f"{found}.lang") != language.UNKNOWN) & (F.col(f"{found}.score") >= MAIN_LANGUAGE)
    return judged.where(kept).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group that shares 80 % of its shingles.

    Rows are compared, not ids: of repeated rows one stays, and different texts
    with the same id both do. The first row of a group stays. Texts without
    words are like nothing, so all of them stay.
    """
    row = free_name(docs, "row_number")
    # A row's number follows from the files it is read from, so both readings agree.
    rows = docs.withColumn(row, F.monotonically_increasing_id())
    copies = near_copies.near_duplicates(rows, key=row, percent=80).where("NOT kept").select(row)
    return join_small(rows, copies, row, "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item.

    Null and empty texts hold none and stay, and each of repeated rows is judged
    by itself. Without benchmark items every document stays.
    """
    windows, found = decontaminate.item_windows(read_table(spark, tables_dir, "benchmark")), free_name(docs, "hits_found")
    judged = decontaminate.find_contamination(docs, windows, result=found)
    return judged.where(F.size(f"{found}.spans") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the words.

    Documents without words stay once; a null source is a source of its own.
    Ties between equally long documents go by a hash of the id. Rows that repeat
    an id are taken equally often.
    """
    copies, copy = free_name(docs, "copies_taken"), free_name(docs, "copy_number")
    mixed = mixing.mix(docs, jobs.SOURCE_WEIGHTS, jobs.MIX_SHARE)
    changed = mixed.where("copies <> 1").groupBy("doc_id").agg(F.max("copies").alias(copies))
    rows = join_small(docs, changed, "doc_id", "left")
    times = F.array_repeat(F.lit(0), F.coalesce(copies, F.lit(1)))
    return rows.withColumn(copy, F.explode(times)).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the corpus as token shards and return every document's ids from them.

    Documents follow each other by id, rows without one first and rows that
    repeat one by text. A null or empty text is its end id alone.
    """
    path = work_path(spark, "token_shards")
    tokens.write_shards(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER), jobs.END_ID)
    return tokens.read_documents(spark, path).withColumnRenamed("key", "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("source_mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, f"corpus_{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
