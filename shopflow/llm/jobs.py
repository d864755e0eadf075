"""Corpus jobs: each applies one operator to a whole table of a dataset folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import decontaminate, language, mixing, near_copies, neighbours, ngrams, personal_data, repeats, tokens, url_rules, whitening
from shopflow.session import work_path
from shopflow.sources.tables import read_table


def hash_part(key: str, parts: int):
    """A stable part number of a row, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string")) % parts


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(hash_part("doc_id", 4) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return near_copies.near_duplicates(docs, percent=85)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie in a ten-word passage of a benchmark item."""
    windows = decontaminate.item_windows(read_table(spark, tables_dir, "benchmark"))
    found = decontaminate.find_contamination(read_table(spark, tables_dir, "documents").select("doc_id", "text"), windows)
    hit = decontaminate.hit_words(F.col("hits.spans"))
    return found.select("doc_id", "hits.n_words", hit.alias("n_hit"), F.size("hits.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of the corpus takes."""
    mixed = mixing.mix(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def token_shards(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document into token shards and describe what the shards hold."""
    path = work_path(spark, "token_shards")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    tokens.write_shards(read_table(spark, tables_dir, "documents"), path, tokenizer, END_ID)
    return tokens.read_documents(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


# Longest fitting rule first decides; hosts cover their subdomains.
URL_RULES = (
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by url rules and host reputation."""
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    left = repeats.cut_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    held_out = F.coalesce(hash_part("doc_id", 7) == 2, F.lit(False))
    scored = ngrams.score(read_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn(docs))
    count = lambda kind: F.size(F.filter("personal.base", lambda s: s.startswith(f"{kind}:"))).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(F.array_join("personal.base", ","), 256).alias("base_sha256"),
                        F.array_join("personal.all", ",").alias("spans"))


WHITENED_SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the four leading directions of all distinct embeddings, one row per direction."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    if model is None:
        return spark.createDataFrame([], WHITENED_SCHEMA)
    shares = F.array(*[F.lit(float(v / model.total)) for v in model.values]).cast("array<double>")
    rows = whitening.whiten(vectors, model).where("white IS NOT NULL")
    rows = rows.select("vec_id", "white.deviation", F.posexplode("white.components").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(shares, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))
