"""Near-duplicate documents: bottom-k sketches find them, full sets confirm them.

1. One hash function maps each text's word shingles to numbers. The k smallest
   are its sketch.
2. Texts with equal shingle sets form classes; one member stands for each.
3. Inverted lists of the smallest sketch values bring similar texts together.
   Inside a list, the k smallest values of the union estimate the similarity,
   and texts that may be similar are tied into families.
4. Inside a family the full shingle sets decide each link.

Two texts above the threshold share one of the ``INDEXED`` smallest values but
for a chance of about (1 - similarity) ** INDEXED, and a family is a superset of
what is linked. A passage that very many texts share makes very long lists. Texts
in them are listed by the rarer values of their sketches instead, of which two
similar texts must share one, so the work grows with the texts and not with their
pairs. Only texts that consist mostly of common passages stay in long lists.

A list or family is cut into blocks, and every pair of blocks is a group of its
own, so group size is bounded and no link is lost. In each group only links that
connect something new are reported, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import components, saved
from shopflow.llm.frames import release_memory, text_batches
from shopflow.llm.words import Words, byte_codes, slices, space_separated
from shopflow.operators.joins import join_small

SKETCH = 64
INDEXED = 8
# How far the estimate may fall below the threshold (6 standard errors at 80 %).
MARGIN = 0.3
LIST_BLOCK = 1500
# Lists above this length hold a common passage and are replaced by lists of rarer values.
LONG_LIST = 30_000
# Shared values that are counted at once.
COLUMNS = 4096
FAMILY_BLOCK = 400_000
GROUP_ROWS = 2_000
GROUP_SHINGLES = 800_000
PADDING = np.uint64(2**64 - 1)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes per text; a shorter text is one shingle."""
    words = Words(texts, space_separated())
    hashes = words.hashes(byte_codes(lower=True))
    at, windows = words.windows(hashes, width)
    cuts = np.searchsorted(at, words.first)
    sets = [np.unique(windows[i:j]) for i, j in zip(cuts[:-1], cuts[1:])]
    counts = words.counts()
    for n in range(1, width):
        whole_at, whole = words.windows(hashes, n)
        for i in np.flatnonzero(counts == n):
            sets[i] = whole[np.searchsorted(whole_at, words.first[i])][None]
    return sets


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """(id, n, low, high, sketch): set size, set fingerprint and smallest hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), width)
                total = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                other = np.array([(s * s >> np.uint64(7)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(total), pa.array(other),
                     pa.array([s[:SKETCH].tobytes() for s in sets], pa.binary())], ["id", "n", "low", "high", "sketch"])
        release_memory()

    return docs.mapInArrow(run, "id long, n long, low long, high long, sketch binary")


def listed_values(classes: DataFrame, least: float) -> DataFrame:
    """(id, v): the inverted lists in which texts meet whose sketches share ``least`` of their values."""
    def values(rows: DataFrame, n: int) -> DataFrame:
        parts = F.array(*[F.substring("sketch", 8 * i + 1, 8) for i in range(n)])
        return rows.select("id", F.explode(parts).alias("raw")).where(F.length("raw") == 8).select("id", F.xxhash64("raw").alias("v"))

    def common(entries: DataFrame) -> DataFrame:
        return saved(entries.groupBy("v").count().where(F.col("count") > LONG_LIST).select("v"), "common")

    signs = classes.select(F.col("first").alias("id"), "sketch")
    entries = values(signs, INDEXED)
    long = common(entries)
    if long.isEmpty():
        return entries
    in_long = saved(join_small(entries, long, "v", "left_semi"), "long")
    whole = saved(values(signs.join(in_long.select("id").distinct(), "id", "left_semi"), SKETCH), "values")
    marked = join_small(whole, common(whole).withColumn("common", F.lit(True)), "v", "left")
    # With all values in one order, common ones last, two sketches that share s of n values share one of their first n - s + 1.
    first = F.col("n") - F.ceil(F.col("n") * least) + 1
    texts = marked.groupBy("id").agg(F.count("*").cast("int").alias("n"), F.sort_array(F.collect_list(F.when(F.col("common").isNull(), F.col("v")))).alias("rare"))
    texts = saved(texts.select("id", F.slice("rare", 1, first.cast("int")).alias("rare"), (F.size("rare") < first).alias("mostly_common")), "rare")
    rare = texts.select("id", F.explode("rare").alias("v")).select("id", F.xxhash64("v", F.lit("rare")).alias("v"))
    left = in_long.join(texts.where("mostly_common"), "id", "left_semi").select("id", "v")
    return join_small(entries, long, "v", "left_anti").select("id", "v").union(rare).union(left)


def in_blocks(rows: DataFrame, blocks: str) -> DataFrame:
    """Give a row of a large group to every pair of blocks that its own block is in."""
    own = F.pmod(F.xxhash64("id", F.lit(1)), F.col(blocks))
    return (rows.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
            .withColumn("pair", F.struct(F.least("_own", "_other").alias("i"), F.greatest("_own", "_other").alias("j")))
            .drop("_own", "_other"))


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of a sketch to others: the shared part of the k smallest values of the union."""
    both = np.sort(np.concatenate([np.broadcast_to(one, many.shape), many], axis=1), axis=1)
    same = (both[:, 1:] == both[:, :-1]) & (both[:, 1:] != PADDING)
    rank = np.arange(1, both.shape[1]) - np.cumsum(same, axis=1)
    union = (both != PADDING).sum(axis=1) - same.sum(axis=1)
    return (same & (rank < SKETCH)).sum(axis=1) / np.minimum(np.maximum(union, 1), SKETCH)


def shared_values(sketch: np.ndarray) -> np.ndarray:
    """How many sketch values each two rows have in common."""
    values, column, n = np.unique(sketch, return_inverse=True, return_counts=True)
    kept = (n > 1) & (values != PADDING)
    row, at = np.nonzero(kept[column.reshape(sketch.shape)])
    column = (np.cumsum(kept) - 1)[column.reshape(sketch.shape)[row, at]]
    common = np.zeros((len(sketch), len(sketch)), np.float32)
    for begin in range(0, int(kept.sum()), COLUMNS):
        own = (column >= begin) & (column < begin + COLUMNS)
        has = np.zeros((len(sketch), min(COLUMNS, int(kept.sum()) - begin)), np.float32)
        has[row[own], column[own] - begin] = 1
        common += has @ has.T
    return common


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect all that ``linked`` connects, found without testing settled pairs.

    ``linked(i, others)`` tells which of ``others`` row i is linked with. Rows
    reached so far are never compared with each other again.
    """
    links, left = [], np.arange(n)
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            i = queue.pop()
            hit = linked(i, left)
            links += [(i, j) for j in left[hit]]
            queue += list(left[hit])
            left = left[~hit]
    return links


def candidate_links(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["v", "i", "j"], kind="stable", ignore_index=True)
        sketch = np.full((len(rows), SKETCH), PADDING)
        for at, raw in enumerate(rows["sketch"]):
            values = np.frombuffer(raw, np.uint64)
            sketch[at, :len(values)] = values
        ids, key = rows["id"].to_numpy(), rows[["v", "i", "j"]].to_numpy()
        begins = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]).any(axis=1)])
        found = []
        for lo, hi in zip(begins, np.append(begins[1:], len(rows))):
            own = sketch[lo:hi]
            sizes = (own != PADDING).sum(axis=1)
            common = shared_values(own) if hi - lo > 8 else None

            def linked(i: int, others: np.ndarray) -> np.ndarray:
                maybe = np.ones(len(others), bool)
                if common is not None:
                    maybe = common[i, others] >= least * np.minimum(sizes[i], sizes[others])
                maybe[maybe] = estimate(own[i], own[others[maybe]]) >= least
                return maybe

            found += [(ids[lo + i], ids[lo + j]) for i, j in spanning_links(hi - lo, linked)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def confirmed_links(width: int, percent: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, family in rows.groupby(["family", "i", "j"]):
            batch = pa.RecordBatch.from_arrays([pa.array(family["text"], pa.string())], ["text"])
            sets = [s for part in slices(batch) for s in shingle_sets(part.column("text"), width)]
            sizes, ids = np.array([len(s) for s in sets]), family["id"].to_numpy()

            def linked(i: int, others: np.ndarray) -> np.ndarray:
                near = 100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])
                if near.any():
                    picked = [sets[j] for j in others[near]]
                    values = np.concatenate(picked)
                    at = np.minimum(np.searchsorted(sets[i], values), sizes[i] - 1)
                    begins = np.cumsum([0, *map(len, picked[:-1])])
                    common = np.add.reduceat((sets[i][at] == values).astype(np.int64), begins)
                    near[near] = 100 * common >= percent * (sizes[i] + sizes[others[near]] - common)
                return near

            found += [(ids[i], ids[j]) for i, j in spanning_links(len(ids), linked)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return run


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80, width: int = 5) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``docs``.

    Texts are linked when they share ``percent`` % of their distinct lower-cased
    ``width``-word shingles. ``component_id`` is the smallest key that links
    reach; ``kept`` marks the row that has this key. A text that is null or has
    no word has no shingle and is linked with nothing. A row without a key is
    kept and linked with nothing; rows that repeat a key share its answer.
    """
    texts = text_batches(docs).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signs = saved(sketches(texts, width), "sketches")
    usable = signs.where("id IS NOT NULL AND n > 0")
    classes = saved(usable.groupBy("n", "low", "high").agg(F.min("id").alias("first"), F.count("*").alias("size"),
                                                           F.min("sketch").alias("sketch")), "classes")

    entries = listed_values(classes, percent / 100 - MARGIN)
    # Lists with the same members say the same: one of them is enough.
    lists = (entries.groupBy("v").agg(F.count("*").alias("size"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"))
             .where("size > 1").groupBy("size", "members").agg(F.min("v").alias("v"))
             .select("v", F.ceil(F.col("size") / LIST_BLOCK).alias("blocks")))
    grouped = in_blocks(entries.join(lists, "v"), "blocks").select("v", "pair.i", "pair.j", "id")
    grouped = saved(grouped, "lists")
    groups = max(1, grouped.count() // GROUP_ROWS)
    candidates = (grouped.join(classes.select(F.col("first").alias("id"), "sketch"), "id")
                  .groupBy(F.pmod(F.xxhash64("v", "i", "j"), F.lit(groups)).alias("bucket"))
                  .applyInPandas(candidate_links(percent / 100 - MARGIN), "a long, b long"))

    families = components(candidates).withColumnRenamed("component", "family")
    families = families.join(classes.select(F.col("first").alias("id"), "n"), "id")
    sizes = families.groupBy("family").agg(F.sum("n").alias("total"))
    families = saved(families.join(sizes, "family").withColumn("blocks", F.ceil(F.col("total") / FAMILY_BLOCK)), "families")
    groups = max(1, (families.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0) // GROUP_SHINGLES)
    members = join_small(texts, families.select("id", "family", "blocks"), "id").dropDuplicates(["id"])
    links = (in_blocks(members, "blocks").select("family", "pair.i", "pair.j", "id", "text")
             .groupBy(F.pmod(F.xxhash64("family", "i", "j"), F.lit(groups)).alias("bucket"))
             .applyInPandas(confirmed_links(width, percent), "a long, b long"))

    reached = components(links).withColumnRenamed("id", "first")
    several = classes.join(reached, "first", "left").where("size > 1 OR component IS NOT NULL").select(
        "n", "low", "high", F.coalesce("component", "first").alias("component"))
    out = join_small(signs.select("id", "n", "low", "high"), saved(several, "classes"), ["n", "low", "high"], "left")
    component = F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id"))
    return out.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"),
                      F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))
