"""Cut passages that occur more than once in a corpus.

A repeat is a run of at least ``least`` words that also starts at another place.
Every such run holds a whole block when texts are cut into blocks of half that
length. So all blocks are indexed by hash, every rolling window of block length
probes the index, and each hit is extended: the runs of ``least`` words around it
are counted over the corpus. Those that occur twice or more join up to the
maximal repeats.

The index is a Bloom filter of bounded size that goes to every executor. It only
saves work: where it is wrong or full, more runs are counted than needed, and
the counts decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import saved
from shopflow.llm.frames import text_batches
from shopflow.llm.words import Words, byte_codes, mix, slices, space_separated
from shopflow.operators.joins import join_small

LEAST = 35
# The filter has one 64-bit word per two blocks, within these powers of two (32 MB at most, twice).
FILTER_POWERS = (10, 22)
SEGMENTS = 64


def bit_masks(hashes: np.ndarray) -> np.ndarray:
    """Four of 64 bits per hash."""
    bits = [np.uint64(1) << (hashes >> np.uint64(k) & np.uint64(63)) for k in (0, 6, 12, 18)]
    return bits[0] | bits[1] | bits[2] | bits[3]


def contains(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    masks = bit_masks(hashes)
    return table[hashes >> np.uint64(65 - len(table).bit_length())] & masks == masks


class Runs:
    """Words of some texts with the hashes of their windows."""

    def __init__(self, texts: pa.Array):
        self.words = Words(texts, space_separated())
        self.hashes = self.words.hashes(byte_codes(lower=False))
        self.inside = np.arange(len(self.words)) - np.repeat(self.words.first[:-1], self.words.counts())

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, hash and whether it is a reference block, for every window of ``size`` words."""
        at, hashes = self.words.windows(self.hashes, size)
        return at, hashes, self.inside[at] % size == 0


def per_slice(function: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield function(part)
    return run


def block_filters(texts: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Bloom filters of all reference blocks and of those that are at two places."""

    def blocks(part: pa.RecordBatch) -> pa.RecordBatch:
        _, hashes, reference = Runs(part.column("text")).windows(size)
        return pa.RecordBatch.from_arrays([pa.array(hashes[reference].view(np.int64))], ["h"])

    found = texts.select("text").mapInArrow(per_slice(blocks), "h long").groupBy("h").agg((F.count("*") > 1).alias("twice"))
    found = saved(found, "blocks")
    low, high = FILTER_POWERS
    power = min(max((found.count() // 2).bit_length(), low), high)
    words = (1 << power) // SEGMENTS

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = {}
        for batch in batches:
            hashes = batch.column("h").to_numpy().view(np.uint64)
            twice = batch.column("twice").to_numpy(zero_copy_only=False)
            place, masks = (hashes >> np.uint64(64 - power)).astype(np.int64), bit_masks(hashes)
            for segment in np.unique(place // words):
                own = place // words == segment
                both = tables.setdefault(int(segment), np.zeros((2, words), np.uint64))
                np.bitwise_or.at(both[0], place[own] % words, masks[own])
                np.bitwise_or.at(both[1], place[own & twice] % words, masks[own & twice])
        yield pa.RecordBatch.from_arrays([pa.array(list(tables), pa.int64()), pa.array([t.tobytes() for t in tables.values()], pa.binary())],
                                         ["segment", "bits"])

    segment = F.shiftrightunsigned("h", 58)
    filters = np.zeros((2, SEGMENTS, words), np.uint64)
    for row in found.repartition(SEGMENTS, segment).mapInArrow(fill, "segment long, bits binary").collect():
        filters[:, row["segment"]] = np.frombuffer(row["bits"], np.uint64).reshape(2, words)
    return filters[0].ravel(), filters[1].ravel()


def candidate_runs(texts: DataFrame, least: int) -> DataFrame:
    """(id, at, h): start and hash of every run of ``least`` words around a block hit."""
    size = (least + 1) // 2
    filters = texts.sparkSession.sparkContext.broadcast(block_filters(texts, size))

    def probe(part: pa.RecordBatch) -> pa.RecordBatch:
        once, twice = filters.value
        runs = Runs(part.column("text"))
        at, hashes, reference = runs.windows(size)
        # A reference block always finds itself, so it must be there twice.
        hit = np.where(reference, contains(twice, hashes), contains(once, hashes))
        near = np.zeros(len(runs.words) + 1, np.int32)
        np.add.at(near, np.maximum(at[hit] - (least - size), 0), 1)
        np.add.at(near, at[hit] + 1, -1)
        begin, long_hashes, _ = runs.windows(least)
        picked = np.cumsum(near)[begin] > 0
        begin = begin[picked]
        ids = part.column("id").take(pa.array(runs.words.text_of()[begin]))
        return pa.RecordBatch.from_arrays([ids, pa.array(runs.inside[begin].astype(np.int32)), pa.array(long_hashes[picked].view(np.int64))],
                                          ["id", "at", "h"])

    return texts.mapInArrow(per_slice(probe), "id long, at int, h long")


def whole_copies(texts: DataFrame, least: int) -> DataFrame:
    """(id, first) of texts of ``least`` words or more whose words are all the same as another text's."""

    def sign(part: pa.RecordBatch) -> pa.RecordBatch:
        runs = Runs(part.column("text"))
        starts, ends = runs.words.first[:-1], runs.words.first[1:]
        total = np.concatenate([[0], np.cumsum(mix(runs.hashes + runs.inside.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), dtype=np.uint64)]).astype(np.uint64)
        other = np.concatenate([[0], np.cumsum(mix(runs.hashes ^ (runs.inside.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F))), dtype=np.uint64)]).astype(np.uint64)
        return pa.RecordBatch.from_arrays([part.column("id"), pa.array(ends - starts), pa.array((total[ends] - total[starts]).view(np.int64)),
                                           pa.array((other[ends] - other[starts]).view(np.int64))], ["id", "n", "low", "high"])

    signs = saved(texts.mapInArrow(per_slice(sign), "id long, n long, low long, high long").where(F.col("n") >= least), "signs")
    classes = signs.groupBy("n", "low", "high").agg(F.min("id").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    return saved(join_small(signs, saved(classes, "classes"), ["n", "low", "high"]).select("id", "first"), "copies")


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = LEAST) -> DataFrame:
    """(key, n_words, n_removed, text): every text without its repeated passages.

    A word goes if a run of ``least`` words around it also starts anywhere else,
    in the same text or another. All copies go, none is spared. What stays is
    joined by single spaces. A null text has no words. Rows that repeat a key
    count as one text, and rows without a key are compared with nothing.
    """
    rows = text_batches(docs).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    texts = rows.where("id IS NOT NULL AND text IS NOT NULL")
    copies = whole_copies(texts, least)
    # One text stands for all that are the same; that all of them go is settled.
    single = join_small(texts, copies.where("id <> first").select("id"), "id", "left_anti")
    runs = saved(candidate_runs(single, least), "runs")
    again = runs.groupBy("h").agg(F.count("*").alias("n")).where("n > 1").select("h")
    hits = runs.join(again, "h").groupBy("id").agg(F.collect_list("at").alias("at"))

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at in batch.column("at"):
                at = np.unique(at.values.to_numpy())
                new = np.flatnonzero(np.diff(at, prepend=-least - 1) > least)
                found.append(np.stack([at[new], at[np.append(new[1:], len(at)) - 1] + least]).astype(np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "ranges"])

    whole = copies.select("id", F.lit(np.array([[0], [2**31 - 1]], np.int32).tobytes()).alias("ranges"))
    cuts = join_small(hits.mapInArrow(ranges, "id long, ranges binary"), copies.select("id"), "id", "left_anti").union(whole.distinct())

    def cut(part: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(part.column("text"), space_separated())
        covered = np.zeros(len(words) + 1, np.int32)
        for i, raw in enumerate(part.column("ranges").to_pylist()):
            if raw:
                lo, hi = words.first[i:i + 2]
                begin, end = np.minimum(np.frombuffer(raw, np.int32).reshape(2, -1).astype(np.int64) + lo, hi)
                np.add.at(covered, begin, 1)
                np.add.at(covered, end, -1)
        kept = np.cumsum(covered[:-1]) == 0
        removed = np.concatenate([[0], np.cumsum(~kept)])[words.first]
        at = np.flatnonzero(kept)
        text_of = words.text_of()[at]
        more = np.append(text_of[1:] == text_of[:-1], False) if len(at) else np.zeros(0, bool)
        size = words.ends[at] - words.starts[at]
        place = np.concatenate([[0], np.cumsum(size + more)])
        out = np.full(place[-1], 0x20, np.uint8)
        step = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
        out[np.repeat(place[:-1], size) + step] = words.data[np.repeat(words.starts[at], size) + step]
        offsets = place[np.searchsorted(text_of, np.arange(len(part) + 1))].astype(np.int32)
        left = pa.Array.from_buffers(pa.string(), len(part), [None, pa.py_buffer(offsets), pa.py_buffer(out)])
        return pa.RecordBatch.from_arrays([part.column("id"), pa.array(words.counts().astype(np.int64)), pa.array(np.diff(removed).astype(np.int64)), left],
                                          [key, "n_words", "n_removed", "text"])

    return join_small(rows, saved(cuts, "cuts"), "id", "left").select("id", "text", "ranges").mapInArrow(
        per_slice(cut), f"`{key}` long, n_words long, n_removed long, text string")
