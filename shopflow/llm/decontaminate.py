"""Benchmark passages inside training documents.

Every run of ``width`` words of a benchmark item is a window; an item of fewer
words is one window. The windows' hashes go to all executors, and each
document's own windows are looked up while it is read. A hit counts only if
the words themselves agree. The hash set is sent in parts of bounded size, one
pass over the rows for each, so a large benchmark works as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.frames import with_text_result
from shopflow.llm.words import Words, byte_codes, letters_and_digits

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WIDTH = 10
# Windows sent to the executors at once (about 100 bytes each).
SET_WINDOWS = 500_000
FILTER_BITS = 20

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("word", "word_end", "start", "end")]))),
    T.StructField("items", T.ArrayType(T.StringType()))])


def normal_words(text: Column) -> Column:
    """Lower-cased (A-Z) words of ASCII letters, digits and non-ASCII characters."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def item_windows(items: DataFrame, key: str = "item_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """(window, n, items): each distinct window, its number of words and the ids of its items.

    Items without an id or without words have no window.
    """
    words = items.select(F.col(key).cast("string").alias("item"), normal_words(F.col(text)).alias("w")).where("item IS NOT NULL AND size(w) > 0")
    at = F.sequence(F.lit(1), F.greatest(F.size("w") - width + 1, F.lit(1)))
    windows = words.select("item", F.explode(F.transform(at, lambda i: F.array_join(F.slice("w", i, width), " "))).alias("window"))
    return windows.groupBy("window").agg(F.size(F.split(F.col("window"), " ")).alias("n"), F.collect_set("item").alias("items"))


class WindowSet:
    """Benchmark windows looked up by hash, per number of words."""

    def __init__(self, rows: list[T.Row]):
        self.by_length = {}
        for n in sorted({r["n"] for r in rows}):
            own = [r for r in rows if r["n"] == n]
            words = Words(pa.array([r["window"] for r in own]), letters_and_digits())
            hashes = words.windows(words.hashes(byte_codes(lower=True)), n)[1]
            order = np.argsort(hashes)
            quick = np.zeros(1 << FILTER_BITS, bool)
            quick[hashes >> np.uint64(64 - FILTER_BITS)] = True
            self.by_length[n] = (hashes[order], [own[i]["window"].encode() for i in order], [own[i]["items"] for i in order], quick)

    def find(self, words: Words) -> list[tuple[int, int, list[str]]]:
        """(first word, end, item ids) of every window that occurs."""
        found = []
        hashes = words.hashes(byte_codes(lower=True))
        for n, (known, texts, items, quick) in self.by_length.items():
            at, windows = words.windows(hashes, n)
            maybe = np.flatnonzero(quick[windows >> np.uint64(64 - FILTER_BITS)])
            lo, hi = (np.searchsorted(known, windows[maybe], side) for side in ("left", "right"))
            for k in np.flatnonzero(hi > lo):
                i = int(at[maybe[k]])
                own = b" ".join(words.word(j) for j in range(i, i + n)).lower()
                found += [(i, i + n, items[j]) for j in range(lo[k], hi[k]) if texts[j] == own]
        return sorted(found, key=lambda x: x[:2])


def find_hits(texts: pa.Array, windows: WindowSet) -> list[pa.Array]:
    """Per text: number of words, merged spans of hit words, and the items found."""
    words = Words(texts, letters_and_digits())
    spans, items = [[] for _ in range(len(texts))], [set() for _ in range(len(texts))]
    for lo, hi, ids in windows.find(words):
        t = int(np.searchsorted(words.first, lo, "right")) - 1
        items[t].update(ids)
        if spans[t] and lo <= spans[t][-1][1]:
            spans[t][-1][1] = max(spans[t][-1][1], hi)
        else:
            spans[t].append([lo, hi])
    for t in (t for t, own in enumerate(spans) if own):
        # Code points before each byte of the text, to give positions as characters.
        begin, first = words.offsets[t], words.first[t]
        points = np.concatenate([[0], np.cumsum((words.data[begin:words.offsets[t + 1]] & 0xC0) != 0x80)])
        spans[t] = [{"word": lo - first, "word_end": hi - first, "start": points[words.starts[lo] - begin],
                     "end": points[words.ends[hi - 1] - begin]} for lo, hi in spans[t]]
    span = pa.list_(pa.struct([(name, pa.int64()) for name in ("word", "word_end", "start", "end")]))
    return [pa.array(words.counts().astype(np.int64)), pa.array(spans, span), pa.array([sorted(x) for x in items], pa.list_(pa.string()))]


def find_contamination(docs: DataFrame, windows: DataFrame, text: str = "text", result: str = "hits") -> DataFrame:
    """Add ``result``: n_words, spans of hit words and the sorted ids of the items found.

    Spans give word numbers (``word`` to ``word_end``) and characters (``start``
    to ``end``), ends exclusive. A null or empty text has no word and no hit.
    Every row is judged by itself, so repeated rows get equal answers; without
    any window nothing is hit. A column already named ``result`` is replaced.
    """
    parts = max(1, -(-windows.count() // SET_WINDOWS))
    found = []
    for i in range(parts):
        known = WindowSet(windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == i).collect())
        name = f"_{result}_{i}"
        docs = with_text_result(docs, text, name, HITS, lambda texts, known=known: find_hits(texts, known))
        found.append(name)
    spans = F.array_sort(F.flatten(F.array(*[F.col(f"{n}.spans") for n in found])))
    items = F.array_sort(F.array_distinct(F.flatten(F.array(*[F.col(f"{n}.items") for n in found]))))
    return docs.withColumn(result, F.struct(F.col(f"{found[0]}.n_words").alias("n_words"), spans.alias("spans"),
                                            items.alias("items"))).drop(*found)


def hit_words(spans: Column) -> Column:
    """Number of words inside any span."""
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n"))
    return F.aggregate(spans, start, lambda done, s: F.struct(
        F.greatest(done["end"], s["word_end"]).alias("end"),
        (done["n"] + F.greatest(s["word_end"] - F.greatest(done["end"], s["word"]), F.lit(0))).alias("n")), lambda done: done["n"])


def without_spans(text: Column, spans: Column) -> Column:
    """The text with its spans of hit words cut out."""
    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit("").alias("text"))
    piece = lambda begin, end: F.substring(text, (begin + 1).cast("int"), F.greatest(end - begin, F.lit(0)).cast("int"))
    return F.aggregate(spans, start, lambda done, s: F.struct(
        F.greatest(done["end"], s["end"]).alias("end"), F.concat(done["text"], piece(done["end"], s["start"])).alias("text")),
        lambda done: F.concat(done["text"], piece(done["end"], F.length(text).cast("bigint"))))
