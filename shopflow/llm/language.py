"""Language of whole texts and of the spans inside mixed-language texts.

Each word gets a score per language from the character trigrams it holds. The
script of a word first narrows the languages that can apply. Viterbi decoding
with a penalty per switch then labels every word, so short ambiguous words
follow their neighbours and a longer foreign passage becomes a span of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.frames import text_batches, with_text_result
from shopflow.llm.words import slices

BUCKETS = 1 << 16
# Training texts per language; more hardly move the trigram statistics.
SAMPLE_TEXTS = 4000
SWITCH_PENALTY = 12.0
SCORING_BYTES = 1 << 20
DECODING_BYTES = 6 << 20
UNKNOWN = "und"

# First code point of each script block; a block ends where the next begins.
SCRIPTS = [("latin", 0x0000), ("greek", 0x0370), ("cyrillic", 0x0400), ("armenian", 0x0530), ("hebrew", 0x0590),
           ("arabic", 0x0600), ("indic", 0x0900), ("thai_lao", 0x0E00), ("tibetan_burmese", 0x0F00),
           ("georgian", 0x10A0), ("hangul", 0x1100), ("ethiopic", 0x1200), ("other", 0x13A0), ("latin", 0x1E00),
           ("greek", 0x1F00), ("other", 0x2000), ("kana", 0x3040), ("hangul", 0x3130), ("han", 0x3190),
           ("other", 0xA4D0), ("hangul", 0xAC00), ("han", 0xF900), ("other", 0xFB00), ("han", 0x20000)]
SCRIPT_NAMES = sorted({name for name, _ in SCRIPTS})

RESULT = T.StructType([
    T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
        T.StructField("lang", T.StringType())])))])


@dataclass
class LanguageModel:
    """Log probability of each trigram bucket per language, and the languages written in each script."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


@lru_cache(maxsize=1)
def script_of_letter() -> np.ndarray:
    """Script number from 1 per code point; 0 where it is no letter."""
    table = np.zeros(0x110000, np.uint8)
    borders = [start for _, start in SCRIPTS] + [0x110000]
    for (name, start), end in zip(SCRIPTS, borders[1:]):
        table[start:end] = SCRIPT_NAMES.index(name) + 1
    table[[not chr(i).isalpha() for i in range(0x110000)]] = 0
    return table


class LetterWords:
    """Runs of letters in some texts, with the trigram bucket of every letter."""

    def __init__(self, texts: pa.Array):
        texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
        points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32)
        offsets = np.concatenate([[0], np.cumsum(pc.utf8_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
        script = script_of_letter()[points]
        letter = np.concatenate([[False], script > 0, [False]])
        edge = np.zeros(len(letter) - 1, bool)
        edge[offsets] = True
        self.starts = np.flatnonzero(letter[1:] & (~letter[:-1] | edge))
        self.ends = np.flatnonzero(letter[:-1] & (~letter[1:] | edge))
        self.lengths = self.ends - self.starts
        self.first = np.searchsorted(self.starts, offsets)
        self.positions = self.starts - np.repeat(offsets[:-1], np.diff(self.first))
        self.script = script[self.starts]
        at = np.flatnonzero(script)
        depth = np.arange(len(at)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths)
        back = [np.where(depth >= k, points[at - k * (depth >= k)], 0).astype(np.uint64) for k in (0, 1, 2)]
        h = (back[0] * np.uint64(0x9E3779B1) + back[1] * np.uint64(0x85EBCA77) * np.uint64(3)
             + back[2] * np.uint64(0xC2B2AE3D) * np.uint64(7))
        self.buckets = ((h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(48)).astype(np.int64)


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit trigram statistics on about ``sample_texts`` texts of each language.

    Rows with a null text or language teach nothing. Without any labelled row
    the model knows no language and calls every text ``und``. What reaches the
    driver is one number per language and trigram bucket.
    """
    rows = text_batches(labelled).select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPT_NAMES) + 1, 0), bool))
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col("lang") == name, F.lit(min(1.0, sample_texts / n))).otherwise(share)
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, size=SCORING_BYTES):
                names = part.column("lang")
                for name in names.unique().to_pylist():
                    words = LetterWords(part.filter(pc.equal(names, name)).column("text"))
                    n = np.bincount(words.buckets, minlength=BUCKETS)
                    s = np.bincount(words.script, weights=words.lengths, minlength=len(SCRIPT_NAMES) + 1).astype(np.int64)
                    both = np.concatenate([n, s])
                    at = np.flatnonzero(both)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(both[at])],
                                                     ["lang", "bucket", "n"])

    counts = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((BUCKETS + len(SCRIPT_NAMES) + 1, len(languages)))
    table[counts["bucket"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    trigrams, scripts = table[:BUCKETS], table[BUCKETS:]
    smooth = trigrams + 0.1
    weights = np.log(smooth / smooth.sum(axis=0)).astype(np.float32)
    return LanguageModel(languages, weights, scripts > 0.001 * np.maximum(scripts.sum(axis=0), 1))


def word_scores(words: LetterWords, model: LanguageModel) -> np.ndarray:
    """Score per word and language; languages not written in the word's script fall far behind."""
    if not len(words.starts):
        return np.zeros((0, len(model.languages)), np.float32)
    begins = np.cumsum(words.lengths) - words.lengths
    scores = np.stack([np.add.reduceat(np.ascontiguousarray(w)[words.buckets], begins) for w in model.weights.T], axis=1)
    possible = model.scripts[words.script]
    possible |= ~possible.any(axis=1, keepdims=True)
    return np.where(possible, scores, scores - np.float32(1000))


def decode(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best language number per word of every text, all texts stepped through together."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begin = first[:-1][order]
    active = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), "left")
    best = np.zeros((len(counts), scores.shape[1]), np.float32)
    stays, jumps = np.ones(scores.shape, bool), np.zeros(len(scores), np.int16)
    for t, k in enumerate(active):
        rows, now = begin[:k] + t, best[:k]
        top = now.argmax(axis=1)
        switch = now[np.arange(k), top][:, None] - np.float32(penalty)
        stays[rows], jumps[rows] = now >= switch, top
        best[:k] = np.maximum(now, switch) + scores[rows]
    label, state = np.zeros(len(scores), np.int16), best.argmax(axis=1)
    for t in range(len(active) - 1, -1, -1):
        rows, now = begin[:active[t]] + t, state[:active[t]]
        label[rows] = now
        state[:active[t]] = np.where(stays[rows, now], now, jumps[rows])
    return label


def label_texts(texts: pa.Array, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> list[pa.Array]:
    """Language, its share of the letters, and spans in code points, per text."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    parts, scored = [], [np.zeros((0, max(1, len(model.languages))), np.float32)]
    for part in slices(batch, size=SCORING_BYTES) if model.languages else ():
        words = LetterWords(part.column("text"))
        scored.append(word_scores(words, model))
        words.buckets = None
        parts.append(words)
    scores = np.concatenate(scored)
    counts = np.concatenate([np.diff(p.first) for p in parts]) if parts else np.zeros(len(texts), np.int64)
    first = np.concatenate([[0], np.cumsum(counts)])
    label = decode(scores, first, penalty)
    join = lambda name: np.concatenate([getattr(p, name) for p in parts]) if parts else np.zeros(0, np.int64)
    lengths, starts = join("lengths"), join("positions")
    text = np.repeat(np.arange(len(texts)), counts)
    letters = np.bincount(text * scores.shape[1] + label, weights=lengths, minlength=len(texts) * scores.shape[1])
    letters = letters.reshape(len(texts), -1)
    total, top = letters.sum(axis=1), letters.argmax(axis=1)
    names = np.array([*model.languages, UNKNOWN], object)
    lang = names[np.where(total > 0, top, len(names) - 1)]
    score = letters.max(axis=1, initial=0) / np.maximum(total, 1)
    new = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(label, prepend=-1)) if len(text) else np.zeros(0, np.int64)
    last = np.append(new[1:], len(text)) - 1 if len(new) else new
    spans = pa.StructArray.from_arrays([pa.array(starts[new]), pa.array((starts + lengths)[last]),
                                        pa.array(names[label[new]], pa.string())], ["start", "end", "lang"])
    offsets = np.searchsorted(text[new], np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.array(lang, pa.string()), pa.array(score), pa.ListArray.from_arrays(pa.array(offsets), spans)]


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", result: str = "language",
             penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Add ``result``: language, its share of the letters (0 to 1) and the spans.

    A text that is null, empty or without a letter is ``und`` with score 0 and
    no span. Texts are read whole, each row on its own, so repeated rows get
    the same answer. A column already named ``result`` is replaced.
    """
    return with_text_result(docs, text, result, RESULT, lambda texts: label_texts(texts, model, penalty), DECODING_BYTES)
