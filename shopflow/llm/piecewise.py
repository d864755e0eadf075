"""Document fingerprints that stay alike when a text is edited: context-triggered piecewise hashing.

A rolling hash of seven bytes ends a chunk wherever it is divisible by the
block size, so borders depend on nearby text alone and an edit changes only the
chunks it touches. One character per chunk makes a signature. A fingerprint
``block:fine:coarse`` holds the signatures at a block size that follows the
text's length, so that at most 64 chunks hold the whole text, and at twice that
size. Two
fingerprints are compared by edit distance where they share a block size.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.frames import text_batches, with_column_result
from shopflow.llm.words import byte_codes, mix, run_hashes

ROLLING = 7
LONGEST = 64
USUAL = 48
# The smallest block size is 2 ** SMALLEST bytes.
SMALLEST = 2
LEVELS = 60
# The same seven bytes end a chunk so many times in a text, so that repeated lines leave room for the rest.
REPEATS = 4
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
# Signatures without this many equal characters in a row come from unrelated texts.
COMMON_RUN = 4
SLICE_BYTES = 2 << 20
PAIRS_AT_ONCE = 1000
FOUND = "_piecewise"


def _least_level(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The block size, as a power of two, that cuts a text of this length into at most ``USUAL`` chunks on average."""
    return np.maximum(np.ceil(np.log2(np.maximum(ends - starts, 1) / USUAL)), SMALLEST).astype(np.int64)


def _borders(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where chunks may end, the level of each, and its text: it is a border at block sizes up to 2 ** level."""
    codes = byte_codes(lower=False)[data]
    rolled = codes.copy()
    for back in range(1, ROLLING):
        rolled[back:] += codes[:-back] * np.uint64(pow(0x2545F4914F6CDD1D, back, 1 << 64))
    rolled = mix(rolled)
    whole = (rolled & np.uint64((1 << SMALLEST) - 1)) == 0
    for i in range(ROLLING - 1):
        # The window would reach into the text before.
        whole[np.minimum(starts + i, ends)[starts + i < ends]] = False
    at = np.flatnonzero(whole)
    found = rolled[at] | np.uint64(1 << LEVELS)
    level = np.bitwise_count((found & (~found + np.uint64(1))) - np.uint64(1)).astype(np.int64)
    owner = np.searchsorted(ends, at, "right")
    kept = level >= _least_level(starts, ends)[owner]
    at, level, owner = at[kept], level[kept], owner[kept]
    order = np.lexsort((at, rolled[at], owner))
    new = (np.diff(rolled[at[order]], prepend=np.uint64(0)) != 0) | (np.diff(owner[order], prepend=-1) != 0)
    begin = np.flatnonzero(new)
    kept = np.zeros(len(at), bool)
    kept[order] = np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at)))) < REPEATS
    return at[kept] + 1, level[kept], owner[kept]


def _signatures(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, border: np.ndarray, owner: np.ndarray) -> list[str]:
    """One character per chunk, for texts cut at ``border``, which are sorted and belong to the texts ``owner``."""
    filled = np.flatnonzero(ends > starts)
    stop = np.concatenate([border, ends[filled]])
    text = np.concatenate([owner, filled])
    stop, kept = np.unique(stop, return_index=True)
    text = text[kept]
    begin = np.append(0, stop[:-1])
    first = np.diff(text, prepend=-1) != 0
    begin[first] = starts[text[first]]
    letters = ALPHABET[(run_hashes(codes, begin, stop) >> np.uint64(58)).astype(np.int64)].tobytes().decode()
    last = np.cumsum(np.bincount(text, minlength=len(starts)))
    return [letters[i:j] for i, j in zip([0, *last[:-1]], last)]


def _fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    starts, ends = offsets[:-1], offsets[1:]
    if not len(data):
        return [f"{1 << SMALLEST}::"] * len(starts)
    border, level, owner = _borders(data, starts, ends)
    counts = np.bincount(owner * (LEVELS + 1) + level, minlength=len(starts) * (LEVELS + 1)).reshape(len(starts), -1)
    at_least = counts[:, ::-1].cumsum(axis=1)[:, ::-1]
    # One chunk more than borders.
    chosen = np.maximum((at_least < LONGEST).argmax(axis=1), _least_level(starts, ends))
    codes = byte_codes(lower=False)[data]
    fine, coarse = (_signatures(codes, starts, ends, border[k], owner[k]) for k in (level >= chosen[owner], level > chosen[owner]))
    return [f"{1 << b}:{f}:{c}" for b, f, c in zip(chosen.tolist(), fine, coarse)]


def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of every whole text. Null counts as empty."""
    raw = texts.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)
    out, i = [], 0
    while i < len(raw):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        out += _fingerprints(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j
    return pa.array(out, pa.string())


def _numbers(signatures: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Signatures as rows of places in the alphabet, with their lengths."""
    place = np.full(256, LONGEST, np.uint8)
    place[ALPHABET] = np.arange(len(ALPHABET))
    joined = "".join(s.ljust(LONGEST) for s in signatures).encode()
    return place[np.frombuffer(joined, np.uint8)].reshape(-1, LONGEST), np.array([len(s) for s in signatures])


def signature_likeness(a: list[str], b: list[str]) -> np.ndarray:
    """1 less the edit distance (insertions and deletions) as a share of both lengths, for every pair.

    Pairs without ``COMMON_RUN`` equal characters in a row score 0.
    """
    x, x_length = _numbers(a)
    y, y_length = _numbers(b)
    rows = np.arange(len(a))
    # Longest common subsequence with one bit per character of x.
    places = np.zeros((len(a), LONGEST + 1), np.uint64)
    for i in range(LONGEST):
        places[rows, x[:, i]] |= np.uint64(1 << i)
    places[:, LONGEST] = 0
    open_bits = np.full(len(a), 2**64 - 1, np.uint64)
    runs = np.zeros((COMMON_RUN, len(a)), np.uint64)
    related = np.zeros(len(a), bool)
    for j in range(LONGEST):
        match = places[rows, y[:, j]]
        used = open_bits & match
        open_bits = (open_bits + used) | (open_bits - used)
        # runs[k]: where x ends a run of k + 1 characters equal to the last ones of y.
        runs = np.vstack([match[None], (runs[:-1] << np.uint64(1)) & match])
        related |= runs[-1] != 0
    common = np.bitwise_count(~open_bits)
    return np.where(related, 2 * common / np.maximum(x_length + y_length, 1), 0.0)


def likeness(a: list[str | None], b: list[str | None]) -> np.ndarray:
    """How alike the fingerprints of every pair are, from 0 to 1.

    Equal ones score 1. Others are compared at each block size that both have,
    and the better result counts; without a common block size it is 0.
    """
    out = np.array([float(p is not None and p == q) for p, q in zip(a, b)])
    pairs, left, right = [], [], []
    for i in np.flatnonzero(out == 0).tolist():
        if a[i] is None or b[i] is None:
            continue
        (p, *mine), (q, *others) = a[i].split(":"), b[i].split(":")
        blocks = {int(q) << k: s for k, s in enumerate(others)}
        for k, signature in enumerate(mine):
            other = blocks.get(int(p) << k)
            if other is not None:
                pairs.append(i)
                left.append(signature)
                right.append(other)
    for i in range(0, len(pairs), PAIRS_AT_ONCE):
        j = i + PAIRS_AT_ONCE
        np.maximum.at(out, pairs[i:j], signature_likeness(left[i:j], right[i:j]))
    return out


def with_fingerprints(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps a text column to the name of its fingerprint.

    Every whole text is read. Equal texts have equal fingerprints, and a null or
    empty text has one without signatures. Other columns and repeated rows stay.
    """
    names = list(columns.values())

    def run(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([fingerprints(texts.field(i)) for i in range(len(names))], names)

    texts = F.struct(*[F.col(f"`{text}`").alias(f"t{i}") for i, text in enumerate(columns)])
    result = T.StructType([T.StructField(name, T.StringType()) for name in names])
    return _unpacked(with_column_result(text_batches(df), texts, FOUND, result, run, drop=[*columns, *names]))


def with_likeness(df: DataFrame, pairs: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add how alike two fingerprint columns are, from 0 to 1; a null fingerprint is like nothing.

    ``pairs`` maps the name of a new column to the two that it compares.
    """
    names = list(pairs)

    def run(found: pa.Array) -> pa.Array:
        sides = [found.field(i).to_pylist() for i in range(2 * len(names))]
        return pa.StructArray.from_arrays([pa.array(likeness(a, b)) for a, b in zip(sides[::2], sides[1::2])], names)

    both = F.struct(*[F.col(f"`{c}`").alias(f"p{i}") for i, c in enumerate(c for pair in pairs.values() for c in pair)])
    result = T.StructType([T.StructField(name, T.DoubleType()) for name in names])
    return _unpacked(with_column_result(df, both, FOUND, result, run, drop=names))


def _unpacked(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c != FOUND], f"{FOUND}.*")
