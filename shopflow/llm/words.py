"""Words and word windows of many texts at once, as numpy arrays.

A text column of an Arrow batch is one byte buffer. Word borders, 64-bit word
hashes and hashes of every run of ``w`` consecutive words are computed on that
buffer without a Python object per word. Batches are cut into slices of a few
megabytes of text, so memory follows the slice or, at worst, one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
BLOCK_BYTES = 1 << 20

_BASE = 0x5851F42D4C957F2D
_powers = {"n": 0}


def space_separated() -> np.ndarray:
    """Bytes that belong to words when words are runs without ASCII white space."""
    word = np.ones(256, bool)
    word[[0x20, *range(0x09, 0x0E)]] = False
    return word


def letters_and_digits() -> np.ndarray:
    """Bytes of words that hold ASCII letters, ASCII digits and any non-ASCII character."""
    word = np.zeros(256, bool)
    for lo, hi in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        word[lo:hi + 1] = True
    return word


def byte_codes(lower: bool) -> np.ndarray:
    """A fixed random 64-bit code per byte; with ``lower``, A-Z share the codes of a-z."""
    codes = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if lower:
        codes[0x41:0x5B] = codes[0x61:0x7B]
    return codes


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if _powers["n"] < n:
        size = max(n, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
        _powers["n"] = size
    return _powers["up"], _powers["down"]


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of codes[start:end] for every pair: a polynomial in the code values."""
    up, down = _power_tables(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts])


class Words:
    """The words of a slice of texts.

    ``first`` holds, per text, the index of its first word, and ``offsets`` its
    first byte, plus one closing entry each; ``starts`` and ``ends`` are byte
    positions in ``data``.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray):
        self.offsets, self.data = offsets, _ = text_bytes(texts)
        word = word_bytes[self.data]
        edge = np.zeros(len(word) + 1, bool)
        edge[offsets] = True
        edge[0] = edge[-1] = True
        before = np.concatenate([[False], word])
        after = np.concatenate([word, [False]])
        # A border between bytes i-1 and i, where a word begins or ends.
        self.starts = np.flatnonzero(after & (~before | edge))
        self.ends = np.flatnonzero(before & (~after | edge))
        self.first = np.searchsorted(self.starts, offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, codes: np.ndarray) -> np.ndarray:
        """One 64-bit hash per word."""
        out = np.empty(len(self), np.uint64)
        i = 0
        while i < len(out):
            lo = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, lo + BLOCK_BYTES, "right")))
            out[i:j] = run_hashes(codes[self.data[lo:self.ends[j - 1]]], self.starts[i:j] - lo, self.ends[i:j] - lo)
            i = j
        return out

    def windows(self, hashes: np.ndarray, w: int) -> tuple[np.ndarray, np.ndarray]:
        """Start index and hash of every run of ``w`` words inside one text."""
        last = np.repeat(self.first[1:] - w, self.counts())
        at = np.flatnonzero(np.arange(len(self)) <= last)
        return at, run_hashes(hashes, at, at + w)

    def text_of(self) -> np.ndarray:
        """Per word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def cut_marks(self, marks: np.ndarray, before: np.ndarray) -> None:
        """Make the run of ``marks`` that ends a word a word of its own where it follows a byte of ``before``."""
        marked = np.flatnonzero(marks[self.data[self.ends - 1]])
        other = np.append(-1, np.flatnonzero(~marks[self.data]))
        last = other[np.searchsorted(other, self.ends[marked]) - 1]
        own = (last >= self.starts[marked]) & before[self.data[last]]
        marked, cut = marked[own], last[own] + 1
        self.starts, self.ends = np.insert(self.starts, marked + 1, cut), np.insert(self.ends, marked, cut)
        self.first = self.first + np.searchsorted(marked, self.first)

    def texts(self, which: np.ndarray) -> list[str]:
        """Some words as strings. They must not hold spaces."""
        if not len(which):
            return []
        size = self.ends[which] - self.starts[which] + 1
        ends = np.cumsum(size)
        raw = self.data[np.minimum(np.repeat(self.starts[which] - ends + size, size) + np.arange(ends[-1]), len(self.data) - 1)]
        raw[ends - 1] = 0x20
        return raw[:-1].tobytes().decode().split(" ")

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than texts) and UTF-8 bytes of a text column; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return offsets - offsets[0], data


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text, one row at least."""
    offsets, _ = text_bytes(batch.column(column))
    i = 0
    while i < len(batch):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j
