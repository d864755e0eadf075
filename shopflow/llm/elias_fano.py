"""Sorted integers in little more than two bits each plus their low bits.

The low bits of every value are packed next to each other. The high bits are a
bit string: value number i sets bit (high part + i). Searching a value selects
the zero that opens its high part and then looks for its low part among the few
values there. All parts are plain arrays, so they can be memory-mapped.
"""

from __future__ import annotations

import numpy as np

# The low part of a value and the bits before it in its first byte fit into 64 bits.
MOST_LOW_BITS = 56
RUN = 1 << 16
# The same byte in all eight places of a word.
_EACH = np.uint64(0x0101010101010101)
_TOPS = _EACH << np.uint64(7)
# Per byte value and n: position of its n-th one bit, lowest bit first.
_ONE_AT = np.array([[*[b for b in range(8) if i >> b & 1], *[8] * 8][:8] for i in range(256)], np.uint8)


def encode(values: np.ndarray, universe: int) -> dict[str, np.ndarray]:
    """Arrays that hold ``values``, sorted distinct integers below ``universe``."""
    n = len(values)
    low_bits = min(MOST_LOW_BITS, max(0, int(universe // max(n, 1)).bit_length() - 1))
    values = values.astype(np.int64)
    bits = np.zeros(n + (universe >> low_bits) + 2, bool)
    bits[(values >> low_bits) + np.arange(n)] = True
    upper = np.packbits(bits, bitorder="little")
    upper = np.concatenate([upper, np.zeros(16 - len(upper) % 8, np.uint8)]).view(np.uint64)
    # Runs of a multiple of eight values end on a whole byte.
    low = [np.unpackbits(values[i:i + RUN].astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, count=low_bits, bitorder="little")
           for i in range(0, n, RUN)]
    lower = np.concatenate([*[np.packbits(part.ravel(), bitorder="little") for part in low], np.zeros(8, np.uint8)])
    before = lambda words: np.cumsum(np.bitwise_count(words), dtype=np.int64).astype(np.uint32)
    return {"upper": upper, "lower": lower, "zeros": before(~upper), "ones": before(upper), "shape": np.array([n, low_bits, universe], np.int64)}


def _select(parts: dict[str, np.ndarray], rank: np.ndarray, kind: str = "zeros") -> np.ndarray:
    """Bit position of zero, or one, number ``rank`` (from 0)."""
    word = np.minimum(np.searchsorted(parts[kind], rank, "right"), len(parts["upper"]) - 1)
    bits = parts["upper"][word]
    if kind == "zeros":
        bits = ~bits
    left = (rank - np.where(word > 0, parts[kind][np.maximum(word, 1) - 1], 0)).astype(np.uint64)
    # Ones up to the end of each byte, all eight sums in one word.
    sums = bits - ((bits >> np.uint64(1)) & (_EACH * np.uint64(0x55)))
    sums = (sums & (_EACH * np.uint64(0x33))) + ((sums >> np.uint64(2)) & (_EACH * np.uint64(0x33)))
    sums = ((sums + (sums >> np.uint64(4))) & (_EACH * np.uint64(0x0F))) * _EACH
    # Bytes that end before the wanted bit.
    passed = np.bitwise_count(((left * _EACH | _TOPS) - sums) & _TOPS).astype(np.uint64)
    shift = np.minimum(passed, 7) * np.uint64(8)
    left -= (sums << np.uint64(8)) >> shift & np.uint64(0xFF)
    inside = _ONE_AT[(bits >> shift & np.uint64(0xFF)).astype(np.int64), np.minimum(left, 7).astype(np.int64)]
    return word * 64 + shift.astype(np.int64) + inside


def get(parts: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """The values at some places of the list."""
    return (_select(parts, at, "ones") - at << int(parts["shape"][1])) + _low(parts, at)


def _low(parts: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    bits = int(parts["shape"][1])
    start = at * bits
    value = np.zeros(len(at), np.uint64)
    for k in range((bits + 14) // 8):
        value |= parts["lower"][np.minimum((start >> 3) + k, len(parts["lower"]) - 1)].astype(np.uint64) << np.uint64(8 * k)
    return ((value >> (start & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype(np.int64)


def find(parts: dict[str, np.ndarray], wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted value, or -1: its first successor in the list decides."""
    n, low_bits, universe = (int(x) for x in parts["shape"])
    if not n:
        return np.full(len(wanted), -1)
    high, low = wanted >> low_bits, wanted & ((1 << low_bits) - 1)
    begin = np.where(high > 0, _select(parts, np.maximum(high - 1, 0)) - high + 1, 0)
    end = _select(parts, high) - high
    lo, hi = begin.copy(), end.copy()
    active = np.flatnonzero(lo < hi)
    while len(active):
        middle = (lo[active] + hi[active]) >> 1
        less = _low(parts, middle) < low[active]
        lo[active] = np.where(less, middle + 1, lo[active])
        hi[active] = np.where(less, hi[active], middle)
        active = active[lo[active] < hi[active]]
    found = (lo < end) & (_low(parts, np.minimum(lo, n - 1)) == low)
    return np.where(found, lo, -1)
