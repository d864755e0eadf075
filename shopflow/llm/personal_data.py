"""E-mail addresses, IP addresses, payment cards and phone numbers in texts.

Patterns with checks find the spans that can be described exactly. A character
tagger learns from them, and from generated forms that they miss, how such data
looks in its surroundings and adds what the patterns leave out. It reads
overlapping windows around every digit and @, which all four kinds contain. A
span is dropped if it overlaps one that a pattern found, or one that the pattern
of its own kind refused.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm import tagger
from shopflow.llm.frames import text_batches, with_text_result

KINDS = ("email", "ip", "card", "phone")
# Runs of digits start only after another character, so long runs are read once.
PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
MAILBOX = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
TRIGGER = re.compile(r"[0-9@]")

WINDOW, STEP = 128, 32
# Texts and windows that train the tagger.
SAMPLE_TEXTS = 20_000
SAMPLE_WINDOWS = 4_000
TRAINING_STEPS = 600
CONFIDENT = 0.97
WINDOWS_AT_ONCE = 4096

# Forms without a pattern, and what looks like them; 9 is any digit, a any letter.
UNLISTED = {
    "phone": ("099 9999999", "0999 999999", "0999/9999999", "0999 999 99 99", "(099) 9999999", "999-999-9999", "(999) 999-9999", "999.999.9999", "999 999 9999"),
    "email": ("aaaa@aaaaaaaa", "aaaaa.aaaaa@aaaaaaaaa", "aaaaaa99@aaaaa", "aaa_aaaaaa@aaaa-aaa"),
    None: ("2099-09-09", "09.09.2099", "09/09/2099", "1999-2099", "99:99:99", "9,999,999", "99999999", "999999", "9.9.99", "99-99", "@aaaaaaa", "999.99", "9999 9999", "2099-09-09 09:99"),
}

FOUND = T.StructType([T.StructField("base", T.ArrayType(T.StringType())), T.StructField("all", T.ArrayType(T.StringType()))])
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Check digit of payment card numbers."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in MAILBOX:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans (start, kind, end) that pass their checks, and the places of those that fail."""
    good, refused = [(a, 0, b) for a, b in emails(text)] if "@" in text else [], []
    if not re.search("[0-9]", text):
        return good, refused
    for kind in (1, 2, 3):
        for match in PATTERNS[KINDS[kind]].finditer(text):
            own = match.group()
            digits = re.sub("[^0-9]", "", own) if kind > 1 else ""
            fine = (all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in own.split(".")) if kind == 1
                    else 12 <= len(digits) <= 19 and luhn(digits) if kind == 2 else 9 <= len(digits) <= 15)
            if fine:
                good.append((match.start(), kind, match.end()))
            elif len(own) > 6:
                refused.append((match.start(), kind, match.end()))
    return sorted(good), refused


def window_starts(text: str) -> list[int]:
    """Starts of the overlapping windows around every step with a digit or an @, and around the steps beside it."""
    starts, at = set(), TRIGGER.search(text)
    while at:
        start = at.start() // STEP * STEP
        middle = start - (WINDOW - STEP) // 2
        starts.update((middle - STEP, middle, middle + STEP))
        at = TRIGGER.search(text, start + STEP)
    return sorted(starts)


def window_of(text: str, start: int) -> str:
    """``WINDOW`` characters from ``start``, blank where the text has none."""
    return (" " * max(0, -start) + text[max(0, start):start + WINDOW]).ljust(WINDOW)


def with_unlisted_forms(chars: np.ndarray, tags: np.ndarray, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """The windows, and each once more with a generated form put between two of its words."""
    random = np.random.default_rng(seed)
    more, more_tags = chars.copy(), tags.copy()
    kinds = list(UNLISTED)
    for own, tag in zip(more, more_tags):
        gaps = np.flatnonzero((own[:-24] == 32) & (tag[:-24] == 0))
        if not len(gaps):
            continue
        kind = kinds[random.integers(len(kinds))]
        form = UNLISTED[kind][random.integers(len(UNLISTED[kind]))]
        form = "".join(str(random.integers(10)) if c == "9" else chr(random.integers(97, 123)) if c == "a" else c for c in form)
        after = (" ", " ", ", ", ". ")[random.integers(4)]
        at = random.choice(gaps) + 1
        label = np.zeros(len(form + after), np.uint8)
        if kind:
            label[:len(form)] = 2 * KINDS.index(kind) + 2
            label[0] -= 1
        own[:] = np.concatenate([own[:at], tagger.character_numbers(form + after), own[at:]])[:len(own)]
        tag[:] = np.concatenate([tag[:at], label, tag[at:]])[:len(tag)]
    return np.concatenate([chars, more]), np.concatenate([tags, more_tags])


def labelled_windows(docs: DataFrame, text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Characters and tags of windows of a bounded sample of texts, labelled by the patterns.

    Windows with a number that is no card but may be a phone number have no sure label and are left out.
    """
    rows = text_batches(docs).select(F.col(text).alias("text")).where("text IS NOT NULL")
    share = min(1.0, SAMPLE_TEXTS / max(1, rows.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chars, tags = [], []
            for own in batch.column("text").to_pylist():
                spans, refused = pattern_spans(own)
                unsure = [(a, b) for a, kind, b in refused if KINDS[kind] == "card" and b - a < 20]
                for start in window_starts(own):
                    if any(a < start + WINDOW and b > start for a, b in unsure):
                        continue
                    tag = np.zeros(WINDOW, np.uint8)
                    for a, kind, b in spans:
                        if a < start + WINDOW and b > start:
                            tag[max(0, a - start):b - start] = 2 * kind + 2
                            if a >= start:
                                tag[a - start] = 2 * kind + 1
                    chars.append(tagger.character_numbers(window_of(own, start)).tobytes())
                    tags.append(tag.tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(chars, pa.binary()), pa.array(tags, pa.binary())], ["chars", "tags"])

    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    windows = sample.mapInArrow(run, "chars binary, tags binary").orderBy(F.xxhash64("chars"), "chars").limit(SAMPLE_WINDOWS).collect()
    table = lambda name: np.frombuffer(b"".join(bytes(r[name]) for r in windows), np.uint8).reshape(-1, WINDOW)
    return table("chars"), table("tags")


def free_spans(spans: list[Span], taken: list[tuple[int, int]]) -> list[Span]:
    """Those of ``spans`` that overlap no range of ``taken``."""
    starts, reach = [], []
    for a, b in sorted(taken):
        starts.append(a)
        reach.append(max(b, reach[-1]) if reach else b)
    return [(a, kind, b) for a, kind, b in spans if (at := bisect.bisect_left(starts, b)) == 0 or reach[at - 1] <= a]


def best_spans(found: list[tuple[int, Span]]) -> list[Span]:
    """Spans in order of their first number, without those that overlap an earlier one."""
    kept = []
    for _, (a, kind, b) in sorted(found):
        at = bisect.bisect_left(kept, (a, kind, b))
        if (at == 0 or kept[at - 1][2] <= a) and (at == len(kept) or kept[at][0] >= b):
            kept.insert(at, (a, kind, b))
    return kept


def tagged_spans(weights: dict, texts: list[str]) -> list[list[Span]]:
    """Confident spans per text; where windows overlap, the one that holds a span whole with most context decides."""
    found, where = [[] for _ in texts], [(i, s) for i, text in enumerate(texts) for s in window_starts(text)]
    for at in range(0, len(where), WINDOWS_AT_ONCE):
        own = where[at:at + WINDOWS_AT_ONCE]
        chars = np.stack([tagger.character_numbers(window_of(texts[i], s)) for i, s in own])
        path, sure = tagger.decode(weights, chars)
        for row in np.flatnonzero((path > 0).any(axis=1)):
            (i, start), tags = own[row], path[row]
            for a in np.flatnonzero(tags % 2 == 1):
                b = a + 1
                while b < WINDOW and tags[b] == tags[a] + 1:
                    b += 1
                whole = (a > 0 or start <= 0) and (b < WINDOW or start + WINDOW >= len(texts[i]))
                if whole and sure[row, a:b].min() >= CONFIDENT:
                    span = (int(start + a), int(tags[a] - 1) // 2, int(min(start + b, len(texts[i]))))
                    found[i].append((-int(min(a, WINDOW - b)), span))
    return [best_spans(own) for own in found]


def find_personal_data(docs: DataFrame, weights: dict, text: str = "text", result: str = "personal") -> DataFrame:
    """Add ``result``: ``base`` spans of the patterns and ``all`` spans, as kind:start:end.

    Positions are characters, ends exclusive, ordered by start and kind. A null
    or empty text has no span. Every row is read whole and by itself. A column
    already named ``result`` is replaced.
    """
    def run(texts: pa.Array) -> list[pa.Array]:
        own = [t or "" for t in texts.to_pylist()]
        base, whole = [], []
        for (good, refused), more in zip(map(pattern_spans, own), tagged_spans(weights, own)):
            extra = []
            for kind in range(len(KINDS)):
                taken = [(a, b) for a, _, b in good] + [(a, b) for a, k, b in refused if k == kind]
                extra += free_spans([x for x in more if x[1] == kind], taken)
            base.append([f"{KINDS[k]}:{a}:{b}" for a, k, b in good])
            whole.append([f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(good + extra)])
        return [pa.array(base, pa.list_(pa.string())), pa.array(whole, pa.list_(pa.string()))]

    return with_text_result(docs, text, result, FOUND, run)


def learn(docs: DataFrame, text: str = "text") -> dict:
    """Train the tagger on a bounded sample of the texts."""
    return tagger.train(*with_unlisted_forms(*labelled_windows(docs, text)), n_tags=2 * len(KINDS) + 1, steps=TRAINING_STEPS)
