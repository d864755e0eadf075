"""Token ids of a corpus in grammar-compressed binary shards.

Documents are put in key order, encoded, and packed into shards of about
``SHARD_TOKENS`` ids. Inside a shard, frequent neighbouring ids are replaced by
a new symbol, again and again (Re-Pair, with many pairs per round). A shard row
holds the rules, how many ids each symbol stands for, and the shortened
sequence. Any document can be read alone: expansion lengths tell which symbols
cover it, and only those are expanded.

The shards are written as a Parquet table with binary columns, so they are
committed by Spark and can lie in any store that Spark reaches.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.frames import release_memory, text_batches, worker_helper
from shopflow.llm.words import Words, byte_codes, slices, space_separated

SHARD_TOKENS = 1_000_000
LEAST_COUNT = 16
PAIR_BUCKETS = 1 << 20
SLICE_BYTES = 2 << 20
ENCODED_AT_ONCE = 10_000
# Words whose ids a Python worker remembers.
REMEMBERED = 1_500_000
PLAIN = string.ascii_letters + string.digits

SHARDS = """part int, shard int, before bigint, keys array<bigint>, lengths array<bigint>, symbols int, left binary, right binary,
 spans binary, sequence binary"""


class Encoder:
    """Ids of whole texts, encoding each distinct word once where the tokenizer allows it."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        probe = ["It's", "a1b2", "Ünï-côdé!", "x", "...", "don't,stop"]
        ids = [e.ids for e in self._encode(probe)]
        self.by_word = all(self._encode([s.join(["", *probe, ""])])[0].ids == sum(ids, []) for s in (" ", "\n", "\t \r"))
        self.codes = byte_codes(lower=False)
        self.plain, self.marks = np.zeros(256, bool), np.zeros(256, bool)
        self.plain[[ord(c) for c in PLAIN]] = True
        self.marks[[ord(c) for c in self._closing_marks()]] = True
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        self.closes = np.array([bool(suffix) and (self.tokenizer.id_to_token(i) or "").endswith(suffix) for i in range(self.size)])
        self.forget()

    def _closing_marks(self) -> str:
        """Punctuation that, behind a letter or digit, gets the same ids as when it stands alone."""
        special = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        marks = [c for c in string.punctuation if c not in special]
        ids = lambda texts: [e.ids for e in self._encode(texts)]
        heads = [f"x{c}" for c in PLAIN]
        alone = ids(heads)
        same = lambda end: ids([h + end for h in heads]) == [a + b for a, b in zip(alone, ids([end]) * len(heads))]
        marks = "".join(m for m in marks if same(m))
        return marks if same(marks) else ""

    def _encode(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def _flat(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of ids per text."""
        found = [np.array(e.ids, np.uint32) for e in self._encode(texts)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(ids) for ids in found], np.int64)

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_flat``, for words without white space.

        Words of letters go through the tokenizer as one text if its ids tell
        where a word ends; that takes half the time. Should the ends not match
        the words, each word is encoded by itself.
        """
        ids = np.array(self._encode([" ".join(words)])[0].ids, np.uint32)
        ends = np.flatnonzero(self.closes[ids])
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(words) else self._flat(words)

    def forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.count, self.ids = np.zeros(0, np.uint32), np.zeros(0, np.uint16 if self.size <= 1 << 16 else np.uint32)

    def learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Remember the ids of new words."""
        # The tokenizer's own results are large, so they are asked for piece by piece.
        letters = np.array([t.isalpha() for t in texts])
        order, parts = np.argsort(~letters, kind="stable"), []
        for encode, own in ((self._words, order[:letters.sum()]), (self._flat, order[letters.sum():])):
            parts += [encode([texts[j] for j in own[i:i + ENCODED_AT_ONCE]]) for i in range(0, len(own), ENCODED_AT_ONCE)]
        flat, count = (np.concatenate(a) for a in zip(*parts))
        hashes = hashes[order]
        place = len(self.ids) + np.cumsum(count) - count
        order = np.argsort(hashes)
        hashes, place, count = hashes[order], place[order], count[order]
        at = np.searchsorted(self.known, hashes)
        self.known, self.place, self.count = (np.insert(a, at, b) for a, b in ((self.known, hashes), (self.place, place), (self.count, count)))
        self.ids = np.concatenate([self.ids, flat.astype(self.ids.dtype)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after the other, and the number of ids per text."""
        if not self.by_word:
            return self._flat([t or "" for t in texts.to_pylist()])
        words = Words(texts, space_separated())
        # Most words also occur without the comma or full stop behind them.
        words.cut_marks(self.marks, self.plain)
        distinct, first, inverse = np.unique(words.hashes(self.codes), return_index=True, return_inverse=True)
        new = ~np.isin(distinct, self.known, assume_unique=True)
        if len(self.known) + new.sum() > REMEMBERED:
            self.forget()
            new[:] = True
        if new.any():
            self.learn(distinct[new], words.texts(first[new]))
        at = np.searchsorted(self.known, distinct)[inverse]
        count = self.count[at].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.repeat(self.place[at] - total[:-1], count) + np.arange(total[-1])]
        return ids.astype(np.uint32), np.diff(total[words.first])


def encoder(name: str) -> Encoder:
    """One encoder per Python worker, from a file that Spark has sent to its executor."""
    path = SparkFiles.get(name)
    return worker_helper(path, lambda: Encoder(path))


@dataclass
class Grammar:
    """Symbols from ``symbols`` on stand for the pair (left, right); ``spans`` is how many ids each is."""

    symbols: int
    left: np.ndarray
    right: np.ndarray
    spans: np.ndarray


def _buckets(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)) >> np.uint32(12)).astype(np.int64)


def compress(ids: np.ndarray, symbols: int) -> tuple[Grammar, np.ndarray]:
    """Replace frequent neighbouring pairs by new symbols, many pairs per round.

    Ends when no pair is left that pays for its rule, or no number for a new
    symbol. Pairs are counted once; later rounds only count what they change.
    """
    room = (1 << 16) - symbols if symbols < 60_000 else 1 << 16
    sequence, left, right = ids.astype(np.uint32), [], []
    lengths = np.ones(symbols + room, np.uint32)
    # The pair at each place, and how often each occurs.
    bucket = _buckets(sequence[:-1], sequence[1:])
    counts = np.bincount(bucket, minlength=PAIR_BUCKETS)
    number, chosen = np.zeros(PAIR_BUCKETS, np.int32), np.zeros(PAIR_BUCKETS, bool)
    made, before = 0, len(sequence) + LEAST_COUNT
    while 1 < len(sequence) <= before - LEAST_COUNT and made < room:
        before = len(sequence)
        frequent = np.flatnonzero(counts >= LEAST_COUNT)
        most = max(1, (room - made) // 2)
        if len(frequent) > most:
            frequent = frequent[np.argpartition(-counts[frequent], most - 1)[:most]]
        if not len(frequent):
            break
        number[frequent], chosen[frequent] = np.arange(len(frequent)), True
        at = np.flatnonzero(chosen[bucket])
        index = number[bucket[at]]
        chosen[frequent] = False
        # A bucket stands for one pair only; other pairs that fall into it stay as they are.
        own = np.zeros(len(frequent), np.int64)
        own[index] = at
        pair_left, pair_right = sequence[own], sequence[own + 1]
        same = (sequence[at] == pair_left[index]) & (sequence[at + 1] == pair_right[index])
        at, index = at[same], index[same]
        # Of overlapping pairs every second one is replaced.
        begins = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        run = np.repeat(begins, np.diff(np.append(begins, len(at))))
        even = (np.arange(len(at)) - run) % 2 == 0
        at, index = at[even], index[even]
        changed = np.zeros(len(sequence) + 1, bool)
        changed[at] = changed[at + 1] = changed[at - 1] = True
        np.subtract.at(counts, bucket[changed[:len(bucket)]], 1)
        kept = np.ones(len(sequence), bool)
        kept[at + 1] = False
        sequence[at] = index + (symbols + made)
        sequence, bucket = sequence[kept], bucket[kept[1:]]
        at -= np.arange(len(at))
        changed = np.zeros(len(sequence) + 1, bool)
        changed[at] = changed[at - 1] = True
        changed = np.flatnonzero(changed[:len(bucket)])
        bucket[changed] = _buckets(sequence[changed], sequence[changed + 1])
        np.add.at(counts, bucket[changed], 1)
        lengths[symbols + made:symbols + made + len(frequent)] = lengths[pair_left] + lengths[pair_right]
        left.append(pair_left)
        right.append(pair_right)
        made += len(frequent)
    join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.uint32)
    return Grammar(symbols, join(left), join(right), lengths[symbols:symbols + made]), sequence


def expansions(grammar: Grammar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of every symbol in one array, with the place and length of each."""
    span = np.concatenate([np.ones(grammar.symbols, np.int64), grammar.spans.astype(np.int64)])
    place = np.cumsum(span) - span
    ids = np.empty(int(span.sum()), np.uint32)
    ids[:grammar.symbols] = np.arange(grammar.symbols)
    for symbol, (a, b) in enumerate(zip(grammar.left.tolist(), grammar.right.tolist()), grammar.symbols):
        to, middle = place[symbol], place[symbol] + span[a]
        ids[to:middle] = ids[place[a]:place[a] + span[a]]
        ids[middle:to + span[symbol]] = ids[place[b]:place[b] + span[b]]
    return ids, place, span


def expand(table: tuple[np.ndarray, np.ndarray, np.ndarray], sequence: np.ndarray) -> np.ndarray:
    ids, place, span = table
    count = span[sequence]
    total = np.cumsum(count)
    return ids[np.repeat(place[sequence] - total + count, count) + np.arange(total[-1] if len(total) else 0)]


def read_range(table: tuple[np.ndarray, np.ndarray, np.ndarray], sequence: np.ndarray, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a shard, expanding only the symbols that cover them."""
    ends = np.cumsum(table[2][sequence])
    lo, hi = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left") + 1
    before = ends[lo - 1] if lo else 0
    return expand(table, sequence[lo:hi])[start - before:end - before]


def _pack(values: np.ndarray, symbols: int) -> bytes:
    return values.astype("<u2" if symbols < 60_000 else "<u4").tobytes()


def _unpack(raw: bytes, symbols: int) -> np.ndarray:
    return np.frombuffer(raw, "<u2" if symbols < 60_000 else "<u4")


def write_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text",
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode every whole text, append ``end_id`` and write the shards in key order.

    A null text counts as empty and is its end id alone. Rows without a key
    come first. Rows with equal keys follow each other in order of their text.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer)
    name = os.path.basename(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, before, waiting, held = TaskContext.get().partitionId(), 0, 0, [], 0
        own = encoder(name)

        def shard_row() -> pa.RecordBatch:
            keys = pa.concat_arrays([k for k, _, _ in waiting])
            lengths = np.concatenate([n for _, n, _ in waiting])
            grammar, sequence = compress(np.concatenate([i for _, _, i in waiting]), own.size)
            row = [part, shard, before, None, None, own.size, _pack(grammar.left, own.size), _pack(grammar.right, own.size),
                   grammar.spans.astype("<u4").tobytes(), _pack(sequence, own.size)]
            types = [pa.int32(), pa.int32(), pa.int64(), None, None, pa.int32(), *[pa.binary()] * 4]
            columns = [pa.array([v], t) if t else None for v, t in zip(row, types)]
            ends = pa.array([0, len(keys)], pa.int32())
            columns[3], columns[4] = pa.ListArray.from_arrays(ends, keys), pa.ListArray.from_arrays(ends, pa.array(lengths))
            return pa.RecordBatch.from_arrays(columns, ["part", "shard", "before", "keys", "lengths", "symbols", "left", "right", "spans", "sequence"])

        for batch in batches:
            for piece in slices(batch, size=SLICE_BYTES):
                ids, count = own.encode(piece.column("text"))
                ends = np.cumsum(count)
                ids, count = np.insert(ids, ends, end_id), count + 1
                ends, i = np.cumsum(count), 0
                while i < len(piece):
                    begin = ends[i] - count[i]
                    j = max(i + 1, int(np.searchsorted(ends, begin + shard_tokens - held, "right")))
                    waiting.append((piece.column("key").slice(i, j - i), count[i:j], ids[begin:ends[j - 1]]))
                    held += int(ends[j - 1] - begin)
                    i = j
                    if i < len(piece) or held >= shard_tokens:
                        yield shard_row()
                        waiting, held, shard, before = [], 0, shard + 1, before + held
        if waiting:
            yield shard_row()
        waiting = []
        release_memory()

    ordered = text_batches(docs).select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = ordered.repartitionByRange(parts, "key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(run, SHARDS).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(key, start, n_tokens, ids): every document of the shards; ids are little-endian 32-bit.

    ``start`` counts the ids of all documents before it. Only one total per
    written partition reaches the driver.
    """
    shards = spark.read.schema(SHARDS).parquet(path)
    size = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, n: a + n)
    parts = sorted(shards.groupBy("part").agg(F.max(F.col("before") + size).alias("n")).collect())
    begins = np.cumsum([0, *[r["n"] for r in parts]])
    offsets = spark.createDataFrame([(r["part"], int(b)) for r, b in zip(parts, begins)], "part int, begin long")
    placed = shards.join(F.broadcast(offsets), "part").withColumn("start", F.col("before") + F.col("begin")).drop("before", "begin")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                symbols = row["symbols"].as_py()
                grammar = Grammar(symbols, _unpack(row["left"].as_py(), symbols), _unpack(row["right"].as_py(), symbols),
                                  np.frombuffer(row["spans"].as_py(), "<u4"))
                ids = expand(expansions(grammar), _unpack(row["sequence"].as_py(), symbols)).astype("<u4")
                count = row["lengths"].values.to_numpy()
                ends = np.cumsum(count)
                raw = pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([row["keys"].values, pa.array(ends - count + row["start"].as_py()), pa.array(count), raw],
                                                 ["key", "start", "n_tokens", "ids"])

    return placed.mapInArrow(run, "key long, start long, n_tokens long, ids binary")
