"""Repair the structure of conversations with the cheapest edits.

A conversation should be an optional system message, then pairs of a user and
an assistant message. Spark turns every message into one letter for its role
and fault. Re-Pair replaces frequent pairs of letters by rules, over all
conversations of a batch together; each rule gets one matrix with the cheapest
edits from every state of the structure to every other, built from the matrices
of its two parts. A conversation then costs one step per symbol left.

Edits: K keeps a message, R gives it the role that fits (cost 1), D deletes it
(2), I inserts an empty message (5). Blank and repeated messages must go; a
truncated message that stays costs 5. Of equally cheap repairs the one whose
letters come first in the alphabet is taken.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.frames import release_memory, text_batches

RETYPE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# A message's letter is its place in ROLES plus len(ROLES) times its place in FAULTS, as a letter from A on.
ROLES = ("s", "u", "a", "")
FAULTS = ("", "blank", "duplicate", "truncated")
FOLLOWS = {"su", "ua", "au"}

# States: nothing yet, after system, after user, after assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
NEXT_ROLE = (USER, USER, ASSISTANT, USER)
STATE_ROLES = (None, "s", "u", "a")
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}


class Rope:
    """Text joined from two parts that other ropes may share."""

    __slots__ = ("left", "right")

    def __init__(self, left, right):
        self.left, self.right = left, right


def pieces(rope) -> Iterator[str]:
    waiting = [rope]
    while waiting:
        part = waiting.pop()
        if isinstance(part, Rope):
            waiting += (part.right, part.left)
        elif part:
            yield part


def comes_before(a, b) -> bool:
    """Whether the text of rope ``a`` sorts before that of ``b``; reads no further than their first difference."""
    one, other = (letter for p in pieces(a) for letter in p), (letter for p in pieces(b) for letter in p)
    for x in one:
        y = next(other, "")
        if x != y:
            return x < y
    return next(other, None) is not None


def cheaper(best, cost: int, left, right):
    """The better of ``best`` and the edits ``left`` then ``right``; a tie goes to the text that sorts first."""
    if best is None or cost < best[0]:
        return cost, Rope(left, right)
    if cost == best[0]:
        rope = Rope(left, right)
        if comes_before(rope, best[1]):
            return cost, rope
    return best


def product(a, b):
    """The cheapest edits through the messages of ``a``, then of ``b``, between any two states."""
    out = []
    for row in a:
        found = [None] * len(STATES)
        for middle, first in enumerate(row):
            if first is not None:
                for end, second in enumerate(b[middle]):
                    if second is not None:
                        found[end] = cheaper(found[end], first[0] + second[0], first[1], second[1])
        out.append(found)
    return out


def _inserts():
    """The cheapest insertions from one state to another; more than two never help."""
    table = [[(0, "") if i == j else None for j in STATES] for i in STATES]
    for i in STATES:
        one = NEXT_ROLE[i]
        two = NEXT_ROLE[one]
        table[i][one] = INSERT, "I"
        if table[i][two] is None:
            table[i][two] = 2 * INSERT, "II"
    return table


INSERTS = _inserts()
# What closes a conversation in each state: nothing, or messages that complete a pair.
CLOSING = [(0, ""), INSERTS[SYSTEM][ASSISTANT], INSERTS[USER][ASSISTANT], (0, "")]


def message_matrix(letter: int):
    """Edits for one message, with insertions before it.

    Insertions after the last message come from ``CLOSING``. As every text in a
    matrix ends with the edit of a message, none is the beginning of another.
    """
    fault, role = divmod(letter, len(ROLES))
    edits = [[None] * len(STATES) for _ in STATES]
    for i in STATES:
        edits[i][i] = DELETE, "D"
        if FAULTS[fault] in ("blank", "duplicate"):
            continue
        extra = TRUNCATED if FAULTS[fault] == "truncated" else 0
        to = NEXT_ROLE[i]
        edits[i][to] = RETYPE + extra, "R"
        if ROLES[role] == "s" and i == START:
            edits[i][SYSTEM] = extra, "K"
        elif ROLES[role] == STATE_ROLES[to]:
            edits[i][to] = extra, "K"
    return product(INSERTS, edits)


def replace_pairs(sequences: Sequence[np.ndarray], symbols: int) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Re-Pair: name the most frequent pair of neighbours until no pair occurs twice.

    Pairs lie within one sequence. Returns the rules, numbered from ``symbols``
    on, and the shortened sequences.
    """
    lengths = np.array([len(s) for s in sequences], np.int64)
    owner = np.repeat(np.arange(len(sequences)), lengths)
    text = np.concatenate([np.zeros(0, np.int64), *sequences]).astype(np.int64)
    rules = []
    while len(text) > 1:
        inside = owner[1:] == owner[:-1]
        pairs, counts = np.unique((text[:-1] << 32 | text[1:])[inside], return_counts=True)
        if not len(pairs) or counts.max() < 2:
            break
        left, right = divmod(int(pairs[counts.argmax()]), 1 << 32)
        at = np.flatnonzero(inside & (text[:-1] == left) & (text[1:] == right))
        if left == right:
            # Pairs of a run overlap: take every second one from the run's start.
            run = np.cumsum(np.diff(at, prepend=-2) != 1) - 1
            first = np.flatnonzero(np.diff(run, prepend=-1))
            at = at[(np.arange(len(at)) - first[run]) % 2 == 0]
        text[at] = symbols + len(rules)
        rules.append((left, right))
        kept = np.ones(len(text), bool)
        kept[at + 1] = False
        text, owner = text[kept], owner[kept]
    return rules, np.split(text, np.cumsum(np.bincount(owner, minlength=len(sequences)))[:-1]) if len(sequences) else []


def cheapest_edits(conversations: Sequence[str]) -> list[tuple[int, str]]:
    """Cost and edit letters for conversations given as one letter per message."""
    distinct = sorted(set(conversations))
    letters = len(ROLES) * len(FAULTS)
    rules, short = replace_pairs([np.frombuffer(c.encode(), np.uint8) - ord("A") for c in distinct], letters)
    matrices = [message_matrix(letter) for letter in range(letters)]
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    found = {}
    for conversation, symbols in zip(distinct, short):
        reached = [[(0, ""), None, None, None]]
        for symbol in symbols.tolist():
            reached = product(reached, matrices[symbol])
        best = None
        for state, close in zip(reached[0], CLOSING):
            if state is not None:
                best = cheaper(best, state[0] + close[0], state[1], close[1])
        found[conversation] = best[0], "".join(pieces(best[1]))
    return [found[c] for c in conversations]


def _messages(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, turn, role, text, same): ``same`` is equal for messages with equal role and text."""
    role, text = F.coalesce(F.col(f"`{role}`"), F.lit("")), F.coalesce(F.col(f"`{text}`"), F.lit(""))
    same = F.unhex(F.md5(F.concat_ws(":", F.char_length(role), role, text)))
    return turns.select(F.col(f"`{conversation}`").alias("conv"), F.col(f"`{turn}`").cast("long").alias("turn"), role.alias("role"),
                        text.alias("text"), same.alias("same"))


ORDER = ["conv", "turn", "same"]


def _letter(role: Column, text: Column) -> Column:
    """The letter of a message that repeats no other."""
    end = F.right(F.rtrim(text, F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    place = F.array_position(F.array(*map(F.lit, ROLES[:3])), F.left(role, F.lit(1)))
    fault = F.when(end == "", 1).when(~end.isin(".", "!", "?"), 3).otherwise(0)
    return (F.when(place > 0, place - 1).otherwise(3) + fault * len(ROLES)).cast("int")


PARTS = "part int, letters string, first long, last long, turns long"


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letters and turn numbers of every conversation in a partition sorted by ``ORDER``."""
    part = TaskContext.get().partitionId()
    names = ["conv", "part", "letters", "first", "last", "turns"]
    letters, turns, current, started, new = [], [], None, False, False

    def finished(conv_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*done))
        types = [conv_type, pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def close() -> None:
        done.append((current, part, "".join(letters), first, last, distinct))

    first = last = None
    distinct = 0
    for batch in batches:
        done = []
        for conv, turn, letter in zip(*(batch.column(c).to_pylist() for c in ("conv", "turn", "letter"))):
            if not started or conv != current:
                if started:
                    close()
                current, started, letters, first, last, distinct = conv, True, [], None, None, 0
            if letter is None:
                # Marks that the next message is the first of its kind.
                new = True
                continue
            fault, role = divmod(letter, len(ROLES))
            if not new and FAULTS[fault] != "blank":
                letter = FAULTS.index("duplicate") * len(ROLES) + role
            new = False
            letters.append(chr(ord("A") + letter))
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
        if done:
            yield finished(batch.column("conv").type)
    if started:
        done = []
        close()
        yield finished(batch.column("conv").type)


FOUND = T.StructType([T.StructField(n, T.LongType()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                     + [T.StructField("audit", T.StringType())])


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = batch.column("parts").to_pylist()
        conversations = ["".join(p["letters"] for p in ps) for ps in parts]
        rows = []
        for ps, letters, (cost, audit) in zip(parts, conversations, cheapest_edits(conversations)):
            ps = [p for p in ps if p["turns"]]
            turns = sum(p["turns"] for p in ps) - sum(a["last"] == b["first"] for a, b in zip(ps, ps[1:]))
            count = Counter()
            for letter, n in Counter(letters).items():
                count[FAULTS[(ord(letter) - ord("A")) // len(ROLES)]] += n
            illegal = sum(n for (a, b), n in Counter(zip(letters, letters[1:])).items() if _role(a) + _role(b) not in FOLLOWS)
            rows.append({"gaps": ps[-1]["last"] - ps[0]["first"] + 1 - turns if ps else 0, **{f: count[f] for f in FAULTS[1:]},
                         "illegal": illegal, "cost": cost, "audit": audit})
        yield pa.RecordBatch.from_arrays([batch.column("conv"), pa.array(rows, FOUND_ARROW)], ["conv", "found"])


def _role(letter: str) -> str:
    return ROLES[(ord(letter) - ord("A")) % len(ROLES)]


FOUND_ARROW = pa.struct([(f.name, pa.string() if f.name == "audit" else pa.int64()) for f in FOUND])


def find_repairs(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the cost and letters (``audit``) of its cheapest repair.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may
    not follow each other. A message's first fault counts: ``blank``, a
    ``duplicate`` of an earlier one, or ``truncated`` (no final mark). Messages
    are taken by turn, those without one first, and within a turn in a fixed
    order that keeps equal messages together. A null text is blank; a null role
    fits nowhere. Rows with a null conversation form one conversation.

    No text is shuffled, and a long conversation is read by many tasks: only
    one letter per message comes together.
    """
    messages = _messages(turns, conversation, turn, role, text)
    messages = messages.select(*ORDER, _letter(F.col("role"), F.col("text")).alias("letter"))
    new = messages.groupBy("conv", "same").agg(F.min(F.struct("turn")).alias("at"))
    new = new.select("conv", "at.turn", "same", F.lit(None).cast("int").alias("letter"))
    parts = max(1, int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = messages.unionByName(new).repartitionByRange(parts, *ORDER).sortWithinPartitions(*ORDER, "letter")
    conv = T.StructField("conv", messages.schema["conv"].dataType)
    read = ordered.select("conv", "turn", "letter").mapInArrow(_parts, T.StructType([conv, *T.StructType.fromDDL(PARTS)]))
    whole = read.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("part", "letters", "first", "last", "turns"))).alias("parts"))
    found = whole.mapInArrow(_judge, T.StructType([conv, T.StructField("found", FOUND)]))
    return found.select(F.col("conv").alias(conversation), "found.*")


def repair(turns: DataFrame, repairs: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
           text: str = "text") -> DataFrame:
    """The repaired messages: (conversation, place, role, text), ``place`` from 1.

    ``repairs`` comes from ``find_repairs`` on the same rows. The messages of a
    conversation lie together and in order in one partition; they pass through
    its task one batch at a time.
    """
    messages = _messages(text_batches(turns), conversation, turn, role, text).withColumn("audit", F.lit(None).cast("string"))
    audits = repairs.select(F.col(f"`{conversation}`").alias("conv"), "audit")
    rows = messages.unionByName(audits, allowMissingColumns=True).withColumn("message", F.col("audit").isNull())
    rows = rows.repartition("conv").sortWithinPartitions("conv", "message", "turn", "same").select("conv", "role", "text", "audit")
    schema = T.StructType([T.StructField("conv", messages.schema["conv"].dataType), *T.StructType.fromDDL("place long, role string, text string")])
    return rows.mapInArrow(_apply, schema).withColumnRenamed("conv", conversation)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, audit, at, state, place = None, "", 0, START, 0
    for batch in batches:
        out = []

        def insert() -> None:
            nonlocal at, state, place
            while audit[at:at + 1] == "I":
                at, state, place = at + 1, NEXT_ROLE[state], place + 1
                out.append((conv, place, ROLE_NAMES[state], ""))

        for next_conv, role, text, edits in zip(*(c.to_pylist() for c in batch.columns)):
            if edits is not None:
                conv, audit, at, state, place = next_conv, edits, 0, START, 0
                insert()
                continue
            edit, at = audit[at], at + 1
            if edit != "D":
                state = SYSTEM if edit == "K" and role[0] == "s" else NEXT_ROLE[state]
                place += 1
                out.append((conv, place, role if edit == "K" else ROLE_NAMES[state], text))
            insert()
        if out:
            types = [batch.column("conv").type, pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["conv", "place", "role", "text"])
    release_memory()
