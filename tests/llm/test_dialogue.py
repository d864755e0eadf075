"""Conversation repair against trying every edit. All chat turns here are made up for the tests."""

import itertools
import re

import numpy as np

from shopflow.llm import dialogue

LEGAL = re.compile("(s?(ua)+)?")


def every_repair(letters: str, most_inserts: int = 3):
    """(cost, audit) of every way to repair at most a few messages."""
    plans = []
    for edits in itertools.product("DKR", repeat=len(letters)):
        for n in range(most_inserts + 1):
            for gaps in itertools.combinations_with_replacement(range(len(letters) + 1), n):
                audit = "".join("I" * gaps.count(i) + e for i, e in enumerate(edits)) + "I" * gaps.count(len(letters))
                plans.append((edits, audit))
    for edits, audit in plans:
        cost = 5 * audit.count("I")
        options, rows = [], iter(letters)
        for edit in audit:
            if edit == "I":
                options.append("ua")
                continue
            fault, role = divmod(ord(next(rows)) - ord("A"), 4)
            fault, role = dialogue.FAULTS[fault], dialogue.ROLES[role]
            if edit == "D":
                cost += 2
                continue
            if fault in ("blank", "duplicate") or (edit == "K" and not role):
                break
            cost += (edit == "R") + 5 * (fault == "truncated")
            options.append("ua" if edit == "R" else role)
        else:
            if any(LEGAL.fullmatch("".join(roles)) for roles in itertools.product(*options)):
                yield cost, audit


def test_cheapest_edits_are_the_best_of_all_edits():
    r = np.random.default_rng(2)
    conversations = ["", "A", "P"] + ["".join(chr(65 + int(c)) for c in r.integers(0, 16, r.integers(1, 5))) for _ in range(60)]
    for letters, found in zip(conversations, dialogue.cheapest_edits(conversations)):
        assert found == min(every_repair(letters)), letters


def test_pairs_are_replaced_within_sequences_only():
    sequences = [np.array(s) for s in ([1, 2, 1, 2, 1, 2, 3], [], [1, 1, 1, 1, 1], [2, 1], [3])]
    rules, short = dialogue.replace_pairs(sequences, 10)

    def full(symbol):
        return [symbol] if symbol < 10 else full(rules[symbol - 10][0]) + full(rules[symbol - 10][1])

    assert [[x for s in row.tolist() for x in full(s)] for row in short] == [s.tolist() for s in sequences]
    assert rules and sum(map(len, short)) < sum(map(len, sequences))


def test_long_conversations_reuse_rules():
    letters = "A" + "BC" * 50_000 + "B"
    assert dialogue.cheapest_edits([letters]) == [(2, "K" * 100_001 + "D")]


SCHEMA = "conv_id string, turn long, role string, text string, audit string"


def test_repairs_of_odd_conversations(spark):
    talk = [("user", "Hello?"), ("assistant", "Hello."), ("user", "And now"), ("user", " "), ("assistant", "Hello."), (None, None)]
    rows = [("talk", i, *m, "kept out") for i, m in enumerate(talk)]
    rows += [("good", None, "system", "Be kind.", None), ("good", 2, "user", "Hi!", None), ("good", 5, "assistant", "Hi.", None)]
    rows += [(None, 1, "user", "Alone?", None), ("twice", 1, "user", "Same.", None), ("twice", 1, "user", "Same.", None)]
    rows += [("long", i, ("user", "assistant")[i % 2], f"Number {i}.", None) for i in range(3000)]
    turns = spark.createDataFrame(rows, SCHEMA)
    found = dialogue.find_repairs(turns)
    got = {r.conv_id: tuple(r)[1:] for r in found.collect()}
    assert got == {
        "talk": (0, 2, 1, 1, 2, 8, "KKDDDD"),
        "good": (2, 0, 0, 0, 0, 0, "KKK"),
        None: (0, 0, 0, 0, 0, 2, "D"),
        "twice": (0, 0, 1, 0, 1, 4, "DD"),
        "long": (0, 0, 0, 0, 0, 0, "K" * 3000),
    }
    repaired = {}
    for r in dialogue.repair(turns, found).collect():
        repaired.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    assert repaired["talk"] == [(1, "user", "Hello?"), (2, "assistant", "Hello.")]
    assert [p for p, _, _ in repaired["long"]] == list(range(1, 3001)) and set(repaired) == {"talk", "good", "long"}


def test_no_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    found = dialogue.find_repairs(empty)
    assert found.count() == 0 and dialogue.repair(empty, found).count() == 0


def test_inserted_and_retyped_messages(spark):
    turns = spark.createDataFrame([("c", 1, "system", "Answer briefly.", None), ("c", 2, "assistant", "What is it?", None), ("c", 3, "assistant", "A ship.", None),
                                   ("c", 4, "assistant", "Why?", None), ("c", 5, "user", "Because.", None)], SCHEMA)
    found = dialogue.find_repairs(turns).first()
    assert (found.cost, found.audit) == (3, "KRKRR")
    assert [r.role for r in dialogue.repair(turns, dialogue.find_repairs(turns)).collect()] == ["system", "user", "assistant", "user", "assistant"]
