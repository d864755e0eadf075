"""Near copies among texts that nearly all share a passage. All texts are made up."""

import numpy as np
import pytest

from shopflow.llm import near_copies

PHRASE = [f"notice{i}" for i in range(60)]


def texts(n: int, size: int = 120) -> list[str]:
    """Of four texts, one is new, one nearly repeats it, one is mostly the common passage, one is short."""
    r = np.random.default_rng(4)
    word = lambda k: [f"w{x}" for x in r.integers(0, 10**9, k)]
    out = []
    for _ in range(n // 4):
        own = PHRASE + word(size)
        out += [own, own[:-6] + word(6), PHRASE + word(8 + int(r.integers(8))), PHRASE[:20] + word(3)]
    return [" ".join(t) for t in out]


def brute_force(rows: list[str], percent: int) -> list[int]:
    split = [t.split() for t in rows]
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in split]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


@pytest.fixture
def short_lists(monkeypatch):
    monkeypatch.setattr(near_copies, "LONG_LIST", 12)
    monkeypatch.setattr(near_copies, "LIST_BLOCK", 5)


@pytest.mark.parametrize("percent", [80, 85])
def test_links_among_texts_with_a_common_passage(spark, short_lists, percent):
    rows = texts(160)
    got = near_copies.near_duplicates(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"), percent=percent)
    assert [r.component_id for r in got.orderBy("doc_id").collect()] == brute_force(rows, percent)


def test_lists_grow_with_the_texts(spark, short_lists):
    """Twice the texts with one passage in common make twice the rows and no long list."""
    found = []
    for n in (400, 800):
        rows = [(i, t) for i, t in enumerate(texts(n, 300)) if i % 4 < 2]
        signs = near_copies.sketches(spark.createDataFrame(rows, "id long, text string"), 5).withColumnRenamed("id", "first")
        sizes = near_copies.listed_values(signs, 0.5).groupBy("v").count().collect()
        assert max(r["count"] for r in sizes) <= near_copies.LONG_LIST
        found.append(sum(r["count"] for r in sizes))
    assert found[1] < 2.1 * found[0]
