"""Corpus operators on small made-up rows, against brute force, round trips and held-out rows."""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopflow.llm import (decontaminate, elias_fano, jobs, language, mixing, near_copies, neighbours, personal_data, repeats,
                          tagger, tokens, url_rules)

DOCS = "doc_id long, text string, source string, score double, language string"


def made_up_words(seed: int, n: int) -> list[str]:
    r = np.random.default_rng(seed)
    return ["".join(r.choice(list("abcdefgh"), 4)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: null, empty, blank and very long texts, copies, near copies and a null key."""
    base = made_up_words(1, 200)
    near = base[:100] + ["other"] + base[101:]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(near), None, "", " \n\t", "one two", "one two", "One two",
             " ".join(made_up_words(2, 60) + base[:50]), " ".join(made_up_words(3, 30_000)), "x " * 80, "Ünï\u2003côdé a.b@c.de"]
    rows = [(i, t, ["b", "a", None][i % 3], 0.5, "kept") for i, t in enumerate(texts)] + [(None, "no key at all here", "a", None, None)]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_languages_of_held_out_texts_and_spans(spark):
    vocabularies = {"en": "the and of ship harbour which through winter".split(), "de": "der und schiff hafen welche durch winter nicht".split(),
                    "ru": "корабль зима который через гавань море".split()}
    r = np.random.default_rng(0)
    make = lambda lang, n: " ".join(r.choice(vocabularies[lang], n))
    train = spark.createDataFrame([(make(k, 40), k) for k in vocabularies for _ in range(20)] + [(None, "en"), ("x", None)], "text string, lang string")
    model = language.train(train)
    tests = [(make(k, 12), k) for k in vocabularies for _ in range(5)] + [(None, "und"), ("", "und"), ("12 !?", "und")]
    got = language.identify(spark.createDataFrame(tests, "text string, want string"), model).collect()
    assert all(row.language.lang == row.want and 0 <= row.language.score <= 1 for row in got)
    mixed = make("en", 30) + " " + make("de", 30)
    spans = language.identify(spark.createDataFrame([(mixed,)], "text string"), model).first().language.spans
    assert [s.lang for s in spans] == ["en", "de"] and spans[0].start == 0 and spans[1].end == len(mixed)


def test_language_keeps_columns_and_needs_no_training_rows(docs, empty):
    model = language.train(empty, lang="source")
    got = language.identify(docs, model).collect()
    assert len(got) == docs.count() and {r.language.lang for r in got} == {"und"} and got[0].score == 0.5


def test_nearest_equals_brute_force(spark):
    r = np.random.default_rng(4)
    table = r.normal(size=(300, 16)).round(3)
    table[7] = table[20]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [1.0]), (None, [1.0] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)] + odd, "vec_id long, embedding array<double>")
    got = neighbours.nearest(rows, F.col("vec_id") % 50 == 0, k=5).orderBy("query_id", "rank").collect()
    want = []
    for q in range(0, 300, 50):
        score = (table * table[q]).sum(axis=1)
        want += [(q, i) for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
    assert [(g.query_id, g.vec_id) for g in got] == want
    assert neighbours.nearest(rows.limit(0), F.lit(True), k=5).count() == 0


def test_targets_stop_at_twice_the_size():
    assert mixing.share_out([10, 100, 100], [5, 2, 1], 315) == [20.0, pytest.approx(590 / 3), pytest.approx(295 / 3)]
    assert mixing.share_out([0, 10], [1, 1], 15) == [0.0, 15.0]


def test_mix_meets_targets_and_repeats(spark, docs, empty):
    r = np.random.default_rng(2)
    rows = [(i, "w " * int(n), "abc"[i % 3]) for i, n in enumerate(r.integers(0, 60, 600))]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(df, (5, 2, 1), 1.5).collect()
    assert sorted(got) == sorted(mixing.mix(df.repartition(5), (5, 2, 1), 1.5).collect())
    for source in "abc":
        own = [g for g in got if g.source == source]
        assert abs(sum(g.size * g.copies for g in own) / own[0].target - 1) < 0.01 and {g.copies for g in own} <= {0, 1, 2}
    assert mixing.mix(docs, (5, 2, 1), 1.5).count() == docs.count() and mixing.mix(empty, (1,), 1.5).count() == 0


def test_near_copies_equal_brute_force(docs, empty):
    rows = {r.doc_id: [w.translate({i: i + 32 for i in range(65, 91)}) for w in words(r.text)] for r in docs.collect() if r.doc_id is not None}
    sets = {k: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in rows.items()}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    got = near_copies.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got if r.doc_id is not None} == {
        k: (len(sets[k]), g, g == k) for k, g in group.items()}
    assert [r.kept for r in got if r.doc_id is None] == [True]
    assert near_copies.near_duplicates(empty).count() == 0


def test_large_groups_are_linked_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "LIST_BLOCK", 7)
    monkeypatch.setattr(near_copies, "FAMILY_BLOCK", 900)
    base = made_up_words(5, 120)
    rows = [(i, " ".join(base[:i] + [f"new{i}"] + base[i + 1:])) for i in range(40)]
    got = near_copies.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_repeats_equal_brute_force(docs, empty):
    least = 9
    rows = {r.doc_id: words(r.text) for r in docs.collect() if r.doc_id is not None}
    places = {}
    for k, w in rows.items():
        for i in range(len(w) - least + 1):
            places.setdefault(tuple(w[i:i + least]), []).append((k, i))
    gone = {(k, i + j) for found in places.values() if len(found) > 1 for k, i in found for j in range(least)}
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in repeats.cut_repeats(docs, least=least).collect()}
    assert got.pop(None)[1] == 0
    for k, w in rows.items():
        kept = [x for i, x in enumerate(w) if (k, i) not in gone]
        assert got[k] == (len(w), len(w) - len(kept), " ".join(kept))
    assert repeats.cut_repeats(empty).count() == 0


def test_token_shards_round_trip(spark, docs, empty, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER)
    tokens.write_shards(docs, str(tmp_path / "t"), path, 1, shard_tokens=5000)
    own = tokens.Encoder(path).tokenizer
    got = tokens.read_documents(spark, str(tmp_path / "t")).orderBy("start").collect()
    texts, start = {r.doc_id: r.text or "" for r in docs.collect()}, 0
    assert [g.key for g in got] == [None, *range(len(got) - 1)]
    for g in got:
        want = np.array(own.encode(texts[g.key], add_special_tokens=False).ids + [1], "<u4")
        assert bytes(g.ids) == want.tobytes() and (g.start, g.n_tokens) == (start, len(want))
        start += g.n_tokens
    tokens.write_shards(empty, str(tmp_path / "e"), path, 1)
    assert tokens.read_documents(spark, str(tmp_path / "e")).count() == 0


def test_grammar_reads_any_range():
    ids = np.random.default_rng(1).choice(30, 20_000, p=np.arange(1, 31) / 465).astype(np.uint32)
    grammar, sequence = tokens.compress(ids, 50)
    table = tokens.expansions(grammar)
    assert len(sequence) < len(ids) and (tokens.expand(table, sequence) == ids).all()
    for start, end in ((0, 1), (777, 1500), (19_990, 20_000)):
        assert (tokens.read_range(table, sequence, start, end) == ids[start:end]).all()


def test_grammar_shortens_until_nothing_pays():
    passage = np.random.default_rng(2).integers(0, 1000, 500).astype(np.uint32)
    grammar, sequence = tokens.compress(np.tile(passage, 60), 1000)
    assert grammar.spans.max() >= 16 and len(sequence) < 60 * 500 / 12
    assert (tokens.expand(tokens.expansions(grammar), sequence) == np.tile(passage, 60)).all()
    assert [len(tokens.compress(np.full(n, 3, np.uint32), 10)[1]) for n in (0, 1)] == [0, 1]


def test_tagger_gradient_and_learning():
    r = np.random.default_rng(0)
    chars, tags = r.integers(0, 130, (4, 10)).astype(np.uint8), r.integers(0, 5, (4, 10))
    weights = tagger.new_weights(5)
    _, gradient = tagger.loss_gradient(weights, chars, tags)
    for name in ("moves", "out", "left_again"):
        at = tuple(n // 2 for n in weights[name].shape)
        sides = []
        for step in (0.05, -0.05):
            moved = {**weights, name: weights[name].copy()}
            moved[name][at] += step
            sides.append(tagger.loss_gradient(moved, chars, tags)[0])
        assert abs((sides[0] - sides[1]) / 0.1 - gradient[name][at]) < 2e-3
    # Digits are one kind, all else is outside: held-out rows must be tagged right.
    chars = r.choice(np.frombuffer(b"abc 123", np.uint8), (300, 24))
    digit = (chars >= 48) & (chars < 58)
    tags = np.where(digit, np.where(np.pad(digit, ((0, 0), (1, 0)))[:, :-1], 2, 1), 0)
    found, _ = tagger.decode(tagger.train(chars[:250], tags[:250], 3, steps=150), chars[250:])
    assert (found == tags[250:]).mean() > 0.97


def test_personal_data_patterns(docs):
    # All made up for the test.
    text = "x a.b@c.de, 10.0.0.300 10.0.0.30, 4111 1111 1111 1111 or 4111 1111 1111 1112; +49 (30) 123-4567 @ +1 2"
    spans, _ = personal_data.pattern_spans(text)
    assert [(personal_data.KINDS[k], text[a:b]) for a, k, b in spans] == [
        ("email", "a.b@c.de"), ("ip", "10.0.0.30"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 123-4567")]
    assert personal_data.pattern_spans("7" * 200_000)[0] == []
    got = personal_data.find_personal_data(docs, tagger.new_weights(9), result="score").collect()
    assert len(got) == docs.count() and [r.score.base for r in got if r.doc_id == 12] == [["email:9:17"]]


def test_tagger_finds_numbers_without_a_pattern(spark):
    # All numbers and addresses are made up for the test.
    r = np.random.default_rng(8)
    plain = made_up_words(9, 400)
    known = ["a.b@c.de", "10.0.0.30", "4111 1111 1111 1111", "+49 30 1234567", "17", "2021"]
    text = lambda middle: " ".join([*r.choice(plain, 12), middle, *r.choice(plain, 12)])
    weights = personal_data.learn(spark.createDataFrame([(text(known[i % 6]),) for i in range(600)], "text string"))
    for kind, wanted in (("phone", ["030 1234567", "555-123-4567", "(212) 555-0187"]), (None, ["2023-11-05", "1234 5678 1234 5678"])):
        texts = [text(w) for w in wanted for _ in range(10)]
        found = personal_data.find_personal_data(spark.createDataFrame([(t,) for t in texts], "text string"), weights).collect()
        places = [(x.text.index(w), w) for x, w in zip(found, np.repeat(wanted, 10))]
        right = [x.personal.all == ([f"{kind}:{at}:{at + len(w)}"] if kind else []) for x, (at, w) in zip(found, places)]
        assert np.mean(right) >= 0.8


def test_elias_fano_finds_members_only():
    r = np.random.default_rng(3)
    for n, universe in ((0, 9), (1, 5), (400, 600), (3000, 2**33)):
        values = np.unique(r.integers(0, universe, n))
        wanted = np.concatenate([values, r.integers(0, universe, 300)])
        where = {v: i for i, v in enumerate(values)}
        assert list(elias_fano.find(elias_fano.encode(values, universe), wanted)) == [where.get(v, -1) for v in wanted]
        assert elias_fano.get(elias_fano.encode(values, universe), np.arange(len(values))).tolist() == values.tolist()


def test_contamination_spans_and_cut(spark, docs, empty):
    items = spark.createDataFrame([(1, "One TWO three four-five six seven eight nine ten eleven"), (2, "short, item"), (None, "no id"), (3, None), (4, "--")],
                                  "item_id long, text string")
    windows = decontaminate.item_windows(items)
    text = "é zero one two three four five six seven eight nine ten eleven end. A short item"
    df = spark.createDataFrame([(text,), ("clean words only",), (None,)], "text string")
    found = decontaminate.find_contamination(df, windows)
    rows = found.select("text", "hits", decontaminate.hit_words(F.col("hits.spans")).alias("n"),
                        decontaminate.without_spans(F.col("text"), F.col("hits.spans")).alias("left")).collect()
    assert [(r.n, r.hits.items) for r in rows] == [(13, ["1", "2"]), (0, []), (0, [])]
    assert rows[0].left == "é zero  end. A " and rows[1].left == "clean words only"
    assert decontaminate.find_contamination(docs, decontaminate.item_windows(items.limit(0)), result="score").where("size(score.spans) > 0").count() == 0
    assert decontaminate.find_contamination(empty, windows).count() == 0


def test_url_rules_and_reputation(spark):
    rules = [url_rules.Rule("allow", "org", "/"), url_rules.Rule("block", "bad.org", "/x")]
    urls = ["http://A.bad.org/x1?q#f", "https://bad.org/y", "http://notbad.org", "no url", None, "x://h?a/b"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = [tuple(r)[:5] for r in url_rules.judge_urls(df, rules).orderBy("page_id").collect()]
    assert got == [(0, "a.bad.org", "/x1", "bad.org/x", "block"), (1, "bad.org", "/y", "org/", "allow"), (2, "notbad.org", "", None, "allow"),
                   (3, "", "", None, "allow"), (4, "", "", None, "allow"), (5, "h", "", None, "allow")]
    pages = [("spam.example.com", True)] * 60 + [("good.example.com", False)] * 60 + [("new.example.com", None)]
    table = {r.host: r for r in url_rules.reputation(spark.createDataFrame(pages, "host string, bad boolean")).collect()}
    assert table["spam.example.com"].low > 0.5 > table["new.example.com"].low > table["good.example.com"].low
    assert url_rules.judge_urls(df.limit(0), rules).count() == 0
