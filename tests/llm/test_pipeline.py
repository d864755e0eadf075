"""Every stage of the corpus pipeline on made-up documents with nulls, repeated rows and clashing column names."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, language_found string, hits_found string, row_number int, copies_taken int, copy_number int"
WORDS = {"en": "the and of ship harbour which through winter".split(), "de": "der und schiff hafen welche durch nicht wenn".split()}
PASSAGE = "one two three four five six seven eight nine ten eleven"


def made_up(seed: int, lang: str, n: int) -> str:
    r = np.random.default_rng(seed)
    return " ".join(f"{w}{r.choice(list('abcdefg'))}" for w in r.choice(WORDS[lang], n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [made_up(i, ("en", "de")[i % 2], 60) for i in range(40)]
    rows = [(i, t, ("en", "de")[i % 2], ["a", "b", None][i % 3]) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (1, texts[2] + " more", "en", "a"), (50, texts[4] + " end", "en", "b"), (51, f"{texts[6]} {PASSAGE} {texts[8]}", "en", "a")]
    rows += [(60, None, "en", "a"), (61, "", None, None), (62, " 12 !?", "de", "b"), (None, made_up(99, "en", 60), "en", "a")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "kept", "kept", 7, 7, 7) for r in rows], SCHEMA)
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet")


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is not None, i))


def test_language_stage_drops_texts_without_letters(spark, folder, docs):
    left = pipeline.keep_known_languages(spark, docs, folder)
    assert ids(left) == [None, 0, 0, 0, 1, 1, *range(2, 40), 50, 51]
    assert left.columns == docs.columns and {tuple(r)[5:] for r in left.collect()} == {("kept", "kept", 7, 7, 7)}


def test_near_copy_stage_judges_rows(spark, folder, docs):
    left = pipeline.drop_near_copies(spark, docs, folder).collect()
    texts = [r.text for r in left]
    # One of three equal rows, one of each pair of near copies, and the text that shares its id with a near copy.
    assert sum(r.doc_id == 0 for r in left) == 1 and len(left) == len(docs.collect()) - 4
    assert made_up(1, "de", 60) in texts and sum((t or "").startswith(made_up(2, "en", 60)) for t in texts) == 1
    assert {60, 61, 62, 51, None} <= {r.doc_id for r in left} and {tuple(r)[5:] for r in left} == {("kept", "kept", 7, 7, 7)}


def test_benchmark_stage_drops_the_passage_only(spark, folder, docs):
    left = pipeline.drop_benchmark_passages(spark, docs, folder)
    assert left.count() == docs.count() - 1 and 51 not in ids(left) and left.columns == docs.columns


def test_mix_stage_repeats_whole_documents(spark, folder, docs):
    mixed = pipeline.mix_sources(spark, docs, folder).collect()
    times = {}
    for r in mixed:
        times[r.doc_id, r.text] = times.get((r.doc_id, r.text), 0) + 1
    assert max(n for (i, _), n in times.items() if i != 0) <= 2 and times[60, None] == times[61, ""] == 1
    assert len(mixed) > docs.count() and {tuple(r)[5:] for r in mixed} == {("kept", "kept", 7, 7, 7)}


def test_all_stages_in_a_row(spark, folder):
    out = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in out} <= {None, *range(51)} and all(r.n_tokens > 1 for r in out)
    starts = sorted((r.start, r.n_tokens) for r in out)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))


def test_stages_of_an_empty_table(spark, folder, docs):
    for name, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
