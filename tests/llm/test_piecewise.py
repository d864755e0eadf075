"""Fingerprints of made-up texts: equal, edited, unrelated and odd ones."""

import numpy as np
import pyarrow as pa

from shopflow.llm import piecewise


def made_up(seed: int, words: int) -> str:
    r = np.random.default_rng(seed)
    return " ".join("".join(r.choice(list("abcdefghijklmnop"), r.integers(2, 9))) for _ in range(words))


def prints(*texts):
    return piecewise.fingerprints(pa.array(texts, pa.string())).to_pylist()


def test_a_text_has_the_same_fingerprint_anywhere():
    texts = [made_up(i, n) for i, n in enumerate((1, 3, 50, 400, 4000, 60_000))] + ["", None, "abc", "line\n" * 5000, "ü€😀" * 30]
    together = prints(*texts)
    assert together == [prints(t)[0] for t in texts]
    assert piecewise.fingerprints(pa.array(["cut off", *texts]).slice(1)).to_pylist() == together
    assert together[6] == together[7] == "4::" and len(set(together)) == len(texts) - 1
    assert all(len(fine) <= 64 and len(coarse) <= 64 for _, fine, coarse in (p.split(":") for p in together))


def longest_common(a: str, b: str) -> int:
    row = [0] * (len(b) + 1)
    for x in a:
        row = [0] + [max(row[j + 1], 0) if x != y else row[j] + 1 for j, y in enumerate(b)]
        for j in range(len(b)):
            row[j + 1] = max(row[j + 1], row[j])
    return row[-1]


def test_likeness_of_signatures_is_one_less_their_edit_distance():
    r = np.random.default_rng(4)
    pairs = [("", ""), ("", "AB"), ("ABC", "ABC"), ("ABCD", "ABCD"), ("A" * 64, "A" * 64), ("ABCDE" * 12, "BCDEA" * 12)]
    pairs += [tuple("".join(r.choice(list("AB/+"), r.integers(0, 65))) for _ in range(2)) for _ in range(200)]
    got = piecewise.signature_likeness(*map(list, zip(*pairs)))
    for (a, b), found in zip(pairs, got):
        related = any(a[i:i + 4] in b for i in range(len(a) - 3))
        assert np.isclose(found, 2 * longest_common(a, b) / (len(a) + len(b)) if related else 0), (a, b)


def test_edited_texts_stay_alike_and_others_do_not():
    for n in (100, 1000, 20_000):
        texts = [made_up(i, n) for i in range(20)]
        inserted = [t[:len(t) // 3] + made_up(99, n // 10) + t[len(t) // 3:] for t in texts]
        assert piecewise.likeness(prints(*texts), prints(*inserted)).min() > 0.6
        assert piecewise.likeness(prints(*texts), prints(*texts[1:], texts[0])).max() < 0.3
    assert piecewise.likeness([None, "4::"], [None, "4::"]).tolist() == [0, 1]


def test_columns_keep_other_data(spark):
    df = spark.createDataFrame([(1, "some text", "x"), (1, "some text", "x"), (2, None, None)], "id int, body string, print string")
    got = piecewise.with_fingerprints(df, {"body": "print"})
    assert got.columns == ["id", "print"] and got.count() == 3
    alike = piecewise.with_likeness(got.selectExpr("print AS a", "print AS b"), {"alike": ("a", "b")})
    assert [r.alike for r in alike.collect()] == [1.0] * 3
    assert piecewise.with_fingerprints(df.limit(0), {"body": "f"}).count() == 0
