"""Leading directions and whitened vectors against numpy's eigensolver and plain whole-number sums."""

import numpy as np
import pytest

from shopflow.llm import spectrum, whitening


def symmetric(values):
    q, _ = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values), len(values))))
    return (lambda a: (a + a.T) / 2)(q @ np.diag(values) @ q.T)


@pytest.mark.parametrize("values", [[2.0], [5, 5, 5, 4, 4, 1, 0.5], [3] * 6, [1, 0, 0, 0], [1e-9, 1, 1e6], [2, 1, -1, -7],
                                    np.random.default_rng(1).random(80)])
def test_leading_eigenpairs_match_a_full_decomposition(values):
    a = symmetric(np.array(values, float))
    found, vectors = spectrum.leading_eigenpairs(a, 4)
    want = np.linalg.eigvalsh(a)[::-1][:4]
    scale = np.abs(want).max()
    assert np.allclose(found, want[:len(found)], atol=1e-12 * scale, rtol=0) and all(want[len(found):] < 1e-12 * scale)
    assert np.allclose(a @ vectors.T, vectors.T * found, atol=1e-12 * scale)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)


def test_inertia_counts_eigenvalues_above_any_shift():
    values = np.array([4.0, 3, 3, 1, 0, -2])
    a = symmetric(values)
    for shift in (-3, -1, 0.5, 2, 3.5, 5):
        assert spectrum.count_above(a, shift) == (values > shift).sum()
    assert spectrum.leading_eigenpairs(np.zeros((3, 3)), 2)[0].size == 0


SCHEMA = "id int, embedding array<float>, white string"


def test_whitened_vectors_have_exact_deviations_and_ignore_copies(spark):
    r = np.random.default_rng(5)
    vectors = (r.standard_normal((60, 5)) * [3, 2, 1, 1, 0.5]).tolist()
    rows = list(enumerate(vectors + [vectors[0]] * 40)) + [(100, None), (101, [1.0, None, 0.0, 0.0, 0.0]), (102, [float("nan")] * 5),
                                                           (103, [float("inf"), 0.0, 0.0, 0.0, 0.0]), (104, [1.0, 2.0]), (105, [])]
    df = spark.createDataFrame([(i, v, "an input column of the same name") for i, v in rows], SCHEMA)
    model = whitening.fit(df)
    x = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int)
    assert model.n == 60 and list(model.sums) == x.sum(axis=0).tolist() and model.identity_error < 1e-10
    got = {row.id: row.white for row in whitening.whiten(df, model).collect()}
    assert len(got) == 106 and all(got[i] is None for i in range(100, 106))
    assert [got[i].deviation for i in range(60)] == ((60 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    white = np.array([got[i].components for i in range(60)])
    assert white.shape == (60, 4) and np.allclose(white.T @ white / 60, np.eye(4), atol=1e-10)
    assert got[0] == got[99]


def test_no_vectors_one_vector_and_numbers_beyond_a_long(spark):
    assert whitening.fit(spark.createDataFrame([(1, None, None)], SCHEMA)) is None
    one = spark.createDataFrame([(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)], SCHEMA)
    model = whitening.fit(one)
    assert model.n == 1 and len(model.values) == 0
    assert [tuple(r.white) for r in whitening.whiten(one, model).collect()] == [(0, [])] * 2
    large = spark.createDataFrame([(1, [1e12, 0.0], None), (2, [-1e12, 1.0], None)], SCHEMA)
    assert [r.white.deviation for r in whitening.whiten(large, whitening.fit(large)).collect()] == [None, None]
