import math

import numpy as np
import pytest

from cadence.llm import whitening


def spectrum(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    m = (q * values) @ q.T
    return (m + m.T) / 2


@pytest.mark.parametrize("values", [
    [9, 5, 3, 2, 1, 0.5, 0.2, 0.1, 0.05, 0.01], [4, 4, 4, 1, 1, 0], [1 + 1e-9, 1, 1 - 1e-9, 0.5], [7], [0, 0, 3, 0],
    list(np.linspace(1, 1.2, 40)), [1e6, 1, 1e-3]])
def test_components_equal_those_of_a_full_decomposition(values):
    m = spectrum(np.array(values, float))
    got, vectors = whitening.leading_components(m, 8)
    want = np.sort(np.linalg.eigvalsh(m))[::-1]
    want = want[want > 1e-12 * np.trace(m)][:8]
    assert np.allclose(got, want, rtol=1e-9, atol=1e-12 * np.trace(m))
    assert np.allclose(vectors @ vectors.T, np.eye(len(got)), atol=1e-10)
    assert np.allclose(m @ vectors.T, vectors.T * got, atol=1e-9 * np.trace(m))


def test_counts_of_eigenvalues_above_a_shift():
    m = spectrum(np.array([5.0, 3, 3, 1, -2]))
    assert [whitening.eigenvalues_above(m, s) for s in (-3, 0, 2, 4, 6)] == [5, 4, 3, 1, 0]
    assert whitening.eigenvalues_above(np.array([[0.0, 1], [1, 0]]), 0) == 1


def test_whitened_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(300, 10)) @ np.diag([3, 2, 1.5, 1, .8, .6, .5, .4, .3, .2])
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(base)] + [(5, base[5].tolist(), None), (None, base[6].tolist(), None)]
    odd = [(900, None, None), (901, [1.0, None] * 5, None), (902, [math.nan] * 10, None), (903, [math.inf] + [0.0] * 9, None),
           (904, [1.0], None), (905, [], None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component string").repartition(5)
    got = whitening.whiten_vectors(df).collect()
    x = [[math.floor(1024 * c) + 100000 for c in v] for _, v, _ in rows]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    e, v = np.linalg.eigh(np.cov(np.array(x).T, bias=True))
    e, v = e[::-1], v.T[::-1]
    assert len(got) == 8 * n and {r.n for r in got} == {n}
    assert max(r.identity_error for r in got) < 1e-8
    at = {(r.vec_id, r.component): r for r in got}
    for k in range(8):
        sign = np.sign(at[0, k + 1].whitened * ((np.array(x[0]) - np.array(sums) / n) @ v[k]))
        for i in (0, 5, 17, 299):
            r = at[i, k + 1]
            assert r.whitened == pytest.approx(sign * ((np.array(x[i]) - np.array(sums) / n) @ v[k]) / e[k] ** .5, abs=1e-7)
            assert r.deviation == sum((n * a - s) ** 2 for a, s in zip(x[i], sums))
            assert r.explained == pytest.approx(e[k] / e.sum(), rel=1e-9)


def test_nothing_to_whiten(spark):
    kind = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]):
        assert whitening.whiten_vectors(spark.createDataFrame(rows, kind)).collect() == []


def test_a_deviation_too_great_for_a_long_is_null():
    model = whitening.Whitener(3, np.array([0, 0]), np.ones(1), np.eye(1, 2), 1.0)
    assert model.deviations(np.array([[2 ** 40, 1], [1, 2]])).to_pylist() == [None, 45]
