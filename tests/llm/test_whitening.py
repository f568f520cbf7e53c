"""Whitened vectors compared with a direct eigendecomposition. All vectors are made up for the tests."""

import numpy as np
import pytest

from tallybayes.llm import queries, whitening

SCHEMA = "vec_id long, embedding array<double>, n string, x int"


def test_whitened_vectors_equal_a_direct_decomposition(spark, tmp_path):
    r = np.random.default_rng(7)
    vectors = (r.normal(size=(400, 40)) * np.linspace(3, 0.5, 40)).tolist()
    rows = list(enumerate(vectors)) + [(1000 + i, vectors[0]) for i in range(300)] + [(3, vectors[3])]
    odd = [(2000, None), (2001, [None] * 40), (2002, [float("nan")] * 40), (2003, [float("inf")] * 40)]
    spark.createDataFrame([(i, v, "clash", 1) for i, v in rows + odd], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.whiten_embeddings(spark, str(tmp_path)).toPandas()

    x = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    expected = (x - sums / n) @ axes[:, :16] / np.sqrt(values[:16])
    assert len(found) == 16 * len(rows) and (found["n"] == n).all() and (found["identity_error"] < 1e-9).all()
    for component, group in found.groupby("component"):
        by_id = group.drop_duplicates("vec_id").set_index("vec_id")
        order = [i for i, _ in rows]
        white = by_id.loc[order, "whitened"].to_numpy()
        sign = np.sign(white @ expected[:, component - 1])
        assert white * sign == pytest.approx(expected[:, component - 1], abs=1e-7)
        assert by_id["explained"].to_numpy() == pytest.approx(values[component - 1] / values.sum(), rel=1e-9)
        assert by_id.loc[order, "deviation"].tolist() == ((n * x - sums) ** 2).sum(1).tolist()


def test_tables_without_variance(spark):
    for rows in ([], [(1, None, "", 1)], [(1, [1.0, 2.0], "", 1)] * 3):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
    flat = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0], "", 1), (2, [3.0, 2.0], "", 1)], SCHEMA)).toPandas()
    assert flat["component"].tolist() == [1, 1] and sorted(flat["whitened"]) == pytest.approx([-1, 1]) and flat["explained"].tolist() == [1, 1]


@pytest.mark.parametrize("spectrum", [[9.0] * 20 + [1.0] * 40, np.linspace(2, 1, 80), 1.0 / np.arange(1, 100) ** 3])
def test_leading_pairs_of_known_spectra(spectrum):
    r = np.random.default_rng(1)
    axes = np.linalg.qr(r.normal(size=(len(spectrum), len(spectrum))))[0]
    covariance = (axes * spectrum) @ axes.T
    values, vectors = whitening.leading_pairs(lambda block: covariance @ block, len(spectrum), 16)
    assert values == pytest.approx(spectrum[:16], abs=1e-12 * spectrum[0] * 10)
    assert np.abs(covariance @ vectors - vectors * values).max() < 1e-11


def test_deviations_beyond_64_bits_are_null():
    x = np.array([[10**9, 0], [1, 1]])
    assert whitening.squared_deviation(x, 10**6, np.array([0, 0])).to_pylist() == [None, 2 * 10**12]
