import numpy as np
import pytest

from panelwise.llm.whitening import leading_eigenpairs, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, n int"


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_matches_a_dense_decomposition(spark, scratch):
    rng = np.random.default_rng(1)
    vectors = (rng.standard_normal((400, 20)) * np.linspace(0.4, 0.1, 20)).astype(np.float32)
    vectors[300:] = vectors[7]  # repeated rows count once
    odd = [(900, None, 1), (901, [], 1), (902, [None] + [0.1] * 19, 1), (903, [float("nan")] + [0.1] * 19, 1), (904, [float("inf")] + [0.1] * 19, 1)]
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)] + [(None, vectors[3].tolist(), None), *odd]
    got = whitened_embeddings(spark, write(spark, scratch, rows)).toPandas()

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    covariance = np.cov(fitted.T, bias=True)
    values, components = np.linalg.eigh(covariance)
    expected = (x - sums / n) @ components[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])

    assert len(got) == 401 * 16 and set(got["n"]) == {n}
    named = got.dropna(subset="vec_id").sort_values(["vec_id", "component"])
    found = named["whitened"].to_numpy().reshape(400, 16)
    assert np.allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-7)
    assert named["deviation"].to_numpy().reshape(400, 16)[:, 0].tolist() == np.square(n * x - sums).sum(1).tolist()
    assert np.allclose(named["explained"].to_numpy()[:16], values[::-1][:16] / np.trace(covariance), rtol=1e-9)
    assert got["identity_error"].nunique() == 1 and got["identity_error"].iloc[0] < 1e-9


@pytest.mark.parametrize("spectrum", [np.linspace(1.8, 1, 64), 1 / np.arange(1, 121), np.r_[3.0, 3.0, 2.0, np.zeros(27)], np.ones(9)])
def test_eigenpairs_reach_double_precision(spectrum):
    size = len(spectrum)
    turn = np.linalg.qr(np.random.default_rng(5).standard_normal((size, size)))[0]
    matrix = (turn * spectrum) @ turn.T
    values, vectors = leading_eigenpairs(lambda block: matrix @ block, size, 16)
    assert np.allclose(values, spectrum[:16], atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_tables_without_variance(spark, scratch):
    assert whitened_embeddings(spark, write(spark, f"{scratch}/a", [])).count() == 0
    assert whitened_embeddings(spark, write(spark, f"{scratch}/b", [(1, [0.5, 0.25], 0), (2, [0.5, 0.25], 0)])).count() == 0
    two = whitened_embeddings(spark, write(spark, f"{scratch}/c", [(1, [0.5, 0.25], 0), (2, [0.75, 0.25], 0)])).collect()
    assert [(r.component, round(abs(r.whitened), 9), round(r.explained, 9)) for r in two] == [(1, 1.0, 1.0)] * 2
