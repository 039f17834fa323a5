"""Whitening against the eigenvectors of the covariance matrix."""

import numpy as np
from pyspark.sql import functions as F

from innsight.llm import queries, whitening


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], "id long, v array<double>, whitened string")


def _whitened(rows, k):
    found = whitening.fit(rows, "v", k)
    return found, {r.id: r.whitened for r in whitening.whiten(rows, "v", found).collect()}


def _reference(x, k):
    centred = x - x.mean(axis=0)
    e, axes = np.linalg.eigh(centred.T @ centred / len(x))
    return e[::-1][:k] / e.sum(), centred @ axes[:, ::-1][:, :k] / np.sqrt(e[::-1][:k])


def test_components_match_eigenvectors_far_from_the_origin(spark):
    rng = np.random.default_rng(2)
    x = np.floor(rng.normal(size=(600, 8)) @ rng.normal(size=(8, 8)) * 50 * 3.0 ** np.arange(8)) + 1e6
    odd = [None, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8, [], [1.0]]
    found, places = _whitened(_table(spark, [*x.tolist(), *odd]).repartition(5), 5)
    explained, want = _reference(x, 5)
    got = np.array([places[i] for i in range(600)])
    assert found.n == 600 and found.identity_error < 1e-9
    np.testing.assert_allclose(found.explained, explained, rtol=1e-9)
    np.testing.assert_allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-7)
    assert all(places[600 + i] is None for i in range(len(odd)))


def test_small_variances_beside_large_ones(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 4)) * [1e6, 1.0, 1e-2, 1e-3]
    found, _ = _whitened(_table(spark, x.tolist()), 4)
    assert found.matrix.shape == (4, 4) and found.identity_error < 1e-6


def test_dependent_and_constant_dimensions_give_no_components(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 2))
    rows = _table(spark, np.column_stack([x, x.sum(axis=1), np.full(200, 7.0)]).tolist())
    found, _ = _whitened(rows.union(rows), 4)
    assert found.n == 400 and found.matrix.shape == (4, 2) and found.identity_error < 1e-9
    assert whitening.fit(_table(spark, [[1.0, 2.0]] * 3), "v").matrix.shape == (2, 0)
    assert whitening.fit(rows.limit(0), "v") is None


def test_job_over_the_vectors_table(spark, tmp_path):
    rng = np.random.default_rng(6)
    v = rng.normal(size=(90, 40))
    rows = [(i, x) for i, x in enumerate(v.tolist())] + [(90, None), (91, [float("nan")] * 40)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.whitened_vectors(spark, str(tmp_path))
    x = np.floor(v.astype(np.float32).astype(float) * 64).astype(int) + 1_000_000
    deviation = ((90 * x - x.sum(axis=0)) ** 2).sum(axis=1)
    got = found.groupBy("vec_id").agg(F.count("whitened").alias("k"), F.first("deviation").alias("d")).collect()
    assert {r.vec_id: (r.k, r.d) for r in got} == {i: (32, int(d)) for i, d in enumerate(deviation)}
    assert found.agg(F.max("identity_error")).first()[0] < 1e-9 and {r.n for r in found.select("n").collect()} == {90}
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "none/embeddings.parquet"))
    assert queries.whitened_vectors(spark, str(tmp_path / "none")).dtypes == found.dtypes
