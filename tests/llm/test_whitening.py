"""Whitening against numpy's eigenvectors, on vectors made up for these tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from waitlens.llm.queries import whitened_embeddings
from waitlens.llm.whitening import _squared_lengths, fit_whitening, principal_components, whiten


@pytest.mark.parametrize("values", [[3, 2, 1], [5, 5, 2, 2, 2], [1e6, 1, 1e-3, 1e-3 + 1e-9], [4, 0, 0], list(np.geomspace(1, 1e5, 40))])
def test_components_are_the_eigenvectors(values):
    rng = np.random.default_rng(1)
    turn, _ = np.linalg.qr(rng.standard_normal((len(values), len(values))))
    matrix = turn * np.array(values, float) @ turn.T
    found, vectors = principal_components((matrix + matrix.T) / 2, 16)
    expected = sorted((x for x in values if x), reverse=True)[:16]
    assert np.allclose(found, expected, rtol=1e-9, atol=1e-14 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(values))


def test_whitened_vectors_equal_a_plain_version(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * 2).astype(np.float32)
    vectors = np.r_[vectors, np.repeat(vectors[:1], 200, axis=0)]
    data = [(i, x.tolist()) for i, x in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1.0] * 5 + [None]), (903, [float("nan")] * 6), (904, [float("-inf")] * 6), (905, [1.0, 2.0])]
    frame = spark.createDataFrame(data + odd, "vec_id long, embedding array<float>").withColumn("whitening", F.lit(0))
    fitted = fit_whitening(frame, 4)
    rows, name = whiten(frame, fitted)
    got = {r.vec_id: r[name] for r in rows.collect()}
    assert rows.columns == [*frame.columns, name] and sorted(got) == [i for i, _ in data]

    steps = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(steps, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (steps - fit.mean(axis=0)) @ axes / np.sqrt(values)
    whitened = np.array([got[i].whitened for i, _ in data])
    assert np.allclose(np.abs(whitened), np.abs(expected), atol=1e-9)
    assert fitted.count == len(fit) and fitted.identity_error < 1e-9
    assert np.allclose(fitted.explained, values / np.trace(centred.T @ centred / len(fit)))
    exact = [sum((len(fit) * x - s) ** 2 for x, s in zip(row, fit.sum(axis=0).tolist())) for row in steps.tolist()]
    assert [int(got[i].deviation) for i, _ in data] == exact


def test_deviations_beyond_64_bits_stay_exact():
    assert _squared_lengths(np.array([[4_000_000_000, 3], [0, 1]])).to_pylist() == [16 * 10**18 + 9, 1]
    assert _squared_lengths(np.array([[3, 4]])).to_pylist() == [25]


def test_tables_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    unusable = spark.createDataFrame([(1, None), (3, [None])], schema)
    assert whiten(unusable, fit_whitening(unusable))[0].count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)
    rows, name = whiten(same, fit_whitening(same))
    assert [(r[name].whitened, r[name].deviation) for r in rows.collect()] == [([], 0)] * 2


def test_query_gives_every_component_of_every_vector(spark, small_dir, scratch_dir):
    spark.read.parquet(f"{small_dir}/embeddings.parquet").limit(0).write.parquet(f"{scratch_dir}/embeddings.parquet")
    assert whitened_embeddings(spark, scratch_dir).count() == 0
    rows = whitened_embeddings(spark, small_dir)
    assert rows.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"),
                           ("whitened", "double"), ("explained", "double"), ("identity_error", "double")]
    found = rows.collect()
    count = spark.read.parquet(f"{small_dir}/embeddings.parquet").count()
    assert len({(r.vec_id, r.component) for r in found}) == len(found) == 16 * count
    assert all(math.isfinite(r.whitened) and r.identity_error < 1e-4 for r in found)
