"""Whitening against the eigenvectors of the covariance, on vectors made up for the tests."""

import os
import tempfile

import numpy as np
import pytest

from supplyscope.llm import whitening

rng = np.random.default_rng(2)
VECTORS = rng.normal(size=(400, 6)) @ np.diag([5, 3, 2, 1, 0.5, 0.25]) + 3


def table(spark, vectors, more=()):
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame([*rows, *more], "vec_id long, embedding array<double>, whitened string")


def test_components_match_the_covariance(spark):
    odd = [(900, None, "x"), (901, [float("nan")] * 6, "x"), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (903, [1.0], "x"), (904, [], "x"), (None, VECTORS[0].tolist(), "x")]
    vectors = whitening.whole_vectors(table(spark, VECTORS, odd))
    x = np.vstack([VECTORS, VECTORS[:1]])
    model = whitening.fit_whitening(vectors, components=4)
    variances, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert model.n == 401 and model.variances == pytest.approx(variances[::-1][:4], rel=1e-12) and model.total == pytest.approx(variances.sum())
    assert np.abs(np.sum(model.directions * directions[:, ::-1][:, :4], axis=0)) == pytest.approx(np.ones(4), abs=1e-12)
    values = np.array([r.whitened for r in whitening.whiten(vectors, model).collect()])
    assert np.cov(values.T, bias=True) == pytest.approx(np.eye(4), abs=1e-10)
    assert whitening.distance_from_identity(vectors, model) < 1e-10


@pytest.mark.parametrize("scale", [1.0, 1e-7, 1e-12])
def test_nearly_flat_directions_keep_their_precision(spark, scale):
    x = np.column_stack([VECTORS[:, 0], VECTORS[:, 1], VECTORS[:, 0] + scale * VECTORS[:, 2]])
    vectors = whitening.whole_vectors(table(spark, x))
    model = whitening.fit_whitening(vectors)
    sizes = np.linalg.svd(x - x.mean(axis=0), compute_uv=False)
    rounding = 100 * np.finfo(float).eps / scale  # of the given numbers, seen from the flattest direction
    assert np.sqrt(model.variances * len(x)) == pytest.approx(sizes, rel=rounding)
    assert whitening.distance_from_identity(vectors, model) < rounding


def test_directions_without_variance_are_no_components(spark):
    whole = np.round(VECTORS * 64)
    flat = np.column_stack([whole[:, :2], np.full(400, 7.0), whole[:, 0] * 2])
    assert whitening.fit_whitening(whitening.whole_vectors(table(spark, flat))).directions.shape == (4, 2)
    same = whitening.whole_vectors(table(spark, np.ones((5, 3))))
    model = whitening.fit_whitening(same)
    assert len(model.variances) == 0 and all(r.whitened == [] for r in whitening.whiten(same, model).collect())


@pytest.mark.parametrize("rows", [0, 1, 40])
def test_components_of_a_stored_table(spark, rows):
    folder = tempfile.mkdtemp(prefix="vectors-")
    table(spark, VECTORS[:rows]).write.parquet(os.path.join(folder, "embeddings.parquet"))
    got = whitening.whitened_components(spark, folder).collect()
    steps = np.floor(64 * VECTORS[:rows]).astype(int) + 1_000_000
    deviation = ((rows * steps - steps.sum(axis=0)) ** 2).sum(axis=1)
    assert len(got) == (rows * 6 if rows > 1 else 0)
    assert all(r.deviation == deviation[r.vec_id] and r.n == rows and r.identity_error < 1e-4 for r in got)
    assert sum(r.explained for r in got if r.vec_id == 0) == pytest.approx(1 if rows > 1 else 0)
