"""Tests for whitening against a dense eigendecomposition. All vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from mainsight.llm import queries
from mainsight.llm.subspace import (
    ConvergenceError,
    chebyshev_filter,
    leading_eigenpairs,
)
from mainsight.llm.whitening import Whitening, fit_whitening, with_whitened
from tests.llm.corpora import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.watching import get_physical_plan

SPECTRA = {
    "nearly white": np.linspace(1.05, 0.95, 96),
    "power law": 1 / np.arange(1, 97) ** 2,
    "one giant": np.append(1e7, np.linspace(2, 1, 95)),
    "tied": np.repeat([5.0, 3.0, 1.0], [4, 40, 52]),
    "nearly tied": np.append(np.linspace(3, 3 - 1e-7, 30), np.linspace(2, 1, 66)),
    "white": np.ones(96),
    "low rank": np.append([9.0, 4.0, 1.0], np.zeros(93)),
    "a hole below": np.append(np.linspace(1.05, 0.95, 95), 0),
}
INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def make_matrix_with_spectrum(spectrum: np.ndarray) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    ).Q
    return rotation * spectrum @ rotation.T


def make_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        pa.table({"embedding": pa.array(vectors, pa.list_(pa.float64()))})
    ).repartition(2)


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_converge_for_each_spectrum(name):
    spectrum = SPECTRA[name]
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    block_widths = []

    def multiply(block: np.ndarray) -> np.ndarray:
        block_widths.append(block.shape[1])
        return matrix @ block

    eigenpairs = leading_eigenpairs(
        multiply, 96, 16, tolerance=1e-13, max_passes=1000, seed=0
    )
    assert np.allclose(
        eigenpairs.values, spectrum[:16], rtol=0, atol=1e-12 * spectrum[0]
    )
    assert np.allclose(
        matrix @ eigenpairs.vectors,
        eigenpairs.vectors * eigenpairs.values,
        rtol=0,
        atol=1e-12 * spectrum[0],
    )
    assert np.allclose(
        eigenpairs.vectors.T @ eigenpairs.vectors, np.eye(16), atol=1e-13
    )
    assert eigenpairs.n_passes == len(block_widths) and max(block_widths) < 96
    assert max(block_widths) == 25 or name in ("nearly tied", "a hole below")


def test_filter_matches_chebyshev_polynomial_scaled_to_interval():
    eigenvalues = np.array([1.0, 1.5, 3.0, 4.0])
    identity = np.eye(4)
    filtered = chebyshev_filter(
        np.diag(eigenvalues).dot,
        identity,
        np.diag(eigenvalues),
        5,
        (1.0, 3.0),
        identity[:, :0],
    )
    assert np.allclose(np.diag(filtered), [-1, -0.5, 1, 362])


def test_raises_when_eigenpairs_do_not_converge():
    with pytest.raises(ConvergenceError):
        leading_eigenpairs(
            make_matrix_with_spectrum(SPECTRA["nearly white"]).dot,
            96,
            16,
            tolerance=1e-13,
            max_passes=4,
            seed=0,
        )


def test_query_matches_dense_eigendecomposition(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 56)) * 0.9 ** np.arange(56) * 40).astype(
        np.float32
    )
    vectors[200:] = vectors[0]
    embeddings = pa.array([*vectors.tolist(), *INVALID_VECTORS], pa.list_(pa.float32()))
    table = pa.table(
        {
            "vec_id": range(len(embeddings)),
            "embedding": embeddings,
            "whitened": ["theirs"] * len(embeddings),
        }
    )
    pq.write_to_dataset(
        table,
        tmp_path / "embeddings.parquet",
        max_rows_per_file=160,
        row_group_size=160,
    )
    whitened_df = queries.whitened_embeddings(spark, tmp_path)
    assert get_physical_plan(whitened_df).count("ArrowEvalPython") == 1
    result = whitened_df.toPandas().sort_values(["vec_id", "component"])

    quantized = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    scaled_deviations = 300 * quantized - quantized.sum(axis=0)
    eigenvalues, eigenvectors = (
        array[..., ::-1]
        for array in np.linalg.eigh(np.cov(scaled_deviations.T / 300, bias=True))
    )
    expected = (
        scaled_deviations / 300 @ eigenvectors[:, :32] / np.sqrt(eigenvalues[:32])
    )
    actual = {name: result[name].to_numpy().reshape(300, 32) for name in result}
    assert np.allclose(
        actual["whitened"],
        expected * np.sign(actual["whitened"][0] * expected[0]),
        rtol=0,
        atol=1e-7,
    )
    assert np.allclose(
        actual["explained"], eigenvalues[:32] / eigenvalues.sum(), rtol=1e-9, atol=0
    )
    assert (actual["deviation"].T == (scaled_deviations**2).sum(axis=1)).all() and (
        actual["vec_id"].T == np.arange(300)
    ).all()
    assert (actual["component"] == np.arange(1, 33)).all() and set(result.n) == {300}
    assert (
        result.identity_error.nunique() == 1 and 0 < result.identity_error.max() < 1e-9
    )


def test_keeps_invalid_rows_and_drops_zero_variance_components(spark):
    valid_vectors = [
        [1e9 + 1, 3.0, 0.0],
        [1e9 - 1, 3.0],
        [1e9 + 1, -3.0, 0.0],
        [1e9 - 1, -3.0, 0.0],
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(spark, [*valid_vectors, *valid_vectors, *INVALID_VECTORS])
    )
    model = fit_whitening(embeddings_df, 5)
    assert (
        model.n_rows == 8
        and np.allclose(model.variances, [9, 1])
        and np.allclose(model.explained, [0.9, 0.1])
    )
    whitened_df = with_whitened(embeddings_df, model, name="score")
    assert whitened_df.columns == ["embedding", *CONFLICTING_COLUMNS]
    scores = whitened_df.select("score").toArrow()["score"].to_pylist()
    assert scores.count(None) == len(INVALID_VECTORS)
    assert sorted(np.round(list(filter(None, scores)), 9).tolist())[::2] == [
        [-1, -1],
        [-1, 1],
        [1, -1],
        [1, 1],
    ]


@pytest.mark.parametrize(
    "vectors", [[], [[1.0, 2.0, 0.1], [3.0, -1.0, 0.2], [0.5, 0.0, 0.7]]]
)
def test_model_round_trips_through_write_and_read(spark, tmp_path, vectors):
    model = fit_whitening(make_embeddings_df(spark, vectors), 2)
    path = str(tmp_path / "model")
    model.write(spark, path)
    assert all(
        np.array_equal(value, getattr(model, name))
        for name, value in vars(Whitening.read(spark, path)).items()
    )


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[], []], [[0.1, 0.7]] * 3])
def test_returns_no_components_without_variance(spark, tmp_path, vectors):
    ids = pa.array(range(len(vectors)), pa.int64())
    embeddings = pa.array(vectors, pa.list_(pa.float32()))
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": embeddings}),
        tmp_path / "embeddings.parquet",
    )
    assert queries.whitened_embeddings(spark, tmp_path).collect() == []
