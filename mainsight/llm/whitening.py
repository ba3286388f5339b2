"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

Raw embeddings share a mean offset and a few dominant directions, which inflate their similarity. Whitened embeddings
are centred and uncorrelated, so distances weight every direction equally.

The covariance matrix is never formed. The vectors are materialized once as dense blocks, and each pass computes
`X'(X Q)` on the centred blocks for the tall-skinny matrix `Q` supplied by `subspace`. A task holds one block and one
partial sum, and the partial sums are aggregated in a shuffle, so the data shuffled per task and collected to the
driver does not grow with the row count. The fit uses all rows, without sampling.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mainsight.llm.expressions import resize_vector
from mainsight.llm.subspace import leading_eigenpairs
from mainsight.llm.tasks import ship_library, to_list_array, to_matrix
from mainsight.session import materialize_as_table

_ENTRIES_PER_BLOCK = 1 << 13


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening transform and its accuracy diagnostics.

    The mean is stored as `origin + drift`, which is more precise than a single double for vectors far from zero. Each
    column of `components` is a unit eigenvector, signed so that its largest-magnitude entry is positive. `residual`
    measures convergence, as in `subspace.Eigenpairs`. `identity_error` is the largest absolute difference between the
    empirical whitened covariance and the identity matrix.
    """

    n_rows: int
    origin: np.ndarray
    drift: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float = 0.0
    residual: float = 0.0
    identity_error: float = 0.0
    n_passes: int = 0

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.origin - self.drift) @ (
            self.components / np.sqrt(self.variances)
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the transform as a single Parquet row in a new directory, so it can be reused on new vectors."""
        fields = {
            name: to_list_array(value.reshape(1, -1)) if np.ndim(value) else [value]
            for name, value in vars(self).items()
        }
        spark.createDataFrame(pa.table(fields)).coalesce(1).write.parquet(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a saved transform with no loss of precision."""
        row = spark.read.parquet(path).first().asDict()
        fields = {
            name: np.array(value, np.float64) if isinstance(value, list) else value
            for name, value in row.items()
        }
        shape = len(fields["origin"]), len(fields["variances"])
        return cls(**fields | {"components": fields["components"].reshape(shape)})


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is not null and has no null, NaN or infinite elements."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def fit_whitening(
    df: DataFrame,
    n_components: int,
    column: str = "embedding",
    *,
    tolerance: float = 1e-13,
    max_passes: int = 1000,
    seed: int = 0,
) -> Whitening:
    """Fit a whitening transform to all valid vectors in `column`, including duplicates. Other columns are ignored.

    Vectors are zero-padded to the length of the longest. Directions whose variance is numerically zero at the given
    `tolerance` cannot be scaled and are dropped, so the result may have fewer than `n_components` components, or none
    if the input is empty or all vectors are equal. Components with equal variance form an arbitrary orthonormal basis
    of their eigenspace. Raises `ConvergenceError` if the components do not converge.
    """
    if n_components < 1:
        raise ValueError("There must be at least one component.")
    ship_library(df.sparkSession)
    vectors = df.select(F.col(column).alias("vector")).filter(
        is_valid_vector(F.col("vector"))
    )
    n_rows, dimension = vectors.select(F.count("*"), F.max(F.size("vector"))).first()
    if not dimension:
        return Whitening(
            n_rows, np.empty(0), np.empty(0), np.empty((0, 0)), np.empty(0)
        )
    blocks = _to_dense_blocks(vectors, dimension)

    def compute_mean(block_sum_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        return _sum_over_blocks(blocks, dimension, block_sum_fn) / n_rows

    origin = compute_mean(lambda block: block.sum(axis=0))
    moments = compute_mean(
        lambda block: np.stack(
            [((block - origin) ** power).sum(axis=0) for power in (1, 2)]
        )
    )
    drift, mean_squares = moments.reshape(2, dimension)
    total_variance = float((mean_squares - drift**2).sum())
    if total_variance <= tolerance * mean_squares.sum():
        return Whitening(n_rows, origin, drift, np.empty((dimension, 0)), np.empty(0))

    def multiply_by_covariance(basis: np.ndarray) -> np.ndarray:
        def multiply_block(block: np.ndarray) -> np.ndarray:
            centred = block - origin - drift
            return centred.T @ (centred @ basis)

        return compute_mean(multiply_block).reshape(basis.shape)

    eigenpairs = leading_eigenpairs(
        multiply_by_covariance,
        dimension,
        min(n_components, dimension),
        tolerance,
        max_passes,
        seed,
    )
    has_variance = eigenpairs.values > 10 * tolerance * eigenpairs.values[0]
    variances = eigenpairs.values[has_variance]
    components = eigenpairs.vectors[:, has_variance]
    components = components * np.sign(
        components[np.abs(components).argmax(axis=0), np.arange(len(variances))]
    )
    fitted_params = n_rows, origin, drift, components, variances
    error = _identity_error(Whitening(*fitted_params), compute_mean)
    return Whitening(
        *fitted_params, total_variance, eigenpairs.residual, error, eigenpairs.n_passes
    )


def with_whitened(
    df: DataFrame, model: Whitening, column: str = "embedding", name: str = "whitened"
) -> DataFrame:
    """Add or replace the column `name` with the whitened vector, or null if the input vector is invalid.

    All rows and other columns are preserved. Vectors are truncated or zero-padded to the model's input dimension.
    """
    ship_library(df.sparkSession)
    dimension = len(model.origin)
    is_valid = is_valid_vector(F.col(column))

    @F.arrow_udf("array<double>")
    def whiten(vectors: pa.Array) -> pa.Array:
        return to_list_array(model.apply(to_matrix(vectors, dimension)))

    vector_or_empty = F.when(is_valid, F.col(column)).otherwise(F.array())
    return df.withColumn(
        name, F.when(is_valid, whiten(resize_vector(vector_or_empty, dimension)))
    )


def _to_dense_blocks(vectors: DataFrame, dimension: int) -> DataFrame:
    """Materialize vectors as dense matrix blocks that each pass can multiply without parsing. Uses float32 if lossless."""
    rows_per_block = max(_ENTRIES_PER_BLOCK // dimension, 1)

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            matrix = to_matrix(batch["vector"], dimension)
            with np.errstate(over="ignore"):
                matrix_f32 = matrix.astype(np.float32)
            matrix = matrix_f32 if np.array_equal(matrix_f32, matrix) else matrix
            blocks = [
                matrix[start : start + rows_per_block].tobytes()
                for start in range(0, len(matrix), rows_per_block)
            ]
            yield pa.record_batch(
                {"number_type": [matrix.dtype.str] * len(blocks), "entries": blocks}
            )

    padded_vectors = vectors.select(
        resize_vector(F.col("vector"), dimension).alias("vector")
    )
    return materialize_as_table(
        padded_vectors.mapInArrow(pack_blocks, "number_type string, entries binary")
    )


def _sum_over_blocks(
    blocks: DataFrame, dimension: int, block_sum_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply `block_sum_fn` to every block in a single pass and return the flattened element-wise sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            np.frombuffer(entries.as_buffer(), dtype)
            .reshape(-1, dimension)
            .astype(np.float64)
            for batch in batches
            for dtype, entries in zip(
                batch["number_type"].to_pylist(), batch["entries"], strict=True
            )
        )
        if np.ndim(partial_sums := sum(map(block_sum_fn, matrices))):
            yield pa.record_batch(
                {"cell": np.arange(partial_sums.size), "value": partial_sums.ravel()}
            )

    totals = (
        blocks.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    return totals.toArrow().sort_by("cell")["value"].to_numpy()


def _identity_error(model: Whitening, compute_mean: Callable[..., np.ndarray]) -> float:
    n_components = len(model.variances)

    def sum_moments(block: np.ndarray) -> np.ndarray:
        whitened = model.apply(block)
        return np.vstack([whitened.T @ whitened, whitened.sum(axis=0)])

    second_moments, mean = np.vsplit(
        compute_mean(sum_moments).reshape(n_components + 1, n_components),
        [n_components],
    )
    return float(np.abs(second_moments - mean.T @ mean - np.eye(n_components)).max())
