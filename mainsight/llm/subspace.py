"""Matrix-free Chebyshev-filtered subspace iteration for the leading eigenpairs of a covariance matrix.

Follows Zhou, Saad, Tiago and Chelikowsky (2006). A block of vectors is filtered with the three-term recurrence of a
Chebyshev polynomial that is bounded by 1 on the unwanted eigenvalues and grows rapidly above them. The block is then
orthonormalized with QR, and Rayleigh-Ritz extracts the best approximate eigenpairs in its span. This repeats until
the residuals are within tolerance.

Each matrix product is one pass over the data, which the caller distributes. Only narrow blocks are held in memory.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

# Maximum amplification of one direction over another. Beyond this, QR would lose the weaker one to rounding error.
_MAX_GAIN = 1e8
_FIRST_DEGREE, _GREATEST_DEGREE = 8, 32
_MIN_GUARD_VECTORS = 8
# Minimum relative gap between the damped interval and the wanted eigenvalues, even if guard values tie with them.
_MIN_SPECTRAL_GAP = 0.02


class ConvergenceError(RuntimeError):
    """Raised when the residuals still exceed the tolerance after the maximum number of passes."""


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order (`values`) and their unit eigenvectors as columns (`vectors`).

    `residual` is the largest norm of `V q - e q` divided by the largest eigenvalue. On that scale, it bounds the
    distance from each value to a true eigenvalue.
    """

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    n_passes: int


def leading_eigenpairs(
    matmul: MatrixProduct,
    dimension: int,
    n_pairs: int,
    tolerance: float,
    max_passes: int,
    seed: int,
) -> Eigenpairs:
    """Compute the top `n_pairs` eigenpairs of a positive semi-definite matrix, with residuals within `tolerance`.

    The block is oversampled by 50% with guard vectors, which need not converge but widen the gap the filter uses.
    If convergence stalls because an eigenvalue cluster extends past the guard vectors, the same number is added again.
    """
    rng = np.random.default_rng(seed)
    n_guards = max(n_pairs // 2, _MIN_GUARD_VECTORS)
    block = rng.standard_normal((dimension, n_pairs + n_guards))
    operator = _LanczosOperator(matmul, rng.standard_normal(dimension))
    history = []
    while True:
        values, vectors, products = _rayleigh_ritz(
            operator.times, np.linalg.qr(block).Q
        )
        scale = max(values[0], np.finfo(float).tiny)
        residuals = np.linalg.norm(
            (products - vectors * values)[:, :n_pairs] / scale, axis=0
        )
        if (max_residual := float(residuals.max())) <= tolerance:
            return Eigenpairs(
                values[:n_pairs], vectors[:, :n_pairs], max_residual, operator.n_passes
            )
        if operator.n_passes >= max_passes:
            raise ConvergenceError(
                f"The residual is still {max_residual:.1e} after {operator.n_passes} passes."
            )

        # The Lanczos estimate of the lower bound is not ready for the first filter, which only assumes non-negativity.
        lower, max_degree = (
            (operator.least_eigenvalue(), _GREATEST_DEGREE)
            if history
            else (0.0, _FIRST_DEGREE)
        )
        min_wanted = values[n_pairs - 1]
        upper = max(
            min(values[-1], min_wanted - _MIN_SPECTRAL_GAP * (min_wanted - lower)),
            scale * tolerance,
        )
        interval = min(lower, upper * (1 - 1e-6)), upper
        # Lock the converged leading pairs and exclude them from the filter, or they would use up all of its gain.
        n_locked = int(np.argmax(residuals > tolerance))
        safe_degree = math.floor(
            _degree_for_gain(_MAX_GAIN, values[n_locked], interval)
        )
        required_degree = math.ceil(
            _degree_for_gain(10 * max_residual / tolerance, min_wanted, interval)
        )
        degree = max(
            min(
                max_degree, safe_degree, required_degree, max_passes - operator.n_passes
            ),
            1,
        )

        locked = vectors[:, :n_locked]
        active = slice(n_locked, None)
        filtered = chebyshev_filter(
            operator.times,
            vectors[:, active],
            products[:, active],
            degree,
            interval,
            locked,
        )
        has_stalled = (
            len(history) > 1
            and history[-1][0] >= n_locked
            and history[-1][1] < 10 * max_residual
        )
        block = np.hstack(
            [locked, filtered, rng.standard_normal((dimension, n_guards * has_stalled))]
        )
        history.append((n_locked, max_residual))


def chebyshev_filter(
    matmul: MatrixProduct,
    block: np.ndarray,
    product: np.ndarray,
    degree: int,
    interval: tuple[float, float],
    locked: np.ndarray,
) -> np.ndarray:
    """Compute `T(V) block` for the Chebyshev polynomial that damps `interval`, projecting out the columns of `locked`.

    `product` is the precomputed `V block`, so the filter needs only `degree - 1` matrix products.
    """
    centre = (interval[1] + interval[0]) / 2
    radius = (interval[1] - interval[0]) / 2

    def shift_and_deflate(vectors: np.ndarray, products: np.ndarray) -> np.ndarray:
        shifted = (products - centre * vectors) / radius
        return shifted - locked @ (locked.T @ shifted)

    previous = block
    current = shift_and_deflate(block, product)
    for _ in range(degree - 1):
        previous, current = (
            current,
            2 * shift_and_deflate(current, matmul(current)) - previous,
        )
    return current


def _rayleigh_ritz(
    matmul: MatrixProduct, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return an orthonormal basis's Ritz values in descending order, its Ritz vectors and their matrix products."""
    product = matmul(basis)
    projected = basis.T @ product
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], product @ rotation[:, ::-1]


def _degree_for_gain(
    gain: float, eigenvalue: float, interval: tuple[float, float]
) -> float:
    """Return the degree at which the filter amplifies `eigenvalue` by `gain` relative to the damped `interval`."""
    scaled_value = 1 + 2 * (eigenvalue - interval[1]) / (interval[1] - interval[0])
    return math.acosh(gain) / math.acosh(max(scaled_value, 1 + 1e-9))


class _LanczosOperator:
    """Wraps a matrix product to count passes and run one Lanczos step in an extra column of each product.

    This estimates the lower bound of the spectrum without extra passes. For nearly isotropic embeddings the bound is
    far above zero, and a filter that damps only the occupied interval needs a much lower degree.
    """

    def __init__(self, matmul: MatrixProduct, start: np.ndarray):
        self.n_passes = 0
        self._multiply = matmul
        self._next = (start / np.linalg.norm(start))[:, None]
        self._basis = self._images = np.empty((len(start), 0))

    def times(self, block: np.ndarray) -> np.ndarray:
        self.n_passes += 1
        product, lanczos_product = np.hsplit(
            self._multiply(np.hstack([block, self._next])), [block.shape[1]]
        )
        self._basis, self._images = np.hstack([self._basis, self._next]), np.hstack(
            [self._images, lanczos_product]
        )
        self._next = np.linalg.qr(np.hstack([self._basis, lanczos_product])).Q[
            :, self._basis.shape[1] :
        ]
        return product

    def least_eigenvalue(self) -> float:
        """Return the smallest Ritz value minus its residual norm. Used to tune the filter, not to test convergence."""
        values, rotation = np.linalg.eigh(self._basis.T @ self._images)
        residual = (self._images - values[0] * self._basis) @ rotation[:, 0]
        return max(float(values[0] - np.linalg.norm(residual)), 0.0)
