"""Matrix-free solver for positive definite linear systems.

Each matrix product costs a pass over the data, so the solver limits the number of passes by using
conjugate gradients with an enlarged Krylov subspace (Grigori, Moufawad & Nataf 2016). The residual
is split into many search directions, which are multiplied as one block. A system with no more
unknowns than search directions is therefore solved in a single pass.
"""

from collections.abc import Callable

import numpy as np

_N_SEARCH_DIRECTIONS = 64
_TOLERANCE = 1e-12
_EPSILON = 1e-12
_MAX_PASSES = 200


class ConvergenceError(ArithmeticError):
    """Raised when a solver stalls or reaches its iteration limit without converging."""


def solve(
    matmul: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve `A x = rhs` for `x`, or raise `ConvergenceError`.

    Args:
        matmul: Returns `A` times a matrix that has at most one non-zero entry per row.
        rhs: The right-hand side.
        diagonal: A positive approximation of the diagonal of `A`, used as a preconditioner.
    """
    size = len(rhs)
    solution, residual = np.zeros(size), rhs.copy()
    basis, basis_products = np.zeros((2, size, 0))
    for _ in range(_MAX_PASSES):
        if np.sum(residual**2 / diagonal) <= _TOLERANCE**2 * np.sum(rhs**2 / diagonal):
            return solution
        directions = np.zeros((size, min(size, _N_SEARCH_DIRECTIONS)))
        directions[np.arange(size), np.arange(size) % _N_SEARCH_DIRECTIONS] = (
            residual / diagonal
        )
        norms = np.sqrt(diagonal @ directions**2)
        directions = directions[:, norms > 0] / norms[norms > 0]
        products = matmul(directions)

        projections = basis.T @ products
        directions = directions - basis @ projections
        products = products - basis_products @ projections
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.nan_to_num(directions.T @ products)
        )
        is_independent = eigenvalues > _EPSILON
        if not is_independent.any():
            break
        eigenvectors = eigenvectors[:, is_independent] / np.sqrt(
            eigenvalues[is_independent]
        )
        basis = np.hstack([basis, directions @ eigenvectors])
        basis_products = np.hstack([basis_products, products @ eigenvectors])
        step = basis.T @ residual
        solution = solution + basis @ step
        residual = residual - basis_products @ step
    raise ConvergenceError(f"a residual of {np.linalg.norm(residual):.3g} remains")
