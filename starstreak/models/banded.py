"""Linear-time solvers for banded and nearly banded systems of linear equations."""

from collections.abc import Callable
from functools import cached_property

import numpy as np

LinearOperator = Callable[[np.ndarray], np.ndarray]


class BandedMatrix:
    """A symmetric positive definite band matrix, stored in block tridiagonal form.

    Each dense block is as wide as the band, so it is coupled only to the adjacent blocks.
    Right-hand sides are passed as the columns of a matrix.

    Args:
        bands: `bands[k, j]` is the element in row `j` and column `j + k`; zero if out of bounds.
    """

    def __init__(self, bands: np.ndarray):
        width, self._n = bands.shape
        padded = np.zeros((width, self._n + -self._n % width))
        padded[0], padded[:, : self._n] = 1, bands
        offset, row = np.indices((width, width))
        rows = np.zeros((padded.shape[1] // width, width, 2 * width))
        rows[:, row, row + offset] = padded.reshape(width, -1, width).swapaxes(0, 1)
        upper = rows[..., :width]
        self._beside = rows[:-1, :, width:]
        self._diagonal = upper + np.triu(upper, 1).mT

    def _in_blocks(self, columns: np.ndarray) -> np.ndarray:
        blocks = np.zeros((*self._diagonal.shape[:2], columns.shape[1]))
        blocks.reshape(-1, columns.shape[1])[: self._n] = columns
        return blocks

    def __matmul__(self, columns: np.ndarray) -> np.ndarray:
        blocks = self._in_blocks(columns)
        product = self._diagonal @ blocks
        product[:-1] += self._beside @ blocks[1:]
        product[1:] += self._beside.mT @ blocks[:-1]
        return product.reshape(-1, columns.shape[1])[: self._n]

    @cached_property
    def _factors(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The block LDL factorization: pivot inverses and elimination multipliers."""
        inverses = [np.linalg.inv(self._diagonal[0])]
        multipliers = []
        for off_diagonal, diagonal in zip(
            self._beside, self._diagonal[1:], strict=True
        ):
            multipliers.append(inverses[-1] @ off_diagonal)
            inverses.append(np.linalg.inv(diagonal - off_diagonal.T @ multipliers[-1]))
        return np.stack(inverses), multipliers

    def solve(self, columns: np.ndarray) -> np.ndarray:
        """Solve `self @ x = columns` for `x`."""
        (inverses, multipliers), blocks = self._factors, self._in_blocks(columns)
        for block, multiplier in enumerate(multipliers):
            blocks[block + 1] -= multiplier.T @ blocks[block]
        blocks = inverses @ blocks
        for block, multiplier in reversed(list(enumerate(multipliers))):
            blocks[block] -= multiplier @ blocks[block + 1]
        return blocks.reshape(-1, columns.shape[1])[: self._n]


def solve_conjugate_gradient(
    matmul: LinearOperator,
    preconditioner: LinearOperator,
    columns: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve a symmetric positive definite system for each right-hand side in `columns`.

    `preconditioner` approximates the inverse. A better one needs fewer iterations: one if exact.
    """
    solution = np.zeros_like(columns)
    residual = columns.copy()
    direction = preconditioner(residual)
    norm_sq = np.vecdot(residual, direction, axis=0)
    threshold = tolerance**2 * norm_sq
    tiny = np.finfo(float).tiny
    for _ in range(len(columns)):
        if not (norm_sq > threshold).any():
            break
        product = matmul(direction)
        step = norm_sq / np.maximum(np.vecdot(direction, product, axis=0), tiny)
        solution += step * direction
        residual -= step * product
        preconditioned = preconditioner(residual)
        prev_norm_sq = np.maximum(norm_sq, tiny)
        norm_sq = np.vecdot(residual, preconditioned, axis=0)
        direction = preconditioned + norm_sq / prev_norm_sq * direction
    return solution
