"""Iterative solvers for symmetric positive definite systems small enough for a single task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from terrafold.kernels.arrays import FOUR_NEIGHBOURS

Operator = Callable[[np.ndarray], np.ndarray]
MAX_ITERATIONS = 100_000


def conjugate_gradients(
    multiply: Operator,
    precondition: Operator,
    rhs: np.ndarray,
    initial_guess: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve multiply(x) = rhs, iterating until the max norm of the preconditioned residual is within `tolerance`."""
    solution = initial_guess
    residual = rhs - multiply(initial_guess)
    direction, prev_rho = 0.0, 1.0
    for _ in range(MAX_ITERATIONS):
        preconditioned = precondition(residual)
        if not np.abs(preconditioned).max() > tolerance:
            return solution
        rho = (residual * preconditioned).sum()
        direction = preconditioned + rho / prev_rho * direction
        prev_rho = rho
        product = multiply(direction)
        step_size = rho / (direction * product).sum()
        solution = solution + step_size * direction
        residual = residual - step_size * product
    raise ArithmeticError("conjugate gradients did not converge")


class GridSystem:
    """A five-point stencil system over a subset of grid cells, with a multigrid preconditioner.

    `rows` and `cols` are zero-based cell coordinates. `couplings` has a row of weights for each of `FOUR_NEIGHBOURS`,
    with 0 where that neighbour is outside the subset. Cost scales with the cell count, not the bounding box.
    """

    _DAMPING = 0.8
    # Aggregating 2x2 blocks makes the coarse system about twice too stiff, so its correction is scaled up.
    _COARSE_BOOST = 1.8
    _MAX_DIRECT_CELLS = 200

    def __init__(
        self,
        rows: np.ndarray,
        cols: np.ndarray,
        diagonal: np.ndarray,
        couplings: np.ndarray,
    ):
        self._diagonal, self._ties, self._relaxation = (
            diagonal,
            couplings,
            self._DAMPING / diagonal,
        )
        self._neighbours = find_neighbour_indices(rows, cols)
        self._coarse = None
        if len(rows) <= self._MAX_DIRECT_CELLS:
            self._inverse = np.linalg.inv(
                [self.multiply(basis_vector) for basis_vector in np.eye(len(rows))]
            )
            return
        width = cols.max() // 2 + 1
        blocks, self._block = np.unique(
            rows // 2 * width + cols // 2, return_inverse=True
        )
        internal_couplings = couplings * (self._block[self._neighbours] == self._block)
        block_couplings = np.array(
            [self._block_sums(weights) for weights in couplings - internal_couplings]
        )
        block_diagonal = self._block_sums(diagonal - internal_couplings.sum(axis=0))
        self._coarse = GridSystem(
            *np.divmod(blocks, width), block_diagonal, block_couplings
        )

    def multiply(self, values: np.ndarray) -> np.ndarray:
        """Multiply the system matrix by `values`."""
        return self._diagonal * values - np.einsum(
            "ij,ij->j", self._ties, values[self._neighbours]
        )

    def precondition(self, residual: np.ndarray) -> np.ndarray:
        """Approximate the solution with one multigrid W-cycle."""
        if self._coarse is None:
            return self._inverse @ residual
        values = self._relaxation * residual
        coarse_residual = self._block_sums(residual - self.multiply(values))
        correction = self._coarse.precondition(coarse_residual)
        correction += self._coarse.precondition(
            coarse_residual - self._coarse.multiply(correction)
        )
        values += (self._COARSE_BOOST * correction)[self._block]
        return values + self._relaxation * (residual - self.multiply(values))

    def _block_sums(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._block, values)


def find_neighbour_indices(rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Return each cell's neighbour index per direction in `FOUR_NEIGHBOURS`, or -1 if absent. Cells must be unique."""
    rows, cols = rows - rows.min() + 1, cols - cols.min() + 1
    index_grid = np.full((rows.max() + 2, cols.max() + 2), -1)
    index_grid[rows, cols] = np.arange(len(rows))
    return np.array(
        [
            index_grid[rows + row_step, cols + col_step]
            for row_step, col_step in FOUR_NEIGHBOURS
        ]
    )
