"""Exact integer matrix multiplication using Strassen's algorithm (Strassen, 1969)."""

import numpy as np


def strassen_matmul(
    left: np.ndarray, right: np.ndarray, cutoff: int = 32
) -> np.ndarray:
    """Compute ``left @ right`` for int64 matrices, using seven block multiplications per level instead of eight.

    The matrices are zero-padded so they can be halved until the smallest dimension is at most ``cutoff``.
    Intermediate sums may overflow, but the identities hold modulo 2**64, so every entry that fits in 64 bits is exact.
    """
    (n_rows, n_inner), n_columns = left.shape, right.shape[1]
    depth = next(
        halvings
        for halvings in range(64)
        if min(n_rows, n_inner, n_columns) <= cutoff << halvings
    )
    return _strassen_recursive(
        _pad_to_multiple(left, 1 << depth), _pad_to_multiple(right.T, 1 << depth), depth
    )[:n_rows, :n_columns]


def _pad_to_multiple(matrix: np.ndarray, multiple: int) -> np.ndarray:
    padded = np.zeros([dim + -dim % multiple for dim in matrix.shape], np.int64)
    padded[: matrix.shape[0], : matrix.shape[1]] = matrix
    return padded


def _strassen_recursive(
    left: np.ndarray, right_transposed: np.ndarray, depth: int
) -> np.ndarray:
    """Multiply recursively. The right matrix is passed transposed so that both operands are read row by row."""
    if not depth:
        return left @ right_transposed.T
    a11, a12, a21, a22 = _split_quadrants(left)
    b11, b21, b12, b22 = _split_quadrants(right_transposed)
    m1 = _strassen_recursive(a11 + a22, b11 + b22, depth - 1)
    m2 = _strassen_recursive(a21 + a22, b11, depth - 1)
    m3 = _strassen_recursive(a11, b12 - b22, depth - 1)
    m4 = _strassen_recursive(a22, b21 - b11, depth - 1)
    m5 = _strassen_recursive(a11 + a12, b22, depth - 1)
    m6 = _strassen_recursive(a21 - a11, b11 + b12, depth - 1)
    m7 = _strassen_recursive(a12 - a22, b21 + b22, depth - 1)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row = matrix.shape[0] // 2
    mid_col = matrix.shape[1] // 2
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )
