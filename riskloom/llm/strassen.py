"""Strassen matrix multiplication, using seven block products instead of eight (Strassen, 1969).

The extra additions lose precision in floating point. With 64-bit integers they are exact, and
intermediate overflow is harmless as long as the final product fits.
"""

from __future__ import annotations

import numpy as np


def multiply(left: np.ndarray, right: np.ndarray, levels: int) -> np.ndarray:
    """Multiply integer matrices of any compatible shape with `levels` of recursion, zero-padding as needed."""

    def zero_pad(matrix: np.ndarray) -> np.ndarray:
        return np.pad(
            np.ascontiguousarray(matrix, np.int64),
            [(0, -length % 2**levels) for length in matrix.shape],
        )

    return _multiply_recursive(zero_pad(left), zero_pad(right), levels)[
        : left.shape[0], : right.shape[1]
    ]


def _multiply_recursive(left: np.ndarray, right: np.ndarray, levels: int) -> np.ndarray:
    if not levels:
        return np.einsum("ik,kj->ij", left, right)
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(
        left
    ), _split_quadrants(right)
    m1 = _multiply_recursive(a11 + a22, b11 + b22, levels - 1)
    m2 = _multiply_recursive(a21 + a22, b11, levels - 1)
    m3 = _multiply_recursive(a11, b12 - b22, levels - 1)
    m4 = _multiply_recursive(a22, b21 - b11, levels - 1)
    m5 = _multiply_recursive(a11 + a12, b22, levels - 1)
    m6 = _multiply_recursive(a21 - a11, b11 + b12, levels - 1)
    m7 = _multiply_recursive(a12 - a22, b21 + b22, levels - 1)

    product = np.empty((left.shape[0], right.shape[1]), np.int64)
    c11, c12, c21, c22 = _split_quadrants(product)
    np.add(m1 + m4, m7 - m5, out=c11)
    np.add(m3, m5, out=c12)
    np.add(m2, m4, out=c21)
    np.add(m1 - m2, m3 + m6, out=c22)
    return product


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row = matrix.shape[0] // 2
    mid_col = matrix.shape[1] // 2
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )
