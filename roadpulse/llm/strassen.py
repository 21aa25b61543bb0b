"""Exact products of integer matrices by Strassen's recursion.

NumPy multiplies integers one by one; seven half-size products and some
additions in place of eight save much of that.  Everything is 64-bit integers,
so no rounding occurs, and a product beyond 64 bits wraps around.
"""

from __future__ import annotations

import numpy as np

LEAF = 8  # multiply directly once any side is this short


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` for int64 matrices; odd sides are padded with zeros."""
    rows, columns = a.shape[0], b.shape[1]
    if min(rows, a.shape[1], columns) <= LEAF:
        return a @ b
    a = np.pad(a, [(0, side % 2) for side in a.shape])
    b = np.pad(b, [(0, side % 2) for side in b.shape])
    i, k, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :k], a[:i, k:], a[i:, :k], a[i:, k:]
    b11, b12, b21, b22 = b[:k, :j], b[:k, j:], b[k:, :j], b[k:, j:]
    both = product(a11 + a22, b11 + b22)
    lower = product(a21 + a22, b11)
    right = product(a11, b12 - b22)
    left = product(a22, b21 - b11)
    upper = product(a11 + a12, b22)
    out = np.empty((2 * i, 2 * j), np.int64)
    out[:i, :j] = both + left - upper + product(a12 - a22, b21 + b22)
    out[:i, j:] = right + upper
    out[i:, :j] = lower + left
    out[i:, j:] = both - lower + right + product(a21 - a11, b11 + b12)
    return out[:rows, :columns]
