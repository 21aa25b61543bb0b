"""Merging two ascending lists of token ends in pieces of equal work.

Two tokenizers cut the same bytes in different places.  Walking both lists of
ends at once meets every pair of tokens that share bytes.  The walk is a path
through a grid, one step per end; its crossings with evenly spaced diagonals
are found by binary search, so pieces of the same number of steps start
anywhere without knowing the ones before.  All pieces advance together, one
step at a time, on arrays.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

PIECE_STEPS = 128


class Overlaps(NamedTuple):
    a: np.ndarray        # overlapping pairs, in text order
    b: np.ndarray
    a_group: np.ndarray  # group of every token, counted from 0
    b_group: np.ndarray


def _crossings(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """How many of ``a`` the path has passed on each diagonal."""
    low, high = np.maximum(diagonals - len(b), 0), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        other = np.clip(diagonals - 1 - middle, 0, len(b) - 1)
        passed = a[np.minimum(middle, len(a) - 1)] <= b[other]
        low, high = np.where(open_ & passed, middle + 1, low), np.where(open_ & ~passed, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, steps: int = PIECE_STEPS) -> Overlaps:
    """Pairs of tokens that share bytes, and groups that end where both lists do.

    ``a`` and ``b`` are strictly ascending ends, exclusive, of tokens that
    follow one another from 0; the last ends are equal.  Of equal ends the one
    in ``a`` comes first on the path, and the one in ``b`` closes a group.
    """
    total = len(a) + len(b)
    if not total:
        return Overlaps(*[np.empty(0, np.int64)] * 4)
    starts = np.arange(0, total, steps)
    i = _crossings(a, b, starts)
    j = starts - i
    beyond = max(a[-1], b[-1]) + 1
    a_ends, b_ends = np.append(a, beyond), np.append(b, beyond)
    at_a, at_b, closes = (np.zeros((len(starts), steps), t) for t in (np.int64, np.int64, bool))
    from_a = np.zeros((len(starts), steps), bool)
    for step in range(min(steps, total)):
        at_a[:, step], at_b[:, step] = i, j
        next_a, next_b = a_ends[i], b_ends[j]
        takes_a = next_a <= next_b
        from_a[:, step] = takes_a
        closes[:, step] = ~takes_a & (i > 0) & (a_ends[i - 1] == next_b)
        i, j = np.minimum(i + takes_a, len(a)), np.minimum(j + ~takes_a, len(b))
    closes.reshape(-1)[total:] = False
    # A piece counts its own groups; those closed in earlier pieces come on top.
    own = np.cumsum(closes, axis=1)
    earlier = np.cumsum(own[:, -1]) - own[:, -1]
    group = (own - closes + earlier[:, None]).reshape(-1)[:total]
    at_a, at_b, closes, from_a = (x.reshape(-1)[:total] for x in (at_a, at_b, closes, from_a))
    return Overlaps(at_a[~closes], at_b[~closes], group[from_a], group[~from_a])
