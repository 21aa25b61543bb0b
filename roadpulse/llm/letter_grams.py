"""Character n-grams of word lists as integers, computed with numpy."""

from __future__ import annotations

import numpy as np

BITS = 12       # of a character's code point; rare scripts share values
EDGE = "\x01"   # stands before and after every word


def letter_grams(words: list[bytes], size: int, lead: int) -> tuple[np.ndarray, np.ndarray]:
    """(n-gram, number of its word) for all runs of ``size`` characters.

    A word is lower-cased and stands between ``lead`` edge marks and one more.
    """
    text = EDGE * lead + (EDGE * (lead + 1)).join(w.decode("utf-8", "replace") for w in words).lower() + EDGE
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64) & ((1 << BITS) - 1)
    count = len(letters) - size + 1
    if not words or count < 1:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    grams = np.zeros(count, np.int64)
    for k in range(size):
        grams = (grams << BITS) | letters[k:k + count]
    edge = letters == 1
    begins = np.flatnonzero(~edge[1:] & edge[:-1]) + 1
    last = np.arange(size - 1, len(letters))
    owner = np.searchsorted(begins, last, "right") - 1
    # A run belongs to the word of its last character; runs ending in the lead
    # of the next word, or reaching back before the own lead, belong to none.
    ends_in_lead = edge[last] & edge[np.maximum(last - 1, 0)]
    reaches_back = last - size + 1 < begins[np.maximum(owner, 0)] - lead
    kept = (owner >= 0) & ~ends_in_lead & ~reaches_back
    return grams[kept], owner[kept]


def find_sorted(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values
