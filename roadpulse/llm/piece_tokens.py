"""Token ids of texts through their distinct pieces.

Text repeats its words, so a task encodes each distinct piece once and copies
the ids wherever the piece stands.  The memory is shared by all tasks of a
Python worker and starts afresh when full.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from roadpulse.llm.word_codes import Pieces

MAX_PIECES = 600_000  # held in memory


class PieceTokens:
    """Ids of known pieces; ``encode`` turns new ones into lists of ids."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]]):
        self.encode = encode
        self._clear()

    def _clear(self) -> None:
        self.number: dict[int, int] = {}
        self.start, self.count, self.ids = (np.empty(0, t) for t in (np.int64, np.int64, np.uint32))

    def look_up(self, pieces: Pieces) -> np.ndarray:
        """Number of each distinct piece, after encoding those not yet known."""
        if len(self.number) > MAX_PIECES:
            self._clear()
        codes = pieces.codes.tolist()
        new = [i for i, code in enumerate(codes) if code not in self.number]
        if new:
            found = self.encode([pieces.text(i) for i in new])
            counts = np.array([len(f) for f in found], np.int64)
            self.start = np.concatenate((self.start, len(self.ids) + np.cumsum(counts) - counts))
            self.count = np.concatenate((self.count, counts))
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(found), np.uint32, counts.sum())))
            known = len(self.number)
            self.number.update((codes[i], known + k) for k, i in enumerate(new))
        return np.fromiter(map(self.number.__getitem__, codes), np.int64, len(codes))

    def tokens(self, pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
        """All ids in text order, and the bounds of each text among them."""
        numbers = self.look_up(pieces)[pieces.order]
        counts = self.count[numbers]
        ends = np.concatenate(([0], np.cumsum(counts)))
        place = np.arange(ends[-1]) + np.repeat(self.start[numbers] - ends[:-1], counts)
        return self.ids[place], ends[pieces.bounds]
