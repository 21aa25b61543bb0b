"""Words of Arrow text columns as 64-bit codes, computed with numpy.

Equal words have equal codes; unequal words share one with a chance of about
one in 2**64.  Codes are polynomial hashes read off one running sum per block
of text, so the cost per character does not depend on word lengths.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
#: Everything in ASCII but digits and letters (texts are lower-cased first).
PUNCTUATION = np.array([c < 0x30 or 0x39 < c < 0x61 or 0x7A < c < 0x80 for c in range(256)])

BLOCK_BYTES = 2 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


class Words(NamedTuple):
    codes: np.ndarray   # one per word
    bounds: np.ndarray  # document i has codes[bounds[i]:bounds[i + 1]]


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 (the finishing steps of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers_to(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < size:
        made = []
        for base in (_BASE, pow(_BASE, -1, 2**64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps, dtype=np.uint64))
        _powers = made[0], made[1]
    return _powers


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) in blocks of about ``block_bytes``, one text at least."""
    sizes = np.asarray(pc.binary_length(texts).fill_null(0), dtype=np.int64)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + block_bytes, "right")))
        yield at, texts.slice(at, stop - at)
        at = stop


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text starts and ends."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if edges[0] == edges[-1]:
        return np.empty(0, np.uint8), edges - edges[0]
    return np.frombuffer(data, np.uint8)[edges[0]:edges[-1]], edges - edges[0]


def _word_places(raw: np.ndarray, edges: np.ndarray, separator: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~separator[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[edges] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    return starts, np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1


def _codes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Codes of ascending byte ranges that do not overlap."""
    codes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        stop = max(at + 1, int(np.searchsorted(ends, low + BLOCK_BYTES, "right")))
        high = ends[stop - 1]
        power, inverse = _powers_to(int(high - low))
        running = np.zeros(high - low + 1, np.uint64)
        np.cumsum(_BYTE[raw[low:high]] * power[:high - low], dtype=np.uint64, out=running[1:])
        s, e = starts[at:stop] - low, ends[at:stop] - low
        codes[at:stop] = (running[e] - running[s]) * inverse[s]
        at = stop
    return mix(codes)


def word_codes(texts: pa.Array, separator: np.ndarray) -> Words:
    """Codes of the words of lower-cased (A-Z) texts; ``separator`` flags the bytes between words."""
    raw, edges = _flat(texts)
    raw = _LOWER[raw]
    starts, ends = _word_places(raw, edges, separator)
    return Words(_codes(raw, starts, ends), np.searchsorted(starts, edges))


class Pieces(NamedTuple):
    """Texts as a sequence of pieces, each distinct one held once."""
    codes: np.ndarray          # of the distinct pieces
    text: Callable[[int], bytes]  # a distinct piece by number
    order: np.ndarray          # numbers of the pieces in text order
    bounds: np.ndarray         # text i has order[bounds[i]:bounds[i + 1]]


def text_pieces(texts: pa.Array, spaces: bool = False, undivided: re.Pattern[bytes] | None = None,
                separator: np.ndarray = WHITE_SPACE) -> Pieces:
    """Texts cut at ``separator`` bytes, ASCII white space by default.

    With ``spaces``, a piece is a word and the separators before it (what
    follows the last word is a piece too), so the pieces join to the text.
    Without, pieces are words and differ in more than the case of A-Z.  A text
    in which ``undivided`` matches is one piece.
    """
    raw, edges = _flat(texts)
    folded = raw if spaces else _LOWER[raw]
    starts, ends = _word_places(folded, edges, separator)
    found = undivided.finditer(raw) if undivided else ()
    whole = {int(np.searchsorted(edges, m.start(), "right")) - 1 for m in found}
    if whole:
        inner = np.isin(np.searchsorted(edges, starts, "right") - 1, list(whole))
        kept = np.sort(np.array(list(whole)))
        starts = np.sort(np.concatenate((starts[~inner], edges[kept])))
        ends = np.sort(np.concatenate((ends[~inner], edges[kept + 1])))
    if spaces:
        ends = np.sort(np.concatenate((ends, edges[1:][np.diff(edges) > 0])))
        ends = ends[np.diff(ends, prepend=0) > 0]
        starts = np.concatenate(([0], ends[:-1]))[:len(ends)]
    order, codes = pd.factorize(_codes(folded, starts, ends))
    first = np.empty(len(codes), np.int64)
    first[order[::-1]] = np.arange(len(order))[::-1]
    return Pieces(codes, lambda i: raw[starts[first[i]]:ends[first[i]]].tobytes(), order, np.searchsorted(starts, edges))


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each document's distinct runs of ``size`` words as sorted codes.

    A document with fewer words has one run of all its words; one without
    words has none.
    """
    codes, bounds = words
    count = len(codes) - size + 1
    runs = np.zeros(max(count, 0), np.uint64)
    for k in range(size if count > 0 else 0):
        runs = runs * np.uint64(_BASE) + codes[k:k + count]
    runs = mix(runs)
    sets = []
    for begin, end in zip(bounds[:-1], bounds[1:]):
        if end - begin >= size:
            sets.append(np.unique(runs[begin:end - size + 1]))
        elif end > begin:
            whole = np.uint64(end - begin)
            for code in codes[begin:end]:
                whole = np.uint64((int(whole) * _BASE + int(code)) % 2**64)
            sets.append(mix(np.array([whole], np.uint64)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
