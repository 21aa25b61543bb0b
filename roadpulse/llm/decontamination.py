"""Benchmark passages in training text, found by Wu-Manber search over words.

Each benchmark item is cut into windows of 13 words (a shorter item is one
window).  The search looks at the last two words of a possible occurrence: a
table tells how far the next possible occurrence is at least, so most words
are skipped.  Where the distance is zero, the two words select the windows
that end with them, and these are compared word by word.  Many stretches of
text advance together as numpy vectors.

Words are runs of digits, lower-cased letters and non-ASCII characters.  Null
and empty texts have no words; an item without words has no windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.word_codes import PUNCTUATION, mix, text_blocks, word_codes

WINDOW = 13
STRETCH = 256           # words that one vector element walks over
TABLE_BITS = 16
PART_BYTES = 32 << 20   # benchmark text searched for at once


def _block_hash(codes: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    value = codes[at]
    return value if size == 1 else mix(codes[at - 1] * np.uint64(3) + value)


class WindowSearch:
    """All distinct windows of one length, with their shift table and suffix buckets."""

    def __init__(self, windows: np.ndarray, items: list[list[int]]):
        self.length = windows.shape[1]
        self.block = min(2, self.length)
        slot = np.uint64(64 - TABLE_BITS)
        self.shift = np.full(1 << TABLE_BITS, self.length - self.block + 1, np.int64)
        flat = windows.ravel()
        for end in range(self.block - 1, self.length):
            at = np.arange(len(windows)) * self.length + end
            np.minimum.at(self.shift, (_block_hash(flat, at, self.block) >> slot).astype(np.int64), self.length - 1 - end)
        suffix = _block_hash(flat, np.arange(1, len(windows) + 1) * self.length - 1, self.block)
        order = np.argsort(suffix, kind="stable")
        self.suffix, self.windows = suffix[order], windows[order]
        self.items = [items[i] for i in order]

    def find(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last words of all occurrences and the windows found there."""
        long_enough = np.flatnonzero(np.diff(bounds) >= self.length)
        first, last = bounds[long_enough] + self.length - 1, bounds[long_enough + 1]
        pieces = -(-(last - first) // STRETCH)
        part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at = np.repeat(first, pieces) + part * STRETCH
        stop = np.minimum(at + STRETCH, np.repeat(last, pieces))
        possible = []
        while len(at):
            distance = self.shift[(_block_hash(codes, at, self.block) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
            possible.append(at[distance == 0])
            at = at + np.maximum(distance, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        ends = np.concatenate(possible) if possible else np.empty(0, np.int64)
        return self._confirmed(codes, ends)

    def _confirmed(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        suffix = _block_hash(codes, ends, self.block)
        window, last = np.searchsorted(self.suffix, suffix), np.searchsorted(self.suffix, suffix, "right")
        found = []
        while len(ends):
            inside = window < last
            ends, window, last = ends[inside], window[inside], last[inside]
            same = np.ones(len(ends), bool)
            for back in range(self.length):
                same &= codes[ends - back] == self.windows[window, self.length - 1 - back]
            found.append((ends[same], window[same]))
            window = window + 1
        return (np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])) if found else (ends, window)


def build_searches(texts: list[str | None]) -> list[WindowSearch]:
    """One search per window length over benchmark texts; items are numbered as listed."""
    codes, bounds = word_codes(pa.array(texts, pa.large_string()), PUNCTUATION)
    owners: dict[int, dict[bytes, list[int]]] = defaultdict(lambda: defaultdict(list))
    for item, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        length = min(WINDOW, end - begin)
        for at in range(begin, end - length + 1 if length else begin):
            listed = owners[length][codes[at:at + length].tobytes()]
            if not listed or listed[-1] != item:
                listed.append(item)
    return [WindowSearch(np.frombuffer(b"".join(windows), np.uint64).reshape(-1, length), list(windows.values()))
            for length, windows in sorted(owners.items())]


def _parts(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list[str | None], list[str | None]]]:
    """Item ids and texts, at most about ``PART_BYTES`` of text at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1] or "")
        if size >= PART_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
    yield ids, texts


def _search(parts: list, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Words, words inside occurrences and items found, per text."""
    codes, bounds = word_codes(texts, PUNCTUATION)
    change = np.zeros(len(codes) + 1, np.int64)
    found: list[set[str]] = [set() for _ in range(len(texts))]
    for part in parts:
        names, searches = part.value
        for one in searches:
            ends, windows = one.find(codes, bounds)
            np.add.at(change, ends - one.length + 1, 1)
            np.add.at(change, ends + 1, -1)
            owner = np.searchsorted(bounds, ends, "right") - 1
            for doc, window in set(zip(owner.tolist(), windows.tolist())):
                found[doc].update(names[i] for i in one.items[window] if names[i] is not None)
    hits = np.concatenate(([0], np.cumsum(np.cumsum(change)[:-1] > 0)))
    return np.diff(bounds), hits[bounds[1:]] - hits[bounds[:-1]], found


def _broadcast_parts(docs: DataFrame, benchmark: DataFrame, item_col: str, text_col: str) -> list:
    context = docs.sparkSession.sparkContext
    return [context.broadcast((ids, build_searches(texts))) for ids, texts in _parts(benchmark, item_col, text_col)]


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        item_col: str = "item_id") -> DataFrame:
    """Per document: ``id``, ``n_words``, ``n_hit`` (words inside an occurrence) and found ``items``.

    The benchmark travels to the executors in parts of bounded size, and every
    text is searched for each part in turn.  Items without an id count as hits
    but are not listed; equal ids are listed once, in string order.
    """
    parts = _broadcast_parts(docs, benchmark, item_col, text_col)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_blocks(batch.column(1)):
                words, hits, found = _search(parts, texts)
                yield pa.record_batch([batch.column(0).slice(row, len(texts)), pa.array(words), pa.array(hits),
                                       pa.array([sorted(f) for f in found], pa.list_(pa.string()))],
                                      ["id", "n_words", "n_hit", "items"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(search, f"id {id_type}, n_words bigint, n_hit bigint, items array<string>")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """``docs`` without contaminated documents; no document moves between tasks."""
    parts = _broadcast_parts(docs, benchmark, item_col, text_col)
    place = docs.columns.index(text_col)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in text_blocks(batch.column(place)):
                words, hits, _ = _search(parts, texts)
                yield batch.slice(row, len(texts)).filter(pa.array(~is_contaminated(words, hits)))

    return docs.mapInArrow(keep, docs.schema)


def is_contaminated(n_words, n_hit):
    """At least one word in twenty stands inside a benchmark passage (for columns or arrays)."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def decontamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Hits, a digest of the items found and the verdict, per document."""
    return find_benchmark_text(docs, benchmark).select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))
