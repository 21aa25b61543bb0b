"""Hard negatives for training embedding models.

For an anchor and one of its positives, hard negatives are the rows of another
label that score just below the positive: hard enough to learn from, and not
so close that they are likely mislabelled.  Scores are inner products of
vectors scaled to whole numbers, so every machine finds the same ones.

Anchors and candidates are packed into tiles, and every anchor tile meets every
candidate tile once.  A task multiplies two tiles and keeps the few best per
anchor; the best of all tiles are the best of these.  A first pass finds the
positives, a second the negatives in each positive's window.

Rows with a null id or label, a null vector, or a component that is null or not
finite take no part.  Of rows that share an id the smallest by label and vector
counts.  Shorter vectors are filled up with zeros.  Ties go to the smaller id.
Anchors without a positive, and pairs without a negative, give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.llm.strassen import product
from roadpulse.llm.tables import staged

ANCHOR_TILE, CANDIDATE_TILE = 512, 4096  # rows, on average
NONE = np.iinfo(np.int64).min


def scaled_rows(rows: DataFrame, id_col: str, label_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` in whole numbers (``scale`` times a component, rounded down)."""
    value = F.col(vector_col).cast("array<double>")
    usable = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    vector = F.transform(value, lambda x: F.floor(x * scale))
    return (rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                        F.when(usable, vector).alias("vector"))
            .dropna().groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))


def _tiles(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Rows dealt by a hash of their distinct ids to numbered tiles, and the number of tiles."""
    count = max(1, -(-rows.count() // size))
    row = F.struct(*rows.columns)
    return (rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(f"{name}_tile"))
            .agg(F.sort_array(F.collect_list(row)).alias(name)), count)


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Vectors as the rows of a matrix, short ones filled up with zeros."""
    sizes = np.asarray(vectors.value_lengths(), np.int64)
    out = np.zeros((len(sizes), sizes.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(vectors.flatten())
    return out


def _best(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, score) of each row's ``count`` highest scores, earlier columns first; NONE never counts."""
    count = min(count, scores.shape[1])
    last = np.partition(scores, -count, axis=1)[:, -count]
    row, column = np.nonzero((scores >= last[:, None]) & (scores != NONE))
    score = scores[row, column]
    order = np.lexsort((column, -score, row))
    row, column, score = row[order], column[order], score[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], column[kept], score[kept]


def _meet(anchors: DataFrame, candidates: DataFrame, schema: str,
          find: Callable[[dict, dict, np.ndarray], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Rows that ``find`` makes from every anchor tile, every candidate tile and their scores."""
    anchor_tiles, _ = _tiles(anchors, ANCHOR_TILE, "anchors")
    candidate_tiles, count = _tiles(candidates, CANDIDATE_TILE, "candidates")
    names = {"anchors": anchors.columns, "candidates": candidates.columns}
    spread = anchor_tiles.withColumn("candidates_tile", F.explode(F.sequence(F.lit(0), F.lit(count - 1))))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                a, c = (dict(zip(columns, batch.column(tile)[row].values.flatten())) for tile, columns in names.items())
                left, right = _matrix(a["vector"]), _matrix(c["vector"])
                width = max(left.shape[1], right.shape[1])
                left, right = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (left, right))
                yield from find(a, c, product(left, np.ascontiguousarray(right.T).reshape(width, -1)))

    # Spark's estimate misses the copies made above, so it would broadcast far more than its limit.
    return spread.hint("merge").join(candidate_tiles, "candidates_tile").select("anchors", "candidates").mapInArrow(multiply, schema)


def _first(found: DataFrame, count: int, keys: list[str], score: str, id_col: str) -> DataFrame:
    """The best ``count`` rows of every key, ranked from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), id_col)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def nearest_positives(anchors: DataFrame, candidates: DataFrame, count: int) -> DataFrame:
    """(``anchor_id``, ``positive_id``, ``positive_score``): each anchor's best rows of its own label."""

    def find(a: dict, c: dict, scores: np.ndarray) -> Iterator[pa.RecordBatch]:
        a_ids, c_ids, a_labels, c_labels = (np.asarray(side[name]) for name in ("id", "label") for side in (a, c))
        own = (a_labels[:, None] == c_labels) & (a_ids[:, None] != c_ids)
        row, column, score = _best(np.where(own, scores, NONE), count)
        yield pa.record_batch([pa.array(x) for x in (a_ids[row], c_ids[column], score)],
                              ["anchor_id", "positive_id", "positive_score"])

    found = _meet(anchors, candidates, "anchor_id bigint, positive_id bigint, positive_score bigint", find)
    return _first(found, count, ["anchor_id"], "positive_score", "positive_id").drop("rank")


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 10,
                        window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Hard negatives of every anchor and each of its best ``positives``.

    ``is_anchor`` is a condition on ``id``.  A negative scores between the
    ``window``'s percentages of its positive's score, both included.  Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    candidates = staged(scaled_rows(rows, id_col, label_col, vector_col, scale), "scaled-vectors")
    anchors = candidates.filter(is_anchor)
    pairs = staged(nearest_positives(anchors, candidates, positives), "positives")
    own = pairs.groupBy(F.col("anchor_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_id", "positive_score"))).alias("positives"))

    def find(a: dict, c: dict, scores: np.ndarray) -> Iterator[pa.RecordBatch]:
        a_ids, c_ids, a_labels, c_labels = (np.asarray(side[name]) for name in ("id", "label") for side in (a, c))
        others = np.where(a_labels[:, None] != c_labels, scores, NONE)
        starts = np.concatenate(([0], np.cumsum(np.asarray(a["positives"].value_lengths()))))
        positive, positive_score = map(np.asarray, a["positives"].flatten().flatten())
        for k in range(np.diff(starts).max()):
            at = np.flatnonzero(np.diff(starts) > k)
            place = starts[at] + k
            bounds = [(-(-window[0] * s // 100), window[1] * s // 100) for s in positive_score[place].tolist()]
            low, high = np.clip(np.array(bounds, object), NONE + 1, np.iinfo(np.int64).max).astype(np.int64).T
            part = others[at]
            row, column, score = _best(np.where((part >= low[:, None]) & (part <= high[:, None]), part, NONE), negatives)
            place = place[row]
            yield pa.record_batch([pa.array(x) for x in (
                a_ids[at][row], positive[place], c_ids[column], positive_score[place], score)],
                ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"])

    found = _meet(anchors.join(own, "id"), candidates, "anchor_id bigint, positive_id bigint, negative_id bigint, "
                                                       "positive_score bigint, negative_score bigint", find)
    return _first(found, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
