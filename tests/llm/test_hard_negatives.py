"""Hard negatives against a version that scores every anchor with every row."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadpulse.llm import hard_negatives
from roadpulse.llm.strassen import product

SCHEMA = "vec_id long, embedding array<float>, label int"


def _expected(rows: list[tuple], every: int) -> list[tuple]:
    usable = {i: (np.array([math.floor(256 * float(np.float32(x))) for x in v], object), label) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, (vector, label) in usable.items():
        if anchor % every:
            continue
        scored = sorted(((-int(vector @ v), i, own) for i, (v, own) in usable.items() if i != anchor))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score][:10]
            out += [(anchor, positive, rank, negative, -score, -s) for rank, (s, negative, _) in enumerate(window, 1)]
    return sorted(out)


def _rows(count: int) -> list[tuple]:
    random = np.random.default_rng(3)
    rows = [(i, [float(x) for x in random.normal(0.1, 0.2, 6)], int(random.integers(3))) for i in range(count)]
    rows += [(count + i, rows[i % 7][1], i % 3) for i in range(40)]  # equal vectors tie
    odd = [([0.1] * 6, None), (None, 1), ([0.1, None] * 3, 1), ([float("nan")] * 6, 1), ([float("inf")] * 6, 1)]
    return rows + [(1000 + i, *row) for i, row in enumerate(odd)]


def test_negatives_equal_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_TILE", 9)
    monkeypatch.setattr(hard_negatives, "CANDIDATE_TILE", 50)
    rows = _rows(230)
    found = hard_negatives.mine_hard_negatives(
        spark.createDataFrame([(*r, 7) for r in rows], SCHEMA + ", anchors int"), F.col("id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _expected(rows, 10)


def test_copies_of_anchor_tiles_are_never_broadcast(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATE_TILE", 50)
    rows = hard_negatives.scaled_rows(spark.createDataFrame(_rows(230), SCHEMA), "vec_id", "label", "embedding", 256)
    found = hard_negatives.nearest_positives(rows.filter("id % 10 = 0"), rows, 5)
    assert found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_rows_that_share_an_id_count_once_and_few_rows_give_none(spark):
    rows = [(0, [1.0], 0), (1, [1.0], 0), (1, [1.0], 0), (2, [0.5, 3.0], 1), (None, [1.0], 0)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 32768)]
    for part in ([], rows[:1], rows[:2]):
        assert hard_negatives.mine_hard_negatives(spark.createDataFrame(part, SCHEMA), F.col("id") == 0).count() == 0


@pytest.mark.parametrize("shape", [(1, 1, 1), (9, 9, 9), (33, 17, 50), (64, 64, 64), (20, 0, 20)])
def test_product_is_exact(shape):
    random = np.random.default_rng(1)
    a, b = (random.integers(-2**40, 2**40, s) for s in (shape[:2], shape[1:]))
    assert (product(a, b) == a @ b).all()
