"""Accident reports checked against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from roadpulse.plans import accident_reports as A
from roadpulse.plans import accident_reports_sql as S
from tests.conftest import assert_same, duck

PERIODS = ["week", "weekday", "weekend", "rush"]


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
@pytest.mark.parametrize("period", PERIODS)
def test_top_locations(spark, request, base_name, period):
    base = request.getfixturevalue(base_name)
    df = getattr(A, f"top_locations_{period}")(spark, base)
    assert df.columns == ["city", "rank", "location", "n"]
    assert_same(df, duck(base), S.top_locations_sql(period))


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
@pytest.mark.parametrize("period", PERIODS)
def test_top_roads(spark, request, base_name, period):
    base = request.getfixturevalue(base_name)
    df = getattr(A, f"top_roads_{period}")(spark, base)
    assert df.columns == ["city", "rank", "location", "road", "n"]
    assert_same(df, duck(base), S.top_roads_sql(period))


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
@pytest.mark.parametrize("period", PERIODS)
def test_accident_totals(spark, request, base_name, period):
    base = request.getfixturevalue(base_name)
    df = getattr(A, f"accident_totals_{period}")(spark, base)
    assert df.columns == ["city", "n", "avg"]
    assert_same(df, duck(base), S.accident_totals_sql(period))


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
def test_distinct_accidents(spark, request, base_name):
    base = request.getfixturevalue(base_name)
    con = duck(base)
    assert_same(A.distinct_accidents(spark, base), con, S.DISTINCT_ACCIDENTS_SQL)
    assert_same(A.daily_accident_counts(spark, base), con, S.DAILY_ACCIDENT_COUNTS_SQL)
    assert_same(A.city_accident_ranking(spark, base), con, S.CITY_ACCIDENT_RANKING_SQL)
