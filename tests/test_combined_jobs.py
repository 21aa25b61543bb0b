"""Jobs that bring several reports together return what the single reports do."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import accident_reports as A
from roadpulse.plans import batch_jobs as B
from roadpulse.plans import incident_reports as I
from roadpulse.streaming import live as L
from roadpulse.streaming import live_sql as LS
from tests.conftest import duck, rows_of, spark_rows


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
def test_accident_job_equals_single_reports(spark, request, base_name):
    base = request.getfixturevalue(base_name)
    together = [r.asDict() for r in B.accident_reports_batch(spark, base).collect()]
    for report in ("top_locations", "top_roads", "accident_totals"):
        for period in ("week", "weekday", "weekend", "rush"):
            single = getattr(A, f"{report}_{period}")(spark, base)
            part = [r for r in together if (r["report"], r["period"]) == (report, period)]
            assert rows_of(part, single.columns) == spark_rows(single), (report, period)
    assert len({(r["report"], r["period"]) for r in together}) == 12


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
def test_incident_job_equals_single_reports(spark, request, base_name):
    base = request.getfixturevalue(base_name)
    together = [r.asDict() for r in B.incident_reports_batch(spark, base).collect()]
    singles = {"incident_types_week": I.incident_types_week_avg, "incident_types_weekday": I.incident_types_weekday,
               "incident_types_weekend": I.incident_types_weekend, "incident_types_rush": I.incident_types_rush,
               "incident_types_rush_local": I.incident_types_rush_local}
    for report, job in singles.items():
        single = job(spark, base)
        part = [r for r in together if r["report"] == report]
        assert rows_of(part, single.columns) == spark_rows(single), report
    assert {r["report"] for r in together} <= set(singles)


def test_dashboard_sums_up_the_live_reports(spark, odd):
    con = duck(odd)

    def per_city(sql: str, value: str) -> dict:
        return dict(con.execute(f"SELECT city, {value} FROM ({sql.strip().rstrip(';')}) GROUP BY city").fetchall())
    parts = [per_city(LS.LIVE_ACCIDENT_COUNT_SQL, "sum(n)"), per_city(LS.LIVE_INCIDENT_COUNTS_SQL, "sum(n)"),
             per_city(LS.LIVE_ACCIDENT_LOCATIONS_SQL, "count(*)"), per_city(LS.LIVE_CLEARANCE_PAIRS_SQL, "count(*)")]
    got = L.live_traffic_dashboard(spark, odd)
    assert got.columns == ["city", "accident_posts", "incident_posts", "accident_locations", "clearance_pairs"]
    assert {tuple(r) for r in got.collect()} == {(city, *(int(p.get(city, 0)) for p in parts)) for city in parts[0]}
    assert got.agg(F.sum("incident_posts")).first()[0] > 0
