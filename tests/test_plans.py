"""Physical plans of the batch jobs: no cartesian products or nested-loop
joins, no row-at-a-time Python UDFs, archive scans that read only the used
message fields, and top-k planned as a per-partition group limit."""

from __future__ import annotations

import pytest

from roadpulse.plans import accident_reports as A
from roadpulse.plans import accident_sketches as K
from roadpulse.plans import audits as U
from roadpulse.plans import batch_jobs as B
from roadpulse.plans import clearance_reports as C
from roadpulse.plans import feed_reports as FR
from roadpulse.plans import incident_reports as I

JOBS = [A.top_locations_week, A.top_roads_rush, A.accident_totals_weekend, A.city_accident_ranking,
        A.distinct_accidents_gap, A.anomalous_accident_hours, A.top_locations_local_zone,
        I.incident_types_rush, I.city_incident_comparison, I.rule_label_accuracy,
        U.invalid_messages, U.archive_page_audit, C.clearance_pairs_batch, C.clearance_durations,
        C.open_accidents, K.approx_distinct_accidents, K.approx_location_heavy_hitters, FR.feed_line_quality,
        FR.account_activity_daily, B.incident_reports_batch]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_cartesian_or_row_udf(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan


def test_archive_scan_reads_only_used_fields(spark, sf001):
    df = A.top_locations_week(spark, sf001)
    text = df._jdf.queryExecution().toString()
    assert "ReadSchema" not in text or "urls" not in text
    assert "urls" not in _plan(df)
    assert "mentions" not in _plan(df)


def test_top_k_uses_group_limit(spark, sf001):
    assert "WindowGroupLimit" in _plan(A.top_locations_week(spark, sf001))


@pytest.mark.parametrize("job", [FR.feed_latency_by_city, FR.account_activity_daily], ids=lambda j: j.__name__)
def test_feed_reports_shuffle_no_texts(spark, sf001, job):
    kept = [line for line in _plan(job(spark, sf001)).splitlines() if "min_by" in line]
    assert kept and not any("text" in line for line in kept)


def test_heavy_hitters_run_without_python_workers(spark, sf001):
    plan = _plan(K.approx_location_heavy_hitters(spark, sf001))
    assert "InPandas" not in plan and "InArrow" not in plan
