"""Archive reports checked against DuckDB statements of the same rules, on
the regular test tables and on the copy with nulls and repeated keys."""

from __future__ import annotations

import pytest

from roadpulse.plans import accident_reports as A
from roadpulse.plans import accident_reports_sql as AS
from roadpulse.plans import audits as U
from roadpulse.plans import audits_sql as US
from roadpulse.plans import clearance_reports as C
from roadpulse.plans import clearance_reports_sql as CS
from roadpulse.plans import incident_reports as I
from roadpulse.plans import incident_reports_sql as IS
from tests.conftest import assert_same, duck

CASES = {
    "repeat_hotspots": (A.repeat_hotspots, AS.REPEAT_HOTSPOTS_SQL),
    "weekday_weekend_ratio": (A.weekday_weekend_ratio, AS.WEEKDAY_WEEKEND_RATIO_SQL),
    "accident_hour_profile": (A.accident_hour_profile, AS.ACCIDENT_HOUR_PROFILE_SQL),
    "anomalous_accident_hours": (A.anomalous_accident_hours, AS.ANOMALOUS_ACCIDENT_HOURS_SQL),
    "distinct_accidents_gap": (A.distinct_accidents_gap, AS.DISTINCT_ACCIDENTS_GAP_SQL),
    "accident_totals_local_zone": (A.accident_totals_local_zone, AS.ACCIDENT_TOTALS_LOCAL_ZONE_SQL),
    "top_locations_local_zone": (A.top_locations_local_zone, AS.TOP_LOCATIONS_LOCAL_ZONE_SQL),
    "incident_types_week": (I.incident_types_week, IS.INCIDENT_TYPES_WEEK_SQL),
    "incident_types_week_avg": (I.incident_types_week_avg, IS.INCIDENT_TYPES_WEEK_AVG_SQL),
    "incident_types_weekday": (I.incident_types_weekday, IS.INCIDENT_TYPES_WEEKDAY_SQL),
    "incident_types_weekend": (I.incident_types_weekend, IS.INCIDENT_TYPES_WEEKEND_SQL),
    "incident_types_rush": (I.incident_types_rush, IS.INCIDENT_TYPES_RUSH_SQL),
    "incident_types_rush_local": (I.incident_types_rush_local, IS.INCIDENT_TYPES_RUSH_LOCAL_SQL),
    "city_incident_comparison": (I.city_incident_comparison, IS.CITY_INCIDENT_COMPARISON_SQL),
    "message_labels": (I.message_labels, IS.MESSAGE_LABELS_SQL),
    "accident_rule_flags": (I.accident_rule_flags, IS.ACCIDENT_RULE_FLAGS_SQL),
    "location_label_matrix": (I.location_label_matrix, IS.LOCATION_LABEL_MATRIX_SQL),
    "rule_label_accuracy": (I.rule_label_accuracy, IS.RULE_LABEL_ACCURACY_SQL),
    "canonical_locations": (U.canonical_locations, US.CANONICAL_LOCATIONS_SQL),
    "annotation_coverage": (U.annotation_coverage, US.ANNOTATION_COVERAGE_SQL),
    "message_periods": (U.message_periods, US.MESSAGE_PERIODS_SQL),
    "invalid_messages": (U.invalid_messages, US.INVALID_MESSAGES_SQL),
    "archive_page_audit": (U.archive_page_audit, US.ARCHIVE_PAGE_AUDIT_SQL),
    "clearance_roads": (C.clearance_roads, CS.CLEARANCE_ROADS_SQL),
    "clearance_pairs_batch": (C.clearance_pairs_batch, CS.CLEARANCE_PAIRS_BATCH_SQL),
    "clearance_durations": (C.clearance_durations, CS.CLEARANCE_DURATIONS_SQL),
    "open_accidents": (C.open_accidents, CS.OPEN_ACCIDENTS_SQL),
    "orphan_clearances": (C.orphan_clearances, CS.ORPHAN_CLEARANCES_SQL),
    "peak_open_accidents": (C.peak_open_accidents, CS.PEAK_OPEN_ACCIDENTS_SQL),
    "city_clearance_stats": (C.city_clearance_stats, CS.CITY_CLEARANCE_STATS_SQL),
}


@pytest.mark.parametrize("base_name", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, request, base_name, name):
    base = request.getfixturevalue(base_name)
    job, sql = CASES[name]
    assert_same(job(spark, base), duck(base), sql)
