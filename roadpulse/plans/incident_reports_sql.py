"""DuckDB statements stating what the incident reports return."""

from __future__ import annotations

from roadpulse.plans.accident_reports_sql import (ARCHIVE_POSTS_CTE, BATCH_ACCIDENT_SQL,
                                                  PERIOD_PREDICATES, canonical_sql)

# The phrase-rule label of ``rel``.text: lowest rule_order phrase occurring as
# whole words.  A cheap containment test on the phrase's first word runs before
# the regular expression; the word-boundary class here is ASCII, which agrees
# with the Unicode rule unless a non-ASCII letter touches a phrase.
def label_sql(rel: str) -> str:
    return (f"coalesce((SELECT r.label FROM incident_rules r "
            f"WHERE contains({rel}.text, split_part(r.phrase, ' ', 1)) AND regexp_matches({rel}.text, "
            r"'(^|[^A-Za-z0-9_])' || replace(r.phrase, ' ', '\s') || '([^A-Za-z0-9_]|$)') "
            "ORDER BY r.rule_order LIMIT 1), 'Not Relevant')")


LABELLED_CTE = ARCHIVE_POSTS_CTE + """,
lt AS (SELECT t.*, """ + label_sql("t") + """ AS label,
              CAST(epoch(ts) AS BIGINT) - 18000 AS local_s FROM t),
cities AS (SELECT DISTINCT city_code AS city FROM accounts WHERE city_code IS NOT NULL)"""

INCIDENT = "label NOT IN ('Accident', 'Not Relevant')"
FIXED_RUSH_BAND = "(CAST(epoch(ts) AS BIGINT) % 86400) > 28800 AND (CAST(epoch(ts) AS BIGINT) % 86400) < 39600"


def incident_types_sql(where: str, divisor: float | None) -> str:
    avg = f", count(*) / {float(divisor)} AS avg" if divisor else ""
    return LABELLED_CTE + f"""
SELECT city, label, count(*) AS n{avg} FROM lt WHERE {where} AND {INCIDENT} GROUP BY ALL"""


INCIDENT_TYPES_WEEK_SQL = incident_types_sql(PERIOD_PREDICATES["week"], None)
INCIDENT_TYPES_WEEK_AVG_SQL = incident_types_sql(PERIOD_PREDICATES["week"], 7)
INCIDENT_TYPES_WEEKDAY_SQL = incident_types_sql(PERIOD_PREDICATES["weekday"], 5)
INCIDENT_TYPES_WEEKEND_SQL = incident_types_sql(PERIOD_PREDICATES["weekend"], 2)
INCIDENT_TYPES_RUSH_SQL = incident_types_sql(PERIOD_PREDICATES["weekday"] + " AND " + FIXED_RUSH_BAND, 5)
INCIDENT_TYPES_RUSH_LOCAL_SQL = incident_types_sql(PERIOD_PREDICATES["rush"], 5)

CITY_INCIDENT_COMPARISON_SQL = LABELLED_CTE + """,
flags AS (""" + " UNION ALL ".join(
    f"SELECT city, label, '{p}' AS period FROM lt WHERE {q}" for p, q in PERIOD_PREDICATES.items()) + """),
labels AS (SELECT DISTINCT label FROM incident_rules WHERE """ + INCIDENT + """),
periods AS (SELECT * FROM (VALUES ('week'), ('weekday'), ('weekend'), ('rush')) v(period)),
g AS (SELECT p.period, l.label, c.city, count(f.city) AS n
      FROM periods p CROSS JOIN labels l CROSS JOIN cities c
      LEFT JOIN flags f ON f.period = p.period AND f.label = l.label AND f.city = c.city
      GROUP BY ALL)
SELECT period, label, city, n,
       CAST(rank() OVER (PARTITION BY period, label ORDER BY n DESC) AS INTEGER) AS city_rank FROM g"""

MESSAGE_LABELS_SQL = LABELLED_CTE + """
SELECT id, city, label FROM lt"""

LIVE_ACCIDENT_SQL = ("coalesce(contains(text, 'accident') OR (starts_with(text, 'Accident') "
                     "AND NOT starts_with(text, 'Accident cleared')) OR starts_with(text, 'Overturned'), false)")
LIVE_INCIDENT_SQL = ("coalesce(starts_with(text, 'Disabled') OR starts_with(text, 'Off-ramp') "
                     "OR starts_with(text, 'On-ramp') OR starts_with(text, 'Bridge') "
                     "OR contains(text, 'construction'), false)")
CLEARANCE_SQL = "coalesce(starts_with(text, 'Accident cleared'), false)"

ACCIDENT_RULE_FLAGS_SQL = LABELLED_CTE + """
SELECT id, city, coalesce(""" + BATCH_ACCIDENT_SQL + """, false) AS batch_accident,
       """ + LIVE_ACCIDENT_SQL + """ AS live_accident,
       """ + LIVE_INCIDENT_SQL + """ AS live_incident,
       """ + CLEARANCE_SQL + """ AS clearance, label FROM lt"""

LOCATION_LABEL_MATRIX_SQL = LABELLED_CTE + """
SELECT city, """ + canonical_sql("lt", "location") + """ AS location, label, count(*) AS n
FROM lt GROUP BY ALL"""

# Human labels: trimmed, matched to rule labels ignoring case; majority, then
# latest labeled_at, then largest label_id.
HUMAN_LABELS_CTE = """,
hl AS (SELECT ml.message_id, ml.labeled_at, ml.label_id,
              (SELECT min(r.label) FROM incident_rules r WHERE lower(r.label) = lower(trim(ml.label))) AS human_label
       FROM manual_labels ml WHERE ml.message_id IS NOT NULL),
votes AS (SELECT message_id, human_label, count(*) AS v, max(labeled_at) AS la, max(label_id) AS li
          FROM hl WHERE human_label IS NOT NULL GROUP BY ALL),
pick AS (SELECT message_id, human_label FROM votes
         QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY v DESC, la DESC, li DESC) = 1)"""

RULE_LABEL_ACCURACY_SQL = LABELLED_CTE + HUMAN_LABELS_CTE + """
SELECT human_label, count(*) AS n, count(*) FILTER (WHERE label = human_label) AS agree,
       count(*) FILTER (WHERE label = human_label) / count(*) AS accuracy
FROM pick JOIN lt ON lt.id = pick.message_id GROUP BY human_label"""
