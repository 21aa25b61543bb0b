"""DuckDB statements stating what the clearance reports return.  The post
relation is a parameter so the live jobs can reuse them over feed posts."""

from __future__ import annotations

from roadpulse.plans.accident_reports_sql import ARCHIVE_POSTS_CTE
from roadpulse.plans.incident_reports_sql import CLEARANCE_SQL, LIVE_ACCIDENT_SQL

PAIRING_ROAD_SQL = ("regexp_extract(replace(replace(text, ' between ', ' at '), ' before ', ' at '), "
                    "'on(.*)at', 1)")
TEMPLATE_ROAD_REGEX = (r"(?s)^.*? in #.*? on (.*?)(?: (?:at|between|before|after|approaching|near|from) "
                       r"| (?:north|south|east|west|northeast|northwest|southeast|southwest) of )")

CLEARANCE_ROADS_SQL = ARCHIVE_POSTS_CTE + """
SELECT id, city, location, """ + PAIRING_ROAD_SQL + """ AS road FROM t WHERE """ + CLEARANCE_SQL


def pairs_sql(posts: str) -> str:
    """Pairs of every report with each clearance of its city and location
    whose road its text contains; ``posts`` names a relation of posts."""
    return f""",
cl AS (SELECT city, location, id, created_at, ts, {PAIRING_ROAD_SQL} AS road
       FROM {posts} WHERE location IS NOT NULL AND {CLEARANCE_SQL}),
rp AS (SELECT city, location, id, created_at, text, ts
       FROM {posts} WHERE location IS NOT NULL AND NOT {CLEARANCE_SQL})
"""


CLEARANCE_PAIRS_BATCH_SQL = ARCHIVE_POSTS_CTE + pairs_sql("t") + """
SELECT cl.city, cl.location, cl.road, rp.id AS report_id, cl.id AS clearance_id,
       rp.created_at AS accident_time, cl.created_at AS cleared_time
FROM rp JOIN cl ON rp.city = cl.city AND rp.location = cl.location AND contains(rp.text, cl.road)"""


def episodes_sql(posts: str) -> str:
    """CTEs ``ep`` (one row per city, location, road and episode) over the
    posts relation ``posts``."""
    return f""",
ev AS (SELECT id, city, location, ts, regexp_extract(text, '{TEMPLATE_ROAD_REGEX}', 1) AS road,
              {CLEARANCE_SQL} AS is_clear,
              {LIVE_ACCIDENT_SQL} AND NOT {CLEARANCE_SQL} AS is_acc
       FROM {posts} WHERE regexp_matches(text, '{TEMPLATE_ROAD_REGEX}')),
ev2 AS (SELECT * FROM ev WHERE (is_clear OR is_acc) AND location IS NOT NULL AND road <> ''
        AND ts IS NOT NULL),
seq AS (SELECT *, coalesce(sum(CASE WHEN is_clear THEN 1 ELSE 0 END) OVER (
            PARTITION BY city, location, road ORDER BY ts, id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS episode FROM ev2),
ep AS (SELECT city, location, road, episode,
              min(ts) FILTER (WHERE is_acc) AS opened, max(ts) FILTER (WHERE is_acc) AS last_seen,
              count(*) FILTER (WHERE is_acc) AS n_acc,
              max(ts) FILTER (WHERE is_clear) AS cleared, max(id) FILTER (WHERE is_clear) AS clearance_id
       FROM seq GROUP BY ALL)
"""


def durations_sql(posts: str) -> str:
    return episodes_sql(posts) + """
SELECT city, location, road, opened, cleared,
       CAST(epoch(cleared) - epoch(opened) AS BIGINT) AS seconds
FROM ep WHERE n_acc > 0"""


CLEARANCE_DURATIONS_SQL = ARCHIVE_POSTS_CTE + durations_sql("t")

def open_accidents_sql(posts: str) -> str:
    return episodes_sql(posts) + """
SELECT city, location, road, opened, last_seen, n_acc AS n_posts
FROM (SELECT *, max(episode) OVER (PARTITION BY city, location, road) AS last_episode FROM ep)
WHERE episode = last_episode AND n_acc > 0 AND cleared IS NULL"""


OPEN_ACCIDENTS_SQL = ARCHIVE_POSTS_CTE + open_accidents_sql("t")

ORPHAN_CLEARANCES_SQL = ARCHIVE_POSTS_CTE + episodes_sql("t") + """
SELECT clearance_id AS id, city, location, road, cleared AS ts FROM ep
WHERE n_acc = 0 AND cleared IS NOT NULL"""

CITY_CLEARANCE_STATS_SQL = ARCHIVE_POSTS_CTE + episodes_sql("t") + """
SELECT city, count(*) AS cleared, avg(epoch(cleared) - epoch(opened)) AS mean_seconds,
       CAST(max(epoch(cleared) - epoch(opened)) AS BIGINT) AS max_seconds
FROM ep WHERE n_acc > 0 AND cleared IS NOT NULL GROUP BY city"""

PEAK_OPEN_ACCIDENTS_SQL = ARCHIVE_POSTS_CTE + episodes_sql("t") + """,
span AS (SELECT city, opened, cleared FROM ep WHERE n_acc > 0 AND cleared > opened),
moment AS (
  SELECT city, opened AS instant FROM span
  UNION SELECT city, UNNEST(generate_series(CAST(date_trunc('day', opened) AS TIMESTAMP),
                                            cleared - INTERVAL 1 SECOND, INTERVAL 1 DAY)) FROM span),
n AS (SELECT m.city, m.instant, count(*) AS n FROM moment m
      JOIN span s ON s.city = m.city AND s.opened <= m.instant AND s.cleared > m.instant GROUP BY ALL)
SELECT city, CAST(instant AS DATE) AS date, n AS peak, instant AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY city, CAST(instant AS DATE) ORDER BY n DESC, instant) = 1"""
