"""DuckDB statements stating what the live jobs end with once the whole feed
has been consumed (the batch meaning of each running result)."""

from __future__ import annotations

from roadpulse.plans.accident_reports_sql import ARCHIVE_POSTS_CTE, BATCH_ACCIDENT_SQL
from roadpulse.plans.clearance_reports_sql import durations_sql, open_accidents_sql, pairs_sql
from roadpulse.plans.feed_reports_sql import FEED_LINES_CTE
from roadpulse.plans.incident_reports_sql import CLEARANCE_SQL, LIVE_ACCIDENT_SQL, LIVE_INCIDENT_SQL, label_sql

LIVE_ACCIDENT_COUNT_SQL = FEED_LINES_CTE + """,
c AS (SELECT city, count(*) AS n FROM lp WHERE """ + LIVE_ACCIDENT_SQL + """ GROUP BY city)
SELECT cities.city, coalesce(c.n, 0) AS n FROM cities LEFT JOIN c USING (city)"""

LIVE_CITY_RANKING_SQL = FEED_LINES_CTE + """,
c AS (SELECT city, count(*) AS n FROM lp WHERE """ + LIVE_ACCIDENT_SQL + """ GROUP BY city),
z AS (SELECT cities.city, coalesce(c.n, 0) AS n FROM cities LEFT JOIN c USING (city))
SELECT city, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank FROM z"""

LIVE_INCIDENT_COUNTS_SQL = FEED_LINES_CTE + """
SELECT city, split_part(text, ',', 1) AS headline, count(*) AS n
FROM lp WHERE """ + LIVE_INCIDENT_SQL + """ GROUP BY ALL"""

LIVE_ACCIDENT_LOCATIONS_SQL = FEED_LINES_CTE + """
SELECT city, location, count(*) AS n FROM lp WHERE """ + LIVE_ACCIDENT_SQL + """ GROUP BY ALL"""

LIVE_TOP_LOCATIONS_SQL = FEED_LINES_CTE + """
SELECT city, CAST(rank AS INTEGER) AS rank, location, n FROM (
  SELECT city, location, n,
         row_number() OVER (PARTITION BY city ORDER BY n DESC, location ASC NULLS FIRST) AS rank
  FROM (SELECT city, location, count(*) AS n FROM lp WHERE """ + LIVE_ACCIDENT_SQL + """ GROUP BY ALL))
WHERE rank <= 5"""

LIVE_INCIDENT_TYPES_SQL = FEED_LINES_CTE + """,
l AS (SELECT city, """ + label_sql("lp") + """ AS label FROM lp)
SELECT city, label, count(*) AS n FROM l
WHERE label NOT IN ('Accident', 'Not Relevant') GROUP BY ALL"""

LIVE_HOURLY_ACCIDENTS_SQL = FEED_LINES_CTE + """
SELECT city, date_trunc('hour', ts) AS window_start,
       date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(*) AS n
FROM lp WHERE ts IS NOT NULL AND """ + LIVE_ACCIDENT_SQL + """ GROUP BY ALL"""

LIVE_SLIDING_ACCIDENT_RATE_SQL = FEED_LINES_CTE + """,
w AS (SELECT city, TIMESTAMP '1970-01-01 00:00:00'
                   + to_seconds(CAST(floor(epoch(ts) / 900) * 900 - k * 900 AS BIGINT)) AS window_start
      FROM lp, (SELECT UNNEST([0, 1, 2, 3]) AS k)
      WHERE ts IS NOT NULL AND """ + LIVE_ACCIDENT_SQL + """)
SELECT city, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n
FROM w GROUP BY ALL"""

LIVE_BUSINESS_DAY_COUNTS_SQL = FEED_LINES_CTE + """,
l AS (SELECT city, timezone(time_zone, ts AT TIME ZONE 'UTC') AS local_ts
      FROM lp WHERE ts IS NOT NULL AND """ + LIVE_ACCIDENT_SQL + """)
SELECT city, CAST(local_ts AS DATE) AS local_date, count(*) AS n FROM l
WHERE CAST(epoch(local_ts) AS BIGINT) % 86400 >= 28800 AND CAST(epoch(local_ts) AS BIGINT) % 86400 < 61200
GROUP BY ALL"""

LIVE_CLEARANCE_PAIRS_SQL = FEED_LINES_CTE + pairs_sql("lp") + """
SELECT cl.city, cl.location, cl.road, rp.id AS report_id, cl.id AS clearance_id,
       rp.created_at AS accident_time, cl.created_at AS cleared_time
FROM rp JOIN cl ON rp.city = cl.city AND rp.location = cl.location AND contains(rp.text, cl.road)"""

LIVE_CLEARANCE_PAIRS_BOUNDED_SQL = FEED_LINES_CTE + pairs_sql("lp") + """
SELECT cl.city, cl.location, cl.road, rp.id AS report_id, cl.id AS clearance_id,
       rp.ts AS report_ts, cl.ts AS cleared_ts
FROM rp JOIN cl ON rp.city = cl.city AND rp.location = cl.location AND contains(rp.text, cl.road)
WHERE rp.ts IS NOT NULL AND cl.ts IS NOT NULL
  AND cl.ts >= rp.ts AND cl.ts <= rp.ts + INTERVAL 3 HOUR"""

LIVE_CLEARANCE_DURATIONS_SQL = FEED_LINES_CTE + durations_sql("lp")

LIVE_OPEN_ACCIDENTS_SQL = FEED_LINES_CTE + open_accidents_sql("lp")

INGEST_LIVE_FEED_SQL = FEED_LINES_CTE + """
SELECT id, city, author_id, created_at, ts, text, location, road, detail, first_landed_at FROM lp"""

LIVE_HOTSPOT_ALERTS_SQL = FEED_LINES_CTE + """,
archived AS (""" + ARCHIVE_POSTS_CTE + """ SELECT DISTINCT city, location, road, detail FROM t
             WHERE location IS NOT NULL AND """ + BATCH_ACCIDENT_SQL + """),
ranked AS (SELECT city, location, count(*) AS archived_accidents,
                  row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, location) AS hotspot_rank
           FROM archived GROUP BY city, location)
SELECT id, lp.city, lp.location, created_at, CAST(hotspot_rank AS INTEGER) AS hotspot_rank, archived_accidents
FROM lp JOIN ranked USING (city, location) WHERE hotspot_rank <= 5 AND """ + LIVE_ACCIDENT_SQL

LIVE_SHIFT_SUMMARY_SQL = FEED_LINES_CTE + """,
f AS (SELECT city, location, """ + LIVE_ACCIDENT_SQL + """ AS accident, """ + LIVE_INCIDENT_SQL + """ AS incident,
             """ + CLEARANCE_SQL + """ AS clearance FROM lp),
s AS (SELECT cities.city, count(*) FILTER (accident) AS accidents, count(*) FILTER (incident) AS incidents,
             count(*) FILTER (clearance) AS clearances
      FROM cities LEFT JOIN f ON f.city = cities.city GROUP BY cities.city),
w AS (SELECT city, location FROM f WHERE accident AND location IS NOT NULL GROUP BY city, location
      QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, location) = 1)
SELECT s.*, CAST(rank() OVER (ORDER BY accidents DESC) AS INTEGER) AS accident_rank, w.location AS top_location
FROM s LEFT JOIN w ON w.city = s.city"""
