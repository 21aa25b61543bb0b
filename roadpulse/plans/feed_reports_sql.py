"""DuckDB statements stating what the feed reports return."""

from __future__ import annotations

TS_SQL = (r"CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z') "
          r"THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END")

# Every feed line with its parse status, and the post fields of lines that carry one.
FEED_LINES_CTE = r"""
WITH fl AS (
  SELECT file_name, line_no, landed_at, payload,
         CASE WHEN payload IS NULL OR regexp_full_match(payload, '\s*') THEN 'blank'
              WHEN NOT json_valid(payload) THEN 'broken'
              WHEN json_type(payload, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'error'
              WHEN json_extract_string(payload, '$.data.id') IS NULL THEN 'no_id' END AS status
  FROM feed_lines),
dl AS (
  SELECT file_name, line_no, landed_at,
         json_extract_string(payload, '$.data.id') AS id,
         json_extract_string(payload, '$.data.author_id') AS author_id,
         json_extract_string(payload, '$.data.created_at') AS created_at,
         json_extract_string(payload, '$.data.text') AS text,
         json_extract_string(payload, '$.data.entities.hashtags[0].tag') AS location,
         json_extract_string(payload, '$.data.entities.annotations[0].normalized_text') AS road,
         json_extract_string(payload, '$.data.entities.annotations[1].normalized_text') AS detail
  FROM fl WHERE status IS NULL),
fd AS (SELECT * FROM dl
       QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, file_name, line_no) = 1),
fdt AS (SELECT fd.*, landed_at AS first_landed_at, """ + TS_SQL + r""" AS ts FROM fd),
lp AS (SELECT fdt.*, a.city_code AS city, a.time_zone AS time_zone
       FROM fdt JOIN accounts a ON a.author_id = fdt.author_id WHERE a.city_code IS NOT NULL),
cities AS (SELECT DISTINCT city_code AS city FROM accounts WHERE city_code IS NOT NULL)"""

FEED_LINE_QUALITY_SQL = FEED_LINES_CTE + r""",
ids AS (SELECT fl.*, CASE WHEN status IS NULL THEN json_extract_string(payload, '$.data.id') END AS id,
               CASE WHEN status IS NULL THEN json_extract_string(payload, '$.data.author_id') END AS author_id
        FROM fl),
r AS (SELECT ids.*, row_number() OVER (PARTITION BY id ORDER BY landed_at, file_name, line_no) AS rn FROM ids),
q AS (SELECT r.landed_at,
             CASE WHEN r.status IS NOT NULL THEN r.status
                  WHEN r.rn > 1 THEN 'repeat'
                  WHEN a.author_id IS NULL THEN 'no_city' ELSE 'accepted' END AS outcome
      FROM r LEFT JOIN (SELECT author_id FROM accounts WHERE city_code IS NOT NULL) a
      ON a.author_id = r.author_id)
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, outcome, count(*) AS n
FROM q GROUP BY ALL"""

DUPLICATE_DELIVERIES_SQL = FEED_LINES_CTE + """
SELECT id, count(*) AS deliveries, count(DISTINCT file_name) AS files,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM dl GROUP BY id HAVING count(*) > 1"""

FEED_LATENCY_BY_CITY_SQL = FEED_LINES_CTE + """,
d AS (SELECT city, CAST(epoch(first_landed_at) AS BIGINT) - CAST(epoch(ts) AS BIGINT) AS delay
      FROM lp WHERE ts IS NOT NULL)
SELECT city, count(*) AS n, avg(delay) AS mean_delay, max(delay) AS max_delay,
       count(*) FILTER (WHERE delay > 3600) AS late
FROM d GROUP BY city"""

ACCOUNT_ACTIVITY_DAILY_SQL = FEED_LINES_CTE + """,
c AS (SELECT author_id, CAST(ts AS DATE) AS date, count(*) AS n FROM fdt GROUP BY ALL)
SELECT c.author_id, c.date, a.city_code AS city, a.author_id IS NOT NULL AS known, c.n
FROM c LEFT JOIN accounts a ON a.author_id = c.author_id"""
