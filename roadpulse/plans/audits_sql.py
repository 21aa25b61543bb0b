"""DuckDB statements stating what the archive audits return."""

from __future__ import annotations

from roadpulse.plans.accident_reports_sql import ARCHIVE_POSTS_CTE, PERIOD_PREDICATES

CANONICAL_LOCATIONS_SQL = ARCHIVE_POSTS_CTE + """,
c AS (SELECT city, location, count(*) AS n_posts FROM t WHERE location IS NOT NULL GROUP BY ALL),
m AS (SELECT c.*, (SELECT pa.rule_order FROM place_aliases pa
                   WHERE pa.city_code = c.city AND c.location LIKE pa.pattern
                   ORDER BY pa.rule_order LIMIT 1) AS rule_order FROM c)
SELECT m.city, m.location,
       coalesce((SELECT pa.canonical FROM place_aliases pa
                 WHERE pa.city_code = m.city AND pa.rule_order = m.rule_order), m.location) AS canonical,
       CAST(m.rule_order AS INTEGER) AS rule_order, m.n_posts FROM m"""

ANNOTATION_COVERAGE_SQL = ARCHIVE_POSTS_CTE + """,
b AS (SELECT city, CASE WHEN n_annotations >= 3 THEN '3+' ELSE CAST(n_annotations AS VARCHAR) END AS bucket
      FROM t)
SELECT city, bucket, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY city) AS share
FROM b GROUP BY city, bucket"""

MESSAGE_PERIODS_SQL = ARCHIVE_POSTS_CTE + """,
l AS (SELECT *, CAST(epoch(ts) AS BIGINT) - 18000 AS local_s FROM t)
SELECT id, city, ts, ts - INTERVAL 5 HOUR AS local_ts,
       coalesce(""" + PERIOD_PREDICATES["week"] + """, false) AS in_week,
       coalesce(""" + PERIOD_PREDICATES["weekday"] + """, false) AS in_weekday,
       coalesce(""" + PERIOD_PREDICATES["weekend"] + """, false) AS in_weekend,
       coalesce(""" + PERIOD_PREDICATES["rush"] + """, false) AS in_rush
FROM l"""

INVALID_MESSAGES_SQL = r"""
WITH el AS (SELECT page_id, UNNEST(range(len(data))) AS position, UNNEST(data) AS m FROM archive_pages),
e AS (SELECT page_id, position, m.id AS id, m.text AS text, m.author_id AS author_id,
             m.entities.hashtags[1].tag AS location,
             CASE WHEN regexp_full_match(m.created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
                  THEN try_strptime(substr(m.created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS ts
      FROM el),
r AS (SELECT e.page_id, e.position, e.id,
             CASE WHEN e.id IS NULL THEN 'null_id'
                  WHEN e.text IS NULL THEN 'null_text'
                  WHEN e.ts IS NULL THEN 'bad_time'
                  WHEN a.author_id IS NULL THEN 'unknown_author'
                  WHEN a.city_code IS NULL THEN 'no_city'
                  WHEN e.location IS NULL THEN 'no_location' END AS reason
      FROM e LEFT JOIN accounts a ON a.author_id = e.author_id)
SELECT page_id, CAST(position AS INTEGER) AS position, id, reason FROM r WHERE reason IS NOT NULL"""

ARCHIVE_PAGE_AUDIT_SQL = """
WITH pg AS (SELECT page_id, meta, coalesce(list_transform(data, lambda x: x.id), []) AS ids FROM archive_pages),
pg2 AS (SELECT *, CAST(len(ids) AS INTEGER) AS n_posts,
               list_transform(ids, lambda x: TRY_CAST(x AS DECIMAL(20,0))) AS nums FROM pg),
firsts AS (SELECT ids, min(page_id) AS first_page FROM pg2 WHERE n_posts > 0 GROUP BY ids),
members AS (SELECT DISTINCT page_id, ids, id FROM (SELECT page_id, ids, UNNEST(ids) AS id FROM pg2)
            WHERE id IS NOT NULL),
nl AS (SELECT id, count(DISTINCT ids) AS n_lists FROM members GROUP BY id),
ov AS (SELECT page_id, count(*) AS overlap_posts FROM members JOIN nl USING (id)
       WHERE n_lists > 1 GROUP BY page_id)
SELECT pg2.page_id, pg2.n_posts,
       coalesce(pg2.meta.result_count = pg2.n_posts AND (pg2.n_posts = 0 OR (
                TRY_CAST(pg2.meta.newest_id AS DECIMAL(20,0)) = list_max(pg2.nums) AND
                TRY_CAST(pg2.meta.oldest_id AS DECIMAL(20,0)) = list_min(pg2.nums))), false) AS meta_ok,
       CASE WHEN firsts.first_page < pg2.page_id THEN firsts.first_page END AS duplicate_of,
       CAST(coalesce(ov.overlap_posts, 0) AS INTEGER) AS overlap_posts
FROM pg2 LEFT JOIN firsts ON firsts.ids = pg2.ids AND pg2.n_posts > 0
LEFT JOIN ov ON ov.page_id = pg2.page_id"""
