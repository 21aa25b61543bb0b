"""DuckDB statements stating what the accident reports return, used by the
tests to check the Spark plans.  Views are named after the tables
(archive_pages, accounts, place_aliases)."""

from __future__ import annotations

# Archive posts once per id with city, the city's zone and the parsed time.
ARCHIVE_POSTS_CTE = r"""
WITH el AS (SELECT page_id, UNNEST(data) AS m FROM archive_pages),
p0 AS (
  SELECT m.id AS id, m.author_id AS author_id, m.created_at AS created_at, m.text AS text,
         m.entities.hashtags[1].tag AS location,
         m.entities.annotations[1].normalized_text AS road,
         m.entities.annotations[2].normalized_text AS detail,
         coalesce(len(m.entities.annotations), 0) AS n_annotations
  FROM el WHERE m.id IS NOT NULL),
p AS (
  SELECT DISTINCT ON (p0.id) p0.*, a.city_code AS city, a.time_zone AS time_zone
  FROM p0 JOIN accounts a ON a.author_id = p0.author_id
  WHERE a.city_code IS NOT NULL),
t AS (
  SELECT *, CASE WHEN regexp_full_match(created_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z')
                 THEN try_strptime(substr(created_at, 1, 19), '%Y-%m-%dT%H:%M:%S') END AS ts
  FROM p)"""

# The batch accident rule as a DuckDB predicate.
BATCH_ACCIDENT_SQL = ("((text LIKE '%Accident%' AND text NOT LIKE '%Accident_cleared%') "
                      "OR text LIKE '%Closed_due_to_accident%' OR text LIKE '%Overturned_vehicle%')")

# Canonical location of column ``loc`` of relation ``rel`` in its city.
def canonical_sql(rel: str, loc: str) -> str:
    return (f"coalesce((SELECT canonical FROM place_aliases pa WHERE pa.city_code = {rel}.city "
            f"AND {rel}.{loc} LIKE pa.pattern ORDER BY pa.rule_order LIMIT 1), {rel}.{loc})")


# Distinct accidents with canonical location and fixed-shift local seconds.
ACCIDENTS_CTE = ARCHIVE_POSTS_CTE + """,
acc AS (SELECT * FROM t WHERE """ + BATCH_ACCIDENT_SQL + """),
da AS (
  SELECT city, location AS raw_location, road, detail, min(ts) AS first_ts, count(*) AS n_posts
  FROM acc GROUP BY ALL),
ca AS (
  SELECT da.*, """ + canonical_sql("da", "raw_location") + """ AS location,
         CAST(epoch(first_ts) AS BIGINT) - 18000 AS local_s
  FROM da),
cities AS (SELECT DISTINCT city_code AS city FROM accounts WHERE city_code IS NOT NULL)
"""

# Period predicates on local_s (wall-clock epoch seconds), bounds inclusive.
PERIOD_PREDICATES = {
    "week": "local_s BETWEEN 1604880000 AND 1605484740",
    "weekday": "local_s BETWEEN 1604880000 AND 1605311940",
    "weekend": "local_s BETWEEN 1605312000 AND 1605484740",
    "rush": ("local_s // 86400 BETWEEN 18575 AND 18579 AND "
             "((local_s % 86400) BETWEEN 25200 AND 36000 OR (local_s % 86400) BETWEEN 57600 AND 68400)"),
}
PERIOD_DIVISORS = {"week": 7, "weekday": 5, "weekend": 2, "rush": 10}


def top_locations_sql(period: str) -> str:
    return ACCIDENTS_CTE + f"""
SELECT city, CAST(rank AS INTEGER) AS rank, location, n FROM (
  SELECT city, location, n,
         row_number() OVER (PARTITION BY city ORDER BY n DESC, location ASC NULLS FIRST) AS rank
  FROM (SELECT city, location, count(*) AS n FROM ca WHERE {PERIOD_PREDICATES[period]} GROUP BY ALL))
WHERE rank <= 5"""


def top_roads_sql(period: str) -> str:
    return ACCIDENTS_CTE + f"""
SELECT city, CAST(rank AS INTEGER) AS rank, location, road, n FROM (
  SELECT city, location, road, n,
         row_number() OVER (PARTITION BY city ORDER BY n DESC, location ASC NULLS FIRST, road ASC) AS rank
  FROM (SELECT city, location, road, count(*) AS n FROM ca
        WHERE road IS NOT NULL AND {PERIOD_PREDICATES[period]} GROUP BY ALL))
WHERE rank <= 5"""


def accident_totals_sql(period: str) -> str:
    return ACCIDENTS_CTE + f"""
SELECT c.city, coalesce(x.n, 0) AS n, coalesce(x.n, 0) / {PERIOD_DIVISORS[period]}.0 AS avg
FROM cities c LEFT JOIN (SELECT city, count(*) AS n FROM ca WHERE {PERIOD_PREDICATES[period]} GROUP BY city) x
ON c.city = x.city"""


DISTINCT_ACCIDENTS_SQL = ACCIDENTS_CTE + """
SELECT city, raw_location, location, road, detail, first_ts, n_posts FROM ca"""

DAILY_ACCIDENT_COUNTS_SQL = ACCIDENTS_CTE + """
SELECT city, DATE '1970-01-01' + CAST(local_s // 86400 AS INTEGER) AS local_date, count(*) AS n
FROM ca WHERE first_ts IS NOT NULL GROUP BY ALL"""

CITY_ACCIDENT_RANKING_SQL = ACCIDENTS_CTE + """,
periods AS (SELECT * FROM (VALUES ('week', 7), ('weekday', 5), ('weekend', 2), ('rush', 10)) v(period, divisor)),
flags AS (
  SELECT city, 'week' AS period FROM ca WHERE """ + PERIOD_PREDICATES["week"] + """
  UNION ALL SELECT city, 'weekday' FROM ca WHERE """ + PERIOD_PREDICATES["weekday"] + """
  UNION ALL SELECT city, 'weekend' FROM ca WHERE """ + PERIOD_PREDICATES["weekend"] + """
  UNION ALL SELECT city, 'rush' FROM ca WHERE """ + PERIOD_PREDICATES["rush"] + """),
g AS (
  SELECT p.period, c.city, p.divisor,
         (SELECT count(*) FROM flags f WHERE f.period = p.period AND f.city = c.city) AS n
  FROM periods p, cities c)
SELECT period, city, n, n / divisor AS avg,
       CAST(rank() OVER (PARTITION BY period ORDER BY n DESC) AS INTEGER) AS rank
FROM g"""


REPEAT_HOTSPOTS_SQL = ACCIDENTS_CTE + """
SELECT city, location, count(DISTINCT local_s // 86400) AS days, count(*) AS n
FROM ca WHERE location IS NOT NULL AND """ + PERIOD_PREDICATES["week"] + """
GROUP BY ALL HAVING count(DISTINCT local_s // 86400) >= 3"""

WEEKDAY_WEEKEND_RATIO_SQL = ACCIDENTS_CTE + """,
c AS (SELECT cities.city,
             (SELECT count(*) FROM ca WHERE ca.city = cities.city AND """ + PERIOD_PREDICATES["weekday"] + """) / 5.0 AS weekday_avg,
             (SELECT count(*) FROM ca WHERE ca.city = cities.city AND """ + PERIOD_PREDICATES["weekend"] + """) / 2.0 AS weekend_avg
      FROM cities)
SELECT city, weekday_avg, weekend_avg,
       CASE WHEN weekday_avg <> 0 THEN weekend_avg / weekday_avg END AS ratio FROM c"""

# Accident posts (not collapsed) with fixed-shift local seconds.
ACCIDENT_POSTS_CTE = ARCHIVE_POSTS_CTE + """,
ap AS (SELECT *, CAST(epoch(ts) AS BIGINT) - 18000 AS local_s FROM t WHERE """ + BATCH_ACCIDENT_SQL + """),
cities AS (SELECT DISTINCT city_code AS city FROM accounts WHERE city_code IS NOT NULL)"""

ACCIDENT_HOUR_PROFILE_SQL = ACCIDENT_POSTS_CTE + """
SELECT city, CAST((local_s % 86400) // 3600 AS INTEGER) AS hour, count(*) AS n,
       count(DISTINCT local_s // 86400) AS days
FROM ap WHERE ts IS NOT NULL GROUP BY ALL"""

ANOMALOUS_ACCIDENT_HOURS_SQL = ACCIDENT_POSTS_CTE + """,
hc AS (SELECT city, (CAST(epoch(ts) AS BIGINT) - 1604275200) // 3600 AS h, count(*) AS n
       FROM ap WHERE ts IS NOT NULL
         AND CAST(epoch(ts) AS BIGINT) >= 1604275200 AND CAST(epoch(ts) AS BIGINT) < 1604275200 + 504 * 3600
       GROUP BY ALL),
g AS (SELECT c.city, r.h, coalesce(hc.n, 0) AS n
      FROM cities c CROSS JOIN range(504) r(h) LEFT JOIN hc ON hc.city = c.city AND hc.h = r.h),
s AS (SELECT *, avg(n) OVER (PARTITION BY city, h % 24) AS mean,
              stddev_pop(n) OVER (PARTITION BY city, h % 24) AS std FROM g)
SELECT city, TIMESTAMP '2020-11-02 00:00:00' + h * INTERVAL 1 HOUR AS hour_start, n, mean, std,
       (n - mean) / std AS z
FROM s WHERE std > 0 AND (n - mean) / std >= 3"""

DISTINCT_ACCIDENTS_GAP_SQL = ACCIDENT_POSTS_CTE + """,
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                       OR epoch(ts) - epoch(lag(ts) OVER w) > 7200 THEN 1 ELSE 0 END AS new_acc
      FROM ap WHERE ts IS NOT NULL
      WINDOW w AS (PARTITION BY city, location, road, detail ORDER BY ts)),
s AS (SELECT *, sum(new_acc) OVER (PARTITION BY city, location, road, detail ORDER BY ts, id
                                   ROWS UNBOUNDED PRECEDING) AS sess FROM g),
a AS (SELECT city, location AS raw_location, road, detail, min(ts) AS first_ts, max(ts) AS last_ts,
             count(*) AS n_posts FROM s GROUP BY city, location, road, detail, sess)
SELECT city, raw_location, """ + canonical_sql("a", "raw_location") + """ AS location, road, detail,
       first_ts, last_ts, n_posts FROM a"""

# Half-open periods on each city's own local time (zone_s: local wall-clock seconds).
ZONE_PERIOD_PREDICATES = {
    "week": "zone_s >= 1604880000 AND zone_s < 1605484800",
    "weekday": "zone_s >= 1604880000 AND zone_s < 1605312000",
    "weekend": "zone_s >= 1605312000 AND zone_s < 1605484800",
    "rush": ("zone_s // 86400 BETWEEN 18575 AND 18579 AND "
             "(((zone_s % 86400) >= 25200 AND (zone_s % 86400) < 36000) OR "
             "((zone_s % 86400) >= 57600 AND (zone_s % 86400) < 68400))"),
}

ZONE_ACCIDENTS_CTE = ACCIDENTS_CTE + """,
zones AS (SELECT city_code AS city, min(time_zone) AS tz FROM accounts WHERE city_code IS NOT NULL GROUP BY 1),
za AS (SELECT ca.*, CAST(epoch(timezone(zones.tz, ca.first_ts AT TIME ZONE 'UTC')) AS BIGINT) AS zone_s
       FROM ca LEFT JOIN zones USING (city))"""

ACCIDENT_TOTALS_LOCAL_ZONE_SQL = ZONE_ACCIDENTS_CTE + """,
flags AS (""" + " UNION ALL ".join(
    f"SELECT city, '{p}' AS period FROM za WHERE {q}" for p, q in ZONE_PERIOD_PREDICATES.items()) + """),
periods AS (SELECT * FROM (VALUES ('week', 7), ('weekday', 5), ('weekend', 2), ('rush', 10)) v(period, divisor))
SELECT p.period, c.city, count(f.city) AS n, count(f.city) / p.divisor AS avg
FROM periods p CROSS JOIN cities c LEFT JOIN flags f ON f.period = p.period AND f.city = c.city
GROUP BY p.period, c.city, p.divisor"""

TOP_LOCATIONS_LOCAL_ZONE_SQL = ZONE_ACCIDENTS_CTE + """
SELECT city, CAST(rank AS INTEGER) AS rank, location, n FROM (
  SELECT city, location, n,
         row_number() OVER (PARTITION BY city ORDER BY n DESC, location ASC NULLS FIRST) AS rank
  FROM (SELECT city, location, count(*) AS n FROM za WHERE """ + ZONE_PERIOD_PREDICATES["week"] + """ GROUP BY ALL))
WHERE rank <= 5"""

# Distinct accidents without the alias rewrite (the incremental table).
DISTINCT_ACCIDENTS_RAW_SQL = ARCHIVE_POSTS_CTE + """
SELECT city, location, road, detail, min(ts) AS first_ts, count(DISTINCT id) AS n_posts
FROM t WHERE """ + BATCH_ACCIDENT_SQL + """ GROUP BY ALL"""
