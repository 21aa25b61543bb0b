"""DuckDB statement stating what the post history holds."""

from roadpulse.plans.accident_reports_sql import ARCHIVE_POSTS_CTE
from roadpulse.plans.feed_reports_sql import FEED_LINES_CTE

REPORT_HISTORY_SQL = FEED_LINES_CTE + "," + ARCHIVE_POSTS_CTE.strip().removeprefix("WITH") + """,
both_sources AS (
  SELECT id, city, created_at, ts, text, location, road, detail, true AS a, false AS f FROM t
  UNION ALL
  SELECT id, city, created_at, ts, text, location, road, detail, false AS a, true AS f FROM lp)
SELECT id, any_value(city) AS city, any_value(created_at) AS created_at, any_value(ts) AS ts,
       any_value(text) AS text, any_value(location) AS location, any_value(road) AS road,
       any_value(detail) AS detail, bool_or(a) AS in_archive, bool_or(f) AS in_feed
FROM both_sources GROUP BY id"""
