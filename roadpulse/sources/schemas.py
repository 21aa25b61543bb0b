"""Declared schemas.  Jobs never infer a schema from the data.

The message schema lists only the fields the jobs use, so the Parquet reader
fetches just those leaves of the nested ``data`` column.
"""

from __future__ import annotations

from pyspark.sql import types as T

HASHTAG = T.StructType([
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("tag", T.StringType()),
])

ANNOTATION = T.StructType([
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("type", T.StringType()),
    T.StructField("normalized_text", T.StringType()),
])

ENTITIES = T.StructType([
    T.StructField("hashtags", T.ArrayType(HASHTAG)),
    T.StructField("annotations", T.ArrayType(ANNOTATION)),
])

MESSAGE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("author_id", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("entities", ENTITIES),
])

USER = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("created_at", T.StringType()),
])

META = T.StructType([
    T.StructField("newest_id", T.StringType()),
    T.StructField("oldest_id", T.StringType()),
    T.StructField("result_count", T.LongType()),
    T.StructField("next_token", T.StringType()),
])

ARCHIVE_PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source_path", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("data", T.ArrayType(MESSAGE)),
    T.StructField("includes", T.StructType([T.StructField("users", T.ArrayType(USER))])),
    T.StructField("meta", META),
])

# Name of the field that receives a line the JSON reader rejects.
CORRUPT = "_corrupt_record"

# One line of a landed feed file: {"data": Message, "includes": ..., "matching_rules": ...}.
FEED_ENVELOPE = T.StructType([
    T.StructField("data", MESSAGE),
    T.StructField(CORRUPT, T.StringType()),
])

FEED_LINE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

ACCOUNTS = T.StructType([
    T.StructField("author_id", T.StringType()),
    T.StructField("handle", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("city_code", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("joined_at", T.TimestampType()),
])

INCIDENT_RULES = T.StructType([
    T.StructField("rule_order", T.IntegerType()),
    T.StructField("phrase", T.StringType()),
    T.StructField("label", T.StringType()),
])

PLACE_ALIASES = T.StructType([
    T.StructField("alias_id", T.LongType()),
    T.StructField("city_code", T.StringType()),
    T.StructField("rule_order", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("canonical", T.StringType()),
])

MANUAL_LABELS = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("annotator", T.StringType()),
    T.StructField("labeled_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "archive_pages": ARCHIVE_PAGE,
    "feed_lines": FEED_LINE,
    "accounts": ACCOUNTS,
    "incident_rules": INCIDENT_RULES,
    "place_aliases": PLACE_ALIASES,
    "manual_labels": MANUAL_LABELS,
}
