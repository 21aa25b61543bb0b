"""Distinct accidents.

An accident is reported many times (updates, then a clearance).  Posts that
share (city, location, road, detail) collapse into one accident whose time is
the earliest post; NULL key parts compare equal.  The key carries no time, so
the collapse runs over all dates *before* any period filter - filtering first
would change which post is earliest.  Location aliases are applied after the
collapse, so two spellings of one place stay two accidents that both count for
the canonical place.

The aggregation is a plain ``groupBy``: Spark combines map-side first, so a
hot key costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.functions.aliases import AliasRule, canonical_expr
from roadpulse.operators.sessions import gap_sessions

ACCIDENT_KEY = ["city", "location", "road", "detail"]


def distinct_accidents(accident_posts: DataFrame) -> DataFrame:
    """(city, location, road, detail) -> first_ts, n_posts.

    ``accident_posts`` must already hold each post id once.
    """
    return (accident_posts
            .groupBy(*ACCIDENT_KEY)
            .agg(F.min("ts").alias("first_ts"), F.count(F.lit(1)).alias("n_posts")))


def with_canonical_location(accidents: DataFrame, aliases: list[AliasRule]) -> DataFrame:
    """Rename ``location`` to ``raw_location`` and add the canonical ``location``."""
    return (accidents
            .withColumnRenamed("location", "raw_location")
            .withColumn("location", canonical_expr(aliases, "city", "raw_location")))


def gap_accidents(accident_posts: DataFrame, gap_seconds: int = 2 * 3600) -> DataFrame:
    """Distinct accidents that also split when consecutive posts of a key are
    more than ``gap_seconds`` apart (gap sessions per key, see
    ``operators.sessions``).  Posts without a time are left out."""
    timed = accident_posts.where(F.col("ts").isNotNull())
    sessions = gap_sessions(timed, ACCIDENT_KEY, "ts", "id", gap_seconds)
    return (sessions.groupBy(*ACCIDENT_KEY, "session")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("n_posts"))
            .drop("session"))
