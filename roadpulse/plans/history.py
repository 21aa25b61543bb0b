"""One lasting table of every city post, from the archive and the live feed.

The store only grows: each load appends the posts that its source has not
brought before, under ``source=/city=/date=``.  A load that is repeated, or
was cut off while it wrote, therefore adds what is missing and nothing else,
and the order of loads does not matter.  Readers see each post once, with the
sources that hold it; filters on city and date skip all other folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timefmt import utc_date
from roadpulse.session import new_work_dir
from roadpulse.sources.accounts import city_accounts, join_city
from roadpulse.sources.archive import once_per_id, raw_posts
from roadpulse.sources.feed import deliveries, feed_lines
from roadpulse.streaming.sinks import read_snapshot

ARCHIVE = "archive"
FEED = "feed"
POST_COLUMNS = ["id", "city", "created_at", "ts", "text", "location", "road", "detail"]
HISTORY_SCHEMA = ("id string, created_at string, ts timestamp, text string, location string, road string, "
                  "detail string, source string, city string, date date")


def add_posts(spark: SparkSession, base: str, posts: DataFrame, source: str, store: str) -> None:
    """Append the city posts of ``source`` that the store does not have from it."""
    routed = join_city(posts, city_accounts(spark, base).drop("time_zone"))
    incoming = once_per_id(routed.select(*POST_COLUMNS))
    known = read_snapshot(spark, store, HISTORY_SCHEMA).where(F.col("source") == source).select("city", "id")
    new = (incoming.join(known, ["city", "id"], "left_anti")
           .withColumn("source", F.lit(source)).withColumn("date", utc_date("ts")))
    (new.hint("rebalance", "city", "date").write.mode("append")
     .partitionBy("source", "city", "date").parquet(store))


def add_archive(spark: SparkSession, base: str, store: str) -> None:
    add_posts(spark, base, raw_posts(spark, base), ARCHIVE, store)


def add_feed(spark: SparkSession, base: str, store: str) -> None:
    add_posts(spark, base, deliveries(feed_lines(spark, base)), FEED, store)


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """Every stored post once, with its UTC ``date`` (null without a valid time)."""
    return (read_snapshot(spark, store, HISTORY_SCHEMA).groupBy(*POST_COLUMNS, "date")
            .agg(F.bool_or(F.col("source") == ARCHIVE).alias("in_archive"),
                 F.bool_or(F.col("source") == FEED).alias("in_feed")))


def report_history(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """Bring the dataset's archive and feed into ``store`` (or a new folder); return all its posts."""
    store = store or new_work_dir(spark, "report_history")
    add_archive(spark, base, store)
    add_feed(spark, base, store)
    return read_history(spark, store).drop("date")
