"""Batch reports over the landed feed: line quality, repeated deliveries,
landing latency and per-account activity.  They watch the collector rather
than the traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions.timefmt import utc_date
from roadpulse.sources import feed as FD
from roadpulse.sources.accounts import accounts, city_accounts


def feed_line_quality(spark: SparkSession, base: str) -> DataFrame:
    """Lines per landing day and outcome: blank, broken, error, no_id,
    repeat, no_city or accepted (the first that applies)."""
    lines = FD.parsed(FD.feed_lines(spark, base)).select(
        "file_name", "line_no", "landed_at", "status",
        F.col("env.data.id").alias("id"), F.col("env.data.author_id").alias("author_id"))
    with_id = lines.where(F.col("status").isNull())
    w = Window.partitionBy("id").orderBy("landed_at", "file_name", "line_no")
    with_id = with_id.withColumn("_n", F.row_number().over(w))
    acc = accounts(spark, base).where(F.col("city_code").isNotNull()).select(
        "author_id", F.lit(True).alias("_has_city"))
    with_id = with_id.join(acc, "author_id", "left")
    outcome = (F.when(F.col("_n") > 1, F.lit(FD.REPEAT))
               .when(F.col("_has_city").isNull(), F.lit(FD.NO_CITY))
               .otherwise(F.lit(FD.ACCEPTED)))
    classified = with_id.select("landed_at", outcome.alias("outcome")).unionByName(
        lines.where(F.col("status").isNotNull()).select("landed_at", F.col("status").alias("outcome")))
    return (classified.groupBy(utc_date("landed_at").alias("landed_date"), "outcome")
            .agg(F.count(F.lit(1)).alias("n")))


def duplicate_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Post ids carried by more than one feed line, with lines, files and landing span."""
    d = FD.deliveries(FD.feed_lines(spark, base))
    return (d.groupBy("id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.countDistinct("file_name").alias("files"),
                 F.min("landed_at").alias("first_landed_at"),
                 F.max("landed_at").alias("last_landed_at"))
            .where(F.col("deliveries") > 1))


def _first_landings(spark: SparkSession, base: str) -> DataFrame:
    """Each post id once, with its account, time and first landing; texts stay out of the shuffle."""
    landings = FD.deliveries(FD.feed_lines(spark, base)).select("id", "author_id", "ts", "landed_at", "file_name", "line_no")
    return FD.first_deliveries(landings)


def feed_latency_by_city(spark: SparkSession, base: str, late_seconds: int = 3600) -> DataFrame:
    """Delay from post time to first landing, per city."""
    p = (_first_landings(spark, base).where(F.col("ts").isNotNull())
         .join(city_accounts(spark, base), "author_id"))
    delay = F.unix_seconds("first_landed_at") - F.unix_seconds("ts")
    p = p.withColumn("delay", delay)
    return (p.groupBy("city")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.avg("delay").alias("mean_delay"),
                 F.max("delay").alias("max_delay"),
                 F.count(F.when(F.col("delay") > late_seconds, 1)).alias("late")))


def account_activity_daily(spark: SparkSession, base: str) -> DataFrame:
    """Posts per posting account and UTC day, known or not, with its city."""
    counts = (_first_landings(spark, base).groupBy("author_id", utc_date("ts").alias("date"))
              .agg(F.count(F.lit(1)).alias("n")))
    acc = accounts(spark, base).select("author_id", F.col("city_code").alias("city"),
                                       F.lit(True).alias("known"))
    return (counts.join(acc, "author_id", "left")
            .select("author_id", "date", "city",
                    F.coalesce(F.col("known"), F.lit(False)).alias("known"), "n"))
