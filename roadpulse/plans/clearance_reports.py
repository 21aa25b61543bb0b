"""Clearance reports over the archive.

Two notions of "road" exist (see ``functions.roads``): the pairing jobs
reproduce the live pairing rule with its quirks, while the duration jobs read
the post template.  Durations come from clearance episodes
(``operators.episodes``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadpulse.functions import rules as R
from roadpulse.functions.roads import pairing_road, template_road
from roadpulse.functions.timefmt import DAY
from roadpulse.operators import episodes as E
from roadpulse.sources.archive import city_posts, once_per_id

PAIR_COLUMNS = ["city", "location", "road", "report_id", "clearance_id",
                "accident_time", "cleared_time"]


def clearance_roads(spark: SparkSession, base: str) -> DataFrame:
    """Every clearance post with the road the pairing rule extracts."""
    return once_per_id(city_posts(spark, base).where(R.clearance("text"))
                       .select("id", "city", "location", pairing_road("text").alias("road")))


def pair_reports(posts: DataFrame) -> DataFrame:
    """Pair each report with every clearance of its city and location whose
    road its text contains.  ``posts`` holds each post once with id, city,
    location, text and created_at.

    Many clearances of a place name the same road, so a report's text is
    searched once for each distinct road of its place; the clearances are then
    joined by road, without the text.  Adaptive skew-join handling splits a hot
    place in both joins.
    """
    located = posts.where(F.col("location").isNotNull())
    is_clear = R.clearance("text")
    clear = located.where(is_clear).select(
        "city", "location", pairing_road("text").alias("road"),
        F.col("id").alias("clearance_id"), F.col("created_at").alias("cleared_time"))
    reports = located.where(~is_clear).select(
        "city", "location", F.col("id").alias("report_id"), F.col("text").alias("report_text"),
        F.col("created_at").alias("accident_time"))
    roads = clear.select("city", "location", "road").distinct()
    named = reports.join(roads, ["city", "location"]).where(F.col("report_text").contains(F.col("road")))
    return named.drop("report_text").join(clear, ["city", "location", "road"]).select(*PAIR_COLUMNS)


def clearance_pairs_batch(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the live pairing: every report with each matching clearance."""
    p = once_per_id(city_posts(spark, base).select("id", "city", "location", "text", "created_at"))
    return pair_reports(p)


def episode_events(posts: DataFrame) -> DataFrame:
    """Accident and clearance posts with the template road, ready for episodes."""
    is_clear = R.clearance("text")
    ev = posts.select("id", "city", "location", "ts",
                      template_road("text").alias("road"),
                      is_clear.alias("is_clearance"),
                      (R.live_accident("text") & ~is_clear).alias("is_accident"))
    return ev.where((F.col("is_clearance") | F.col("is_accident"))
                    & F.col("location").isNotNull() & F.col("road").isNotNull()
                    & F.col("ts").isNotNull())


def archive_episodes(spark: SparkSession, base: str) -> DataFrame:
    # Roads and flags are read from the text before the de-duplicating
    # shuffle, which then moves only short columns.
    p = city_posts(spark, base).select("id", "city", "location", "text", "ts")
    return E.episodes(once_per_id(episode_events(p)))


def clearance_durations(spark: SparkSession, base: str) -> DataFrame:
    """Time from each accident's first report to its clearance (NULL while open)."""
    return E.durations(archive_episodes(spark, base))


def open_accidents(spark: SparkSession, base: str) -> DataFrame:
    """Accidents reported but not yet cleared at the end of the archive."""
    return E.open_episodes(archive_episodes(spark, base))


def orphan_clearances(spark: SparkSession, base: str) -> DataFrame:
    """Clearances with no accident since the previous clearance of their road."""
    return E.orphan_clearances(archive_episodes(spark, base))


def city_clearance_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per city: cleared accidents, mean and longest time to clear."""
    d = E.durations(archive_episodes(spark, base)).where(F.col("seconds").isNotNull())
    return (d.groupBy("city")
            .agg(F.count(F.lit(1)).alias("cleared"),
                 F.avg("seconds").alias("mean_seconds"),
                 F.max("seconds").alias("max_seconds")))


def clearance_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of time to clear per city."""
    d = E.durations(archive_episodes(spark, base)).where(F.col("seconds").isNotNull())
    q = F.percentile_approx("seconds", [0.5, 0.9], 10_000)
    return (d.groupBy("city").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("city", "n", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90")))


def peak_open_accidents(spark: SparkSession, base: str) -> DataFrame:
    """Most accidents open at once per city and UTC day, and the first second of that peak.

    An accident is open from its first report until just before its
    clearance; accidents never cleared are left out.
    """
    spans = E.durations(archive_episodes(spark, base)).where(F.col("seconds") > 0).select(
        "city", F.unix_seconds("opened").alias("start"), F.unix_seconds("cleared").alias("end"))
    daily = spans.select("*", F.explode(F.sequence(
        F.floor(F.col("start") / DAY), F.floor((F.col("end") - 1) / DAY))).alias("day"))
    opens = F.struct(F.greatest("start", F.col("day") * DAY).alias("at"), F.lit(1).alias("change"))
    closes = F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))
    changes = (daily.select("city", "day", F.inline(F.array(opens, closes)))
               .where(F.col("at") < (F.col("day") + 1) * DAY)
               .groupBy("city", "day", "at").agg(F.sum("change").alias("change")))
    so_far = Window.partitionBy("city", "day").orderBy("at")
    peak = (changes.withColumn("n", F.sum("change").over(so_far)).groupBy("city", "day")
            .agg(F.max("n").alias("peak"), F.min_by("at", F.struct(-F.col("n"), "at")).alias("at")))
    return peak.select("city", F.date_from_unix_date(F.col("day").cast("int")).alias("date"), "peak",
                       F.timestamp_seconds("at").alias("peak_at"))
