"""Accident reports over the archive.

Every report starts from the same distinct-accident table (see
``operators.accidents``), keeps the accidents whose first report falls in a
study period, and then ranks locations, ranks (location, road) pairs or
totals accidents per city.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timefmt import date_of_epoch, epoch_to_timestamp, zone_local_epoch
from roadpulse.operators.accidents import gap_accidents, with_canonical_location
from roadpulse.operators.periods import (HALF_OPEN_PERIODS, STUDY_PERIODS, Period,
                                         period_array, study_period)
from roadpulse.operators.ranking import competition_rank, top_k, with_average, zero_filled
from roadpulse.functions.aliases import load_aliases
from roadpulse.plans.common import asc_nulls_first, batch_accident_posts, canonical_accidents
from roadpulse.sources.accounts import cities, city_zones

TOP_K = 5


# ---------------------------------------------------------------- building blocks

def rank_locations(accidents: DataFrame, k: int = TOP_K) -> DataFrame:
    counts = accidents.groupBy("city", "location").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, ["city"], [F.col("n").desc(), asc_nulls_first("location")], k)
    return ranked.select("city", F.col("rank").cast("int"), "location", "n")


def rank_roads(accidents: DataFrame, k: int = TOP_K) -> DataFrame:
    counts = (accidents.where(F.col("road").isNotNull())
              .groupBy("city", "location", "road").agg(F.count(F.lit(1)).alias("n")))
    ranked = top_k(counts, ["city"], [F.col("n").desc(), asc_nulls_first("location"),
                                      asc_nulls_first("road")], k)
    return ranked.select("city", F.col("rank").cast("int"), "location", "road", "n")


def totals(spark: SparkSession, base: str, accidents: DataFrame, period: Period) -> DataFrame:
    counts = accidents.groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    out = zero_filled(cities(spark, base), counts, ["city"])
    return with_average(out, period.divisor).select("city", "n", "avg")


def in_period(accidents: DataFrame, name: str) -> DataFrame:
    return accidents.where(study_period(name).contains(F.col("local_s")))


def _top_locations(name: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return rank_locations(in_period(canonical_accidents(spark, base), name))
    job.__name__ = f"top_locations_{name}"
    job.__doc__ = f"Five locations with the most distinct accidents per city ({name} period)."
    return job


def _top_roads(name: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return rank_roads(in_period(canonical_accidents(spark, base), name))
    job.__name__ = f"top_roads_{name}"
    job.__doc__ = f"Five (location, road) pairs with the most distinct accidents per city ({name} period)."
    return job


def _totals(name: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return totals(spark, base, in_period(canonical_accidents(spark, base), name),
                      study_period(name))
    job.__name__ = f"accident_totals_{name}"
    job.__doc__ = (f"Distinct accidents per city ({name} period) and their average per "
                   f"{'rush window' if name == 'rush' else 'day'}; every city gets a row.")
    return job


top_locations_week = _top_locations("week")
top_locations_weekday = _top_locations("weekday")
top_locations_weekend = _top_locations("weekend")
top_locations_rush = _top_locations("rush")
top_roads_week = _top_roads("week")
top_roads_weekday = _top_roads("weekday")
top_roads_weekend = _top_roads("weekend")
top_roads_rush = _top_roads("rush")
accident_totals_week = _totals("week")
accident_totals_weekday = _totals("weekday")
accident_totals_weekend = _totals("weekend")
accident_totals_rush = _totals("rush")


# ---------------------------------------------------------------- accident tables

def distinct_accidents(spark: SparkSession, base: str) -> DataFrame:
    """One row per distinct accident over all dates, before and after the alias rewrite."""
    return canonical_accidents(spark, base).select(
        "city", "raw_location", "location", "road", "detail", "first_ts", "n_posts")


def distinct_accidents_gap(spark: SparkSession, base: str, gap_seconds: int = 2 * 3600) -> DataFrame:
    """Distinct accidents that also split a key's posts more than ``gap_seconds`` apart."""
    acc = gap_accidents(batch_accident_posts(spark, base), gap_seconds)
    acc = with_canonical_location(acc, load_aliases(spark, base))
    return acc.select("city", "raw_location", "location", "road", "detail",
                      "first_ts", "last_ts", "n_posts")


def daily_accident_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct accidents per city and local day of their first report."""
    acc = canonical_accidents(spark, base).where(F.col("first_ts").isNotNull())
    return (acc.groupBy("city", date_of_epoch(F.col("local_s")).alias("local_date"))
            .agg(F.count(F.lit(1)).alias("n")))


def repeat_hotspots(spark: SparkSession, base: str, min_days: int = 3) -> DataFrame:
    """Locations whose distinct accidents of the study week start on >= ``min_days`` local days."""
    acc = (in_period(canonical_accidents(spark, base), "week")
           .where(F.col("location").isNotNull())
           .withColumn("local_date", date_of_epoch(F.col("local_s"))))
    return (acc.groupBy("city", "location")
            .agg(F.countDistinct("local_date").alias("days"), F.count(F.lit(1)).alias("n"))
            .where(F.col("days") >= min_days))


def _period_counts(acc: DataFrame, periods, local_col: str = "local_s") -> DataFrame:
    """Counts per (period, city) in one pass: each accident is exploded into
    the periods that contain it, then aggregated once."""
    return (acc.select("city", F.explode(period_array(F.col(local_col), periods)).alias("period"))
            .groupBy("period", "city").agg(F.count(F.lit(1)).alias("n")))


def _period_city_grid(spark: SparkSession, base: str, periods) -> DataFrame:
    divisors = F.create_map(*[x for p in periods for x in (F.lit(p.name), F.lit(p.divisor))])
    return (cities(spark, base)
            .select("city", F.explode(F.array(*[F.lit(p.name) for p in periods])).alias("period"))
            .withColumn("divisor", divisors[F.col("period")]))


def _period_totals(spark, base, acc, periods, local_col="local_s") -> DataFrame:
    grid = _period_city_grid(spark, base, periods)
    out = zero_filled(grid, _period_counts(acc, periods, local_col), ["period", "city"])
    return with_average(out, F.col("divisor"))


def city_accident_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Cities ranked by distinct accidents in each study period, with averages."""
    out = _period_totals(spark, base, canonical_accidents(spark, base), STUDY_PERIODS)
    out = competition_rank(out, ["period"], "n")
    return out.select("period", "city", "n", "avg", F.col("rank").cast("int"))


def weekday_weekend_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Distinct accidents per weekday vs per weekend day, per city."""
    parts = [p for p in STUDY_PERIODS if p.name in ("weekday", "weekend")]
    t = _period_totals(spark, base, canonical_accidents(spark, base), parts)
    wide = (t.groupBy("city")
            .agg(F.max(F.when(F.col("period") == "weekday", F.col("avg"))).alias("weekday_avg"),
                 F.max(F.when(F.col("period") == "weekend", F.col("avg"))).alias("weekend_avg")))
    return wide.withColumn(
        "ratio", F.when(F.col("weekday_avg") != 0, F.col("weekend_avg") / F.col("weekday_avg")))


def _zone_accidents(spark: SparkSession, base: str) -> DataFrame:
    acc = canonical_accidents(spark, base).drop("local_s")
    acc = acc.join(city_zones(spark, base), "city", "left")
    return acc.withColumn("zone_s", zone_local_epoch("first_ts", "time_zone"))


def accident_totals_local_zone(spark: SparkSession, base: str) -> DataFrame:
    """Accident totals per period and city on each city's own time zone, half-open periods."""
    out = _period_totals(spark, base, _zone_accidents(spark, base), HALF_OPEN_PERIODS, "zone_s")
    return out.select("period", "city", "n", "avg")


def top_locations_local_zone(spark: SparkSession, base: str) -> DataFrame:
    """Weekly top-5 locations on each city's own time zone, half-open week."""
    week = next(p for p in HALF_OPEN_PERIODS if p.name == "week")
    acc = _zone_accidents(spark, base).where(week.contains(F.col("zone_s")))
    return rank_locations(acc)


# ---------------------------------------------------------------- accident posts by time

def accident_hour_profile(spark: SparkSession, base: str) -> DataFrame:
    """Accident posts per city and local hour of day over the whole archive."""
    p = (batch_accident_posts(spark, base).where(F.col("ts").isNotNull())
         .withColumn("local_s", F.unix_seconds("ts") - F.lit(5 * 3600)))
    return (p.groupBy("city", (F.pmod("local_s", F.lit(86400)) / 3600).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.countDistinct(date_of_epoch(F.col("local_s"))).alias("days")))


ANOMALY_START = 1604275200  # 2020-11-02 00:00:00 UTC, the first day of the archive
ANOMALY_DAYS = 21


def anomalous_accident_hours(spark: SparkSession, base: str, z_min: float = 3.0) -> DataFrame:
    """City hours with far more accident posts than usual for that hour of day."""
    hours = ANOMALY_DAYS * 24
    p = (batch_accident_posts(spark, base).where(F.col("ts").isNotNull())
         .withColumn("h", F.floor((F.unix_seconds("ts") - F.lit(ANOMALY_START)) / 3600))
         .where((F.col("h") >= 0) & (F.col("h") < hours)))
    counts = p.groupBy("city", "h").agg(F.count(F.lit(1)).alias("n"))
    grid = cities(spark, base).select("city", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("h"))
    full = zero_filled(grid, counts, ["city", "h"])
    full = full.withColumn("hod", F.pmod(F.col("h"), F.lit(24)))
    stats = (full.groupBy("city", "hod")
             .agg(F.avg("n").alias("mean"), F.stddev_pop("n").alias("std")))
    out = (full.join(stats, ["city", "hod"])
           .where(F.col("std") > 0)
           .withColumn("z", (F.col("n") - F.col("mean")) / F.col("std"))
           .where(F.col("z") >= z_min))
    return out.select("city", epoch_to_timestamp(F.lit(ANOMALY_START) + F.col("h") * 3600).alias("hour_start"),
                      "n", "mean", "std", "z")
