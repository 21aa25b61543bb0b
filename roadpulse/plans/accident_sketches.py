"""Approximate and graph-based accident views: sketch-based distinct counts and
heavy hitters, and update chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import rules as R
from roadpulse.functions.timefmt import utc_date
from roadpulse.operators.chains import chains
from roadpulse.operators.sketches import distinct_estimate, heavy_hitters, item_sketches, null_safe_key
from roadpulse.plans.common import batch_accident_posts
from roadpulse.sources.archive import city_posts

# Heavy hitters: report locations holding at least this share of a city's
# accident posts.
HEAVY_SHARE = 0.02


def approx_distinct_accidents(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct accident keys per city from an HLL sketch.

    Repeated copies of a post do not change a distinct count, so this needs no
    de-duplicating shuffle: the sketch is built map-side from the scan.
    """
    p = city_posts(spark, base).where(R.batch_accident("text"))
    return distinct_estimate(p, ["city"], null_safe_key("location", "road", "detail"))


def daily_location_sketches(spark: SparkSession, base: str) -> DataFrame:
    """A frequent-locations sketch per city and day of accident posts, to be stored and combined."""
    posts = batch_accident_posts(spark, base).withColumn("date", utc_date("ts"))
    return item_sketches(posts, ["city", "date"], "location")


def approx_location_heavy_hitters(spark: SparkSession, base: str) -> DataFrame:
    """Locations holding a large share of a city's accident posts, from its daily sketches."""
    return heavy_hitters(daily_location_sketches(spark, base), ["city"], "location", HEAVY_SHARE)


def accident_update_chains(spark: SparkSession, base: str) -> DataFrame:
    """Chains of accident posts linked by place, shared road or detail and a
    gap of at most two hours, transitively."""
    return chains(batch_accident_posts(spark, base), spark)
