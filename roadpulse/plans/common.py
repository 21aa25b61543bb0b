"""Inputs shared by the archive jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import rules as R
from roadpulse.functions.aliases import load_aliases
from roadpulse.functions.timefmt import fixed_local_epoch
from roadpulse.operators.accidents import distinct_accidents, with_canonical_location
from roadpulse.sources.archive import city_posts, once_per_id

ACCIDENT_POST_COLUMNS = ["id", "city", "location", "road", "detail", "ts"]


def batch_accident_posts(spark: SparkSession, base: str, extra: list[str] | None = None) -> DataFrame:
    """City posts accepted by the batch accident rule, once per id."""
    cols = ACCIDENT_POST_COLUMNS + [c for c in (extra or []) if c not in ACCIDENT_POST_COLUMNS]
    return once_per_id(city_posts(spark, base).where(R.batch_accident("text")).select(*cols))


def canonical_accidents(spark: SparkSession, base: str) -> DataFrame:
    """Distinct accidents over all dates with the canonical location and the
    fixed-shift local time of the first report (``local_s``)."""
    aliases = load_aliases(spark, base)
    acc = distinct_accidents(batch_accident_posts(spark, base))
    return (with_canonical_location(acc, aliases)
            .withColumn("local_s", fixed_local_epoch("first_ts")))


def asc_nulls_first(name: str) -> Column:
    return F.col(name).asc_nulls_first()
