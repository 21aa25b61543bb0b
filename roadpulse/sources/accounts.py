"""Posting accounts: which city (if any) an author reports on.

Whether a join broadcasts ``accounts`` is left to Spark, which knows its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.sources.tables import read_table


def accounts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "accounts")


def city_accounts(spark: SparkSession, base: str) -> DataFrame:
    """author_id -> city for accounts that report on a city."""
    return (accounts(spark, base)
            .where(F.col("city_code").isNotNull())
            .select("author_id", F.col("city_code").alias("city"), "time_zone"))


def cities(spark: SparkSession, base: str) -> DataFrame:
    """The distinct non-null city codes (the rows of per-city totals)."""
    return (accounts(spark, base).where(F.col("city_code").isNotNull())
            .select(F.col("city_code").alias("city")).distinct())


def city_zones(spark: SparkSession, base: str) -> DataFrame:
    """city -> IANA time zone (the zone of the city's account)."""
    return (accounts(spark, base).where(F.col("city_code").isNotNull())
            .groupBy(F.col("city_code").alias("city"))
            .agg(F.min("time_zone").alias("time_zone")))


def join_city(posts: DataFrame, city_accounts_df: DataFrame, how: str = "inner") -> DataFrame:
    """Attach ``city`` (and the city's ``time_zone``) by author."""
    return posts.join(city_accounts_df, "author_id", how)
