"""Archived timeline pages and the posts on them.

A page holds up to about a hundred posts of one account, newest first.  Pages
can be fetched twice and neighbouring pages can overlap, so the same post id
can appear several times; a post id always carries the same content, which
lets filters and projections run before the one shuffle that keeps each id
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timefmt import parse_created_at
from roadpulse.sources.accounts import city_accounts, join_city
from roadpulse.sources.tables import read_table


def pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "archive_pages")


def report_columns(m: str = "m") -> list[Column]:
    """Flatten a message struct into the canonical report columns."""
    return [
        F.col(f"{m}.id").alias("id"),
        F.col(f"{m}.author_id").alias("author_id"),
        F.col(f"{m}.created_at").alias("created_at"),
        F.col(f"{m}.text").alias("text"),
        # By convention the first hashtag is the place, annotation 0 the road
        # and annotation 1 a nearby place ("detail").
        F.get(F.col(f"{m}.entities.hashtags.tag"), 0).alias("location"),
        F.get(F.col(f"{m}.entities.annotations.normalized_text"), 0).alias("road"),
        F.get(F.col(f"{m}.entities.annotations.normalized_text"), 1).alias("detail"),
        F.coalesce(F.size(F.col(f"{m}.entities.annotations")), F.lit(-1)).alias("n_annotations"),
    ]


def page_elements(pages_df: DataFrame) -> DataFrame:
    """Every element of every page (copies included) with its 0-based position."""
    return (pages_df
            .select("page_id", F.posexplode("data").alias("position", "m"))
            .select("page_id", "position", *report_columns("m"))
            .withColumn("n_annotations",
                        F.when(F.col("n_annotations") < 0, F.lit(0)).otherwise(F.col("n_annotations"))))


def raw_posts(spark: SparkSession, base: str) -> DataFrame:
    """Archive posts with a non-null id, not yet de-duplicated, with ``ts``."""
    return (page_elements(pages(spark, base))
            .where(F.col("id").isNotNull())
            .withColumn("ts", parse_created_at("created_at")))


def city_posts(spark: SparkSession, base: str) -> DataFrame:
    """Archive posts of city accounts, with ``city`` - still one row per copy.

    Callers filter and project, then call :func:`once_per_id`, so the
    de-duplicating shuffle moves only the columns they need.
    """
    return join_city(raw_posts(spark, base), city_accounts(spark, base))


def once_per_id(df: DataFrame) -> DataFrame:
    """Keep one copy of each post id.

    Every copy of a post id carries the same content, and callers project
    only columns derived from that content, so the copies are identical rows:
    ``distinct`` removes them with a hash aggregate that combines map-side,
    where keeping the first row per id would need a sort-based aggregate.
    """
    return df.distinct()


def posts(spark: SparkSession, base: str) -> DataFrame:
    """Every city post once, with all report columns."""
    return once_per_id(city_posts(spark, base).drop("page_id", "position"))
