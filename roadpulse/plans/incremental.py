"""Keeping the distinct-accident table current, one fetch day at a time.

The store holds two tables:

* ``posts``: the accident posts already merged, one row per post id, in one
  partition per merged batch (``batch=<fetch date>``);
* ``accidents``: the distinct-accident table, one full version per merge
  (``version=<n>``).

Merging a batch finds its posts not yet stored in *other* batches, writes
them as the batch's partition, recomputes the accidents whose key gained a
post, and writes a new version where those keys are replaced.  Re-running a
batch finds the same new posts, rewrites the same partition and produces an
identical version, so it changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions import rules as R
from roadpulse.functions.timefmt import parse_created_at, utc_date
from roadpulse.session import new_work_dir
from roadpulse.sources.accounts import city_accounts, join_city
from roadpulse.sources.archive import once_per_id, page_elements, pages

KEY = ["city", "location", "road", "detail"]
ACCIDENT_COLUMNS = KEY + ["first_ts", "n_posts"]
ACCIDENTS_SCHEMA = ("city string, location string, road string, detail string, "
                    "first_ts timestamp, n_posts bigint")
POSTS_STORE_SCHEMA = ("id string, city string, location string, road string, detail string, "
                      "ts timestamp, batch string")
ACCIDENTS_STORE_SCHEMA = ACCIDENTS_SCHEMA + ", version int"


def _same_key(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in KEY])


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def batch_accident_posts(spark: SparkSession, base: str, page_batch: DataFrame) -> DataFrame:
    el = page_elements(page_batch).where(F.col("id").isNotNull())
    routed = join_city(el, city_accounts(spark, base).drop("time_zone"))
    acc = routed.where(R.batch_accident("text")).select(
        "id", *KEY, parse_created_at("created_at").alias("ts"))
    return once_per_id(acc)


def latest_version(spark: SparkSession, store: str) -> int | None:
    path = f"{store}/accidents"
    if not _exists(spark, path):
        return None
    row = spark.read.schema(ACCIDENTS_STORE_SCHEMA).parquet(path).agg(F.max("version")).first()
    return row[0]


def read_accidents(spark: SparkSession, store: str) -> DataFrame:
    v = latest_version(spark, store)
    if v is None:
        return spark.createDataFrame([], ACCIDENTS_SCHEMA)
    return (spark.read.schema(ACCIDENTS_STORE_SCHEMA).parquet(f"{store}/accidents")
            .where(F.col("version") == v)
            .select(*ACCIDENT_COLUMNS))


def merge_batch(spark: SparkSession, base: str, page_batch: DataFrame, label: str, store: str) -> None:
    """Upsert the accident posts of ``page_batch`` (batch name ``label``)."""
    posts_path = f"{store}/posts"
    incoming = batch_accident_posts(spark, base, page_batch)
    if _exists(spark, posts_path):
        stored = spark.read.schema(POSTS_STORE_SCHEMA).parquet(posts_path)
        others = stored.where(F.col("batch") != F.lit(label)).select("id")
        new = incoming.join(others, "id", "left_anti")
    else:
        new = incoming
    (new.withColumn("batch", F.lit(label)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(posts_path))

    stored = spark.read.schema(POSTS_STORE_SCHEMA).parquet(posts_path)
    mine = stored.where(F.col("batch") == F.lit(label))
    touched = mine.select(*KEY).distinct()
    t = touched.alias("t")
    recomputed = (stored.join(t, _same_key(stored, t), "left_semi")
                  .groupBy(*KEY).agg(F.min("ts").alias("first_ts"),
                                     F.countDistinct("id").alias("n_posts")))
    previous = read_accidents(spark, store)
    kept = previous.join(t, _same_key(previous, t), "left_anti")
    version = (latest_version(spark, store) or 0) + 1
    (kept.unionByName(recomputed).select(*ACCIDENT_COLUMNS)
     .write.mode("overwrite").parquet(f"{store}/accidents/version={version}"))


def fetch_days(spark: SparkSession, base: str) -> list[dt.date]:
    """The UTC fetch dates present in the archive (one entry per day)."""
    rows = (pages(spark, base).select(utc_date("fetched_at").alias("d")).distinct()
            .orderBy("d").collect())
    return [r["d"] for r in rows]


def distinct_accidents_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Merge the archive day by day into a fresh store; return the final table."""
    store = new_work_dir(spark, "distinct_accidents_incremental")
    all_pages = pages(spark, base)
    for day in fetch_days(spark, base):
        batch = all_pages.where(utc_date("fetched_at") == F.lit(day))
        merge_batch(spark, base, batch, day.isoformat(), store)
    return read_accidents(spark, store)
