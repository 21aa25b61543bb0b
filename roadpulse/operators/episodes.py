"""Clearance episodes.

Posts about one (city, location, road) form a sequence in (time, id) order.
A post's *episode* is the number of clearances strictly before it, so an
episode is a run of accident posts closed by (and including) one clearance.
From episodes follow the durations (clearance time minus the first accident
time), the accidents still open and the clearances with no accident.

The running count is computed without funnelling a whole key into one task:
clearances are first counted per (key, time bucket) - a small aggregate -
and a running sum over buckets gives each bucket's offset; the per-row
running count then only spans one (key, bucket).  A key that holds a third
of all posts is thereby spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EPISODE_KEY = ["city", "location", "road"]
BUCKET_SECONDS = 3_600


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL equals NULL (a NULL key part is a
    value of the key here); the result keeps the left key columns."""
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond).drop(*[f"_r_{k}" for k in keys])


def running_count_before(df: DataFrame, key: list[str], flag: str, order: list[str],
                         time_col: str, out: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``out`` = rows of the same ``key`` with ``flag`` true that come
    strictly before each row in (``order``) order.  ``order`` must start with
    ``time_col`` (a timestamp), which also defines the buckets."""
    bucketed = df.withColumn("_bucket", F.floor(F.unix_seconds(time_col) / bucket_seconds))
    per_bucket = (bucketed.groupBy(*key, "_bucket")
                  .agg(F.sum(F.col(flag).cast("long")).alias("_in_bucket")))
    wb = (Window.partitionBy(*key).orderBy("_bucket")
          .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_in_bucket").over(wb), F.lit(0)))
    joined = join_on_keys(bucketed, offsets.select(*key, "_bucket", "_offset"), key + ["_bucket"])
    wr = (Window.partitionBy(*key, "_bucket").orderBy(*order)
          .rowsBetween(Window.unboundedPreceding, -1))
    running = F.coalesce(F.sum(F.col(flag).cast("long")).over(wr), F.lit(0))
    return joined.withColumn(out, F.col("_offset") + running).drop("_bucket", "_offset")


def episodes(events: DataFrame) -> DataFrame:
    """Per (city, location, road, episode): the accident span and the clearance.

    ``events`` has city, location, road, id, ts (non-null), is_accident and
    is_clearance (exclusive flags).
    """
    seq = running_count_before(events, EPISODE_KEY, "is_clearance", ["ts", "id"], "ts", "episode")
    return (seq.groupBy(*EPISODE_KEY, "episode")
            .agg(F.min(F.when(F.col("is_accident"), F.col("ts"))).alias("opened"),
                 F.max(F.when(F.col("is_accident"), F.col("ts"))).alias("last_seen"),
                 F.count(F.when(F.col("is_accident"), 1)).alias("n_accidents"),
                 F.max(F.when(F.col("is_clearance"), F.col("ts"))).alias("cleared"),
                 F.max(F.when(F.col("is_clearance"), F.col("id"))).alias("clearance_id")))


def durations(ep: DataFrame) -> DataFrame:
    """Episodes with an accident: opened, cleared (NULL while open), seconds."""
    return (ep.where(F.col("n_accidents") > 0)
            .select(*EPISODE_KEY, "opened", "cleared",
                    (F.unix_seconds("cleared") - F.unix_seconds("opened")).alias("seconds")))


def open_episodes(ep: DataFrame) -> DataFrame:
    """Keys whose last episode has accidents and no clearance."""
    last = (ep.groupBy(*EPISODE_KEY)
            .agg(F.max_by(F.struct("opened", "last_seen", "n_accidents", "cleared"), "episode")
                 .alias("last")))
    return (last.where((F.col("last.n_accidents") > 0) & F.col("last.cleared").isNull())
            .select(*EPISODE_KEY, "last.opened", "last.last_seen",
                    F.col("last.n_accidents").alias("n_posts")))


def orphan_clearances(ep: DataFrame) -> DataFrame:
    """Clearances whose episode holds no accident."""
    return (ep.where((F.col("n_accidents") == 0) & F.col("cleared").isNotNull())
            .select(F.col("clearance_id").alias("id"), *EPISODE_KEY, F.col("cleared").alias("ts")))
