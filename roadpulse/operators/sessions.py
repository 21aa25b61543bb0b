"""Gap sessions without funnelling a key into one task.

Rows of a key, in (time, id) order, start a new session where the gap to the
previous row exceeds ``gap_seconds``.  The previous row is found per
(key, time bucket): inside a bucket by ``lag``; for a bucket's first row it
is the latest time of the key's previous non-empty bucket, read from a small
per-bucket aggregate.  Session numbers are then a running count of session
starts (``episodes.running_count_before``), so a hot key is processed by as
many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.operators.episodes import join_on_keys, running_count_before

BUCKET_SECONDS = 6 * 3_600


def gap_sessions(df: DataFrame, key: list[str], time_col: str, tie: str, gap_seconds: int,
                 out: str = "session", bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Add ``out``: the 1-based session number of each row within its key.
    ``time_col`` must be a non-null timestamp; ``tie`` orders equal times."""
    secs = F.unix_seconds(time_col)
    b = df.withColumn("_b", F.floor(secs / bucket_seconds)).withColumn("_s", secs)
    per_bucket = b.groupBy(*key, "_b").agg(F.max("_s").alias("_last"))
    wb = Window.partitionBy(*key).orderBy("_b")
    per_bucket = per_bucket.withColumn("_prev_bucket_last", F.lag("_last").over(wb))
    joined = join_on_keys(b, per_bucket.select(*key, "_b", "_prev_bucket_last"), key + ["_b"])
    wr = Window.partitionBy(*key, "_b").orderBy("_s", tie)
    prev = F.coalesce(F.lag("_s").over(wr), F.col("_prev_bucket_last"))
    starts = joined.withColumn(
        "_start", prev.isNull() | ((F.col("_s") - prev) > gap_seconds)).drop("_b", "_s", "_prev_bucket_last")
    numbered = running_count_before(starts, key, "_start", [time_col, tie], time_col, "_before",
                                    bucket_seconds)
    return (numbered.withColumn(out, F.col("_before") + F.col("_start").cast("long"))
            .drop("_before", "_start"))
