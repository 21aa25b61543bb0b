"""Alerts for live accidents at a city's historically worst locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadpulse.functions import rules as R
from roadpulse.operators.accidents import distinct_accidents
from roadpulse.operators.ranking import top_k
from roadpulse.plans.common import batch_accident_posts
from roadpulse.streaming import sinks as S
from roadpulse.streaming.live import LiveRun, run_all

ALERT_SCHEMA = ("id string, city string, location string, created_at string, "
                "hotspot_rank int, archived_accidents bigint")


def hotspots(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` locations of each city with the most archived accidents."""
    counts = (distinct_accidents(batch_accident_posts(spark, base)).where(F.col("location").isNotNull())
              .groupBy("city", "location").agg(F.count(F.lit(1)).alias("archived_accidents")))
    ranked = top_k(counts, ["city"], [F.col("archived_accidents").desc(), F.col("location").asc()], k)
    return ranked.select("city", "location", F.col("rank").cast("int").alias("hotspot_rank"), "archived_accidents")


def start_hotspot_alerts(run: LiveRun, name: str = "live_hotspot_alerts") -> StreamingQuery:
    """One alert per accident post.  The ranking is computed when the query
    starts, not again for every micro-batch."""
    ranking = f"{run.work}/{name}/hotspots"
    hotspots(run.spark, run.base).write.mode("overwrite").parquet(ranking)
    posts = run.posts(R.live_accident("text"), ["city", "location", "created_at"], dedupe=False)
    alerts = (posts.join(run.spark.read.parquet(ranking), ["city", "location"]).dropDuplicates(["id"])
              .select("id", "city", "location", "created_at", "hotspot_rank", "archived_accidents"))
    return run.start(alerts, name, "append")


def live_hotspot_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Live accidents at one of their city's five historically worst locations."""
    run = LiveRun(spark, base)
    run_all([start_hotspot_alerts(run)])
    return S.read_snapshot(spark, run.output("live_hotspot_alerts"), ALERT_SCHEMA)
