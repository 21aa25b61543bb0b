"""Taking each post once although the stream forgets the ids it has seen.

A post can be delivered again minutes or weeks later.  Repeats that follow
each other closely are dropped by the stream, which forgets an id some time
after its arrival, so its state stays as large as that time's feed.  What got
through is stored by date, and the stored ids catch the rest:

* a post that arrives within that time after its own date can only repeat an
  arrival the stream still remembers, or one from before its date;
* any other post is looked up among the stored posts of its date.

Arrival is the time of the micro-batch.  Unlike post or landing times it never
runs backwards, so no post is ever too late for the watermark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timefmt import utc_date
from roadpulse.streaming import sinks as S

ARRIVED = "arrived"


@dataclass(frozen=True)
class SeenPosts:
    """Posts stored by micro-batch and date; ``schema`` has ``id`` and a ``ts`` that is never null."""
    path: str
    schema: str
    forget_seconds: int

    def arrivals(self, posts: DataFrame) -> DataFrame:
        """The streamed ``posts`` without repeats that the stream remembers."""
        return (posts.withColumn(ARRIVED, F.current_timestamp())
                .withWatermark(ARRIVED, f"{self.forget_seconds} seconds").dropDuplicatesWithinWatermark(["id"]))

    def read(self, spark: SparkSession) -> DataFrame:
        """All stored posts with their ``batch``, ``date`` and whether they came ``ahead`` of their date."""
        return S.read_snapshot(spark, self.path, f"{self.schema}, {S.BATCH_COL} bigint, ahead boolean, date date")

    def add(self, arrivals: DataFrame, batch_id: int) -> DataFrame:
        """Store the posts that no other micro-batch has stored and return them.

        A micro-batch that is run again ignores and rewrites its own posts.
        """
        spark = arrivals.sparkSession
        age = F.unix_seconds(ARRIVED) - F.unix_seconds("ts")
        rows = arrivals.withColumn("ahead", age < 0).withColumn("date", utc_date("ts")).persist()
        try:
            late = rows.where(~age.between(0, self.forget_seconds)).select("date").distinct().collect()
            others = self.read(spark).where((F.col(S.BATCH_COL) != batch_id)
                                            & (F.col("ahead") | F.col("date").isin([r["date"] for r in late])))
            (rows.drop(ARRIVED).join(others.select("id"), "id", "left_anti").hint("rebalance", "date")
             .write.mode("overwrite").partitionBy("ahead", "date").parquet(f"{self.path}/{S.BATCH_COL}={batch_id}"))
        finally:
            rows.unpersist()
        return self.read(spark).where(F.col(S.BATCH_COL) == batch_id)
