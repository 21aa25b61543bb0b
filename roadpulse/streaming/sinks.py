"""Sinks for the live jobs and readers for what they leave behind.

* **append** results (pairs) go to the Parquet file sink, whose metadata log
  makes each micro-batch visible exactly once, also across restarts;
* **snapshot** results (running totals, leaderboards) are re-written as a
  whole after every micro-batch by ``foreachBatch``; the write is idempotent,
  so a replayed batch after a failure leaves the same table;
* **update-log** results write each micro-batch's changed rows to their own
  folder (a replay rewrites the same folder) and are merged at intervals, so
  files and read time stay level (``UpdateLog``).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COL = "batch"


def snapshot_writer(path: str, finalize: Callable[[DataFrame], DataFrame] | None = None):
    def write(df: DataFrame, batch_id: int) -> None:
        if finalize is None:
            df.write.mode("overwrite").parquet(path)
            return
        # Run every partition of the micro-batch (each commits its state)
        # before the small result is reshaped, which may skip some of them.
        df.persist()
        try:
            df.count()
            finalize(df).write.mode("overwrite").parquet(path)
        finally:
            df.unpersist()
    return write


def read_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


@dataclass(frozen=True)
class UpdateLog:
    """The newest row per ``key`` of a result whose micro-batches bring changed rows only.

    The log has two halves that take turns.  After ``merge_every``
    micro-batches the next one starts the other half afresh: it writes the
    newest row of every key there together with its own rows.  So each half is
    complete by itself, a failed merge leaves the half before it untouched, and
    the log never holds more than twice ``merge_every`` steps.  ``merge_every``
    must stay the same for the life of a log.
    """
    path: str
    key: tuple[str, ...]
    schema: str
    merge_every: int = 50

    def _half(self, batch_id: int) -> str:
        return f"{self.path}/half={batch_id // self.merge_every % 2}"

    def _newest(self, rows: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(F.col(BATCH_COL).desc())
        return rows.withColumn("_age", F.row_number().over(newest_first)).where(F.col("_age") == 1).drop("_age")

    def _rows(self, spark: SparkSession, path: str) -> DataFrame:
        return read_snapshot(spark, path, f"{self.schema}, {BATCH_COL} bigint, step bigint")

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows as the micro-batches before ``batch_id`` left them."""
        rows = self._rows(spark, self._half(batch_id - 1)).where(F.col("step") < batch_id)
        return self._newest(rows.drop("step"))

    def write(self, changed: DataFrame, batch_id: int) -> None:
        rows = changed.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint"))
        if batch_id % self.merge_every:
            rows.write.mode("overwrite").parquet(f"{self._half(batch_id)}/step={batch_id}")
            return
        merged = self._newest(rows.unionByName(self.before(changed.sparkSession, batch_id)))
        (merged.withColumn("step", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("step").parquet(self._half(batch_id)))

    def read(self, spark: SparkSession) -> DataFrame:
        return self._newest(self._rows(spark, self.path)).drop(BATCH_COL, "half", "step")


def read_latest_groups(spark: SparkSession, path: str, group: list[str], schema: str) -> DataFrame:
    """All rows of the newest batch of each ``group`` (a group's rows are
    replaced as a whole when it changes; group columns are never null)."""
    rows = read_snapshot(spark, path, schema)
    newest = rows.groupBy(*group).agg(F.max(BATCH_COL).alias(BATCH_COL))
    return rows.join(newest, [*group, BATCH_COL]).drop(BATCH_COL)
