"""Landing the archive as the canonical report table, and raw feed files as lines.

Pages are read with the declared schema, their posts flattened, routed to
cities and kept once per id, and written partitioned by city and UTC date.
Posts with a null id, null text or an invalid time also go to a quarantine
table with the reason and the page they came from.  Both tables are written
in overwrite mode, so a rerun over the same pages replaces its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.functions.timefmt import parse_created_at, utc_date
from roadpulse.session import new_work_dir
from roadpulse.sources.accounts import city_accounts, join_city
from roadpulse.sources.archive import once_per_id, page_elements, pages
from roadpulse.sources.feed import parsed
from roadpulse.sources.json_files import read_json_feed

REPORT_COLUMNS = ["id", "city", "author_id", "created_at", "ts", "text", "location", "road", "detail"]
FEED_TABLE_SCHEMA = ("file_name string, line_no int, landed_at timestamp, payload string, id string, "
                     "status string")


def archive_reports(spark: SparkSession, base: str) -> DataFrame:
    """The canonical report table as a DataFrame (not written)."""
    el = (page_elements(pages(spark, base)).where(F.col("id").isNotNull())
          .withColumn("ts", parse_created_at("created_at")))
    routed = join_city(el, city_accounts(spark, base).drop("time_zone"))
    return once_per_id(routed.select(*REPORT_COLUMNS))


def archive_quarantine(spark: SparkSession, base: str) -> DataFrame:
    el = page_elements(pages(spark, base)).withColumn("ts", parse_created_at("created_at"))
    reason = (F.when(F.col("id").isNull(), "null_id")
              .when(F.col("text").isNull(), "null_text")
              .when(F.col("ts").isNull(), "bad_time"))
    return (el.select("page_id", "position", "id", "created_at", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def write_archive_reports(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write reports to ``out/reports`` (by city and date) and rejects to
    ``out/quarantine``; return the written report table."""
    reports = archive_reports(spark, base).withColumn("date", utc_date("ts"))
    # Few files per city and day, and a hot one still split over several tasks.
    reports.hint("rebalance", "city", "date").write.mode("overwrite").partitionBy("city", "date").parquet(f"{out}/reports")
    archive_quarantine(spark, base).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/reports").select(*REPORT_COLUMNS)


def ingest_archive_reports(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Land the dataset's archive pages as the report table, in ``out`` or a new folder."""
    return write_archive_reports(spark, base, out or new_work_dir(spark, "archive_reports"))


def import_feed_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load raw captured feed files into a line table in ``out``.

    Every line keeps its file name and line number.  ``status`` is blank,
    broken (not exactly one JSON value), error (no post object), no_id or
    post; each has its own subfolder, so posts and quarantined lines are
    stored apart.  A rerun replaces the table.
    """
    out = out or new_work_dir(spark, "feed_files")
    status = F.coalesce("status", F.lit("post"))
    lines = parsed(read_json_feed(spark, folder)).select(
        "file_name", "line_no", "landed_at", "payload", status.alias("status"),
        F.when(F.col("status").isNull(), F.col("env.data.id")).alias("id"))
    # A task reads a few small files; without this each would write a file per status.
    lines.hint("rebalance", "status").write.mode("overwrite").partitionBy("status").parquet(out)
    return (spark.read.schema(FEED_TABLE_SCHEMA).parquet(out)
            .select("file_name", "line_no", "payload", "status", "id"))
