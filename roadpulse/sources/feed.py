"""The landed live feed.

Each row of ``feed_lines`` is one line of a landed file: a keep-alive blank,
a JSON envelope ``{"data": Message, ...}``, an ``{"errors": [...]}`` object
or a truncated line.  A line is parsed once into a variant (NULL when it is
not valid JSON) and its ``data`` object is read from it with the declared
message schema (NULL when there is no ``data`` object), so bad lines are
classified instead of failing the job.  The same expressions serve batch jobs
over ``feed_lines`` and streaming jobs over newly landed files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.functions.timefmt import parse_created_at
from roadpulse.sources.schemas import FEED_ENVELOPE, FEED_LINE
from roadpulse.sources.tables import read_table

BLANK = "blank"
BROKEN = "broken"
ERROR = "error"
NO_ID = "no_id"
REPEAT = "repeat"
NO_CITY = "no_city"
ACCEPTED = "accepted"


def feed_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_lines")


def feed_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed feed files (Parquet, ``feed_lines`` layout) as a stream."""
    reader = (spark.readStream.schema(FEED_LINE)
              .option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def parsed(lines: DataFrame) -> DataFrame:
    """Add ``env`` (``env.data``: the line's message) and the line's
    ``status``: blank, broken, error, no_id, or NULL for a post.

    A line is read as the only element of a JSON array, so text after an
    object, or a second object, makes it broken.  The rare line without an
    envelope is looked at again: only one that is not exactly one JSON value
    is broken; the others are judged by their ``data`` object (a field of an
    unexpected type is read as NULL).  The parse is produced by a one-row
    ``explode``, so filters on the status cannot be pushed below it and each
    line is parsed once.
    """
    listed = F.concat(F.lit("["), F.col("payload"), F.lit("]"))
    found = lines.select("*", F.explode(F.array(F.from_json(listed, T.ArrayType(FEED_ENVELOPE)))).alias("found"))
    out = found.withColumn("env", F.when(F.size("found") == 1, F.get("found", F.lit(0)))).drop("found")
    single = F.coalesce(F.json_array_length(listed), F.lit(0)) == 1
    status = (F.when(F.col("payload").isNull() | F.col("payload").rlike(r"^\s*\z"), F.lit(BLANK))
              .when(F.col("env").isNull() & ~single, F.lit(BROKEN))
              .when(F.col("env.data").isNull(), F.lit(ERROR))
              .when(F.col("env.data.id").isNull(), F.lit(NO_ID)))
    return out.withColumn("status", status)


def post_columns() -> list[Column]:
    d = "env.data"
    return [
        F.col(f"{d}.id").alias("id"),
        F.col(f"{d}.author_id").alias("author_id"),
        F.col(f"{d}.created_at").alias("created_at"),
        F.col(f"{d}.text").alias("text"),
        F.get(F.col(f"{d}.entities.hashtags.tag"), 0).alias("location"),
        F.get(F.col(f"{d}.entities.annotations.normalized_text"), 0).alias("road"),
        F.get(F.col(f"{d}.entities.annotations.normalized_text"), 1).alias("detail"),
    ]


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per line that carries a post (repeated deliveries included)."""
    p = parsed(lines).where(F.col("status").isNull())
    return (p.select("file_name", "line_no", "landed_at", *post_columns())
            .withColumn("ts", parse_created_at("created_at")))


def first_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Each post id once, from its earliest delivery (landed_at, file, line);
    ``first_landed_at`` is that delivery's landing time."""
    cols = [c for c in deliveries_df.columns if c != "id"]
    order = F.struct("landed_at", "file_name", "line_no")
    first = (deliveries_df.groupBy("id")
             .agg(F.min_by(F.struct(*cols), order).alias("p")))
    return first.select("id", "p.*").withColumnRenamed("landed_at", "first_landed_at")
