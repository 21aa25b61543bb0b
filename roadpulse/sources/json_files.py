"""Raw JSON inputs, as the collector stores them before any Parquet landing.

* archive pages: one JSON document per file (``{"data": [...], "includes":
  ..., "meta": ...}``), read with ``multiLine`` and the declared page schema;
  the file path stands in for ``source_path`` and a hash of it for
  ``page_id``;
* feed files: JSON lines with blank keep-alive lines between envelopes, read
  as text - batch or as a stream of newly landed files - into the
  ``feed_lines`` layout (file name, line number, landing time, payload), so
  every feed job runs on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadpulse.sources.schemas import ARCHIVE_PAGE

_PAGE_FIELDS = [f for f in ARCHIVE_PAGE.fields if f.name not in ("page_id", "source_path", "fetched_at")]


def read_json_pages(spark: SparkSession, path: str) -> DataFrame:
    """Archive pages from JSON files (one page per file) in the page layout."""
    schema = T.StructType(_PAGE_FIELDS)
    raw = spark.read.schema(schema).option("multiLine", True).json(path)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("page_id"),
        F.col("_metadata.file_path").alias("source_path"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        *[f.name for f in _PAGE_FIELDS])


def _as_feed_lines(files: DataFrame) -> DataFrame:
    """Numbered lines of whole files (a landed file holds some 30 lines).

    Only a newline ends a line, and everything before it is kept as it is.  A
    file goes by its path.
    """
    text = F.regexp_replace("value", r"\n\z", "")
    return files.where(F.length("value") > 0).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.posexplode(F.split(text, "\n")).alias("place", "payload")).select(
        "file_name", (F.col("place") + 1).alias("line_no"), "landed_at",
        F.lit(None).cast("string").alias("msg_key"), "payload")


def read_json_feed(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON-lines feed files as ``feed_lines`` rows (batch)."""
    return _as_feed_lines(spark.read.text(path, wholetext=True))


def stream_json_feed(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed JSON-lines feed files as a stream of ``feed_lines`` rows."""
    reader = spark.readStream.format("text").option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _as_feed_lines(reader.load(folder))
