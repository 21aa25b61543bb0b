"""Table locations and readers.

A dataset folder holds one Parquet table per name (``<base>/<name>.parquet``,
a file or a folder of files).  Every reader passes the declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadpulse.sources.schemas import TABLE_SCHEMAS

# Rule tables are written by people and become part of the plan.  One with more
# rows than this is taken for a mistake, such as a data table under its name.
MAX_RULES = 200_000


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from dataset folder ``base`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(base, name))


def bounded_rows(df: DataFrame, limit: int = MAX_RULES, what: str = "table"):
    """Collect a rule table, refusing one larger than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is meant to be a rule table")
    return rows


def register_views(spark: SparkSession, base: str, names=None) -> list[str]:
    """Register the dataset's tables as temporary views named after them, so
    jobs can also be written in SQL (``spark.sql``)."""
    names = list(names or TABLE_SCHEMAS)
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
    return names
