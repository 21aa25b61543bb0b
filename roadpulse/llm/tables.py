"""Reading corpus tables and staging intermediate results.

Operators take the columns they name and nothing else, so further columns of
a table, whatever their names, never meet an operator's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.session import new_work_dir

#: Labels are learned from documents whose bucket (of five) is not this one.
HELD_OUT_BUCKET = 0


def training_bucket(id_col: str) -> Column:
    """A document's bucket of five, the same in every run."""
    return F.crc32(F.col(id_col).cast("string")) % 5


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table of a dataset folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to shared storage and read back.

    Later steps read the written table, so they neither repeat the work before
    it nor depend on an executor that may be lost.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
