"""Ranking and totals: top-k per group, zero-filled per-city totals and
competition ranks.

Top-k uses ``row_number`` over a window partitioned by the group; Spark plans
it as a per-partition group limit before the shuffle, so each task ships at
most k rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, partition: list[str], order: list[Column], k: int,
          rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k (positions, ties broken by ``order``) per partition."""
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def competition_rank(df: DataFrame, partition: list[str], value: str,
                     rank_col: str = "rank") -> DataFrame:
    """rank = 1 + rows of the same partition with a larger ``value``."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc())
    return df.withColumn(rank_col, F.rank().over(w))


def zero_filled(grid: DataFrame, counts: DataFrame, keys: list[str],
                value: str = "n") -> DataFrame:
    """Every row of ``grid`` with its count from ``counts``, 0 when absent.

    ``grid`` is a small dimension (cities, or cities x periods x labels) and
    ``counts`` is already aggregated to one row per key, so this join moves
    only aggregated rows.
    """
    return (grid.join(counts, keys, "left")
            .withColumn(value, F.coalesce(F.col(value), F.lit(0)).cast("bigint")))


def with_average(df: DataFrame, divisor, value: str = "n", out: str = "avg") -> DataFrame:
    d = divisor if isinstance(divisor, Column) else F.lit(float(divisor))
    return df.withColumn(out, F.col(value).cast("double") / d)
