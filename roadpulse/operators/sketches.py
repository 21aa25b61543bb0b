"""Compact summaries for dashboards over very large archives.

* distinct counts use HyperLogLog sketches (``hll_sketch_agg``): fixed-size,
  mergeable, combined map-side;
* heavy hitters use frequent-items sketches (``approx_top_k_accumulate``).  They
  can be stored, one per group and day say, and combined later: the answer for a
  week comes from seven small rows per group, not from the posts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
# An estimate is off by at most 3.5 / 4096 of a group's rows: a sketch that
# tracks 3,000 items has 4,096 counters.
TRACKED_ITEMS = 3000


def null_safe_key(*cols: str) -> Column:
    """A text key in which a NULL part cannot be confused with a value."""
    return F.to_json(F.array(*[F.col(c) for c in cols]))


def distinct_estimate(df: DataFrame, group: list[str], key: Column, out: str = "n_est") -> DataFrame:
    return (df.groupBy(*group)
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(key, HLL_LG_K)).cast("double").alias(out)))


def item_sketches(df: DataFrame, group: list[str], item: str) -> DataFrame:
    """Per group: ``sketch``, a storable summary of its most frequent items, and ``total``, its rows with an item."""
    return df.where(F.col(item).isNotNull()).groupBy(*group).agg(
        F.expr(f"approx_top_k_accumulate(`{item}`, {TRACKED_ITEMS})").alias("sketch"), F.count(F.lit(1)).alias("total"))


def heavy_hitters(sketches: DataFrame, group: list[str], item: str, share: float) -> DataFrame:
    """(group, item, ``n_est``) for items with about ``share`` or more of a group's rows, from any number of sketches per group."""
    combined = sketches.groupBy(*group).agg(
        F.expr(f"approx_top_k_combine(sketch, {TRACKED_ITEMS})").alias("sketch"), F.sum("total").alias("total"))
    top = F.expr(f"approx_top_k_estimate(sketch, {int(2 / share)})")
    return (combined.select(*group, "total", F.explode(top).alias("top"))
            .where(F.col("top.count") >= F.lit(share) * F.col("total"))
            .select(*group, F.col("top.item").alias(item), F.col("top.count").cast("double").alias("n_est")))
