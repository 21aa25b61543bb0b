"""Accident update chains: connected components of linked posts.

Two accident posts are linked when they share city and location, share a road
or detail value, and are at most two hours apart.  Within one (city,
location, value) group sorted by time, any two linked posts are also joined
through the consecutive posts between them, so it is enough to cut each group
into *segments* at gaps longer than two hours (``operators.sessions``, which
spreads a hot group over time buckets): a segment is a clique as far as
connectivity goes.  Chains are then the connected components of the
post-segment membership graph (each post belongs to at most two segments),
found by min-label propagation: in every round a post takes the smallest
label of its segments and then that label's own label, so rounds grow with the
logarithm of a chain's length, and no pair of posts is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.operators.sessions import gap_sessions
from roadpulse.session import work_root

GAP_SECONDS = 2 * 3_600


def _label(id_col: str = "id"):
    """Orderable label: the numeric id first, the text id as tie-break."""
    return F.struct(F.col(id_col).try_cast("decimal(20,0)").alias("num"), F.col(id_col).alias("txt"))


def segments(posts: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """(id, segment) memberships for posts with city, location and time."""
    linkable = posts.where(F.col("city").isNotNull() & F.col("location").isNotNull()
                           & F.col("ts").isNotNull())
    member = linkable.select(
        "id", "city", "location", "ts",
        F.explode(F.array_distinct(F.filter(F.array("road", "detail"), lambda v: v.isNotNull())))
        .alias("value"))
    seg = gap_sessions(member, ["city", "location", "value"], "ts", "id", gap_seconds, "_seg_no")
    return seg.select("id", "city", "location", "value", "_seg_no")


def connected_labels(members: DataFrame, spark) -> DataFrame:
    """id -> smallest label reachable through shared segments."""
    work_root(spark)  # makes sure a reliable checkpoint folder is configured
    seg_key = ["city", "location", "value", "_seg_no"]
    members = members.select("id", *seg_key).checkpoint()
    labels = members.select("id").distinct().withColumn("label", _label()).checkpoint()
    while True:
        seg_min = (members.join(labels, "id").groupBy(*seg_key)
                   .agg(F.min("label").alias("seg_label")))
        new = (members.join(seg_min, seg_key).groupBy("id")
               .agg(F.min("seg_label").alias("label")))
        onward = labels.select(F.col("id").alias("up"), F.col("label").alias("beyond"))
        new = (new.join(onward, F.col("label.txt") == F.col("up"))
               .select("id", F.least("label", "beyond").alias("label")).checkpoint())
        changed = (new.join(labels.withColumnRenamed("label", "old"), "id")
                   .where(F.col("label") < F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels


def chains(posts: DataFrame, spark) -> DataFrame:
    """One row per post: id, chain_id (smallest id in its chain), chain_size."""
    members = segments(posts)
    labels = connected_labels(members, spark)
    allp = posts.select("id").distinct()
    with_label = (allp.join(labels, "id", "left")
                  .withColumn("label", F.coalesce(F.col("label"), _label())))
    size = with_label.groupBy("label").agg(F.count(F.lit(1)).alias("chain_size"))
    return (with_label.join(size, "label")
            .select("id", F.col("label.txt").alias("chain_id"), "chain_size"))
