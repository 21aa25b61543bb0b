"""Connected components of a link table, kept in tables throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every end of the links (``a``, ``b``).

    The component is its smallest node.  In every pass a node takes the
    smallest label among its neighbours and then its label's own label, so
    labels travel twice as far each time; the passes end when nothing changes.
    """
    both = staged(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    labels = staged(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                    .select("node", F.least("node", "low").alias("component"), F.lit(True).alias("moved")), "labels")
    while not labels.filter("moved").isEmpty():
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        hooked = labels.join(near, "node").select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("at"))
        onward = labels.select(F.col("node").alias("at"), F.col("component").alias("beyond"))
        labels = staged(hooked.join(onward, "at").select(
            "node", F.least("at", "beyond").alias("component"),
            (F.least("at", "beyond") < F.col("before")).alias("moved")), "labels")
    return labels.select("node", "component")
