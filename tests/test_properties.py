"""Properties: collapsing accidents ignores page order and repeated pages,
every post gets exactly one label, and the half-open weekday and weekend
periods split the week."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadpulse.plans import accident_reports as A
from roadpulse.plans import incident_reports as I
from roadpulse.sources.archive import posts
from roadpulse.sources.tables import read_table
from tests.conftest import spark_rows


def test_distinct_accidents_ignore_order_and_repeats(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "archive_pages")
    shuffled = pages.select(
        (F.col("page_id") + F.lit(10 ** 9)).alias("page_id"), "source_path", "fetched_at",
        F.reverse("data").alias("data"), "includes", "meta")
    folder = str(tmp_path / "copy")
    pages.unionByName(shuffled).orderBy(F.rand(3)).write.parquet(f"{folder}/archive_pages.parquet")
    for t in ("accounts", "incident_rules", "place_aliases"):
        spark.read.parquet(f"{sf001}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    assert spark_rows(A.distinct_accidents(spark, folder)) == spark_rows(A.distinct_accidents(spark, sf001))
    assert spark_rows(A.top_roads_week(spark, folder)) == spark_rows(A.top_roads_week(spark, sf001))


def test_every_post_gets_one_label(spark, sf001):
    labels = I.message_labels(spark, sf001)
    assert labels.count() == labels.select("id").distinct().count() == posts(spark, sf001).count()
    assert labels.where(F.col("label").isNull()).count() == 0


def test_half_open_parts_split_the_week(spark, sf001):
    t = {(r["period"], r["city"]): r["n"] for r in A.accident_totals_local_zone(spark, sf001).collect()}
    cities = {c for _, c in t}
    assert cities
    for c in cities:
        assert t[("weekday", c)] + t[("weekend", c)] == t[("week", c)]
        assert t[("rush", c)] <= t[("weekday", c)]
