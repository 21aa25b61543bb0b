"""Raw JSON inputs round-trip to the same posts as the Parquet tables: pages
written as one JSON document per file, and feed lines written as JSON-lines
files with their blank keep-alive lines."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from roadpulse.sources import feed as FD
from roadpulse.sources.archive import page_elements
from roadpulse.sources.json_files import read_json_feed, read_json_pages
from roadpulse.sources.tables import read_table, register_views
from roadpulse.streaming import live as L


def test_json_pages_give_the_same_posts(spark, sf001, tmp_path):
    pages = read_table(spark, sf001, "archive_pages")
    out = str(tmp_path / "pages")
    for r in pages.select("page_id").limit(5).collect():
        pages.where(F.col("page_id") == r["page_id"]).drop("page_id", "source_path", "fetched_at") \
            .coalesce(1).write.json(f"{out}/p{r['page_id']}")
    back = read_json_pages(spark, f"{out}/*")
    ids = [r["page_id"] for r in pages.select("page_id").limit(5).collect()]
    want = page_elements(pages.where(F.col("page_id").isin(ids))).drop("page_id")
    got = page_elements(back).drop("page_id")
    assert want.count() == got.count() > 0
    assert want.exceptAll(got).count() == 0


def test_json_lines_feed_gives_the_same_posts(spark, sf001, tmp_path):
    lines = read_table(spark, sf001, "feed_lines").orderBy("landed_at", "file_name", "line_no")
    folder = str(tmp_path / "feed")
    os.makedirs(folder)
    with open(os.path.join(folder, "feed-0.jsonl"), "w") as fh:
        for r in lines.select("payload").collect():
            fh.write((r["payload"] or "") + "\n")
    got = FD.deliveries(read_json_feed(spark, folder)).select("id").distinct()
    want = FD.deliveries(lines).select("id").distinct()
    assert got.count() == want.count() > 0
    assert want.subtract(got).count() == 0

    run = L.LiveRun(spark, sf001, source=folder, source_format="json", work=str(tmp_path / "work"))
    L.run_all([L.start_accident_count(run)])
    streamed = {r["city"]: r["n"] for r in L.S.read_snapshot(spark, run.output("live_accident_count"),
                                                             L.ACCIDENT_COUNT_SCHEMA).collect()}
    batch = {r["city"]: r["n"] for r in L.live_accident_count(spark, sf001).collect()}
    assert streamed == batch


def test_views_support_sql(spark, sf001):
    register_views(spark, sf001)
    n = spark.sql("SELECT count(*) FROM accounts WHERE city_code IS NOT NULL").first()[0]
    assert n == read_table(spark, sf001, "accounts").where("city_code IS NOT NULL").count()
