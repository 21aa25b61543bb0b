"""The lasting post history, the working shift and raw feed files."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from roadpulse.plans import history as H
from roadpulse.plans.history_sql import REPORT_HISTORY_SQL
from roadpulse.plans.ingest import import_feed_files
from roadpulse.streaming import live as L
from tests.conftest import  spark_rows


def test_history_is_the_same_in_any_order_and_after_repeats(spark, odd, tmp_path):
    one, two = str(tmp_path / "one"), str(tmp_path / "two")
    expected = spark_rows(H.report_history(spark, odd, one))
    H.add_feed(spark, odd, two)
    H.add_archive(spark, odd, two)
    stored = spark.read.parquet(two).count()
    assert spark_rows(H.report_history(spark, odd, two)) == expected
    assert spark.read.parquet(two).count() == stored


def test_history_reads_only_the_asked_city_and_day(spark, odd, tmp_path):
    H.report_history(spark, odd, str(tmp_path / "store"))
    day = H.read_history(spark, str(tmp_path / "store")).where("city = 'nyc' AND date = DATE'2020-11-10'")
    plan = day._jdf.queryExecution().executedPlan().toString()
    filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "city" in filters and "date" in filters


def test_one_failing_report_stops_the_others(spark, sf001, tmp_path):
    run = L.LiveRun(spark, sf001, work=str(tmp_path / "work"), trigger={"processingTime": "1 second"})
    good = L.start_accident_locations(run)
    bad = run.start(run.lines().select(F.raise_error(F.lit("made to fail")).alias("x")), "bad", "append")
    with pytest.raises(Exception, match="made to fail"):
        L.run_all([good, bad])
    assert not good.isActive


def test_feed_files_keep_every_line_with_its_number(spark, tmp_path):
    """Lines made up for the test."""
    src = tmp_path / "src"
    src.mkdir()
    lines = ['{"data":{"id":"1","text":"a"}}', "", " \r", '{"data":{"id":"2"}} {"data":{"id":"3"}}', '{"data":{"id":',
             '{"errors":[]}', '{"data":{"text":"b"}}', '{"data":{"id":"1","text":"a"}}\r']
    (src / "a.jsonl").write_bytes("".join(x + "\n" for x in lines).encode())
    (src / "b.jsonl").write_bytes(b'{"data":{"id":"9"}}')
    (src / "empty.jsonl").write_bytes(b"")
    rows = import_feed_files(spark, str(src), str(tmp_path / "out")).orderBy("file_name", "line_no").collect()
    assert [r["payload"] for r in rows] == [*lines, '{"data":{"id":"9"}}']
    assert [r["line_no"] for r in rows] == [*range(1, 9), 1]
    assert [r["status"] for r in rows] == ["post", "blank", "blank", "broken", "broken", "error", "no_id", "post", "post"]
    assert [r["id"] for r in rows if r["status"] == "post"] == ["1", "1", "9"]
    assert (tmp_path / "out" / "status=post").is_dir() and (tmp_path / "out" / "status=broken").is_dir()


def test_many_small_feed_files_are_stored_in_few(spark, tmp_path):
    """Lines made up for the test."""
    src = tmp_path / "src"
    src.mkdir()
    for k in range(200):
        (src / f"{k}.jsonl").write_text(f'{{"data":{{"id":"{k}"}}}}\n\n')
    assert import_feed_files(spark, str(src), str(tmp_path / "out")).count() == 400
    assert len(list((tmp_path / "out").rglob("*.parquet"))) == 2
