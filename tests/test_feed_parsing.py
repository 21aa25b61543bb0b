"""Feed lines, forecasts and live counts on small inputs with known answers.

All posts and lines here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from roadpulse.sources import feed as FD
from roadpulse.sources.json_files import read_json_feed
from roadpulse.streaming import live

LINES = [
    ('{"data":{"id":"1"}}', None), ('  ', "blank"), ("", "blank"), ('{"data":{"id":"1"}} xx', "broken"),
    ('{"data":{"id":"1"}}{"data":{"id":"2"}}', "broken"), ('{"data":{"id":"1"}},{"data":{"id":"2"}}', "broken"),
    ('{"data":{"id":"1"', "broken"), ('{"errors":[{"title":"x"}]}', "error"), ('{"data":{"text":"a"}}', "no_id"),
    ('{"data":null}', "error"), ("7", "error"),
]


def test_only_one_whole_json_value_is_a_post(spark):
    rows = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(LINES)], "line_no int, payload string")
    got = {r["line_no"]: r["status"] for r in FD.parsed(rows).select("line_no", "status").collect()}
    assert got == {i: s for i, (_, s) in enumerate(LINES)}


def test_raw_feed_files_keep_line_numbers(spark, tmp_path):
    (tmp_path / "a.jsonl").write_text('{"data":{"id":"1"}}\n\n{"data":{"id":"2"}} xx\r\n{"data":{"id":"3"}}\n')
    rows = {r["line_no"]: r["payload"] for r in read_json_feed(spark, str(tmp_path)).collect()}
    assert rows == {1: '{"data":{"id":"1"}}', 2: "", 3: '{"data":{"id":"2"}} xx\r', 4: '{"data":{"id":"3"}}'}


@pytest.mark.parametrize("files", [1, 3])
def test_business_day_counts_keep_posts_that_land_late(spark, sf001, tmp_path, files):
    city = spark.read.parquet(f"{sf001}/accounts.parquet").filter("city_code is not null").orderBy("author_id").first()
    moments = ["2020-11-10T18:00:00.000Z", "2099-01-05T18:00:00.000Z", "2020-10-01T18:00:00.000Z", "2020-11-10T18:30:00.000Z"]
    posts = [{"data": {"id": str(i), "author_id": city["author_id"], "created_at": at, "text": "Accident in #X on I-10 at Y"}}
             for i, at in enumerate(moments)]
    landed = dt.datetime(2020, 11, 20)
    source = tmp_path / "feed"
    for f in range(files):
        rows = [(f"f{f}", n, landed, None, json.dumps(p)) for n, p in enumerate(posts[f::files], 1)]
        spark.createDataFrame(rows, "file_name string, line_no int, landed_at timestamp, msg_key string, payload string") \
            .coalesce(1).write.mode("append").parquet(str(source))
    run = live.LiveRun(spark, sf001, source=str(source), work=str(tmp_path / "work"), max_files_per_trigger=1)
    live.run_all([live.start_business_day_counts(run)])
    got = {str(r["local_date"]): r["n"] for r in live.read_business_day_counts(run).collect()}
    assert got == {"2020-11-10": 2, "2099-01-05": 1, "2020-10-01": 1}
