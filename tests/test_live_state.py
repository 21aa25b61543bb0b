"""Live jobs that run for long: stream state ends, logs stay short, and late,
repeated and far-dated posts still count once."""

from __future__ import annotations

import datetime as dt
import json
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadpulse.streaming import clearances as C
from roadpulse.streaming import live as L
from roadpulse.streaming.sinks import UpdateLog
from tests.conftest import spark_rows

NOW = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _post(author: str, post_id: str, at: dt.datetime, text: str) -> dict:
    return {"data": {"id": post_id, "author_id": author, "created_at": at.strftime("%Y-%m-%dT%H:%M:%SZ"), "text": text,
                     "entities": {"hashtags": [{"start": 0, "end": 3, "tag": "Elm"}]}}}


def _land(folder: Path, schema: pa.Schema, batches: list[list[dict]]) -> None:
    """One feed file per list of posts, read one after another."""
    folder.mkdir()
    for i, posts in enumerate(batches):
        rows = [{"file_name": f"f{i}", "line_no": n, "landed_at": NOW, "msg_key": None, "payload": json.dumps(p)}
                for n, p in enumerate(posts, 1)]
        path = folder / f"feed-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(rows, schema=schema), str(path))
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))


@pytest.mark.parametrize("forget_seconds", [0, 86_400])
def test_ids_leave_the_state_and_repeats_still_count_once(spark, sf001, tmp_path, forget_seconds):
    """Posts made up for the test: 20 a file, then repeats of the first, of a recent one and of one dated far ahead."""
    account = spark.read.parquet(f"{sf001}/accounts.parquet").where("city_code IS NOT NULL").orderBy("author_id").first()
    author, noon = account["author_id"], dt.datetime(2020, 11, 10, 18, tzinfo=dt.timezone.utc)
    report, cleared = "Accident in #Elm on Rt-1 NB at Exit 9", "Accident cleared in #Elm on Rt-1 NB at Exit 9"
    first = [_post(author, f"a{i}", noon, report) for i in range(20)]
    second = [_post(author, f"b{i}", noon + dt.timedelta(days=1), report) for i in range(20)]
    ahead = _post(author, "ahead", noon.replace(year=2099), report)
    fresh = _post(author, "fresh", NOW, report)
    clearance = _post(author, "c", noon + dt.timedelta(hours=1), cleared)
    _land(tmp_path / "feed", pq.read_schema(os.path.join(sf001, "feed_lines.parquet")),
          [first + [ahead, fresh], second, [first[0], ahead, fresh, clearance], [clearance, second[3]]])
    run = L.LiveRun(spark, sf001, source=str(tmp_path / "feed"), work=str(tmp_path / "work"),
                    max_files_per_trigger=1, forget_seconds=forget_seconds)
    days, pairs = L.start_business_day_counts(run), C.start_clearance_pairs_bounded(run)
    L.run_all([days, pairs])

    counts = {str(r["local_date"]): r["n"] for r in L.read_business_day_counts(run).collect()}
    assert {d: counts[d] for d in ("2020-11-10", "2020-11-11", "2099-11-10")} == {
        "2020-11-10": 20, "2020-11-11": 20, "2099-11-10": 1}
    assert sum(counts.values()) in (41, 42)  # "fresh" only counts when the test runs in business hours
    found = [(r["report_id"], r["clearance_id"]) for r in C.read_clearance_pairs_bounded(run).collect()]
    assert sorted(found) == sorted((f"a{i}", "c") for i in range(20))
    for query in (days, pairs):
        held = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]]
        assert max(held) >= 20
        assert held[-1] < 20 if forget_seconds == 0 else held[-1] > 40


def test_update_log_stays_short_and_survives_repeated_batches(spark, tmp_path):
    log = UpdateLog(str(tmp_path / "log"), ("k",), "k string, n bigint", merge_every=4)
    want = {}
    for batch in range(22):
        changed = {"always": batch, f"k{batch % 9}": batch, None: -batch}
        rows = spark.createDataFrame(list(changed.items()), log.schema).coalesce(1)
        want |= changed
        for _ in range(2 if batch in (4, 6, 8) else 1):
            log.write(rows, batch)
        steps = [p for p in Path(log.path).glob("half=*/step=*")]
        assert len(steps) <= 8
        if batch in (0, 3, 4, 8, 21):
            assert dict(log.read(spark).collect()) == want
    assert dict(log.before(spark, 21).select("k", "n").collect())["always"] == 20


def test_empty_update_log(spark, tmp_path):
    log = UpdateLog(str(tmp_path / "log"), ("k",), "k string, n bigint", merge_every=2)
    assert spark_rows(log.read(spark)) == []
    for batch in range(3):
        log.write(spark.createDataFrame([], log.schema), batch)
        assert spark_rows(log.read(spark)) == []
    log.write(spark.createDataFrame([("a", 1)], log.schema), 3)
    assert spark_rows(log.read(spark)) == [("a", 1)]
