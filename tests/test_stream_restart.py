"""Live jobs stopped and resumed from their checkpoints end with the same
tables as one uninterrupted run.  The feed is split into landed files in
landing order; each run reads a few files per micro-batch."""

from __future__ import annotations

import datetime as dt
import json
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadpulse.operators import episodes as E
from roadpulse.streaming import clearances as C
from roadpulse.streaming import live as L

FILES_PER_TRIGGER = 4


def _land_files(base: str, folder: str, n_files: int = 12) -> list[str]:
    table = pq.read_table(os.path.join(base, "feed_lines.parquet"))
    df = table.to_pandas().sort_values(["landed_at", "file_name", "line_no"], kind="mergesort")
    os.makedirs(folder, exist_ok=True)
    chunk = -(-len(df) // n_files)
    paths = []
    for i in range(n_files):
        part = df.iloc[i * chunk:(i + 1) * chunk]
        path = os.path.join(folder, f"feed-{i:05d}.parquet")
        pq.write_table(type(table).from_pandas(part, schema=table.schema, preserve_index=False), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def landed(sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("landed"))
    return _land_files(sf001, folder)


def test_late_and_far_dated_posts_count_however_the_feed_is_cut(spark, sf001, tmp_path):
    """Posts made up for the test: one lands 40 days late, one is dated 2099."""
    author = spark.read.parquet(f"{sf001}/accounts.parquet").where("city_code IS NOT NULL").first()["author_id"]
    texts = [("2020-11-09T06:00:00Z", "Accident in #Elm on Rt-1 NB at Exit 9"),
             ("2099-01-01T00:00:00Z", "Accident in #Elm on Rt-1 NB at Exit 9"),
             ("2020-12-20T06:00:00Z", "Accident in #Elm on Rt-1 NB at Exit 9"),
             ("2020-11-09T06:30:00Z", "Accident cleared in #Elm on Rt-1 NB at Exit 9")]
    schema = pq.read_schema(os.path.join(sf001, "feed_lines.parquet"))
    src = tmp_path / "src"
    src.mkdir()
    for i, (created, text) in enumerate(texts):
        post = {"data": {"id": str(i), "author_id": author, "created_at": created, "text": text,
                         "entities": {"hashtags": [{"start": 0, "end": 3, "tag": "Elm"}]}}}
        row = {"file_name": f"f{i}", "line_no": 1, "landed_at": dt.datetime(2020, 12, 20, i, tzinfo=dt.timezone.utc),
               "msg_key": author, "payload": json.dumps(post)}
        pq.write_table(pa.Table.from_pylist([row], schema=schema), str(src / f"feed-{i}.parquet"))
        os.utime(src / f"feed-{i}.parquet", (1_600_000_000 + i, 1_600_000_000 + i))
    for files in (1, 4):
        run = L.LiveRun(spark, sf001, source=str(src), work=str(tmp_path / f"work{files}"), max_files_per_trigger=files)
        L.run_all([C.start_episodes(run), C.start_clearance_pairs_bounded(run)])
        spans = E.durations(C.read_episodes(run)).collect()
        assert sorted((r["opened"].isoformat()[:10], r["seconds"]) for r in spans) == [
            ("2020-11-09", 1800), ("2020-12-20", None)]
        still_open = E.open_episodes(C.read_episodes(run)).collect()
        assert [(r["last_seen"].year, r["n_posts"]) for r in still_open] == [(2099, 2)]
        pairs = C.read_clearance_pairs_bounded(run).collect()
        assert [(r["report_id"], r["clearance_id"]) for r in pairs] == [("0", "3")]
