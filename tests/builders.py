"""Small datasets built inside tests.  Posts, accounts and times here are
made up for the tests; the rule tables are copied from a test dataset."""

from __future__ import annotations

import datetime as dt

from roadpulse.sources.schemas import ACCOUNTS, ARCHIVE_PAGE

FETCHED = dt.datetime(2020, 11, 25, 12, 0, 0)


def message(mid, author, created_at, text, location=None, road=None, detail=None):
    hashtags = None if location is None else [(0, 1, location), (2, 3, "traffic")]
    notes = [x for x in (road, detail) if x is not None]
    annotations = [(0, 1, 0.9, "Place", x) for x in notes] or None
    return (str(mid), str(author), created_at, text, (hashtags, annotations))


def iso(t: dt.datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S.000Z")


def write_dataset(spark, folder: str, pages, accounts, copy_from: str) -> str:
    """pages: list of (page_id, [message tuples]); accounts: list of
    (author_id, city_code, time_zone)."""
    page_rows = [(pid, f"archive/test/page-{pid}.json", FETCHED, msgs, ([],),
                  (None, None, len(msgs), None)) for pid, msgs in pages]
    spark.createDataFrame(page_rows, ARCHIVE_PAGE).write.parquet(f"{folder}/archive_pages.parquet")
    acc_rows = [(a, f"h{a}", f"Desk {a}", c, c, tz, FETCHED) for a, c, tz in accounts]
    spark.createDataFrame(acc_rows, ACCOUNTS).write.parquet(f"{folder}/accounts.parquet")
    for t in ("incident_rules", "place_aliases", "manual_labels", "feed_lines"):
        spark.read.parquet(f"{copy_from}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    return folder
