"""Approximate, sampled and learned queries checked against their stated
bounds, exact counts and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

from pyspark.sql import functions as F

from roadpulse.operators.sketches import heavy_hitters, item_sketches
from roadpulse.plans import accident_sketches as K
from roadpulse.plans import audits as U
from roadpulse.plans import clearance_reports as C
from roadpulse.plans import incremental as N
from roadpulse.plans import ingest as IG
from roadpulse.plans import accident_reports_sql as AS
from roadpulse.plans.common import batch_accident_posts
from roadpulse.sources.archive import posts
from roadpulse.streaming import live as L
from tests.builders import message, write_dataset
from tests.conftest import assert_same, dataset, duck


def test_approx_distinct_accidents_within_five_percent(spark, sf001):
    est = {r["city"]: r["n_est"] for r in K.approx_distinct_accidents(spark, sf001).collect()}
    exact = {r["city"]: r["n"] for r in batch_accident_posts(spark, sf001)
             .groupBy("city").agg(F.count_distinct(F.to_json(F.array("location", "road", "detail")))
                                  .alias("n")).collect()}
    assert est.keys() == exact.keys()
    for city, n in exact.items():
        assert abs(est[city] - n) <= 0.05 * n


def test_live_approx_distinct_locations_within_five_percent(spark, sf001):
    est = {r["city"]: r["n_est"] for r in L.live_approx_distinct_locations(spark, sf001).collect()}
    exact = {r["city"]: r["n"] for r in L.live_accident_locations(spark, sf001)
             .where(F.col("location").isNotNull()).groupBy("city").count().withColumnRenamed("count", "n")
             .collect()}
    assert est.keys() == exact.keys()
    for city, n in exact.items():
        assert abs(est[city] - n) <= 0.05 * n


def test_heavy_hitters_bounds_on_skewed_posts(spark, tmp_path_factory, sf001):
    rng = random.Random(5)
    msgs = []
    for i in range(3000):
        r = rng.random()
        loc = "Hot" if r < 0.34 else ("Warm" if r < 0.40 else f"Place{rng.randrange(300)}")
        city_author = "a1" if rng.random() < 0.8 else "a2"
        msgs.append(message(5000 + i, city_author, "2020-11-10T10:00:00.000Z", "Accident here", loc))
    pages = [(p, msgs[p * 500:(p + 1) * 500]) for p in range(6)]
    folder = write_dataset(spark, str(tmp_path_factory.mktemp("heavy")), pages,
                           [("a1", "C1", "America/Chicago"), ("a2", "C2", "America/Denver")], sf001)
    got = {(r["city"], r["location"]): r["n_est"]
           for r in K.approx_location_heavy_hitters(spark, folder).collect()}
    exact = {}
    for _, author, _, _, (tags, _) in msgs:
        key = ({"a1": "C1", "a2": "C2"}[author], tags[0][2])
        exact[key] = exact.get(key, 0) + 1
    totals = {c: sum(n for (cc, _), n in exact.items() if cc == c) for c in ("C1", "C2")}
    for (city, loc), n in exact.items():
        share = n / totals[city]
        if share > 0.025:
            assert (city, loc) in got
        if share < 0.015:
            assert (city, loc) not in got
        if (city, loc) in got:
            assert abs(got[(city, loc)] - n) <= 0.005 * totals[city]


def test_stored_daily_sketches_combine_to_the_counts_of_the_week(spark, tmp_path):
    rng = random.Random(8)
    rows = [("C1", day, rng.choice(["Hot", "Hot", "Warm"] + [f"Place{rng.randrange(5000)}"] * 5), 1)
            for day in range(7) for _ in range(2000)]
    posts = spark.createDataFrame(rows + [("C1", 0, None, 1)], "city string, day int, location string, total int")
    item_sketches(posts, ["city", "day"], "location").write.parquet(str(tmp_path / "sketches"))
    found = {r["location"]: r["n_est"] for r in heavy_hitters(
        spark.read.parquet(str(tmp_path / "sketches")), ["city"], "location", 0.02).collect()}
    exact = {place: sum(r[2] == place for r in rows) for place in ("Hot", "Warm")}
    assert found.keys() == exact.keys()
    assert all(abs(found[place] - n) <= 0.005 * len(rows) for place, n in exact.items())


def test_duration_quantiles_are_observed_values_near_their_rank(spark, sf001):
    q = {r["city"]: r for r in C.clearance_duration_quantiles(spark, sf001).collect()}
    d = C.clearance_durations(spark, sf001).where(F.col("seconds").isNotNull())
    values = {}
    for r in d.collect():
        values.setdefault(r["city"], []).append(r["seconds"])
    assert q.keys() == values.keys()
    for city, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[city]["n"] == n
        for col, frac in (("p50", 0.5), ("p90", 0.9)):
            v = q[city][col]
            assert v in vals
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= frac * n <= hi + 0.01 * n + 1


def test_sample_is_reproducible_and_binomial(spark):
    base = dataset("sf0.1")
    a = sorted(r["id"] for r in U.sampled_post_audit(spark, base).collect())
    b = sorted(r["id"] for r in U.sampled_post_audit(spark, base).collect())
    assert a == b
    kept = {r["city"]: r["count"] for r in U.sampled_post_audit(spark, base).groupBy("city").count().collect()}
    for r in posts(spark, base).groupBy("city").count().collect():
        n = r["count"]
        sd = math.sqrt(n * 0.01 * 0.99)
        assert abs(kept.get(r["city"], 0) - 0.01 * n) <= 4 * sd + 1e-9


def test_incremental_merge_equals_one_run_and_is_idempotent(spark, sf001):
    result = N.distinct_accidents_incremental(spark, sf001)
    assert_same(result, duck(sf001), AS.DISTINCT_ACCIDENTS_RAW_SQL)


def test_remerging_a_batch_changes_nothing(spark, sf001, tmp_path):
    store = str(tmp_path / "store")
    pages = N.pages(spark, sf001)
    days = N.fetch_days(spark, sf001)[:3]
    for d in days:
        N.merge_batch(spark, sf001, pages.where(N.utc_date("fetched_at") == F.lit(d)), d.isoformat(), store)
    before = sorted(map(tuple, N.read_accidents(spark, store).collect()), key=str)
    d = days[1]
    N.merge_batch(spark, sf001, pages.where(N.utc_date("fetched_at") == F.lit(d)), d.isoformat(), store)
    after = sorted(map(tuple, N.read_accidents(spark, store).collect()), key=str)
    assert before == after


def test_archive_landing_replaces_on_rerun(spark, sf001, tmp_path):
    out = str(tmp_path / "landing")
    first = IG.write_archive_reports(spark, sf001, out).count()
    again = IG.write_archive_reports(spark, sf001, out)
    assert again.count() == first == again.select("id").distinct().count()
    assert os.path.isdir(os.path.join(out, "reports"))
    assert any(p.startswith("city=") for p in os.listdir(os.path.join(out, "reports")))
    q = spark.read.parquet(f"{out}/quarantine")
    assert set(r["reason"] for r in q.select("reason").distinct().collect()) <= {"null_id", "null_text", "bad_time"}
