"""Clearance episodes and update chains against brute-force versions, on
generated posts that include a hot road, equal times and null fields."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from roadpulse.operators.episodes import running_count_before
from roadpulse.plans import accident_sketches as K
from roadpulse.plans import clearance_reports as C
from tests.builders import iso, message, write_dataset

T0 = dt.datetime(2020, 11, 9, 6, 0, 0)


def _episode_posts(rng):
    posts = []
    roads = ["Rt-1 SB", "Rt-1 SB", "Rt-1 SB", "Kent Ave NB", "US-9 EB"]  # the first is hot
    for i in range(400):
        road = rng.choice(roads)
        loc = rng.choice(["Elm", "Elm", "Oak"])
        t = T0 + dt.timedelta(minutes=rng.randrange(0, 3000) // 7 * 7)  # many equal times
        kind = rng.random()
        head = "Accident cleared" if kind < 0.3 else ("Accident" if kind < 0.8 else "Disabled vehicle")
        text = f"{head} in #{loc} on {road} at Exit {rng.randrange(9)} #traffic"
        posts.append((1000 + i, loc, t, text))
    return posts


def _brute_episodes(posts):
    seqs = {}
    for pid, loc, t, text in posts:
        clear = text.startswith("Accident cleared")
        acc = ("accident" in text or (text.startswith("Accident") and not clear)) and not clear
        if not (clear or acc):
            continue
        road = text.split(" on ", 1)[1].split(" at ", 1)[0]
        seqs.setdefault(("C1", loc, road), []).append((t, str(pid), acc, clear))
    durations, open_rows, orphans = set(), set(), set()
    for key, seq in seqs.items():
        seq.sort(key=lambda r: (r[0], r[1]))
        eps, n = {}, 0
        for t, pid, acc, clear in seq:
            e = eps.setdefault(n, {"acc": [], "clear": None})
            if acc:
                e["acc"].append(t)
            if clear:
                e["clear"] = (t, pid)
                n += 1
        for k, e in eps.items():
            if e["acc"]:
                opened = min(e["acc"])
                cleared = e["clear"][0] if e["clear"] else None
                secs = int((cleared - opened).total_seconds()) if cleared else None
                durations.add((*key, opened, cleared, secs))
            elif e["clear"]:
                orphans.add((e["clear"][1], *key, e["clear"][0]))
        last = eps[max(eps)]
        if last["acc"] and last["clear"] is None:
            open_rows.add((*key, min(last["acc"]), max(last["acc"]), len(last["acc"])))
    return durations, open_rows, orphans


@pytest.fixture(scope="module")
def episode_dataset(spark, tmp_path_factory, sf001):
    rng = random.Random(7)
    posts = _episode_posts(rng)
    msgs = [message(pid, "a1", iso(t), text, loc) for pid, loc, t, text in posts]
    pages = [(1, msgs[:250]), (2, msgs[200:])]  # overlapping pages repeat posts
    folder = write_dataset(spark, str(tmp_path_factory.mktemp("episodes")), pages,
                           [("a1", "C1", "America/New_York")], sf001)
    return folder, _brute_episodes(posts)


def test_clearance_episodes_match_brute_force(spark, episode_dataset):
    folder, (durations, open_rows, orphans) = episode_dataset
    got = {tuple(r) for r in C.clearance_durations(spark, folder).collect()}
    assert got == durations
    got = {tuple(r) for r in C.open_accidents(spark, folder).collect()}
    assert got == open_rows
    got = {tuple(r) for r in C.orphan_clearances(spark, folder).collect()}
    assert got == orphans


def test_running_count_is_independent_of_bucket_size(spark):
    rng = random.Random(3)
    rows = [("k" if rng.random() < 0.6 else f"k{rng.randrange(4)}",
             T0 + dt.timedelta(seconds=rng.randrange(0, 20000)), str(i), rng.random() < 0.3)
            for i in range(300)]
    df = spark.createDataFrame(rows, "key string, ts timestamp, id string, flag boolean")
    outs = []
    for bucket in (60, 3600, 10 ** 9):
        out = running_count_before(df, ["key"], "flag", ["ts", "id"], "ts", "n", bucket)
        outs.append(sorted((r["id"], r["n"]) for r in out.collect()))
    expected = []
    for r in rows:
        expected.append((r[2], sum(1 for o in rows if o[0] == r[0] and o[3] and (o[1], o[2]) < (r[1], r[2]))))
    assert outs[0] == outs[1] == outs[2] == sorted(expected)


def _brute_chains(posts):
    parent = {p[0]: p[0] for p in posts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(posts):
        for b in posts[i + 1:]:
            if a[1] is None or a[1] != b[1] or a[4] is None or b[4] is None:
                continue
            va = {v for v in (a[2], a[3]) if v is not None}
            vb = {v for v in (b[2], b[3]) if v is not None}
            if va & vb and abs((a[4] - b[4]).total_seconds()) <= 7200:
                ra, rb = find(a[0]), find(b[0])
                if ra != rb:
                    parent[ra] = rb
    groups = {}
    for p in posts:
        groups.setdefault(find(p[0]), []).append(p[0])
    out = set()
    for members in groups.values():
        smallest = min(members, key=int)
        out |= {(m, smallest, len(members)) for m in members}
    return out


def test_update_chains_match_brute_force(spark, tmp_path_factory, sf001):
    rng = random.Random(11)
    posts = []
    for i in range(250):
        loc = rng.choice(["Elm", "Oak", None])
        road = rng.choice(["R1", "R2", "R3", None])
        detail = rng.choice(["D1", "D2", "R1", None])
        t = None if rng.random() < 0.05 else T0 + dt.timedelta(minutes=rng.randrange(0, 1500))
        posts.append((str(10 ** 18 + rng.randrange(10 ** 6) * 1000 + i), loc, road, detail, t))
    msgs = [message(pid, "a1", iso(t) if t else "bad", "Accident here", loc, road, detail)
            for pid, loc, road, detail, t in posts]
    folder = write_dataset(spark, str(tmp_path_factory.mktemp("chains")), [(1, msgs)],
                           [("a1", "C1", "America/Chicago")], sf001)
    got = {tuple(r) for r in K.accident_update_chains(spark, folder).collect()}
    assert got == _brute_chains(posts)


def test_gap_sessions_match_brute_force(spark):
    from roadpulse.operators.sessions import gap_sessions
    rng = random.Random(9)
    rows = []
    for i in range(400):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randrange(5)}"
        t = T0 + dt.timedelta(minutes=rng.randrange(0, 4000) // 5 * 5)
        rows.append((key, t, f"{i:05d}"))
    df = spark.createDataFrame(rows, "key string, ts timestamp, id string")
    expected = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        n, prev = 0, None
        for _, t, rid in seq:
            if prev is None or (t - prev).total_seconds() > 7200:
                n += 1
            expected[rid] = n
            prev = t
    for bucket in (600, 6 * 3600, 10 ** 8):
        out = gap_sessions(df, ["key"], "ts", "id", 7200, "s", bucket)
        assert {r["id"]: r["s"] for r in out.collect()} == expected
