"""Text rules, time parsing, periods and road extraction on rows built here.

The post texts below are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from roadpulse.functions import rules as R
from roadpulse.functions.classify import PhraseRule, label_expr
from roadpulse.functions.roads import pairing_road, template_road
from roadpulse.functions.timefmt import fixed_local_epoch, parse_created_at
from roadpulse.operators.periods import STUDY_PERIODS

RULES = [PhraseRule(i + 1, p, l) for i, (p, l) in enumerate([
    ("Accident cleared", "Not Relevant"), ("Accident", "Accident"),
    ("Ramp restrictions", "Ramp Restriction"), ("Off-ramp blocked", "Off-Ramp Closed"),
    ("Off-ramp closed", "Off-Ramp Closed"), ("On-ramp closed", "On-Ramp Closed"),
    ("Bridge closed", "Bridge Closed"), ("Disabled", "Disabled Vehicle"), ("Stall", "Disabled Vehicle"),
    ("A stalled", "Disabled Vehicle"), ("A stall", "Disabled Vehicle"), ("Stalled", "Disabled Vehicle"),
    ("Overturned vehicle", "Accident"), ("Closed due to accident", "Accident"),
    ("Road closed due to", "Road Closed"), ("The road is closed", "Road Closed"), ("Closed", "Road Closed"),
    ("Blocked due to", "Road Blocked"), ("Road blocked due to", "Road Blocked"),
    ("Road construction", "Construction"), ("Construction", "Construction"), ("Brush fire", "Brush Fire"),
])]

# text, batch accident, live accident, live incident, label
TEXT_CASES = [
    ("Accident, left lane blocked in #Elm", True, True, False, "Accident"),
    ("Accident cleared in #Elm", False, False, False, "Not Relevant"),
    ("Accident-cleared in #Elm", False, True, False, "Accident"),
    ("Accidental spill in #Elm", True, True, False, "Not Relevant"),
    ("Reported accident in #Elm", False, True, False, "Not Relevant"),
    ("Slow in #Elm, accident cleared", False, True, False, "Not Relevant"),
    ("Closed due to accident in #Elm", True, True, False, "Accident"),
    ("Overturned truck in #Elm", False, True, False, "Not Relevant"),
    ("Overturned vehicle. Disabled bus in #Elm", True, True, False, "Disabled Vehicle"),
    ("Road blocked due to overturned vehicle", False, False, False, "Road Blocked"),
    ("Closed due to road construction", False, False, True, "Road Closed"),
    ("Construction work in #Elm", False, False, False, "Construction"),
    ("Construction work\n\n#Elm", False, False, False, "Construction"),
    ("Accident in construction zone", True, True, True, "Accident"),
    ("On-ramp blocked in #Elm", False, False, True, "Not Relevant"),
    ("Off-ramp reopened in #Elm", False, False, True, "Not Relevant"),
    ("Stall\tin #Elm", False, False, False, "Disabled Vehicle"),
    ("A\nstalled truck", False, False, False, "Disabled Vehicle"),
    ("Stalls everywhere", False, False, False, "Not Relevant"),
    ("Brush_fire near #Elm", False, False, False, "Not Relevant"),
    ("brush fire near #Elm", False, False, False, "Not Relevant"),
    ("Brush fire2 near #Elm", False, False, False, "Not Relevant"),
    ("Brush fire, #Elm", False, False, False, "Brush Fire"),
    (None, False, False, False, "Not Relevant"),
]


def test_text_rules(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_rest) in enumerate(TEXT_CASES)], "i int, text string")
    got = {r["i"]: r for r in df.select(
        "i", R.batch_accident("text").alias("b"), R.live_accident("text").alias("l"),
        R.live_incident("text").alias("n"), label_expr(RULES, "text").alias("label")).collect()}
    for i, (text, b, l, n, label) in enumerate(TEXT_CASES):
        assert (got[i]["b"], got[i]["l"], got[i]["n"], got[i]["label"]) == (b, l, n, label), text


# created_at, in week, weekday, weekend, rush (fixed five-hour shift, inclusive bounds)
PERIOD_CASES = [
    ("2020-11-09T04:59:59.000Z", False, False, False, False),
    ("2020-11-09T05:00:00.000Z", True, True, False, False),
    ("2020-11-09T12:00:00.000Z", True, True, False, True),
    ("2020-11-09T15:00:00.900Z", True, True, False, True),
    ("2020-11-09T15:00:01.000Z", True, True, False, False),
    ("2020-11-14T00:00:00.000Z", True, True, False, True),
    ("2020-11-14T04:59:30.000Z", True, False, False, False),
    ("2020-11-14T13:00:00.000Z", True, False, True, False),
    ("2020-11-16T04:59:01.000Z", False, False, False, False),
    ("2020-11-16T04:59:00Z", True, False, True, False),
    ("2020-02-30T12:00:00.000Z", False, False, False, False),
    ("2020-11-09 12:00:00", False, False, False, False),
    ("", False, False, False, False),
]


def test_periods(spark):
    df = spark.createDataFrame([(c,) for c, *_ in PERIOD_CASES], "created_at string")
    local = fixed_local_epoch(parse_created_at("created_at"))
    rows = df.select("created_at", *[p.contains(local).alias(p.name) for p in STUDY_PERIODS]).collect()
    got = {r["created_at"]: tuple(r[p.name] for p in STUDY_PERIODS) for r in rows}
    for created, *flags in PERIOD_CASES:
        assert got[created] == tuple(flags), created


def test_time_parsing(spark):
    df = spark.createDataFrame([("2020-11-09T12:00:00.123456Z",), ("2020-11-09T24:00:00Z",),
                                ("Tue Nov 10 14:03:00 +0000 2020",), (None,), ("2020-11-09T12:00:00Z\n",)],
                               "c string")
    out = [r[0] for r in df.select(F.unix_seconds(parse_created_at("c"))).collect()]
    assert out == [1604923200, None, None, None, None]


@pytest.mark.parametrize("text, road", [
    ("Accident cleared in #Elm on Rt-1 SB at Exit 2", " Rt-1 SB "),
    ("Accident cleared in #Kingston on Rt-1 SB at Exit 2", " on Rt-1 SB "),
    ("Accident cleared in #Elm on Rt-1 SB at State St", " Rt-1 SB at St"),
    ("Accident cleared in #Elm on Rt-1 SB near Exit 2", ""),
    ("Accident cleared in #Elm on Rt-1 SB between A and B", " Rt-1 SB "),
    ("Accident cleared in #Elm\non Rt-1 SB at Exit 2", " Rt-1 SB "),
])
def test_pairing_road(spark, text, road):
    assert spark.createDataFrame([(text,)], "text string").select(pairing_road("text")).first()[0] == road


@pytest.mark.parametrize("text, road", [
    ("Accident in #Elm on Rt-1 SB at Exit 2 #traffic", "Rt-1 SB"),
    ("Accident in #Elm on Kent Ave NB north of Exit 2", "Kent Ave NB"),
    ("Accident on Main in #Elm on Rt 9 approaching Exit 2", "Rt 9"),
    ("Accident in #Elm on Rt 9 near the on ramp", "Rt 9"),
    ("Accident in #Elm on Rt 9", None),
    ("Accident on Rt 9 at Exit 2", None),
])
def test_template_road(spark, text, road):
    assert spark.createDataFrame([(text,)], "text string").select(template_road("text")).first()[0] == road
