"""The project's text rules.

Three definitions of an accident coexist and are kept apart on purpose:

* ``batch_accident`` - the archive jobs' SQL ``LIKE`` rule, where ``_``
  stands for any one character;
* ``live_accident`` - the live jobs' prefix/substring rule;
* the phrase classifier (``functions.classify``), which gives each post one
  incident label.

All rules are case-sensitive and a NULL text satisfies none of them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Batch accident rule: LIKE patterns; '_' is any one character.
BATCH_ACCIDENT_INCLUDE = "%Accident%"
BATCH_ACCIDENT_EXCLUDE = "%Accident_cleared%"
BATCH_ACCIDENT_ALSO = ["%Closed_due_to_accident%", "%Overturned_vehicle%"]

# Live accident rule.
LIVE_ACCIDENT_CONTAINS = "accident"
LIVE_ACCIDENT_PREFIX = "Accident"
LIVE_ACCIDENT_NOT_PREFIX = "Accident cleared"
LIVE_OVERTURNED_PREFIX = "Overturned"

# Live non-accident incident rule.
LIVE_INCIDENT_PREFIXES = ["Disabled", "Off-ramp", "On-ramp", "Bridge"]
LIVE_INCIDENT_CONTAINS = "construction"

# A clearance post.
CLEARANCE_PREFIX = "Accident cleared"


def _text(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def batch_accident(text="text") -> Column:
    t = _text(text)
    cond = t.like(BATCH_ACCIDENT_INCLUDE) & ~t.like(BATCH_ACCIDENT_EXCLUDE)
    for pattern in BATCH_ACCIDENT_ALSO:
        cond = cond | t.like(pattern)
    return _false_if_null(cond)


def live_accident(text="text") -> Column:
    t = _text(text)
    cond = (t.contains(LIVE_ACCIDENT_CONTAINS)
            | (t.startswith(LIVE_ACCIDENT_PREFIX) & ~t.startswith(LIVE_ACCIDENT_NOT_PREFIX))
            | t.startswith(LIVE_OVERTURNED_PREFIX))
    return _false_if_null(cond)


def live_incident(text="text") -> Column:
    t = _text(text)
    cond = t.contains(LIVE_INCIDENT_CONTAINS)
    for prefix in LIVE_INCIDENT_PREFIXES:
        cond = cond | t.startswith(prefix)
    return _false_if_null(cond)


def clearance(text="text") -> Column:
    return _false_if_null(_text(text).startswith(CLEARANCE_PREFIX))


def headline(text="text") -> Column:
    """The text before its first comma, or all of it (untrimmed)."""
    return F.substring_index(_text(text), ",", 1)
