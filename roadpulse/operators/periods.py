"""Study periods.

The study week is Monday 2020-11-09 to Sunday 2020-11-15 in local time.  Two
sets of periods exist:

* ``STUDY_PERIODS`` - the established reports: local time is UTC shifted by a
  fixed five hours, and every bound is inclusive with periods ending at
  23:59:00 (so the last 59 seconds of a day fall in the week but in neither
  part);
* ``HALF_OPEN_PERIODS`` - the corrected form: half-open periods on the
  city's own local time.

A period is a predicate on wall-clock epoch seconds plus the divisor used for
its average (days, or rush windows for accident totals).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.timefmt import DAY, HOUR, wall_epoch

WEEK_START = dt.datetime(2020, 11, 9)
WEEKEND_START = dt.datetime(2020, 11, 14)
WEEK_END_EXCLUSIVE = dt.datetime(2020, 11, 16)
LAST_MINUTE = dt.timedelta(minutes=1)
# Weekday rush windows as (start, end) seconds of the local day.
RUSH_WINDOWS = [(7 * HOUR, 10 * HOUR), (16 * HOUR, 19 * HOUR)]


@dataclass(frozen=True)
class Period:
    name: str
    divisor: float
    predicate: Callable[[Column], Column]

    def contains(self, local_seconds: Column) -> Column:
        return F.coalesce(self.predicate(local_seconds), F.lit(False))


def _between(lo: dt.datetime, hi: dt.datetime, inclusive_end: bool):
    a, b = wall_epoch(lo), wall_epoch(hi)
    if inclusive_end:
        return lambda s: (s >= F.lit(a)) & (s <= F.lit(b))
    return lambda s: (s >= F.lit(a)) & (s < F.lit(b))


def _rush(inclusive_end: bool):
    first_day = wall_epoch(WEEK_START) // DAY
    last_day = wall_epoch(WEEKEND_START) // DAY - 1

    def pred(s: Column) -> Column:
        day = F.floor(s / DAY)
        tod = F.pmod(s, F.lit(DAY))
        in_window = None
        for lo, hi in RUSH_WINDOWS:
            w = (tod >= F.lit(lo)) & ((tod <= F.lit(hi)) if inclusive_end else (tod < F.lit(hi)))
            in_window = w if in_window is None else (in_window | w)
        return (day >= F.lit(first_day)) & (day <= F.lit(last_day)) & in_window
    return pred


STUDY_PERIODS = [
    Period("week", 7.0, _between(WEEK_START, WEEK_END_EXCLUSIVE - LAST_MINUTE, True)),
    Period("weekday", 5.0, _between(WEEK_START, WEEKEND_START - LAST_MINUTE, True)),
    Period("weekend", 2.0, _between(WEEKEND_START, WEEK_END_EXCLUSIVE - LAST_MINUTE, True)),
    Period("rush", 10.0, _rush(True)),
]

HALF_OPEN_PERIODS = [
    Period("week", 7.0, _between(WEEK_START, WEEK_END_EXCLUSIVE, False)),
    Period("weekday", 5.0, _between(WEEK_START, WEEKEND_START, False)),
    Period("weekend", 2.0, _between(WEEKEND_START, WEEK_END_EXCLUSIVE, False)),
    Period("rush", 10.0, _rush(False)),
]

# Incident averages count rush hours per weekday, not per window.
INCIDENT_RUSH_DIVISOR = 5.0


def study_period(name: str) -> Period:
    return next(p for p in STUDY_PERIODS if p.name == name)


def period_array(local_seconds: Column, periods=STUDY_PERIODS) -> Column:
    """Array of the names of the periods that contain each row's time."""
    return F.filter(
        F.array(*[F.when(p.contains(local_seconds), F.lit(p.name)) for p in periods]),
        lambda x: x.isNotNull())


def fixed_utc_band(utc_seconds: Column, lo: int, hi: int) -> Column:
    """UTC time of day strictly between ``lo`` and ``hi`` seconds."""
    tod = F.pmod(utc_seconds, F.lit(DAY))
    return (tod > F.lit(lo)) & (tod < F.lit(hi))
