"""Post times.

``created_at`` is text.  A post has a time only when the text is exactly
``yyyy-MM-ddTHH:mm:ss[.fraction]Z`` on a real calendar date; the fraction is
dropped.  Everything here is independent of the session time zone: instants
are parsed with an explicit UTC offset and calendar arithmetic is done on
epoch seconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z\z"

DAY = 86_400
HOUR = 3_600

# The studied feeds shift UTC by a fixed five hours to get local time.
FIXED_SHIFT_SECONDS = -5 * HOUR


def parse_created_at(col: Column | str) -> Column:
    """The post instant as a timestamp, or NULL when the text is malformed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.rlike(ISO_UTC),
        F.try_to_timestamp(F.concat(F.substring(c, 1, 19), F.lit("Z")),
                           F.lit("yyyy-MM-dd'T'HH:mm:ssX")))


def epoch(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


def wall_epoch(dt: _dt.datetime) -> int:
    """Seconds since 1970-01-01 00:00 of a wall-clock time, zone ignored."""
    return int(dt.replace(tzinfo=_dt.timezone.utc).timestamp())


def date_of_epoch(seconds: Column) -> Column:
    """Calendar date of an epoch-seconds value read as wall-clock time."""
    return F.date_from_unix_date(F.floor(seconds / DAY).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return date_of_epoch(epoch(ts))


def fixed_local_epoch(ts: Column | str, shift_seconds: int = FIXED_SHIFT_SECONDS) -> Column:
    """Wall-clock epoch seconds after a fixed shift from UTC."""
    return epoch(ts) + F.lit(shift_seconds)


def zone_local_epoch(ts: Column | str, zone: Column | str) -> Column:
    """Wall-clock epoch seconds of an instant in a named IANA zone (per row)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    z = F.col(zone) if isinstance(zone, str) else zone
    return F.unix_seconds(F.from_utc_timestamp(c, z))


def epoch_to_timestamp(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)
