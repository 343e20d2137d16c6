"""Time helpers on instants.

All helpers take ``TimestampType`` instants and assume a UTC session (see
``gridsight.session.use_utc``).  Rasters are floored in UTC on absolute time, so the
repeated autumn hour yields distinct buckets; local fields come from an explicit zone
column, so each area follows its own calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 86_400_000_000


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 UTC."""
    return F.unix_micros(_c(ts))


def raster_offset_micros(ts, minutes: int) -> Column:
    """Microseconds from the preceding multiple of ``minutes`` since the epoch."""
    return F.pmod(micros(ts), F.lit(minutes * MICROS_PER_MINUTE))


def floor_raster(ts, minutes: int = 15) -> Column:
    """Floor an instant to a multiple of ``minutes`` since the epoch, in UTC."""
    u = micros(ts)
    return F.timestamp_micros(u - F.pmod(u, F.lit(minutes * MICROS_PER_MINUTE)))


def on_raster(ts, minutes: int = 15) -> Column:
    return raster_offset_micros(ts, minutes) == 0


def in_bucket_head(ts, bucket_minutes: int = 15, head_minutes: int = 5) -> Column:
    """True for instants at most ``head_minutes`` after their bucket start, both ends included."""
    return raster_offset_micros(ts, bucket_minutes) <= F.lit(head_minutes * MICROS_PER_MINUTE)


def local_wall(ts, tz) -> Column:
    """The wall-clock time of an instant in zone ``tz``, as a timestamp read in UTC."""
    return F.from_utc_timestamp(_c(ts), _c(tz))


def local_ntz(ts, tz) -> Column:
    """The wall-clock time of an instant in zone ``tz`` as ``TIMESTAMP_NTZ``."""
    return local_wall(ts, tz).cast("timestamp_ntz")


def utc_offset_minutes(ts, tz) -> Column:
    """Local minus UTC, in minutes, at the given instant."""
    return ((micros(local_wall(ts, tz)) - micros(ts)) / F.lit(MICROS_PER_MINUTE)).cast("int")


def from_local(wall, tz) -> Column:
    """The instant at which zone ``tz`` shows the given wall time (read as UTC)."""
    return F.to_utc_timestamp(_c(wall), _c(tz))


def local_day_floor(ts, tz) -> Column:
    """The latest local midnight at or before an instant."""
    return from_local(F.date_trunc("day", local_wall(ts, tz)), tz)


def local_day_ceil(ts, tz) -> Column:
    """The earliest local midnight at or after an instant; a midnight is its own ceiling."""
    wall = local_wall(ts, tz)
    day = F.date_trunc("day", wall)
    return F.when(wall == day, _c(ts)).otherwise(from_local(day + F.expr("INTERVAL 1 DAY"), tz))


def local_date(ts, tz) -> Column:
    return F.to_date(local_wall(ts, tz))


def local_weekday(ts, tz) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(local_wall(ts, tz))


# Calendar fields that can be requested by name, in their canonical order.
CALENDAR_FIELDS = [
    "minute",
    "hour",
    "weekday",
    "day",
    "dayofyear",
    "month",
    "quarter",
    "year",
    "local_date",
]


def calendar_field(name: str, ts, tz) -> Column:
    """One local calendar field of an instant, by name (see ``CALENDAR_FIELDS``)."""
    wall = local_wall(ts, tz)
    fields = {
        "minute": F.minute,
        "hour": F.hour,
        "weekday": F.weekday,
        "day": F.dayofmonth,
        "dayofyear": F.dayofyear,
        "month": F.month,
        "quarter": F.quarter,
        "year": F.year,
        "local_date": F.to_date,
    }
    if name not in fields:
        raise ValueError(f"unknown calendar field {name!r}; choose from {CALENDAR_FIELDS}")
    out = fields[name](wall)
    return out if name == "local_date" else out.cast("int")
