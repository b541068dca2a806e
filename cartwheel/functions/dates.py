"""Calendar expressions on zone-less order timestamps.

Order times are ``timestamp_ntz``. ``date_trunc`` would turn them into zoned
timestamps, so months are taken as ``trunc(to_date(ts), 'month')``, which stays
a plain date whatever the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str | None


def _as_date(value: DateLike) -> dt.date | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ntz_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal with exactly this wall-clock value, in any session time zone.

    A Python ``datetime`` literal becomes a zoned timestamp, and casting it to
    ``timestamp_ntz`` would shift it by the session zone; a string does not.
    """
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp, as a date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(col), "month")


def day_of(ts: Column | str) -> Column:
    """Calendar day of a timestamp, as a date."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col)


def window_bounds(from_date: DateLike, to_date: DateLike) -> tuple[dt.datetime, dt.datetime] | None:
    """Half-open ``[from 00:00, day after to 00:00)`` bounds, or None for an empty window.

    A missing end or a reversed range selects nothing.
    """
    start, end = _as_date(from_date), _as_date(to_date)
    if start is None or end is None or end < start:
        return None
    return (
        dt.datetime.combine(start, dt.time()),
        dt.datetime.combine(end + dt.timedelta(days=1), dt.time()),
    )


def in_window(ts: Column | str, from_date: DateLike, to_date: DateLike) -> Column:
    """Predicate for ``from_date <= ts < to_date + 1 day``; false for an empty window.

    The bounds are ``timestamp_ntz`` literals, so the comparison is pushed to
    the Parquet scan and, on month-partitioned copies, combined with the
    partition predicate from :func:`cartwheel.sources.storage.month_partition_filter`.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    bounds = window_bounds(from_date, to_date)
    if bounds is None:
        return F.lit(False)
    lo, hi = bounds
    return (col >= ntz_literal(lo)) & (col < ntz_literal(hi))


_MICROS_PER_DAY = 86_400_000_000


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, by its calendar fields.

    Built from the date and the time-of-day fields, which read the stored
    wall clock as is; Spark's ``timestamp_diff`` on ``timestamp_ntz`` instead
    passes through the session zone and shifts times inside a daylight-saving
    gap.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(col), F.lit("1970-01-01").cast("date")).cast("long")
    clock = (F.hour(col) * 3600 + F.minute(col) * 60).cast("long") * 1_000_000
    seconds = (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("long")
    return days * _MICROS_PER_DAY + clock + seconds


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (zone-less), truncated toward zero."""
    diff = epoch_micros(later) - epoch_micros(earlier)
    return (diff.cast("decimal(20,0)") / 1_000_000).cast("long")


def wall_clock_instant(ts: Column | str) -> Column:
    """A zone-less timestamp as the ``timestamp`` instant with the same UTC wall clock.

    Streaming watermarks and event-time windows need ``timestamp``; reading the
    wall clock as UTC keeps hour and day windows on wall-clock boundaries in
    any session time zone.
    """
    return F.timestamp_micros(epoch_micros(ts))


def instant_wall_clock(ts: Column | str) -> Column:
    """The inverse of :func:`wall_clock_instant`, built from calendar fields."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    days = F.floor(micros / _MICROS_PER_DAY).cast("long")
    rest = micros - days * _MICROS_PER_DAY
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    hour = F.floor(rest / 3_600_000_000).cast("int")
    minute = F.floor((rest % 3_600_000_000) / 60_000_000).cast("int")
    second = ((rest % 60_000_000).cast("decimal(20,0)") / 1_000_000).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, second)
