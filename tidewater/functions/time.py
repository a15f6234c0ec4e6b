"""Time functions: calendar days and epoch-aligned bar buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions._cols import as_col


def interval_micros(every: dt.timedelta) -> int:
    return int(every / dt.timedelta(microseconds=1))


def calendar_day(c) -> Column:
    """The calendar day of a timestamp as a date, with no time-zone shift."""
    return F.to_date(as_col(c))


def day_start(c) -> Column:
    """The same calendar day at midnight, as a timestamp without time zone."""
    return F.to_date(as_col(c)).cast("timestamp_ntz")


def bucket_start_micros(ts, every: dt.timedelta) -> Column:
    """Epoch microseconds of the start of the ``every``-long bucket of ``ts``.

    Buckets are ``[s, s + every)`` aligned to whole multiples of ``every``
    since 1970-01-01 00:00 UTC, so a time on a boundary opens a new bucket.
    """
    micros = F.unix_micros(as_col(ts))
    return micros - F.pmod(micros, F.lit(interval_micros(every)))


def bucket_end(ts, every: dt.timedelta) -> Column:
    """End of the bucket holding ``ts``: the label of a right-labelled bar."""
    return F.timestamp_micros(bucket_start_micros(ts, every) + F.lit(interval_micros(every)))


def shift(ts, delta: dt.timedelta) -> Column:
    """``ts + delta`` for a fixed duration."""
    return F.timestamp_micros(F.unix_micros(as_col(ts)) + F.lit(interval_micros(delta)))


def parse_time(text, fmt: str | None = None) -> Column:
    """Parse quote times given as text (ISO 8601 by default) to a timestamp;
    a time without zone is read as UTC in a UTC session, unreadable text is
    NULL, and digits beyond microseconds are cut."""
    c = as_col(text)
    return F.try_to_timestamp(c, F.lit(fmt)) if fmt else F.try_to_timestamp(c)
