"""Time conversions that do not depend on the session time zone.

Readings carry event time as whole epoch seconds. Stored tables hold it as a
zoneless UTC ``timestamp_ntz``. Conversions go through day-time intervals
from the zoneless epoch, which Spark evaluates without any zone, so results
are the same in every session time zone, including instants that fall in a
daylight-saving gap elsewhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_ONE_SECOND = "INTERVAL '1' SECOND"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_ntz(epoch_s) -> Column:
    """Whole epoch seconds -> zoneless UTC timestamp (1970-01-01 plus n s)."""
    return F.expr(_EPOCH_NTZ) + _col(epoch_s) * F.expr(_ONE_SECOND)


def ntz_to_epoch(ts) -> Column:
    """Zoneless UTC timestamp -> whole epoch seconds (truncated)."""
    return seconds_between(ts, F.expr(_EPOCH_NTZ))


def seconds_between(later, earlier) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (zoneless timestamps)."""
    return (_col(later) - _col(earlier)).cast("interval second").cast("long")


def instant_to_epoch(ts) -> Column:
    """A zoned timestamp (an instant) -> whole epoch seconds, floored."""
    return F.unix_seconds(_col(ts))


def epoch_to_instant(epoch_s) -> Column:
    """Whole epoch seconds -> a zoned timestamp (an instant)."""
    return F.timestamp_seconds(_col(epoch_s))


def ntz_to_iso(ts) -> Column:
    """Zoneless timestamp of whole seconds -> ``YYYY-MM-DDTHH:MM:SS`` text."""
    return F.regexp_replace(_col(ts).cast("string"), " ", "T")


def iso_to_ntz(text) -> Column:
    """ISO-8601 text without zone -> zoneless UTC timestamp."""
    return F.to_timestamp_ntz(_col(text))


def utc_day(ts) -> Column:
    """The UTC calendar date of a zoneless UTC timestamp."""
    return F.to_date(_col(ts))


def utc_instant(value) -> Column:
    """An instant from a ``datetime`` or ISO text, in UTC unless it names a
    zone; a Column is returned as it is."""
    if isinstance(value, Column):
        return value
    moment = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    since = moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(since // dt.timedelta(microseconds=1)))


def ntz_literal(value) -> Column:
    """A zoneless UTC timestamp literal from a ``datetime``, ``date`` or ISO
    text; a ``datetime`` with a zone is converted to UTC."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc)
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value).replace("T", " ")
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


def utc_today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def as_date(value) -> dt.date:
    """A ``date`` from a ``date``, ``datetime`` or ISO text; today (UTC) for None."""
    if value is None:
        return utc_today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def lookback_start(as_of=None, days: int = 1) -> dt.datetime:
    """00:00 of ``as_of`` (default today, UTC) minus ``days``."""
    return dt.datetime.combine(as_date(as_of) - dt.timedelta(days=days), dt.time())


def year_to_date(year) -> Column:
    """Model year -> 1 January of that year; NULL when outside 1..9999."""
    y = _col(year)
    return F.when(y.between(1, 9999), F.make_date(y, F.lit(1), F.lit(1)))


def floor_to_seconds(ts, width_s: int) -> Column:
    """Round a zoneless timestamp down to a multiple of ``width_s`` seconds
    since the epoch."""
    e = ntz_to_epoch(ts)
    return epoch_to_ntz(e - F.pmod(e, F.lit(width_s)))


def floor_instant_to_seconds(ts, width_s: int) -> Column:
    """Round an instant down to a multiple of ``width_s`` seconds since the
    epoch (sub-second parts dropped first)."""
    e = F.floor(F.unix_micros(_col(ts)) / 1_000_000).cast("long")
    return F.timestamp_seconds(e - F.pmod(e, F.lit(width_s)))
