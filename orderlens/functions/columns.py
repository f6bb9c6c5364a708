"""Scalar column expressions: month labels, trailing-period cutoffs, time arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and fold to literals where their inputs are constant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default moment for the trailing-period reports.
DEFAULT_AS_OF = "2025-12-20T12:00:00"


def _parse_ntz(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            raise ValueError("as_of must be a wall-clock time without a zone")
        return value
    return dt.datetime.fromisoformat(value)


def ntz_literal(value: str | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on any time zone setting."""
    moment = _parse_ntz(value)
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def cutoff_literal(as_of: str | dt.datetime | None = DEFAULT_AS_OF, days: int = 30) -> Column:
    """``as_of`` minus ``days`` times 24 hours, keeping the time of day.

    Unlike ``date_sub`` this never moves the cutoff to midnight. With
    ``as_of=None`` the moment is the session's current local time, read
    once per query, so every row of a run sees the same cutoff.
    """
    if as_of is None:
        return F.localtimestamp() - F.make_dt_interval(days=F.lit(days))
    return ntz_literal(_parse_ntz(as_of) - dt.timedelta(days=days))


def month_label(ts: Column | str) -> Column:
    """'yyyy-MM' text of a wall-clock timestamp; null stays null."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(col, "yyyy-MM")


def utc_epoch_micros_of_ntz(ts: Column | str) -> Column:
    """Microseconds since the epoch of a wall-clock timestamp read as UTC.

    Built from the calendar day and the time of day, so no session time zone
    enters the result.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    day = F.unix_date(F.to_date(col)).cast("long") * F.lit(86_400_000_000)
    time_of_day = (
        F.hour(col).cast("long") * F.lit(3_600_000_000)
        + F.minute(col).cast("long") * F.lit(60_000_000)
        + F.second(col).cast("long") * F.lit(1_000_000)
        + F.date_format(col, "SSSSSS").cast("long")
    )
    return day + time_of_day
