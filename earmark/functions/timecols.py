"""Time dimensions and the session-gap rules."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def epoch_minute(ts: Column | str) -> Column:
    """floor(epoch seconds / 60): the minute boundary count of a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(t) / F.lit(60))


def session_gap(prev: Column, cur: Column, gap_minutes: int, rule: str = "boundary") -> Column:
    """True when ``cur`` opens a new session after ``prev``.

    ``boundary`` counts minute boundaries crossed (10:00:59 -> 10:31:00 is 31);
    ``elapsed`` measures elapsed time to the microsecond.
    """
    if rule == "boundary":
        return (epoch_minute(cur) - epoch_minute(prev)) > F.lit(gap_minutes)
    if rule == "elapsed":
        return (F.unix_micros(cur) - F.unix_micros(prev)) > F.lit(gap_minutes * 60 * 1_000_000)
    raise ValueError(f"unknown session rule {rule!r}")


def time_dimensions(df: DataFrame, ts: str = "played_at") -> DataFrame:
    """Add play_date, play_hour and play_day_of_week (0 = Sunday).

    Uses the session time zone, which every job sets to UTC.
    """
    t = F.col(ts)
    return df.withColumns(
        {
            "play_date": F.to_date(t),
            "play_hour": F.hour(t),
            "play_day_of_week": F.dayofweek(t) - F.lit(1),
        }
    )


def utc_instant(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant; naive datetimes and text without an offset are UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """An aware UTC datetime from a datetime or ISO text (naive means UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)
