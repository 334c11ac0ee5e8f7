"""Time helpers. All boundaries are UTC (see basketflow.session)."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_instant(value: str | datetime) -> datetime:
    """Parse an ISO-8601 instant (``Z`` or offset) to an aware UTC datetime."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    text = value.strip().replace("Z", "+00:00")
    parsed = datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return parsed.astimezone(timezone.utc)


def ts_lit(value: str | datetime) -> Column:
    """Timestamp literal for an instant, independent of the session time zone."""
    instant = parse_instant(value)
    micros = int((instant - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def day_range(first: str | date, last: str | date) -> list[date]:
    """Every day from ``first`` to ``last`` inclusive."""
    first = date.fromisoformat(first) if isinstance(first, str) else first
    last = date.fromisoformat(last) if isinstance(last, str) else last
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def day_ends(first: str | date, last: str | date) -> list[datetime]:
    """Cutoff instants at the end of each day (next day 00:00 UTC)."""
    return [datetime(d.year, d.month, d.day, tzinfo=timezone.utc) + timedelta(days=1)
            for d in day_range(first, last)]


def cutoffs_array(cutoffs: list) -> Column:
    """Array literal of cutoff timestamps, sorted ascending."""
    ordered = sorted(parse_instant(c) for c in cutoffs)
    return F.array(*[ts_lit(c) for c in ordered])


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in seconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(1_000_000.0)


def utc_day(ts: Column) -> Column:
    return F.to_date(ts)


def utc_hour(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def week_monday(ts: Column) -> Column:
    """Monday (UTC) of the ISO week holding the instant."""
    return F.date_trunc("week", ts).cast("date")
