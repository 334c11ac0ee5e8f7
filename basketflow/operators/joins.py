"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.operators.ordered import time_chunk

DAY_SECONDS = 24 * 3600
# Days are numbered in turns of this length, so a range gets at most this many rows.
DAYS_IN_TURN = 16


def day_in_turn(ts: Column | str, days: int = DAYS_IN_TURN) -> Column:
    """Number of the timestamp's day, from 0 to ``days - 1`` in turn.

    With it in the key of a range join, the rows of one busy key spread over
    ``days`` tasks, and each meets only the ranges that touch such a day.
    """
    return F.pmod(time_chunk(ts, DAY_SECONDS), F.lit(days)).cast("int")


def days_touched(start: str, end: str, days: int = DAYS_IN_TURN) -> Column:
    """The different ``day_in_turn`` numbers of a range; a null end is open.

    However long a range is, even one with a wrong year, there are at most
    ``days`` of them.
    """
    first = time_chunk(start, DAY_SECONDS)
    last = F.least(time_chunk(end, DAY_SECONDS), first + (days - 1))
    return F.transform(F.sequence(first, last), lambda day: F.pmod(day, F.lit(days)).cast("int"))


def bounded_broadcast(small: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast hint only after proving the side holds at most ``max_rows`` rows.

    For inputs that are small by design (rule tables, parameter lists). Past
    the bound the frame is returned unhinted and Spark plans a shuffle join.
    The check counts at most ``max_rows + 1`` rows, so it stays cheap.
    """
    if small.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(small)
    return small
