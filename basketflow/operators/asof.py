"""As-of enrichment: attach the entity version in force at each event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.joins import DAYS_IN_TURN, day_in_turn, days_touched

PRODUCT_FIELDS = ("category", "brand", "price_cents", "in_stock")


def enrich_asof(events: DataFrame, history: DataFrame, key: str = "product_id",
                time_col: str = "event_time", fields: Sequence[str] = PRODUCT_FIELDS,
                days: int = DAYS_IN_TURN) -> DataFrame:
    """Left range join of events to version validity ranges on ``key`` and day.

    The version in force at an event is the last change by
    ``(change_time, version)`` at or before the event time; ranges are
    half-open and disjoint, so each event matches at most one range and the
    row count is kept. Deletes and events before a key's first change give a
    null ``version`` and null fields.

    Each range has a row for every day it touches, numbered in turns of
    ``days``. So the events of a popular key spread over as many tasks, and an
    event meets the versions of its day only, not all that the key ever had.
    Events without a key match nothing and are spread by their time.
    """
    fields = list(fields)
    hist = (history.filter(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
            .select(F.col(key).alias("_key"), "version", "op", "valid_from", "valid_to", *fields,
                    F.explode(days_touched("valid_from", "valid_to", days)).alias("_range_day")))
    dated = events.withColumn("_day", F.when(F.col(key).isNotNull(), day_in_turn(time_col, days))
                              .otherwise(F.hash(time_col)))
    cond = ((dated[key] == hist["_key"]) & (dated["_day"] == hist["_range_day"])
            & (dated[time_col] >= hist["valid_from"])
            & (hist["valid_to"].isNull() | (dated[time_col] < hist["valid_to"])))
    joined = dated.join(hist, cond, "left")
    live = F.col("op") == F.lit("upsert")
    return joined.select(*[dated[c] for c in events.columns],
                         F.when(live, F.col("version")).alias("version"),
                         *[F.when(live, F.col(c)).alias(c) for c in fields],
                         F.col("op").alias("_op_in_force"))
