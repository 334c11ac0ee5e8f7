"""Click events: from validated topic rows to the landed clicks table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.actions import normalize_action, weight_of
from basketflow.operators.dedupe import first_copy

# Columns of the landed clicks table, in order.
CLICK_COLUMNS = ["event_id", "event_time", "user_id", "product_id", "action", "value",
                 "device", "record_time", "batch_id", "event_date"]

# Payload columns carried unless a caller asks for more.
BASE_PAYLOAD = ("event_id", "event_time", "user_id", "product_id", "action", "value", "device")
POSITION = ("record_time", "topic_partition", "record_offset", "batch_id")


def dedupe_events(valid: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``event_id``: the first copy by arrival supplies every column.

    The action is kept as sent. Only the base payload, ``extra`` payload
    columns and the record position travel through the shuffle.
    """
    cols = list(dict.fromkeys(BASE_PAYLOAD + tuple(extra) + POSITION))
    return first_copy(valid.select(*cols), ["event_id"])


def land_clicks(events: DataFrame) -> DataFrame:
    """Normalise deduplicated events into the landed clicks shape.

    The action is trimmed and lower-cased and ``event_date`` (UTC) is added;
    any extra payload columns are kept after the standard ones.
    """
    extra = [c for c in events.columns if c not in CLICK_COLUMNS + ["topic_partition", "record_offset"]]
    return (events.withColumn("action", normalize_action(F.col("action")))
            .withColumn("event_date", F.to_date("event_time"))
            .select(*CLICK_COLUMNS, "topic_partition", "record_offset", *extra))


def weighted(clicks: DataFrame, weights: dict | None = None) -> DataFrame:
    """Clicks that carry an engagement weight, with a ``weight`` column."""
    return (clicks.withColumn("weight", weight_of(F.col("action"), weights))
            .filter(F.col("weight").isNotNull()))
