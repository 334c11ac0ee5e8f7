"""Sessionization: split each shopper's events at gaps longer than a threshold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.ordered import neighbour, running_max, time_chunk

SESSION_GAP_SECONDS = 30 * 60
# Events of one shopper are processed in one-hour blocks, so even an account
# with a large share of all traffic spreads over many tasks.
SESSION_CHUNK_SECONDS = 3600

EVENT_ORDER = ["event_time", "event_id"]


def assign_sessions(clicks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                    chunk_seconds: int = SESSION_CHUNK_SECONDS,
                    keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Tag every event with ``session_start``, the time of its session's first event.

    Events of a user (or of each ``keys`` combination, such as user and
    device) are ordered by ``(event_time, event_id)``; an event opens a
    session when the gap to the previous one exceeds ``gap_seconds`` (a gap
    of exactly the threshold stays). Tied times are never split.
    """
    keys = list(keys)
    staged = clicks.withColumn("_chunk", time_chunk("event_time", chunk_seconds))
    staged = neighbour(staged, keys, EVENT_ORDER, "_chunk", name="_prev")
    gap = F.unix_micros("event_time") - F.unix_micros(F.col("_prev.event_time"))
    opens = F.col("_prev").isNull() | (gap > F.lit(gap_seconds * 1_000_000))
    staged = staged.withColumn("_open", F.when(opens, F.col("event_time"))).drop("_prev")
    staged = running_max(staged, keys, EVENT_ORDER, "_chunk", "_open", "session_start")
    return staged.drop("_open", "_chunk")


def summarize_sessions(tagged: DataFrame, keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """One row per session from events tagged by :func:`assign_sessions`."""
    return (tagged.groupBy(*keys, "session_start")
            .agg(F.max("event_time").alias("last_event"),
                 F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("action") == F.lit("purchase")).alias("purchases"),
                 F.count_distinct("product_id").alias("products")))


def sessionize(clicks: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
               chunk_seconds: int = SESSION_CHUNK_SECONDS) -> DataFrame:
    """Sessions: ``user_id, session_start, last_event, events, purchases, products``."""
    events = clicks.select("user_id", "event_time", "event_id", "action", "product_id")
    return summarize_sessions(assign_sessions(events, gap_seconds, chunk_seconds))


def searches_followed(clicks: DataFrame) -> DataFrame:
    """What each search led to: ``search_id, query, product_id, purchases``.

    A search leads to the product events after it in its session, up to the
    next search, also one without a query. Searches that led to none have a
    null product. ``clicks`` carry their ``query``.
    """
    events = clicks.select("user_id", "event_time", "event_id", "action", "product_id", "query")
    tagged = assign_sessions(events).withColumn("_chunk", time_chunk("event_time", SESSION_CHUNK_SECONDS))
    searched = F.col("action") == "search"
    tagged = tagged.withColumn("_search", F.when(searched, F.struct("event_time", "event_id", "query")))
    tagged = running_max(tagged, ["user_id"], EVENT_ORDER, "_chunk", "_search", "_last")
    led = tagged.filter(F.col("action").isin("view", "click", "add_to_cart", "purchase") & F.col("product_id").isNotNull()
                        & (F.col("_last.event_time") >= F.col("session_start")) & F.col("_last.query").isNotNull())
    found = (led.groupBy(F.col("_last.event_id").alias("search_id"), F.col("_last.query").alias("query"), "product_id")
             .agg(F.count_if(F.col("action") == "purchase").alias("purchases")))
    searches = events.filter(searched & F.col("query").isNotNull()).select(F.col("event_id").alias("search_id"), "query")
    lost = searches.join(found.select("search_id"), "search_id", "left_anti")
    return found.unionByName(lost.withColumn("product_id", F.lit(None).cast("bigint")).withColumn("purchases", F.lit(0).cast("bigint")))
