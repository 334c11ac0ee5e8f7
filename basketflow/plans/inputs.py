"""Typed, validated, deduplicated inputs built from the landed topic tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.actions import normalize_action
from basketflow.functions.payload import CLICK_PAYLOAD, PRODUCT_PAYLOAD, PROMO_PAYLOAD, decode
from basketflow.operators.clicks import dedupe_events, land_clicks
from basketflow.operators.dedupe import ARRIVAL_ORDER, first_copy
from basketflow.operators.validate import valid_rows
from basketflow.session import configure
from basketflow.sources.topics import (CLICKSTREAM, PRODUCT_CHANGE, PROMO_RULE, read_table,
                                       read_topic)

ENGAGEMENT_COLUMNS = ["event_id", "event_time", "user_id", "product_id", "action"]
PRODUCT_CHANGE_COLUMNS = ["product_id", "version", "change_time", "op", "category", "brand",
                          "title", "price_cents", "currency", "in_stock", "attrs", "record_time"]
PROMO_CHANGE_COLUMNS = ["rule_id", "version", "change_time", "op", "category",
                        "min_price_cents", "valid_from", "valid_to", "priority", "boost_pct"]


def decoded_topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """All records of a topic with typed payload columns and ``reason``."""
    configure(spark)
    spec = {CLICKSTREAM: CLICK_PAYLOAD, PRODUCT_CHANGE: PRODUCT_PAYLOAD,
            PROMO_RULE: PROMO_PAYLOAD}[topic]
    return decode(read_topic(spark, tables_dir, topic), spec)


def valid_click_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid click records, redeliveries included, with their positions."""
    return valid_rows(decoded_topic(spark, tables_dir, CLICKSTREAM))


def click_events(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid clicks, one per ``event_id`` (first copy), action as sent."""
    return dedupe_events(valid_click_records(spark, tables_dir), extra)


def clicks(spark: SparkSession, tables_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """The clicks table as ingestion lands it: valid, deduplicated, normalised."""
    return land_clicks(click_events(spark, tables_dir, extra))


def engagements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clicks with the columns that signals are made of; no others are cast or shuffled."""
    valid = valid_click_records(spark, tables_dir).select(*ENGAGEMENT_COLUMNS, *ARRIVAL_ORDER)
    return first_copy(valid, ["event_id"]).select(*ENGAGEMENT_COLUMNS).withColumn("action", normalize_action(F.col("action")))


def product_changes(spark: SparkSession, tables_dir: str, columns: Sequence[str] = PRODUCT_CHANGE_COLUMNS) -> DataFrame:
    """Valid product changes, one per ``(product_id, version)`` (first copy wins)."""
    valid = valid_rows(decoded_topic(spark, tables_dir, PRODUCT_CHANGE))
    cols = dict.fromkeys([*columns, *ARRIVAL_ORDER])
    return first_copy(valid.select(*cols), ["product_id", "version"]).select(*columns)


def promo_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid promotion-rule changes, one per ``(rule_id, version)``."""
    valid = valid_rows(decoded_topic(spark, tables_dir, PROMO_RULE))
    cols = PROMO_CHANGE_COLUMNS + ["record_time", "topic_partition", "record_offset"]
    return first_copy(valid.select(*cols), ["rule_id", "version"]).select(*PROMO_CHANGE_COLUMNS)


def catalog_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The merchant feed exports, identical repeated rows counted once."""
    configure(spark)
    return read_table(spark, tables_dir, "catalog_snapshots").dropDuplicates()


def snapshot(spark: SparkSession, tables_dir: str, snapshot_date) -> DataFrame:
    """One feed export (identical repeats once), without its date column."""
    feed = read_table(spark, tables_dir, "catalog_snapshots")
    configure(spark)
    return (feed.filter(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
            .drop("snapshot_date").dropDuplicates())
