"""Streaming jobs run over a folder of landed topic tables.

Each job streams the topic's Parquet file or folder of part files with ``availableNow`` and a checkpoint under the session's
checkpoint root; rerunning resumes from that checkpoint and adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.plans import inputs
from basketflow.plans.params import AS_OF, K, LATE_DELAY_SECONDS, POOL, param
from basketflow.session import job_dir
from basketflow.sources.records import write_records, write_records_kafka
from basketflow.sources.topics import CLICKSTREAM, PRODUCT_CHANGE, PROMO_RULE, RECOMMENDATION, TOPIC_TABLES, read_kafka_topic
from basketflow.streaming import jobs
from basketflow.streaming.continuous import keep_recommendations
from basketflow.streaming.runner import topic_stream

CLICK_GLOB = f"{TOPIC_TABLES[CLICKSTREAM]}.parquet"
PRODUCT_GLOB = f"{TOPIC_TABLES[PRODUCT_CHANGE]}.parquet"
PROMO_GLOB = f"{TOPIC_TABLES[PROMO_RULE]}.parquet"
DEDUPED_COLUMNS = ["event_id", "event_time", "user_id", "product_id", "action", "value",
                   "topic_partition", "record_offset"]


def ingest_clickstream(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the click topic as a validated, deduplicated clicks table."""
    root = root or job_dir(spark, "ingest_clickstream", tables_dir)
    return jobs.click_ingest(spark, tables_dir, root, CLICK_GLOB)


def ingest_product_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the product-change topic as a changelog, one row per product version."""
    root = root or job_dir(spark, "ingest_product_changes", tables_dir)
    return jobs.changelog_ingest(spark, tables_dir, root, PRODUCT_CHANGE, PRODUCT_GLOB)


def ingest_promo_rules(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Land the promo-rule topic as a changelog, one row per rule version."""
    root = root or job_dir(spark, "ingest_promo_rules", tables_dir)
    return jobs.changelog_ingest(spark, tables_dir, root, PROMO_RULE, PROMO_GLOB)


def stream_reject_quarantine(spark: SparkSession, tables_dir: str, root: str | None = None,
                             max_files: int | None = jobs.FILES_PER_BATCH) -> DataFrame:
    """Validate all three topics live into one quarantine table."""
    root = root or job_dir(spark, "stream_reject_quarantine", tables_dir)
    sources = {CLICKSTREAM: (tables_dir, CLICK_GLOB), PRODUCT_CHANGE: (tables_dir, PRODUCT_GLOB),
               PROMO_RULE: (tables_dir, PROMO_GLOB)}
    return jobs.reject_quarantine(spark, sources, root, max_files)


def stream_user_state(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Per-shopper state kept up to date from the click stream."""
    root = root or job_dir(spark, "stream_user_state", tables_dir)
    return jobs.user_state_stream(spark, tables_dir, root, CLICK_GLOB)


def stream_dedupe_clicks(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Redelivered clicks dropped from the live stream."""
    root = root or job_dir(spark, "stream_dedupe_clicks", tables_dir)
    return jobs.dedupe_stream(spark, tables_dir, root, CLICK_GLOB).select(*DEDUPED_COLUMNS)


def stream_late_events(spark: SparkSession, tables_dir: str, root: str | None = None,
                       max_files: int | None = jobs.FILES_PER_BATCH) -> DataFrame:
    """Late clicks flagged as they land, appended to an audit table."""
    root = root or job_dir(spark, "stream_late_events", tables_dir)
    delay = param(spark, "late_delay_seconds", LATE_DELAY_SECONDS)
    return jobs.late_event_stream(spark, tables_dir, root, CLICK_GLOB, max_files, delay_seconds=delay).select(
        "event_id", "batch_id", "event_time", "mark", "lateness_seconds")


def stream_catalog_changelog(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Product changes landed live and merged into the current catalog."""
    root = root or job_dir(spark, "stream_catalog_changelog", tables_dir)
    return jobs.catalog_stream(spark, tables_dir, root, PRODUCT_GLOB)


def catalog_merge_current(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Current catalog from merging product-change batches in arrival order."""
    root = root or job_dir(spark, "catalog_merge_current", tables_dir)
    return jobs.catalog_stream(spark, tables_dir, root, PRODUCT_GLOB)


def streaming_recommendations(spark: SparkSession, tables_dir: str, root: str | None = None,
                              max_files: int | None = jobs.FILES_PER_BATCH) -> DataFrame:
    """Lists refreshed for the shoppers each click micro-batch touches."""
    root = root or job_dir(spark, "streaming_recommendations", tables_dir)
    return jobs.recommendation_stream(
        spark, tables_dir, root, inputs.product_changes(spark, tables_dir),
        inputs.promo_changes(spark, tables_dir), CLICK_GLOB, max_files,
        k=param(spark, "k", K), pool=param(spark, "pool", POOL))


def continuous_recommendations(spark: SparkSession, tables_dir: str, root: str | None = None, as_of: str | None = None,
                               max_files: int | None = jobs.FILES_PER_BATCH, bootstrap: str | None = None,
                               until_stopped: bool = False):
    """Keep every shopper's list right as clicks, product changes and rules arrive, and publish changed lists.

    The topics are read from the folder's tables and lists are published as
    files below ``root``; with ``bootstrap``, the address of a Kafka broker,
    both are topics there. By default the job ends with the present input and
    returns the served lists as of the cutoff. With ``until_stopped`` it goes
    on, makes lists for the present time and returns the running query.
    """
    root = root or job_dir(spark, "continuous_recommendations", tables_dir)
    if bootstrap:
        topics = {topic: read_kafka_topic(spark, bootstrap, topic, streaming=True) for topic in TOPIC_TABLES}
        publish = lambda lists, batch_id: write_records_kafka(lists, "user_id", bootstrap, RECOMMENDATION)
    else:
        topics = {topic: topic_stream(spark, tables_dir, f"{table}.parquet", max_files) for topic, table in TOPIC_TABLES.items()}
        publish = lambda lists, batch_id: write_records(lists, "user_id", f"{root}/published", str(batch_id))
    cutoff = as_of or (None if until_stopped else param(spark, "as_of", AS_OF))
    return keep_recommendations(spark, topics, root, cutoff, param(spark, "k", K), param(spark, "pool", POOL), publish, until_stopped)
