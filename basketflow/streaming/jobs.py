"""Streaming jobs over topic record folders.

Each job takes the folder holding record files (``source``), an optional
file-name glob, and a working folder ``root`` for its checkpoint and tables.
Run against Kafka by replacing :func:`topic_stream` with
:func:`basketflow.sources.topics.read_kafka_topic` (``streaming=True``).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.payload import CLICK_PAYLOAD, PRODUCT_PAYLOAD, PROMO_PAYLOAD, decode
from basketflow.functions.times import cutoffs_array
from basketflow.operators.changelog import last_change
from basketflow.operators.clicks import land_clicks, weighted
from basketflow.operators.signals import user_state
from basketflow.operators.validate import REJECT_COLUMNS, valid_rows
from basketflow.plans.inputs import PRODUCT_CHANGE_COLUMNS, PROMO_CHANGE_COLUMNS
from basketflow.session import configure, has_files, path_exists
from basketflow.sources.topics import CLICKSTREAM, PRODUCT_CHANGE, PROMO_RULE
from basketflow.streaming.landing import (BATCH, ClickLanding, Landing, earlier_batches,
                                          write_batch)
from basketflow.streaming.runner import run_stream, topic_stream
from basketflow.streaming.state import StateTable

QUARANTINE_DDL = ("topic STRING, topic_partition INT, record_offset BIGINT, record_time TIMESTAMP, "
                  "reason STRING, record_value BINARY")
# Files that a batch takes at most where their order doesn't matter.
FILES_PER_BATCH = 1000
CLICK_TABLE_COLUMNS = ["event_id", "event_time", "user_id", "product_id", "action", "value",
                       "device", "record_time", "batch_id", "event_date"]


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest full snapshot of a table written as one partition per batch."""
    if not path_exists(spark, path):
        return None
    table = spark.read.parquet(path)
    newest = table.select(F.max(BATCH)).scalar()
    return table.filter(F.col(BATCH) == newest).drop(BATCH)


def snapshot_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    prior = earlier_batches(spark, path, batch_id)
    if prior is None:
        return None
    newest = prior.select(F.max(BATCH)).scalar()
    return prior.filter(F.col(BATCH) == newest).drop(BATCH)


# ---------------------------------------------------------------- landing

def click_ingest(spark: SparkSession, source: str, root: str, glob: str | None = None,
                 max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    """Land clicks from a record folder; returns the landed clicks table.

    The first copy of each ``event_id`` counts, whichever batch brought it;
    rejects go to ``root/quarantine``.
    """
    configure(spark)
    landing = ClickLanding(spark, f"{root}/clicks", f"{root}/quarantine")
    run_stream(topic_stream(spark, source, glob, max_files), f"{root}/checkpoint", sink=landing)
    return landing.clicks().select(*CLICK_TABLE_COLUMNS)


def changelog_ingest(spark: SparkSession, source: str, root: str, topic: str,
                     glob: str | None = None, max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    """Land product or rule changes, one row per (key, version); returns the changelog."""
    configure(spark)
    spec, key, cols = {
        PRODUCT_CHANGE: (PRODUCT_PAYLOAD, "product_id", PRODUCT_CHANGE_COLUMNS),
        PROMO_RULE: (PROMO_PAYLOAD, "rule_id", PROMO_CHANGE_COLUMNS),
    }[topic]
    landing = Landing(spark, spec, f"{root}/changes", f"{root}/quarantine", [key, "version"], cols)
    run_stream(topic_stream(spark, source, glob, max_files), f"{root}/checkpoint", sink=landing)
    return landing.read().select(*cols)


def reject_quarantine(spark: SparkSession, sources: dict, root: str,
                      max_files: int | None = 1) -> DataFrame:
    """Validate several topics live; keep each reject once in a quarantine table.

    ``sources`` maps a topic name to ``(folder, glob)``. Each topic runs as
    its own stream; every micro-batch replaces its own ``ingest_batch``
    partition, so restarts and retries never duplicate a reject.
    """
    configure(spark)
    spec_of = {CLICKSTREAM: CLICK_PAYLOAD, PRODUCT_CHANGE: PRODUCT_PAYLOAD, PROMO_RULE: PROMO_PAYLOAD}
    result = spark.createDataFrame([], QUARANTINE_DDL)
    for topic, (folder, glob) in sources.items():
        tag = topic.replace("-", "_")
        out = f"{root}/quarantine/{tag}"

        def sink(batch: DataFrame, batch_id: int, spec=spec_of[topic], topic=topic, out=out) -> None:
            decoded = decode(batch, spec)
            rejects = decoded.filter(F.col("reason").isNotNull()).select(
                F.lit(topic).alias("topic"), *REJECT_COLUMNS)
            write_batch(rejects, out, batch_id)

        run_stream(topic_stream(spark, folder, glob, max_files), f"{root}/checkpoint/{tag}", sink=sink)
        # A topic without any reject has written no data file yet.
        if has_files(spark, f"{out}/*/*.parquet"):
            table = spark.read.parquet(out)
            result = result.unionByName(table.select("topic", *REJECT_COLUMNS))
    return result


# ---------------------------------------------------------------- live state

class UserStateWriter:
    """``foreachBatch`` that lands clicks and appends the new state of the users they touch."""

    def __init__(self, spark: SparkSession, root: str):
        self.path = f"{root}/state"
        self.landing = ClickLanding(spark, f"{root}/clicks", f"{root}/quarantine")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        touched = self.landing.land(batch, batch_id).select("user_id").distinct()
        clicks = self.landing.clicks(up_to=batch_id).join(touched, "user_id", "left_semi")
        write_batch(user_state(clicks), self.path, batch_id)


def user_state_stream(spark: SparkSession, source: str, root: str, glob: str | None = None,
                      max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    """Keep per-shopper state from the click stream; returns the final state table.

    A micro-batch writes the state of the users it touched; a user's newest
    state counts. It is worked out from the landed clicks, so records may come
    in any order and however late.
    """
    configure(spark)
    run_stream(topic_stream(spark, source, glob, max_files), f"{root}/checkpoint", sink=UserStateWriter(spark, root))
    columns = ["events", "purchases", "last_time", "last_product_id"]
    empty = "user_id BIGINT, events BIGINT, purchases BIGINT, last_time TIMESTAMP, last_product_id BIGINT"
    if not has_files(spark, f"{root}/state/*/*.parquet"):
        return spark.createDataFrame([], empty)
    newest = F.max_by(F.struct(*columns), BATCH).alias("_newest")
    return spark.read.parquet(f"{root}/state").groupBy("user_id").agg(newest).select("user_id", "_newest.*")


def dedupe_stream(spark: SparkSession, source: str, root: str, glob: str | None = None,
                  max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    """Drop redelivered clicks live; the first copy by arrival is kept as it was sent."""
    configure(spark)
    landing = ClickLanding(spark, f"{root}/clicks", f"{root}/quarantine")
    run_stream(topic_stream(spark, source, glob, max_files), f"{root}/checkpoint", sink=landing)
    return landing.read()


class LateAudit:
    """``foreachBatch`` landing of clicks that also flags late rows.

    The largest event time of each landing batch is kept as a mark; a click is
    held against the landing batches before its own. Mostly these come in
    order, and only the new clicks are judged. When an older landing batch
    arrives behind a newer one, the marks after it may move, so all landed
    clicks are judged again.
    """

    def __init__(self, spark: SparkSession, root: str, delay_seconds: int):
        self.delay = delay_seconds
        self.landing = ClickLanding(spark, f"{root}/clicks", f"{root}/quarantine")
        self.marks = StateTable(spark, f"{root}/marks", "batch_id BIGINT, max_time TIMESTAMP",
                                lambda rows: rows.groupBy("batch_id").agg(F.max("max_time").alias("max_time")))
        self.late = StateTable(spark, f"{root}/late", "event_id BIGINT, batch_id BIGINT, event_time TIMESTAMP, mark TIMESTAMP, "
                               "lateness_seconds DOUBLE", merge=None, merge_every=0)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from basketflow.plans.clickstream import flag_late, newest_per_batch
        added, earlier = self.landing.land(batch, batch_id), self.marks.up_to(batch_id - 1)
        oldest, newest = added.select(F.min("batch_id")).first()[0], earlier.select(F.max("batch_id")).first()[0]
        if oldest is not None and newest is not None and oldest < newest:
            clicks = self.landing.clicks(up_to=batch_id)
            self.marks.replace(newest_per_batch(clicks), batch_id)
            self.late.replace(flag_late(clicks, self.delay), batch_id)
        else:
            known = self.landing.landed().filter(F.col(BATCH) < F.lit(int(batch_id))).select("event_id")
            fresh = added.join(known, "event_id", "left_anti")
            self.marks.write(newest_per_batch(fresh), batch_id)
            self.late.write(flag_late(fresh, self.delay, self.marks.up_to(batch_id)), batch_id)


def late_event_stream(spark: SparkSession, source: str, root: str, glob: str | None = None,
                      max_files: int | None = 1, delay_seconds: int = 3600) -> DataFrame:
    """Flag late clicks as they land and append them to an audit table."""
    configure(spark)
    audit = LateAudit(spark, root, delay_seconds)
    run_stream(topic_stream(spark, source, glob, max_files), f"{root}/checkpoint", sink=audit)
    return audit.late.up_to(2**62)


# ---------------------------------------------------------------- windows and sessions

def _deduped_clicks(spark: SparkSession, source: str, glob: str | None, max_files: int | None,
                    delay: str) -> DataFrame:
    records = topic_stream(spark, source, glob, max_files)
    clicks = valid_rows(decode(records, CLICK_PAYLOAD)).select(
        "event_id", "event_time", "user_id", "product_id", "action", "value", "device",
        "record_time", "batch_id", "topic_partition", "record_offset")
    return land_clicks(clicks.withWatermark("event_time", delay)
                       .dropDuplicatesWithinWatermark(["event_id"]))


def popularity_window_stream(spark: SparkSession, source: str, root: str, glob: str | None = None,
                             max_files: int | None = 1, delay: str = "1 hour") -> DataFrame:
    """Hourly product popularity, each window appended once the watermark closes it.

    Distinct users are counted exactly with two chained window aggregations:
    the first keeps one row per (window, product, user) and emits it when the
    watermark closes the window; the second counts those rows per (window,
    product). State holds one small row per open triple instead of a
    distinct-count sketch per window and product.
    """
    configure(spark)
    w = weighted(_deduped_clicks(spark, source, glob, max_files, delay)).filter(
        F.col("product_id").isNotNull())
    per_user = (w.groupBy(F.window("event_time", "1 hour").alias("w"), "product_id", "user_id")
                .agg(F.sum("weight").alias("_weight")))
    out = (per_user.groupBy(F.window(F.window_time("w"), "1 hour").alias("w"), "product_id")
           .agg(F.sum("_weight").cast("bigint").alias("popularity"),
                F.count("user_id").alias("users"))
           .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                   "product_id", "popularity", "users"))
    run_stream(out, f"{root}/checkpoint", path=f"{root}/windows")
    return spark.read.parquet(f"{root}/windows")


def session_stream(spark: SparkSession, source: str, root: str, glob: str | None = None,
                   max_files: int | None = 1, delay: str = "1 hour",
                   gap: str = "30 minutes") -> DataFrame:
    """Live sessions, each appended once the watermark passes its end."""
    configure(spark)
    clicks = _deduped_clicks(spark, source, glob, max_files, delay)
    out = (clicks.groupBy("user_id", F.session_window("event_time", gap).alias("s"))
           .agg(F.min("event_time").alias("session_start"),
                F.max("event_time").alias("last_event"),
                F.count(F.lit(1)).alias("events"),
                F.count_if(F.col("action") == F.lit("purchase")).alias("purchases"),
                F.collect_set("product_id").alias("_ids"))
           .select("user_id", "session_start", "last_event", "events", "purchases",
                   F.size("_ids").cast("bigint").alias("products")))
    run_stream(out, f"{root}/checkpoint", path=f"{root}/sessions")
    return spark.read.parquet(f"{root}/sessions")


# ---------------------------------------------------------------- catalog

class CatalogMerge:
    """``foreachBatch`` landing of product changes merged into the current catalog.

    The catalog keeps each product's last change by ``(change_time,
    version)``, deletes included as tombstones, so an older change arriving
    late can never resurrect or overwrite a product. Each batch writes a new
    snapshot partition; replaying a batch rewrites the same partition.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.landing = Landing(spark, PRODUCT_PAYLOAD, f"{root}/changes", f"{root}/quarantine",
                               ["product_id", "version"], PRODUCT_CHANGE_COLUMNS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        fresh = self.landing.land(batch, batch_id)
        prior = snapshot_before(self.spark, f"{self.root}/catalog", batch_id)
        merged = fresh.select(*PRODUCT_CHANGE_COLUMNS)
        if prior is not None:
            merged = merged.unionByName(prior.select(*PRODUCT_CHANGE_COLUMNS))
        write_batch(last_change(merged, "product_id").select(*PRODUCT_CHANGE_COLUMNS),
                    f"{self.root}/catalog", batch_id)


def catalog_stream(spark: SparkSession, source: str, root: str, glob: str | None = None,
                   max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    """Land product changes live and keep the merged current catalog; returns live products."""
    configure(spark)
    run_stream(topic_stream(spark, source, glob, max_files), f"{root}/checkpoint",
               sink=CatalogMerge(spark, root))
    catalog = latest_snapshot(spark, f"{root}/catalog")
    return catalog.filter(F.col("op") == F.lit("upsert")).select(
        "product_id", "version", "change_time", "category", "brand", "title", "price_cents",
        "in_stock")


# ---------------------------------------------------------------- recommendations

class RecommendationRefresh:
    """``foreachBatch`` that lands clicks and republishes lists of the users they touch.

    The cutoff is taken from the data: just after the newest event time
    landed so far, so it never goes backwards across batches. Popularity and
    pools use all landed clicks; affinity is recomputed for touched users
    only. Records are written under the batch ID, so a retry replaces them.
    """

    def __init__(self, spark: SparkSession, root: str, product_changes: DataFrame,
                 promo_changes: DataFrame, k: int, pool: int):
        self.spark, self.root = spark, root
        self.landing = ClickLanding(spark, f"{root}/clicks", f"{root}/quarantine")
        self.products, self.promos, self.k, self.pool = product_changes, promo_changes, k, pool

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from basketflow.plans.recs import Signals
        from basketflow.sources.records import write_records
        fresh = self.landing.land(batch, batch_id)
        landed = self.landing.clicks(up_to=batch_id)
        newest = landed.select(F.max("event_time")).first()[0]
        if newest is None:
            return
        cutoff = cutoffs_array([newest + timedelta(microseconds=1)])
        touched = fresh.select("user_id").distinct()
        sig = Signals.from_frames(landed, self.products, self.promos, cutoff)
        sig.users = touched
        recs = sig.recommendations(self.k, self.pool)
        item = F.struct("slot", "product_id", "score", "rule_id")
        lists = recs.groupBy("user_id", "as_of").agg(F.sort_array(F.collect_list(item)).alias("items"))
        write_records(lists, key="user_id", sink=f"{self.root}/records", batch_tag=str(batch_id))


def recommendation_stream(spark: SparkSession, source: str, root: str, product_changes: DataFrame,
                          promo_changes: DataFrame, glob: str | None = None,
                          max_files: int | None = 1, k: int = 3, pool: int = 10) -> DataFrame:
    """Refresh and publish the lists of shoppers touched by each click micro-batch.

    Returns every published record decoded, the newest per user first.
    """
    from basketflow.plans.recs import ITEMS_SCHEMA
    from basketflow.sources.records import read_records
    configure(spark)
    refresh = RecommendationRefresh(spark, root, product_changes, promo_changes, k, pool)
    run_stream(topic_stream(spark, source, glob, max_files), f"{root}/checkpoint", sink=refresh)
    schema = f"user_id BIGINT, as_of TIMESTAMP, items {ITEMS_SCHEMA}"
    if not path_exists(spark, f"{root}/records"):
        return spark.createDataFrame([], schema)
    return read_records(spark, f"{root}/records", schema).select("user_id", "as_of", "items")
