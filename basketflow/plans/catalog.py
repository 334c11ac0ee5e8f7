"""Catalog jobs: product and rule state, version history, drift and diffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.times import cutoffs_array, day_ends, ts_lit
from basketflow.operators.asof import enrich_asof
from basketflow.operators.changelog import latest_state, live_at_cutoffs, version_history
from basketflow.operators.joins import bounded_broadcast
from basketflow.operators.promos import rule_history, rule_state
from basketflow.operators.reconcile import (changed_values, drift, first_seen, missing_keys,
                                            snapshot_diff)
from basketflow.plans import inputs
from basketflow.plans.params import AS_OF, FIRST_DAY, LAST_DAY, param
from basketflow.session import job_dir

STATE_COLUMNS = ["product_id", "version", "change_time", "category", "brand", "title",
                 "price_cents", "in_stock"]
# Feed exports are weekly; up to this many dates the export numbering is broadcast.
MAX_EXPORTS = 100_000

FEED_VALUES = ["sku", "title", "category", "brand", "price_cents", "currency", "in_stock"]


def product_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return version_history(inputs.product_changes(spark, tables_dir), "product_id")


def latest_product_state(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Each product's last change at or before the cutoff, deleted products dropped."""
    as_of = as_of or param(spark, "as_of", AS_OF)
    return latest_state(inputs.product_changes(spark, tables_dir), "product_id", ts_lit(as_of),
                        STATE_COLUMNS)


def latest_promo_state(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Each rule's last change at or before the cutoff, with whether it is active then."""
    as_of = as_of or param(spark, "as_of", AS_OF)
    return rule_state(inputs.promo_changes(spark, tables_dir), ts_lit(as_of)).select(
        "rule_id", "version", "category", "min_price_cents", "valid_from", "valid_to",
        "priority", "boost_pct", "active")


def product_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity range ``[valid_from, valid_to)`` of every product version."""
    return product_history(spark, tables_dir).select(
        "product_id", "version", "op", "valid_from", "valid_to",
        (F.col("op") == F.lit("upsert")).alias("is_live"), "category", "price_cents", "in_stock")


def promo_rule_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rule version with the period it was the rule's latest change."""
    hist = rule_history(inputs.promo_changes(spark, tables_dir))
    late = (F.col("op") == F.lit("upsert")) & (F.col("change_time") > F.col("valid_from"))
    return hist.select("rule_id", "version", "op", "known_from", "known_to", "valid_from",
                       "valid_to", "priority", "boost_pct",
                       F.coalesce(late, F.lit(False)).alias("announced_late"))


def enriched_clicks(spark: SparkSession, tables_dir: str, fields=("category", "brand", "price_cents",
                                                                  "in_stock")) -> DataFrame:
    """Clicks with the product version in force at their event time."""
    clicks = inputs.clicks(spark, tables_dir)
    return enrich_asof(clicks, product_history(spark, tables_dir), fields=fields)


def enrich_clicks_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click with the product version in force at its event time."""
    return enriched_clicks(spark, tables_dir).select(
        "event_id", "event_time", "user_id", "product_id", "action", "version", "category",
        "brand", "price_cents", "in_stock")


def first_seen_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's first non-null price by change order, pinned for good."""
    ups = inputs.product_changes(spark, tables_dir).filter(F.col("op") == F.lit("upsert"))
    return first_seen(ups, "product_id", "price_cents", ["change_time", "version"]).select(
        "product_id", F.col("price_cents").alias("first_price_cents"),
        F.col("version").alias("first_version"), F.col("change_time").alias("first_change_time"))


def price_drift(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Products whose price at the cutoff differs from the pinned first price, or gone."""
    baseline = first_seen_price(spark, tables_dir).select(
        "product_id", F.col("first_price_cents").alias("baseline"))
    current = latest_product_state(spark, tables_dir, as_of).select(
        "product_id", F.col("price_cents").alias("current"))
    return drift(baseline, current, "product_id", "baseline", "current").select(
        "product_id", F.col("baseline").alias("baseline_price_cents"),
        F.col("current").alias("current_price_cents"), "gone",
        (F.col("current") - F.col("baseline")).alias("drift_cents"))


def missing_products(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Clicked products not live at the cutoff, with whether the catalog ever had them."""
    as_of = as_of or param(spark, "as_of", AS_OF)
    cut = ts_lit(as_of)
    clicked = (inputs.clicks(spark, tables_dir)
               .filter(F.col("product_id").isNotNull() & (F.col("event_time") < cut)))
    live = latest_product_state(spark, tables_dir, as_of)
    misses = missing_keys(clicked, live, "product_id")
    stats = (clicked.join(misses, "product_id", "left_semi").groupBy("product_id")
             .agg(F.count(F.lit(1)).alias("clicks"), F.max("event_time").alias("last_click")))
    seen = (inputs.product_changes(spark, tables_dir).filter(F.col("change_time") <= cut)
            .select("product_id").distinct().withColumn("ever_seen", F.lit(True)))
    return (stats.join(seen, "product_id", "left")
            .select("product_id", "clicks", "last_click",
                    F.coalesce("ever_seen", F.lit(False)).alias("ever_seen")))


def catalog_snapshot_diff(spark: SparkSession, tables_dir: str, old_date: str = "2026-03-01",
                          new_date: str = "2026-03-29", prune: bool = True) -> DataFrame:
    """Insert, update and delete rows turning one feed export into another."""
    old = inputs.snapshot(spark, tables_dir, old_date).select("product_id", *FEED_VALUES)
    new = inputs.snapshot(spark, tables_dir, new_date).select("product_id", *FEED_VALUES)
    return snapshot_diff(old, new, "product_id", FEED_VALUES, prune).select(
        "product_id", "change", *FEED_VALUES)


def price_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a product's price between consecutive upserts."""
    ups = inputs.product_changes(spark, tables_dir).filter(F.col("op") == F.lit("upsert"))
    moves = changed_values(ups, "product_id", ["change_time", "version"], "price_cents")
    old, new = F.col("previous"), F.col("price_cents")
    pct = F.when(old.isNotNull() & new.isNotNull() & (old != 0),
                 (new - old).cast("double") / old.cast("double"))
    return moves.select("product_id", "version", "change_time",
                        old.alias("old_price_cents"), new.alias("new_price_cents"),
                        pct.alias("pct_change"))


def category_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every move of a product between categories, deletes skipped."""
    ups = inputs.product_changes(spark, tables_dir).filter(F.col("op") == F.lit("upsert"))
    moves = changed_values(ups, "product_id", ["change_time", "version"], "category")
    return moves.select("product_id", "version", "change_time",
                        F.col("previous").alias("from_category"),
                        F.col("category").alias("to_category"))


def catalog_at_days(spark: SparkSession, tables_dir: str, first_day: str, last_day: str) -> DataFrame:
    """Live products at the end of each day, as ``day`` plus state columns."""
    cut = cutoffs_array(day_ends(first_day, last_day))
    live = live_at_cutoffs(product_history(spark, tables_dir), cut)
    return live.select(F.date_sub(F.to_date("as_of"), 1).alias("day"), "product_id", "version",
                       "category", "price_cents", "in_stock")


def catalog_daily_state(spark: SparkSession, tables_dir: str, first_day: str | None = None,
                        last_day: str | None = None, out: str | None = None) -> DataFrame:
    """Materialise the catalog at the end of every day into a day-partitioned table."""
    first_day = first_day or param(spark, "first_day", FIRST_DAY)
    last_day = last_day or param(spark, "last_day", LAST_DAY)
    out = out or job_dir(spark, "catalog_daily_state", tables_dir, first_day, last_day)
    days = catalog_at_days(spark, tables_dir, first_day, last_day)
    (days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(out))
    return spark.read.parquet(out).select("day", "product_id", "version", "category",
                                          "price_cents", "in_stock")


def feed_catalog_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed export, products whose feed price or stock disagrees with the changelog."""
    feed = inputs.catalog_snapshots(spark, tables_dir).select(
        "snapshot_date", "product_id", F.col("price_cents").alias("feed_price_cents"),
        F.col("in_stock").alias("feed_in_stock"), F.lit(True).alias("_in_feed"))
    dates = feed.select("snapshot_date").distinct()
    # Cutoffs are the export days at 00:00 UTC; the list of export days is
    # one row per export, gathered as an array by a scalar subquery.
    cutoffs = dates.select(F.sort_array(F.collect_list(F.col("snapshot_date").cast("timestamp")))).scalar()
    history = product_history(spark, tables_dir).withColumn("_cutoffs", cutoffs)
    live = live_at_cutoffs(history, F.col("_cutoffs")).select(
        F.to_date("as_of").alias("snapshot_date"), "product_id",
        F.col("price_cents").alias("catalog_price_cents"),
        F.col("in_stock").alias("catalog_in_stock"), F.lit(True).alias("_in_catalog"))
    both = feed.join(live, ["snapshot_date", "product_id"], "full_outer")
    in_feed = F.col("_in_feed").isNotNull()
    in_cat = F.col("_in_catalog").isNotNull()
    side = (F.when(in_feed & in_cat, F.lit("both")).when(in_feed, F.lit("feed_only"))
            .otherwise(F.lit("catalog_only")))
    differs = (~F.col("feed_price_cents").eqNullSafe(F.col("catalog_price_cents"))
               | ~F.col("feed_in_stock").eqNullSafe(F.col("catalog_in_stock")))
    return (both.withColumn("side", side)
            .filter((F.col("side") != F.lit("both")) | differs)
            .select("snapshot_date", "product_id", "side", "feed_price_cents",
                    "catalog_price_cents", "feed_in_stock", "catalog_in_stock"))


def feed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product-change rows from the sequence of feed exports.

    The first export gives an upsert per product; each later export is diffed
    against the previous one (with deletes). ``version`` counts a product's
    emitted changes from 1.
    """
    feed = inputs.catalog_snapshots(spark, tables_dir).select("snapshot_date", "product_id",
                                                              *FEED_VALUES)
    dates = feed.select("snapshot_date").distinct()
    # Exports are few (one per week); number them in date order.
    seq = dates.select("snapshot_date",
                       F.row_number().over(Window.orderBy("snapshot_date")).alias("_n"))
    seq = bounded_broadcast(seq, MAX_EXPORTS)
    numbered = feed.join(seq, "snapshot_date")
    prev = numbered.select(*[F.col(c).alias(f"_old_{c}") for c in ["product_id"] + FEED_VALUES],
                           (F.col("_n") + 1).alias("_n"))
    cur = numbered.select("product_id", *FEED_VALUES, "_n")
    joined = (cur.join(prev, (cur["_n"] == prev["_n"]) & (cur["product_id"] == prev["_old_product_id"]),
                       "full_outer")
              .select(F.coalesce(cur["_n"], prev["_n"]).alias("_n"),
                      F.coalesce(cur["product_id"], prev["_old_product_id"]).alias("product_id"),
                      cur["product_id"].isNotNull().alias("_in_new"),
                      prev["_old_product_id"].isNotNull().alias("_in_old"),
                      *[cur[c] for c in FEED_VALUES],
                      *[prev[f"_old_{c}"] for c in FEED_VALUES]))
    # The inner join drops the step after the last export.
    joined = joined.join(seq.select("_n", F.col("snapshot_date").alias("_date")), "_n")
    differs = F.lit(False)
    for c in FEED_VALUES:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    op = (F.when(F.col("_in_new") & (~F.col("_in_old") | differs), F.lit("upsert"))
          .when(~F.col("_in_new") & F.col("_in_old"), F.lit("delete")))
    changes = joined.withColumn("op", op).filter(F.col("op").isNotNull())
    keep = F.col("op") == F.lit("upsert")
    changes = changes.select(
        "product_id", F.col("_date").cast("timestamp").alias("change_time"), "op",
        *[F.when(keep, F.col(c)).alias(c) for c in ["category", "brand", "title", "price_cents",
                                                     "in_stock", "sku", "currency"]])
    version = F.row_number().over(Window.partitionBy("product_id").orderBy("change_time"))
    return changes.withColumn("version", version.cast("bigint"))


def feed_to_changelog(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Publish feed-derived product changes as keyed JSON records; return the rows."""
    from basketflow.sources.records import read_records, write_records
    out = out or job_dir(spark, "feed_to_changelog", tables_dir)
    rows = feed_changes(spark, tables_dir)
    payload = ["product_id", "version", "change_time", "op", "category", "brand", "title",
               "price_cents", "currency", "in_stock"]
    write_records(rows.select(*payload), key="product_id", sink=out, batch_tag="feed")
    schema = ("product_id BIGINT, version BIGINT, change_time STRING, op STRING, category STRING, "
              "brand STRING, title STRING, price_cents BIGINT, currency STRING, in_stock BOOLEAN")
    back = read_records(spark, out, schema)
    return back.select("product_id", "version",
                       F.to_timestamp("change_time").alias("change_time"), "op", "category",
                       "brand", "title", "price_cents", "in_stock")
