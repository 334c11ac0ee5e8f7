"""Engagement signals: popularity, affinity, per-user state and purchases."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.times import cutoffs_array

PURCHASE = "purchase"


def cumulative_at_cutoffs(rows: DataFrame, time_col: str, cutoffs: Column,
                          keys: Sequence[str], sums: dict[str, Column], spread: bool = True) -> DataFrame:
    """Sums over rows strictly before each cutoff, per key, for many cutoffs.

    Rows are first summed per key and *cutoff bucket* (how many cutoffs lie at
    or before the row's time). A running sum gives the totals, each of which
    holds until the key's next bucket. So all shuffles grow with the sums that
    change, and not with the number of cutoffs. Output: ``as_of``, keys, one
    column per entry of ``sums``. Without ``spread``, ``as_of`` is the array of
    the cutoffs at which the totals hold.
    """
    keys = list(keys)
    n = F.size(cutoffs)
    bucket = F.size(F.filter(cutoffs, lambda c: c <= F.col(time_col)))
    pre = (rows.withColumn("_bucket", bucket)
           .filter(F.col("_bucket") < n)
           .groupBy(*keys, "_bucket").agg(*[expr.alias(name) for name, expr in sums.items()]))
    own = Window.partitionBy(*keys).orderBy("_bucket")
    held = F.coalesce(F.lead("_bucket").over(own), n) - F.col("_bucket")
    totals = pre.select("_bucket", held.alias("_held"), *keys, *[F.sum(name).over(own).alias(name) for name in sums])
    as_of = F.slice(cutoffs, F.col("_bucket") + F.lit(1), F.col("_held"))
    return totals.select((F.explode(as_of) if spread else as_of).alias("as_of"), *keys, *sums)


def product_popularity(weighted_clicks: DataFrame) -> DataFrame:
    """Per product: summed weight, distinct users, purchases.

    The distinct count is planned as a two-level aggregate (product, user)
    then product, both partially aggregated map-side, so a product clicked by
    every shopper is never gathered into one task.
    """
    return (weighted_clicks.filter(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(F.sum("weight").cast("bigint").alias("popularity"),
                 F.count_distinct("user_id").alias("users"),
                 F.count_if(F.col("action") == F.lit(PURCHASE)).alias("purchases")))


def category_affinity(enriched_weighted: DataFrame) -> DataFrame:
    """Per user and category in force at event time: summed weight.

    Clicks whose version in force is null are skipped; a live version with a
    null category forms its own group.
    """
    return (enriched_weighted.filter(F.col("version").isNotNull())
            .groupBy("user_id", "category").agg(F.sum("weight").cast("bigint").alias("affinity")))


def _hourly_weights(weighted_clicks: DataFrame, step: str) -> DataFrame:
    """One row per (step, product, user), so that what follows grows with these and not with the clicks."""
    return (weighted_clicks.filter(F.col("product_id").isNotNull())
            .groupBy(F.window("event_time", step).start.alias("_step"), "product_id", "user_id")
            .agg(F.sum("weight").alias("_w")))


def windowed_popularity(weighted_clicks: DataFrame, size: str) -> DataFrame:
    """Popularity per event-time window of ``size``, one after the other."""
    return (_hourly_weights(weighted_clicks, size).groupBy("_step", "product_id")
            .agg(F.sum("_w").cast("bigint").alias("popularity"), F.count("user_id").alias("users"))
            .select(F.col("_step").alias("window_start"), (F.col("_step") + F.expr(f"interval {size}")).alias("window_end"),
                    "product_id", "popularity", "users"))


def sliding_popularity(weighted_clicks: DataFrame, hours: int) -> DataFrame:
    """Popularity per window of ``hours`` hours, advancing by one hour.

    Only what changes from window to window is summed: an hour's weight enters
    with the first window that holds it and leaves after the last. A user
    counts from the first window with one of their hours to the last before a
    gap. Running sums of the changes give each window's figures, and only
    finished rows are written out hour by hour.
    """
    hour = lambda count: F.make_dt_interval(hours=F.lit(count))
    clicks = _hourly_weights(weighted_clicks, "1 hour")
    own = Window.partitionBy("product_id", "user_id").orderBy("_step")
    begins = F.coalesce(F.col("_step") - F.lag("_step").over(own) >= hour(hours), F.lit(True)).cast("bigint")
    ends = F.coalesce(F.lead("_step").over(own) - F.col("_step") >= hour(hours), F.lit(True)).cast("bigint")
    changes = clicks.withColumns({"_begins": begins, "_ends": ends}).select("product_id", F.inline(F.array(
        F.struct((F.col("_step") - hour(hours - 1)).alias("_from"), F.col("_w").alias("_weight"), F.col("_begins").alias("_users")),
        F.struct((F.col("_step") + hour(1)).alias("_from"), (-F.col("_w")).alias("_weight"), (-F.col("_ends")).alias("_users")))))
    changes = changes.groupBy("product_id", "_from").agg(F.sum("_weight").alias("_weight"), F.sum("_users").alias("_users"))
    # A product has one row an hour at most.
    times = Window.partitionBy("product_id").orderBy("_from")
    spans = changes.select("product_id", "_from", (F.lead("_from").over(times) - hour(1)).alias("_last"),
                           F.sum("_weight").over(times).cast("bigint").alias("popularity"), F.sum("_users").over(times).alias("users"))
    return (spans.filter("users > 0").withColumn("window_start", F.explode(F.sequence("_from", "_last", hour(1))))
            .select("window_start", (F.col("window_start") + hour(hours)).alias("window_end"), "product_id", "popularity", "users"))


def user_state(clicks: DataFrame) -> DataFrame:
    """Per user: events, purchases, last activity time, last product touched."""
    last_key = F.when(F.col("product_id").isNotNull(), F.struct("event_time", "event_id"))
    return (clicks.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("action") == F.lit(PURCHASE)).alias("purchases"),
                 F.max("event_time").alias("last_time"),
                 F.max_by("product_id", last_key).alias("last_product_id")))


def user_purchases(clicks: DataFrame) -> DataFrame:
    """Per user and product bought: count, first and last time, spend."""
    return (clicks.filter((F.col("action") == F.lit(PURCHASE)) & F.col("product_id").isNotNull())
            .groupBy("user_id", "product_id")
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.min("event_time").alias("first_purchase"),
                 F.max("event_time").alias("last_purchase"),
                 F.sum("value").alias("spend")))


def top_per_group(rows: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                  rank_name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per group by ``order`` and number them from 1.

    ``row_number() <= k`` plans as a window group limit, applied map-side
    before the shuffle, so a huge group sends only ``k`` rows per task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (rows.withColumn(rank_name, F.row_number().over(w).cast("bigint"))
            .filter(F.col(rank_name) <= k))


def decayed_at_cutoffs(rows: DataFrame, cutoffs: Sequence[datetime], keys: Sequence[str], half_life: timedelta) -> DataFrame:
    """Per key and cutoff, the weight of all earlier rows, halved with every ``half_life`` of age: ``as_of``, keys, ``affinity``.

    A row only counts towards the first cutoff after it. From there the sum is
    carried from cutoff to cutoff and decays as a whole, so old rows are never
    read again. A key's rows begin with its first cutoff and never end.
    """
    cutoffs = sorted(cutoffs)
    times = cutoffs_array(cutoffs)
    half = half_life / timedelta(microseconds=1)
    first = F.size(F.filter(times, lambda cutoff: cutoff <= F.col("event_time")))
    dated = rows.withColumn("_first", first).filter(F.col("_first") < len(cutoffs))
    age = F.unix_micros(F.element_at(times, F.col("_first") + 1)) - F.unix_micros("event_time")
    sums = dated.groupBy(*keys, "_first").agg(F.sum(F.col("weight") * F.pow(F.lit(2.0), -age / half)).alias("_sum"))
    new = F.map_from_entries(F.collect_list(F.struct("_first", "_sum")))
    keeps = F.array(*[F.lit(0.5 ** ((b - a) / half_life)) for a, b in zip([cutoffs[0], *cutoffs], cutoffs)])

    def carry(sofar: Column, place: Column) -> Column:
        last = F.coalesce(F.try_element_at(sofar, F.lit(-1)), F.lit(0.0))
        added = F.coalesce(F.try_element_at(F.col("_new"), place), F.lit(0.0))
        return F.concat(sofar, F.array(last * F.element_at(keeps, place + 1) + added))

    carried = F.aggregate(F.sequence(F.lit(0), F.lit(len(cutoffs) - 1)), F.array().cast("array<double>"), carry)
    per_key = sums.groupBy(*keys).agg(new.alias("_new"), F.min("_first").alias("_start")).withColumn("_values", carried)
    return (per_key.select(*keys, "_start", F.posexplode("_values").alias("_place", "affinity")).filter("_place >= _start")
            .select(F.element_at(times, F.col("_place") + 1).alias("as_of"), *keys, "affinity"))
