"""Clickstream jobs: sessions, engagement, cohorts, traffic and audits of clicks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.text import normalize_term
from basketflow.functions.times import seconds_between, ts_lit, week_monday
from basketflow.operators.clicks import weighted
from basketflow.operators.dedupe import mark_redeliveries
from basketflow.operators.joins import bounded_broadcast
from basketflow.operators.pairs import basket_pairs
from basketflow.operators.sessions import (assign_sessions, sessionize as sessions_of,
                                          summarize_sessions)
from basketflow.operators.signals import (product_popularity as popularity_of, top_per_group,
                                          user_purchases as purchases_of, user_state as state_of,
                                          sliding_popularity, windowed_popularity)
from basketflow.plans import inputs
from basketflow.plans.params import AS_OF, LATE_DELAY_SECONDS, param
from basketflow.session import job_dir

# A topic has at most this many partitions; start offsets per partition are broadcast.
MAX_TOPIC_PARTITIONS = 100_000

DEDUPED_COLUMNS = ["event_id", "event_time", "user_id", "product_id", "action", "value",
                   "topic_partition", "record_offset"]


def dedupe_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid click events, one per event_id (first copy by arrival), action as sent."""
    return inputs.click_events(spark, tables_dir).select(*DEDUPED_COLUMNS)


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shopper sessions split at gaps over 30 minutes."""
    return sessions_of(inputs.clicks(spark, tables_dir)).select(
        "user_id", "session_start", "last_event", "events", "purchases", "products")


def sessionize_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per shopper and device, for cross-device journeys.

    The same 30-minute gap rule as ``sessionize``, applied to each shopper's
    events on one device; ``devices`` then counts how many devices the
    shopper used in sessions that started that UTC day, so journeys that
    hop devices stand out. Events without a device form their own group.
    """
    clicks = inputs.clicks(spark, tables_dir).select(
        "user_id", "event_time", "event_id", "action", "product_id",
        F.coalesce("device", F.lit("")).alias("_device"), F.col("device").isNull().alias("_no_device"))
    keys = ["user_id", "_device", "_no_device"]
    sessions = (summarize_sessions(assign_sessions(clicks, keys=keys), keys)
                .withColumn("_day", F.to_date("session_start")))
    per_day = (sessions.groupBy("user_id", "_day")
               .agg(F.count_distinct("_device", "_no_device").alias("devices")))
    return (sessions.join(per_day, ["user_id", "_day"])
            .select("user_id", F.when(~F.col("_no_device"), F.col("_device")).alias("device"),
                    "session_start", "last_event", "events", "purchases", "products", "devices"))


def session_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of session start: sessions, bounces, mean size and length, converting."""
    s = sessions_of(inputs.clicks(spark, tables_dir))
    duration = seconds_between(F.col("last_event"), F.col("session_start"))
    return (s.groupBy(F.to_date("session_start").alias("day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count_if(F.col("events") == 1).alias("bounces"),
                 F.avg(F.col("events").cast("double")).alias("avg_events"),
                 F.avg(duration).alias("avg_duration_seconds"),
                 F.count_if(F.col("purchases") > 0).alias("converting")))


def approx_session_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per day: exact session count and approximate duration and size percentiles."""
    s = sessions_of(inputs.clicks(spark, tables_dir))
    duration = seconds_between(F.col("last_event"), F.col("session_start"))
    levels = F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99))
    q = (s.groupBy(F.to_date("session_start").alias("day"))
         .agg(F.count(F.lit(1)).alias("sessions"),
              F.percentile_approx(duration, levels, accuracy).alias("_d"),
              F.percentile_approx("events", levels, accuracy).alias("_e")))
    return q.select("day", "sessions",
                    *[F.col("_d")[i].alias(f"duration_p{p}") for i, p in enumerate((50, 90, 99))],
                    *[F.col("_e")[i].cast("bigint").alias(f"events_p{p}")
                      for i, p in enumerate((50, 90, 99))])


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per session and product: items added to the cart but not bought in that session."""
    ev = inputs.clicks(spark, tables_dir).select("user_id", "event_time", "event_id", "action",
                                                 "product_id")
    tagged = assign_sessions(ev).filter(F.col("product_id").isNotNull())
    adds = F.col("action") == F.lit("add_to_cart")
    return (tagged.groupBy("user_id", "session_start", "product_id")
            .agg(F.count_if(adds).alias("adds"),
                 F.count_if(F.col("action") == F.lit("purchase")).alias("_bought"),
                 F.max(F.when(adds, F.col("event_time"))).alias("last_add"))
            .filter((F.col("adds") > 0) & (F.col("_bought") == 0))
            .select("user_id", "session_start", "product_id", "adds", "last_add"))


def co_viewed_products(spark: SparkSession, tables_dir: str, max_products: int = 50,
                       min_sessions: int = 2) -> DataFrame:
    """Product pairs viewed or clicked in the same session, over distinct sessions."""
    ev = inputs.clicks(spark, tables_dir).select("user_id", "event_time", "event_id", "action",
                                                 "product_id")
    tagged = assign_sessions(ev).filter(F.col("action").isin("view", "click"))
    pairs = basket_pairs(tagged, ["user_id", "session_start"], "product_id", max_products)
    return (pairs.groupBy(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users"))
            .filter(F.col("sessions") >= min_sessions))


def user_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shopper: events, purchases, last activity and last product."""
    return state_of(inputs.clicks(spark, tables_dir)).select(
        "user_id", "events", "purchases", "last_time", "last_product_id")


def user_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products each shopper bought, with first and last purchase and spend."""
    return purchases_of(inputs.clicks(spark, tables_dir)).select(
        "user_id", "product_id", "purchases", "first_purchase", "last_purchase", "spend")


def top_engaged_products(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Each shopper's k most engaged products by weighted actions."""
    w = weighted(inputs.clicks(spark, tables_dir)).filter(F.col("product_id").isNotNull())
    per = w.groupBy("user_id", "product_id").agg(F.sum("weight").cast("bigint").alias("weight"))
    return top_per_group(per, ["user_id"], [F.col("weight").desc(), F.col("product_id").asc()],
                         k).select("user_id", "rank", "product_id", "weight")


def user_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each shopper's first event, its device and week, and whether they signed up."""
    c = inputs.clicks(spark, tables_dir)
    first = F.min(F.struct("event_time", "event_id", "device")).alias("_first")
    return (c.groupBy("user_id")
            .agg(first, F.max(F.col("action") == F.lit("signup")).alias("signed_up"))
            .select("user_id", F.col("_first.event_time").alias("first_seen"),
                    F.col("_first.device").alias("first_device"),
                    week_monday(F.col("_first.event_time")).alias("cohort_week"), "signed_up"))


def _cohort_weeks(active: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Every cohort's weeks from its first to the last with any activity, and its number of shoppers."""
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_week = active.select(F.max("week")).scalar()
    return (sizes.withColumn("_last", last_week)
            .withColumn("week_offset", F.explode(F.sequence(
                F.lit(0), (F.datediff("_last", "cohort_week") / 7).cast("int"))))
            .drop("_last"))


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each weekly cohort active in each following week."""
    c = inputs.clicks(spark, tables_dir).select("user_id", "event_time")
    active = c.select("user_id", week_monday(F.col("event_time")).alias("week")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    grid = _cohort_weeks(active, cohorts)
    counts = (active.join(cohorts, "user_id")
              .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active")))
    return (grid.join(counts, ["cohort_week", "week_offset"], "left")
            .select("cohort_week", "week_offset", "cohort_size",
                    F.coalesce("active", F.lit(0)).cast("bigint").alias("active"),
                    (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention")))


def cohort_spend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each first-week cohort has spent by each week since, in all and per shopper.

    The cohort's size counts shoppers who never bought too, and weeks without
    purchases have a row, so the curves of cohorts can be laid side by side.
    """
    c = inputs.clicks(spark, tables_dir).select("user_id", "event_time", "action", "value")
    paid = F.when(F.col("action") == F.lit("purchase"), F.col("value"))
    active = (c.groupBy("user_id", week_monday(F.col("event_time")).alias("week"))
              .agg(F.sum(paid).alias("paid")))
    cohorts = active.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    spent = (active.filter(F.col("paid").isNotNull()).join(cohorts, "user_id")
             .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
             .groupBy("cohort_week", "week_offset").agg(F.sum("paid").alias("paid")))
    so_far = Window.partitionBy("cohort_week").orderBy("week_offset").rowsBetween(Window.unboundedPreceding, 0)
    return (_cohort_weeks(active, cohorts).join(spent, ["cohort_week", "week_offset"], "left")
            .withColumn("spend", F.coalesce("paid", F.lit(0.0)))
            .withColumn("cumulative_spend", F.sum("spend").over(so_far))
            .select("cohort_week", "week_offset", "cohort_size", "spend", "cumulative_spend",
                    (F.col("cumulative_spend") / F.col("cohort_size")).alias("spend_per_shopper")))


def time_to_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each buyer: first activity, first purchase, the delay and events before it."""
    c = inputs.clicks(spark, tables_dir).select("user_id", "event_time", "event_id", "action")
    firsts = (c.groupBy("user_id")
              .agg(F.min("event_time").alias("first_seen"),
                   F.min(F.when(F.col("action") == F.lit("purchase"),
                                F.struct("event_time", "event_id"))).alias("_fp"))
              .filter(F.col("_fp").isNotNull()))
    before = F.struct("event_time", "event_id") < F.col("_fp")
    counted = (c.join(firsts.select("user_id", "_fp"), "user_id")
               .groupBy("user_id").agg(F.count_if(before).alias("events_before")))
    return (firsts.join(counted, "user_id")
            .select("user_id", "first_seen", F.col("_fp.event_time").alias("first_purchase"),
                    seconds_between(F.col("_fp.event_time"), F.col("first_seen"))
                    .alias("seconds_to_purchase"), "events_before"))


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and device: distinct shoppers, events and buyers."""
    c = inputs.clicks(spark, tables_dir)
    return (c.groupBy(F.to_date("event_time").alias("day"), "device")
            .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("events"),
                 F.count_distinct(F.when(F.col("action") == F.lit("purchase"), F.col("user_id")))
                 .alias("buyers")))


def hourly_event_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour and normalised action: events and summed value."""
    c = inputs.clicks(spark, tables_dir)
    return (c.groupBy(F.date_trunc("hour", "event_time").alias("hour"), "action")
            .agg(F.count(F.lit(1)).alias("events"), F.sum("value").alias("value_sum")))


def error_rate_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC hour and device: events, errors, error share and users hitting errors."""
    c = inputs.clicks(spark, tables_dir)
    err = F.col("action") == F.lit("error")
    return (c.groupBy(F.date_trunc("hour", "event_time").alias("hour"), "device")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(err).alias("errors"),
                 F.count_distinct(F.when(err, F.col("user_id"))).alias("users_with_error"))
            .withColumn("error_rate", F.col("errors") / F.col("events"))
            .select("hour", "device", "events", "errors", "error_rate", "users_with_error"))


def search_terms_top(spark: SparkSession, tables_dir: str, top: int = 50) -> DataFrame:
    """Per UTC day, the most frequent normalised search terms."""
    c = inputs.clicks(spark, tables_dir, extra=("query",))
    terms = (c.filter((F.col("action") == F.lit("search")) & F.col("query").isNotNull())
             .select(F.to_date("event_time").alias("day"), "user_id",
                     normalize_term(F.col("query")).alias("term"))
             .filter(F.col("term") != F.lit("")))
    counted = terms.groupBy("day", "term").agg(F.count(F.lit(1)).alias("searches"),
                                               F.count_distinct("user_id").alias("users"))
    return top_per_group(counted, ["day"], [F.col("searches").desc(), F.col("term").asc()],
                         top).select("day", "rank", "term", "searches", "users")


def clock_skew_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day and device: events stamped after their arrival time."""
    c = inputs.clicks(spark, tables_dir)
    skewed = F.col("event_time") > F.col("record_time")
    ahead = seconds_between(F.col("event_time"), F.col("record_time"))
    return (c.groupBy(F.to_date("record_time").alias("day"), "device")
            .agg(F.count_if(skewed).alias("skewed"),
                 F.max(F.when(skewed, ahead)).alias("max_ahead_seconds"),
                 F.count(F.lit(1)).alias("events"))
            .filter(F.col("skewed") > 0))


def product_popularity(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Per product: weighted engagement, distinct shoppers and purchases before the cutoff."""
    as_of = as_of or param(spark, "as_of", AS_OF)
    w = weighted(inputs.clicks(spark, tables_dir)).filter(F.col("event_time") < ts_lit(as_of))
    return popularity_of(w).select("product_id", "popularity", "users", "purchases")


def product_popularity_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product popularity per tumbling UTC hour."""
    return windowed_popularity(weighted(inputs.clicks(spark, tables_dir)), "1 hour")


def product_popularity_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product popularity over 24-hour windows sliding by one hour."""
    return sliding_popularity(weighted(inputs.clicks(spark, tables_dir)), hours=24)


def trending_products(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """Per day, the products whose popularity grew most since the previous day."""
    w = weighted(inputs.clicks(spark, tables_dir)).filter(F.col("product_id").isNotNull())
    daily = (w.groupBy(F.to_date("event_time").alias("day"), "product_id")
             .agg(F.sum("weight").cast("bigint").alias("popularity")))
    first_day = daily.select(F.min("day")).scalar()
    prev = daily.select(F.date_add("day", 1).alias("day"), "product_id",
                        F.col("popularity").alias("previous"))
    grown = (daily.join(prev, ["day", "product_id"], "left")
             .withColumn("previous", F.coalesce("previous", F.lit(0)).cast("bigint"))
             .withColumn("growth", F.col("popularity") - F.col("previous"))
             .filter((F.col("growth") > 0) & (F.col("day") > first_day)))
    return top_per_group(grown, ["day"], [F.col("growth").desc(), F.col("popularity").desc(),
                                          F.col("product_id").asc()], top).select(
        "day", "rank", "product_id", "popularity", "previous", "growth")


def approx_product_reach(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per day and product: exact events and approximate distinct shoppers.

    Shoppers are counted in HyperLogLog sketches with about ``rsd`` relative
    error. A sketch is a short list while a product has few shoppers, as most
    have on most days, so a task's memory doesn't grow with the catalog.
    """
    c = inputs.clicks(spark, tables_dir).filter(F.col("product_id").isNotNull())
    buckets = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    return (c.groupBy(F.to_date("event_time").alias("day"), "product_id")
            .agg(F.count(F.lit(1)).alias("events"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(buckets))).alias("approx_users")))


def newest_per_batch(clicks: DataFrame) -> DataFrame:
    """The largest event time of each landing batch, as ``max_time``."""
    return clicks.groupBy("batch_id").agg(F.max("event_time").alias("max_time"))


def flag_late(clicks: DataFrame, delay_seconds: int = LATE_DELAY_SECONDS, newest: DataFrame | None = None) -> DataFrame:
    """Clicks below their batch's mark, with the mark and the lateness in seconds.

    A batch's mark lies ``delay_seconds`` before the largest event time of all
    earlier batches. ``newest`` may hold the largest times, also of batches
    that aren't in ``clicks``; with one row per batch, the running maximum is a
    window over a small table.
    """
    newest = newest_per_batch(clicks) if newest is None else newest
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    marks = newest.select("batch_id", (F.max("max_time").over(earlier) - F.make_dt_interval(secs=F.lit(delay_seconds))).alias("mark"))
    late = clicks.join(marks, "batch_id").filter(F.col("event_time") < F.col("mark"))
    lateness = seconds_between(F.col("mark"), F.col("event_time")) + F.lit(float(delay_seconds))
    return late.select("event_id", "batch_id", "event_time", "mark",
                       lateness.alias("lateness_seconds"))


def late_events(spark: SparkSession, tables_dir: str, delay_seconds: int | None = None,
                out: str | None = None) -> DataFrame:
    """Flag clicks that arrived behind the lateness mark; write them to an audit table."""
    delay = delay_seconds or param(spark, "late_delay_seconds", LATE_DELAY_SECONDS)
    out = out or job_dir(spark, "late_events", tables_dir, str(delay))
    flag_late(inputs.clicks(spark, tables_dir), delay).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing batch: valid records, redeliveries and the longest redelivery delay."""
    valid = inputs.valid_click_records(spark, tables_dir).select(
        "event_id", "batch_id", "record_time", "topic_partition", "record_offset")
    marked = mark_redeliveries(valid, ["event_id"])
    delay = seconds_between(F.col("record_time"), F.col("first_time"))
    return (marked.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if("is_redelivery").alias("redelivered"),
                 F.coalesce(F.max(F.when(F.col("is_redelivery"), delay)), F.lit(0.0))
                 .alias("max_delay_seconds")))


def first_offsets_since(records: DataFrame, since) -> DataFrame:
    """Per topic partition, the first offset whose arrival is at or after ``since``."""
    return (records.filter(F.col("record_time") >= since).groupBy("topic_partition")
            .agg(F.min("record_offset").alias("start_offset")))


def replay_from(records: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after each partition's start offset (partitions not listed start at 0).

    ``starts`` holds one row per partition, a parameter table bounded by the
    topic's partition count, and is broadcast once that bound is checked.
    """
    joined = records.join(bounded_broadcast(starts, MAX_TOPIC_PARTITIONS), "topic_partition", "left")
    return joined.filter(F.col("record_offset") >= F.coalesce("start_offset", F.lit(0))).drop(
        "start_offset")


def replay_click_range(spark: SparkSession, tables_dir: str, starts: dict | None = None,
                       since: str = "2026-03-15T00:00:00Z") -> DataFrame:
    """Re-decode the click topic from start offsets per partition, for backfill.

    ``starts`` maps partition to start offset; without it, each partition
    restarts at its first record arriving at or after ``since``.
    Deduplication covers only the replayed records.
    """
    from basketflow.functions.payload import CLICK_PAYLOAD, decode
    from basketflow.operators.clicks import dedupe_events, land_clicks
    from basketflow.operators.validate import valid_rows
    from basketflow.session import configure
    from basketflow.sources.topics import read_topic
    configure(spark)
    records = read_topic(spark, tables_dir, "clickstream")
    if starts is None:
        start_rows = first_offsets_since(records, ts_lit(since))
    else:
        start_rows = spark.createDataFrame([(int(p), int(o)) for p, o in starts.items()],
                                           "topic_partition INT, start_offset BIGINT")
    replayed = replay_from(records, start_rows)
    events = land_clicks(dedupe_events(valid_rows(decode(replayed, CLICK_PAYLOAD))))
    return events.select(*DEDUPED_COLUMNS)
