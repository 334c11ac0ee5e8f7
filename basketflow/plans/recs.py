"""Recommendation jobs: pools, promotion matches, ranked lists and their records."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketflow.functions.times import cutoffs_array, day_ends, parse_instant, ts_lit
from basketflow.operators.asof import enrich_asof
from basketflow.operators.changelog import live_at_cutoffs, version_history
from basketflow.operators.clicks import weighted
from basketflow.operators.promos import (match_best_rule, rule_history, rule_windows,
                                         same_priority_conflicts, rule_state)
from basketflow.operators.recommend import boosted_offers, candidate_pool, rank_for_users
from basketflow.operators.signals import cumulative_at_cutoffs, top_per_group
from basketflow.operators.taste import best_products, learn_tastes
from basketflow.plans import inputs
from basketflow.plans.params import AS_OF, FIRST_DAY, K, LAST_DAY, POOL, TASTE_AS_OF, TASTE_K, param
from basketflow.session import job_dir, materialize
from basketflow.sources.records import read_records, write_records

RECOMMENDATION_COLUMNS = ["user_id", "as_of", "slot", "product_id", "score", "rule_id"]
# What ranking needs to know of a product.
OFFERED_COLUMNS = ["product_id", "version", "change_time", "op", "category", "price_cents", "in_stock"]
ITEMS_SCHEMA = "ARRAY<STRUCT<slot:BIGINT,product_id:BIGINT,score:BIGINT,rule_id:BIGINT>>"


class Signals:
    """The shared inputs of every recommendation computation over a set of cutoffs."""

    def __init__(self, spark: SparkSession, tables_dir: str, cutoffs: list):
        self._build(inputs.engagements(spark, tables_dir), inputs.product_changes(spark, tables_dir, OFFERED_COLUMNS),
                    inputs.promo_changes(spark, tables_dir), cutoffs_array(cutoffs))

    @classmethod
    def from_frames(cls, clicks: DataFrame, product_changes: DataFrame, promo_changes: DataFrame,
                    cutoffs: Column) -> "Signals":
        """Signals over given clicks and changelogs (for example landed tables)."""
        sig = cls.__new__(cls)
        sig._build(clicks, product_changes, promo_changes, cutoffs)
        return sig

    def _build(self, clicks: DataFrame, product_changes: DataFrame, promo_changes: DataFrame,
               cutoffs: Column) -> None:
        self.cutoffs = cutoffs
        self.users = None  # with a table of users, only these get recommendations
        self.clicks = clicks.select(*inputs.ENGAGEMENT_COLUMNS)
        self.weighted = weighted(self.clicks)
        self.history = version_history(product_changes, "product_id")
        self.rules = rule_windows(rule_history(promo_changes))

    def popularity(self) -> DataFrame:
        rows = self.weighted.filter(F.col("product_id").isNotNull())
        return cumulative_at_cutoffs(rows, "event_time", self.cutoffs, ["product_id"],
                                     {"popularity": F.sum("weight").cast("bigint")})

    def affinity(self) -> DataFrame:
        """Each shopper's weight per category; ``as_of`` holds all cutoffs with that weight."""
        clicks = self.weighted if self.users is None else self.weighted.join(self.users, "user_id", "left_semi")
        enriched = enrich_asof(clicks, self.history, fields=("category",))
        rows = enriched.filter(F.col("version").isNotNull())
        return cumulative_at_cutoffs(rows, "event_time", self.cutoffs, ["user_id", "category"],
                                     {"affinity": F.sum("weight").cast("bigint")}, spread=False)

    def live(self) -> DataFrame:
        return live_at_cutoffs(self.history, self.cutoffs).select(
            "as_of", "product_id", "category", "price_cents", "in_stock")

    def pool(self, pool: int) -> DataFrame:
        return candidate_pool(self.live(), self.popularity(), pool)

    def first_purchases(self) -> DataFrame:
        return (self.clicks.filter((F.col("action") == F.lit("purchase"))
                                   & F.col("product_id").isNotNull())
                .groupBy("user_id", "product_id")
                .agg(F.min("event_time").alias("first_purchase")))

    def recommendations(self, k: int, pool: int) -> DataFrame:
        # Popularity, affinity and purchases all read the clicks; decode and clean these once.
        self.clicks = materialize(self.clicks.drop("event_id"))
        self.weighted = weighted(self.clicks)
        # Pools and affinity both read the catalog's history.
        self.history = materialize(self.history.select("product_id", "version", "op", "valid_from", "valid_to",
                                                       "category", "price_cents", "in_stock"))
        offers = boosted_offers(self.pool(pool), self.rules)
        return rank_for_users(self.affinity(), offers, self.first_purchases(), k)


def _as_of(spark, as_of):
    return as_of or param(spark, "as_of", AS_OF)


def candidate_pool_job(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                       pool: int | None = None) -> DataFrame:
    """Per category, the most popular live in-stock products at the cutoff."""
    sig = Signals(spark, tables_dir, [_as_of(spark, as_of)])
    rows = sig.pool(pool or param(spark, "pool", POOL))
    return rows.select("category", "rank", "product_id", "popularity", "price_cents")


def match_promos(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Every live product at the cutoff with the best promotion rule applying then."""
    as_of = _as_of(spark, as_of)
    sig = Signals(spark, tables_dir, [as_of])
    live = sig.live()
    return match_best_rule(live, sig.rules, ts_lit(as_of)).select(
        "product_id", "category", "price_cents", "rule_id", "boost_pct")


def promo_rule_conflicts(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Pairs of rules active at the cutoff that can hit one product with equal priority."""
    state = rule_state(inputs.promo_changes(spark, tables_dir), ts_lit(_as_of(spark, as_of)))
    return same_priority_conflicts(state.filter(F.col("active"))).select(
        "rule_a", "rule_b", "priority", "category_a", "category_b", "winner")


def recommend(spark: SparkSession, tables_dir: str, as_of: str | None = None, k: int | None = None,
              pool: int | None = None) -> DataFrame:
    """Each shopper's top-k boosted, not-yet-bought products at the cutoff."""
    sig = Signals(spark, tables_dir, [_as_of(spark, as_of)])
    return sig.recommendations(k or param(spark, "k", K), pool or param(spark, "pool", POOL)
                               ).select(*RECOMMENDATION_COLUMNS)


def daily_recommendation_backfill(spark: SparkSession, tables_dir: str, first_day: str | None = None,
                                  last_day: str | None = None, k: int | None = None,
                                  pool: int | None = None, signals: Signals | None = None) -> DataFrame:
    """Recommendations as of the end of every day of the period, in one plan.

    Cutoffs are the day ends from ``first_day + 1`` through ``last_day + 1``
    (default 2026-03-02 .. 2026-03-31 00:00 UTC). Every signal is summed once
    per cutoff bucket, not recomputed per cutoff. ``signals`` are those of the
    same cutoffs, for callers that go on with the cleaned clicks.
    """
    first_day = first_day or param(spark, "first_day", FIRST_DAY)
    last_day = last_day or param(spark, "last_day", LAST_DAY)
    sig = signals or Signals(spark, tables_dir, day_ends(first_day, last_day))
    recs = sig.recommendations(k or param(spark, "k", K), pool or param(spark, "pool", POOL))
    return recs.select("as_of", "user_id", "slot", "product_id", "score", "rule_id")


def recommendation_churn(spark: SparkSession, tables_dir: str, first_day: str | None = None,
                         last_day: str | None = None) -> DataFrame:
    """How each shopper's list changed between consecutive daily cutoffs."""
    first_day = first_day or param(spark, "first_day", FIRST_DAY)
    last_day = last_day or param(spark, "last_day", LAST_DAY)
    cuts = day_ends(first_day, last_day)
    recs = daily_recommendation_backfill(spark, tables_dir, first_day, last_day)
    # The lists come by shopper, and so does all that follows: no list is shuffled.
    lists = recs.groupBy("user_id", "as_of").agg(F.collect_set("product_id").alias("items"))
    day, own = F.expr("INTERVAL 1 DAY"), Window.partitionBy("user_id").orderBy("as_of")
    lists = lists.select("user_id", "as_of", "items", F.lag(F.struct("as_of", "items")).over(own).alias("before"),
                         F.lead("as_of").over(own).alias("next"))
    empty = F.array().cast("array<bigint>")
    was = F.when(F.col("before.as_of") + day == F.col("as_of"), F.col("before.items")).otherwise(empty)
    change = lambda at, now, was: F.struct(at.alias("as_of"), F.sort_array(F.array_except(now, was)).alias("added"),
                                           F.sort_array(F.array_except(was, now)).alias("removed"))
    # A list without one on the next day is gone as a whole then.
    ended = F.when(F.col("next").isNull() | (F.col("next") > F.col("as_of") + day), change(F.col("as_of") + day, empty, F.col("items")))
    last_cut = ts_lit(cuts[-1])
    first_cmp = ts_lit(parse_instant(cuts[0]) + timedelta(days=1))
    return (lists.select("user_id", F.inline(F.array_compact(F.array(change(F.col("as_of"), F.col("items"), was), ended))))
            .filter((F.col("as_of") >= first_cmp) & (F.col("as_of") <= last_cut))
            .filter((F.size("added") > 0) | (F.size("removed") > 0))
            .select("as_of", "user_id", "added", "removed"))


def recommendation_hit_rate(spark: SparkSession, tables_dir: str, first_day: str | None = None,
                            last_day: str | None = None) -> DataFrame:
    """Offline evaluation: how many recommended products shoppers engaged with the next day.

    For every daily cutoff of the backfill, each recommended product counts
    as a hit when its shopper viewed, clicked or bought it in the day that
    follows the cutoff (``[as_of, as_of + 1 day)``), and as bought when that
    engagement was a purchase. One row per ``(as_of, slot)`` with the number
    of recommendations, hits, purchases and the hit rate.

    Engagements are first reduced to one row per (day, shopper, product), so
    the join back to the recommendations is an equi-join of two aggregates.
    Both sides read the same cleaned clicks.
    """
    first_day = first_day or param(spark, "first_day", FIRST_DAY)
    last_day = last_day or param(spark, "last_day", LAST_DAY)
    sig = Signals(spark, tables_dir, day_ends(first_day, last_day))
    recs = daily_recommendation_backfill(spark, tables_dir, first_day, last_day, signals=sig)
    engaged = (sig.weighted.filter(F.col("product_id").isNotNull())
               .groupBy(F.date_trunc("day", "event_time").alias("as_of"), "user_id", "product_id")
               .agg(F.max(F.col("action") == F.lit("purchase")).alias("_bought")))
    scored = recs.join(engaged, ["as_of", "user_id", "product_id"], "left")
    return (scored.groupBy("as_of", "slot")
            .agg(F.count(F.lit(1)).alias("recommended"),
                 F.count("_bought").alias("hits"),
                 F.count_if(F.col("_bought")).alias("purchases"))
            .withColumn("hit_rate", F.col("hits") / F.col("recommended"))
            .select("as_of", "slot", "recommended", "hits", "purchases", "hit_rate"))


def recommendation_coverage(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Reach of the recommendations per slot, and the shoppers active before the cutoff."""
    as_of = _as_of(spark, as_of)
    sig = Signals(spark, tables_dir, [as_of])
    recs = sig.recommendations(param(spark, "k", K), param(spark, "pool", POOL))
    active = (sig.clicks.filter(F.col("event_time") < ts_lit(as_of))
              .select(F.count_distinct("user_id").alias("active_users")))
    return (recs.groupBy("slot")
            .agg(F.count_distinct("user_id").alias("users"),
                 F.count_distinct("product_id").alias("products"),
                 F.count(F.col("rule_id")).alias("promoted"),
                 F.avg(F.col("score").cast("double")).alias("avg_score"))
            .withColumn("active_users", active.scalar()))


def _batch_tag(as_of: str) -> str:
    return parse_instant(as_of).strftime("%Y%m%dT%H%M%S%fZ")


def publish_recommendations(recs: DataFrame, sink: str, as_of: str) -> None:
    """Write one keyed record per ``(user_id, as_of)``, items in slot order.

    The batch is tagged by the cutoff, so publishing the same cutoff again
    replaces its records instead of adding to them.
    """
    item = F.struct("slot", "product_id", "score", "rule_id")
    lists = (recs.groupBy("user_id", "as_of")
             .agg(F.sort_array(F.collect_list(item)).alias("items")))
    write_records(lists.select("user_id", "as_of", "items"), key="user_id", sink=sink,
                  batch_tag=_batch_tag(as_of))


def read_published(spark: SparkSession, sink: str) -> DataFrame:
    schema = f"user_id BIGINT, as_of TIMESTAMP, items {ITEMS_SCHEMA}"
    return read_records(spark, sink, schema).select("user_id", "as_of", "items")


def write_recommendation_records(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                                 sink: str | None = None) -> DataFrame:
    """Publish the recommendations as keyed JSON records and read them back."""
    as_of = _as_of(spark, as_of)
    sink = sink or job_dir(spark, "recommendation_records", tables_dir)
    recs = recommend(spark, tables_dir, as_of)
    publish_recommendations(recs, sink, as_of)
    return read_published(spark, sink)


def batch_recommendations(spark: SparkSession, tables_dir: str, as_of: str | None = None,
                          k: int | None = None, pool: int | None = None,
                          root: str | None = None) -> DataFrame:
    """End-to-end: land and clean the three topics, rank, publish keyed records.

    Landing quarantines bad records of every topic; the recommendation runs
    over the landed tables; records are published under the cutoff's batch
    tag, so a rerun with the same cutoff adds nothing. Returns the published
    records read back.
    """
    from basketflow.plans import streams
    as_of = _as_of(spark, as_of)
    root = root or job_dir(spark, "batch_recommendations", tables_dir)
    landed_clicks = streams.ingest_clickstream(spark, tables_dir, f"{root}/clicks")
    landed_products = streams.ingest_product_changes(spark, tables_dir, f"{root}/products")
    landed_rules = streams.ingest_promo_rules(spark, tables_dir, f"{root}/rules")
    sig = Signals.from_frames(landed_clicks, landed_products, landed_rules, cutoffs_array([as_of]))
    recs = sig.recommendations(k or param(spark, "k", K), pool or param(spark, "pool", POOL))
    publish_recommendations(recs, f"{root}/records", as_of)
    return read_published(spark, f"{root}/records").filter(F.col("as_of") == ts_lit(as_of))


def collaborative_recommendations(spark: SparkSession, tables_dir: str, as_of: str | None = None, k: int | None = None) -> DataFrame:
    """Ten products for each shopper, of any category, learnt from everyone's engagement before the cutoff."""
    before = ts_lit(as_of or param(spark, "taste_as_of", TASTE_AS_OF))
    clicks = weighted(inputs.clicks(spark, tables_dir)).filter((F.col("event_time") < before) & F.col("product_id").isNotNull())
    weights = materialize(clicks.groupBy("user_id", "product_id").agg(
        F.sum("weight").alias("weight"), F.bool_or(F.col("action") == "purchase").alias("bought")))
    if weights.isEmpty():
        return spark.createDataFrame([], "user_id BIGINT, slot BIGINT, product_id BIGINT, score DOUBLE")
    users, products = learn_tastes(weights)
    return best_products(users, products, weights.filter("bought"), k or param(spark, "taste_k", TASTE_K))
