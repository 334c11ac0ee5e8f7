"""Recommendation lists kept right while clicks, product changes and promotion rules arrive.

One stream reads all three topics. What a micro-batch needs of the past is kept
as sums, so it never rereads the clicks: each shopper's affinity to each
category, each product's popularity, and who bought what. A batch

1. lands its records and leaves out clicks that came before;
2. adds the new clicks to the sums. Where a product change arrives after later
   clicks on the product, their weight moves to the category that was in force;
3. works out the offers (the best products of each category with their
   promotions) and sees which categories have other offers than before;
4. ranks anew the lists of the shoppers who acted, and of those who have an
   affinity to such a category;
5. stores and publishes the lists that differ from the served ones.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.actions import normalize_action
from basketflow.functions.payload import PRODUCT_PAYLOAD, PROMO_PAYLOAD
from basketflow.functions.times import cutoffs_array, ts_lit
from basketflow.operators.asof import enrich_asof
from basketflow.operators.changelog import live_at_cutoffs, version_history
from basketflow.operators.clicks import weighted
from basketflow.operators.promos import rule_history, rule_windows
from basketflow.operators.recommend import boosted_offers, candidate_pool, rank_for_users
from basketflow.plans.inputs import PRODUCT_CHANGE_COLUMNS, PROMO_CHANGE_COLUMNS
from basketflow.session import configure, materialize
from basketflow.sources.topics import CLICKSTREAM, ENVELOPE_COLUMNS, PRODUCT_CHANGE, PROMO_RULE
from basketflow.streaming.landing import BATCH, ClickLanding, Landing
from basketflow.streaming.runner import run_stream
from basketflow.streaming.state import StateTable

ITEMS = "ARRAY<STRUCT<slot: BIGINT, product_id: BIGINT, score: BIGINT, rule_id: BIGINT>>"
OFFER_COLUMNS = ["category", "product_id", "popularity", "rule_id", "boost_pct"]


def _summed(keys: list[str], value: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value)).filter(F.col(value) != 0)


class LiveRecommendations:
    """``foreachBatch`` writer that keeps every shopper's list.

    ``as_of`` fixes the time that the lists are made for: later clicks and
    changes don't count. Without it, each batch takes the present time.
    ``publish`` gets the changed lists (``user_id, as_of, items``) and the
    batch's number; an empty list says that the shopper has none any more.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: str | datetime | None, k: int, pool: int,
                 publish: Callable[[DataFrame, int], None] | None = None):
        self.spark, self.as_of, self.k, self.pool, self.publish = spark, as_of, k, pool, publish
        self.clicks = ClickLanding(spark, f"{root}/clicks", f"{root}/quarantine/clicks")
        self.products = Landing(spark, PRODUCT_PAYLOAD, f"{root}/products", f"{root}/quarantine/products", ["product_id", "version"],
                                PRODUCT_CHANGE_COLUMNS)
        self.rules = Landing(spark, PROMO_PAYLOAD, f"{root}/rules", f"{root}/quarantine/rules", ["rule_id", "version"], PROMO_CHANGE_COLUMNS)
        table = lambda name, schema, merge: StateTable(spark, f"{root}/{name}", schema, merge)
        self.affinity = table("affinity", "user_id BIGINT, category STRING, affinity BIGINT", _summed(["user_id", "category"], "affinity"))
        self.popularity = table("popularity", "product_id BIGINT, popularity BIGINT", _summed(["product_id"], "popularity"))
        self.bought = table("bought", "user_id BIGINT, product_id BIGINT, first_purchase TIMESTAMP",
                            lambda rows: rows.groupBy("user_id", "product_id").agg(F.min("first_purchase").alias("first_purchase")))
        newest = F.max_by(F.struct("items", "changed"), "changed").alias("_newest")
        self.lists = table("lists", f"user_id BIGINT, items {ITEMS}, changed BIGINT",
                           lambda rows: rows.groupBy("user_id").agg(newest).select("user_id", "_newest.*"))
        self.offers = StateTable(spark, f"{root}/offers", "category STRING, product_id BIGINT, popularity BIGINT, rule_id BIGINT, boost_pct INT",
                            merge=None, merge_every=0)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        at = self.as_of or datetime.now(timezone.utc)
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            of = lambda topic: batch.filter(F.col("topic") == topic).select(*ENVELOPE_COLUMNS)
            self.rules.land(of(PROMO_RULE), batch_id)
            changed = self.products.land(of(PRODUCT_CHANGE), batch_id)
            landed = self.clicks.land(of(CLICKSTREAM), batch_id)
        finally:
            batch.unpersist()
        history = version_history(self.products.read(up_to=batch_id), "product_id")
        fresh = self._fresh(landed, batch_id)
        self._add_clicks(fresh, changed, history, batch_id)
        offers, other = self._offers(history, at, batch_id)
        self._refresh(fresh, offers, other, at, batch_id)

    def _counted(self, clicks: DataFrame) -> DataFrame:
        clicks = clicks.withColumn("action", normalize_action(F.col("action")))
        return clicks if self.as_of is None else clicks.filter(F.col("event_time") < ts_lit(self.as_of))

    def _fresh(self, landed: DataFrame, batch_id: int) -> DataFrame:
        """The batch's clicks that no earlier batch had; only the days they fall on are searched."""
        first, last = landed.agg(F.min("event_date"), F.max("event_date")).first()
        known = self.clicks.landed().filter((F.col(BATCH) < F.lit(int(batch_id))) & F.col("event_date").between(F.lit(first), F.lit(last)))
        return materialize(self._counted(landed.join(known.select("event_id"), "event_id", "left_anti"))
                           .select("event_id", "event_time", "user_id", "product_id", "action"))

    def _add_clicks(self, fresh: DataFrame, changed: DataFrame, history: DataFrame, batch_id: int) -> None:
        clicks = weighted(fresh).filter(F.col("product_id").isNotNull())
        self.popularity.write(clicks.groupBy("product_id").agg(F.sum("weight").alias("popularity")), batch_id)
        self.bought.write(fresh.filter((F.col("action") == "purchase") & F.col("product_id").isNotNull())
                          .groupBy("user_id", "product_id").agg(F.min("event_time").alias("first_purchase")), batch_id)
        in_force = lambda rows, versions: (enrich_asof(rows, versions, fields=("category",))
                                           .filter(F.col("version").isNotNull() & F.col("category").isNotNull()))
        moves = in_force(clicks, history).select("user_id", "category", F.col("weight").alias("affinity"))
        since = changed.agg(F.min("change_time")).first()[0]
        if batch_id and since is not None:
            # Earlier clicks on changed products leave their old category for the one now known.
            from_time = changed.groupBy("product_id").agg(F.min("change_time").alias("_since"))
            earlier = self.clicks.landed().filter((F.col(BATCH) < F.lit(int(batch_id))) & (F.col("event_date") >= F.to_date(F.lit(since))))
            earlier = (weighted(self._counted(earlier)).join(from_time, "product_id").filter("event_time >= _since")
                       .select("event_id", "event_time", "user_id", "product_id", "weight").dropDuplicates(["event_id"]))
            before = version_history(self.products.read(up_to=batch_id - 1), "product_id")
            for versions, sign in ((before, -1), (history, 1)):
                moves = moves.unionByName(in_force(earlier, versions).select("user_id", "category", (sign * F.col("weight")).alias("affinity")))
        self.affinity.write(self.affinity.merge(moves), batch_id)

    def _offers(self, history: DataFrame, at: str | datetime, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The offers at the batch's time, and the categories where they differ from the last ones."""
        live = live_at_cutoffs(history, cutoffs_array([at])).select("as_of", "product_id", "category", "price_cents", "in_stock")
        popularity = self.popularity.up_to(batch_id).withColumn("as_of", ts_lit(at))
        rules = rule_windows(rule_history(self.rules.read(up_to=batch_id)))
        offers = boosted_offers(candidate_pool(live, popularity, self.pool), rules).select(*OFFER_COLUMNS)
        self.offers.write(offers, batch_id)
        now, before = self.offers.changes_of(batch_id), self.offers.changes_of(batch_id - 1)
        other = now.exceptAll(before).unionByName(before.exceptAll(now)).select("category").distinct()
        return now.withColumn("as_of", ts_lit(at)), other

    def _refresh(self, fresh: DataFrame, offers: DataFrame, other: DataFrame, at: str | datetime, batch_id: int) -> None:
        affinity = self.affinity.up_to(batch_id)
        acted = self.affinity.changes_of(batch_id).select("user_id").unionByName(fresh.select("user_id"))
        users = materialize(acted.unionByName(affinity.join(other, "category", "left_semi").select("user_id")).distinct())
        ranked = rank_for_users(affinity.join(users, "user_id", "left_semi").withColumn("as_of", F.array(ts_lit(at))), offers,
                                self.bought.up_to(batch_id), self.k)
        item = F.struct("slot", "product_id", "score", "rule_id")
        lists = ranked.groupBy("user_id").agg(F.sort_array(F.collect_list(item)).alias("items"))
        nothing = F.array().cast(ITEMS)
        served = self.lists.up_to(batch_id - 1).select("user_id", F.col("items").alias("_served"))
        changed = (users.join(lists, "user_id", "left").join(served, "user_id", "left")
                   .withColumn("items", F.coalesce("items", nothing))
                   .filter(F.col("items") != F.coalesce("_served", nothing))
                   .select("user_id", "items", F.lit(int(batch_id)).cast("bigint").alias("changed")))
        self.lists.write(changed, batch_id)
        if self.publish is not None:
            self.publish(self.lists.changes_of(batch_id).select("user_id", ts_lit(at).alias("as_of"), "items"), batch_id)

    def served(self) -> DataFrame:
        """Every shopper's current list, one row per slot."""
        return self.lists.up_to(2**62).select("user_id", F.inline("items"))


def keep_recommendations(spark: SparkSession, topics: dict[str, DataFrame], root: str, as_of: str | datetime | None = None, k: int = 3,
                         pool: int = 10, publish: Callable[[DataFrame, int], None] | None = None, until_stopped: bool = False):
    """Run the live job over streams of record envelopes, one per topic name.

    Returns the served lists once the present input is used up; with
    ``until_stopped`` the running query, whose writer serves meanwhile. Either
    way a later run with the same ``root`` goes on where this one ended.
    """
    configure(spark)
    writer = LiveRecommendations(spark, root, as_of, k, pool, publish)
    records = reduce(DataFrame.unionByName, (stream.select(F.lit(topic).alias("topic"), *ENVELOPE_COLUMNS) for topic, stream in topics.items()))
    query = run_stream(records, f"{root}/checkpoint", sink=writer, available_now=not until_stopped)
    return query if until_stopped else writer.served()
