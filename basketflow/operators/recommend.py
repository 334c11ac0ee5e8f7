"""Recommendations: candidate pools, promotion boosts and per-shopper ranking.

For a cutoff ``as_of``: a category's candidates are its ``pool`` most popular
live, in-stock products; each carries the best promotion rule applying at the
cutoff. A shopper's candidates are those of the categories they engaged with,
scored ``affinity x popularity x (100 + boost_pct)`` (exact integers), minus
products they bought before the cutoff. The top ``k`` by score, then
``product_id``, fill slots 1..k.

All functions take an ``as_of`` column on their inputs, so one plan serves a
single cutoff or a whole backfill of cutoffs. A shopper's affinities come with
all the cutoffs at which they hold, and are only spread over these where the
shopper's lists are made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.promos import match_best_rule
from basketflow.operators.signals import top_per_group
from basketflow.session import materialize

# Offers hold at most categories x pool rows per cutoff. Up to this many they
# are broadcast to the shoppers; past it the join shuffles on the category,
# and adaptive skew handling splits categories that many shoppers engage with.
MAX_BROADCAST_OFFERS = 2_000_000

# Affinities at single cutoffs that one task ranks, so that it sorts in memory.
AFFINITIES_PER_TASK = 500_000


def candidate_pool(live: DataFrame, popularity: DataFrame, pool: int) -> DataFrame:
    """Top ``pool`` in-stock products per ``(as_of, category)`` by popularity.

    ``live``: ``as_of, product_id, category, price_cents, in_stock`` for the
    products live at each cutoff. ``popularity``: ``as_of, product_id,
    popularity``. Products without popularity are not candidates. A null
    category forms its own group.
    """
    cands = (live.filter(F.col("in_stock") == F.lit(True))
             .select("as_of", "product_id", "category", "price_cents")
             .join(popularity.select("as_of", "product_id", "popularity"),
                   ["as_of", "product_id"]))
    return top_per_group(cands, ["as_of", "category"],
                         [F.col("popularity").desc(), F.col("product_id").asc()], pool)


def boosted_offers(pool_rows: DataFrame, rule_windows: DataFrame) -> DataFrame:
    """Attach to each candidate the best rule applying at its cutoff."""
    return match_best_rule(pool_rows, rule_windows, F.col("as_of"))


def _offer_lists(offers: DataFrame) -> DataFrame:
    """One row per ``(as_of, category)`` with its offers, best first.

    In one category a shopper's scores only differ by what the offers bring
    along, ``popularity x (100 + boost_pct)``, so this order is that of the
    scores of every shopper with a positive affinity.
    """
    gain = F.col("popularity").cast("bigint") * (F.lit(100) + F.col("boost_pct")).cast("bigint")
    offer = F.struct((-gain).alias("loss"), "product_id", "rule_id")
    return offers.groupBy("as_of", "category").agg(F.sort_array(F.collect_list(offer)).alias("_offers"))


def rank_for_users(affinity: DataFrame, offers: DataFrame, first_purchase: DataFrame,
                   k: int) -> DataFrame:
    """Score and rank candidates per shopper and cutoff.

    ``affinity``: ``as_of, user_id, category, affinity``, where ``as_of`` is an
    array of all cutoffs with this affinity. ``offers``: ``as_of, category,
    product_id, popularity, rule_id, boost_pct``. ``first_purchase``:
    ``user_id, product_id, first_purchase``, one row per pair.

    Affinities and purchases are brought together by shopper. All that follows
    happens in the shopper's own task, so neither the cutoffs nor the
    candidates are ever shuffled: each affinity is spread over its cutoffs,
    meets the offers of its category there, and takes along the best ``k`` that
    the shopper has not bought.

    Offers are bounded by categories x pool per cutoff. They are written once
    to the checkpoint folder and, after their row count is checked, broadcast.
    Categories match as exact text; null never equals.
    """
    offers = materialize(offers.select("as_of", "category", "product_id", "popularity",
                                       "rule_id", "boost_pct"))
    few = offers.count() <= MAX_BROADCAST_OFFERS
    hint = F.broadcast if few else lambda frame: frame
    affinity = materialize(affinity.filter(F.col("category").isNotNull()))
    at_cutoffs = affinity.select(F.sum(F.size("as_of"))).first()[0] or 0
    tasks = max(int(affinity.sparkSession.conf.get("spark.sql.shuffle.partitions")), at_cutoffs // AFFINITIES_PER_TASK + 1)

    # Only purchases of products on offer matter.
    bought = (first_purchase.join(hint(offers.select("product_id").distinct()), "product_id", "left_semi")
              .repartition(tasks, "user_id").groupBy("user_id")
              .agg(F.map_from_entries(F.collect_list(F.struct("product_id", "first_purchase"))).alias("_bought")))
    spread = (affinity.repartition(tasks, "user_id").join(bought, "user_id", "left")
              .withColumn("as_of", F.explode("as_of")).join(hint(_offer_lists(offers)), ["as_of", "category"]))
    open_to = F.filter("_offers", lambda offer: F.coalesce(
        F.try_element_at("_bought", offer["product_id"]) >= F.col("as_of"), F.lit(True)))
    left = F.when(F.col("_bought").isNull(), F.col("_offers")).otherwise(open_to)
    best = F.when(F.col("affinity") > 0, F.slice(left, 1, k)).otherwise(left)
    scored = (spread.select("user_id", "as_of", "affinity", F.inline(best))
              .withColumn("score", -F.col("affinity").cast("bigint") * F.col("loss")))
    ranked = top_per_group(scored, ["user_id", "as_of"],
                           [F.col("score").desc(), F.col("product_id").asc()], k, "slot")
    return ranked.select("user_id", "as_of", "slot", "product_id", "score", "rule_id")
