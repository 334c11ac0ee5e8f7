"""Recommendations learnt from what all shoppers engage with.

Implicit-feedback matrix factorisation gives each shopper and product a short
vector; a shopper's score for a product is the inner product of the two. The
best products are searched exactly, in blocks of shoppers against blocks of
products. No score exceeds the product of the two lengths, so most shoppers only
meet the products with the longer vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.signals import top_per_group
from basketflow.session import materialize

RANK = 8
ROUNDS = 8
REGULARISATION = 0.45
SEED = 7
USERS_PER_BLOCK = 100_000
PRODUCTS_PER_BLOCK = 100_000
# Smaller tables are cut into this many blocks too, for as many tasks.
FEWEST_BLOCKS = 8
# Products with the longest vectors that every shopper meets first.
MET_FIRST = 2_000
SCORES_AT_ONCE = 10_000_000


def numbered(ids: DataFrame, name: str) -> DataFrame:
    """Distinct ids with a whole number each, which the factorisation needs; written once, so that numbers stay."""
    ordered = ids.distinct().repartition(name).sortWithinPartitions(name)
    place = materialize(ordered.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    # Rows per partition are few enough for the driver: one number for each.
    sizes = sorted((r[0], r[1]) for r in place.groupBy(part).count().collect())
    starts, total = {}, 0
    for key, count in sizes:
        starts[key] = total
        total += count
    if not starts:
        return place.select(name, F.col("_place").cast("int").alias(f"{name}_number"))
    shift = F.create_map(*[F.lit(x) for pair in starts.items() for x in pair])
    return place.select(name, (F.element_at(shift, part) + F.col("_place").bitwiseAND((1 << 33) - 1)).cast("int").alias(f"{name}_number"))


def learn_tastes(weights: DataFrame, rank: int = RANK, rounds: int = ROUNDS, confidence: float = 1.0,
                 regularisation: float = REGULARISATION) -> tuple[DataFrame, DataFrame]:
    """(user_id, features) and (product_id, features) from ``user_id, product_id, weight``."""
    users, products = numbered(weights.select("user_id"), "user_id"), numbered(weights.select("product_id"), "product_id")
    # Weights are damped, so that a few very busy shoppers don't outweigh all others.
    ratings = (weights.join(users, "user_id").join(products, "product_id")
               .select("user_id_number", "product_id_number", F.log1p("weight").cast("float").alias("weight")))
    model = ALS(rank=rank, maxIter=rounds, implicitPrefs=True, alpha=confidence, regParam=regularisation, seed=SEED,
                userCol="user_id_number", itemCol="product_id_number", ratingCol="weight").fit(ratings)
    named = lambda factors, ids, name: (factors.join(ids, factors["id"] == ids[f"{name}_number"]).select(name, "features"))
    return named(model.userFactors, users, "user_id"), named(model.itemFactors, products, "product_id")


def _blocks(rows: int, most: int) -> int:
    return max(1, -(-rows // most), min(FEWEST_BLOCKS, rows // 1000))


def best_products(users: DataFrame, products: DataFrame, bought: DataFrame, k: int, users_per_block: int = USERS_PER_BLOCK,
                  products_per_block: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """Each user's ``k`` products of highest score that they haven't bought: ``user_id, slot, product_id, score``.

    ``bought`` holds distinct ``user_id, product_id`` pairs. Products are cut
    into blocks by the length of their vectors. All users meet the block with
    the longest, and then only the blocks where a product can be long enough to
    reach the ``k``-th score found there. Ties go to the smaller product.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    users, products = (materialize(rows.withColumn("_length", length)) for rows in (users, products))
    offered = products.count()
    user_blocks, product_blocks = _blocks(users.count(), users_per_block), _blocks(offered, products_per_block)
    shares = [1 - i / product_blocks for i in range(1, product_blocks)]
    if offered > MET_FIRST * product_blocks:
        shares = [1 - MET_FIRST / offered, *shares]
    # Longest vector of every block but the first.
    limits = products.select(F.percentile_approx("_length", shares, 10_000)).first()[0] if shares else []
    longest = F.array(*map(F.lit, limits or [])).cast("array<double>")
    users = users.withColumn("ub", F.pmod(F.xxhash64("user_id"), F.lit(user_blocks)).cast("int"))
    products = products.withColumn("pb", F.size(F.filter(longest, lambda limit: limit >= F.col("_length"))))
    bought = bought.join(products.select("product_id", "pb"), "product_id").join(users.select("user_id", "ub"), "user_id")

    first = _best_in_blocks(users.withColumns({"pb": F.lit(0), "least": F.lit(None).cast("double")}), products.filter("pb = 0"),
                            bought.filter("pb = 0"), k, user_blocks)
    if not limits:
        return first
    first = materialize(first)
    # The margin covers the rounding of scores.
    reached = lambda block: F.col("least").isNull() | (F.element_at(longest, block) * F.col("_length") * 1.0001 >= F.col("least"))
    others = (users.join(first.filter(F.col("slot") == k).select("user_id", F.col("score").alias("least")), "user_id", "left")
              .withColumn("pb", F.explode(F.filter(F.sequence(F.lit(1), F.lit(len(limits))), reached))))
    found = _best_in_blocks(others, products.filter("pb > 0"), bought.filter("pb > 0"), k, user_blocks)
    return _ranked(first.drop("slot").unionByName(found.drop("slot")), k)


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    return top_per_group(scores, ["user_id"], [F.col("score").desc(), F.col("product_id").asc()], k, "slot").select(
        "user_id", "slot", "product_id", "score")


def _best_in_blocks(users: DataFrame, products: DataFrame, bought: DataFrame, k: int, user_blocks: int) -> DataFrame:
    """The best products of each user in the blocks ``pb`` given with the user, with a score of ``least`` or more."""
    left = users.select("user_id", F.lit(None).cast("long").alias("product_id"), "features", "least", "ub", "pb").unionByName(
        bought.select("user_id", "product_id", "ub", "pb"), allowMissingColumns=True)
    right = products.select("product_id", "features", "pb", F.explode(F.sequence(F.lit(0), F.lit(user_blocks - 1))).alias("ub"))
    schema = pa.schema([("user_id", pa.int64()), ("product_id", pa.int64()), ("score", pa.float64())])
    lowest = np.finfo(np.float32).min

    def score(shoppers: pa.Table, offered: pa.Table) -> pa.Table:
        known = pc.is_valid(shoppers["features"])
        bought_, shoppers = shoppers.filter(pc.invert(known)), shoppers.filter(known).sort_by("user_id")
        if not len(shoppers) or not len(offered):
            return schema.empty_table()
        bought_ = bought_.filter(pc.is_in(bought_["user_id"], shoppers["user_id"].combine_chunks()))
        offered = offered.sort_by("product_id")
        ids, items = shoppers["user_id"].to_numpy(), offered["product_id"].to_numpy()
        vectors, factors = (pc.list_flatten(table["features"]).to_numpy().reshape(len(table), -1) for table in (shoppers, offered))
        enough = pc.fill_null(shoppers["least"], float(lowest)).to_numpy().astype(np.float32)
        row, column = (np.searchsorted(own, bought_[name].to_numpy()) for own, name in ((ids, "user_id"), (items, "product_id")))
        order = np.argsort(row, kind="stable")
        row, column = row[order], column[order]
        found, step = [], max(1, SCORES_AT_ONCE // len(items))
        for start in range(0, len(ids), step):
            scores = vectors[start:start + step] @ factors.T
            own = slice(*np.searchsorted(row, [start, start + len(scores)]))
            scores[row[own] - start, column[own]] = -np.inf
            good = scores >= enough[start:start + step, None]
            # Of more than k, only the best and those equal to the last of them can enter the list.
            many = np.flatnonzero(np.count_nonzero(good, axis=1) > k)
            for some in np.array_split(many, len(many) // 512 + 1):
                best = -np.partition(-scores[some], k - 1, axis=1)[:, k - 1, None]
                good[some] = scores[some] >= np.maximum(best, lowest)
            at, item = np.nonzero(good)
            found.append((ids[start + at], items[item], scores[at, item].astype(np.float64)))
        return pa.table([np.concatenate(x) for x in zip(*found)], schema=schema)

    best = left.groupBy("ub", "pb").cogroup(right.groupBy("ub", "pb")).applyInArrow(score, "user_id long, product_id long, score double")
    return _ranked(best, k)
