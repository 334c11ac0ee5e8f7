"""Promotion rules: history, activity windows, and best-rule matching.

A rule applies at time ``t`` when its last change at or before ``t`` (by
``(change_time, version)``) is an upsert whose validity holds ``t``:
``valid_from <= t < valid_to`` (no end when ``valid_to`` is null). It matches
a row when its category is null (any) or equals the row's category, and the
row's price reaches ``min_price_cents`` (a null minimum imposes no floor; a
null price meets no non-null minimum). The best match has the highest
priority, then the lowest ``rule_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.changelog import CHANGE_ORDER
from basketflow.operators.joins import day_in_turn, days_touched

# Up to this many rule windows are sent to all tasks as sorted lists; more are joined as rows.
MAX_INDEXED_RULES = 5_000

_LOWEST = 2**31  # sorts rules with a null priority after every real priority


def rule_history(changes: DataFrame) -> DataFrame:
    """Every rule change with the period it was the rule's latest change.

    ``known_from`` is the change time and ``known_to`` the next change's time
    (null for the last). Rule changelogs are small, so one window per rule.
    """
    order = Window.partitionBy("rule_id").orderBy(*CHANGE_ORDER)
    return (changes.withColumn("known_from", F.col("change_time"))
            .withColumn("known_to", F.lead("change_time").over(order)))


def rule_windows(history: DataFrame) -> DataFrame:
    """Intervals ``[active_from, active_to)`` in which each rule version applies.

    The intersection of the period a version was the latest change and its
    validity. Empty intervals are dropped; a null ``active_to`` is open-ended.
    """
    active_from = F.greatest("known_from", "valid_from")
    active_to = F.least("known_to", "valid_to")
    return (history.filter((F.col("op") == F.lit("upsert")) & F.col("valid_from").isNotNull())
            .withColumn("active_from", active_from)
            .withColumn("active_to", active_to)
            .filter(F.col("active_to").isNull() | (F.col("active_from") < F.col("active_to"))))


def _rule_item() -> Column:
    rank_key = F.coalesce(-F.col("priority").cast("bigint"), F.lit(_LOWEST).cast("bigint"))
    return F.struct(rank_key.alias("rank_key"), F.col("rule_id"), F.col("active_from"),
                    F.col("active_to"), F.col("min_price_cents"), F.col("boost_pct"),
                    F.col("priority"), F.col("category"))


def rule_index(windows: DataFrame) -> tuple[DataFrame, Column]:
    """Index a small rule table for matching: per category, and the wildcard list.

    Returns a broadcast frame ``(category, rules)`` for rules with a category
    and a scalar-subquery column with the wildcard rules. Each array is sorted
    best first (priority descending, then ``rule_id``).
    """
    item = _rule_item()
    specific = (windows.filter(F.col("category").isNotNull())
                .groupBy(F.col("category").alias("_rule_category"))
                .agg(F.sort_array(F.collect_list(item)).alias("_rules")))
    wildcard = (windows.filter(F.col("category").isNull())
                .select(F.sort_array(F.collect_list(item)).alias("_wild")))
    return F.broadcast(specific), wildcard.scalar()


def _applies(at: Column, price: Column):
    def test(rule: Column) -> Column:
        in_time = (rule["active_from"] <= at) & (rule["active_to"].isNull() | (at < rule["active_to"]))
        floor = rule["min_price_cents"]
        in_price = floor.isNull() | (price.isNotNull() & (price >= floor))
        return in_time & in_price
    return test


def match_best_rule(rows: DataFrame, windows: DataFrame, at: Column,
                    category: str = "category", price: str = "price_cents",
                    most_indexed: int = MAX_INDEXED_RULES) -> DataFrame:
    """Add ``rule_id`` and ``boost_pct`` of the best rule applying to each row.

    ``at`` is the time to match at (a column or literal). Rows keep their
    count. Up to ``most_indexed`` rule windows are broadcast as pre-sorted
    arrays, and the first match is taken in place. Larger rule tables are
    joined as rows; both ways give the same rules.
    """
    small = windows.limit(most_indexed + 1).count() <= most_indexed
    best = (_best_indexed if small else _best_joined)(rows, windows, at, category, price)
    return (best.withColumn("rule_id", F.col("_best.rule_id"))
            .withColumn("boost_pct", F.coalesce(F.col("_best.boost_pct"), F.lit(0)).cast("int"))
            .drop("_best"))


def _best_indexed(rows: DataFrame, windows: DataFrame, at: Column, category: str, price: str) -> DataFrame:
    specific, wildcard = rule_index(windows)
    # The wildcard list is a scalar subquery; give it its own column first,
    # since subqueries may not appear inside higher-order functions.
    joined = (rows.join(specific, rows[category] == specific["_rule_category"], "left")
              .withColumn("_wild", wildcard))
    applies = _applies(at, F.col(price))
    wild = F.filter(F.col("_wild"), applies)
    none = F.filter(F.col("_wild"), lambda r: F.lit(False))
    own = F.filter(F.coalesce(F.col("_rules"), none), applies)
    best = F.get(F.sort_array(F.concat(F.slice(own, 1, 1), F.slice(wild, 1, 1))), 0)
    return joined.withColumn("_best", best).drop("_rules", "_rule_category", "_wild")


def _best_joined(rows: DataFrame, windows: DataFrame, at: Column, category: str, price: str) -> DataFrame:
    """Each different (category, price, time) meets the rules of its category and the wildcards, by day.

    The best rule is a minimum that is taken before the shuffle too.
    """
    asked = rows.withColumn("_asked", F.struct(F.col(category).alias("category"), F.col(price).alias("price"), at.alias("at")))
    scope = lambda name: F.coalesce(F.concat(F.lit("="), name), F.lit("*"))
    rules = windows.select(_rule_item().alias("_rule"), scope(F.col("category")).alias("_scope"),
                           F.explode(days_touched("active_from", "active_to")).alias("_day"))
    own = F.col("_asked.category")
    questions = asked.select("_asked").distinct().select(
        "_asked", day_in_turn(F.col("_asked.at")).alias("_day"),
        F.explode(F.array_distinct(F.array(scope(own), F.lit("*")))).alias("_scope"))
    found = (questions.join(rules, ["_scope", "_day"])
             .filter(_applies(F.col("_asked.at"), F.col("_asked.price"))(F.col("_rule")))
             .groupBy("_asked").agg(F.min("_rule").alias("_best")))
    return asked.join(found, "_asked", "left").drop("_asked")


def rule_state(changes: DataFrame, as_of: Column) -> DataFrame:
    """Each rule's state at ``as_of`` with an ``active`` flag; deleted rules dropped."""
    from basketflow.operators.changelog import latest_state
    state = latest_state(changes, "rule_id", as_of)
    active = (F.col("valid_from") <= as_of) & (F.col("valid_to").isNull() | (as_of < F.col("valid_to")))
    return state.withColumn("active", F.coalesce(active, F.lit(False)))


def same_priority_conflicts(active_rules: DataFrame) -> DataFrame:
    """Pairs ``rule_a < rule_b`` with equal priority that can hit the same product.

    Two rules collide when their categories are equal or either is a
    wildcard. Built as two equi-joins (same category; wildcard with any rule
    of its priority), so only colliding pairs are ever formed.
    """
    r = active_rules.select("rule_id", "priority", "category")
    a, b = r.alias("a"), r.alias("b")
    same_cat = a.join(b, (F.col("a.priority") == F.col("b.priority"))
                      & (F.col("a.category") == F.col("b.category"))
                      & (F.col("a.rule_id") < F.col("b.rule_id")))
    wild_a = a.filter(F.col("a.category").isNull()).join(
        b, (F.col("a.priority") == F.col("b.priority")) & (F.col("a.rule_id") != F.col("b.rule_id")))
    pairs = same_cat.select("a.rule_id", "b.rule_id", "a.priority", "a.category", "b.category")
    wild = wild_a.select(F.least("a.rule_id", "b.rule_id"), F.greatest("a.rule_id", "b.rule_id"),
                         "a.priority",
                         F.when(F.col("a.rule_id") < F.col("b.rule_id"), F.col("a.category"))
                         .otherwise(F.col("b.category")),
                         F.when(F.col("a.rule_id") < F.col("b.rule_id"), F.col("b.category"))
                         .otherwise(F.col("a.category")))
    cols = ["rule_a", "rule_b", "priority", "category_a", "category_b"]
    out = pairs.toDF(*cols).unionByName(wild.toDF(*cols)).dropDuplicates(["rule_a", "rule_b"])
    return out.withColumn("winner", F.col("rule_a"))
