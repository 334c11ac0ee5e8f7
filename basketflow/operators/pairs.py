"""Co-occurrence of items within baskets (sessions)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def basket_pairs(items: DataFrame, basket: list[str], item: str, max_items: int) -> DataFrame:
    """Unordered item pairs ``a < b`` per basket, for baskets of at most ``max_items``.

    ``items`` holds one row per (basket, item) occurrence. Items are first
    made distinct per basket with a grouped aggregate; basket sizes are
    counted separately and oversized baskets dropped before any list is
    built, so no basket list exceeds ``max_items`` and a huge basket is
    never gathered into one task. Pairs per basket are therefore bounded by
    ``max_items * (max_items - 1) / 2``.
    """
    distinct = items.filter(F.col(item).isNotNull()).groupBy(*basket, item).count().drop("count")
    sizes = distinct.groupBy(*basket).agg(F.count(F.lit(1)).alias("_n"))
    kept = sizes.filter((F.col("_n") >= 2) & (F.col("_n") <= max_items))
    lists = (distinct.join(kept, basket, "left_semi").groupBy(*basket)
             .agg(F.sort_array(F.collect_list(item)).alias("_items")))
    n = F.size("_items")
    pairs = F.flatten(F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.transform(F.slice("_items", i + 1, n - i),
                              lambda b: F.struct(F.element_at("_items", i).alias("a"), b.alias("b")))))
    return lists.select(*basket, F.explode(pairs).alias("_p")).select(
        *basket, F.col("_p.a").alias("item_a"), F.col("_p.b").alias("item_b"))
