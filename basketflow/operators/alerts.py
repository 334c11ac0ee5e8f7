"""Whom to tell when a product left in a cart gets cheaper or comes back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.operators.changelog import CHANGE_ORDER, HISTORY_CHUNK_SECONDS
from basketflow.operators.ordered import neighbour, time_chunk


def alerting_changes(changes: DataFrame) -> DataFrame:
    """Changes that lower a price or bring a product back: one row per change and ``kind``."""
    staged = changes.withColumn("_chunk", time_chunk("change_time", HISTORY_CHUNK_SECONDS))
    staged = neighbour(staged, ["product_id"], list(CHANGE_ORDER), "_chunk", fields=["op", "in_stock", "price_cents"], name="_before")
    before = F.col("_before")
    cheaper = (before["op"] == "upsert") & (F.col("price_cents") < before["price_cents"])
    back = (before["op"] == "delete") | ~F.coalesce(before["in_stock"], F.lit(False))
    kinds = F.array_compact(F.array(F.when(cheaper, F.lit("price_drop")), F.when(back, F.lit("back_in_stock"))))
    return (staged.filter((F.col("op") == "upsert") & F.col("in_stock") & before.isNotNull())
            .select("product_id", "version", "change_time", before["price_cents"].alias("old_price_cents"),
                    F.col("price_cents").alias("new_price_cents"), F.explode(kinds).alias("kind")))


def open_carts(clicks: DataFrame) -> DataFrame:
    """Times during which a product lay in a cart: ``(added_at, until]``, open-ended when ``until`` is null.

    They end with the shopper's next cart or purchase event on the product.
    """
    events = clicks.filter(F.col("action").isin("add_to_cart", "purchase") & F.col("product_id").isNotNull())
    order = Window.partitionBy("user_id", "product_id").orderBy("event_time", "event_id")
    return (events.select("user_id", "product_id", "action", F.col("event_time").alias("added_at"), F.lead("event_time").over(order).alias("until"))
            .filter((F.col("action") == "add_to_cart") & (F.col("until").isNull() | (F.col("added_at") < F.col("until")))).drop("action"))


def cart_alerts(clicks: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per alerting change and shopper who last put the product in the cart before it, and didn't buy.

    A change looks back for each shopper's last action. So each cart is joined
    to the changes that fall into its time: every match is an alert, and
    neither side has to be in order of arrival.
    """
    carts, changed = open_carts(clicks), alerting_changes(changes)
    during = ((carts["product_id"] == changed["product_id"]) & (changed["change_time"] > carts["added_at"])
              & (carts["until"].isNull() | (changed["change_time"] <= carts["until"])))
    return carts.join(changed, during).select("user_id", carts["product_id"], "version", "kind", "change_time", "added_at",
                                              "old_price_cents", "new_price_cents")
