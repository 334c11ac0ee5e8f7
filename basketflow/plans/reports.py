"""Click reports that need the catalog or the rules in force at event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.times import ts_lit
from basketflow.operators.clicks import weighted
from basketflow.operators.promos import match_best_rule, rule_history, rule_windows
from basketflow.operators.signals import category_affinity as affinity_of, top_per_group
from basketflow.plans import inputs
from basketflow.plans.catalog import enriched_clicks, product_history
from basketflow.plans.params import AS_OF, param
from basketflow.session import job_dir


def category_affinity(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Each shopper's weight per category in force at event time, before the cutoff."""
    as_of = as_of or param(spark, "as_of", AS_OF)
    e = weighted(enriched_clicks(spark, tables_dir, fields=("category",)))
    return affinity_of(e.filter(F.col("event_time") < ts_lit(as_of))).select(
        "user_id", "category", "affinity")


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and category at event time: viewers, clickers, carters, buyers."""
    e = enriched_clicks(spark, tables_dir, fields=("category",)).filter(F.col("version").isNotNull())

    def who(action: str):
        return F.count_distinct(F.when(F.col("action") == F.lit(action), F.col("user_id")))

    return (e.groupBy(F.to_date("event_time").alias("day"), "category")
            .agg(who("view").alias("viewers"), who("click").alias("clickers"),
                 who("add_to_cart").alias("carters"), who("purchase").alias("buyers"))
            .withColumn("view_to_buy", F.when(F.col("viewers") > 0,
                                              F.col("buyers") / F.col("viewers"))))


def revenue_by_category_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and category at purchase time: purchases and revenue."""
    e = (enriched_clicks(spark, tables_dir, fields=("category", "price_cents"))
         .filter(F.col("action") == F.lit("purchase")))
    return (e.groupBy(F.to_date("event_time").alias("day"), "category")
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum("value").alias("revenue"),
                 F.count_if(F.col("value").isNull()).alias("null_value"),
                 F.sum("price_cents").cast("bigint").alias("list_revenue_cents")))


def top_products_per_category(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """Best-selling products per category at purchase time, with revenue."""
    e = (enriched_clicks(spark, tables_dir, fields=("category",))
         .filter((F.col("action") == F.lit("purchase")) & F.col("category").isNotNull()))
    per = (e.groupBy("category", "product_id")
           .agg(F.count(F.lit(1)).alias("purchases"), F.sum("value").alias("revenue")))
    order = [F.col("purchases").desc(), F.col("revenue").desc_nulls_last(), F.col("product_id").asc()]
    return top_per_group(per, ["category"], order, top).select(
        "category", "rank", "product_id", "purchases", "revenue")


def unavailable_product_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily clicks on products out of stock, deleted or not yet created at event time."""
    e = enriched_clicks(spark, tables_dir, fields=("in_stock",)).filter(F.col("product_id").isNotNull())
    known = (inputs.product_changes(spark, tables_dir).select("product_id").distinct()
             .withColumn("_known", F.lit(True)))
    e = e.join(known, "product_id", "left")
    op = F.col("_op_in_force")
    status = (F.when(op == F.lit("delete"), F.lit("deleted"))
              .when((op == F.lit("upsert")) & (F.col("in_stock") == F.lit(False)), F.lit("out_of_stock"))
              .when(op.isNull() & F.col("_known").isNotNull(), F.lit("not_created"))
              .when(op.isNull(), F.lit("unknown")))
    return (e.withColumn("status", status).filter(F.col("status").isNotNull())
            .groupBy(F.to_date("event_time").alias("day"), "status", "action")
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("product_id").alias("products")))


def signal_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, shopper and product: weight, purchases and the category at the last event."""
    e = weighted(enriched_clicks(spark, tables_dir, fields=("category",))).filter(
        F.col("product_id").isNotNull())
    last = F.max_by(F.struct(F.col("category")), F.struct("event_time", "event_id"))
    return (e.groupBy(F.to_date("event_time").alias("day"), "user_id", "product_id")
            .agg(last.alias("_last"), F.sum("weight").cast("bigint").alias("weight"),
                 F.count_if(F.col("action") == F.lit("purchase")).alias("purchases"))
            .select("day", "user_id", "product_id", F.col("_last.category").alias("category"),
                    "weight", "purchases"))


def signal_deltas_daily(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write per-day signal deltas, overwriting only the days recomputed."""
    out = out or job_dir(spark, "signal_deltas_daily", tables_dir)
    (signal_deltas(spark, tables_dir).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(out))
    return spark.read.parquet(out).select("day", "user_id", "product_id", "category", "weight",
                                          "purchases")


def promos_at_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched clicks with a live version, with the best rule applying at event time."""
    e = enriched_clicks(spark, tables_dir, fields=("category", "price_cents")).filter(
        F.col("version").isNotNull())
    rules = rule_windows(rule_history(inputs.promo_changes(spark, tables_dir)))
    return match_best_rule(e, rules, F.col("event_time"))


def match_promos_at_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enriched click with the best promotion rule known and valid at its time."""
    return promos_at_event(spark, tables_dir).select(
        "event_id", "user_id", "product_id", "action", "category", "price_cents", "rule_id",
        "boost_pct")


def promo_effectiveness(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Purchases, buyers and revenue per rule in force at purchase time, and without one."""
    as_of = as_of or param(spark, "as_of", AS_OF)
    m = promos_at_event(spark, tables_dir).filter(
        (F.col("action") == F.lit("purchase")) & (F.col("event_time") < ts_lit(as_of)))
    return (m.groupBy("rule_id")
            .agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers"),
                 F.sum("value").alias("revenue"),
                 F.avg(F.col("boost_pct").cast("double")).alias("avg_boost_pct")))


def promo_uplift_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and category: conversion of boosted against unboosted products.

    Engaging clicks (view, click, purchase) on live products are split by
    whether a promotion boosted the product at the event's time. For each
    side: engaging events, purchases and purchases per event; ``uplift`` is
    the boosted rate minus the unboosted one (null when a side has no
    events). Everything is one grouped aggregate over the matched clicks.
    """
    m = weighted(promos_at_event(spark, tables_dir))
    boosted = F.col("boost_pct") > F.lit(0)
    bought = F.col("action") == F.lit("purchase")
    rate = lambda purchases, events: F.when(F.col(events) > 0, F.col(purchases) / F.col(events))
    return (m.groupBy(F.to_date("event_time").alias("day"), "category")
            .agg(F.count_if(boosted).alias("boosted_events"),
                 F.count_if(boosted & bought).alias("boosted_purchases"),
                 F.count_if(~boosted).alias("plain_events"),
                 F.count_if(~boosted & bought).alias("plain_purchases"))
            .withColumn("boosted_rate", rate("boosted_purchases", "boosted_events"))
            .withColumn("plain_rate", rate("plain_purchases", "plain_events"))
            .withColumn("uplift", F.col("boosted_rate") - F.col("plain_rate")))


def product_history_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_history(spark, tables_dir)
