"""Approximate reach: close to the exact count, in memory that fits the shoppers."""

from pyspark.sql import functions as F

from basketflow.plans import clickstream, inputs


def test_reach_is_close_and_small(spark, small_dir):
    reach = clickstream.approx_product_reach(spark, small_dir)
    exact = (inputs.clicks(spark, small_dir).filter("product_id IS NOT NULL").groupBy(F.to_date("event_time").alias("day"), "product_id")
             .agg(F.count("*").alias("exact_events"), F.count_distinct("user_id").alias("users")))
    both = reach.join(exact, ["day", "product_id"], "full")
    near = F.abs(F.col("approx_users") - F.col("users")) <= F.greatest(F.lit(1), 0.05 * F.col("users"))
    assert both.count() == reach.count() > 0
    assert both.filter(~F.coalesce(near & (F.col("events") == F.col("exact_events")), F.lit(False))).count() == 0
    # A fixed-size count would hold thousands of registers for each product and day.
    assert "approx_count_distinct" not in reach._jdf.queryExecution().optimizedPlan().toString()
