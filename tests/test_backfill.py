"""Lists at many cutoffs: totals and candidates are spread over the cutoffs within the shopper's task."""

import re
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from basketflow.functions.times import cutoffs_array
from basketflow.operators.recommend import rank_for_users
from basketflow.operators.signals import cumulative_at_cutoffs
from basketflow.plans import recs

DAYS = [datetime(2026, 3, day) for day in (2, 3, 4)]


def shuffle_keys(frame):
    plan = frame._jdf.queryExecution().executedPlan().toString()
    return [set(re.findall(r"(\w+)#", keys)) for keys in re.findall(r"hashpartitioning\(([^)]*)\)", plan)]


def test_totals_are_not_shuffled_by_cutoff(spark):
    rows = spark.createDataFrame([(1, DAYS[0] - timedelta(hours=1), 2), (1, DAYS[1], 5), (1, DAYS[2], 7), (None, DAYS[0], 1)],
                                 "id LONG, at TIMESTAMP, weight LONG")
    totals = cumulative_at_cutoffs(rows, "at", cutoffs_array(DAYS), ["id"], {"total": F.sum("weight")})
    assert not any("as_of" in keys for keys in shuffle_keys(totals))
    found = {(row["id"], row["as_of"].day): row["total"] for row in totals.collect()}
    assert found == {(1, 2): 2, (1, 3): 2, (1, 4): 7, (None, 3): 1, (None, 4): 1}


def test_candidates_are_not_shuffled_by_cutoff(spark):
    """Made-up shopper: buys the best product on the second day and has lost interest in toys."""
    affinity = spark.createDataFrame([(DAYS[:1], 1, "books", 1), (DAYS[1:], 1, "books", 3), (DAYS, 1, "toys", -1), (DAYS, 1, None, 9)],
                                     "as_of ARRAY<TIMESTAMP>, user_id LONG, category STRING, affinity LONG")
    offers = spark.createDataFrame([(day, *offer) for day in DAYS for offer in
                                    (("books", 11, 5, None, 0), ("books", 12, 4, 7, 50), ("books", 13, 5, None, 0), ("toys", 21, 2, None, 0),
                                     ("toys", 22, 1, None, 0), (None, 31, 99, None, 0))],
                                   "as_of TIMESTAMP, category STRING, product_id LONG, popularity LONG, rule_id LONG, boost_pct INT")
    bought = spark.createDataFrame([(1, 12, DAYS[1] + timedelta(hours=1)), (1, 99, DAYS[0])], "user_id LONG, product_id LONG, first_purchase TIMESTAMP")
    ranked = rank_for_users(affinity, offers, bought, 3)
    assert not any({"as_of", "user_id"} <= keys for keys in shuffle_keys(ranked))
    lists = {}
    for row in sorted(ranked.collect(), key=lambda row: row["slot"]):
        lists.setdefault(row["as_of"].day, []).append((row["product_id"], row["score"], row["rule_id"]))
    assert lists == {2: [(12, 600, 7), (11, 500, None), (13, 500, None)], 3: [(12, 1800, 7), (11, 1500, None), (13, 1500, None)],
                     4: [(11, 1500, None), (13, 1500, None), (22, -100, None)]}


def test_churn_compares_lists_without_shuffling_them(spark, small_dir):
    days = "2026-03-05", "2026-03-09"
    lists = {}
    for row in recs.daily_recommendation_backfill(spark, small_dir, *days).collect():
        lists.setdefault((row["as_of"], row["user_id"]), set()).add(row["product_id"])
    day, want = timedelta(days=1), {}
    ends = {as_of for as_of, _ in lists}
    for as_of in sorted(ends)[1:]:
        for user in {user for _, user in lists}:
            now, was = lists.get((as_of, user), set()), lists.get((as_of - day, user), set())
            if now != was:
                want[as_of, user] = sorted(now - was), sorted(was - now)
    churn = recs.recommendation_churn(spark, small_dir, *days)
    assert not any({"as_of", "user_id"} <= keys for keys in shuffle_keys(churn))
    assert {(row["as_of"], row["user_id"]): (row["added"], row["removed"]) for row in churn.collect()} == want != {}


def test_hit_rate_only_shuffles_finished_lists(spark, small_dir):
    rates = recs.recommendation_hit_rate(spark, small_dir, "2026-03-05", "2026-03-09")
    assert rates.inputFiles() == []  # the clicks were cleaned for the lists already
    keys = shuffle_keys(rates)
    assert all("product_id" in each for each in keys if {"as_of", "user_id"} <= each)


def test_catalog_history_is_worked_out_once(spark, small_dir):
    signals = recs.Signals(spark, small_dir, ["2026-03-09T00:00:00Z"])
    signals.recommendations(3, 10)
    assert signals.history.inputFiles() == []


def test_only_columns_that_rank_products_are_shuffled(spark, small_dir):
    signals = recs.Signals(spark, small_dir, ["2026-03-09T00:00:00Z"])
    for frame, unused in ((signals.clicks, ("device", "value", "batch_id")), (signals.history, ("title", "brand", "attrs"))):
        first_copies = re.findall(r"partial_min\(struct\((.*?)\)\)", frame._jdf.queryExecution().executedPlan().toString())
        assert first_copies and not any(f"{name}," in each for each in first_copies for name in unused)
