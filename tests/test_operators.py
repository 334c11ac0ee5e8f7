"""Operators on small inputs the tests build, compared with brute force."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketflow.functions.times import ts_lit
from basketflow.operators.asof import enrich_asof
from basketflow.operators.changelog import latest_state, version_history
from basketflow.operators.dedupe import first_copy
from basketflow.operators.pairs import basket_pairs
from basketflow.operators.promos import match_best_rule, rule_history, rule_windows
from basketflow.operators.reconcile import drift, first_seen, missing_keys, snapshot_diff
from basketflow.operators.sessions import sessionize
from basketflow.plans.quality import offset_gaps

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
US = timedelta(microseconds=1)
CLICK_DDL = "user_id BIGINT, event_time TIMESTAMP, event_id BIGINT, action STRING, product_id BIGINT"


def test_session_gap_edges(spark):
    rows = [(1, T0, 1, "view", 1), (1, T0 + timedelta(minutes=30), 2, "purchase", 2),
            (1, T0 + timedelta(minutes=60) + US, 3, "view", None),
            (1, T0 + timedelta(minutes=60) + US, 4, "view", 2),
            (2, T0, 5, "view", 1)]
    out = sessionize(spark.createDataFrame(rows, CLICK_DDL)).orderBy("user_id", "session_start").collect()
    assert [(r.user_id, r.events, r.purchases, r.products) for r in out] == [
        (1, 2, 1, 2), (1, 2, 0, 1), (2, 1, 0, 1)]


def test_chunked_sessions_equal_plain_window(spark):
    rnd = random.Random(7)
    rows, eid = [], 0
    for user in range(6):
        t = T0
        for _ in range(rnd.randint(1, 60)):
            t += timedelta(minutes=rnd.choice([0, 1, 29, 30, 31, 90, 200]))
            eid += 1
            rows.append((user, t, eid, rnd.choice(["view", "purchase"]), rnd.randint(1, 4)))
    clicks = spark.createDataFrame(rows, CLICK_DDL)
    # Tiny chunks force many chunk edges inside sessions.
    chunked = sessionize(clicks, chunk_seconds=600)
    w = Window.partitionBy("user_id").orderBy("event_time", "event_id")
    gap = F.unix_micros("event_time") - F.unix_micros(F.lag("event_time").over(w))
    opens = F.when(F.lag("event_time").over(w).isNull() | (gap > 30 * 60 * 1_000_000), 1).otherwise(0)
    plain = (clicks.withColumn("o", opens).withColumn("sid", F.sum("o").over(w))
             .groupBy("user_id", "sid").agg(F.min("event_time").alias("session_start"),
                                            F.count(F.lit(1)).alias("events")))
    assert sorted((r.user_id, r.session_start, r.events) for r in chunked.collect()) == \
        sorted((r.user_id, r.session_start, r.events) for r in plain.collect())


def changes(spark, rows):
    return spark.createDataFrame(rows, "product_id BIGINT, version BIGINT, change_time TIMESTAMP, "
                                       "op STRING, category STRING, price_cents BIGINT, in_stock BOOLEAN")


def test_latest_state_ties_and_recreation(spark):
    c = changes(spark, [(1, 1, T0, "upsert", "a", 10, True),
                        (1, 2, T0 + timedelta(days=1), "delete", None, None, None),
                        (1, 3, T0 + timedelta(days=2), "upsert", "b", 12, True),
                        (2, 1, T0, "upsert", "a", 5, True),
                        (2, 2, T0, "delete", None, None, None),
                        (3, 2, T0, "upsert", "c", 7, True),
                        (3, 1, T0, "delete", None, None, None)])
    at = lambda d: {r.product_id: r.version for r in latest_state(c, "product_id", ts_lit(T0 + timedelta(days=d))).collect()}
    assert at(0) == {1: 1, 3: 2}
    assert at(1) == {3: 2}
    assert at(5) == {1: 3, 3: 2}


def test_enrich_asof_edges(spark):
    c = changes(spark, [(1, 1, T0, "upsert", "a", 10, True),
                        (1, 2, T0 + timedelta(hours=1), "upsert", "b", 10, False),
                        (1, 3, T0 + timedelta(hours=2), "delete", None, None, None)])
    hist = version_history(c, "product_id")
    ev = spark.createDataFrame([(1, T0 - US, 1), (2, T0 + timedelta(hours=1), 1),
                                (3, T0 + timedelta(hours=3), 1), (4, T0, None), (5, T0, 9)],
                               "event_id BIGINT, event_time TIMESTAMP, product_id BIGINT")
    out = {r.event_id: (r.version, r.category)
           for r in enrich_asof(ev, hist, fields=("category", "in_stock")).collect()}
    assert out == {1: (None, None), 2: (2, "b"), 3: (None, None), 4: (None, None), 5: (None, None)}


def test_enrich_asof_long_ranges_brute_force(spark):
    """Ranges from an hour to years, far more days than the join numbers apart."""
    rnd = random.Random(5)
    times = sorted({T0 + timedelta(hours=rnd.randint(-9000, 9000)) for _ in range(40)} | {T0 + timedelta(days=365 * 3000)})
    rows = [(rnd.randint(1, 3), version, at, rnd.choice(["upsert", "upsert", "delete"]), f"c{version}", 1, True) for version, at in enumerate(times)]
    events = [(i, T0 + timedelta(hours=rnd.randint(-12000, 12000)), rnd.choice([1, 2, 3, None])) for i in range(300)]
    events += [(300 + i, at, key) for i, (key, _, at, *_) in enumerate(rows)]
    want = {}
    for event_id, at, key in events:
        last = max([r for r in rows if r[0] == key and r[2] <= at], key=lambda r: r[1], default=None)
        want[event_id] = last[1] if last and last[3] == "upsert" else None
    frame = spark.createDataFrame(events, "event_id BIGINT, event_time TIMESTAMP, product_id BIGINT")
    for days in (1, 4, 16):
        found = enrich_asof(frame, version_history(changes(spark, rows), "product_id"), fields=("category",), days=days).collect()
        assert len(found) == len(events) and {r.event_id: r.version for r in found} == want


@pytest.mark.parametrize("most_indexed", [5_000, 0])
def test_best_rule_edges(spark, most_indexed):
    rules = spark.createDataFrame(
        [(10, 1, T0, "upsert", "a", 0, T0 + timedelta(days=1), T0 + timedelta(days=3), 5, 20),
         (11, 1, T0, "upsert", None, 0, T0 + timedelta(days=1), None, 5, 30),
         (12, 1, T0, "upsert", "a", 500, T0, None, 9, 50),
         (13, 1, T0, "upsert", "a", None, T0, None, 1, 5),
         (13, 2, T0 + timedelta(days=2), "delete", None, None, None, None, None, None)],
        "rule_id BIGINT, version BIGINT, change_time TIMESTAMP, op STRING, category STRING, "
        "min_price_cents BIGINT, valid_from TIMESTAMP, valid_to TIMESTAMP, priority INT, boost_pct INT")
    windows = rule_windows(rule_history(rules))
    rows = spark.createDataFrame(
        [(1, "a", 100, T0 + timedelta(days=1)), (2, "a", 100, T0 + timedelta(days=3)),
         (3, "a", 600, T0 + timedelta(days=1)), (4, "b", 100, T0), (5, None, 100, T0 + timedelta(days=2)),
         (6, "a", None, T0 + timedelta(hours=1)), (7, "a", 100, T0 + timedelta(days=2))],
        "id BIGINT, category STRING, price_cents BIGINT, at TIMESTAMP")
    out = {r.id: (r.rule_id, r.boost_pct) for r in match_best_rule(rows, windows, F.col("at"), most_indexed=most_indexed).collect()}
    assert out == {1: (10, 20), 2: (11, 30), 3: (12, 50), 4: (None, 0), 5: (11, 30),
                   6: (13, 5), 7: (10, 20)}


def test_first_copy_and_pins(spark):
    rows = spark.createDataFrame(
        [(1, T0 + US, 0, 5, "x"), (1, T0, 1, 9, "y"), (1, T0, 0, 7, "z"), (2, T0, 0, 1, "w")],
        "k BIGINT, record_time TIMESTAMP, topic_partition INT, record_offset BIGINT, v STRING")
    assert {r.k: r.v for r in first_copy(rows, ["k"]).collect()} == {1: "z", 2: "w"}
    prices = spark.createDataFrame([(1, T0, 1, None), (1, T0 + US, 2, 50), (1, T0 + 2 * US, 3, 60)],
                                   "product_id BIGINT, change_time TIMESTAMP, version BIGINT, price BIGINT")
    pinned = first_seen(prices, "product_id", "price", ["change_time", "version"]).collect()
    assert [(r.price, r.version) for r in pinned] == [(50, 2)]


def test_drift_and_missing(spark):
    base = spark.createDataFrame([(1, 10), (2, None), (3, 5), (4, None)], "k BIGINT, b BIGINT")
    cur = spark.createDataFrame([(1, 10), (2, None), (3, 6), (5, 1)], "k BIGINT, c BIGINT")
    out = {r.k: r.gone for r in drift(base, cur, "k", "b", "c").collect()}
    assert out == {3: False, 4: True}
    expected = spark.createDataFrame([("10.0.0.1",), ("10.0.0.12",), ("10.0.0.1",)], "k STRING")
    actual = spark.createDataFrame([("10.0.0.12",)], "k STRING")
    assert [r.k for r in missing_keys(expected, actual, "k").collect()] == ["10.0.0.1"]


def test_snapshot_diff_applies_old_to_new(spark):
    old = spark.createDataFrame([(1, "a", None), (2, "b", 1), (3, "c", 2), (4, None, None)],
                                "k BIGINT, s STRING, n BIGINT")
    new = spark.createDataFrame([(1, "a", None), (2, "B", 1), (4, None, None), (5, "e", 3)],
                                "k BIGINT, s STRING, n BIGINT")
    diff = snapshot_diff(old, new, "k", ["s", "n"])
    assert {r.k: r.change for r in diff.collect()} == {2: "update", 3: "delete", 5: "insert"}
    kept = old.join(diff.select("k"), "k", "left_anti")
    applied = kept.unionByName(diff.filter(F.col("change") != "delete").select("k", "s", "n"))
    assert sorted(map(tuple, applied.collect())) == sorted(map(tuple, new.collect()))
    assert {r.k for r in snapshot_diff(old, new, "k", ["s", "n"], prune=False).collect()} == {2, 5}


def test_offset_gaps_brute_force(spark):
    rnd = random.Random(3)
    offsets = sorted(rnd.sample(range(0, 400), 150))
    recs = spark.createDataFrame([(0, o) for o in offsets] + [(0, offsets[3])],
                                 "topic_partition INT, record_offset BIGINT")
    got = sorted((r.first_missing, r.last_missing) for r in offset_gaps(recs).collect())
    want = [(a + 1, b - 1) for a, b in zip(offsets, offsets[1:]) if b > a + 1]
    assert got == want


def test_basket_pairs_brute_force(spark):
    rows = [("s1", 3), ("s1", 1), ("s1", 3), ("s1", 2), ("s2", 1), ("s3", 5), ("s3", 6)]
    rows += [("big", i) for i in range(60)]
    items = spark.createDataFrame(rows, "s STRING, p BIGINT")
    got = sorted((r.s, r.item_a, r.item_b) for r in basket_pairs(items, ["s"], "p", 50).collect())
    assert got == [("s1", 1, 2), ("s1", 1, 3), ("s1", 2, 3), ("s3", 5, 6)]
