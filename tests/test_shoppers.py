"""Jobs about single shoppers against plain recounts, on the smallest tables."""

import json
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

import compare
from basketflow.operators.erasure import without_owners
from basketflow.operators.taste import _best_in_blocks, best_products
from basketflow.plans import catalog, clickstream, inputs, recs, shoppers
from basketflow.sources.topics import ENVELOPE_DDL, read_topic
from basketflow.streaming import jobs

WEIGHT = {"view": 1, "click": 2, "purchase": 5}


@pytest.fixture(scope="module")
def clicks(spark, small_dir):
    rows = inputs.clicks(spark, small_dir, extra=("query",)).collect()
    return sorted(rows, key=lambda r: (r.event_time, r.event_id))


def test_cart_alerts(spark, small_dir, clicks):
    changes = defaultdict(list)
    for c in inputs.product_changes(spark, small_dir).collect():
        changes[c.product_id].append(c)
    want = []
    for product, own in changes.items():
        own.sort(key=lambda c: (c.change_time, c.version))
        for before, now in zip(own, own[1:]):
            if now.op != "upsert" or not now.in_stock:
                continue
            kinds = []
            if before.op == "upsert" and None not in (before.price_cents, now.price_cents) and now.price_cents < before.price_cents:
                kinds.append("price_drop")
            if before.op == "delete" or not before.in_stock:
                kinds.append("back_in_stock")
            last = {c.user_id: c for c in clicks if c.product_id == product and c.action in ("add_to_cart", "purchase") and c.event_time < now.change_time}
            want += [(c.user_id, product, now.version, kind, now.change_time, c.event_time, before.price_cents, now.price_cents)
                     for c in last.values() if c.action == "add_to_cart" for kind in kinds]
    found = shoppers.cart_product_alerts(spark, small_dir)
    assert Counter(map(tuple, found.collect())) == Counter(want) and want


def test_cohort_spend(spark, small_dir, clicks):
    monday = lambda c: (c.event_time - timedelta(days=c.event_time.weekday())).date()
    first, spend = {}, Counter()
    for c in clicks:
        week = first.setdefault(c.user_id, monday(c))
        if c.action == "purchase" and c.value is not None:
            spend[week, (monday(c) - week).days // 7] += c.value
    last, sizes = max(map(monday, clicks)), Counter(first.values())
    found = {(r.cohort_week, r.week_offset): r for r in clickstream.cohort_spend_weekly(spark, small_dir).collect()}
    assert set(found) == {(week, offset) for week in sizes for offset in range((last - week).days // 7 + 1)}
    for (week, offset), row in found.items():
        total = sum(spend[week, earlier] for earlier in range(offset + 1))
        assert row.cohort_size == sizes[week] and row.spend == pytest.approx(spend[week, offset])
        assert row.cumulative_spend == pytest.approx(total) and row.spend_per_shopper == pytest.approx(total / sizes[week])
    assert sum(spend.values()) > 0


def test_search_outcomes(spark, small_dir, clicks):
    """Walks through each shopper's events and remembers the last search of the session."""
    led, searches, last = Counter(), {}, {}
    for c in clicks:
        time, search = last.get(c.user_id, (None, None))
        if time is None or c.event_time - time > timedelta(minutes=30):
            search = None
        if c.action == "search":
            search = c.event_id if c.query is not None else None
            if search is not None:
                searches[search] = re.sub(r"\s+", " ", unicodedata.normalize("NFC", c.query).lower()).strip()
        elif search is not None and c.product_id is not None and c.action in ("view", "click", "add_to_cart", "purchase"):
            led[search, c.product_id] += c.action == "purchase"
        last[c.user_id] = c.event_time, search
    want = defaultdict(lambda: [0, 0])
    for search, product, bought in [(s, p, n) for (s, p), n in led.items()] + [(s, None, 0) for s in searches.keys() - {s for s, _ in led}]:
        if searches[search]:
            want[searches[search], product][0] += 1
            want[searches[search], product][1] += bought
    found = shoppers.search_outcomes(spark, small_dir).collect()
    assert {(r.term, r.product_id): [r.searches, r.purchases] for r in found} == dict(want) and len(found) == len(want) > 0


def test_decayed_affinity(spark, small_dir):
    events = [r for r in catalog.enrich_clicks_asof(spark, small_dir).select("user_id", "event_time", "action", "category", "version").collect()
              if r.version is not None and r.action in WEIGHT]
    found = {(r.as_of, r.user_id, r.category): r.affinity for r in shoppers.decayed_category_affinity(spark, small_dir).collect()}
    cutoffs = sorted({key[0] for key in found})
    assert len(cutoffs) == 30
    want = defaultdict(float)
    for cutoff in cutoffs:
        for e in events:
            if e.event_time < cutoff:
                want[cutoff, e.user_id, e.category] += WEIGHT[e.action] * 2 ** (-(cutoff - e.event_time) / timedelta(days=7))
    assert found.keys() == want.keys() and all(found[key] == pytest.approx(want[key], rel=1e-9) for key in want)


def test_tastes_beat_popular_lists(spark, small_dir, clicks):
    cutoff = datetime(2026, 3, 24)
    earlier, later, bought = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for c in clicks:
        if c.product_id is not None and c.action in WEIGHT:
            old = c.event_time.astimezone(timezone.utc).replace(tzinfo=None) < cutoff if c.event_time.tzinfo else c.event_time < cutoff
            (earlier if old else later)[c.user_id][c.product_id] += WEIGHT[c.action]
            if old and c.action == "purchase":
                bought[c.user_id].add(c.product_id)
    total = sum(earlier.values(), Counter())
    ranked = sorted(total, key=lambda p: (-total[p], p))
    popular = {u: [p for p in ranked if p not in bought[u]][:10] for u in earlier}
    lists = defaultdict(list)
    for r in recs.collaborative_recommendations(spark, small_dir).orderBy("user_id", "slot").collect():
        lists[r.user_id].append(r.product_id)
        assert r.slot == len(lists[r.user_id]) and r.product_id not in bought[r.user_id]
    assert {u: len(own) for u, own in lists.items()} == {u: len(own) for u, own in popular.items()}
    later_share = lambda chosen: sum(later[u][p] for u in earlier for p in chosen[u])
    own_share = lambda chosen: sum(sum(earlier[u][p] for p in chosen[u]) / sum(earlier[u].values()) for u in earlier)
    assert later_share(lists) >= 0.75 * later_share(popular) and own_share(lists) >= 1.1 * own_share(popular)


def test_best_products_in_small_blocks(spark):
    draw = np.random.default_rng(2)
    vectors = {name: {i * 3: draw.integers(-3, 4, 4).astype(float).tolist() for i in range(n)} for name, n in (("user_id", 40), ("product_id", 60))}
    frame = lambda name: spark.createDataFrame(list(vectors[name].items()), f"{name} long, features array<float>")
    bought = {(u, p) for u in vectors["user_id"] for p in vectors["product_id"] if draw.random() < (0.97 if u == 0 else 0.2)}
    found = best_products(frame("user_id"), frame("product_id"), spark.createDataFrame(sorted(bought), "user_id long, product_id long"), 5, 15, 20)
    want = set()
    for u, a in vectors["user_id"].items():
        best = sorted((-np.dot(a, b), p) for p, b in vectors["product_id"].items() if (u, p) not in bought)[:5]
        want |= {(u, slot, p, -score) for slot, (score, p) in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_blocks_give_no_score_below_the_one_to_reach(spark):
    # Vectors made up for the test: products 1, 2, 3 score 1, 2, 3.
    users = spark.createDataFrame([(7, [1.0], 2.0, 0, 1)], "user_id long, features array<float>, least double, ub int, pb int")
    products = spark.createDataFrame([(i, [float(i)], 1) for i in (1, 2, 3)], "product_id long, features array<float>, pb int")
    bought = spark.createDataFrame([(7, 3, 0, 1), (8, 2, 0, 1)], "user_id long, product_id long, ub int, pb int")
    assert [tuple(r) for r in _best_in_blocks(users, products, bought, 3, 1).collect()] == [(7, 1, 2, 2.0)]


def test_records_of_erased_shoppers(spark):
    # Records made up for the test.
    values = [b'{"user_id": 11, "a": 1}', b'{"user_id": "11"}', b'{"user_id": 111}', b'{"user_id": 1', b'[1]', b'{"user_id": null}', b'{}', b"", None,
              b'{"user_id": 12}', b"\xff\xfe"]
    rows = [(0, i, datetime(2026, 3, 1), 0, key, value) for i, (key, value) in enumerate((k, v) for k in (None, b"11", b"7") for v in values)]
    records, users = spark.createDataFrame(rows, ENVELOPE_DDL), spark.createDataFrame([(11,)], "user_id long")
    kept = sorted(r.record_offset for r in without_owners(records, users).collect())
    assert kept == [2, 7, 8, 9] + [22 + i for i in range(2, 11)]
    assert without_owners(records, users.limit(0)).count() == len(rows)


def test_erasing_reaches_landed_tables_and_changes_nothing_twice(spark, small_dir, scratch):
    jobs.user_state_stream(spark, small_dir, f"{scratch}/job", "click_records.parquet")
    tables = {name: f"{scratch}/job/{name}" for name in ("clicks", "state", "quarantine")}
    rows = lambda name: compare.spark_rows(spark.read.parquet(tables[name]).drop("record_value"))
    before = {name: rows(name) for name in tables}
    left = shoppers.erase_shoppers(spark, small_dir, jobs=(f"{scratch}/job",))
    after = {name: rows(name) for name in tables}
    for name in ("clicks", "state"):
        users = [r.user_id for r in spark.read.parquet(tables[name]).select("user_id").collect()]
        assert users and not any(u % 10 == 1 for u in users) and 0 < len(after[name]) < len(before[name])
    ids = left.select(F.col("record_key").cast("string").alias("key"), "record_value").collect()
    names = [r.key or (json.loads(r.record_value)["user_id"] if r.record_value else "0") for r in ids]
    assert names and not any(str(name).endswith("1") for name in names) and left.count() < read_topic(spark, small_dir, "clickstream").count()
    shoppers.erase_shoppers(spark, small_dir, jobs=(f"{scratch}/job",))
    assert {name: rows(name) for name in tables} == after
