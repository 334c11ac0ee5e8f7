"""Offline evaluation of recommendations against a brute-force recount."""

import os
from datetime import timedelta

import pytest

from basketflow.plans import inputs, recs

ENGAGING = ("view", "click", "purchase")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hit_rate_matches_brute_force(spark, scale):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r.as_of, r.slot): (r.recommended, r.hits, r.purchases, r.hit_rate)
           for r in recs.recommendation_hit_rate(spark, tables).collect()}

    by_user = {}
    for c in inputs.clicks(spark, tables).select("user_id", "product_id", "action",
                                                 "event_time").collect():
        if c.product_id is not None and c.action in ENGAGING:
            by_user.setdefault(c.user_id, []).append(c)
    want = {}
    for r in recs.daily_recommendation_backfill(spark, tables).collect():
        end = r.as_of + timedelta(days=1)
        hits = [c for c in by_user.get(r.user_id, ())
                if c.product_id == r.product_id and r.as_of <= c.event_time < end]
        n, h, p = want.get((r.as_of, r.slot), (0, 0, 0))
        want[(r.as_of, r.slot)] = (n + 1, h + bool(hits),
                                   p + any(c.action == "purchase" for c in hits))
    assert {k: v[:3] for k, v in got.items()} == want
    assert all(v[3] == v[1] / v[0] for v in got.values())
    assert sum(v[1] for v in want.values()) > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_device_sessions_match_brute_force(spark, scale):
    from basketflow.plans import clickstream
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = sorted((r.user_id, r.device, r.session_start, r.last_event, r.events, r.purchases,
                  r.products, r.devices)
                 for r in clickstream.sessionize_by_device(spark, tables).collect())

    streams = {}
    for c in inputs.clicks(spark, tables).select("user_id", "device", "event_time", "event_id",
                                                 "action", "product_id").collect():
        streams.setdefault((c.user_id, c.device), []).append(c)
    sessions = []
    for (user, device), events in streams.items():
        events.sort(key=lambda c: (c.event_time, c.event_id))
        current = []
        for c in events:
            if current and c.event_time - current[-1].event_time > timedelta(minutes=30):
                sessions.append((user, device, current))
                current = []
            current.append(c)
        sessions.append((user, device, current))
    devices = {}
    for user, device, events in sessions:
        devices.setdefault((user, events[0].event_time.date()), set()).add(device)
    want = sorted((user, device, ev[0].event_time, max(c.event_time for c in ev), len(ev),
                   sum(c.action == "purchase" for c in ev),
                   len({c.product_id for c in ev if c.product_id is not None}),
                   len(devices[(user, ev[0].event_time.date())]))
                  for user, device, ev in sessions)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_promo_uplift_recounts_matched_clicks(spark, scale):
    from basketflow.plans import reports
    tables = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = {(r.day, r.category): (r.boosted_events, r.boosted_purchases, r.plain_events,
                                 r.plain_purchases, r.uplift)
           for r in reports.promo_uplift_daily(spark, tables).collect()}
    counts = {}
    for r in reports.promos_at_event(spark, tables).collect():
        if r.action not in ENGAGING:
            continue
        c = counts.setdefault((r.event_time.date(), r.category), [0, 0, 0, 0])
        side = 0 if r.boost_pct > 0 else 2
        c[side] += 1
        c[side + 1] += r.action == "purchase"
    want = {}
    for key, (be, bp, pe, pp) in counts.items():
        uplift = bp / be - pp / pe if be and pe else None
        want[key] = (be, bp, pe, pp, uplift)
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key][:4] == value[:4]
        assert (got[key][4] is None) == (value[4] is None)
        if value[4] is not None:
            assert abs(got[key][4] - value[4]) < 1e-12
