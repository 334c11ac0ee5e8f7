"""Sliding windows against a recount of every window."""

from collections import defaultdict
from datetime import datetime, timedelta
from random import Random

from basketflow.operators.signals import sliding_popularity

START = datetime(2026, 3, 1)


def test_sliding_windows(spark):
    pick = Random(3)
    clicks = [(START + timedelta(minutes=pick.randrange(60 * 200)), pick.choice([1, 2, None]), pick.randrange(6), pick.choice([1, 2, 5])) for _ in range(120)]
    clicks += [(START + timedelta(hours=300 + h), 3, 1, 1) for h in (0, 23, 24, 47, 71, 96)]  # gaps of just under, at and over a window
    windows = defaultdict(list)
    for time, product, user, weight in clicks:
        hour = time.replace(minute=0)
        for back in range(24):
            if product is not None:
                windows[hour - timedelta(hours=back), product].append((user, weight))
    want = {(start, start + timedelta(hours=24), product, sum(w for _, w in own), len({u for u, _ in own})) for (start, product), own in windows.items()}
    frame = spark.createDataFrame(clicks, "event_time timestamp, product_id long, user_id long, weight long")
    found = [tuple(r) for r in sliding_popularity(frame, 24).collect()]
    assert set(found) == want and len(found) == len(want)
