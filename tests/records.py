"""Builders for small topic records used by the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from basketflow.sources.topics import ENVELOPE_DDL

T0 = datetime(2026, 3, 2, 10, 0, 0, tzinfo=timezone.utc)


def iso(ts: datetime) -> str:
    return ts.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")


def click(event_id, user_id, at, action="view", product_id=10, value=None, **extra):
    body = {"event_id": event_id, "event_time": iso(at), "user_id": user_id,
            "product_id": product_id, "action": action, "value": value, "device": "web"}
    body.update(extra)
    return json.dumps(body).encode()


def envelope(spark, values, partition=0, start=T0, step=timedelta(seconds=1)):
    """Records with increasing offsets and arrival times for the given values."""
    rows = []
    for i, value in enumerate(values):
        arrival = start + step * i
        hours = int((arrival - datetime(2025, 1, 1, tzinfo=timezone.utc)).total_seconds() // 3600)
        rows.append((partition, i, arrival, hours, None, value))
    return spark.createDataFrame(rows, ENVELOPE_DDL)
