"""What landing keeps of a batch, and how the landed table is read."""

from pyspark.sql import functions as F

from basketflow.streaming.landing import BATCH, ClickLanding
from records import T0, click, envelope


def landing(spark, scratch):
    return ClickLanding(spark, f"{scratch}/clicks", f"{scratch}/quarantine")


def test_only_rejects_keep_their_bytes(spark, scratch):
    kept = landing(spark, scratch).decoded(envelope(spark, [click(1, 7, T0, page_url="https://shop.example/"), b"{"]))
    assert [(r.reason, r.record_value) for r in kept.orderBy("record_offset").collect()] == [(None, None), ("malformed", bytearray(b"{"))]
    assert "page_url" not in kept.columns


def test_redeliveries_are_only_looked_for_among_batches(spark, scratch):
    clicks = landing(spark, scratch)
    shuffles = lambda frame: "Exchange" in frame._jdf.queryExecution().executedPlan().toString()
    clicks(envelope(spark, [click(1, 7, T0), click(1, 7, T0), click(2, 7, T0)]), 0)
    assert not shuffles(clicks.read()) and sorted(r.event_id for r in clicks.read().collect()) == [1, 2]
    # Later batches bring an earlier copy of event 2, and event 3 twice.
    clicks(envelope(spark, [click(2, 7, T0), click(3, 7, T0)], partition=1), 1)
    clicks(envelope(spark, [click(3, 7, T0)], partition=2), 2)
    found = clicks.read().select("event_id", "topic_partition").collect()
    assert sorted(map(tuple, found)) == [(1, 0), (2, 1), (3, 2)]
    assert not shuffles(clicks.read(up_to=0)) and clicks.read(up_to=0).count() == 2
    assert clicks.landed().filter(F.col(BATCH) == 1).count() == 2
