"""Streams: restarts, replayed batches and batching never change the result."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

import compare
from basketflow.plans import catalog, clickstream, inputs, recs, streams
from basketflow.sources.topics import ENVELOPE_COLUMNS, ENVELOPE_DDL, read_topic
from basketflow.streaming import jobs
from basketflow.streaming.landing import ClickLanding


def split_by(records, column, parts, folder, descending=False):
    lo, hi = records.select(F.min(column), F.max(column)).first()
    width = (hi - lo) // parts + 1
    staged = records.withColumn("_p", F.floor((F.col(column) - F.lit(lo)) / F.lit(width)))
    order = range(parts - 1, -1, -1) if descending else range(parts)
    for i in order:
        (staged.filter(F.col("_p") == i).drop("_p").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/step={i if not descending else parts - 1 - i}"))


def test_click_ingest_resumes_exactly(spark, small_dir, scratch):
    records = read_topic(spark, small_dir, "clickstream").withColumn(
        "_t", F.unix_micros("record_time"))
    source = f"{scratch}/source"
    lo, hi = records.select(F.min("_t"), F.max("_t")).first()
    third = (hi - lo) // 3 + 1
    staged = records.withColumn("_p", F.floor((F.col("_t") - F.lit(lo)) / F.lit(third)))
    for i in range(3):
        staged.filter(F.col("_p") == i).select(*ENVELOPE_COLUMNS).coalesce(1).write.parquet(
            f"{source}/step={i}")
        landed = jobs.click_ingest(spark, source, f"{scratch}/landed")
    landing = ClickLanding(spark, f"{scratch}/landed/clicks", f"{scratch}/landed/quarantine")
    landing(staged.filter(F.col("_p") == 2).select(*ENVELOPE_COLUMNS), 2)
    landed = landing.clicks().select(*jobs.CLICK_TABLE_COLUMNS)
    batch = inputs.clicks(spark, small_dir).select(*jobs.CLICK_TABLE_COLUMNS)
    assert compare.first_difference(compare.spark_rows(landed), compare.spark_rows(batch)) == ""
    quarantine = spark.read.parquet(f"{scratch}/landed/quarantine")
    assert quarantine.count() == inputs.decoded_topic(spark, small_dir, "clickstream").filter(
        F.col("reason").isNotNull()).count()


def test_user_state_stream_equals_batch(spark, small_dir, scratch):
    records = read_topic(spark, small_dir, "clickstream")
    split_by(records, "batch_id", 4, f"{scratch}/source")
    live = jobs.user_state_stream(spark, f"{scratch}/source", f"{scratch}/state")
    batch = clickstream.user_state(spark, small_dir)
    assert compare.first_difference(compare.spark_rows(live), compare.spark_rows(batch)) == ""


def test_landing_reads_a_table_of_one_file(spark, small_dir, scratch):
    landed = jobs.click_ingest(spark, small_dir, f"{scratch}/landed", "click_records.parquet")
    assert landed.count() == inputs.clicks(spark, small_dir).count() > 0


def test_landing_ignores_order_and_layout(spark, small_dir, scratch):
    """A topic table of several files, newest first and one per batch, lands like the whole table."""
    records = read_topic(spark, small_dir, "clickstream")
    split_by(records, "batch_id", 3, f"{scratch}/in/click_records.parquet", descending=True)
    clicks = inputs.clicks(spark, small_dir).select(*jobs.CLICK_TABLE_COLUMNS)
    landed = jobs.click_ingest(spark, f"{scratch}/in", f"{scratch}/landed", "click_records.parquet", max_files=1)
    assert compare.first_difference(compare.spark_rows(landed), compare.spark_rows(clicks)) == ""
    state = jobs.user_state_stream(spark, f"{scratch}/in", f"{scratch}/state", "click_records.parquet", max_files=1)
    assert compare.first_difference(compare.spark_rows(state), compare.spark_rows(clickstream.user_state(spark, small_dir))) == ""
    deduped = jobs.dedupe_stream(spark, f"{scratch}/in", f"{scratch}/deduped", "click_records.parquet", max_files=1)
    batch = clickstream.dedupe_clicks(spark, small_dir)
    assert compare.first_difference(compare.spark_rows(deduped.select(*batch.columns)), compare.spark_rows(batch)) == ""


def test_landing_survives_a_batch_without_valid_rows(spark, scratch):
    row = (0, 0, datetime(2026, 3, 1), 0, None, b"")
    landing = ClickLanding(spark, f"{scratch}/clicks", f"{scratch}/quarantine")
    landing(spark.createDataFrame([row], ENVELOPE_DDL), 0)
    assert landing.clicks().count() == 0
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 1


def test_last_refreshed_lists_equal_recommend(spark, small_dir, scratch):
    split_by(read_topic(spark, small_dir, "clickstream"), "batch_id", 3, f"{scratch}/source")
    products, promos = inputs.product_changes(spark, small_dir), inputs.promo_changes(spark, small_dir)
    lists = jobs.recommendation_stream(spark, f"{scratch}/source", f"{scratch}/live", products, promos)
    newest = lists.select(F.max("as_of")).first()[0]
    live = lists.filter(F.col("as_of") == F.lit(newest)).select("user_id", F.explode("items").alias("i")).select("user_id", "i.slot", "i.product_id", "i.score")
    whole = recs.Signals(spark, small_dir, [newest]).recommendations(3, 10).join(live.select("user_id").distinct(), "user_id", "left_semi")
    assert live.count() > 0
    assert compare.first_difference(compare.spark_rows(live), compare.spark_rows(whole.select(*live.columns))) == ""


def test_catalog_merge_any_batching(spark, small_dir, scratch):
    records = read_topic(spark, small_dir, "product-change")
    # Newest batches first: late, older changes must never overwrite newer ones.
    split_by(records, "batch_id", 5, f"{scratch}/source", descending=True)
    merged = jobs.catalog_stream(spark, f"{scratch}/source", f"{scratch}/catalog")
    latest = inputs.product_changes(spark, small_dir)
    from basketflow.operators.changelog import latest_state
    want = latest_state(latest, "product_id").select(*merged.columns)
    assert compare.first_difference(compare.spark_rows(merged), compare.spark_rows(want)) == ""


@pytest.mark.parametrize("newest_first", [False, True])
def test_late_stream_equals_batch(spark, small_dir, scratch, newest_first):
    records = read_topic(spark, small_dir, "clickstream")
    split_by(records, "batch_id", 4, f"{scratch}/source", newest_first)
    live = jobs.late_event_stream(spark, f"{scratch}/source", f"{scratch}/late")
    batch = clickstream.flag_late(inputs.clicks(spark, small_dir), 3600)
    assert compare.first_difference(compare.spark_rows(live.select(*batch.columns)),
                                    compare.spark_rows(batch)) == ""


def batches_run(checkpoint):
    return len([name for name in os.listdir(f"{checkpoint}/commits") if name.isdigit()])


def test_late_clicks_of_a_table_of_many_files_are_judged_once(spark, small_dir, scratch):
    """Files that each reach over the whole time would have all earlier clicks judged again."""
    records = read_topic(spark, small_dir, "clickstream")
    records.repartition(4, "record_offset").write.parquet(f"{scratch}/in/click_records.parquet")
    live = streams.stream_late_events(spark, f"{scratch}/in", f"{scratch}/late")
    batch = clickstream.flag_late(inputs.clicks(spark, small_dir), 3600)
    assert compare.first_difference(compare.spark_rows(live.select(*batch.columns)), compare.spark_rows(batch)) == ""
    assert batches_run(f"{scratch}/late/checkpoint") == 1


def test_waiting_files_refresh_the_lists_together(spark, small_dir, scratch):
    for table, topic in (("click_records", "clickstream"), ("product_records", "product-change"), ("promo_records", "promo-rule")):
        read_topic(spark, small_dir, topic).repartition(3, "record_offset").write.parquet(f"{scratch}/in/{table}.parquet")
    lists = streams.streaming_recommendations(spark, f"{scratch}/in", f"{scratch}/live")
    live = lists.select("user_id", "as_of", F.inline("items"))
    newest = lists.select(F.max("as_of")).first()[0]
    whole = recs.Signals(spark, small_dir, [newest]).recommendations(3, 10).select(*live.columns)
    assert live.count() > 0
    assert compare.first_difference(compare.spark_rows(live), compare.spark_rows(whole)) == ""
    assert batches_run(f"{scratch}/live/checkpoint") == 1


def test_waiting_files_are_validated_together(spark, small_dir, scratch):
    for table, topic in (("click_records", "clickstream"), ("product_records", "product-change"), ("promo_records", "promo-rule")):
        read_topic(spark, small_dir, topic).repartition(3, "record_offset").write.parquet(f"{scratch}/in/{table}.parquet")
    rejects = streams.stream_reject_quarantine(spark, f"{scratch}/in", f"{scratch}/rejects")
    bad = inputs.decoded_topic(spark, small_dir, "clickstream").filter(F.col("reason").isNotNull()).count()
    assert rejects.filter("topic = 'clickstream'").count() == bad > 0
    assert batches_run(f"{scratch}/rejects/checkpoint/clickstream") == 1

def heartbeat(spark, records, folder):
    """Write one made-up valid click three days after the data, to close every window."""
    import json
    from datetime import timedelta
    at = records.select(F.max("record_time")).first()[0] + timedelta(days=3)
    payload = {"event_id": -1, "event_time": at.strftime("%Y-%m-%dT%H:%M:%S.%fZ"),
               "user_id": -1, "product_id": None, "action": "view"}
    spark.createDataFrame([(0, 0, at, 0, None, json.dumps(payload).encode())],
                          records.select(*ENVELOPE_COLUMNS).schema).write.parquet(f"{folder}/step=9999")


def test_hourly_popularity_stream_equals_batch(spark, small_dir, scratch):
    records = read_topic(spark, small_dir, "clickstream")
    split_by(records, "batch_id", 4, f"{scratch}/source")
    heartbeat(spark, records, f"{scratch}/source")
    live = jobs.popularity_window_stream(spark, f"{scratch}/source", f"{scratch}/windows")
    batch = clickstream.product_popularity_hourly(spark, small_dir).select(*live.columns)
    # Windows holding an event that arrived after the watermark passed it may differ.
    clicks = inputs.clicks(spark, small_dir)
    late = (clickstream.flag_late(clicks, 3600).join(clicks.select("event_id", "product_id"), "event_id")
            .select(F.date_trunc("hour", "event_time").alias("window_start"), "product_id"))
    keep = lambda frame: frame.join(late, ["window_start", "product_id"], "left_anti")
    assert live.count() > 0
    assert compare.first_difference(compare.spark_rows(keep(live)),
                                    compare.spark_rows(keep(batch))) == ""


def test_recommendation_records_round_trip(spark, small_dir, scratch):
    sink = f"{scratch}/records"
    first = recs.write_recommendation_records(spark, small_dir, sink=sink).count()
    again = recs.write_recommendation_records(spark, small_dir, sink=sink)
    assert first == again.count() == again.select("user_id").distinct().count()
    flat = (again.select("user_id", "as_of", F.explode("items").alias("i"))
            .select("user_id", "as_of", "i.slot", "i.product_id", "i.score", "i.rule_id"))
    direct = recs.recommend(spark, small_dir)
    assert compare.first_difference(compare.spark_rows(flat), compare.spark_rows(direct)) == ""
    raw = spark.read.parquet(sink).select(F.col("value").cast("string")).first()[0]
    assert '"rule_id":null' in raw or '"rule_id":' in raw
    assert "Z" in raw.split('"as_of":"')[1][:40]


def test_backfill_last_cutoff_equals_recommend(spark, small_dir):
    back = recs.daily_recommendation_backfill(spark, small_dir).filter(
        F.col("as_of") == F.to_timestamp(F.lit("2026-03-31 00:00:00")))
    direct = recs.recommend(spark, small_dir)
    assert compare.first_difference(compare.spark_rows(back.select(*direct.columns)),
                                    compare.spark_rows(direct)) == ""


def test_catalog_daily_state_last_day(spark, small_dir, scratch):
    days = catalog.catalog_daily_state(spark, small_dir, out=f"{scratch}/days").filter(
        F.col("day") == F.lit("2026-03-30").cast("date")).drop("day")
    state = catalog.latest_product_state(spark, small_dir).select(*days.columns)
    assert compare.first_difference(compare.spark_rows(days), compare.spark_rows(state)) == ""
