"""The live recommendation job against the batch job, whatever the order of arrival."""

from pyspark.sql import functions as F

import compare
from basketflow.plans import recs, streams
from basketflow.sources.records import read_records
from basketflow.sources.topics import ENVELOPE_COLUMNS, TOPIC_TABLES, read_topic
from basketflow.streaming.continuous import ITEMS
from basketflow.streaming.state import StateTable


def test_lists_do_not_depend_on_arrival_and_restarts(spark, small_dir, scratch):
    """Newest records come first, in three batches and two runs."""
    for step in range(2):
        for topic, table in TOPIC_TABLES.items():
            records = read_topic(spark, small_dir, topic)
            low, high = records.select(F.min("batch_id"), F.max("batch_id")).first()
            part = F.floor((F.col("batch_id") - low) * 3 / (high - low + 1))
            for number in ((2, 1), (0,))[step]:
                (records.filter(part == number).select(*ENVELOPE_COLUMNS).coalesce(1)
                 .write.parquet(f"{scratch}/source/{table}.parquet/step={2 - number}"))
        found = streams.continuous_recommendations(spark, f"{scratch}/source", f"{scratch}/job", max_files=1)
    rows = compare.spark_rows(found)
    batch = recs.recommend(spark, small_dir).select("user_id", "slot", "product_id", "score", "rule_id")
    assert compare.first_difference(rows, compare.spark_rows(batch)) == "" and rows
    # Whoever follows the published lists has the served ones.
    records = read_records(spark, f"{scratch}/job/published", f"user_id BIGINT, items {ITEMS}")
    published = {}
    for r in sorted(records.withColumn("batch", F.regexp_extract(F.input_file_name(), r"batch=(\d+)", 1).cast("int")).collect(),
                    key=lambda r: r.batch):
        published[r.user_id] = r["items"]
    assert sorted((u, *i) for u, items in published.items() for i in items) == sorted(tuple(r) for r in found.collect())


def test_state_is_the_same_with_and_without_merging(spark, scratch):
    total = lambda rows: rows.groupBy("key").agg(F.sum("value").alias("value"))
    tables = [StateTable(spark, f"{scratch}/{every}", "key BIGINT, value BIGINT", total, every) for every in (0, 2)]
    for batch in (0, 1, 2, 2, 3, 4, 5):  # batch 2 is repeated
        for table in tables:
            table.write(spark.createDataFrame([(batch % 3, 10 ** batch)], "key BIGINT, value BIGINT"), batch)
    assert compare.spark_rows(tables[0].up_to(5)) == compare.spark_rows(tables[1].up_to(5)) == [(0, 1001), (1, 10010), (2, 100100)]
    assert compare.spark_rows(tables[1].up_to(1)) == [(0, 1), (1, 10)] and tables[1].up_to(-1).count() == 0
