"""Data-quality jobs over the raw topic records: rejects, skew, gaps, drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.payload import PAYLOADS
from basketflow.operators.ordered import neighbour, number_chunk
from basketflow.operators.validate import REJECT_COLUMNS, reject_rows
from basketflow.plans import inputs
from basketflow.session import job_dir
from basketflow.sources.topics import CLICKSTREAM, PRODUCT_CHANGE, PROMO_RULE, read_topic

TOPICS = (CLICKSTREAM, PRODUCT_CHANGE, PROMO_RULE)
KEY_FIELD = {CLICKSTREAM: "user_id", PRODUCT_CHANGE: "product_id", PROMO_RULE: "rule_id"}
# Offsets are examined in blocks of this many positions per task.
OFFSET_CHUNK = 1 << 20


def rejects(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    return reject_rows(inputs.decoded_topic(spark, tables_dir, topic))


def _quarantine(spark: SparkSession, tables_dir: str, topic: str, out: str | None) -> DataFrame:
    out = out or job_dir(spark, "quarantine", tables_dir, topic)
    rejects(spark, tables_dir, topic).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select(*REJECT_COLUMNS)


def validate_click_records(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every rejected click record with its reason and raw bytes, written to quarantine."""
    return _quarantine(spark, tables_dir, CLICKSTREAM, out)


def validate_product_records(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every rejected product-change record with its reason, written to quarantine."""
    return _quarantine(spark, tables_dir, PRODUCT_CHANGE, out)


def validate_promo_records(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every rejected promo-rule record with its reason, written to quarantine."""
    return _quarantine(spark, tables_dir, PROMO_RULE, out)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, UTC arrival day and reason: rejects and their share of the day's records."""
    frames = []
    for topic in TOPICS:
        d = inputs.decoded_topic(spark, tables_dir, topic)
        day = F.to_date("record_time")
        per_day = d.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("records"))
        per_reason = (d.filter(F.col("reason").isNotNull())
                      .groupBy(day.alias("day"), "reason").agg(F.count(F.lit(1)).alias("rejects")))
        frames.append(per_reason.join(per_day, "day").select(
            F.lit(topic).alias("topic"), "day", "reason", "rejects", "records",
            (F.col("rejects") / F.col("records")).alias("reject_share")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_skew_report(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Payload keys holding at least ``min_share`` of a topic's valid records."""
    frames = []
    for topic in TOPICS:
        d = inputs.decoded_topic(spark, tables_dir, topic).filter(F.col("reason").isNull())
        key = KEY_FIELD[topic]
        per_key = (d.groupBy(F.col(key).alias("key_id"))
                   .agg(F.count(F.lit(1)).alias("records"),
                        F.count_if(F.col("record_key").isNull()).alias("keyless")))
        total = d.select(F.count(F.lit(1))).scalar()
        frames.append(per_key.withColumn("_total", total)
                      .withColumn("share", F.col("records") / F.col("_total"))
                      .filter(F.col("share") >= F.lit(min_share))
                      .select(F.lit(topic).alias("topic"), "key_id", "records", "share", "keyless"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def offset_gaps(records: DataFrame) -> DataFrame:
    """Maximal runs of absent offsets between each partition's first and last offset.

    A topic partition is one huge key, so offsets are examined in blocks
    (``OFFSET_CHUNK``) across tasks and stitched at block edges.
    """
    offs = (records.select("topic_partition", "record_offset").distinct()
            .withColumn("_chunk", number_chunk("record_offset", OFFSET_CHUNK)))
    nxt = neighbour(offs, ["topic_partition"], ["record_offset"], "_chunk", direction="next",
                    name="_next")
    gap = nxt.filter(F.col("_next").isNotNull()
                     & (F.col("_next.record_offset") > F.col("record_offset") + 1))
    return gap.select("topic_partition",
                      (F.col("record_offset") + 1).alias("first_missing"),
                      (F.col("_next.record_offset") - 1).alias("last_missing"),
                      (F.col("_next.record_offset") - F.col("record_offset") - 1).alias("missing"))


def offset_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offset ranges in every landed topic partition."""
    frames = [offset_gaps(read_topic(spark, tables_dir, t)).select(F.lit(t).alias("topic"), "*")
              for t in TOPICS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def unknown_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload field names outside each topic's declared schema, with counts."""
    frames = []
    for topic in TOPICS:
        declared = PAYLOADS[topic].names
        raw = read_topic(spark, tables_dir, topic)
        text = F.when(F.expr("is_valid_utf8(record_value)"), F.col("record_value").cast("string"))
        staged = (raw.withColumn("_text", text)
                  .withColumn("_ok", F.expr("try_parse_json(_text)").isNotNull()
                              & F.col("_text").rlike(r"^\s*\{") & F.col("_text").rlike(r"\}\s*$")))
        names = (staged.filter(F.col("_ok"))
                 .select("record_time", F.explode(F.expr("json_object_keys(_text)")).alias("field"))
                 .filter(~F.col("field").isin(*declared)))
        frames.append(names.groupBy("field")
                      .agg(F.count(F.lit(1)).alias("records"), F.min("record_time").alias("first_seen"))
                      .select(F.lit(topic).alias("topic"), "field", "records", "first_seen"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
