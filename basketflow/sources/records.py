"""Keyed JSON records: the envelope used on the output topics.

A record is ``key BINARY`` (the key as ASCII decimal text) and ``value
BINARY`` (a UTF-8 JSON object). Files and Kafka share this shape. File sinks
are written per batch tag into their own folder with overwrite, so writing
the same batch again replaces it and never adds records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# JSON timestamps: ISO-8601 with microseconds and a zone (Z in UTC sessions).
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def encode_records(rows: DataFrame, key: str, value_columns: list[str] | None = None) -> DataFrame:
    """Encode rows as ``key, value`` byte records (key as decimal text)."""
    cols = value_columns or rows.columns
    return rows.select(
        F.col(key).cast("string").cast("binary").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in cols]), JSON_OPTIONS).cast("binary").alias("value"))


def write_records(rows: DataFrame, key: str, sink: str, batch_tag: str,
                  value_columns: list[str] | None = None) -> None:
    """Write one batch of records into ``sink/batch=<tag>``, replacing that batch."""
    (encode_records(rows, key, value_columns).write.mode("overwrite")
     .parquet(f"{sink.rstrip('/')}/batch={batch_tag}"))


def write_records_kafka(rows: DataFrame, key: str, bootstrap: str, topic: str,
                        value_columns: list[str] | None = None) -> None:
    """Publish records to a Kafka topic (needs the Kafka connector).

    Kafka writes are at-least-once; consumers dedupe on the record key and
    the cutoff carried in the value.
    """
    (encode_records(rows, key, value_columns).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap).option("topic", topic)
     .option("kafka.acks", "all").save())


def read_records(spark: SparkSession, sink: str, value_schema: str) -> DataFrame:
    """Read records back from a file sink and decode their JSON values."""
    raw = spark.read.parquet(sink)
    decoded = raw.select(F.from_json(F.col("value").cast("string"), value_schema,
                                     JSON_OPTIONS).alias("v"),
                         F.col("key").cast("string").alias("_key"))
    return decoded.select("v.*", "_key")
