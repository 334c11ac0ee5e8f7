"""Topic records: read as landed Parquet tables or straight from Kafka.

Every topic record has the same envelope, whichever the source:
``topic_partition, record_offset, record_time, batch_id, record_key, record_value``.
The key and value are opaque bytes; decoding happens in
:mod:`basketflow.functions.payload`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Topic names as they appear in reports and record envelopes.
CLICKSTREAM = "clickstream"
PRODUCT_CHANGE = "product-change"
PROMO_RULE = "promo-rule"
RECOMMENDATION = "recommendation"

# Landed table name for each topic.
TOPIC_TABLES = {
    CLICKSTREAM: "click_records",
    PRODUCT_CHANGE: "product_records",
    PROMO_RULE: "promo_records",
}

ENVELOPE_COLUMNS = ["topic_partition", "record_offset", "record_time", "batch_id",
                    "record_key", "record_value"]

ENVELOPE_DDL = ("topic_partition INT, record_offset BIGINT, record_time TIMESTAMP, "
                "batch_id BIGINT, record_key BINARY, record_value BINARY")

# Landing batches count whole hours of arrival time from this instant.
BATCH_EPOCH = "2025-01-01 00:00:00"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_scan(spark: SparkSession, frame: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer input partitions than the session has cores.

    Payload decoding is CPU-bound and runs in the scan's tasks. A topic landed
    as a few large files (or one large row group) would decode in one or two
    tasks; hashing on the record position then spreads it over every core
    (unlike round-robin, hashing needs no local sort to stay deterministic
    on retry). A large table already splits into many more partitions than
    cores and is left as it is, so this never adds a shuffle at scale.
    """
    cores = spark.sparkContext.defaultParallelism
    if frame.rdd.getNumPartitions() < cores:
        return frame.repartition(cores, "topic_partition", "record_offset")
    return frame


def read_topic(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Read the landed records of one topic with the record envelope columns."""
    records = read_table(spark, tables_dir, TOPIC_TABLES[topic]).select(*ENVELOPE_COLUMNS)
    return spread_scan(spark, records)


def batch_id_of(record_time) -> F.Column:
    """Landing batch of an arrival time: whole hours since ``BATCH_EPOCH``."""
    seconds = F.unix_seconds(record_time) - F.unix_seconds(F.to_timestamp(F.lit(BATCH_EPOCH)))
    return F.floor(seconds / 3600).cast("bigint")


def from_kafka(frame: DataFrame) -> DataFrame:
    """Map a Kafka source frame (batch or stream) to the record envelope."""
    return frame.select(
        F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").cast("bigint").alias("record_offset"),
        F.col("timestamp").alias("record_time"),
        batch_id_of(F.col("timestamp")).alias("batch_id"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )


def read_kafka_topic(spark: SparkSession, bootstrap: str, topic: str,
                     streaming: bool = False, options: dict | None = None) -> DataFrame:
    """Read a topic from Kafka from the earliest offset (needs the Kafka connector).

    The broker address is always a caller option: the cluster's advertised
    listener may not be reachable from remote executors.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return from_kafka(reader.load())


def read_topic_stream(spark: SparkSession, folder: str, max_files: int | None = 1,
                      glob: str | None = None) -> DataFrame:
    """Stream landed record files (Parquet, envelope schema) from a folder."""
    reader = spark.readStream.schema(ENVELOPE_DDL).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(folder)
