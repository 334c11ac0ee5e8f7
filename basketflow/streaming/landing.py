"""Landing of topic records into typed tables, with quarantine and idempotent batches.

Each micro-batch is decoded once (what is landed of it is persisted for the
batch only), its rejects go to the quarantine table and its valid rows,
deduplicated, to the landed table. Output folders carry the batch ID (``ingest_batch``) as a partition,
and each batch overwrites only its own partitions, so a replayed batch
changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.functions.payload import CLICK_PAYLOAD, PayloadSpec, decode
from basketflow.operators.clicks import BASE_PAYLOAD, POSITION, dedupe_events, land_clicks
from basketflow.operators.dedupe import ARRIVAL_ORDER, first_copy
from basketflow.operators.validate import REJECT_COLUMNS, reject_rows, valid_rows
from basketflow.session import folder_names, path_exists
from basketflow.sources.topics import ENVELOPE_DDL

BATCH = "ingest_batch"


def write_batch(rows: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write a micro-batch's rows, replacing only that batch's partitions."""
    cols = list(partition_by or []) + [BATCH]
    (rows.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).parquet(path))


def earlier_batches(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows landed by batches before ``batch_id`` (None when nothing is landed yet)."""
    if not path_exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col(BATCH) < F.lit(int(batch_id)))


class Landing:
    """``foreachBatch`` writer landing one topic.

    ``keys`` identify a logical record (``event_id``; ``product_id, version``).
    Each batch appends its own first copies; ``read`` picks the first copy by
    arrival among all batches. So the table doesn't depend on how the input is
    cut into batches or in which order they come, and no batch has to look
    through what earlier ones landed.
    """

    def __init__(self, spark: SparkSession, spec: PayloadSpec, table: str, quarantine: str,
                 keys: list[str], columns: list[str], partition_by: list[str] | None = None,
                 topic_label: str | None = None):
        self.spark, self.spec, self.table, self.quarantine = spark, spec, table, quarantine
        self.keys, self.columns, self.partition_by = keys, columns, partition_by or []
        self.topic_label = topic_label

    def shape(self, valid: DataFrame) -> DataFrame:
        """First copies of a batch's valid rows, with their position in the topic."""
        cols = list(dict.fromkeys(self.columns + self.keys + list(ARRIVAL_ORDER)))
        return first_copy(valid.select(*cols), self.keys)

    def decoded(self, batch: DataFrame) -> DataFrame:
        """What is landed of a batch's decoded records; only rejects keep their raw bytes."""
        cols = dict.fromkeys(self.columns + self.keys + list(ARRIVAL_ORDER) + REJECT_COLUMNS)
        raw = F.when(F.col("reason").isNotNull(), F.col("record_value"))
        return decode(batch, self.spec).withColumn("record_value", raw).select(*cols)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.land(batch, batch_id)

    def land(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Land one micro-batch and return the rows it added."""
        decoded = self.decoded(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(reject_rows(decoded, self.topic_label), self.quarantine, batch_id)
            write_batch(self.shape(valid_rows(decoded)), self.table, batch_id, self.partition_by)
        finally:
            decoded.unpersist()
        return self.landed().filter(F.col(BATCH) == F.lit(int(batch_id))).drop(BATCH)

    def landed(self) -> DataFrame:
        """All landed copies with their batch; empty while no batch had a valid row."""
        nothing = decode(self.spark.createDataFrame([], ENVELOPE_DDL), self.spec)
        schema = self.shape(valid_rows(nothing)).schema.add(BATCH, "long")
        if not path_exists(self.spark, self.table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.table)

    def read(self, up_to: int | None = None) -> DataFrame:
        """The landed table: the first copy of each record, of batches up to ``up_to`` if given."""
        rows = self.landed()
        batches = {int(name.partition("=")[2]) for name in folder_names(
            self.spark, "/".join([self.table, *["*"] * len(self.partition_by), f"{BATCH}=*"]))}
        if up_to is not None:
            rows = rows.filter(F.col(BATCH) <= F.lit(int(up_to)))
            batches = {batch for batch in batches if batch <= up_to}
        # A single batch holds no key twice.
        return first_copy(rows.drop(BATCH), self.keys) if len(batches) > 1 else rows.drop(BATCH)


class ClickLanding(Landing):
    """Clicks by ``event_id``, partitioned by ``event_date``; actions stay as sent."""

    def __init__(self, spark: SparkSession, table: str, quarantine: str, topic_label: str | None = None):
        super().__init__(spark, CLICK_PAYLOAD, table, quarantine, ["event_id"], [*BASE_PAYLOAD, *POSITION],
                         ["event_date"], topic_label)

    def shape(self, valid: DataFrame) -> DataFrame:
        return dedupe_events(valid).withColumn("event_date", F.to_date("event_time"))

    def clicks(self, up_to: int | None = None) -> DataFrame:
        """The landed clicks with normalised actions."""
        return land_clicks(self.read(up_to))
