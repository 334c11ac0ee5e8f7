"""State that micro-batches change a little at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.session import path_exists
from basketflow.streaming.landing import BATCH, write_batch

# Batches after which the changes are merged into one whole.
MERGE_EVERY = 20


class StateTable:
    """A table kept as the changes of each micro-batch.

    ``merge`` turns all changes into the state, and must give the same when
    some of them were merged before. Every ``merge_every`` batches (0: never)
    the state is written as a whole, so a read takes the newest whole and the few changes
    after it. A batch only replaces its own folders and only reads those of
    earlier ones, so a repeated batch changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame] | None,
                 merge_every: int = MERGE_EVERY):
        self.spark, self.path, self.schema = spark, path, schema
        self.merge, self.merge_every = merge, merge_every

    def _read(self, kind: str) -> DataFrame:
        schema = f"{self.schema}, {BATCH} BIGINT"
        if not path_exists(self.spark, f"{self.path}/{kind}"):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{kind}")

    def changes_of(self, batch_id: int) -> DataFrame:
        return self._read("changes").filter(F.col(BATCH) == F.lit(int(batch_id))).drop(BATCH)

    def up_to(self, batch_id: int) -> DataFrame:
        """The state after ``batch_id`` (empty before the first batch)."""
        whole = self._read("whole").filter(F.col(BATCH) <= F.lit(int(batch_id)))
        newest = whole.select(F.max(BATCH)).first()[0]
        changes = self._read("changes").filter(F.col(BATCH) <= F.lit(int(batch_id)))
        if newest is not None:
            changes = changes.filter(F.col(BATCH) > newest).unionByName(whole.filter(F.col(BATCH) == newest))
        return self.merge(changes.drop(BATCH)) if self.merge else changes.drop(BATCH)

    def write(self, changes: DataFrame, batch_id: int) -> None:
        write_batch(changes, f"{self.path}/changes", batch_id)
        if self.merge_every and batch_id and batch_id % self.merge_every == 0:
            # Reads the changes just written, and no whole of this batch.
            state = self.up_to(batch_id - 1).unionByName(self.changes_of(batch_id))
            write_batch(self.merge(state), f"{self.path}/whole", batch_id)

    def replace(self, state: DataFrame, batch_id: int) -> None:
        """Write the whole state anew; what earlier batches wrote no longer counts."""
        write_batch(state, f"{self.path}/whole", batch_id)
