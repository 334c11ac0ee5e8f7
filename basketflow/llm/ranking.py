"""Ranks and running sums within groups of any size.

A plain window over a group puts the whole group into one task. Here the
order key is a position in [0, 1), which is cut into chunks; rows are ordered
within (group, chunk), and the sums of the earlier chunks are added from a
small table. A group that holds a third of all rows is thus spread over all
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 20_000
LEAST_CHUNKS = 256


def chunk_count(rows: int) -> int:
    """Chunks that hold a bounded number of rows at any table size."""
    return max(LEAST_CHUNKS, -(-rows // ROWS_PER_CHUNK))


def uniform_hash(*columns: Column | str, seed: int) -> Column:
    """Seeded shuffle key: a non-negative 63-bit hash."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def as_fraction(key: Column) -> Column:
    """A 63-bit key as a number in [0, 1)."""
    return F.least(key / F.lit(float(2**63)), F.lit(1 - 2**-52))


def group_key(column: str) -> Column:
    """A text column as a group key without nulls; null is a group of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("null"))


def running_sum(frame: DataFrame, group: list[str], position: str, order: list[str], value: Column,
                chunks: int, into: str, details: DataFrame | None = None) -> DataFrame:
    """Add ``into``: the sum of ``value`` up to and including each row.

    Rows are ordered within ``group`` by ``position`` (in [0, 1)), then by
    ``order``. ``details`` holds one row per group, whose other columns are
    added too. ``frame`` is evaluated twice, once for the chunk sums.
    """
    chunked = frame.withColumn("_chunk", F.floor(F.col(position) * chunks)).withColumn("_value", value)
    keys = [*group, "_chunk"]
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (chunked.groupBy(*keys).agg(F.sum("_value").alias("_sum"))
               .select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")))
    if details is not None:
        offsets = offsets.join(details, group)
    within = Window.partitionBy(*keys).orderBy(position, *order).rowsBetween(Window.unboundedPreceding, 0)
    return (chunked.withColumn("_within", F.sum("_value").over(within)).join(offsets, keys)
            .withColumn(into, F.col("_before") + F.col("_within"))
            .drop("_chunk", "_value", "_within", "_before"))
