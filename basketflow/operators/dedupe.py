"""Redelivery removal: keep the first copy of each logical record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Arrival order of topic records: broker time, then partition and offset.
ARRIVAL_ORDER = ("record_time", "topic_partition", "record_offset")


def first_copy(rows: DataFrame, keys: Sequence[str],
               order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per key: the row first by ``order`` supplies every column.

    Implemented as a grouped ``min`` over a struct led by the order columns,
    so copies collapse in the map-side partial aggregate before the shuffle;
    a key repeated millions of times never lands whole in one task.
    """
    keys = list(keys)
    rest = [c for c in rows.columns if c not in keys]
    lead = [c for c in order if c in rest]
    tail = [c for c in rest if c not in lead]
    first = F.min(F.struct(*lead, *tail)).alias("_first")
    return (rows.groupBy(*keys).agg(first)
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest])
            .select(*rows.columns))


def mark_redeliveries(rows: DataFrame, keys: Sequence[str],
                      order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Add ``first_time`` (arrival of the key's first copy) and ``is_redelivery``.

    The first copy per key is found with a grouped aggregate and joined back
    on the key, so no window has to hold a hot key's copies in one task.
    """
    keys = list(keys)
    firsts = (rows.groupBy(*keys)
              .agg(F.min(F.struct(*[F.col(c) for c in order])).alias("_first")))
    joined = rows.join(firsts, keys, "left")
    is_first = F.lit(True)
    for c in order:
        is_first = is_first & (F.col(c) == F.col(f"_first.{c}"))
    return (joined.withColumn("first_time", F.col(f"_first.{order[0]}"))
            .withColumn("is_redelivery", ~is_first).drop("_first"))
