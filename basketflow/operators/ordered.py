"""Order-dependent window work that stays balanced when one key is huge.

A plain ``Window.partitionBy(key)`` sends all rows of a key to one task. When
one shopper, product or topic partition holds a large share of all rows, that
task becomes the whole job. These helpers partition by ``(key, chunk)``, where
the chunk is a non-decreasing function of the ordering (an hour of event time,
a block of offsets), and then stitch chunk edges together through a per-chunk
summary that is small (one row per key and chunk).

Results equal those of the single-partition window for any chunk column that
never decreases along the order. Callers add the chunk column once and keep
it, so consecutive steps reuse one ``(key, chunk)`` partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_chunk(ts: Column | str, seconds: int) -> Column:
    """Chunk number of a timestamp: whole ``seconds``-long steps since the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def number_chunk(value: Column | str, size: int) -> Column:
    """Chunk number of an integer position: blocks of ``size``."""
    value = F.col(value) if isinstance(value, str) else value
    return F.floor(value / F.lit(size)).cast("bigint")


def neighbour(rows: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: str,
              fields: Sequence[str] = (), direction: str = "prev",
              name: str = "_neighbour") -> DataFrame:
    """Add a struct column with the previous (or next) row of the same key.

    ``chunk`` names an existing column. The struct holds the order columns and
    ``fields`` of the neighbour, or is null for the key's first (last) row.
    """
    keys, order, fields = list(keys), list(order), list(fields)
    before = direction == "prev"
    item = F.struct(*[F.col(c) for c in order + [f for f in fields if f not in order]])
    inner = Window.partitionBy(*keys, chunk).orderBy(*order)
    step = F.lag if before else F.lead
    staged = rows.withColumn(name, step(item).over(inner))
    edge_fn = F.max if before else F.min
    edges = rows.groupBy(*keys, chunk).agg(edge_fn(item).alias("_edge"))
    across = Window.partitionBy(*keys).orderBy(chunk)
    edges = edges.select(*keys, chunk, step("_edge").over(across).alias("_carry"))
    out = staged.join(edges, keys + [chunk], "left")
    return out.withColumn(name, F.coalesce(F.col(name), F.col("_carry"))).drop("_carry")


def running_max(rows: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: str,
                value: str, name: str) -> DataFrame:
    """Add the running maximum of ``value`` over each key's rows up to this one.

    With a value that grows along the order (for example the time of the last
    flagged row) this carries the latest flagged value forward.
    """
    keys, order = list(keys), list(order)
    inner = (Window.partitionBy(*keys, chunk).orderBy(*order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = rows.withColumn(name, F.max(value).over(inner))
    edges = rows.groupBy(*keys, chunk).agg(F.max(value).alias("_edge"))
    across = (Window.partitionBy(*keys).orderBy(chunk)
              .rowsBetween(Window.unboundedPreceding, -1))
    edges = edges.select(*keys, chunk, F.max("_edge").over(across).alias("_carry"))
    out = staged.join(edges, keys + [chunk], "left")
    return out.withColumn(name, F.greatest(F.col(name), F.col("_carry"))).drop("_carry")
