"""Shards that all hold the corpus mixture."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.ranking import (as_fraction, chunk_count, group_key, running_sum, uniform_hash)

SHARDS = 24


def stratified_shards(frame: DataFrame, shards: int = SHARDS, source: str = "source",
                      row_id: str = "doc_id", seed: int = 17) -> DataFrame:
    """Deal rows into shards by proportional stratified interleaving.

    Rows are shuffled within their source by a seeded hash and ranked; rank r
    of n stands at the fraction (r - 1/2) / n. Sorting all rows by that
    fraction interleaves the sources in proportion, so equal cuts give shards
    whose row counts differ by one at most and that each hold every source's
    share.

    Returns the columns of ``frame`` plus ``shard`` (int, from 0) and ``slot``
    (long, gapless from 0 within the shard); columns of these names are
    replaced. Rows without a source form a source of their own; rows without
    an id, repeated rows and null or empty texts are dealt like any other. An
    empty frame stays empty.
    """
    kept = [c for c in frame.columns if c not in ("shard", "slot")]
    total = frame.select(F.lit(1)).count()
    chunks = chunk_count(total)
    # Packed into one struct, so no column of the input can clash with those used here.
    rows = frame.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), group_key(source).alias("_source"),
        uniform_hash(F.col(row_id), seed=seed).alias("_key"), F.col(row_id).alias("_id"),
        uniform_hash(*[F.col(f"`{c}`") for c, kind in frame.dtypes if c in kept and "map<" not in kind],
                     seed=seed + 1).alias("_tie"))
    sizes = rows.groupBy("_source").agg(F.count("*").alias("_size"))
    ranked = running_sum(rows.withColumn("_at", as_fraction(F.col("_key"))), ["_source"], "_at",
                         ["_key", "_id", "_tie"], F.lit(1), chunks, "_rank", sizes)
    spread = (ranked.withColumn("_at", (F.col("_rank") - 0.5) / F.col("_size"))
              .withColumn("_all", F.lit(0)))
    placed = running_sum(spread, ["_all"], "_at", ["_source"], F.lit(1), chunks, "_place")
    place = F.col("_place") - 1
    shard = F.floor(F.expr(f"(_place - 1) * {shards} div {max(total, 1)}"))
    first = F.expr(f"(_shard * {total} + {shards - 1}) div {shards}")
    return (placed.withColumn("_shard", shard)
            .select(*[F.col("_row").getField(c).alias(c) for c in kept],
                    F.col("_shard").cast("int").alias("shard"), (place - first).alias("slot")))
