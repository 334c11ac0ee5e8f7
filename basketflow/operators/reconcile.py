"""Keyed comparisons between tables: pinning, drift, coverage and diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.operators.ordered import neighbour, time_chunk

_CHUNK_SECONDS = 30 * 24 * 3600


def first_seen(rows: DataFrame, key: str, value: str, order: Sequence[str]) -> DataFrame:
    """Pin each key's first non-null ``value`` by ``order``; later rows never overwrite.

    Returns the key, the value and the order columns of the pinning row.
    Rows with a null value are skipped, so the next non-null one is pinned.
    """
    order = list(order)
    rest = [c for c in rows.columns if c not in [key, value] + order]
    first = F.min(F.struct(*order, value, *rest)).alias("_first")
    return (rows.filter(F.col(value).isNotNull()).groupBy(key).agg(first)
            .select(key, F.col(f"_first.{value}").alias(value),
                    *[F.col(f"_first.{c}").alias(c) for c in order]))


def drift(baseline: DataFrame, current: DataFrame, key: str, base_value: str,
          cur_value: str) -> DataFrame:
    """Baseline keys whose current value differs (nulls compare as values) or is gone.

    A key missing from ``current`` is drift (``gone`` true); a key with no
    baseline is never reported.
    """
    cur = current.select(key, cur_value).withColumn("_present", F.lit(True))
    joined = baseline.join(cur, key, "left")
    gone = F.col("_present").isNull()
    differs = ~F.col(base_value).eqNullSafe(F.col(cur_value))
    return (joined.withColumn("gone", gone).filter(gone | differs).drop("_present"))


def missing_keys(expected: DataFrame, actual: DataFrame, key: str) -> DataFrame:
    """Distinct keys of ``expected`` with no equal key in ``actual`` (every miss)."""
    return (expected.select(key).distinct()
            .join(actual.select(key).distinct(), key, "left_anti"))


def snapshot_diff(old: DataFrame, new: DataFrame, key: str, values: Sequence[str],
                  prune: bool = True) -> DataFrame:
    """Change rows that turn ``old`` into ``new``; unchanged keys give nothing.

    ``insert`` and ``update`` carry the new values, ``delete`` (only with
    ``prune``) carries nulls. Values compare exactly, null equal to null.
    """
    values = list(values)
    o = old.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_old_{c}") for c in values],
                   F.lit(True).alias("_in_old"))
    n = new.select(F.col(key).alias("_k"), *[F.col(c) for c in values], F.lit(True).alias("_in_new"))
    both = n.join(o, "_k", "full_outer")
    differs = F.lit(False)
    for c in values:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    in_new, in_old = F.col("_in_new").isNotNull(), F.col("_in_old").isNotNull()
    change = (F.when(in_new & ~in_old, F.lit("insert"))
              .when(in_new & in_old & differs, F.lit("update")))
    if prune:
        change = change.when(~in_new & in_old, F.lit("delete"))
    out = both.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select(F.col("_k").alias(key), "change", *[F.col(c) for c in values])


def changed_values(rows: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` differs from the previous row of the same key.

    Nulls compare as values; each key's first row gives nothing. Adds
    ``previous``. The first order column must be a timestamp (used to chunk
    long histories across tasks).
    """
    order = list(order)
    staged = rows.withColumn("_chunk", time_chunk(order[0], _CHUNK_SECONDS))
    staged = neighbour(staged, [key], order, "_chunk", fields=[value], name="_prev")
    return (staged.filter(F.col("_prev").isNotNull()
                          & ~F.col(value).eqNullSafe(F.col(f"_prev.{value}")))
            .withColumn("previous", F.col(f"_prev.{value}")).drop("_prev", "_chunk"))
