"""Changelogs of keyed entities (products, promotion rules).

A change is visible from its own ``change_time``; changes of a key are ordered
by ``(change_time, version)``; ``op = 'delete'`` removes the key. Nothing here
assumes the changelog arrives in order or is compacted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.operators.ordered import neighbour, time_chunk

CHANGE_ORDER = ("change_time", "version")

# History chunks: changes of a key are split into 30-day blocks for the window.
HISTORY_CHUNK_SECONDS = 30 * 24 * 3600


def last_change(changes: DataFrame, key: str, as_of: Column | None = None) -> DataFrame:
    """Each key's last change by ``(change_time, version)``, at or before ``as_of``.

    A grouped max over a struct led by the order columns: it pre-aggregates
    map-side, so a key with many changes never concentrates in one task.
    """
    rows = changes if as_of is None else changes.filter(F.col("change_time") <= as_of)
    rest = [c for c in changes.columns if c not in (key,) + CHANGE_ORDER]
    last = F.max(F.struct(*CHANGE_ORDER, *rest)).alias("_last")
    return (rows.groupBy(key).agg(last)
            .select(key, *[F.col(f"_last.{c}").alias(c) for c in CHANGE_ORDER + tuple(rest)]))


def latest_state(changes: DataFrame, key: str, as_of: Column | None = None,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """State per key at ``as_of``: its last change, dropped when that is a delete."""
    state = last_change(changes, key, as_of).filter(F.col("op") == F.lit("upsert"))
    if columns is not None:
        state = state.select(*columns)
    return state


def version_history(changes: DataFrame, key: str,
                    chunk_seconds: int = HISTORY_CHUNK_SECONDS) -> DataFrame:
    """Validity range ``[valid_from, valid_to)`` of every change.

    ``valid_to`` is the next change's time (null for the last). A change
    followed by another at the same instant gets an empty range, so an as-of
    lookup always lands on the last change by ``(change_time, version)``.
    """
    staged = changes.withColumn("_chunk", time_chunk("change_time", chunk_seconds))
    nxt = neighbour(staged, [key], list(CHANGE_ORDER), "_chunk", direction="next", name="_next")
    return (nxt.withColumn("valid_from", F.col("change_time"))
            .withColumn("valid_to", F.col("_next.change_time"))
            .drop("_next", "_chunk"))


def live_at_cutoffs(history: DataFrame, cutoffs: Column) -> DataFrame:
    """Explode each live version into the cutoffs at which it is in force.

    ``cutoffs`` is an array of timestamps; a version counts at cutoff ``c``
    when ``valid_from <= c < valid_to`` (open end when ``valid_to`` is null).
    Each version yields only the cutoffs it covers, with no join.
    """
    covered = F.filter(cutoffs, lambda c: (F.col("valid_from") <= c)
                       & (F.col("valid_to").isNull() | (c < F.col("valid_to"))))
    return (history.filter(F.col("op") == F.lit("upsert"))
            .withColumn("as_of", F.explode(covered)))
