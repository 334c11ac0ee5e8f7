"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.ranking import as_fraction, chunk_count, group_key, running_sum, uniform_hash
from basketflow.llm.tables import word_count

SOURCE_WEIGHTS = (5, 2, 1)  # given to the sources in order, repeating
MOST_EPOCHS = 3


def text_quality(text) -> F.Column:
    """Sampling weight from 1 to 2: one plus the share of characters that aren't marks or digits."""
    marks = "0123456789!\"#$%&()*+/:;<=>?@[\\]^_{|}~"
    return F.coalesce(1 + F.length(F.translate(text, marks, "")) / F.greatest(F.length(text), F.lit(1)), F.lit(1.0))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   epochs: int = MOST_EPOCHS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``source_size``. The sources, in order of
    their names with null last, get the repeating ``weights`` and share the
    total size by them. No target exceeds ``epochs`` times its source; what is
    cut off is shared by the others. So every target is the smaller of its
    limit and ``level * weight``: with sources ordered by limit / weight, the
    level is what remains after the limits of the first ones, over the weight
    of the rest. The table has one row per source, so one task orders it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_n") - 1) % len(weights) + 1)
    limited = (sizes.withColumn("_n", F.row_number().over(by_name)).withColumn("_weight", weight)
               .withColumn("_limit", F.col("source_size") * epochs)
               .withColumn("_ratio", F.col("_limit") / F.col("_weight")))
    order = Window.orderBy("_ratio", "_n")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy("_ratio", "_n").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0)))
             / F.sum("_weight").over(after))
    return (limited.withColumn("_level", level)
            .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_ratio"), F.col("_level"))).over(everything))
            .withColumn("target", F.least(F.col("_limit").cast("double"),
                                          F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
            .drop("_n", "_weight", "_limit", "_ratio", "_level"))


def mix(frame: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, epochs: int = MOST_EPOCHS,
        row_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 29) -> DataFrame:
    """How often the mix takes each row.

    A source is taken in complete epochs first. The rest of its target is
    filled by Efraimidis-Spirakis sampling: each row gets the key u^(1/w) from
    a seeded uniform u and its quality weight w, and rows are taken from the
    largest key on until their words reach the rest of the target (the last
    one is taken if at least half of it fits). Reruns give the same mix.

    Returns the columns of ``frame`` plus ``size`` (words), ``source_size``,
    ``target`` and ``copies``; columns of these names are replaced. Null and
    empty texts have size 0, a null source is a source of its own, and
    repeated rows are separate rows. An empty frame stays empty.
    """
    added = ("size", "source_size", "target", "copies")
    kept = [c for c in frame.columns if c not in added]
    rows = frame.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), F.col(source).cast("string").alias("source"),
        group_key(source).alias("_source"), word_count(F.col(text)).alias("size"),
        F.col(row_id).alias("_id"), F.xxhash64(text).alias("_tie"),
        as_fraction(uniform_hash(F.col(row_id), seed=seed)).alias("_u"), text_quality(F.col(text)).alias("_w"))
    rows = rows.withColumn("_at", F.least(1 - F.pow("_u", 1 / F.col("_w")), F.lit(1 - 2**-52)))
    sizes = rows.groupBy("_source", "source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, epochs).drop("source")
    taken = running_sum(rows.drop("source"), ["_source"], "_at", ["_id", "_tie"], F.col("size"),
                        chunk_count(frame.select(F.lit(1)).count()), "_upto", targets)
    complete = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("_complete") * F.col("source_size")
    part = (F.col("size") > 0) & (F.col("_upto") - F.col("size") / 2 <= rest)
    return (taken.withColumn("_complete", complete)
            .select(*[F.col("_row").getField(c).alias(c) for c in kept], "size", "source_size", "target",
                    (F.col("_complete") + part.cast("int")).cast("int").alias("copies")))
