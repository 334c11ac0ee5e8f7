"""Erasing shoppers from topic records and from the tables built on them.

``users`` is a table of ``user_id`` numbers throughout. Nothing is removed when
it is empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.operators.joins import bounded_broadcast
from basketflow.session import has_files, materialize

# Up to this many erased shoppers are sent to all tasks, so that the tables aren't shuffled.
MAX_BROADCAST_USERS = 2_000_000


def _texts(users: DataFrame) -> DataFrame:
    return bounded_broadcast(users.select(F.col("user_id").cast("string").alias("_user")).distinct(), MAX_BROADCAST_USERS)


def value_owner(value: F.Column) -> F.Column:
    """The ``user_id`` of a JSON object as text; null where none can be read."""
    text = F.when(F.is_valid_utf8(value), value.cast("string"))
    whole = F.when(text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$"), F.try_parse_json(text))
    return F.regexp_replace(F.try_variant_get(whole, "$.user_id", "string"), r"\.0+$", "")


def without_owners(records: DataFrame, users: DataFrame) -> DataFrame:
    """Drop the raw records of ``users``, by their key or by the ``user_id`` in their value.

    A record without a key whose value names nobody may be anyone's, and goes
    too; one with an empty value stays. Tables without ``record_key`` are
    judged by the value alone.
    """
    if users.isEmpty():
        return records
    key = F.col("record_key").cast("string") if "record_key" in records.columns else F.lit(None).cast("string")
    owned = records.withColumn("_key", key).withColumn("_owner", value_owner(F.col("record_value")))
    anyone = F.col("_key").isNull() & F.col("_owner").isNull() & (F.octet_length("record_value") > 0)
    kept = owned.filter(~F.coalesce(anyone, F.lit(False)))
    for name in ("_key", "_owner"):
        texts = _texts(users)
        kept = kept.join(texts, kept[name] == texts["_user"], "left_anti")
    return kept.select(*records.columns)


def without_users(rows: DataFrame, users: DataFrame, column: str = "user_id") -> DataFrame:
    """Drop the rows of ``users`` from a table whose ``column`` holds the shopper, as a number or text."""
    texts = _texts(users)
    return rows.join(texts, rows[column].cast("string") == texts["_user"], "left_anti")


def erase_from_table(spark: SparkSession, path: str, partitions: list[str], users: DataFrame,
                     kept: Callable[[DataFrame, DataFrame], DataFrame] = without_users) -> int:
    """Rewrite the partitions of a stored table that hold rows of ``users``; returns how many.

    The rows that stay are written to the checkpoint folder first, so a job
    that is cut off while replacing files can be run again. No stream may write
    to the table meanwhile.
    """
    if not has_files(spark, path + "/*" * len(partitions) + "/*.parquet") or users.isEmpty():
        return 0
    table = spark.read.parquet(path)
    count = lambda rows, name: rows.groupBy(*partitions).agg(F.count("*").alias(name))
    counts = count(table, "_all").join(count(kept(table, users), "_kept"), partitions, "left").filter("_kept is null or _kept < _all")
    affected = materialize(counts)
    hit = affected.count()
    if hit:
        rest = materialize(kept(table.join(F.broadcast(affected.select(*partitions)), partitions, "left_semi"), users).select(*table.columns))
        (rest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path))
        # A partition without any row left is replaced by an empty file.
        nothing = spark.createDataFrame([], table.drop(*partitions).schema)
        for row in affected.filter("_kept is null").collect():
            nothing.write.mode("overwrite").parquet("/".join([path, *(f"{name}={row[name]}" for name in partitions)]))
    return hit
