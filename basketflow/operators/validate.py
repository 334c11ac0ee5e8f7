"""Split raw topic records into typed valid rows and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.functions.payload import PayloadSpec, decode

REJECT_COLUMNS = ["topic_partition", "record_offset", "record_time", "reason", "record_value"]


def validate(records: DataFrame, spec: PayloadSpec) -> tuple[DataFrame, DataFrame]:
    """Return ``(valid, rejects)`` for a frame of topic records.

    ``valid`` holds the envelope (without the raw value) and one typed column
    per declared field. ``rejects`` keeps the raw bytes and the first reason
    that applies, for the quarantine table. Both come from one decode; callers
    that write both should persist or stream the decoded frame.
    """
    decoded = decode(records, spec)
    return valid_rows(decoded), reject_rows(decoded)


def valid_rows(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.col("reason").isNull()).drop("reason", "record_value")


def reject_rows(decoded: DataFrame, topic: str | None = None) -> DataFrame:
    rejects = decoded.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    if topic is not None:
        rejects = rejects.select(F.lit(topic).alias("topic"), *REJECT_COLUMNS)
    return rejects
