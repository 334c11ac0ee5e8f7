"""Reading the corpus tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.session import checkpoint_root

TEXT_SPACE = r"[^\x20\x09-\x0D]+"  # a word: a run of anything but ASCII white space
ROWS_PER_TASK = 20_000


def prepare(spark: SparkSession) -> None:
    """Make sure of a checkpoint folder, and that Python workers on this machine find the package."""
    checkpoint_root(spark)
    root, known = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, (root, known)))


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tasks_for(rows: int) -> int:
    """Tasks for a table of small rows."""
    return max(1, -(-rows // ROWS_PER_TASK))


def gathered(frame: DataFrame) -> DataFrame:
    """A checkpointed table of small rows, read by no more tasks than it needs.

    Every task leaves files of its own in each shuffle after it, which for a
    small table in many partitions take far more disk than the rows.
    """
    return frame.coalesce(tasks_for(frame.count()))


def word_count(text) -> F.Column:
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(TEXT_SPACE)), F.lit(0)).cast("long")
