"""Run parameters of the jobs, with defaults for the monthly run.

Any default can be overridden per session with ``spark.conf.set(
"basketflow.<name>", value)`` or by calling the job functions with keyword
arguments.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Default cutoff: end of the March 2026 reporting month (exclusive, UTC).
AS_OF = "2026-03-31T00:00:00Z"
# Day range of the reporting month for daily materialisations and backfills.
FIRST_DAY = "2026-03-01"
LAST_DAY = "2026-03-30"
# Recommendation list length and per-category candidate pool size.
K = 3
POOL = 10
# Lists learnt from everyone's tastes: cutoff of the clicks they learn from, and length.
TASTE_AS_OF = "2026-03-24T00:00:00Z"
TASTE_K = 10
# Lateness bound for late-event audits, in seconds.
LATE_DELAY_SECONDS = 3600


def param(spark: SparkSession, name: str, default):
    """Session override ``basketflow.<name>`` or the default, typed like the default."""
    raw = spark.conf.get(f"basketflow.{name}", None)
    if raw is None:
        return default
    return type(default)(raw) if not isinstance(default, str) else raw
