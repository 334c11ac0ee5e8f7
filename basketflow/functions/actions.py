"""Shopper actions: normalisation and engagement weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The actions a click payload may carry, after normalisation.
ACTIONS = ("view", "click", "add_to_cart", "purchase", "search", "signup", "error")

# Default engagement weight per action; other actions give no signal.
DEFAULT_WEIGHTS = {"view": 1, "click": 2, "purchase": 5}


def normalize_action(action: Column) -> Column:
    """Trim white space at both ends and lower-case (``' View '`` -> ``'view'``)."""
    return F.lower(F.regexp_replace(action, r"(?U)^\s+|\s+$", ""))


def weight_of(action: Column, weights: dict | None = None) -> Column:
    """Engagement weight of a normalised action, null when it carries none."""
    weights = DEFAULT_WEIGHTS if weights is None else weights
    expr = None
    for name, weight in weights.items():
        expr = (F.when(action == F.lit(name), F.lit(int(weight))) if expr is None
                else expr.when(action == F.lit(name), F.lit(int(weight))))
    return expr.cast("bigint") if expr is not None else F.lit(None).cast("bigint")
