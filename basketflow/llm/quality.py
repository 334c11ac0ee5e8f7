"""A quality classifier made of readable rules over text statistics.

Shallow trees propose rules (each path from the root is a conjunction of
thresholds), a lasso logistic regression weighs them and drops most, and the
rest becomes one Spark column expression: scoring a text needs no model and no
Python.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.tables import tasks_for

MARKS = "!\"#$%&()*+/:;<=>?@[\\]^_{|}~"
# The classifier is fitted on about this many labelled rows at most; a hash decides which.
FIT_ROWS = 40_000


def statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a text; shares are of all its characters. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    long = F.greatest(F.length(text), F.lit(1)).cast("double")
    without = lambda chars: (F.length(text) - F.length(F.translate(text, chars, ""))) / long
    words = F.split(text, r"[\x20\x09-\x0D]+")
    return {
        "log_length": F.log1p(F.length(text)).cast("double"),
        "marks": without(MARKS),
        "capitals": without("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "digits": without("0123456789"),
        "stops": without(".,"),
        "spaces": without(" "),
        "lines": without("\n"),
        "bars": without("|"),
        "distinct_words": F.size(F.array_distinct(words)) / F.size(words).cast("double"),
    }


class Rule(NamedTuple):
    """Holds where each statistic lies in (low, high]."""

    bounds: tuple[tuple[str, float, float], ...]

    def column(self) -> Column:
        holds = F.lit(True)
        for name, low, high in self.bounds:
            holds &= F.lit(True) if low == -math.inf else F.col(name) > low
            holds &= F.lit(True) if high == math.inf else F.col(name) <= high
        return holds


class RuleModel(NamedTuple):
    """Rules with weights; the score is the logistic function of their sum."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self) -> Column:
        """Score from the columns of ``statistics``."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total += F.when(rule.column(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(root, names: list[str]) -> list[Rule]:
    """The path to each node of a fitted tree but the root, as a rule."""
    found, open_nodes = [], [(root, {})]
    while open_nodes:
        node, bounds = open_nodes.pop()
        if bounds:
            found.append(Rule(tuple((name, *limits) for name, limits in sorted(bounds.items()))))
        if node.subtreeDepth() > 0:
            name, cut = names[node.split().featureIndex()], node.split().threshold()
            low, high = bounds.get(name, (-math.inf, math.inf))
            open_nodes.append((node.leftChild(), bounds | {name: (low, min(high, cut))}))
            open_nodes.append((node.rightChild(), bounds | {name: (max(low, cut), high)}))
    return found


def fit_rules(labelled: DataFrame, names: list[str], trees: int = 12, depth: int = 3, penalty: float = 0.0005) -> RuleModel:
    """Fit on rows with the columns ``names`` and ``label`` (0 or 1).

    Without rows of both labels the model has no rules and scores the only
    label there is, or 1/2 without any row.
    """
    ones, rows = labelled.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("label")).first()
    if not 0 < ones < rows:
        return RuleModel(0.0 if not rows else 10.0 if ones else -10.0, ())
    vectors = labelled.select(F.col("label").cast("double"), *names, array_to_vector(F.array(*names)).alias("features"))
    boosted = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.3, seed=5, minInstancesPerNode=5).fit(vectors)
    rules = list(dict.fromkeys(rule for tree in boosted._java_obj.trees() for rule in tree_rules(tree.rootNode(), names)))
    holds = vectors.select("label", array_to_vector(F.array(*[rule.column().cast("double") for rule in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(holds.checkpoint())
    return RuleModel(float(lasso.intercept), tuple((rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray()) if w))


def fit_quality(documents: DataFrame, labels: DataFrame, row_id: str = "doc_id", text: str = "text", label: str = "quality",
                fit_rows: int = FIT_ROWS) -> RuleModel:
    """Learn ``label`` from the labelled documents, of which about ``fit_rows`` at most are used.

    Rows with a null id, label or text tell nothing; a document with several
    labels counts once for each.
    """
    known = labels.select(F.col(row_id).alias("_id"), F.col(label).cast("double").alias("label")).dropna()
    share = min(1.0, 0.95 * fit_rows / max(known.count(), 1))
    known = known.filter(F.pmod(F.xxhash64("_id", F.lit(3)), F.lit(1_000_000)) < int(share * 1_000_000))
    measures = statistics(F.col(text))
    # The sample is small at any size of the labels, so the texts stay where they are.
    rows = documents.filter(F.col(text).isNotNull()).join(F.broadcast(known), F.col(row_id) == F.col("_id")).select(
        "label", *[value.alias(name) for name, value in measures.items()])
    return fit_rules(rows.repartition(tasks_for(fit_rows)).checkpoint(), list(measures))


def with_quality(documents: DataFrame, model: RuleModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the score, from 0 to 1, of each text; null and empty texts are scored alike.

    A column named ``into`` is replaced; all others pass unchanged.
    """
    kept = [c for c in documents.columns if c != into]
    measured = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"),
                                *[value.alias(name) for name, value in statistics(F.col(text)).items()])
    # The score leaves through a one-row generator. A filter on it would otherwise
    # move below the statistics, which would then be worked out twice.
    return measured.select(*[F.col("_row").getField(c).alias(c) for c in kept], F.inline(F.array(F.struct(model.score().alias(into)))))
