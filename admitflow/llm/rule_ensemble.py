"""A quality classifier made of few readable rules.

Shallow trees are grown on labelled text statistics, each path from the root is taken as a rule (a
conjunction of thresholds), and a logistic regression with a lasso penalty keeps the rules that matter.
Rules and weights become one column expression, so scoring is a plain projection over the texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import stage
from admitflow.llm.text_statistics import FEATURES, labelled_statistics, let, statistics

Rule = tuple[tuple[str, str, float], ...]


@dataclass
class RuleEnsemble:
    """Weighted rules over text statistics."""

    intercept: float
    rules: list[tuple[float, Rule]]

    def score(self, text: Column) -> Column:
        """Probability, from 0 to 1, that the text is good."""

        def total(s: Column) -> Column:
            return sum((F.when(_holds(s, rule), weight).otherwise(0.0) for weight, rule in self.rules), F.lit(self.intercept))

        return 1 / (1 + F.exp(-let(statistics(text), total)))


def _holds(s: Column, rule: Rule) -> Column:
    held = F.lit(True)
    for feature, side, cut in rule:
        held = held & (s[feature] <= cut if side == "<=" else s[feature] > cut)
    return held


def _paths(node, path: Rule = ()) -> list[Rule]:
    """Every path from the root of a fitted tree to one of its nodes, the tightest threshold per feature and side."""
    tight: dict[tuple[str, str], float] = {}
    for feature, side, cut in path:
        pick = min if side == "<=" else max
        tight[feature, side] = pick(cut, tight.get((feature, side), cut))
    found = [tuple(sorted((f, side, cut) for (f, side), cut in tight.items()))] if path else []
    if node.subtreeDepth():
        feature, cut = FEATURES[node.split().featureIndex()], float(node.split().threshold())
        found += _paths(node.leftChild(), (*path, (feature, "<=", cut)))
        found += _paths(node.rightChild(), (*path, (feature, ">", cut)))
    return found


def fit_rules(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", trees: int = 15, depth: int = 3, lasso: float = 0.001,
    most: int = 30_000, id_col: str = "doc_id", text_col: str = "text",
) -> RuleEnsemble:
    """Learn from about ``most`` labelled texts (1: good, 0: poor), chosen by a hash of their ids.

    Rows without an id, a label or a partner are passed over. With one kind of label, or none, every text
    gets the same score: the smoothed share of good labels.
    """
    training = stage(labelled_statistics(docs, labels, most, id_col, text_col, label_col), "labelled-statistics")
    good, n = training.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    if good in (0, n):
        return RuleEnsemble(log((good + 1) / (n - good + 1)), [])
    points = training.select(F.col("label").cast("double"), array_to_vector(F.array(*FEATURES)).alias("x"))
    forest = RandomForestClassifier(
        featuresCol="x", labelCol="label", numTrees=trees, maxDepth=depth, seed=5, featureSubsetStrategy="onethird"
    ).fit(points)
    rules = sorted({path for tree in forest.trees for path in _paths(tree._java_obj.rootNode())})
    row = F.struct(*FEATURES)
    held = F.array(*[_holds(row, rule).cast("double") for rule in rules])
    lines = training.select(F.col("label").cast("double"), array_to_vector(held).alias("x"))
    model = LogisticRegression(
        featuresCol="x", labelCol="label", elasticNetParam=1.0, regParam=lasso, standardization=False, maxIter=60
    ).fit(lines)
    weights = [(float(w), rule) for w, rule in zip(model.coefficients, rules, strict=True) if w]
    return RuleEnsemble(float(model.intercept), weights)
