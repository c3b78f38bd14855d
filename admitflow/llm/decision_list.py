"""Quality rules learnt as a decision list: ordered threshold conjunctions, the first that holds decides.

Sequential covering: a rule grows one threshold at a time by information gain on two thirds of the
labelled texts, is cut back to the part that does best on the other third, and the texts it covers are set
aside before the next one grows. All counting is done by Spark over binned statistics; the resulting list
is an ordered conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import stage
from admitflow.llm.text_statistics import FEATURES, labelled_statistics

Condition = tuple[int, str, int]  # feature, side, bin


@dataclass
class DecisionList:
    """Rules for rejecting a text, in order, each a list of (feature, side, threshold)."""

    rules: list[list[tuple[str, str, float]]]

    def rejected_by(self, s: Column) -> Column:
        """Number of the first rule that holds for the statistics ``s``; null if the text is to be kept."""
        verdict = F.lit(None).cast("int")
        for number, rule in reversed(list(enumerate(self.rules, 1))):
            held = F.lit(True)
            for feature, side, cut in rule:
                held = held & (s[feature] <= cut if side == "<=" else s[feature] > cut)
            verdict = F.when(held, F.lit(number)).otherwise(verdict)
        return verdict


def _bin(feature: str, cuts: list[float]) -> Column:
    """How many of the cuts lie below the value."""
    return F.size(F.filter(F.lit(cuts), lambda cut: F.col(feature) > cut)) if cuts else F.lit(0)


def _all(conditions: list[Condition]) -> Column:
    held = F.lit(True)
    for feature, side, cut in conditions:
        column = F.col("bins")[feature]
        held = held & (column <= cut if side == "<=" else column > cut)
    return held


def _grow(cells: DataFrame, longest: int) -> list[Condition]:
    """Add the condition with the highest information gain until no good text is covered."""
    rule: list[Condition] = []
    while len(rule) < longest:
        counts = (
            cells.where(F.col("grow") & _all(rule)).select("poor", "n", F.posexplode("bins"))
            .groupBy("pos", "col").agg(F.sum(F.col("n") * F.col("poor")).alias("poor"), F.sum("n").alias("n")).collect()
        )
        of = {(r["pos"], r["col"]): (r["poor"], r["n"]) for r in counts}
        poor, n = (sum(v[k] for (pos, _), v in of.items() if pos == 0) for k in (0, 1))
        if not poor or poor == n:
            break
        best, chosen = 0.0, None
        for feature in range(len(FEATURES)):
            bins = sorted(b for pos, b in of if pos == feature)
            below = [0, 0]
            for cut in bins[:-1]:
                below = [below[k] + of[feature, cut][k] for k in (0, 1)]
                for side, p, t in (("<=", *below), (">", poor - below[0], n - below[1])):
                    gain = p * (log2(p / t) - log2(poor / n)) if p else 0.0
                    if gain > best:
                        best, chosen = gain, (feature, side, cut)
        if chosen is None:
            break
        rule.append(chosen)
    return rule


def learn_decision_list(
    docs: DataFrame, labels: DataFrame, label_col: str = "quality", most: int = 30_000, bins: int = 24, longest: int = 3,
    rules: int = 8, precision: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
) -> DecisionList:
    """Learn rules for poor texts (label 0) from about ``most`` labelled ones, chosen by a hash of their ids.

    A rule is kept if at least ``precision`` of the texts it covers in the pruning third are poor. Rows
    without an id, a label or a partner are passed over; without poor labels the list is empty.
    """
    training = stage(labelled_statistics(docs, labels, most, id_col, text_col, label_col), "labelled-statistics")
    shares = [k / bins for k in range(1, bins)]
    poor = F.col("label") == 0
    marks = training.agg(
        *[F.array_union(F.percentile_approx(F.when(poor, F.col(f)), shares), F.percentile_approx(f, shares)).alias(f) for f in FEATURES]
    ).first()
    cuts = [sorted(set(marks[f] or [])) for f in FEATURES]
    binned = F.array(*[_bin(f, c) for f, c in zip(FEATURES, cuts, strict=True)])
    cells = stage(
        training.groupBy(binned.alias("bins"), poor.cast("int").alias("poor"), (F.pmod(F.xxhash64("id", F.lit(3)), F.lit(3)) > 0).alias("grow"))
        .agg(F.count("*").alias("n")),
        "statistic-cells",
    )
    found: list[list[Condition]] = []
    while len(found) < rules and (rule := _grow(cells, longest)):
        fits = [_all(rule[:k]) for k in range(1, len(rule) + 1)]
        held = cells.where(~F.col("grow")).agg(
            *[F.sum(F.when(fit, F.col("n") * F.col("poor"))) for fit in fits], *[F.sum(F.when(fit, F.col("n"))) for fit in fits]
        ).first()
        worth = [((2 * (held[k] or 0) - (held[k + len(rule)] or 0)) / (held[k + len(rule)] or 1), -k) for k in range(len(rule))]
        keep = 1 - max(worth)[1]
        if (held[keep - 1] or 0) < precision * (held[keep - 1 + len(rule)] or 1):
            break
        found.append(rule[:keep])
        cells = cells.where(~_all(rule[:keep]))
    # A bin is the number of cuts below a value, so "bin <= b" means "value <= cut b".
    return DecisionList([[(FEATURES[f], side, cuts[f][cut]) for f, side, cut in rule] for rule in found])
