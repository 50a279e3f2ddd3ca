"""Quality scores from a sparse ensemble of rules.

Small trees are grown over statistics of the text, each on what the trees before it got wrong. Every path from
a root becomes a rule: some statistics within bounds. Lasso logistic regression weighs the rules and drops most. Those
that stay are compiled into one Spark column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import labelled_sample, remainder_of_id, utf8
from starling.llm.statistics import SHARES, text_statistics

FEATURES = ("n_words", *SHARES)
GOOD_FROM = 0.7
# The labelled documents that are learned from: at most so many of each label.
SAMPLE_PER_CLASS = 5000
HELD_OUT_OF, HELD_OUT = 4, 2
TREES, DEPTH, CUTS, LEAST_ROWS = 20, 3, 16, 5
PENALTY, ROUNDS = 0.002, 1500

Bound = tuple[str, bool, float]  # statistic, whether it must be above, value
Rule = tuple[Bound, ...]


def _grow(values: np.ndarray, rest: np.ndarray, rows: np.ndarray, path: Rule, rules: set[Rule], fitted: np.ndarray) -> None:
    """Splits ``rows`` where it explains most of ``rest``; adds each path to ``rules`` and leaves the leaf means in ``fitted``."""
    if path:
        rules.add(tuple(sorted(path)))
    best = (1e-9, None)
    if len(path) < DEPTH and len(rows) >= 2 * LEAST_ROWS:
        total = rest[rows].sum()
        for f in range(values.shape[1]):
            column = values[rows, f]
            for cut in np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 2)[1:-1])):
                above = column > cut
                n = int(above.sum())
                if LEAST_ROWS <= n <= len(rows) - LEAST_ROWS:
                    part = rest[rows[above]].sum()
                    gain = part ** 2 / n + (total - part) ** 2 / (len(rows) - n) - total ** 2 / len(rows)
                    best = max(best, (gain, (f, float(cut))), key=lambda b: b[0])
    if best[1] is None:
        fitted[rows] = rest[rows].mean()
        return
    f, cut = best[1]
    # between two seen values the middle is the fairer border
    higher, lower = values[rows, f][values[rows, f] > cut].min(), values[rows, f][values[rows, f] <= cut].max()
    border = float((higher + lower) / 2)
    above = values[rows, f] > border
    for side, part in ((True, rows[above]), (False, rows[~above])):
        _grow(values, rest, part, (*path, (FEATURES[f], side, border)), rules, fitted)


def _holds(rule: Rule, values: np.ndarray) -> np.ndarray:
    out = np.ones(len(values), bool)
    for name, above, border in rule:
        out &= (values[:, FEATURES.index(name)] > border) == above
    return out


@dataclass
class RuleEnsemble:
    """Weighted rules and the log-odds of a text that none fits."""
    base: float
    weights: dict[Rule, float]

    @classmethod
    def fit(cls, values: np.ndarray, labels: np.ndarray) -> RuleEnsemble:
        """From rows of ``FEATURES`` and labels 0 or 1. Without rows of both labels, all texts score alike."""
        share = (labels.sum() + 1) / (len(labels) + 2)
        base = float(np.log(share / (1 - share)))
        if not 0 < labels.sum() < len(labels):
            return cls(base, {})
        # both labels count the same in all, or rare failures would hardly matter
        weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
        rules: set[Rule] = set()
        odds = np.zeros(len(labels))
        draw = np.random.default_rng(5)
        for _ in range(TREES):
            rest = weight * (labels - 1 / (1 + np.exp(-odds)))
            rows, fitted = draw.permutation(len(labels))[:max(2 * LEAST_ROWS, len(labels) // 2)], np.zeros(len(labels))
            _grow(values, rest, np.sort(rows), (), rules, fitted)
            odds += 2 * fitted
        ordered = sorted(rules)
        holds = np.stack([_holds(r, values) for r in ordered], 1).astype(float)
        centre = holds.mean(0)
        scaled = (holds - centre) / np.maximum(holds.std(0), 0.05)
        # proximal gradient steps with momentum; the base is not penalised
        step = 4 * len(labels) / np.linalg.norm(scaled, 2) ** 2 / weight.max()
        w, ahead, b, speed = np.zeros(len(ordered)), np.zeros(len(ordered)), 0.0, 1.0
        for _ in range(ROUNDS):
            error = weight * (1 / (1 + np.exp(-(scaled @ ahead + b))) - labels) / len(labels)
            moved = ahead - step * (scaled.T @ error)
            new = np.sign(moved) * np.maximum(np.abs(moved) - step * PENALTY, 0)
            b -= float(error.sum())
            faster = (1 + np.sqrt(1 + 4 * speed ** 2)) / 2
            ahead, w, speed = new + (speed - 1) / faster * (new - w), new, faster
        w = w / np.maximum(holds.std(0), 0.05)
        return cls(float(b - w @ centre), {r: float(x) for r, x in zip(ordered, w) if x})

    def column(self, statistics: str) -> Column:
        """The score, 0 to 1, as an expression over the struct column ``statistics``."""
        odds = F.lit(self.base)
        for rule, weight in self.weights.items():
            holds = F.lit(True)
            for name, above, border in rule:
                value = F.col(f"{statistics}.{name}")
                holds = holds & ((value > border) if above else (value <= border))
            odds = odds + F.when(holds, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def quality_model(documents: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """An ensemble learned from a bounded sample of the labelled documents that are not held out."""
    rows = labelled_sample(documents, labels, "quality", HELD_OUT_OF, HELD_OUT, SAMPLE_PER_CLASS)
    stats = rows.select("doc_id", "label", text_statistics(utf8("text")).alias("s")).select("doc_id", "label", *(f"s.{f}" for f in FEATURES))
    learned = stats.toPandas().sort_values(["doc_id", *FEATURES])
    return RuleEnsemble.fit(learned[list(FEATURES)].to_numpy(float), learned["label"].to_numpy())


def score_quality(documents: DataFrame, model: RuleEnsemble) -> DataFrame:
    """``documents`` with ``quality_score``, 0 to 1; NULL counts as an empty text, whose statistics are all 0."""
    columns = [F.col(f"`{c}`") for c in documents.columns if c != "quality_score"]
    described = documents.select(F.struct(*columns).alias("row"), text_statistics(utf8("text")).alias("statistics"))
    return described.select("row.*", model.column("statistics").alias("quality_score"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every row of ``documents``, and whether its label was held out of training."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    model = quality_model(documents, spark.read.parquet(f"{source_dir}/labels.parquet"))
    scored = score_quality(documents, model)
    return scored.select("doc_id", (remainder_of_id(HELD_OUT_OF) == HELD_OUT).alias("held_out"),
                         F.col("quality_score").alias("score"), (F.col("quality_score") >= GOOD_FROM).cast("int").alias("predicted"))
