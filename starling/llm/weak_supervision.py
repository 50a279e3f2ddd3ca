"""Quality filtering by weak supervision.

Rules vote for or against a document or abstain. How often each rule is right is estimated from how
the rules agree over all documents, by expectation-maximisation, and a document stays if its
posterior probability of being good is high enough. No labels are used.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.common import utf8
from starling.llm.statistics import COUNTS, VARIETY, text_statistics
from starling.session import checkpointed

KEEP_FROM = 0.5
ROUNDS = 100
# Where the estimate starts: the chance that a rule which votes on a document votes against it, for good documents,
# for the rule that a kind of bad document breaks, and for the other rules on it; and the share of each kind.
GOOD_BREAKS, KIND_BREAKS, OTHER_BREAKS = 0.002, 0.95, 0.2
KIND_SHARE = 0.02
# Rules are written to be right when they vote against: good documents break one no more often than this.
MOST_GOOD_BREAKS = 0.005
PRIOR_ROWS = 5
# Rule: (statistic, votes good up to, votes bad from); between the two it abstains.
RULES = {
    "few symbols": ("symbol_share", 0.02, 0.06),
    "few capitals": ("upper_share", 0.25, 0.5),
    "few repeats": ("repeat_share", 0.2, 0.5),
    "few equal lines": ("dup_line_share", 0.2, 0.5),
    "few digits": ("digit_share", 0.1, 0.3),
    "varied words": ("sameness", 0.8, 0.93),
    "usual word length": ("length_gap", 4.0, 8.0),
}


def _votes(s: str) -> Column:
    """One digit for each rule: 2 good, 0 bad, 1 abstains."""
    values = {"sameness": 1 - F.col(f"{s}.{VARIETY}"),
              "length_gap": F.abs(F.col(f"{s}.word_length") - 6)}
    digits = []
    for statistic, good, bad in RULES.values():
        value = values.get(statistic, F.col(f"{s}.{statistic}"))
        digits.append(F.when(value <= good, "2").when(value >= bad, "0").otherwise("1"))
    return F.when(F.col(f"{s}.n_words") == 0, "0" * len(RULES)).otherwise(F.concat(*digits))


def estimate_posteriors(patterns: dict[str, int], rounds: int = ROUNDS) -> dict[str, float]:
    """The probability of a good document for each vote pattern, from how many documents show it.

    Bad documents are of several kinds, one for each rule that may break, because a document full of symbols
    need not repeat itself. For good documents and for each kind, every rule has a chance to vote against,
    independent of the other rules. A rule that abstains says nothing.
    """
    if not patterns:
        return {}
    votes = np.array([[int(v) for v in p] for p in patterns])
    counts = np.array(list(patterns.values()), float)
    against, favour, rules = (votes == 0).astype(float), (votes == 2).astype(float), votes.shape[1]
    first = np.full((rules + 1, rules), OTHER_BREAKS)
    first[0], first[np.arange(rules) + 1, np.arange(rules)] = GOOD_BREAKS, KIND_BREAKS
    first_share = np.full(rules + 1, KIND_SHARE)
    first_share[0] = 1 - rules * KIND_SHARE
    breaks, share = first, first_share
    for _ in range(rounds):
        score = np.log(share)[:, None] + np.log(breaks) @ against.T + np.log(1 - breaks) @ favour.T
        belief = np.exp(score - score.max(0))
        belief /= belief.sum(0)
        weights = counts * belief
        # the first chances count as much as PRIOR_ROWS documents, which keeps all chances off 0 and 1
        breaks = (weights @ against + PRIOR_ROWS * first) / (weights @ (against + favour) + PRIOR_ROWS)
        breaks[0] = np.minimum(breaks[0], MOST_GOOD_BREAKS)
        share = (weights.sum(1) + PRIOR_ROWS * first_share) / (counts.sum() + PRIOR_ROWS)
    return dict(zip(patterns, belief[0].tolist()))


def judge_quality(documents: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """(doc_id, counts of the text, base_failed, quality, kept) for every document.

    ``base_failed``: under 50 words, or over half the words in repeated windows of three. ``quality`` is the
    posterior from the votes. ``kept``: not ``base_failed``, and ``quality`` is at least ``keep_from``.
    NULL and empty texts have no words and fail. Repeated rows stay and each counts.
    """
    stats = checkpointed(documents.select("doc_id", text_statistics(utf8("text")).alias("s")).withColumn("votes", _votes("s")))
    # at most 3 ** len(RULES) patterns, however many documents there are
    seen = {r["votes"]: r["count"] for r in stats.groupBy("votes").count().orderBy("votes").collect()}
    posteriors = estimate_posteriors(seen)
    table = documents.sparkSession.createDataFrame(list(posteriors.items()), "votes string, quality double")
    base_failed = (F.col("s.n_words") < 50) | (100 * F.col("s.n_repeat_words") > 50 * F.col("s.n_words"))
    return (stats.join(F.broadcast(table), "votes", "left")
            .select("doc_id", *(f"s.{c}" for c in COUNTS), base_failed.alias("base_failed"), "quality",
                    (~base_failed & (F.col("quality") >= keep_from)).alias("kept")))


def quality_votes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts and the weakly supervised verdict for every row of ``documents``."""
    return judge_quality(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("quality")
