"""Quality filtering by weak supervision.

Each rule is a labeling function that votes good, votes bad or abstains based on a text's measures.
Rule weights are not set by hand: expectation-maximization estimates each rule's accuracy from vote
agreement across the corpus. Texts are then scored by their posterior probability of being good, so
one negative vote from an unreliable rule does not drop a text, as it would if all rules had to pass.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.corpus import doc_id, read_table, text_or_empty
from lodgeflow.llm.text_measures import compute_text_measures
from lodgeflow.sources.scratch import materialize

THRESHOLD = 0.5

# Prior for both rule accuracy and the fraction of good texts, and its weight as a pseudo-count.
PRIOR_ACCURACY = 0.8
PRIOR_TEXTS = 10

# Fitting collects one row per vote pattern, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

_MAX_STEPS = 500

# Reject texts that are too short or too repetitive, regardless of the votes.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """Labeling function on a SQL ``measure``: bad outside ``tolerated``, good within ``typical``.

    It abstains otherwise, including on nulls. A rule without a typical range never votes good.
    """

    name: str
    measure: str
    tolerated: tuple[float, float]
    typical: tuple[float, float] | None = None

    @property
    def vote(self) -> Column:
        """1 for good, -1 for bad and 0 for an abstention."""
        value = F.expr(self.measure)
        vote = F.when(~value.between(*self.tolerated), -1)
        return (
            vote.when(value.between(*self.typical), 1) if self.typical else vote
        ).otherwise(0)


RULES = (
    QualityRule("length", "n_words", (50, math.inf)),
    QualityRule(
        "function_words", "try_divide(n_short_words, n_words)", (0.1, 0.8), (0.2, 0.6)
    ),
    QualityRule(
        "sentences", "try_divide(n_sentence_ends, n_words)", (0.005, 0.4), (0.04, 0.2)
    ),
    QualityRule("symbols", "try_divide(n_symbols, n_words)", (0, 0.1), (0, 0.02)),
    QualityRule("letter_words", "try_divide(n_letter_words, n_words)", (0.8, 1)),
    QualityRule("word_length", "try_divide(word_chars, n_words)", (3, 10)),
    QualityRule("repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.4)),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.3)),
    QualityRule(
        "repeated_line_words", "try_divide(n_dup_line_words, n_words)", (0, 0.2)
    ),
    QualityRule("echoes", "try_divide(n_echoes, n_words)", (0, 0.1)),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", (0, 0.3)),
    QualityRule("digits", "try_divide(n_digits, word_chars)", (0, 0.25)),
)


@dataclass(frozen=True)
class LabelModel:
    """The estimated fraction of good texts and each rule's accuracy when it does not abstain."""

    rules: tuple[QualityRule, ...]
    good_share: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls, measures: DataFrame, rules: Sequence[QualityRule] = RULES
    ) -> "LabelModel":
        """Estimate the class prior and rule accuracies from all ``measures`` rows, without labels.

        Spark counts the vote patterns, which are sufficient statistics for the fit. Accuracies are
        clipped to at least 0.5, which also determines which of the classes is "good".
        """
        if not 0 < len(rules) <= MAX_RULES:
            raise ValueError(f"a label model has between 1 and {MAX_RULES} rules")
        patterns = measures.groupBy(*(rule.vote for rule in rules)).count()
        patterns = patterns.toDF(*map(str, range(len(rules) + 1))).toArrow()
        table = np.stack([column.to_numpy() for column in patterns.columns], axis=1)
        table = table[np.lexsort(table.T)]
        votes, counts = table[:, :-1], table[:, -1]

        def smooth_rate(successes, total):
            return (successes + PRIOR_TEXTS * PRIOR_ACCURACY) / (total + PRIOR_TEXTS)

        good_share = PRIOR_ACCURACY
        accuracies = np.full(len(rules), PRIOR_ACCURACY)
        for _ in range(_MAX_STEPS):
            expected_good = counts / (
                1 + np.exp(-_log_odds(good_share) - votes @ _log_odds(accuracies))
            )
            expected_correct = expected_good @ (votes > 0) + (
                counts - expected_good
            ) @ (votes < 0)
            previous_params = np.append(accuracies, good_share)
            good_share = smooth_rate(expected_good.sum(), counts.sum())
            accuracies = np.maximum(
                smooth_rate(expected_correct, counts @ (votes != 0)), 0.5
            )
            if np.allclose(
                np.append(accuracies, good_share), previous_params, rtol=0, atol=1e-9
            ):
                break
        return cls(tuple(rules), float(good_share), tuple(accuracies.tolist()))

    @property
    def probability(self) -> Column:
        """The posterior probability that a text is good, given its measures."""
        weighted_votes = (
            r.vote * float(_log_odds(a)) for r, a in zip(self.rules, self.accuracies)
        )
        return 1 / (
            1 + F.exp(-sum(weighted_votes, F.lit(float(_log_odds(self.good_share)))))
        )


def judge_quality(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    threshold: float = THRESHOLD,
) -> tuple[DataFrame, LabelModel]:
    """Score each document's quality and return the results with the fitted label model.

    The output has ``doc_id``, all fields from ``compute_text_measures``, ``base_failed``,
    ``objections`` (the names of rules that voted bad), the ``quality`` probability and ``kept``,
    which is true if the base check passed and quality is at least ``threshold``.

    Null or empty text has no words and fails the base check. Every row is used for fitting and is
    scored, including duplicates and rows with a null id. Other columns are ignored. Empty input
    returns an empty DataFrame and a model equal to the prior.
    """
    with_measures = documents.select(
        doc_id(), compute_text_measures(text_or_empty()).alias("measures")
    )
    measures = materialize(with_measures.select("doc_id", "measures.*"))
    model = LabelModel.fit(measures, rules)
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.vote < 0, rule.name) for rule in rules))
    )
    scored = measures.select(
        "*",
        F.expr(BASE_FAILURE_CONDITION).alias("base_failed"),
        failed_rules.alias("objections"),
        model.probability.alias("quality"),
    )
    return (
        scored.withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
        ),
        model,
    )


def query_judge_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic counts, quality score and filter decision."""
    scored, _ = judge_quality(read_table(spark, sf_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return scored.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def _log_odds(probability):
    return np.log(probability / (1 - probability))
