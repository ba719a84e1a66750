"""Filter documents by weak supervision: combine heuristic rules without labels, so no single rule decides.

Each rule votes good or bad, or abstains. A vote is assumed to be correct with the rule's unknown
*accuracy*, independently of the other votes. Expectation-maximisation estimates the accuracies from rule
agreement across the corpus, and documents are filtered on their posterior probability of being good.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit, signum, sqrt, when

from shopclock.llm.profiles import profile_count, profile_ratio

# Fitting collects one count per vote pattern, so at most 3 ** MAX_RULES rows reach the driver.
MAX_RULES = 13

# Prior accuracy and its weight in pseudo-votes, which stabilize the estimates for rules that rarely vote.
PRIOR_ACCURACY, PRIOR_VOTES = 0.8, 10
# Accuracy bounds: every rule is assumed to be better than chance, but never perfect.
LEAST_ACCURACY, MOST_ACCURACY = 0.55, 0.99
MAX_ITERATIONS = 1000


def vote(bad: Column | bool = False, good: Column | bool = False) -> Column:
    """Build a vote column: -1 where ``bad`` is true, else 1 where ``good`` is true, else 0 (abstain)."""
    return when(lit(bad), -1).when(lit(good), 1).otherwise(0)


def standard_rules() -> dict[str, Column]:
    """Return the default rules on the ``profile`` column, intended for prose in space-delimited languages.

    The absence of one defect is weak evidence, so most rules abstain rather than vote good. The
    word-composition rules also don't vote good on texts with many consecutive duplicate words.
    """
    num_words = profile_count("n_words")
    mean_word_length = profile_ratio("word_chars", "n_words")
    plain_ratio = profile_ratio("n_plain_words", "n_words")
    short_ratio = profile_ratio("n_short_words", "n_words")
    sentence_end_ratio = profile_ratio("n_sentence_ends", "n_words")
    is_varied = profile_ratio("n_echo_words", "n_words") <= 0.3
    return {
        "too_short": vote(bad=num_words < 20),
        "symbols": vote(bad=profile_ratio("n_symbols", "n_words") > 0.1),
        "few_letters": vote(bad=profile_ratio("n_letters", "word_chars") < 0.8),
        "capitals": vote(bad=profile_ratio("n_capitals", "n_letters") > 0.4),
        "exclamations": vote(bad=profile_ratio("n_exclamations", "n_words") > 0.2),
        "word_length": vote(bad=~mean_word_length.between(3, 12)),
        "echoes": vote(bad=~is_varied),
        "repeats": vote(
            bad=(profile_ratio("n_repeat_words", "n_words") > 0.3)
            | (profile_ratio("n_dup_lines", "n_lines") > 0.3)
        ),
        "small_vocabulary": vote(
            bad=profile_count("n_distinct_words") < 2 * sqrt(num_words)
        ),
        "plain_words": vote(
            bad=plain_ratio < 0.7, good=is_varied & (plain_ratio > 0.8)
        ),
        "function_words": vote(
            bad=(short_ratio < 0.05) & (num_words >= 50),
            good=is_varied & short_ratio.between(0.1, 0.7),
        ),
        "sentences": vote(
            bad=(sentence_end_ratio < 0.005) & (num_words >= 100),
            good=is_varied & sentence_end_ratio.between(0.02, 0.3),
        ),
    }


@dataclass(frozen=True)
class LabelModel:
    rules: Mapping[str, Column]
    accuracies: Mapping[str, float]
    good_share: float

    def judge(self, df: DataFrame, min_probability: float = 0.5) -> DataFrame:
        """Add ``quality_probability`` and ``kept``, overwriting existing columns with those names.

        A row on which all rules abstain gets the prior ``good_share``. The ``min_probability``
        threshold is inclusive. The standard rules vote against null and empty texts.
        """
        log_likelihood_ratio = sum(
            _sign(self.rules[name]) * float(_log_odds(accuracy))
            for name, accuracy in self.accuracies.items()
        )
        log_odds = lit(float(_log_odds(self.good_share))) + log_likelihood_ratio
        scored = df.withColumn("quality_probability", 1 / (1 + exp(-log_odds)))
        return scored.withColumn("kept", col("quality_probability") >= min_probability)


def fit_label_model(
    df: DataFrame, rules: Mapping[str, Column] | None = None, good_share: float = 0.5
) -> LabelModel:
    """Estimate each rule's accuracy from its votes on all rows of ``df``. Duplicate rows are each counted.

    ``rules`` are numeric columns whose sign is the vote; null also means abstain. The default,
    :func:`standard_rules`, requires a ``profile`` column. For empty input, the accuracies stay at their prior.

    ``good_share`` is the prior probability that a document is good. It is fixed rather than fitted, because
    one-sided rules are best explained by a degenerate corpus that is all good or all bad.
    """
    rules = standard_rules() if rules is None else rules
    if not (1 <= len(rules) <= MAX_RULES and 0 < good_share < 1):
        raise ValueError(
            f"there must be 1 to {MAX_RULES} rules, and good_share must lie between 0 and 1"
        )
    votes = [
        _sign(rule).alias(f"vote_{index}") for index, rule in enumerate(rules.values())
    ]
    patterns = np.column_stack(
        [column.to_numpy() for column in df.groupBy(*votes).count().toArrow().columns]
    )
    patterns = patterns[np.lexsort(patterns.T)]
    accuracies = estimate_accuracies(patterns[:, :-1], patterns[:, -1], good_share)
    return LabelModel(rules, dict(zip(rules, accuracies.tolist())), good_share)


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, good_share: float
) -> np.ndarray:
    """Estimate rule accuracies from vote patterns and their counts, using expectation-maximisation."""
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    total_votes = counts @ (votes != 0) + PRIOR_VOTES
    for _ in range(MAX_ITERATIONS):
        expected_good = counts / (
            1 + np.exp(-_log_odds(good_share) - votes @ _log_odds(accuracies))
        )
        expected_correct = (
            expected_good @ (votes > 0)
            + (counts - expected_good) @ (votes < 0)
            + PRIOR_ACCURACY * PRIOR_VOTES
        )
        previous_accuracies = accuracies
        accuracies = (expected_correct / total_votes).clip(
            LEAST_ACCURACY, MOST_ACCURACY
        )
        if np.abs(accuracies - previous_accuracies).max() < 1e-10:
            break
    return accuracies


def _sign(rule: Column) -> Column:
    return coalesce(signum(rule), lit(0)).cast("byte")


def _log_odds(probability):
    return np.log(probability / (1 - probability))
