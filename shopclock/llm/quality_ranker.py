"""A quality classifier trained on pairwise preferences with a Bradley-Terry model.

Each document has a *raw score* that is linear in its text features. One document is preferred to another
with probability ``sigmoid(raw score difference)``, so the model is fitted by minimizing logistic loss on feature
differences. This determines a ranking but no intercept, so the threshold is a quantile of the corpus's raw scores.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    xxhash64,
)

from shopclock.llm.profiles import profile_count, profile_ratio

# Maximum number of labelled rows used for training, sampled by a hash of their id.
MAX_TRAINING_ROWS = 50_000
PAIRS_PER_ROW = 4
RIDGE = 1e-4

# Quantiles come from a histogram of raw scores, in which each bin spans about a 1% change in odds.
STEPS_PER_UNIT = 128
MAX_RAW_SCORE = 256


def _features() -> list[Column]:
    per_character = [
        "n_letters",
        "n_capitals",
        "n_digits",
        "n_symbols",
        "n_exclamations",
        "n_words",
    ]
    per_word = ["n_plain_words", "n_short_words", "n_sentence_ends"]
    per_word += ["n_distinct_words", "n_echo_words", "n_repeat_words"]
    ratios = [
        *(profile_ratio(name, "word_chars") for name in per_character),
        *(profile_ratio(name, "n_words") for name in per_word),
        profile_ratio("n_dup_lines", "n_lines"),
        1 / (profile_count("n_words") + 1),
    ]
    # All ratios are in [0, 1]. Square roots amplify small values, so rare signals can still have a large effect.
    return [*ratios, *map(sqrt, ratios)]


@dataclass(frozen=True)
class QualityRanker:
    weights: tuple[float, ...]
    threshold: float  # minimum accepted raw score
    rejected_share: float  # fraction of the fitted corpus below the threshold

    def score(self, profiles: DataFrame, score_cutoff: float = 0.3) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= score_cutoff``, else 0) to rows with a ``profile``.

        The score is the probability of being preferred to a fixed reference, chosen so that a document at the
        threshold scores ``score_cutoff``. It depends only on the text, so identical texts tie. Null and empty
        texts are scored too. Existing ``score`` and ``predicted`` columns are overwritten.
        """
        odds_against = (
            (1 - score_cutoff)
            / score_cutoff
            * exp(self.threshold - _raw_score(self.weights))
        )
        scored = profiles.withColumn("score", 1 / (1 + odds_against))
        return scored.withColumn(
            "predicted", (col("score") >= score_cutoff).cast("int")
        )


def fit_quality_ranker(
    profiles: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
) -> QualityRanker:
    """Fit a ranker to corpus ``profiles`` (``doc_id``, ``profile``) using ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Each preference pair is a random good and a random bad document drawn from at most ``max_training_rows``
    labelled rows. The threshold is a quantile of the raw scores of *all* rows: the highest that rejects no
    more than ``reject_share``, or by default the one that best separates the labelled rows.

    Labels that are null, or whose id is null or not in the corpus, are ignored. Labels are deduplicated,
    with conflicts resolved as bad. Duplicate documents are each counted. If either class has no examples,
    there are no preference pairs, so all documents tie and are accepted.
    """
    features, is_good = _sample_training_rows(profiles, labels, max_training_rows, seed)
    if is_good.all() or not is_good.any():
        return QualityRanker((0.0,) * features.shape[1], -1.0, 0.0)

    rng = np.random.default_rng(seed)
    num_pairs = PAIRS_PER_ROW * len(features)
    differences = rng.choice(features[is_good], num_pairs)
    differences -= rng.choice(features[~is_good], num_pairs)
    weights = tuple(fit_preferences(differences).tolist())

    thresholds, rejected_shares = _compute_quantiles(profiles, weights)
    if reject_share is None:
        threshold_index = _find_best_threshold(thresholds, features @ weights, is_good)
    else:
        threshold_index = (
            np.searchsorted(rejected_shares, reject_share, side="right") - 1
        )
    return QualityRanker(
        weights,
        float(thresholds[threshold_index]),
        float(rejected_shares[threshold_index]),
    )


def fit_preferences(differences: np.ndarray, ridge: float = RIDGE) -> np.ndarray:
    """Return the weights that minimize L2-regularized logistic loss, using Newton's method.

    Each row of ``differences`` is the preferred document's features minus the other document's.
    """

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, differences @ -weights).mean()
            + ridge / 2 * weights @ weights
        )

    weights, previous_loss = np.zeros(differences.shape[1]), math.inf
    while (current_loss := loss(weights)) < previous_loss - 1e-12:
        misrank_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - misrank_prob @ differences / len(misrank_prob)
        hessian = (
            differences.T * (misrank_prob * (1 - misrank_prob))
        ) @ differences / len(misrank_prob) + ridge * np.eye(len(weights))
        newton_step = np.linalg.solve(hessian, gradient)
        while loss(weights - newton_step) > current_loss:
            newton_step /= 2
        weights, previous_loss = weights - newton_step, current_loss
    return weights


def _raw_score(weights: tuple[float, ...]) -> Column:
    weighted_sum = sum(
        feature * weight for feature, weight in zip(_features(), weights, strict=True)
    )
    return least(greatest(weighted_sum, lit(-MAX_RAW_SCORE)), lit(MAX_RAW_SCORE))


def _sample_training_rows(
    profiles: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    deduplicated_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    features = _features()
    labelled = profiles.select("doc_id", array(*features).alias("features")).join(
        deduplicated_labels, "doc_id"
    )
    # A limit alone would fetch max_rows from every task. Downsampling first leaves up to 2 * max_rows in total.
    sample_hash = xxhash64(lit(seed), "doc_id")
    downsample_factor = max(1, labelled.count() // max_rows)
    sample = (
        labelled.filter(sample_hash % downsample_factor == 0)
        .orderBy(sample_hash, "doc_id", "features")
        .limit(max_rows)
        .toArrow()
    )
    values = sample["features"].combine_chunks().flatten().to_numpy()
    return values.reshape(-1, len(features)), sample["quality"].to_numpy() == 1


def _compute_quantiles(
    profiles: DataFrame, weights: tuple[float, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return thresholds midway between non-empty histogram bins, and the fraction of all rows below each.

    At most ``2 * MAX_RAW_SCORE * STEPS_PER_UNIT + 1`` counts are collected to the driver.
    """
    score_bin = floor(_raw_score(weights) * STEPS_PER_UNIT).alias("step")
    bins, counts = np.array(sorted(profiles.groupBy(score_bin).count().collect())).T
    boundaries = np.concatenate([[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2])
    return boundaries / STEPS_PER_UNIT, (np.cumsum(counts) - counts) / counts.sum()


def _find_best_threshold(
    thresholds: np.ndarray, raw_scores: np.ndarray, is_good: np.ndarray
) -> int:
    """Return the index of the threshold that misclassifies the fewest labelled rows.

    Among tied thresholds, the one closest to the midpoint of their range is chosen.
    """
    good_below, bad_below = (
        np.searchsorted(np.sort(raw_scores[mask]), thresholds)
        for mask in (is_good, ~is_good)
    )
    errors = good_below + ((~is_good).sum() - bad_below)
    best_indices = np.flatnonzero(errors == errors.min())
    return best_indices[
        np.abs(
            thresholds[best_indices] - thresholds[best_indices[[0, -1]]].mean()
        ).argmin()
    ]
