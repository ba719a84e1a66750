"""Binary classification by logistic regression on hashed categorical features."""

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat_ws,
    exp,
    floor,
    from_json,
    lit,
    log2,
    unwrap_udt,
    when,
    zeroifnull,
)

from shopclock.functions.evaluation import prevent_inlining
from shopclock.runtime import checkpoint

# Feature hashing needs no vocabulary, handles features unseen in training, and keeps the model size fixed.
NUM_FEATURES = 2**14

# L2 regularisation strength relative to the summed loss, so its effect decreases as the training set grows.
PENALTY = 10.0
MAX_ITERATIONS = 30


def categorical_feature(name: str, value: Column | str) -> Column:
    """Build the feature string ``name=value``. Null is treated as a separate category."""
    return concat_ws("=", lit(name), value)


def log_bucket(value: Column, buckets_per_doubling: int = 1) -> Column:
    """Return the value's log-scale bucket, or null if it is not positive."""
    return floor(log2(value) * buckets_per_doubling)


def assign_split(label: Column, is_held_out: Column) -> Column:
    """Return ``unlabelled`` if the label is null, ``test`` for held-out rows, and ``train`` otherwise."""
    return (
        when(label.isNull(), "unlabelled").when(is_held_out, "test").otherwise("train")
    )


def classify(examples: DataFrame, key_col: str) -> DataFrame:
    """Return each example's ``key_col``, ``label`` and ``split``, with the ``probability`` of the positive class.

    The model uses the ``traits`` array as features and is fitted on all rows in the ``train`` split. Rows
    with identical features and label are first aggregated into one weighted row. If the training data
    doesn't contain both classes, every row gets the Laplace-smoothed positive rate.
    """
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    weighted_df = examples.filter("split = 'train'").groupBy("traits", "label").count()
    train_df = checkpoint(
        hashing_tf.transform(weighted_df).select(
            "features", col("label").cast("int"), "count"
        )
    )
    totals = F.sum("count"), F.sum(col("label") * col("count"))
    num_rows, num_positives = train_df.agg(*map(zeroifnull, totals)).first()

    if 0 < num_positives < num_rows:
        estimator = LogisticRegression(
            weightCol="count",
            standardization=False,
            regParam=PENALTY / num_rows,
            maxIter=MAX_ITERATIONS,
            tol=1e-4,
        )
        probability = _probability(estimator.fit(train_df))
    else:
        probability = lit((num_positives + 1) / (num_rows + 2))
    features_df = hashing_tf.transform(examples).withColumn(
        "present", prevent_inlining(unwrap_udt("features")["indices"])
    )
    return features_df.select(
        key_col, "label", "split", probability.alias("probability")
    )


def _probability(model: LogisticRegressionModel) -> Column:
    """Build the model's probability as a column expression over ``present``, a row's active feature indices.

    ``model.transform`` would serialise the training summary, and with it the session, to the executors.
    That fails in a session that has ever used an ``Observation``.
    """
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    log_odds = aggregate(
        "present", lit(model.intercept), lambda acc, index: acc + weights[index]
    )
    return 1 / (1 + exp(-log_odds))
