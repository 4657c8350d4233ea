"""Classification and clustering with MLlib, safe on empty and single-class data.

A fitted model is applied as a plain column expression, so scoring needs no vectors and stays in
Spark's generated code.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    exp,
    lit,
    log,
    stddev_pop,
    struct,
)

from lakeworks.session import run_concurrently
from lakeworks.workspace import materialize


def logit(probability: Column) -> Column:
    """Return the log odds of a probability strictly between 0 and 1."""
    return log(probability / (1 - probability))


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def fit_logistic_regression(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression and return an expression for the probability of ``label_col``.

    If the training data has fewer than two classes, return the Laplace-smoothed base rate instead.
    """
    vector = array_to_vector(array(*feature_cols)).alias("features")
    train_df = materialize(
        train_df.select(vector, col(label_col).cast("double").alias("label"))
    )
    class_counts = dict(train_df.groupBy("label").count().collect())
    num_examples = sum(class_counts.values())
    if len(class_counts) < 2:
        return lit((class_counts.get(1.0, 0) + 1) / (num_examples + 2))
    # Regularization prevents extreme weights on small samples and weakens as the sample grows.
    model = LogisticRegression(regParam=10 / num_examples, tol=1e-4).fit(train_df)
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients)
    )
    return sigmoid(sum(terms, lit(model.intercept)))


def fit_kmeans(
    df: DataFrame, feature_cols: Sequence[str], num_clusters: int, num_runs: int = 3
) -> Column:
    """Fit k-means and return an expression for the zero-based index of a row's nearest centroid.

    Features must be non-null and are standardized to mean 0 and variance 1; a constant feature
    becomes 0. K-means can converge to a poor local optimum, so the lowest-cost model from
    ``num_runs`` seeded runs is used.
    """
    stats = df.agg(*(struct(avg(f), stddev_pop(f)) for f in feature_cols)).first()
    if not any(stddev for _, stddev in stats):
        return lit(0)
    scaled_features = [
        (col(feature) - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(feature_cols, stats)
    ]
    # Collapse duplicates into one weighted point so they cannot become several initial centroids.
    vector = array_to_vector(array(*scaled_features)).alias("features")
    points_df = materialize(df.groupBy(*feature_cols).count().select("count", vector))
    fit_funcs = [
        partial(
            KMeans(
                k=num_clusters, seed=seed, weightCol="count", maxIter=50, tol=0.01
            ).fit,
            points_df,
        )
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(df.sparkSession, *fit_funcs),
        key=lambda model: model.summary.trainingCost,
    )
    distances = [
        sum(
            F.pow(value - float(coord), 2)
            for value, coord in zip(scaled_features, centroid)
        )
        for centroid in sorted(map(tuple, best_model.clusterCenters()))
    ]
    candidates = [
        struct(d.alias("distance"), lit(n).alias("n")) for n, d in enumerate(distances)
    ]
    return array_min(array(*candidates))["n"]
