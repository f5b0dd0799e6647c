"""Logistic regression with a fallback for empty or single-class training data."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# Guards against non-convergence. Training normally ends much earlier, once the loss plateaus.
MAX_ITERATIONS = 500


def train_and_score(
    train_df: DataFrame, test_df: DataFrame, label_column: str, output_column: str
) -> DataFrame:
    """Fit a boolean label on the ``features`` vector and add its probability to ``test_df``.

    Falls back to the smoothed positive rate unless ``train_df`` contains both classes. Model
    probabilities are rounded to six decimals, as further digits depend on summation order.
    """
    row_count, positive_count = train_df.agg(
        F.count("*"), F.count_if(label_column)
    ).first()
    if positive_count in (0, row_count):
        return test_df.withColumn(
            output_column, F.lit((positive_count + 1) / (row_count + 2))
        )
    estimator = LogisticRegression(regParam=1e-3, maxIter=MAX_ITERATIONS, tol=1e-4)
    model = estimator.fit(
        train_df.select("features", F.col(label_column).cast("double").alias("label"))
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "the model of %s had not converged after %d iterations",
            label_column,
            MAX_ITERATIONS,
        )
    probability = F.round(vector_to_array("probability")[1], 6)
    return model.transform(test_df).select(
        *test_df.columns, probability.alias(output_column)
    )
