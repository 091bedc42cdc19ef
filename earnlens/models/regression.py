"""Linear models, fitted by MLlib and applied as plain column expressions."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earnlens.errors import ConvergenceError

log = logging.getLogger(__name__)

# L2 regularisation strength, as an equivalent number of rows. It keeps the fit well defined with
# few rows or collinear features, and its effect shrinks as the row count grows.
_PRIOR_ROWS = 0.1
_MAX_STEPS = 500


class EvaluatedPredictions(NamedTuple):
    """A model's predictions and its evaluation metrics on held-out rows."""

    predictions: DataFrame
    metrics: dict[str, float | None]


def fit_predictor(
    train_df: DataFrame,
    features: Sequence[Column],
    label: Column,
    family: str = "gaussian",
) -> Column:
    """Fit a GLM and return its linear predictor of `label` (log odds if `family` is binomial).

    Rows with a null label are ignored, and a constant label gives a constant predictor. Binomial
    labels are smoothed with a pseudocount of 0.5 per class, so log odds stay finite even under
    perfect separation. If there are no labelled rows, log a warning and predict 0.
    """
    feature_vector = array_to_vector(F.array(*features)).alias("features")
    labelled_df = train_df.filter(label.isNotNull()).select(
        feature_vector, label.cast("double").alias("label")
    )
    num_rows, min_label, max_label = labelled_df.agg(
        F.count("*"), F.min("label"), F.max("label")
    ).first()
    if not num_rows:
        log.warning(
            "there is no labelled row to learn from, so the model predicts no effect"
        )
        return F.lit(0.0)
    if min_label == max_label:
        if family == "binomial":
            return F.lit(
                math.log(
                    (num_rows * min_label + 0.5) / (num_rows * (1 - min_label) + 0.5)
                )
            )
        return F.lit(min_label)
    if family == "binomial":
        labelled_df = labelled_df.withColumn(
            "label", (num_rows * F.col("label") + 0.5) / (num_rows + 1)
        )

    model = GeneralizedLinearRegression(
        family=family, regParam=_PRIOR_ROWS / num_rows, tol=1e-4, maxIter=_MAX_STEPS
    ).fit(labelled_df)
    if model.summary.numIterations >= _MAX_STEPS:
        raise ConvergenceError(
            f"the regression has not settled after {_MAX_STEPS} steps"
        )
    terms = (
        feature * weight
        for feature, weight in zip(features, model.coefficients.tolist())
    )
    return sum(terms, F.lit(model.intercept))


def clamp(value: Column, limit: float) -> Column:
    """Clamp `value` to the range [-limit, limit], preserving nulls."""
    return F.when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def mean_log_error(estimate: Column | str, actual: Column | str) -> Column:
    """Return the mean absolute log error, which penalises half and double the actual equally."""
    return F.avg(F.abs(F.log(estimate) - F.log(actual)))
