"""Linear models on dense ``vals`` arrays, with unscaled features and an unpenalized intercept."""

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, exp, lit

from gridloom.functions.arrays import dot
from gridloom.functions.numeric import is_finite
from gridloom.linalg.tall import triangular_factor
from gridloom.plans.workspace import materialize_measured, create_local_frame


def ridge_regression(
    rows: DataFrame, n_features: int, label_col: str, penalty: float
) -> DataFrame:
    """Return the ``(j, coefficient)`` minimizing squared error plus ``penalty`` * squared weights.

    The intercept has ``j = -1``. Rows without a finite label are dropped; if none remain, the result
    is empty. A single pass reduces the rows to a triangular system with the same solution.
    """
    if penalty < 0:
        raise ValueError(f"penalty must not be negative, got {penalty}")
    augmented_row = concat(array(lit(1.0)), "vals", array(label_col))
    factor = triangular_factor(
        rows.filter(is_finite(label_col)), augmented_row, n_features + 2
    )
    coefficients = []
    if len(factor):
        system = np.vstack(
            [factor, math.sqrt(penalty) * np.eye(n_features, n_features + 2, k=1)]
        )
        coefficients = np.linalg.lstsq(system[:, :-1], system[:, -1])[0].tolist()
    indexed_coefficients = enumerate(coefficients, start=-1)
    return create_local_frame(
        rows.sparkSession, indexed_coefficients, "j int, coefficient double"
    )


def fit_logistic(
    rows: DataFrame,
    n_features: int,
    label_col: str,
    penalty: float,
    tolerance: float = 1e-10,
) -> Column | None:
    """Fit a logistic regression that minimizes mean log loss plus ``penalty`` * squared weights.

    Rows whose label is neither 0 nor 1 are dropped. Returns the positive-class probability as a
    column expression over ``vals``, or None unless both classes are present.
    """
    label = col(label_col).cast("double")
    training_df, metrics = materialize_measured(
        rows.filter(label.isin(0, 1)).select("vals", label.alias("label")),
        lowest=F.min("label"),
        highest=F.max("label"),
    )
    if metrics["lowest"] == metrics["highest"]:
        return None
    estimator = LogisticRegression(
        regParam=2 * penalty, standardization=False, tol=tolerance, maxIter=1000
    )
    model = estimator.fit(
        training_df.select(array_to_vector("vals").alias("features"), "label")
    )
    margin = model.intercept + dot(
        "vals", lit(model.coefficients.toArray().tolist()), n_features
    )
    return 1 / (1 + exp(-margin))


def logistic_regression(
    rows: DataFrame, n_features: int, label_col: str, penalty: float
) -> DataFrame:
    """Return ``(i, probability)`` for every row, including unlabelled rows.

    The result is empty unless both classes are present.
    """
    probability = fit_logistic(rows, n_features, label_col, penalty)
    if probability is None:
        return create_local_frame(rows.sparkSession, [], "i bigint, probability double")
    return rows.select("i", probability.alias("probability"))
