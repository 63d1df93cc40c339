"""Fit linear models with Spark ML, and apply them as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
) -> Column | None:
    """Fit the model and return its linear predictor as a column, or None if `train_df` is empty."""
    if train_df.isEmpty():
        return None
    feature_vector = array_to_vector(F.array(*feature_cols).cast("array<double>"))
    model = estimator.fit(train_df.withColumn("features", feature_vector))
    weights = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
    )
