"""Forecast next-gameweek points for managers and players using ridge regression on their history.

To avoid data leakage, features are computed from earlier gameweeks only, and the latest gameweek
is held out as the test set.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.gameweeks import latest_gameweek, season_window
from touchline.functions.numbers import or_zero
from touchline.models.linear import fit_linear
from touchline.operators.form import get_gameweek_scores
from touchline.operators.ordering import preceding_rows_window
from touchline.schemas import STARTERS
from touchline.session import materialize

_PRIOR_WEEKS = 3
_RECENT_WEEKS = 3
_RIDGE_PENALTY = 0.01


def _build_history_features(id_col: str, *measures: str) -> dict[str, Column]:
    """Build the smoothed season mean and rolling mean of each measure, plus the prior's weight.

    The season mean includes a few zero-valued pseudo-observations, and `unknown` is their share.
    Its fitted coefficient imputes a typical score for them, which shrinks short histories towards
    the average.
    """
    history_window = preceding_rows_window(season_window(id_col))
    recent_window = season_window(id_col).rowsBetween(-_RECENT_WEEKS, -1)
    smoothed_count = F.count("*").over(history_window) + _PRIOR_WEEKS
    features = {"unknown": _PRIOR_WEEKS / smoothed_count}
    for measure in measures:
        features[f"season_{measure}"] = (
            or_zero(F.sum(measure).over(history_window)) / smoothed_count
        )
        features[f"recent_{measure}"] = or_zero(F.avg(measure).over(recent_window))
    return features


def _forecast_latest(
    examples: DataFrame, feature_cols: list[str], test_week: Column
) -> DataFrame:
    """Train on earlier gameweeks and predict `actual` for `test_week`.

    Falls back to the rolling mean when there is no training data.
    """
    examples = materialize(
        examples.withColumn("held_out", F.col("gameweek") == test_week)
    )
    estimator = LinearRegression(
        labelCol="actual", regParam=_RIDGE_PENALTY, solver="normal"
    )
    model_expr = fit_linear(estimator, examples.filter("NOT held_out"), feature_cols)
    prediction = F.col("recent_actual") if model_expr is None else model_expr
    return examples.filter("held_out").withColumn("predicted", prediction)


def forecast_managers(history: DataFrame) -> DataFrame:
    """Forecast the latest gameweek for each manager with a score in it and in an earlier one."""
    features = _build_history_features("manager_id", "actual")
    last_points = F.lag("actual").over(season_window("manager_id"))
    examples = (
        get_gameweek_scores(history)
        .withColumnRenamed("points", "actual")
        .withColumns({**features, "last_points": last_points})
        .filter(F.isnotnull("last_points"))
    )
    forecast = _forecast_latest(examples, list(features), latest_gameweek(history))
    return forecast.select(
        "manager_id", "gameweek", "last_points", "actual", "predicted"
    )


def forecast_players(stats: DataFrame) -> DataFrame:
    """Forecast the latest gameweek for each player with statistics in it."""
    features = _build_history_features("player_id", "actual", "minutes", "bps")
    weekly_stats = stats.selectExpr(
        "player_id", "gameweek", "total_points AS actual", "minutes", "bps"
    )
    examples = weekly_stats.withColumns(features)
    forecast = _forecast_latest(examples, list(features), latest_gameweek(stats))
    return forecast.select("player_id", "gameweek", "actual", "predicted")


def project_lineups(allocation: DataFrame, player_forecasts: DataFrame) -> DataFrame:
    """Sum the actual and predicted points of each manager's starters in the forecast gameweek."""
    starters = allocation.filter(
        (F.col("gameweek") == latest_gameweek(player_forecasts))
        & F.col("squad_position").between(1, STARTERS)
    )
    # Decimal sums are order-independent, so identical line-ups get identical forecasts.
    predicted_total = F.sum(F.col("predicted").cast("decimal(28,9)")).cast("double")
    return (
        starters.select("manager_id", "player_id")
        .distinct()
        .join(player_forecasts, "player_id")
        .groupBy("manager_id")
        .agg(
            F.count("*").alias("starters"),
            F.sum("actual").alias("actual"),
            predicted_total.alias("predicted"),
        )
    )


def quality(forecasts: DataFrame) -> dict:
    """Return the row count, RMSE and bias (mean error) of the forecasts."""
    error = F.col("predicted") - F.col("actual")
    metrics = forecasts.agg(
        F.count("*").alias("rows"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"),
    )
    return metrics.first().asDict()
