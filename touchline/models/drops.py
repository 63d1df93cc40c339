"""Predict which squad players will be dropped, using logistic regression on their performance."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.gameweeks import latest_gameweek, season_window
from touchline.models.linear import fit_linear
from touchline.operators.players import PLAYER_WEEK_KEY, join_player_week
from touchline.operators.squads import explode_squads, collect_squads
from touchline.session import materialize

_FEATURES = ("benched", "listed", "points", "played", "season_points")
_MATCH_MINUTES = 90
# Clip points here: higher scores do not reduce the drop risk and would distort the linear fit.
_HIGH_SCORE_POINTS = 8
# Fallback probability for the first gameweeks, when there is no training data yet.
_BASELINE_DROP_RATE = 0.05


def _pair_consecutive_squads(allocation: DataFrame) -> DataFrame:
    """Return squads that have a squad in the following gameweek, with its players as `next`."""
    window = season_window("manager_id")
    has_next_week = F.lead("gameweek").over(window) == F.col("gameweek") + 1
    return (
        collect_squads(allocation)
        .withColumn("next", F.when(has_next_week, F.lead("players").over(window)))
        .filter(F.isnotnull("next"))
        .withColumn("held_out", F.col("gameweek") + 1 == latest_gameweek(allocation))
    )


def _with_features(picks: DataFrame, stats: DataFrame) -> DataFrame:
    player_features = stats.select(
        *PLAYER_WEEK_KEY,
        F.lit(1).alias("listed"),
        F.least("total_points", F.lit(_HIGH_SCORE_POINTS)).alias("points"),
        F.least(F.col("minutes") / _MATCH_MINUTES, F.lit(1)).alias("played"),
        F.avg("total_points").over(season_window("player_id")).alias("season_points"),
    )
    enriched_picks = join_player_week(picks, player_features, "left").na.fill(0)
    return enriched_picks.withColumn("benched", (~F.col("starts")).cast("int"))


def predict_drops(allocation: DataFrame, stats: DataFrame) -> DataFrame:
    """Return the drop probability and actual outcome for each pick in the second-to-last gameweek.

    No feature depends on the manager, so earlier picks are pre-aggregated into weighted examples by
    player, gameweek and outcome. The training set therefore does not grow with the manager count.
    """
    is_dropped = ~F.array_contains("next", F.col("player_id"))
    picks = explode_squads(
        materialize(_pair_consecutive_squads(allocation))
    ).withColumn("dropped", is_dropped)
    pick_counts = (
        picks.filter("NOT held_out")
        .groupBy(*PLAYER_WEEK_KEY, "starts", "dropped")
        .count()
    )
    train_df = _with_features(pick_counts, stats).withColumn(
        "label", F.col("dropped").cast("double")
    )

    estimator = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5)
    log_odds = fit_linear(estimator, materialize(train_df), _FEATURES)
    probability = (
        F.lit(_BASELINE_DROP_RATE) if log_odds is None else 1 / (1 + F.exp(-log_odds))
    )
    return _with_features(picks.filter("held_out"), stats).select(
        "manager_id", "player_id", "dropped", probability.alias("probability")
    )


def quality(predictions: DataFrame) -> dict:
    """Return the row count, observed drop rate, mean predicted probability and ROC AUC."""
    labelled_df = predictions.withColumn("label", F.col("dropped").cast("double"))
    metrics = labelled_df.agg(
        F.count("*").alias("rows"),
        F.avg("label").alias("dropped_share"),
        F.avg("probability").alias("mean_probability"),
    ).first()
    has_both_classes = metrics.rows and 0 < metrics.dropped_share < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return {
        **metrics.asDict(),
        "roc_area": evaluator.evaluate(labelled_df) if has_both_classes else None,
    }
