"""Form and trend metrics over each manager's gameweek scores."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.gameweeks import season_window, previous_gameweek_value
from touchline.functions.numbers import rounded_mean, rounded_ratio
from touchline.operators.ordering import with_row_number


def get_gameweek_scores(history: DataFrame, *measures: str) -> DataFrame:
    """Return the maximum of each measure (default `points`) per manager and known gameweek.

    History has duplicates for a gameweek when a score was stored during play; the final score is
    the highest.
    """
    valid_history = history.filter(F.col("gameweek") >= 1)
    max_exprs = (F.max(measure).alias(measure) for measure in measures or ["points"])
    return valid_history.groupBy("manager_id", "gameweek").agg(*max_exprs)


def compute_season_form(history: DataFrame) -> DataFrame:
    """Compute each manager's best, worst and mean points over all rows, including duplicates."""
    return history.groupBy("manager_id").agg(
        F.count("*").alias("history_rows"),
        F.max("points").alias("best_gw"),
        F.min("points").alias("worst_gw"),
        rounded_mean("points").alias("avg_gw"),
        F.max("gameweek").alias("last_gameweek"),
    )


def build_form_table(history: DataFrame) -> DataFrame:
    """Return season form with a `place` row number, ordered by best gameweek score."""
    form = compute_season_form(history).drop("last_gameweek")
    return with_row_number(form, [F.desc("best_gw"), "manager_id"], "place")


def compute_rolling_form(history: DataFrame, weeks: int = 4) -> DataFrame:
    """Compute the rolling mean over `weeks` gameweeks and the above-average streak at each score.

    A score is above average if it exceeds its gameweek's mean. A missing gameweek ends a streak.
    """
    weekly_scores = get_gameweek_scores(history)
    # One row per gameweek, so it is safe to broadcast.
    gameweek_totals = weekly_scores.groupBy("gameweek").agg(
        F.sum("points").alias("field_points"), F.count("*").alias("field_size")
    )
    manager_window = season_window("manager_id")
    rolling_window = manager_window.rangeBetween(1 - weeks, 0)
    form_weeks = F.count("*").over(rolling_window)
    is_above_mean = F.col("points") * F.col("field_size") > F.col("field_points")
    is_streak_start = is_above_mean & ~F.coalesce(
        previous_gameweek_value(is_above_mean, manager_window), F.lit(False)
    )
    streak_length = F.col("gameweek") - F.max("run_start").over(manager_window) + 1
    return (
        weekly_scores.join(F.broadcast(gameweek_totals), "gameweek")
        .withColumn("run_start", F.when(is_streak_start, F.col("gameweek")))
        .select(
            "manager_id",
            "gameweek",
            "points",
            form_weeks.alias("form_weeks"),
            rounded_ratio(F.sum("points").over(rolling_window), form_weeks).alias(
                "form_avg"
            ),
            F.when(is_above_mean, streak_length).otherwise(0).alias("streak"),
        )
    )


def fit_points_trend(history: DataFrame) -> DataFrame:
    """Fit a least-squares line to each manager's scores and predict the next gameweek's points.

    The sums stay integers until the final division, so results are exact to three decimal places.
    """
    gameweek = F.col("gameweek")
    points = F.col("points")
    num_weeks = F.count("*")
    sum_x = F.sum(gameweek)
    sum_y = F.sum(points)
    sum_xx = F.sum(gameweek * gameweek)
    sum_xy = F.sum(gameweek * points)
    regression_terms = (
        get_gameweek_scores(history)
        .groupBy("manager_id")
        .agg(
            num_weeks.alias("weeks"),
            (num_weeks * sum_xy - sum_x * sum_y).alias("rise"),
            (sum_y * sum_xx - sum_x * sum_xy).alias("base"),
            (num_weeks * sum_xx - sum_x * sum_x).alias("scale"),
            (F.max(gameweek) + 1).alias("next_gameweek"),
        )
    )
    slope_numerator = F.col("rise")
    intercept_numerator = F.col("base")
    denominator = F.col("scale")
    return regression_terms.filter(F.col("weeks") >= 2).select(
        "manager_id",
        "weeks",
        rounded_ratio(slope_numerator, denominator).alias("slope"),
        rounded_ratio(intercept_numerator, denominator).alias("intercept"),
        rounded_ratio(
            intercept_numerator + slope_numerator * F.col("next_gameweek"), denominator
        ).alias("next_points"),
    )
