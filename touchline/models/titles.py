"""Estimate each manager's probability of winning their league by Monte Carlo simulation.

A manager's simulated totals depend only on their own scores and id, so any task can recompute them
and they are never shuffled. A typical league is simulated in a single task. A large league is split
into groups (the `heat` column), whose maximum totals are aggregated and joined back to each group.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions import lists
from touchline.functions.gameweeks import is_within_horizon
from touchline.functions.numbers import or_zero
from touchline.operators.form import get_gameweek_scores
from touchline.operators.managers import get_current_profiles
from touchline.operators.skew import salted_join
from touchline.schemas import SEASON_GAMEWEEKS
from touchline.session import materialize, ship_library, get_shuffle_task_count

# This many simulations keep the standard error of each probability at or below 0.003.
NUM_SIMULATIONS = 30_000
SIMULATION_GROUP_SIZE = 1_000

_ODDS_SCHEMA = "league_id bigint, manager_id bigint, pts bigint, expected_pts double, title_chance double"


def simulate_title_odds(
    managers: DataFrame,
    history: DataFrame,
    num_simulations: int = NUM_SIMULATIONS,
    heat_size: int = SIMULATION_GROUP_SIZE,
) -> DataFrame:
    """Estimate each manager's `expected_pts` and `title_chance`. Tied winners share the title.

    Remaining gameweeks are sampled with replacement from the manager's own past scores. A manager
    with no scores keeps their current points. The probabilities within a league sum to 1.
    """
    ship_library(managers.sparkSession)
    season_history = history.filter(is_within_horizon(SEASON_GAMEWEEKS))
    weeks_left = SEASON_GAMEWEEKS - (
        season_history.agg(F.max("gameweek")).first()[0] or 0
    )
    groups = materialize(
        _build_simulation_groups(managers, season_history, weeks_left, heat_size)
    )
    simulator = _TitleSimulator(weeks_left, num_simulations)
    num_partitions = get_shuffle_task_count(managers.sparkSession)

    group_maxima = (
        groups.filter("heats > 1")
        .repartition(num_partitions, "league_id", "heat")
        .mapInArrow(
            simulator.bests, "league_id bigint, season bigint, best bigint, tied bigint"
        )
    )
    league_maxima = (
        group_maxima.groupBy("league_id", "season", "best")
        .agg(F.sum("tied").alias("tied"))
        .groupBy("league_id", "season")
        .agg(F.max(F.struct("season", "best", "tied")).alias("finish"))
        .groupBy("league_id")
        .agg(F.sort_array(F.collect_list("finish")).alias("finishes"))
        .select("league_id", "finishes.best", "finishes.tied")
    )
    groups_with_maxima = salted_join(
        groups, materialize(league_maxima), "league_id", "left", rows_per_task=100
    )
    title_odds = groups_with_maxima.repartition(
        num_partitions, "league_id", "heat"
    ).mapInArrow(simulator.chances, _ODDS_SCHEMA)
    weeks_left_col = F.lit(weeks_left).cast("bigint").alias("weeks_left")
    return title_odds.select(
        "manager_id", "league_id", "pts", weeks_left_col, "expected_pts", "title_chance"
    )


def _build_simulation_groups(
    managers: DataFrame, history: DataFrame, weeks_left: int, heat_size: int
) -> DataFrame:
    """Return one row per league and hash bucket (`heat`), with up to about `heat_size` `entrants`."""
    sorted_scores = F.sort_array(F.collect_list("points")).alias("record")
    manager_scores = (
        get_gameweek_scores(history).groupBy("manager_id").agg(sorted_scores)
    )
    entrants = materialize(
        get_current_profiles(managers).join(manager_scores, "manager_id", "left")
    )
    group_counts = entrants.groupBy("league_id").agg(
        F.ceil(F.count("*") / heat_size).alias("heats")
    )

    remaining_pts = F.try_divide(
        weeks_left * lists.array_sum("record"), lists.array_length("record")
    )
    expected_pts = (F.col("pts") + or_zero(remaining_pts)).alias("expected_pts")
    group_id = F.pmod(F.xxhash64("manager_id"), F.col("heats")).alias("heat")
    return (
        salted_join(entrants, group_counts, "league_id")
        .groupBy("league_id", "heats", group_id)
        .agg(
            F.collect_list(F.struct("manager_id", "pts", expected_pts, "record")).alias(
                "entrants"
            )
        )
        .withColumn("entrants", F.sort_array("entrants"))
    )


class _TitleSimulator:
    def __init__(self, weeks_left: int, num_simulations: int):
        self._weeks_left = weeks_left
        self._seasons = num_simulations

    def _totals(self, entrant: dict) -> np.ndarray:
        """Return a manager's final points in each simulation.

        Multi-gameweek sums are precomputed, so a single sample covers several gameweeks.
        """
        rng = np.random.default_rng(entrant["manager_id"] % 2**64)
        scores = np.array(entrant["record"] or [0])
        totals = np.full(self._seasons, entrant["pts"])
        sums = [scores]
        while (
            len(sums) < self._weeks_left
            and len(sums[-1]) * len(scores) <= 2 * self._seasons
        ):
            sums.append(np.add.outer(sums[-1], scores).ravel())
        for remaining in range(self._weeks_left, 0, -len(sums)):
            totals += rng.choice(sums[min(remaining, len(sums)) - 1], self._seasons)
        return totals

    def _best(self, entrants: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximum total in each simulation and the number of entrants tied on it."""
        max_totals = np.full(self._seasons, -(2**63))
        tie_counts = np.zeros(self._seasons, np.int64)
        for totals in map(self._totals, entrants):
            tie_counts = np.where(
                totals > max_totals, 1, tie_counts + (totals == max_totals)
            )
            max_totals = np.maximum(max_totals, totals)
        return max_totals, tie_counts

    def bests(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (row for batch in batches for row in batch.to_struct_array()):
            max_totals, tie_counts = self._best(group["entrants"].as_py())
            columns = [
                pa.repeat(group["league_id"], len(max_totals)),
                np.arange(len(max_totals)),
                max_totals,
                tie_counts,
            ]
            yield pa.record_batch(columns, ["league_id", "season", "best", "tied"])

    def chances(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in (row for batch in batches for row in batch.to_struct_array()):
            entrants = group["entrants"].as_py()
            if group["best"].is_valid:
                max_totals, tie_counts = (
                    group[name].values.to_numpy() for name in ("best", "tied")
                )
            else:
                max_totals, tie_counts = self._best(entrants)
            win_probs = [
                ((self._totals(entrant) == max_totals) / tie_counts).mean()
                for entrant in entrants
            ]
            yield (
                pa.RecordBatch.from_struct_array(group["entrants"].values)
                .drop_columns("record")
                .add_column(
                    0, "league_id", pa.repeat(group["league_id"], len(win_probs))
                )
                .append_column("title_chance", pa.array(win_probs))
            )
