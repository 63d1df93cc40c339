"""Derive the state of the season from polls of the fixture lists.

A poll is a valid fixture response. The first unfinished fixture, in API order, determines the
current gameweek, so a postponed match stops the calendar from advancing.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.gameweeks import gameweek_series, is_within_horizon
from touchline.functions.text import parse_rfc3339
from touchline.operators.frames import fill_defaults
from touchline.operators.ordering import with_preceding_values
from touchline.schemas import FETCH_ORDER, SEASON_GAMEWEEKS


@dataclass(frozen=True)
class Calendar:
    """A driver-side snapshot of the season state, so that it stays consistent throughout a job.

    Attributes:
        started: Whether the first unfinished fixture has kicked off.
        in_progress: Whether the current gameweek has started and not yet finished.
        load_horizon: The last gameweek whose picks and statistics are loaded. It drops by one
            between two matches of a gameweek.
        gap_horizon: The last gameweek for which every manager should have a score.
    """

    completed_gameweek: int
    current_gameweek: int
    started: bool
    in_progress: bool
    load_horizon: int
    gap_horizon: int

    @classmethod
    def of(cls, latest_polls: DataFrame) -> "Calendar":
        return cls(**season_calendar(latest_polls).first().asDict())


def _is_true(flag: Column | str) -> Column:
    return F.coalesce(flag, F.lit(False))


def explode_fixtures(polls: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode polls to one row per fixture with its array index, placing `passthrough_cols` first."""
    exploded = polls.select(
        *passthrough_cols, "gameweek", F.posexplode("fixtures").alias("at", "game")
    )
    fixtures = exploded.withColumn(
        "kickoff_time", parse_rfc3339(F.col("game.kickoff_time"))
    ).selectExpr(
        *passthrough_cols,
        "gameweek",
        "bigint(at) AS ordinal",
        "game.id AS fixture_id",
        "game.event",
        "kickoff_time",
        "game.started",
        "game.finished",
        "game.team_h",
        "game.team_a",
        "game.team_h_score",
        "game.team_a_score",
    )
    return fill_defaults(fixtures)


def summarize_polls(polls: DataFrame) -> DataFrame:
    """Return each poll's fixture counts, first unfinished fixture (`next_up`) and `says_live` flag.

    `says_live` is null if there are unfinished fixtures and no fixture has started. The API
    sometimes returns such a response from stale data during play, so it is inconclusive.
    """
    counts = polls.selectExpr(
        "gameweek",
        *FETCH_ORDER,
        "bigint(size(fixtures)) AS total",
        "bigint(size(filter(fixtures, game -> game.started))) AS started",
        "filter(fixtures, game -> game.finished IS NOT TRUE) AS unfinished",
    )
    return counts.selectExpr(
        "* EXCEPT (unfinished)",
        "total - started AS not_started",
        "total - size(unfinished) AS finished",
        """CASE WHEN size(unfinished) > 0 THEN struct(
            coalesce(unfinished[0].event, 0) AS event, unfinished[0].started IS TRUE AS started
        ) END AS next_up""",
        "CASE WHEN size(unfinished) = 0 THEN false WHEN started > 0 THEN true END AS says_live",
    )


def fixture_counts(latest_polls: DataFrame) -> DataFrame:
    """Count the total, started, not started and finished fixtures per gameweek."""
    summaries = summarize_polls(latest_polls)
    return summaries.select("gameweek", "total", "started", "not_started", "finished")


def _aggregate_calendars(summaries: DataFrame, *keys: str) -> DataFrame:
    """Compute the `Calendar` fields for each key, from at most one poll summary per gameweek."""
    seasons = summaries.groupBy(*keys).agg(
        F.expr(
            "min_by(next_up, gameweek) FILTER (WHERE next_up IS NOT NULL) AS next_up"
        ),
        F.expr("coalesce(max(gameweek) FILTER (WHERE total > 0), 0) AS last_listed"),
        F.expr("collect_set(gameweek) FILTER (WHERE says_live) AS live_gameweeks"),
    )
    season_states = seasons.selectExpr(
        *keys,
        "coalesce(next_up.event - 1, last_listed) AS completed_gameweek",
        "coalesce(next_up.event, last_listed) AS current_gameweek",
        "next_up.started IS NOT FALSE AS started",
        "array_contains(live_gameweeks, next_up.event) IS TRUE AS in_progress",
    )
    return season_states.selectExpr(
        "*",
        "if(started, current_gameweek, completed_gameweek) AS load_horizon",
        "if(in_progress, current_gameweek, completed_gameweek) AS gap_horizon",
    )


def season_calendar(latest_polls: DataFrame) -> DataFrame:
    """Return a single row with the `Calendar` fields."""
    return _aggregate_calendars(
        summarize_polls(latest_polls.filter(is_within_horizon(SEASON_GAMEWEEKS)))
    )


def calendar_timeline(polls: DataFrame) -> DataFrame:
    """Return the calendar as of each poll.

    Each poll is exploded to one row per gameweek of the season. The polled gameweek uses that
    poll's summary, and the others are forward-filled from their most recent summary.
    """
    summaries = summarize_polls(
        polls.filter(is_within_horizon(SEASON_GAMEWEEKS))
    ).selectExpr(
        *FETCH_ORDER,
        "gameweek AS polled",
        "struct(total, next_up, says_live) AS finding",
    )
    all_gameweeks = gameweek_series(SEASON_GAMEWEEKS)
    exploded = summaries.distinct().withColumn("gameweek", F.explode(all_gameweeks))
    polled_summary = F.expr("if(gameweek = polled, finding, NULL)")
    forward_filled = (
        with_preceding_values(
            exploded, ["gameweek"], FETCH_ORDER, {"earlier": polled_summary}
        )
        .withColumn("known", F.coalesce(polled_summary, "earlier"))
        .select(*FETCH_ORDER, "gameweek", "known.*")
    )
    return _aggregate_calendars(forward_filled, "seq", "fetched_at").drop(
        "in_progress", "gap_horizon"
    )


def play_timeline(polls: DataFrame) -> DataFrame:
    """Flag, for each poll, whether its gameweek was in progress and whether a refresh was due.

    A refresh is due on the first poll overall, during play, and once more after play ends.
    """
    live_flags = (
        summarize_polls(polls).select("gameweek", *FETCH_ORDER, "says_live").distinct()
    )
    with_previous = with_preceding_values(
        live_flags, ["gameweek"], FETCH_ORDER, {"was_live": F.col("says_live")}
    )
    sort_key = F.struct(*FETCH_ORDER)
    is_first = sort_key == with_previous.agg(F.min(sort_key)).scalar()
    in_progress = F.coalesce("says_live", _is_true("was_live"))
    return with_previous.select(
        "seq",
        "gameweek",
        "fetched_at",
        in_progress.alias("in_progress"),
        (is_first | in_progress | _is_true("was_live")).alias("refresh_due"),
    )


def play_state(polls: DataFrame) -> DataFrame:
    """Return whether each gameweek is in progress and when it was seen live. Supports streaming."""
    conclusive_sort_key = F.when(F.isnotnull("says_live"), F.struct(*FETCH_ORDER))
    live_at = F.when(F.col("says_live"), F.col("fetched_at"))
    return (
        summarize_polls(polls)
        .groupBy("gameweek")
        .agg(
            _is_true(F.max_by("says_live", conclusive_sort_key)).alias("in_progress"),
            F.min(live_at).alias("first_live_at"),
            F.max(live_at).alias("last_live_at"),
            F.max("fetched_at").alias("last_polled_at"),
        )
    )
