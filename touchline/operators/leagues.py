"""Flatten league responses into settings, members and API-reported standings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions import lists
from touchline.functions.text import parse_rfc3339
from touchline.operators.frames import fill_defaults
from touchline.schemas import LEAGUE


def get_league_names(leagues: DataFrame) -> DataFrame:
    """Return one name per stored league, taking the lexicographic maximum if there are several."""
    return leagues.groupBy("league_id").agg(F.max("league_name").alias("league_name"))


def _settings() -> list[Column]:
    overrides = {
        "league_id": F.col("league_id"),
        "league_name": F.col("league.name"),
        "draft_dt": parse_rfc3339(F.col("league.draft_dt")),
    }
    return [
        overrides[name].alias(name) if name in overrides else F.col(f"league.{name}")
        for name in LEAGUE.columns
    ]


def extract_league_rows(latest_leagues: DataFrame) -> DataFrame:
    """Extract league settings as rows for the `LEAGUE` table."""
    return fill_defaults(latest_leagues.select(*_settings()))


def flatten_league_responses(valid_leagues: DataFrame) -> DataFrame:
    """Flatten each league response to one row with its settings and its entry and standings counts."""
    records = valid_leagues.select(
        "seq",
        "fetched_at",
        *_settings(),
        "league.variety",
        lists.array_length("league_entries").alias("seats"),
        lists.array_length("standings").alias("table_rows"),
    )
    return fill_defaults(records).distinct()


def extract_member_rows(latest_leagues: DataFrame) -> DataFrame:
    """Return one registry row per league entry, vacant or not, with its array index as `ordinal`."""
    exploded = latest_leagues.select(
        "league_id", F.posexplode("league_entries").alias("at", "seat")
    )
    members = exploded.withColumn(
        "joined_time", parse_rfc3339(F.col("seat.joined_time"))
    ).selectExpr(
        "seat.entry_id AS manager_id",
        "seat.entry_name AS team_name",
        "seat.id AS member_id",
        "joined_time",
        "seat.player_first_name AS first_name",
        "seat.player_last_name AS last_name",
        "seat.short_name",
        "seat.waiver_pick",
        "league_id",
        "bigint(at) AS ordinal",
    )
    return fill_defaults(members)


def extract_member_ids(latest_leagues: DataFrame) -> DataFrame:
    """Extract the distinct (league_id, manager_id) pairs; a vacant entry has manager id 0."""
    manager_ids = F.array_distinct(
        lists.fill_nulls_with_zero("league_entries.entry_id")
    )
    return latest_leagues.select(
        "league_id", F.explode(manager_ids).alias("manager_id")
    )


def extract_reported_standings(latest_leagues: DataFrame) -> DataFrame:
    """Extract each league's API-reported standings. Former members have a null manager and team."""
    exploded = latest_leagues.select(
        "league_id", F.posexplode("standings").alias("at", "line")
    )
    standings = exploded.selectExpr(
        "league_id",
        "bigint(at) AS ordinal",
        "line.league_entry AS member_id",
        "line.rank AS league_rank",
        "line.last_rank",
        "line.rank_sort",
        "line.event_total",
        "line.total",
    )
    member_lookup = (
        extract_member_rows(latest_leagues)
        .groupBy("league_id", "member_id")
        .agg(F.min_by(F.struct("manager_id", "team_name"), "ordinal").alias("holder"))
    )
    enriched = fill_defaults(standings).join(
        member_lookup, ["league_id", "member_id"], "left"
    )
    id_cols = standings.columns[:3]
    metric_cols = standings.columns[3:]
    return enriched.select(*id_cols, "holder.*", *metric_cols)
