"""Queries for the combined standings, their components and their user-facing views."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import form, players, standings, views
from touchline.operators.ranking import standings_order
from touchline.plans import reports
from touchline.schemas import MANAGER, MANAGER_HISTORY, PLAYER_ALLOCATION, PLAYER_STATS
from touchline.sources.folder import TableFolder
from touchline.sources.report_csv import read_report
from touchline.sources.warehouse import Warehouse


def combined_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings across all leagues, with rank, points gap, squad totals and form."""
    return reports.build_standings(TableFolder(spark, data_dir)).orderBy(
        *standings_order()
    )


def export_standings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the standings as sorted CSV files and read the records back as text."""
    warehouse = Warehouse.scratch(TableFolder(spark, data_dir))
    return read_report(spark, reports.export_standings(warehouse))


def league_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings for each request, covering the requested managers' leagues."""
    source = TableFolder(spark, data_dir)
    return reports.answer_requests(source, Warehouse.scratch(source))


def request_first_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page (ten rows) of each request's standings in the default sort order."""
    return views.get_first_pages(
        *reports.build_standings_and_request_leagues(TableFolder(spark, data_dir))
    )


def browse_request_tables(
    spark: SparkSession,
    data_dir: str,
    text: str = "oR 9",
    column: str = "avg_gw",
    descending: bool = True,
    size: int = views.PAGE_SIZE,
) -> DataFrame:
    """Filter each request's standings by the search text, then sort and paginate the results."""
    report, request_leagues = reports.build_standings_and_request_leagues(
        TableFolder(spark, data_dir)
    )
    return views.search_and_paginate(
        report, request_leagues, text, column, descending, size
    )


def sort_standings(
    spark: SparkSession,
    data_dir: str,
    column: str = views.DEFAULT_SORT,
    descending: bool = False,
) -> DataFrame:
    """Return the full standings with row numbers ordered by `column`."""
    return views.sort(
        reports.build_standings(TableFolder(spark, data_dir)), column, descending
    )


def search_standings(
    spark: SparkSession, data_dir: str, text: str = "oV 7"
) -> DataFrame:
    """Filter the standings to rows containing every word in `text` and renumber them."""
    return views.sort(
        views.matching(reports.build_standings(TableFolder(spark, data_dir)), text)
    )


def page_standings(
    spark: SparkSession,
    data_dir: str,
    page: int = 2,
    size: int = views.PAGE_SIZE,
    column: str = "goals_scored",
    descending: bool = True,
) -> DataFrame:
    """Return one page of the standings sorted by `column`."""
    report = reports.build_standings(TableFolder(spark, data_dir))
    return views.page(report, page, size, column, descending)


def active_managers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the managers included in the ranking, with their report labels, points and form."""
    source = TableFolder(spark, data_dir)
    return standings.get_active_managers(
        source.read(MANAGER), source.read(MANAGER_HISTORY)
    )


def squad_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each manager's player statistics over the gameweeks in which they owned each player."""
    source = TableFolder(spark, data_dir)
    return players.squad_totals(
        source.read(PLAYER_ALLOCATION), source.read(PLAYER_STATS)
    )


def owned_player_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the squad totals' detail rows: each pick joined to its player's gameweek statistics."""
    source = TableFolder(spark, data_dir)
    return players.get_owned_player_stats(
        source.read(PLAYER_ALLOCATION), source.read(PLAYER_STATS)
    )


def gameweek_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's best, worst and mean gameweek score, ranked by best score."""
    return form.build_form_table(TableFolder(spark, data_dir).read(MANAGER_HISTORY))
