"""Queries that run the streaming jobs until all available landing files are processed."""

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import STANDINGS, Table
from touchline.sources.folder import TableFolder
from touchline.sources.warehouse import Warehouse
from touchline.streaming import monitors, onboarding, serving, squad_points, upserts
from touchline.streaming.live import LiveStandings
from touchline.streaming.runner import StreamJob


def _run_stream_and_read(
    data: TableFolder, job: StreamJob, output_table: Table
) -> DataFrame:
    warehouse = Warehouse.scratch(data)
    job(data, warehouse, None).awaitTermination()
    return warehouse.read(output_table)


def live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings after the live refresh has processed all available data."""
    data = TableFolder(spark, data_dir)
    return LiveStandings(data, Warehouse.scratch(data)).catch_up().read(STANDINGS)


def stream_latest_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid squad for each manager and gameweek."""
    return _run_stream_and_read(
        TableFolder(spark, data_dir), upserts.track_squads, upserts.LATEST_SQUADS
    )


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score history, upserted to keep the latest value for each gameweek."""
    data = TableFolder(spark, data_dir)
    return _run_stream_and_read(
        data, upserts.track_history, upserts.LATEST_HISTORY
    ).drop("fetched_at")


def stream_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gameweek's in-progress status and when it was observed live."""
    return _run_stream_and_read(
        TableFolder(spark, data_dir), monitors.track_play, monitors.PLAY_STATE
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetch failure metrics for profiles and picks per refresh interval."""
    data = TableFolder(spark, data_dir)
    return _run_stream_and_read(
        data, monitors.track_fetch_health, monitors.FETCH_HEALTH
    )


def stream_squad_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each manager's squad totals based on the latest player statistics snapshots."""
    data = TableFolder(spark, data_dir)
    return _run_stream_and_read(
        data, squad_points.track_squad_points, squad_points.LIVE_SQUAD_POINTS
    )


def stream_onboarding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leagues onboarded from incoming requests, with the demand for each."""
    data = TableFolder(spark, data_dir)
    return _run_stream_and_read(
        data, onboarding.onboard_requests, onboarding.ONBOARDED_LEAGUES
    )


def stream_serve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's status and ranked standings after processing all available data."""
    return _run_stream_and_read(
        TableFolder(spark, data_dir), serving.serve_requests, serving.REQUEST_ANSWERS
    )
