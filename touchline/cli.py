"""Run the jobs and queries from the command line."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import SparkSession

from touchline.operators import views
from touchline.operators.standings import get_standings_for_leagues
from touchline.plans import (
    intake,
    learning,
    loads,
    onboarding,
    publishing,
    refresh,
    reports,
)
from touchline.queries.catalog import QUERIES
from touchline.schemas import REFRESH_SECONDS
from touchline.session import build_session, temporary_steps
from touchline.sources.database import URL_SETTING, Database
from touchline.sources.folder import TableFolder
from touchline.sources.warehouse import Warehouse
from touchline.streaming import monitors, serving, squad_points, upserts
from touchline.streaming.live import LiveStandings
from touchline.streaming.onboarding import onboard_requests

LOADS = {
    "leagues": onboarding.register_leagues,
    "managers": loads.load_managers,
    "picks": loads.load_player_allocation,
    "changed-picks": loads.merge_squads,
    "player-stats": loads.load_player_stats,
    "history": loads.sync_history,
    "new-history": loads.load_history,
    "history-gaps": loads.backfill_history,
    "quarantine": intake.quarantine_failures,
    "compacted-responses": intake.compact_responses,
    "fetch-manifest": loads.write_fetch_manifest,
    "onboarding-manifest": onboarding.write_fetch_list,
}
STREAMS = {
    "squads": upserts.track_squads,
    "history": upserts.track_history,
    "squad-points": squad_points.track_squad_points,
    "play-state": monitors.track_play,
    "fetch-health": monitors.track_fetch_health,
    "onboarding": onboard_requests,
    "requests": serving.serve_requests,
}
MODELS = {
    "manager-forecasts": learning.forecast_managers,
    "squad-forecasts": learning.forecast_squads,
    "drops": learning.predict_drops,
    "recommendations": learning.recommend_players,
}


class _CommandContext(argparse.Namespace):
    """Parsed CLI arguments with accessors for the landing folder and warehouse."""

    spark: SparkSession

    @property
    def landing(self) -> TableFolder:
        return TableFolder(
            self.spark, self.data_dir, getattr(self, "files_per_batch", None)
        )

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse_dir)

    @property
    def existing_warehouse(self) -> Warehouse:
        """Return the warehouse, or exit if it does not exist.

        Commands with no other input would otherwise treat a mistyped path as empty tables.
        """
        warehouse = self.warehouse
        if not warehouse.snapshot().version:
            raise SystemExit(f"There is no warehouse at {self.warehouse_dir}")
        return warehouse


def _init_warehouse(call: _CommandContext) -> None:
    """Initialize a warehouse from existing stored tables without copying them."""
    call.warehouse.adopt(call.landing)


def _refresh(call: _CommandContext) -> None:
    """Rebuild the tables from the landed responses, and export the standings."""
    snapshot = refresh.refresh(
        call.landing, call.warehouse, on_conflict=call.on_conflict
    )
    print(reports.get_export_folder(snapshot))


def _process_requests(call: _CommandContext) -> None:
    """Onboard the requested leagues and write the standings for each request."""
    onboarding.onboard(call.landing, call.warehouse).answers().write.parquet(
        call.output
    )


def _load(call: _CommandContext) -> None:
    """Load or repair one table."""
    LOADS[call.what](call.landing, call.warehouse)


def _load_files(call: _CommandContext) -> None:
    """Load a folder of downloaded statistics files and show the first rejected files."""
    load_log_df = loads.load_stats_files(call.data_dir, call.warehouse)
    load_log_df.filter("NOT loaded").select("file_name", "reason").show(truncate=False)


def _live(call: _CommandContext) -> None:
    """Keep the tables and standings up to date while a gameweek is in progress."""
    job = LiveStandings(call.landing, call.warehouse)
    if call.once:
        job.catch_up()
    else:
        job.start(call.period).awaitTermination()


def _stream(call: _CommandContext) -> None:
    """Keep one table up to date as files land."""
    trigger_interval = None if call.once else call.period
    STREAMS[call.what](
        call.landing, call.warehouse, trigger_interval
    ).awaitTermination()


def _train(call: _CommandContext) -> None:
    """Train a model and publish its predictions."""
    MODELS[call.what](call.existing_warehouse)


def _show_standings(call: _CommandContext) -> None:
    """Show one page of the standings."""
    standings_df = reports.build_standings(call.existing_warehouse.snapshot())
    if call.leagues:
        standings_df = get_standings_for_leagues(standings_df, call.leagues)
    filtered_df = views.matching(standings_df, call.search)
    page_df = views.page(filtered_df, call.page, call.size, call.sort, call.descending)
    page_df.orderBy("display_rank").show(call.size, truncate=False)


def _export(call: _CommandContext) -> None:
    """Export the standings as CSV and print the output path."""
    warehouse = call.existing_warehouse
    if not (call.current and reports.CSV_EXPORT in warehouse.snapshot().folders):
        reports.export_standings(warehouse)
    print(reports.get_export_folder(warehouse.snapshot()))


def _publish(call: _CommandContext) -> None:
    """Copy the stored tables to the database at spark.touchline.jdbc.url and reconcile them."""
    snapshot = call.existing_warehouse.snapshot()
    database = Database(
        call.spark, call.spark.conf.get(URL_SETTING), connections=call.connections
    )
    publishing.publish(snapshot, database, call.mode)
    publishing.compare(snapshot, database).show()


def _list_expired(call: _CommandContext) -> None:
    """List unreferenced folders that are past the retention period."""
    for folder in call.existing_warehouse.expired_folders(
        timedelta(hours=call.keep_hours)
    ):
        print(folder)


def _query(call: _CommandContext) -> None:
    """Run a predefined query and write the result as Parquet or show its first rows."""
    result_df = QUERIES[call.name](call.spark, call.data_dir)
    if call.output:
        result_df.write.parquet(call.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[_CommandContext], None], *dir_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in dir_options:
            subparser.add_argument(f"--{option}", dest=f"{option}_dir", required=True)
        return subparser

    add_command("adopt", _init_warehouse, "data", "warehouse")
    add_command("refresh", _refresh, "data", "warehouse").add_argument(
        "--on-conflict", choices=("update", "ignore"), default="update"
    )
    add_command("serve", _process_requests, "data", "warehouse").add_argument(
        "--output", required=True
    )
    add_command("load", _load, "data", "warehouse").add_argument("what", choices=LOADS)
    add_command("load-files", _load_files, "data", "warehouse")

    stream_parser = add_command("stream", _stream, "data", "warehouse")
    stream_parser.add_argument("what", choices=STREAMS)
    for command_parser in (
        stream_parser,
        add_command("live", _live, "data", "warehouse"),
    ):
        command_parser.add_argument(
            "--period", type=float, default=REFRESH_SECONDS, help="in seconds"
        )
        command_parser.add_argument(
            "--once", action="store_true", help="catch up, then stop"
        )
        command_parser.add_argument("--files-per-batch", type=int)

    standings_parser = add_command("standings", _show_standings, "warehouse")
    standings_parser.add_argument("--leagues", type=int, nargs="+")
    standings_parser.add_argument("--search", default="")
    standings_parser.add_argument(
        "--sort", choices=views.VIEW_COLUMNS, default=views.DEFAULT_SORT
    )
    standings_parser.add_argument("--descending", action="store_true")
    standings_parser.add_argument("--page", type=int, default=1)
    standings_parser.add_argument("--size", type=int, default=views.PAGE_SIZE)

    add_command("export", _export, "warehouse").add_argument(
        "--current",
        action="store_true",
        help="only look up the last export, if there is one",
    )
    add_command("train", _train, "warehouse").add_argument("what", choices=MODELS)
    add_command("expired", _list_expired, "warehouse").add_argument(
        "--keep-hours", type=float, default=24
    )

    publish_parser = add_command("publish", _publish, "warehouse")
    publish_parser.add_argument(
        "--mode", choices=("append", "replace"), default="replace"
    )
    publish_parser.add_argument("--connections", type=int, default=Database.connections)

    query_parser = add_command("query", _query, "data")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    query_parser.add_argument("--output")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    call = _build_parser().parse_args(argv, _CommandContext())
    logging.basicConfig(format="%(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    call.spark = SparkSession.getActiveSession() or build_session()
    with temporary_steps(call.spark):
        call.run(call)
