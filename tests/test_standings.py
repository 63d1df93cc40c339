"""Test the standings report against hand-calculated results for synthetic managers."""

import csv
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    create_bigint_df,
    make_profile_body,
    make_response,
    settings,
    collect_sorted,
    write_tables,
)
from touchline import schemas
from touchline.operators import views
from touchline.operators.standings import get_standings_for_leagues
from touchline.plans import reports
from touchline.queries import quality
from touchline.session import materialize
from touchline.sources.folder import TableFolder
from touchline.sources.report_csv import DISPLAY_HEADERS, read_report, write_report
from touchline.sources.warehouse import Warehouse

# manager ID, league name, team, first and last name, points, gameweek points, league ID
MANAGERS = [
    (1, "North", "Alpha fc", "Ana", "Reed", 150, 50, 10),
    (2, "South", "Beta", "Bo", "Stone", 150, 40, 20),
    (3, "North", "Gamma, Utd", "Cy", "", 131, 45, 10),
    (4, "South", "Delta", "Di", "Young", 140, 30, 20),
    (5, "South", "Echo", "Ed", "Zane", 160, 0, 20),
    (6, "South", "Foxtrot", "Flo", "Ash", 68, -2, 20),
    (7, "North", "Golf", "Gus", "Hill", 0, 0, 10),
]
SCORES = {
    1: {1: 40, 2: 60, 3: 50},
    2: {1: 55, 2: 55, 3: 40},
    3: {1: 41, 2: 45, 3: 45},
    4: {1: 50, 2: 60, 3: 30},
    5: {1: 80, 2: 80},
    6: {1: 70, 3: -2},
}
# player, manager, gameweek, position
PICKS = [
    *((101, 1, week, 1) for week in (1, 2, 3)),
    (103, 1, 3, 12),
    (101, 2, 1, 1),
    (102, 2, 3, 1),
    (102, 3, 1, 1),
    (102, 3, 2, 1),
    (103, 3, 2, 1),
    (102, 5, 1, 1),
    (103, 6, 1, 1),
]
# player, gameweek, minutes, goals, assists, clean sheets
STATS = [
    (101, 1, 90, 1, 0, 0),
    (101, 2, 90, 0, 1, 1),
    (101, 3, 45, 2, 0, 0),
    (102, 1, 60, 0, 1, 1),
    (102, 2, 0, 0, 0, 0),
    (102, 3, 90, 0, 0, 1),
    (103, 1, 10, 0, 0, 0),
    (103, 3, 90, 1, 1, 0),
]
HEADER = "POS.,L.,TEAM NAME,MANAGER,GW,PTS,DIF,MP,GS,A,CS,BEST GW,WORST GW,AVG GW"
RECORDS = [
    "1,South,BETA,BO S,40,150,0,180,1,0,1,55,40,50.000",
    "1,North,ALPHA FC,ANA R,50,150,0,315,4,2,1,60,40,50.000",
    '4,North,"GAMMA, UTD",CY ,45,131,-19,60,0,1,1,45,41,43.667',
    "5,South,FOXTROT,FLO A,-2,68,-63,10,0,0,0,70,-2,34.000",
]


def rows_to_dicts(table, rows):
    return [dict(zip(table.columns, row, strict=False)) for row in rows]


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    raw_ids = [["6", "+6", "2"], ["x", "404"], [], None, ["1", "6"]]
    tables = {
        schemas.MANAGER: rows_to_dicts(schemas.MANAGER, MANAGERS),
        schemas.LEAGUE_MEMBER: [{"manager_id": row[0]} for row in MANAGERS],
        schemas.MANAGER_HISTORY: [
            {"manager_id": manager_id, "gameweek": week, "points": points}
            for manager_id, points_by_week in SCORES.items()
            for week, points in points_by_week.items()
        ],
        schemas.PLAYER_ALLOCATION: rows_to_dicts(schemas.PLAYER_ALLOCATION, PICKS),
        schemas.PLAYER_STATS: rows_to_dicts(schemas.PLAYER_STATS, STATS),
        schemas.ENTRY_RESPONSES: [
            make_response(
                manager_id, make_profile_body([league_id]), manager_id=manager_id
            )
            for manager_id, *_, league_id in MANAGERS
        ],
        schemas.REPORT_REQUESTS: [
            {"request_id": i, "manager_ids": ids} for i, ids in enumerate(raw_ids)
        ],
    }
    return TableFolder(
        spark, str(write_tables(tmp_path_factory.mktemp("report"), tables))
    )


@pytest.fixture(scope="module")
def report(data):
    return materialize(reports.build_standings(data))


def csv_files(folder):
    return sorted(Path(urlparse(str(folder)).path).glob("*.csv"))


def test_export_preserves_row_order_across_files(spark, data):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        files = csv_files(reports.export_standings(Warehouse.scratch(data)))
    contents = [file.read_text().splitlines() for file in files]
    assert len(files) > 1
    assert {lines[0] for lines in contents} == {HEADER}
    assert [line for lines in contents for line in lines[1:]] == RECORDS


def test_new_export_supersedes_previous_export(spark, data):
    warehouse = Warehouse.scratch(data)
    previous_export = reports.export_standings(warehouse)
    with warehouse.change() as txn:
        txn.replace(schemas.MANAGER, txn.read(schemas.MANAGER).filter("manager_id = 6"))
    reports.export_standings(warehouse)
    current_df = read_report(spark, reports.get_export_folder(warehouse.snapshot()))
    assert collect_sorted(current_df, "pos", "team_name") == [("1", "FOXTROT")]
    assert read_report(spark, previous_export).count() == len(RECORDS)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    chars = ["", " ", "\t", ",", '"', "\\", "\n", "\r", "#", "é", "🏆"]
    texts = sorted({a + b + c for a in chars for b in chars for c in chars})
    df = spark.createDataFrame(pa.table(dict.fromkeys(DISPLAY_HEADERS, texts)))
    write_report(df.coalesce(1), str(tmp_path / "csv"))
    expected = [(text,) * len(DISPLAY_HEADERS) for text in texts]
    with csv_files(tmp_path / "csv")[0].open(newline="", encoding="utf-8") as file:
        assert [tuple(record) for record in csv.reader(file)][1:] == expected
    assert collect_sorted(read_report(spark, str(tmp_path / "csv"))) == expected


def test_request_keeps_overall_positions_and_recomputes_point_gaps(data):
    warehouse = Warehouse.scratch(data)
    results_df = reports.answer_requests(data, warehouse)
    assert collect_sorted(results_df, "request_id", "manager_id", "pos", "dif") == [
        (0, 2, 1, 0),
        (0, 6, 5, -82),
        (4, 1, 1, 0),
        (4, 2, 1, 0),
        (4, 3, 4, -19),
        (4, 6, 5, -63),
    ]
    rejected = collect_sorted(warehouse.read(schemas.REJECTED_IDS), "typed", "reason")
    assert rejected == [("404", "invalid_manager"), ("x", "not_a_number")]


def test_filters_standings_by_league(report):
    assert collect_sorted(get_standings_for_leagues(report, [20]), "pos", "dif") == [
        (1, 0),
        (5, -82),
    ]
    assert collect_sorted(get_standings_for_leagues(report, [])) == []


def test_every_excluded_manager_has_a_reason(spark, data):
    assert collect_sorted(quality.dropped_managers(spark, data.path)) == [
        (4, "no_picks", 3),
        (5, "not_current", 2),
        (7, "no_history", None),
    ]


@pytest.mark.parametrize(
    ("text", "managers"),
    [
        ("", [1, 2, 3, 6]),
        ("50.000\tNORTH", [1]),
        ("utd -19", [3]),
        ("southbeta", []),
        (".*", []),
    ],
)
def test_search_requires_each_term_to_match_a_column(report, text, managers):
    assert [
        row[0] for row in collect_sorted(views.matching(report, text), "manager_id")
    ] == managers


def test_pagination_covers_sorted_report(report):
    pages = [
        views.page(report, page_number, 3, "minutes", descending=True)
        for page_number in (1, 2, 9_999)
    ]
    assert [
        collect_sorted(page_df, "display_rank", "manager_id", "pos")
        for page_df in pages
    ] == [
        [(1, 1, 1), (2, 2, 1), (3, 3, 4)],
        [(4, 6, 5)],
        [],
    ]


def test_first_page_uses_point_gaps_from_full_table(spark, report):
    leagues_df = create_bigint_df(spark, "request_id league_id", [(1, 10), (1, 20)])
    renamed_df = report.withColumn(
        "league_name", F.when(F.col("manager_id") == 6, "A").otherwise("B")
    )
    page_df = views.get_first_pages(renamed_df, leagues_df, size=1)
    assert collect_sorted(page_df, "display_rank", "manager_id", "dif") == [(1, 6, -63)]


def test_views_reject_invalid_arguments(report):
    with pytest.raises(ValueError, match="Cannot sort by 'pos'"):
        views.sort(report, "pos")
    with pytest.raises(ValueError, match="at least 1"):
        views.page(report, 0)
