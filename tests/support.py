"""Helpers for building test tables and response bodies and for comparing results."""

import json
import math
import os
import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from touchline.queries import sql
from touchline.schemas import LANDED_TABLES, STORED_TABLES, Table

ALL_TABLES = (*LANDED_TABLES, *STORED_TABLES)
SEASON_START = datetime(2025, 8, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
}
_DEFAULTS = {"bigint": 0, "string": "", "boolean": False, "timestamp": SEASON_START}


def season_timestamp(seconds: float) -> datetime:
    return SEASON_START + timedelta(seconds=seconds)


def create_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of `table`, filling omitted columns with defaults."""
    defaults = {name: _DEFAULTS.get(dtype) for name, dtype in table.fields}
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.fields})
    return pa.Table.from_pylist([defaults | dict(row) for row in rows], schema)


def create_df(
    spark: SparkSession, table: Table, rows: Iterable[Mapping] = ()
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(table, rows))


def create_bigint_df(
    spark: SparkSession, columns: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame of bigint columns from space-separated column names."""
    schema = pa.schema(dict.fromkeys(columns.split(), pa.int64()))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def land(
    data_dir: Path, table: Table, rows: Iterable[Mapping], age_days: int = 0
) -> None:
    """Atomically add a Parquet file to a table so a running stream never reads a partial file."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(create_arrow_table(table, rows), table_dir / "_landing")
    modified_at = time.time() - timedelta(days=age_days).total_seconds()
    os.utime(table_dir / "_landing", (modified_at, modified_at))
    (table_dir / "_landing").rename(table_dir / f"part-{part_number:03d}.parquet")


def write_tables(data_dir: Path, tables: Mapping[Table, Iterable[Mapping]]) -> Path:
    """Add a file to every landed and stored table; tables not in `tables` get a zero-row file."""
    for table in ALL_TABLES:
        land(data_dir, table, tables.get(table, ()))
    return data_dir


def make_response(
    seq: int, body: object, second: float | None = None, **columns: int | None
) -> dict:
    """Build a response row fetched `second` (default: `seq`) seconds after the season start."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    fetched_at = season_timestamp(seq if second is None else second)
    return {
        "seq": seq,
        "fetched_at": fetched_at,
        "status": 200,
        "body": text,
        **columns,
    }


def make_profile_body(leagues: list, points: Mapping[int, int] | None = None) -> dict:
    """Build a profile response body whose history has the given points per gameweek."""
    history = [
        {"event": week, "points": week_points}
        for week, week_points in (points or {}).items()
    ]
    overall_points = sum(item["points"] for item in history)
    entry = {"league_set": leagues, "overall_points": overall_points}
    return {"entry": entry, "history": history}


def make_squad_body(*players: int) -> dict:
    return {
        "picks": [{"element": p, "position": n} for n, p in enumerate(players, start=1)]
    }


def make_fixtures_body(gameweek: int, states: str) -> list[dict]:
    """Build a fixture list with one match per letter: F(inished), L(ive) or N(ot started)."""
    return [
        {"event": gameweek, "started": s != "N", "finished": s == "F"} for s in states
    ]


def make_stats_body(points: Mapping[int, int]) -> dict:
    """Build a live stats response body in which each player played 90 minutes."""
    elements = (
        {"id": p, "stats": {"minutes": 90, "total_points": n}}
        for p, n in points.items()
    )
    return {"elements": list(elements)}


def make_pick_rows(manager: int, gameweek: int, players: Iterable[int]) -> list[dict]:
    """Build stored pick rows with squad positions starting at 1."""
    return [
        {
            "manager_id": manager,
            "gameweek": gameweek,
            "player_id": player,
            "squad_position": position,
        }
        for position, player in enumerate(players, start=1)
    ]


def collect_sorted(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only `columns` if given."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    values = zip(
        *(table[name].to_pylist() for name in columns or table.column_names),
        strict=True,
    )
    return sorted(values, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir: Path, statement: str) -> pa.Table:
    # Disable spilling so a runaway query fails instead of filling the working directory.
    with duckdb.connect(config={"temp_directory": ""}) as conn:
        conn.execute("SET timezone = 'UTC'")
        for table in ALL_TABLES:
            path = data_dir / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')")
        return conn.sql(statement).to_arrow_table()


def run_reference_query(data_dir: Path, name: str) -> pa.Table:
    """Run the reference SQL statement `name` against the tables in `data_dir`."""
    return run_sql(data_dir, sql.load_statement(name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats use a 1e-9 relative tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted(actual), collect_sorted(expected), strict=True
    ):
        matches = (
            (
                math.isclose(a, b)
                if isinstance(a, float) and isinstance(b, float)
                else a == b
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert actual_row == expected_row or all(matches)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
