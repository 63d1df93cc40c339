"""Versioned Parquet tables with atomic multi-table commits.

Jobs replace tables that they and concurrent reports are still reading, so overwriting in place is
unsafe. Instead, every write goes to a new folder, and a job commits by adding a small versioned
manifest that lists each table's folders. Readers use the latest version. A job that fails before
committing publishes nothing and can safely be rerun.
"""

import json
import time
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.gameweeks import is_within_horizon
from touchline.schemas import SEASON_GAMEWEEKS, STORED_TABLES, Table
from touchline.session import new_scratch_path
from touchline.sources.files import HadoopFileSystem
from touchline.sources.folder import TableFolder
from touchline.sources.responses import get_latest_records

MAX_FOLDERS = 64

_MANIFEST = "manifest.json"
_WEEK_PARTITION_COLUMN = "week"
_OUT_OF_SEASON = 0

ALL_WEEKS = range(_OUT_OF_SEASON, SEASON_GAMEWEEKS + 1)


def week_partition() -> Column:
    """Return a row's partition value: its gameweek, or `_OUT_OF_SEASON` if outside the season."""
    return F.when(is_within_horizon(SEASON_GAMEWEEKS), F.col("gameweek")).otherwise(
        _OUT_OF_SEASON
    )


def collect_week_partitions(df: DataFrame) -> list[int]:
    return df.agg(F.collect_set(week_partition())).first()[0]


def get_weeks_between_horizons(*horizons: int) -> set[int]:
    """Return the week partitions with gameweeks that are within some, but not all, horizons."""
    lower, upper = min(horizons), max(horizons)
    out_of_season = {_OUT_OF_SEASON} if upper > max(lower, SEASON_GAMEWEEKS) else set()
    return {week for week in ALL_WEEKS[1:] if lower < week <= upper} | out_of_season


class WriteConflict(RuntimeError):
    """A concurrent job committed to the same table first. This transaction was not committed."""


class Snapshot:
    """A view of all tables at one version. `notes` holds small metadata committed with them."""

    def __init__(self, spark: SparkSession, manifest: dict[str, Any]):
        self.spark = spark
        self.version: int = manifest.get("version", 0)
        self.published_at: float = manifest.get("published_at", 0.0)
        self.folders: dict[str, list[str]] = dict(manifest.get("folders", {}))
        self.notes: dict[str, Any] = dict(manifest.get("notes", {}))

    @property
    def manifest(self) -> dict[str, Any]:
        return {
            "version": self.version,
            "published_at": self.published_at,
            "folders": self.folders,
            "notes": self.notes,
        }

    def read(self, table: Table) -> DataFrame:
        """Read the table, returning an empty DataFrame if it has never been written."""
        folders = self.folders.get(table.name)
        if not folders:
            return self.spark.createDataFrame([], table.ddl).limit(0)
        df = self.spark.read.schema(table.ddl).parquet(*folders)
        if table.newest_wins and len(folders) > 1:
            return get_latest_records(df, table.key).select(table.columns)
        return df


class Transaction(Snapshot):
    """An uncommitted version whose writes are visible only within the transaction.

    Different tables may be written from different threads.
    """

    def __init__(self, root: str, base: Snapshot):
        super().__init__(base.spark, base.manifest)
        self._root = root

    def new_folder(self, name: str) -> str:
        return f"{self._root}/tables/{name}/{int(time.time())}-{uuid.uuid4().hex}"

    def _write(self, table: Table, df: DataFrame) -> str:
        folder = self.new_folder(table.name)
        _cast_to_schema(df, table).write.parquet(folder)
        return folder

    def replace(self, table: Table, *dfs: DataFrame) -> None:
        """Replace the table with the union of `dfs`, which are written sequentially."""
        self.folders[table.name] = [self._write(table, df) for df in dfs]

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` in a new folder and return the written rows.

        Existing folders are compacted once their count reaches `MAX_FOLDERS`. The first, usually
        the largest, is rewritten only for `newest_wins` tables, where its rows may be superseded.
        """
        reader = self.spark.read.schema(table.ddl)
        existing_folders = self.folders.get(table.name, [])
        if len(existing_folders) >= MAX_FOLDERS and table.newest_wins:
            existing_folders = [self._write(table, self.read(table))]
        elif len(existing_folders) >= MAX_FOLDERS:
            existing_folders = [
                existing_folders[0],
                self._write(table, reader.parquet(*existing_folders[1:])),
            ]
        folder = self._write(table, df)
        self.folders[table.name] = [*existing_folders, folder]
        return reader.parquet(folder)

    def append_missing(self, table: Table, df: DataFrame) -> None:
        """Append the rows whose keys are not already in the table."""
        self.append(table, df.join(self.read(table), list(table.key), "left_anti"))

    def as_first_seen(self, table: Table, by: str) -> DataFrame:
        """Read a zero-copy snapshot of the table, pinned when the job `by` first requested it."""
        pinned_table = Table(f"{by}.{table.name}", table.fields)
        self.folders.setdefault(pinned_table.name, self.folders.get(table.name, []))
        return self.read(pinned_table)

    def replace_gameweeks(
        self, table: Table, df: DataFrame, weeks: Collection[int]
    ) -> None:
        """Replace the table with `df`, which must differ from it only in the given `weeks`.

        The table has one partition per gameweek, plus one for all out-of-season values.
        Once it has that layout, only the changed partitions are computed and written.
        """
        if not weeks:
            return
        folders_by_week = {
            _parse_week_partition(folder): folder
            for folder in self.folders.get(table.name, [])
        }
        unchanged_folders = []
        if None not in folders_by_week:
            unchanged_folders = [
                folder for week, folder in folders_by_week.items() if week not in weeks
            ]
            is_changed_week = F.col("gameweek").isin(*weeks)
            is_out_of_season = ~is_within_horizon(SEASON_GAMEWEEKS)
            df = df.filter(
                is_changed_week | is_out_of_season
                if _OUT_OF_SEASON in weeks
                else is_changed_week
            )
        folder = self.new_folder(table.name)
        output_df = _cast_to_schema(df, table).withColumn(
            _WEEK_PARTITION_COLUMN, week_partition()
        )
        output_df.hint("rebalance", _WEEK_PARTITION_COLUMN).write.partitionBy(
            _WEEK_PARTITION_COLUMN
        ).parquet(folder)
        new_folders = HadoopFileSystem(self.spark).matching(
            f"{folder}/{_WEEK_PARTITION_COLUMN}=*"
        )
        self.folders[table.name] = [*unchanged_folders, *new_folders]


class Warehouse:
    """A folder of versioned tables shared by concurrent readers and writers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = HadoopFileSystem(spark)
        self.root = self._files.qualified(root)

    @classmethod
    def scratch(
        cls, source: TableFolder, tables: Sequence[Table] = STORED_TABLES
    ) -> "Warehouse":
        """Create a warehouse in shared scratch storage, seeded with tables from `source`."""
        warehouse = cls(source.spark, new_scratch_path(source.spark, "warehouse"))
        warehouse.adopt(source, tables)
        return warehouse

    def adopt(
        self, source: TableFolder, tables: Sequence[Table] = STORED_TABLES
    ) -> None:
        """Register any of `tables` that exist in `source` but not yet in the warehouse.

        The source files are read in place and never modified.
        """
        source_tables = [
            table for table in tables if self._files.exists(source.location(table))
        ]
        if tables and not source_tables:
            raise FileNotFoundError(f"There are no stored tables in {source.path}")
        with self.change() as txn:
            for table in source_tables:
                location = self._files.qualified(source.location(table))
                txn.folders.setdefault(table.name, [location])

    def _versions(self) -> Iterator[Snapshot]:
        """Yield a snapshot of each version, latest first."""
        for path in self._files.matching(f"{self.root}/versions/[0-9]*"):
            yield Snapshot(
                self.spark, json.loads(self._files.read_text(f"{path}/{_MANIFEST}"))
            )

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot. Read related tables from one snapshot for consistency."""
        return next(self._versions(), Snapshot(self.spark, {}))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, or aborts if the block raises.

        Concurrent commits from other jobs are preserved. Raises WriteConflict if one of them
        modified a table that this transaction also modified.
        """
        base = self.snapshot()
        txn = Transaction(self.root, base)
        yield txn
        while (txn.folders, txn.notes) != (base.folders, base.notes):
            txn.version, txn.published_at = base.version + 1, time.time()
            folder = f"{self.root}/versions/{txn.version:012d}"
            if self._files.create_folder_with(
                folder, _MANIFEST, json.dumps(txn.manifest)
            ):
                return
            latest = self.snapshot()
            _merge_changed_entries(txn.folders, base.folders, latest.folders)
            _merge_changed_entries(txn.notes, base.notes, latest.notes)
            base = latest

    def expired_folders(self, keep: timedelta = timedelta(days=1)) -> list[str]:
        """List folders that have been unreferenced for at least `keep`, for a retention job to delete.

        The warehouse never deletes data itself. `keep` must exceed the runtime of any job or reader.
        """
        cutoff = time.time() - keep.total_seconds()
        referenced_folders = set()
        for snapshot in self._versions():
            folders = chain.from_iterable(snapshot.folders.values())
            referenced_folders.update(
                folder.split(f"/{_WEEK_PARTITION_COLUMN}=")[0] for folder in folders
            )
            if snapshot.published_at <= cutoff:
                break
        all_folders = self._files.matching(f"{self.root}/tables/*/*")
        return sorted(
            f
            for f in all_folders
            if f not in referenced_folders and _parse_start_time(f) <= cutoff
        )


def _merge_changed_entries(ours: dict, base: dict, theirs: dict) -> None:
    """Merge into `ours` the entries of `theirs` that changed since `base`, raising on conflict."""
    for name, value in theirs.items():
        if value != base.get(name):
            if ours.get(name) != base.get(name):
                raise WriteConflict(
                    f"Another job has written {name} meanwhile; run this one again"
                )
            ours[name] = value


def _cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    return df.selectExpr(
        *(f"CAST({name} AS {data_type}) AS {name}" for name, data_type in table.fields)
    )


def _parse_start_time(folder: str) -> int:
    return int(folder.rpartition("/")[2].partition("-")[0])


def _parse_week_partition(folder: str) -> int | None:
    column, _, value = folder.rpartition("/")[2].partition("=")
    return int(value) if column == _WEEK_PARTITION_COLUMN else None
