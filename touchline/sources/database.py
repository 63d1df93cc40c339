"""Parallel JDBC reads and writes for relational database tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from touchline.schemas import Table
from touchline.session import is_local_mode, new_scratch_path

URL_SETTING = "spark.touchline.jdbc.url"

# Partition columns for JDBC reads. Manager or league id ranges would put a hot key in one task.
_PARTITION_COLUMNS = ("gameweek", "member_id", "pts")


@dataclass(frozen=True)
class Database:
    """A JDBC database accessed by at most `connections` concurrent tasks per table.

    Each task inserts in a single transaction. A task that fails just after committing is retried
    and inserts duplicates, so every write is validated against the table's row count.

    `properties` are passed through to JDBC, for example `user` and `password`.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database":
        """Return the database configured by `spark.touchline.jdbc.url`.

        If unset, local mode falls back to a new embedded Derby database in scratch storage.
        There is no fallback on a cluster, where executors could not access an embedded database.
        """
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url)
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        # Prevent Derby from writing a log file to the working directory.
        log_property = (
            "derby.stream.error.method",
            "java.io.OutputStream.nullOutputStream",
        )
        spark.sparkContext.setSystemProperty(*log_property)
        folder = urlparse(new_scratch_path(spark, "database")).path
        return cls(spark, f"jdbc:derby:{folder};create=true", connections=4)

    def _insert(self, table: Table, rows: DataFrame, mode: str) -> None:
        writer = rows.select(table.columns).repartition(self.connections).write
        writer.options(batchsize=self.batch_rows, truncate=True).jdbc(
            self.url, table.name, mode, dict(self.properties)
        )

    def _aggregate(self, table: Table, expressions: str) -> Row:
        query = f"(SELECT {expressions} FROM {table.name}) figures"
        return self.spark.read.jdbc(
            self.url, query, properties=dict(self.properties)
        ).first()

    def count(self, table: Table) -> int:
        return self._aggregate(table, "COUNT(*) AS total")[0]

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows, creating the table if needed. Raise if any rows were inserted twice."""
        self._insert(table, rows.limit(0), "append")
        expected_count = self.count(table) + rows.count()
        self._insert(table, rows, "append")
        if self.count(table) != expected_count:
            raise RuntimeError(
                f"{table.name} should have {expected_count} rows after the append"
            )

    def replace(self, table: Table, rows: DataFrame, attempts: int = 3) -> None:
        """Truncate the table, preserving its indexes and grants, and insert rows exactly once."""
        expected_count = rows.count()
        for _ in range(attempts):
            self._insert(table, rows, "overwrite")
            if self.count(table) == expected_count:
                return
        raise RuntimeError(
            f"{table.name} should have {expected_count} rows after being replaced"
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table in parallel, range-partitioned on one column."""
        partition_column = next(
            (c for c in _PARTITION_COLUMNS if c in table.columns), table.key[0]
        )
        lower, upper = self._aggregate(
            table,
            f'MIN("{partition_column}") AS low, MAX("{partition_column}") AS high',
        )
        properties = {"fetchsize": str(self.batch_rows), **self.properties}
        df = self.spark.read.jdbc(
            self.url,
            table.name,
            partition_column,
            lower or 0,
            upper or 0,
            self.connections,
            None,
            properties,
        )
        return df.select(
            *(F.col(name).cast(data_type) for name, data_type in table.fields)
        )
