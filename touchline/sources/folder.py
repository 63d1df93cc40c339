"""Read tables stored in a folder as `<name>.parquet`, each a single file or a folder of files."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import Table
from touchline.sources.files import HadoopFileSystem

# A file stream ignores files this much older than its latest file (one week by default). Backfilled
# files keep their modification time when moved in, and must be read regardless of age.
_MAX_FILE_AGE = "36500d"


class TableSource(Protocol):
    """An interface for reading tables from a folder, warehouse snapshot or database."""

    def read(self, table: Table) -> DataFrame: ...


@dataclass(frozen=True)
class TableFolder:
    """Reads Parquet tables using their declared schemas.

    Attributes:
        files_per_batch: Maximum number of files per streaming micro-batch.
        spread_up_to_bytes: Maximum size of a table that `read_spread` will repartition.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None
    spread_up_to_bytes: int = 32 << 20

    def location(self, table: Table) -> str:
        return f"{self.path}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.location(table))

    def read_spread(self, table: Table) -> DataFrame:
        """Read a table for CPU-heavy processing, repartitioning it across all cores if small.

        JSON compresses so well that a table can fit in one input split and still be slow to parse.
        Larger tables are split according to `spark.sql.files.maxPartitionBytes`.
        """
        df = self.read(table)
        if (
            HadoopFileSystem(self.spark).size(self.location(table))
            > self.spread_up_to_bytes
        ):
            return df
        return df.repartition(self.spark.sparkContext.defaultParallelism)

    def stream(self, table: Table) -> DataFrame:
        """Read the table's existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(table.ddl).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file stream source rejects a path to a single file but accepts a glob matching it.
        return reader.parquet(f"{self.path}/{{{table.name}.parquet}}")
