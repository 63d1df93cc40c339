"""Checkpoint pipeline stages so that an interrupted run can resume.

Each stage attempt writes to a new directory, and a commit marker then records the completed one.
Nothing is ever overwritten or deleted, and partial output is never read.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.session import temporary_steps
from touchline.sources.files import HadoopFileSystem

_MARKER_COLUMN = "path"


class StageCheckpoints:
    """A shared checkpoint directory for the completed stages of a run over one document `source`.

    A directory created for another source is rejected. Changes to the source data or the stage
    logic are not detected: use a new directory after either.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str, source: str):
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._folder, source = self._files.qualified(
            checkpoint_dir
        ), self._files.qualified(source)
        if (recorded_source := self._once("source", lambda: source)) != source:
            raise ValueError(
                f"{checkpoint_dir} holds the stages of {recorded_source}, not of {source}"
            )

    def result(self, name: str, stage: Callable[[], DataFrame]) -> DataFrame:
        """Return a stage's output, running and checkpointing it only if not already completed."""

        def write_checkpoint() -> str:
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            with temporary_steps(self._spark):
                stage().write.parquet(f"{self._folder}/{attempt_dir}")
            return attempt_dir

        return self._spark.read.parquet(
            f"{self._folder}/{self._once(f'finished-{name}', write_checkpoint)}"
        )

    def _once(self, marker: str, path_factory: Callable[[], str]) -> str:
        """Return the path recorded in a marker, creating it from `path_factory` if missing."""
        marker_dir = f"{self._folder}/{marker}"
        if not self._files.exists(marker_dir):
            self._files.create_folder_with(marker_dir, _MARKER_COLUMN, path_factory())
        return self._files.read_text(f"{marker_dir}/{_MARKER_COLUMN}")
