"""Executor support for Python tasks: package distribution, vocabularies and shared storage."""

import os
import re
from pathlib import Path

import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import SparkSession

from touchline.session import ship_library

MAX_VOCABULARY_BYTES = 64 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20


def configure_executors(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size.

    Tasks use several times a batch's text size in memory. A user-configured limit takes precedence.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    ship_library(spark)


def vocabulary_path(file_name: str) -> Path:
    """Resolve a tokenizer file name against the TOKENIZER_DIR environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], file_name)


def broadcast_vocabulary(spark: SparkSession, path: str | Path) -> Broadcast:
    """Broadcast the bytes of a tokenizer file. The file only needs to exist on the driver."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer's vocabulary")
    configure_executors(spark)
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def open_file(path: str) -> pa.NativeFile:
    """Open a file in shared storage for random-access reads."""
    filesystem, fs_path = _locate(path)
    return filesystem.open_input_file(fs_path)


def create_file(path: str) -> pa.NativeFile:
    """Open a file in shared storage for writing, creating parent directories as needed."""
    filesystem, fs_path = _locate(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None)


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
