"""File operations missing from the DataFrame API, for any file system Spark can access."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop FileSystem API that uses the session's configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as it appears in listings."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def matching(self, pattern: str) -> Iterator[str]:
        """Return the paths matching a glob pattern, in descending name order."""
        fs, hadoop_path = self._locate(pattern)
        statuses = fs.globStatus(hadoop_path) or []
        return (status.getPath().toString() for status in reversed(statuses))

    def remove(self, folder: str) -> None:
        """Recursively delete a folder. Use only on folders the caller created in this run."""
        fs, hadoop_path = self._locate(folder)
        fs.delete(hadoop_path, True)

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write `content` to a new file. Raise if the file already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_folder_with(self, folder: str, file_name: str, text: str) -> bool:
        """Atomically create a folder with one file. Return False if another writer created it first.

        Renaming a file can silently overwrite the target, but renaming a folder onto an existing one
        only nests it inside. Exactly one of two concurrent writers therefore reads back its own text.
        """
        fs, hadoop_path = self._locate(folder)
        staging_path = self._path_class(
            hadoop_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        self.write_bytes(f"{staging_path.toString()}/{file_name}", text.encode())
        fs.rename(staging_path, hadoop_path)
        return self.read_text(f"{folder}/{file_name}") == text
