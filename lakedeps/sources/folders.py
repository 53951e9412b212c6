"""Lightweight metadata operations on any folder accessible to Spark, using the Hadoop FileSystem API."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def hadoop_settings(spark: SparkSession):
    """Return the application's Hadoop configuration with the session's overrides applied."""
    return spark._jsparkSession.sessionState().newHadoopConf()


class Folder:
    """A folder at a local path or a URI such as ``hdfs://``, ``s3a://`` or ``abfss://``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(location)
        self._files = self._path.getFileSystem(hadoop_settings(spark))

    def qualified(self) -> str:
        """Return the fully qualified path, in the format used by Spark's file sources."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by this run."""
        self._files.delete(self._path, True)

    def extent(self) -> tuple[int, int]:
        """Return the count and total size in bytes of the files at or under the path."""
        summary = self._files.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def last_record(self) -> tuple[int, Any]:
        """Return the sequence number and content of the latest record from ``add_record``, or ``(0, None)`` if none.

        Records are numbered from 1 without gaps, so a binary search finds the latest without listing the folder.
        """
        low, high = 0, 1
        while self._files.exists(self._record(high)):
            low, high = high, 2 * high
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (
                (mid, high) if self._files.exists(self._record(mid)) else (low, mid)
            )
        if not low:
            return 0, None
        stream = self._files.open(self._record(low))
        try:
            return low, json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_record(self, sequence_number: int, content: Any) -> None:
        """Write a JSON record atomically. Fails if another writer has already used the sequence number."""
        temp_path = self._path_class(self._path, f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        record_path = self._record(sequence_number)
        if self._files.exists(record_path) or not self._files.rename(
            temp_path, record_path
        ):
            raise FileExistsError(
                f"{record_path.toString()} was written by another run."
            )

    def append_record(self, content: Any) -> None:
        """Write a JSON record with the next sequence number."""
        self.add_record(self.last_record()[0] + 1, content)

    def _record(self, sequence_number: int):
        return self._path_class(self._path, f"{sequence_number:010d}.json")
