"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from collections.abc import Iterable
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: Any) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark's readers report it."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def fits_size_limit(spark: SparkSession, uris: Iterable[str], max_bytes: int) -> bool:
    """Return whether the total file size is at most ``max_bytes``, stopping early once it is exceeded."""
    total_bytes = 0
    for uri in uris:
        file_system, hadoop_path = _resolve_hadoop_path(
            spark, spark._jvm.java.net.URI(uri)
        )
        total_bytes += file_system.getFileStatus(hadoop_path).getLen()
        if total_bytes > max_bytes:
            return False
    return True


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write ``content`` to a new JSON file. Fails if the file already exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(bytearray(json.dumps(content, indent=1).encode()))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str, max_bytes: int | None = None) -> bytes:
    """Read an entire file. Raises ``ValueError`` if it is larger than ``max_bytes``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if (
        max_bytes is not None
        and file_system.getFileStatus(hadoop_path).getLen() > max_bytes
    ):
        raise ValueError(f"{path} has more than {max_bytes} bytes")
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))


class TemporaryFolder:
    """A folder that is created on construction and deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _resolve_hadoop_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
