"""Lightweight metadata operations on any file system available through the Hadoop configuration."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(uri)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, as reported by Spark's file sources."""
        return self._fs.makeQualified(self._path).toString()

    def resolved(self) -> str:
        """Return the URI of an existing path after resolving any Hadoop mount points."""
        return self._fs.resolvePath(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, raising ``FileExistsError`` if it already exists."""
        if target.exists():
            raise FileExistsError(target.qualified())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self.qualified()} to {target.qualified()}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write JSON to a temporary file and rename it, so readers never see a partial write."""
        temp_file = Location(
            self._spark, f"{self.qualified()}.{uuid.uuid4().hex}.draft"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        temp_file.move_to(self)
