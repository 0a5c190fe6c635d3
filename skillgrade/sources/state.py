"""Persist lightweight job state on the same storage as the tables, using Spark's Hadoop client."""

import json
from collections.abc import Callable, Iterator
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on any filesystem accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._system.makeQualified(hadoop_path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._new_path(self.uri))

    def create(self) -> None:
        self._system.mkdirs(self._new_path(self.uri))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        matches = self._system.globStatus(self._child(pattern)) or []
        return sorted(
            match.getPath().toString().removeprefix(f"{self.uri}/") for match in matches
        )

    def walk(self, recursive: bool) -> Iterator[tuple[str, int, int]]:
        """Yield each file's relative path, size and modification time in milliseconds, fetching pages lazily."""
        statuses = self._system.listFiles(self._new_path(self.uri), recursive)
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().toString().removeprefix(
                f"{self.uri}/"
            ), status.getLen(), status.getModificationTime()

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Callers should only delete directories they created."""
        self._system.delete(self._child(name), True)

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, value: Any) -> None:
        """Create a JSON file atomically, without overwriting an existing file."""
        temp_path = self._child(f".{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(value, indent=1, sort_keys=True).encode())
        finally:
            stream.close()
        self._publish(temp_path, name)

    def create_folder(self, name: str, write_fn: Callable[[str], object]) -> None:
        """Create a subdirectory atomically by calling ``write_fn`` with a temporary path and then renaming it."""
        temp_name = f".{uuid4().hex}.draft"
        try:
            write_fn(f"{self.uri}/{temp_name}")
            self._publish(self._child(temp_name), name)
        finally:
            self.remove(temp_name)

    def _publish(self, temp_path: object, name: str) -> None:
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.uri}/{name} was written by another job")

    def _child(self, name: str):
        return self._new_path(f"{self.uri}/{name}")


class VersionedJsonStore:
    """A JSON object stored as versions ``1.json``, ``2.json`` and so on. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def read(self) -> dict[str, Any]:
        return self._edition(self._last())

    def update(self, changes: dict[str, Any]) -> None:
        """Atomically upsert the given entries, leaving the others unchanged."""
        latest_version = self._last()
        self._folder.create_json(
            f"{latest_version + 1}.json", self._edition(latest_version) | changes
        )

    def _edition(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read(f"{version}.json")) if version else {}

    def _last(self) -> int:
        """Find the latest version by exponential search, so that a long-running stream never lists its full history."""
        latest_version, step = 0, 1
        while self._folder.has(f"{latest_version + step}.json"):
            latest_version = latest_version + step
            step = step * 2
        while step := step // 2:
            if self._folder.has(f"{latest_version + step}.json"):
                latest_version += step
        return latest_version
