"""A streaming source that lists new files as they arrive in a directory.

Spark's built-in file source emits no row for an empty file, and tracks every seen file name in the memory of a
single process. This source splits the directory listing into pages and emits only those it has not emitted before.
Each page is first recorded in a write-ahead log, whose length is the offset, so a replayed batch gets the same files.
Files from a changed page are then deduplicated using Spark's keyed state.
"""

import json
from collections.abc import Iterator
from functools import cached_property
from hashlib import sha256
from operator import methodcaller
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from skillgrade.session import register_module_by_value
from skillgrade.sources.files import (
    LISTING_SCHEMA,
    create_file,
    describe_files,
    iter_files,
    open_file,
)
from skillgrade.sources.state import Folder

register_module_by_value(__name__)

PAGE_FILES = 512


def read_new_file_stream(
    spark: SparkSession,
    folder: str,
    log_dir: str,
    batch_bytes: int,
    page_files: int = PAGE_FILES,
) -> DataFrame:
    """Stream each top-level file name in ``folder`` once, regardless of age, with the schema of ``list_files``.

    Keep ``log_dir`` with the query's checkpoint. A batch ends with the page that brings its size to ``batch_bytes``.
    ``n_bytes`` is null for a file that was listed but no longer existed when its batch ran.
    """
    spark.dataSource.register(_ListingDataSource)
    path_options = {
        "folder": Folder(spark, folder).uri,
        "log": Folder(spark, log_dir).uri,
    }
    reader = spark.readStream.format(_ListingDataSource.name()).options(
        batch_bytes=batch_bytes, page_files=page_files
    )
    return reader.load(**path_options).dropDuplicates(["name"])


class _ListingStreamReader(DataSourceStreamReader):
    """Reads a directory listing in pages, logging each emitted page's file names to ``<number>-<digest>``."""

    def __init__(self, folder: str, log: str, batch_bytes: int, page_files: int):
        self._folder = folder
        self._log = log
        self._batch_bytes = batch_bytes
        self._page_files = page_files

    @cached_property
    def _offered(self) -> dict[str, int]:
        entries = (entry.base_name.split("-") for entry in iter_files(self._log))
        return {digest: int(page_no) for page_no, digest in entries}

    def initialOffset(self) -> dict:
        return {"pages": 0}

    def latestOffset(self) -> dict:
        remaining_bytes = self._batch_bytes
        file_names = []
        page_bytes = 0
        for file in iter_files(self._folder):
            file_names.append(file.base_name)
            page_bytes += file.size
            # Derive page boundaries from file name hashes, so a new file changes only its own page.
            if (
                crc32(file.base_name.encode()) % self._page_files == 0
                or page_bytes >= self._batch_bytes
            ):
                remaining_bytes -= page_bytes * self._offer(file_names)
                file_names, page_bytes = [], 0
                if remaining_bytes <= 0:
                    break
        self._offer(file_names)
        return {"pages": len(self._offered)}

    def _offer(self, file_names: list[str]) -> bool:
        page = json.dumps(file_names).encode()
        digest = sha256(page).hexdigest()[:32]
        page_no = len(self._offered)
        if not file_names or digest in self._offered:
            return False
        create_file(f"{self._log}/{page_no}-{digest}", methodcaller("write", page))
        self._offered[digest] = page_no
        return True

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        page_range = range(start["pages"], end["pages"])
        return [
            InputPartition(f"{page_no}-{digest}")
            for digest, page_no in self._offered.items()
            if page_no in page_range
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            with open_file(f"{self._log}/{partition.value}") as page:
                yield describe_files(self._folder, json.loads(page.read()))


class _ListingDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "listing_pages"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: object) -> _ListingStreamReader:
        sizes = (int(self.options[name]) for name in ("batch_bytes", "page_files"))
        return _ListingStreamReader(self.options["folder"], self.options["log"], *sizes)
