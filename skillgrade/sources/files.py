"""List, read and create whole files from Spark tasks.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, and its writers
generate their own file names. The workbook jobs must report those files and control output names, so
their tasks use Arrow filesystems instead.
"""

import os
import re
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime
from itertools import batched
from operator import methodcaller
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from skillgrade.session import register_module_by_value
from skillgrade.sources.state import Folder
from skillgrade.sources.workspace import new_scratch_table_path

register_module_by_value(__name__)

LISTING_SCHEMA = "path string, name string, n_bytes bigint, modificado_en timestamp"
_LISTING_TYPES = {
    "path": pa.string(),
    "name": pa.string(),
    "n_bytes": pa.int64(),
    "modificado_en": pa.timestamp("us", "UTC"),
}
_FILES_PER_BATCH = 10_000
_WRITE_BUFFER_BYTES = 64 * 1024

# Files are first written under a temporary name. A killed task leaves its temp file behind.
_TEMP_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.draft")

# Hadoop paths are not percent-encoded, so they may contain "%", "#" or "?" and cannot be parsed as URIs.
_HADOOP_PATH_PATTERN = re.compile(
    r"(?P<scheme>[\w+.-]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3"}
_FILESYSTEM_CACHE: dict[str, tuple[fs.FileSystem, str]] = {}


def _resolve_filesystem(qualified_path: str) -> tuple[fs.FileSystem, str]:
    scheme, authority, path = _HADOOP_PATH_PATTERN.fullmatch(qualified_path).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if base_uri not in _FILESYSTEM_CACHE:
        _FILESYSTEM_CACHE[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _FILESYSTEM_CACHE[base_uri]
    return filesystem, root.rstrip("/") + path


def open_file(qualified_path: str) -> BinaryIO:
    """Open a file for reading. As elsewhere in this module, ``qualified_path`` must include the filesystem scheme."""
    filesystem, path = _resolve_filesystem(qualified_path)
    return filesystem.open_input_file(path)


def create_file(qualified_path: str, write_fn: Callable[[BinaryIO], object]) -> bool:
    """Create a file atomically. If the path already exists, leave it unchanged and return False."""
    filesystem, path = _resolve_filesystem(qualified_path)
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    filesystem.create_dir(folder)
    try:
        with filesystem.open_output_stream(
            temp_path, buffer_size=_WRITE_BUFFER_BYTES
        ) as stream:
            write_fn(stream)
        return _publish(filesystem, temp_path, path)
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)


def _publish(filesystem: fs.FileSystem, temp_path: str, path: str) -> bool:
    if isinstance(filesystem, fs.LocalFileSystem):
        try:
            os.link(temp_path, path)
            return True
        except FileExistsError:
            return False
        except OSError:
            # Some mounted shares do not support hard links. Fall back to check-then-move, as on remote stores.
            pass
    if filesystem.get_file_info(path).type != fs.FileType.NotFound:
        return False
    filesystem.move(temp_path, path)
    return True


def _iter_entries(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Yield a directory's direct children. Local listings are streamed; Arrow fetches remote ones all at once."""
    if not isinstance(filesystem, fs.LocalFileSystem):
        yield from filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            for batch in batched(entries, _FILES_PER_BATCH):
                yield from filesystem.get_file_info([entry.path for entry in batch])


def _walk_files(filesystem: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    for entry in _iter_entries(filesystem, folder):
        yield from [entry] if entry.is_file else _walk_files(filesystem, entry.path)


def iter_files(qualified_path: str) -> Iterator[fs.FileInfo]:
    """Iterate over a directory's top-level files, excluding temp files."""
    return (
        entry
        for entry in _iter_entries(*_resolve_filesystem(qualified_path))
        if entry.is_file and not _is_temp_file(entry.path)
    )


def _is_temp_file(path: str) -> bool:
    return bool(_TEMP_FILE_PATTERN.fullmatch(path.rpartition("/")[2]))


def _build_listing_batch(
    qualified_path: str, files: Sequence[tuple[str, int | None, datetime | int | None]]
) -> pa.RecordBatch:
    rows = (
        (f"{qualified_path}/{name}", name, size, mtime) for name, size, mtime in files
    )
    return pa.record_batch(
        [list(column) for column in zip(*rows)], schema=pa.schema(_LISTING_TYPES)
    )


def _get_file_metadata(
    entry: fs.FileInfo, root: str
) -> tuple[str, int | None, datetime | None]:
    return (
        entry.path.removeprefix(f"{root}/"),
        entry.size if entry.is_file else None,
        entry.mtime,
    )


def describe_files(qualified_path: str, names: Sequence[str]) -> pa.RecordBatch:
    """Return ``LISTING_SCHEMA`` rows for the named files in a directory. The size is null for missing files."""
    filesystem, root = _resolve_filesystem(qualified_path)
    if filesystem.get_file_info(root).type != fs.FileType.Directory:
        raise FileNotFoundError(f"{qualified_path} cannot be reached")
    return _build_listing_batch(
        qualified_path,
        [
            _get_file_metadata(entry, root)
            for entry in filesystem.get_file_info([f"{root}/{name}" for name in names])
        ],
    )


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """List a directory's files with their full ``path`` and relative ``name``, excluding temp files.

    The result is empty if the directory does not exist. Regardless of directory size, no process holds more than
    one page of entries in memory.
    """
    location = Folder(spark, folder)
    list_fn = _list_mounted if location.uri.startswith("file:") else _list_remote
    return list_fn(spark, location, recursive)


def _list_remote(spark: SparkSession, folder: Folder, recursive: bool) -> DataFrame:
    """Page through a remote listing with the Hadoop client, appending each batch to a scratch table."""
    scratch_path = new_scratch_table_path(spark, "listing")
    Folder(spark, scratch_path).create()
    entries = folder.walk(recursive) if folder.exists() else ()
    files = (
        (name, size, 1000 * mtime_ms)
        for name, size, mtime_ms in entries
        if not _is_temp_file(name)
    )
    for batch in batched(files, _FILES_PER_BATCH):
        spark.createDataFrame(
            pa.table(_build_listing_batch(folder.uri, batch))
        ).coalesce(1).write.mode("append").parquet(scratch_path)
    return spark.read.schema(LISTING_SCHEMA).parquet(scratch_path)


def _list_mounted(spark: SparkSession, folder: Folder, recursive: bool) -> DataFrame:
    """Stream the top-level listing in one task and, if ``recursive``, distribute the subdirectories across tasks."""
    qualified_path = folder.uri

    def to_record_batches(
        entries: Iterator[fs.FileInfo], root: str
    ) -> Iterator[pa.RecordBatch]:
        files = (
            _get_file_metadata(entry, root)
            for entry in entries
            if not _is_temp_file(entry.path)
        )
        return (
            _build_listing_batch(qualified_path, batch)
            for batch in batched(files, _FILES_PER_BATCH)
        )

    def list_top_level(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(qualified_path)
        return to_record_batches(_iter_entries(filesystem, root), root)

    def expand_subdirectories(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(qualified_path)
        for batch in batches:
            yield batch.cast(pa.schema(_LISTING_TYPES))
            for name in batch["name"].filter(batch["n_bytes"].is_null()).to_pylist():
                yield from to_record_batches(
                    _walk_files(filesystem, f"{root}/{name}"), root
                )

    entries_df = spark.range(1, numPartitions=1).mapInArrow(
        list_top_level, LISTING_SCHEMA
    )
    if recursive:
        entries_df = entries_df.repartition("name").mapInArrow(
            expand_subdirectories, LISTING_SCHEMA
        )
    return entries_df.where("n_bytes IS NOT NULL")


def for_each_partition(
    df: DataFrame, partition_fn: Callable[[Iterator[pa.RecordBatch]], None]
) -> None:
    """Like ``foreachPartition``, but passes the rows as Arrow batches. A task may run more than once."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_fn(batches)
        yield from ()

    df.mapInArrow(process_partition, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def extract_archive(archive_df: DataFrame, folder: str) -> None:
    """Write each row's ``contenido`` to the relative path ``ruta`` under ``folder``, skipping existing files."""
    qualified_path = Folder(archive_df.sparkSession, folder).uri

    def write_files(batches: Iterator[pa.RecordBatch]) -> None:
        for batch in batches:
            for name, content in zip(batch["ruta"].to_pylist(), batch["contenido"]):
                if ".." in name.split("/"):
                    raise ValueError(f"{name!r} leads out of the folder")
                create_file(
                    f"{qualified_path}/{name}",
                    methodcaller("write", content.as_buffer()),
                )

    for_each_partition(archive_df.select("ruta", "contenido"), write_files)
