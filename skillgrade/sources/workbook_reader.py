"""Distributed xlsx reader: tasks parse the files, and Spark casts and reshapes the cells."""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgrade.session import register_module_by_value
from skillgrade.sources.files import open_file
from skillgrade.sources.xlsx import (
    CORRUPT_FILE_ERRORS,
    TEXT,
    Boolean,
    Date,
    Number,
    Workbook,
)

register_module_by_value(__name__)

OK = "ok"
UNREADABLE = "unreadable"
MISSING_SHEET = "missing_sheet"
MISSING_COLUMN = "missing_column"

# A row's cells from undeclared columns, in sheet column order.
EXTRAS_TYPE = "array<struct<name:string,text:string,kind:string>>"

# A scan emits one record per file (status and digest) and one record per sheet row (cells).
_SCAN_SCHEMA = (
    "source_file string, status string, reason string, digest string, "
    f"sheet string, row_index bigint, cells array<string>, extras {EXTRAS_TYPE}"
)
_METADATA_COLUMNS = ("source_file", "status", "reason", "digest", "sheet")
_CELL_KIND_BY_TYPE = {
    type(None): TEXT,
    str: TEXT,
    **{cls: cls.kind for cls in (Number, Date, Boolean)},
}
_HEADER_INDEX = -1
_ROWS_PER_BATCH = 10_000
_BYTES_PER_TASK = 16 * 1024 * 1024
_TASKS_PER_LANE = 64


@dataclass(frozen=True)
class SheetSpec:
    """A sheet to read, with the exact headers of its declared columns.

    Trailing blank rows in a manually edited sheet are formatting artifacts, and are dropped
    unless ``keep_blank_tail`` is set.
    """

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    keep_blank_tail: bool = False

    @property
    def headers(self) -> tuple[str, ...]:
        return self.required + self.optional


@dataclass(frozen=True)
class WorkbookScan:
    """The result of a single scan over a set of workbooks. Materialize ``records`` before reusing it."""

    records: DataFrame

    def verdicts(self) -> DataFrame:
        """Return one row per file with its validation ``status`` and the failure ``reason``, if any."""
        return self.records.where("status IS NOT NULL").select(
            "source_file", "status", "reason"
        )

    def digests(self) -> DataFrame:
        """Return one row per file with the SHA-256 ``digest`` of its content, for duplicate detection."""
        return self.records.where("status IS NOT NULL").select("source_file", "digest")

    def rows(self, spec: SheetSpec) -> DataFrame:
        """Return the sheet's rows from valid files: declared columns as strings (names lowercased), plus ``extras``."""
        column_exprs = (
            f"cells[{index}] AS `{header.lower()}`"
            for index, header in enumerate(spec.headers)
        )
        data_df = self._sheet(spec).where(F.col("row_index") > _HEADER_INDEX)
        return data_df.selectExpr("source_file", "row_index", *column_exprs, "extras")

    def extra_headers(self, spec: SheetSpec, alias: str) -> DataFrame:
        """Return one row per valid file with the names of the sheet's undeclared columns."""
        header_df = self._sheet(spec).where(F.col("row_index") == _HEADER_INDEX)
        return header_df.select("source_file", F.col("extras.name").alias(alias))

    def _sheet(self, spec: SheetSpec) -> DataFrame:
        return self.records.where(F.col("sheet") == spec.name)


def spread(files_df: DataFrame, total_bytes: int | None) -> DataFrame:
    """Repartition files (``path``, ``n_bytes``) into enough size-balanced partitions to use the whole cluster.

    Files are hashed into buckets, and each bucket is split into a few partitions by cumulative size.
    """
    n_tasks = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / _BYTES_PER_TASK),
    )
    n_buckets = math.ceil(n_tasks / _TASKS_PER_LANE)
    tasks_per_bucket = min(n_tasks, _TASKS_PER_LANE)
    bucket = F.pmod(F.xxhash64("path"), F.lit(n_buckets))
    size = F.col("n_bytes") + 1
    bucket_window = Window.partitionBy(bucket)
    midpoint = F.sum(size).over(bucket_window.orderBy(size.desc(), "path")) - size / 2
    partition_id = bucket * tasks_per_bucket + F.floor(
        midpoint / F.sum(size).over(bucket_window) * tasks_per_bucket
    )
    return (
        files_df.withColumn("task", partition_id.cast("int"))
        .repartitionById(n_buckets * tasks_per_bucket, "task")
        .drop("task")
    )


def scan_workbooks(
    files_df: DataFrame, specs: Sequence[SheetSpec], with_rows: bool = True
) -> WorkbookScan:
    """Read the given sheets from ``files_df``, which must have ``source_file`` and either ``content`` or ``path``.

    Each file yields all of its rows or none, so a truncated file is never partially scored. Only problems in
    a file's content mark it invalid; a storage error fails the task, which is then retried.
    If ``with_rows`` is false, sheets are still fully parsed, but only the per-file status records are returned.
    """
    source_col = "content" if "content" in files_df.columns else "path"

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = _RecordBatchBuilder()
        for batch in batches:
            for file_name, source in zip(
                batch["source_file"].to_pylist(), batch[source_col]
            ):
                content = (
                    source.as_py()
                    if source_col == "content"
                    else _read_file_bytes(source.as_py())
                )
                for chunk in _iter_file_records(file_name, content, specs, with_rows):
                    builder.add(chunk)
                    if len(builder) >= _ROWS_PER_BATCH:
                        yield builder.as_batch()
                        builder = _RecordBatchBuilder()
        if builder:
            yield builder.as_batch()

    return WorkbookScan(
        files_df.select("source_file", source_col).mapInArrow(
            scan_partition, _SCAN_SCHEMA
        )
    )


def _read_file_bytes(path: str) -> bytes:
    with open_file(path) as stream:
        return stream.read()


@dataclass(frozen=True)
class _RecordChunk:
    """A columnar chunk of consecutive records that share the same ``_METADATA_COLUMNS`` values (``labels``).

    ``declared`` holds the declared columns; ``others`` holds the undeclared columns, named by ``titles``.
    """

    labels: tuple[str | None, ...]
    row_indexes: Sequence[int | None] = (None,)
    declared: Sequence[tuple] = ()
    others: Sequence[tuple] = ()
    titles: Sequence[str] = ()


class _RecordBatchBuilder:
    """Buffers record chunks in flat lists, which Arrow converts much faster than per-row lists and structs."""

    def __init__(self):
        self._labels = []
        self._shapes = []
        self._row_indexes = []
        self._cells = []
        self._extras = []
        self._titles = []

    def __len__(self) -> int:
        return len(self._row_indexes)

    def add(self, chunk: _RecordChunk) -> None:
        self._labels.append(chunk.labels)
        self._shapes.append(
            (len(chunk.row_indexes), len(chunk.declared), len(chunk.others))
        )
        self._row_indexes += chunk.row_indexes
        self._cells += chain.from_iterable(zip(*chunk.declared))
        self._extras += chain.from_iterable(zip(*chunk.others))
        self._titles += list(chunk.titles) * len(chunk.row_indexes)

    def as_batch(self) -> pa.RecordBatch:
        lengths, n_declared, n_extras = np.array(self._shapes).T
        chunk_index = np.repeat(np.arange(len(lengths)), lengths)
        row_index = pa.array(self._row_indexes, pa.int64())

        def to_list_array(values: pa.Array, widths: np.ndarray) -> pa.Array:
            offsets = pa.array(np.append(0, np.cumsum(widths[chunk_index])), pa.int32())
            return pa.ListArray.from_arrays(offsets, values, mask=row_index.is_null())

        metadata = {
            name: pa.array(column, pa.string()).take(chunk_index)
            for name, column in zip(_METADATA_COLUMNS, zip(*self._labels))
        }
        fields = {
            "name": self._titles,
            "text": self._extras,
            "kind": list(map(_CELL_KIND_BY_TYPE.get, map(type, self._extras))),
        }
        extras = pa.StructArray.from_arrays(
            [pa.array(field, pa.string()) for field in fields.values()], list(fields)
        )
        cells = to_list_array(pa.array(self._cells, pa.string()), n_declared)
        return pa.record_batch(
            {
                **metadata,
                "row_index": row_index,
                "cells": cells,
                "extras": to_list_array(extras, n_extras),
            }
        )


class _BufferedSheet:
    """Buffers a sheet's rows until the whole file has been validated. All batches but the last are compressed."""

    def __init__(self, rows: Iterator[list], with_rows: bool):
        self.header = next(rows, [])
        self.width = len(self.header)
        self._last_filled = 0
        self._earlier, self._latest = [], [self.header]
        for row_number, row in enumerate((row for row in rows if with_rows), 1):
            if len(self._latest) == _ROWS_PER_BATCH:
                self._earlier.append(zlib.compress(cloudpickle.dumps(self._latest), 1))
                self._latest = []
            self._latest.append(row)
            if row:
                self.width = max(self.width, len(row))
                self._last_filled = row_number

    def batches(self, keep_blank_tail: bool) -> Iterator[list[list]]:
        """Yield the rows in batches, starting with the header row."""
        decompressed_batches = (
            cloudpickle.loads(zlib.decompress(batch)) for batch in self._earlier
        )
        n_remaining = self._last_filled + 1
        for batch in chain(decompressed_batches, [self._latest]):
            if keep_blank_tail or n_remaining > 0:
                yield batch if keep_blank_tail else batch[:n_remaining]
            n_remaining -= len(batch)


def _iter_file_records(
    file_name: str, content: bytes, specs: Sequence[SheetSpec], with_rows: bool
) -> Iterator[_RecordChunk]:
    try:
        workbook = Workbook(content)
        sheet_names = (spec.name for spec in specs if spec.name in workbook.sheets)
        sheets = {
            name: _BufferedSheet(workbook.rows(name), with_rows) for name in sheet_names
        }
        workbook.check_unread_parts()
        status, reason = _validate_sheets(sheets, specs)
    except CORRUPT_FILE_ERRORS as error:
        status, reason = UNREADABLE, f"{type(error).__name__}: {error}"
    yield _RecordChunk((file_name, status, reason, sha256(content).hexdigest(), None))
    if status == OK and with_rows:
        for spec in specs:
            yield from _iter_sheet_records(file_name, sheets[spec.name], spec)


def _validate_sheets(
    sheets: dict[str, _BufferedSheet], specs: Sequence[SheetSpec]
) -> tuple[str, str | None]:
    if missing := [spec.name for spec in specs if spec.name not in sheets]:
        return MISSING_SHEET, f"no sheet {', '.join(missing)}"
    if missing := [
        f"{spec.name}.{name}"
        for spec in specs
        for name in spec.required
        if name not in sheets[spec.name].header
    ]:
        return MISSING_COLUMN, f"no column {', '.join(missing)}"
    return OK, None


def _iter_sheet_records(
    file_name: str, sheet: _BufferedSheet, spec: SheetSpec
) -> Iterator[_RecordChunk]:
    width = sheet.width
    header = sheet.header + [None] * (width - len(sheet.header))
    # Missing optional columns map to an all-null padding column at index ``width``.
    declared_indexes = [
        header.index(name) if name in header else width for name in spec.headers
    ]
    extra_headers = {
        index: name
        for index, name in enumerate(_make_headers_unique(header))
        if index not in declared_indexes
    }
    start_row = _HEADER_INDEX
    for rows in sheet.batches(spec.keep_blank_tail):
        columns = list(zip_longest(*rows))
        columns += [(None,) * len(rows)] * (width + 1 - len(columns))
        column_groups = (
            [columns[index] for index in indexes]
            for indexes in (declared_indexes, extra_headers)
        )
        yield _RecordChunk(
            (file_name, None, None, None, spec.name),
            range(start_row, start_row + len(rows)),
            *column_groups,
            list(extra_headers.values()),
        )
        start_row += len(rows)


def _make_headers_unique(header: list[str | None]) -> Iterator[str]:
    """Name blank headers by column index and suffix duplicates (``X.1``, ``X.2``, ...), skipping names in use."""
    names = [name or f"Unnamed: {index}" for index, name in enumerate(header)]
    existing_names, last_suffix = set(names), {}
    for name in names:
        suffix = last_suffix.get(name, -1) + 1
        while suffix and f"{name}.{suffix}" in existing_names:
            suffix += 1
        last_suffix[name] = suffix
        yield f"{name}.{suffix}" if suffix else name
