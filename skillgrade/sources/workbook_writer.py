"""Distributed xlsx sink: Spark casts, partitions, sorts and numbers the rows, and tasks serialize them to XML."""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StructField

from skillgrade.operators.groups import repartition_by_row_count
from skillgrade.operators.joins import union_by_name
from skillgrade.session import register_module_by_value
from skillgrade.sources.files import create_file, for_each_partition, open_file
from skillgrade.sources.state import Folder
from skillgrade.sources.xlsx import (
    BOOLEAN,
    DATE,
    DATE_STYLE,
    DATE_TIME_STYLE,
    EXCEL_EPOCH,
    MAX_ROWS,
    NUMBER,
    TEXT,
    read_stamp,
    write_workbook,
)

register_module_by_value(__name__)

_ROWS_PER_TASK = 200_000

# For each of the up to three letters in a column reference: (first column index that uses it, columns per letter).
_COLUMN_LETTER_PLACES = ((702, 676), (26, 26), (0, 1))

# Standard XML entities. XML cannot represent most control characters, so xlsx encodes them as
# _xHHHH_. An underscore that could be mistaken for the start of such a sequence is encoded the same way.
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_NEEDS_ESCAPE_PATTERN = re.compile(r"[&<>\x00-\x08\x0b-\x1f￾￿]|_(?=x[0-9A-Fa-f]{4})")


def _cell(text: Column | str, kind: Column) -> Column:
    return F.named_struct(F.lit("text"), text, F.lit("kind"), kind)


def text_cell(text: Column | str) -> Column:
    """Build a text cell. Nulls and empty strings produce a blank cell."""
    return _cell(text, F.lit(TEXT))


def number_cell(name: str) -> Column:
    """Build a numeric cell from column ``name``. Infinity is written as text because xlsx cannot represent it."""
    number = F.col(f"`{name}`")
    return _cell(
        number.cast("string"),
        F.when(F.abs(number.cast("double")) < float("inf"), NUMBER).otherwise(TEXT),
    )


def typed_cell(field: StructField) -> Column:
    """Build a numeric, date or boolean cell based on the field's data type, falling back to text."""
    value = F.col(f"`{field.name}`")
    match field.dataType:
        case NumericType():
            return number_cell(field.name)
        case DateType():
            return _cell(
                F.datediff(value, F.lit(EXCEL_EPOCH)).cast("string"), F.lit(DATE)
            )
        case BooleanType():
            return _cell(F.upper(value.cast("string")), F.lit(BOOLEAN))
    return text_cell(value.cast("string"))


def _escape_match(match: re.Match) -> str:
    return _XML_ENTITIES.get(match[0]) or f"_x{ord(match[0]):04X}_"


def _cell_start(place: int) -> str:
    """Return the prefix of a ``<c>`` element for column index ``place``, up to the row number of its reference."""
    return '<c r="' + "".join(
        chr(ord("A") + (place - start) // stride % 26)
        for start, stride in _COLUMN_LETTER_PLACES
        if place >= start
    )


def _cell_end(text: str | None, kind: str) -> str | None:
    """Return the part of a ``<c>`` element after the row number, or None for a blank cell.

    Text is written as an inline string, so it is never interpreted as a number or formula.
    """
    if text is None:
        return None
    text = _NEEDS_ESCAPE_PATTERN.sub(_escape_match, text)
    if kind == TEXT:
        return (
            f'" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
            if text
            else None
        )
    if kind == NUMBER:
        return f'"><v>{text}</v></c>'
    if kind == BOOLEAN:
        return f'" t="b"><v>{int(text == "TRUE")}</v></c>'
    return f'" s="{DATE_TIME_STYLE if "." in text else DATE_STYLE}"><v>{text}</v></c>'


def _render_rows_xml(
    row_numbers: pa.Array, texts: pa.ListArray, kinds: pa.ListArray
) -> pa.Array:
    """Render one ``<row>`` element per row. Each distinct value is serialized once; Arrow concatenates the cells."""
    widths = pc.list_value_length(texts).fill_null(0).to_numpy()
    offsets = np.append(0, np.cumsum(widths))
    row_index = np.repeat(np.arange(len(widths)), widths)
    column_index = np.arange(len(row_index)) - offsets[row_index]
    encoded_texts = texts.flatten().dictionary_encode(null_encoding="encode")
    encoded_kinds = kinds.values.dictionary_encode()
    unique_texts, unique_kinds = (
        encoded.dictionary.to_numpy(zero_copy_only=False)
        for encoded in (encoded_texts, encoded_kinds)
    )
    cell_kind_codes = encoded_kinds.indices.to_numpy()[
        kinds.offsets.to_numpy()[row_index] + column_index
    ]
    encoded_values = pa.array(
        encoded_texts.indices.to_numpy().astype(np.int64) * len(unique_kinds)
        + cell_kind_codes
    ).dictionary_encode()
    text_codes, kind_codes = np.divmod(
        encoded_values.dictionary.to_numpy(), len(unique_kinds)
    )

    suffixes = pa.array(
        list(map(_cell_end, unique_texts[text_codes], unique_kinds[kind_codes])),
        pa.string(),
    )
    prefixes = pa.array(list(map(_cell_start, range(widths.max()))), pa.string())
    row_labels = row_numbers.cast(pa.string())
    cells = pc.binary_join_element_wise(
        prefixes.take(column_index),
        row_labels.take(row_index),
        suffixes.take(encoded_values.indices),
        "",
    )
    return pc.binary_join_element_wise(
        '<row r="',
        row_labels,
        '">',
        _concat_by_offsets(cells.fill_null(""), offsets),
        "</row>",
        "",
    )


def _concat_by_offsets(texts: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), texts), ""
    )


def write_workbooks(
    rows_df: DataFrame,
    targets_df: DataFrame,
    sheet_names: Sequence[str],
    sort_cols: Sequence[str],
    stamp: str,
    n_rows: int | None = None,
) -> None:
    """Write one new workbook per row of ``targets_df``, which maps each ``source_file`` to its output ``path``.

    ``rows_df`` holds the ``cells`` of every sheet row, including headers, along with ``source_file``,
    a 1-based ``sheet_no`` and the ``sort_cols``. The row count determines the number of tasks, and is
    computed unless ``n_rows`` provides an estimate.

    Each file is a single archive and must be written by one task, but xlsx limits its row count. Rows are sorted as
    raw values, then streamed into the archive in constant memory. An existing file with the same ``stamp``
    was completed by an earlier attempt; any other existing file raises an error.
    """
    cell_cols = F.col("cells.text").alias("texts"), F.array_join(
        "cells.kind", ",", ""
    ).alias("kinds")
    n_rows = rows_df.count() if n_rows is None else n_rows
    partitioned_df, paths_df = (
        repartition_by_row_count(df, ["source_file"], n_rows, _ROWS_PER_TASK)
        for df in (
            rows_df.select("source_file", "sheet_no", *sort_cols, *cell_cols),
            targets_df.select("source_file", "path"),
        )
    )
    # Sort by hash first: Spark compares a prefix of the first sort key where it can, and file names often share one.
    sheet_keys = ("file_hash", "source_file", "sheet_no")
    row_limit_error = F.raise_error(
        F.format_string(
            f"a result sheet of %s has more than {MAX_ROWS} rows", "source_file"
        )
    )
    row_no = F.when(F.col("row_no") > MAX_ROWS, row_limit_error).otherwise(
        F.col("row_no")
    )
    sorted_df = (
        partitioned_df.withColumn("file_hash", F.xxhash64("source_file"))
        .withColumn(
            "row_no",
            F.row_number().over(Window.partitionBy(*sheet_keys).orderBy(*sort_cols)),
        )
        .join(paths_df.hint("shuffle_hash"), "source_file")
        .sortWithinPartitions(*sheet_keys, *sort_cols)
        .select("path", "sheet_no", row_no.alias("row_no"), "texts", "kinds")
    )
    for_each_partition(
        sorted_df, partial(_write_workbook_files, sheet_names=sheet_names, stamp=stamp)
    )


def write_sheets(
    sheets: Mapping[str, tuple[Sequence[str], DataFrame]],
    files: DataFrame,
    sort_cols: Sequence[str],
    folder: str,
) -> None:
    """Write a new workbook to ``folder`` for each distinct ``source_file`` in ``files``, using it as the file name.

    ``sheets`` maps each sheet name to its headers and a DataFrame with ``source_file``, ``cells`` and ``sort_cols``.
    """
    output_dir = Folder(files.sparkSession, folder)
    file_names_df = files.select("source_file").distinct()
    sheet_dfs = []
    for sheet_no, (headers, rows_df) in enumerate(sheets.values(), 1):
        header_df = file_names_df.withColumn(
            "cells", F.array(*(text_cell(F.lit(header)) for header in headers))
        )
        body_df = rows_df.select(
            "source_file", "cells", *sort_cols, F.lit(True).alias("is_body")
        )
        sheet_dfs.append(
            union_by_name([header_df, body_df]).withColumn("sheet_no", F.lit(sheet_no))
        )
    invalid_name_error = F.raise_error(
        F.format_string("%s is a path and not a name", "source_file")
    )
    file_name = F.when(
        F.col("source_file").contains("/"), invalid_name_error
    ).otherwise(F.col("source_file"))
    output_dir.create()
    targets_df = file_names_df.withColumn(
        "path", F.concat(F.lit(f"{output_dir.uri}/"), file_name)
    )
    write_workbooks(
        union_by_name(sheet_dfs),
        targets_df,
        list(sheets),
        ["is_body", *sort_cols],
        stamp=uuid4().hex,
    )


def _iter_sheet_chunks(batch: pa.RecordBatch) -> Iterator[tuple[str, int, bytes]]:
    """Iterate over (path, sheet number, XML) for each full or partial sheet in a batch of sorted rows."""
    xml = _render_rows_xml(
        batch["row_no"], batch["texts"], pc.split_pattern(batch["kinds"], ",")
    )
    boundaries = np.union1d(
        np.flatnonzero(batch["row_no"].to_numpy() == 1), [0, len(batch)]
    )
    paths, sheet_nos = (
        batch[name].take(boundaries[:-1]).to_pylist() for name in ("path", "sheet_no")
    )
    return zip(
        paths,
        sheet_nos,
        _concat_by_offsets(xml, boundaries).cast(pa.binary()).to_pylist(),
    )


def _write_workbook_files(
    batches: Iterator[pa.RecordBatch], sheet_names: Sequence[str], stamp: str
) -> None:
    """Write sorted, numbered rows to workbook files. A workbook with a missing sheet is never committed."""
    chunks = (
        chunk for batch in batches if len(batch) for chunk in _iter_sheet_chunks(batch)
    )
    for path, file_chunks in groupby(chunks, itemgetter(0)):
        sheets = (
            (name, map(itemgetter(2), sheet_chunks))
            for name, (_, sheet_chunks) in zip(
                sheet_names, groupby(file_chunks, itemgetter(1)), strict=True
            )
        )
        is_new = create_file(path, partial(write_workbook, sheets=sheets, stamp=stamp))
        if not is_new and not _has_stamp(path, stamp):
            raise FileExistsError(
                f"{path} was not written by this run and is left as it is"
            )


def filter_unwritten_targets(targets_df: DataFrame, stamp: str) -> DataFrame:
    """Return the rows of ``targets_df`` whose ``path`` does not yet hold a workbook with the given stamp."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_missing = [
                not _has_stamp(path, stamp) for path in batch["path"].to_pylist()
            ]
            yield batch.filter(pa.array(is_missing, pa.bool_()))

    return targets_df.mapInArrow(filter_partition, targets_df.schema)


def _has_stamp(path: str, stamp: str) -> bool:
    try:
        with open_file(path) as stream:
            return read_stamp(stream) == stamp
    except FileNotFoundError:
        return False
