"""Parse worksheet XML in blocks of rows.

Most cells in a block differ only in their cell reference. References are stripped and the cells and row layouts are
deduplicated, so the XML parser receives a much smaller sheet but still checks everything except the references.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import chain
from typing import BinaryIO
from xml.etree.ElementTree import Element, fromstring

from skillgrade.session import register_module_by_value

register_module_by_value(__name__)

MAX_COLUMNS = 16_384

_BYTES_PER_BLOCK = 1024 * 1024
_CELL_START_PATTERN = re.compile(rb'<c r="([A-Z]+)[0-9]+"')

# Comments, CDATA, processing instructions and namespace declarations change how subsequent text is parsed.
_CONTEXT_DEPENDENT_MARKERS = (b"<!", b"<?", b"xmlns")


class IrregularSheetError(ValueError):
    """Raised when a sheet cannot be split on its row and cell references. The sheet may still be valid."""


class _ColumnIndexes(dict):
    """Cache mapping column letters to zero-based column indexes, computed on first access."""

    def __missing__(self, letters: str) -> int:
        column_number = sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in enumerate(reversed(letters.upper()))
        )
        if not 1 <= column_number <= MAX_COLUMNS:
            raise ValueError(f"there is no column {letters}")
        return self.setdefault(letters, column_number - 1)


COLUMN_INDEXES = _ColumnIndexes()


def parse_regular_rows(
    stream: BinaryIO, row_tag: str, parse_cell: Callable[[Element], str | None]
) -> Iterator[tuple[int, list]]:
    """Yield each stored row's number and values, without trailing nulls. Each cell must start with its reference."""
    prefix, start_tag, buffer = stream.read(_BYTES_PER_BLOCK).partition(b"<sheetData>")
    if not start_tag or b"<!" in prefix:
        raise IrregularSheetError
    while chunk := stream.read(_BYTES_PER_BLOCK):
        rows_xml, end_tag, remainder = buffer.rpartition(b"</row>")
        if not end_tag:
            raise IrregularSheetError
        yield from _parse_row_block(
            prefix + start_tag,
            rows_xml + end_tag,
            b"</sheetData></worksheet>",
            row_tag,
            parse_cell,
        )
        buffer = remainder + chunk
    rows_xml, end_tag, suffix = buffer.rpartition(b"</sheetData>")
    yield from _parse_row_block(
        prefix + start_tag, rows_xml, end_tag + suffix, row_tag, parse_cell
    )


def _parse_row_block(
    prefix: bytes,
    block: bytes,
    suffix: bytes,
    row_tag: str,
    parse_cell: Callable[[Element], str | None],
) -> Iterator[tuple[int, list]]:
    """Yield the number and values of each row in a block, parsing each distinct cell and row layout once.

    A row layout consists of the rest of the row's start tag, its closing XML and the column letters of its cells.
    """
    leading_xml, *row_fragments = block.split(b'<row r="')
    row_numbers, layouts, cells_by_row = [], [], []
    for row_fragment in row_fragments:
        row_number, _, body = row_fragment.partition(b'"')
        content, end_tag, trailing_xml = body.rpartition(b"</row>")
        parts = _CELL_START_PATTERN.split(content)
        row_numbers.append(row_number)
        layouts.append((parts[0], end_tag + trailing_xml, *parts[1::2]))
        cells_by_row.append(parts[2::2])

    distinct_layouts = list(set(layouts))
    distinct_cells = list(set(chain.from_iterable(cells_by_row)))
    row_templates = [
        opening + b"<c/>" * len(letters) + closing
        for opening, closing, *letters in distinct_layouts
    ]
    deduplicated_xml = leading_xml + _build_numbered_elements(
        b"row",
        [*row_templates, b">%b</row>" % _build_numbered_elements(b"c", distinct_cells)],
    )
    if not all(map(bytes.isdigit, row_numbers)) or any(
        marker in deduplicated_xml for marker in _CONTEXT_DEPENDENT_MARKERS
    ):
        raise IrregularSheetError
    parsed_rows = list(fromstring(prefix + deduplicated_xml + suffix).iter(row_tag))
    expected_cell_counts = [
        *(len(layout) - 2 for layout in distinct_layouts),
        len(distinct_cells),
    ]
    if (
        list(map(len, parsed_rows)) != expected_cell_counts
        or not _is_sequentially_numbered(parsed_rows)
        or not _is_sequentially_numbered(parsed_rows[-1])
    ):
        raise IrregularSheetError

    value_by_fragment = {
        fragment: parse_cell(cell) or None
        for fragment, cell in zip(distinct_cells, parsed_rows[-1])
    }
    positions_by_layout = {layout: _places(layout[2:]) for layout in distinct_layouts}
    for row_number, layout, cell_fragments in zip(
        map(int, row_numbers), layouts, cells_by_row
    ):
        cell_values = [*map(value_by_fragment.get, cell_fragments), None]
        row = [cell_values[position] for position in positions_by_layout[layout]]
        while row and row[-1] is None:
            row.pop()
        yield row_number, row


def _build_numbered_elements(tag: bytes, fragments: Sequence[bytes]) -> bytes:
    return b"".join(
        [
            b'<%b r="%d"%b' % (tag, index, fragment)
            for index, fragment in enumerate(fragments)
        ]
    )


def _is_sequentially_numbered(elements: Sequence[Element]) -> bool:
    return [element.get("r") for element in elements] == list(
        map(str, range(len(elements)))
    )


def _places(column_letters: Sequence[bytes]) -> list[int]:
    """Return each column's position in ``column_letters`` (-1 if absent), up to the rightmost column given."""
    position_by_column = {
        COLUMN_INDEXES[name.decode()]: position
        for position, name in enumerate(column_letters)
    }
    if len(position_by_column) < len(column_letters):
        raise IrregularSheetError
    return [
        position_by_column.get(column, -1)
        for column in range(max(position_by_column, default=-1) + 1)
    ]
