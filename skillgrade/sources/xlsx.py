"""The part of the xlsx container that a task needs: cell values out of it, and sheet XML into it."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import date
from itertools import islice
from typing import BinaryIO
from xml.etree import ElementTree
from xml.sax.saxutils import quoteattr

import numpy as np

from skillgrade.session import register_module_by_value
from skillgrade.sources.sheet_xml import COLUMN_INDEXES, parse_regular_rows

register_module_by_value(__name__)

# The length of a sheet, header included.
MAX_ROWS = 1_048_576

# What a damaged, encrypted or foreign file raises while it is taken apart in memory.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Namespaces and content types of Office Open XML (ECMA-376).
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN_NS = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

# Characters that XML cannot hold are spelled _xHHHH_. Half a surrogate pair is no character, and stays as it is.
_ESCAPED_CHAR_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

# The built-in number formats that show a date or time, and what does not count in a custom format.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^]]*]|[\\_*].')
_DAYS_FROM_1900_TO_1904 = 1462

# The styles that written workbooks have beside the plain one.
DATE_STYLE, DATE_TIME_STYLE = 1, 2
_STYLES = (
    '<fonts><font/></fonts><fills><fill><patternFill patternType="none"/></fill></fills><borders><border/></borders>'
    '<cellStyleXfs><xf/></cellStyleXfs><cellXfs><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/>'
    '<xf numFmtId="22" applyNumberFormat="1"/></cellXfs>'
)

TEXT = "text"
NUMBER = "number"
DATE = "date"
BOOLEAN = "boolean"
EXCEL_EPOCH = date(1899, 12, 30)


class Number(str):
    """The plain decimal text of a number cell. A whole number is just its digits."""

    __slots__ = ()
    kind = NUMBER


class Date(str):
    """The plain decimal text of a date cell, in days since ``DAY_ZERO``."""

    __slots__ = ()
    kind = DATE


class Boolean(str):
    """``TRUE`` or ``FALSE`` from a boolean cell."""

    __slots__ = ()
    kind = BOOLEAN


class Workbook:
    """Cell values of one workbook. Formulas give their stored value; blanks and errors give None.

    Any value but text has a ``kind``.
    """

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self._unread = set(self._archive.namelist())
        main = dict(self._relations("").values())["officeDocument"]
        relations = self._relations(main)
        book = ElementTree.fromstring(self._read(main))
        self._tags = {
            name: book.tag.removesuffix("workbook") + name
            for name in ("si", "row", "is", "v", "t", "r")
        }
        self._seen = {}
        self.sheets = {}
        for sheet in book.iterfind("{*}sheets/{*}sheet"):
            (relation,) = (
                value for name, value in sheet.items() if name.endswith("}id")
            )
            self.sheets[sheet.get("name")] = self._archive.getinfo(
                relations[relation][1]
            ).filename
        strings = dict(relations.values()).get("sharedStrings")
        self._strings = (
            [self._rich_text(item) for item in self._elements(strings, "si")]
            if strings
            else []
        )
        styles = dict(relations.values()).get("styles")
        self._date_styles = (
            _date_styles(self._read(styles)) if styles in self._unread else set()
        )
        from_1904 = any(
            options.get("date1904") in ("1", "true")
            for options in book.iterfind("{*}workbookPr")
        )
        self._date_shift = _DAYS_FROM_1900_TO_1904 * from_1904

    def check_unread_parts(self) -> None:
        """Test the checksums of the other parts. Those that were parsed have been tested on the way."""
        for part in self._unread:
            with self._archive.open(part) as stream:
                while stream.read(1 << 20):
                    pass

    def rows(self, sheet: str) -> Iterator[list[str | None]]:
        """The sheet's rows from the first, each up to its last value. Rows left out come as empty lists."""
        last_row = 0
        for number, values in self._stored_rows(self.sheets[sheet]):
            if not last_row < number <= MAX_ROWS:
                raise ValueError(f"row {number} of {sheet} is out of place")
            for _ in range(last_row + 1, number):
                yield []
            last_row = number
            yield values

    def _stored_rows(self, part: str) -> Iterator[tuple[int, list[str | None]]]:
        """Read by blocks as far as possible. Only parsing cell by cell tells an unusual sheet from a damaged one."""
        n_read = 0
        try:
            with self._open(part) as stream:
                for row in parse_regular_rows(stream, self._tags["row"], self._value):
                    n_read += 1
                    yield row
        except CORRUPT_FILE_ERRORS:
            yield from islice(self._parsed_rows(part), n_read, None)

    def _parsed_rows(self, part: str) -> Iterator[tuple[int, list[str | None]]]:
        number = 0
        for row in self._elements(part, "row"):
            number = int(row.get("r", number + 1))
            column = -1
            values = {}
            for cell in row:
                address = cell.get("r")
                column = (
                    COLUMN_INDEXES[address.rstrip("0123456789")]
                    if address
                    else column + 1
                )
                if value := self._value(cell):
                    values[column] = value
            yield number, list(map(values.get, range(max(values, default=-1) + 1)))

    def _value(self, cell: ElementTree.Element) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            item = cell.find(self._tags["is"])
            return None if item is None else self._rich_text(item)
        stored = cell.findtext(self._tags["v"])
        if not stored or kind == "e":
            return None
        if kind == "s":
            return self._strings[int(stored)]
        if kind == "n" and self._date_styles and cell.get("s") in self._date_styles:
            return Date(_format_decimal(float(stored) + self._date_shift))
        if kind == "n":
            return Number(
                int(stored) if stored.isdigit() else _format_decimal(float(stored))
            )
        if kind == "b":
            return Boolean("FALSE" if stored == "0" else "TRUE")
        return _unescape(stored)

    def _rich_text(self, item: ElementTree.Element) -> str:
        """Plain text or the joined runs of rich text, without phonetic hints. Repeats share their memory."""
        text = item.findtext(self._tags["t"], "")
        for run in item.findall(self._tags["r"]):
            text += run.findtext(self._tags["t"], "")
        return _unescape(text) if "_x" in text else self._seen.setdefault(text, text)

    def _open(self, part: str) -> BinaryIO:
        self._unread.discard(part)
        return self._archive.open(part)

    def _read(self, part: str) -> bytes:
        with self._open(part) as stream:
            return stream.read()

    def _elements(self, part: str, name: str) -> Iterator[ElementTree.Element]:
        tag = self._tags[name]
        with self._open(part) as stream:
            for _, element in ElementTree.iterparse(stream):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """Relation id -> the kind of the related part and its name in the archive."""
        folder, name = posixpath.split(part)
        listed = ElementTree.fromstring(
            self._read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
        return {
            relation.attrib["Id"]: (
                relation.attrib["Type"].rpartition("/")[2],
                posixpath.normpath(
                    posixpath.join("/", folder, relation.attrib["Target"])
                ).lstrip("/"),
            )
            for relation in listed
        }


def _date_styles(part: bytes) -> set[str]:
    """The numbers of the cell styles that show a date or a time."""
    styles = ElementTree.fromstring(part)
    formats = _DATE_FORMAT_IDS | {
        int(custom.attrib["numFmtId"])
        for custom in styles.iterfind("{*}numFmts/{*}numFmt")
        if set(_FORMAT_LITERAL_PATTERN.sub("", custom.get("formatCode", "")).lower())
        & set("dmyhs")
    }
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(number)
        for number, style in cell_styles
        if int(style.get("numFmtId", 0)) in formats
    }


def _format_decimal(number: float) -> str:
    is_whole = number.is_integer() and 0 < abs(number) < 1e15
    return (
        str(int(number)) if is_whole else np.format_float_positional(number, trim="-")
    )


def _unescape(text: str) -> str:
    return _ESCAPED_CHAR_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)


def write_workbook(
    stream: BinaryIO, sheets: Iterable[tuple[str, Iterable[bytes]]], stamp: str
) -> None:
    """Pack named sheets, each given as pieces of ``<row>`` XML. ``stamp`` becomes the archive's comment."""
    with zipfile.ZipFile(stream, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        archive.comment = stamp.encode()
        archive.writestr(
            "xl/styles.xml", f'<styleSheet xmlns="{_MAIN_NS}">{_STYLES}</styleSheet>'
        )
        listed, linked = (
            "",
            f'<Relationship Id="styles" Type="{_RELATIONSHIPS_NS}/styles" Target="styles.xml"/>',
        )
        typed = f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/>'
        for number, (name, pieces) in enumerate(sheets, 1):
            part = f"worksheets/sheet{number}.xml"
            with archive.open(f"xl/{part}", "w", force_zip64=True) as sheet:
                sheet.write(f'<worksheet xmlns="{_MAIN_NS}"><sheetData>'.encode())
                sheet.writelines(pieces)
                sheet.write(b"</sheetData></worksheet>")
            listed += (
                f'<sheet name={quoteattr(name)} sheetId="{number}" r:id="rId{number}"/>'
            )
            linked += f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
            typed += f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{listed}</sheets></workbook>',
        )
        to_workbook = f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/officeDocument" Target="xl/workbook.xml"/>'
        for part, links in (
            ("_rels/.rels", to_workbook),
            ("xl/_rels/workbook.xml.rels", linked),
        ):
            archive.writestr(
                part,
                f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{links}</Relationships>',
            )
        archive.writestr(
            "[Content_Types].xml",
            f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>{typed}</Types>',
        )


def read_stamp(stream: BinaryIO) -> str | None:
    """The stamp that ``write_workbook`` left; None for a file that is no archive."""
    try:
        return zipfile.ZipFile(stream).comment.decode(errors="replace")
    except (zipfile.BadZipFile, ValueError):
        return None
