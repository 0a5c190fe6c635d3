"""Check that sheet I/O decodes and encodes each distinct value once and matches cell-by-cell results."""

import io
import zipfile
from collections import Counter
from unittest.mock import Mock, patch
from xml.etree.ElementTree import ParseError

import pyarrow as pa
import pytest

from skillgrade.sources import workbook_writer
from skillgrade.sources.xlsx import Workbook
from tests.builders import make_xlsx


def _build_row_xml(number: int, extra_xml: str = "") -> str:
    text_cell = f'<c r="A{number}" t="inlineStr"><is><t>é &amp; x</t></is></c>'
    return (
        f'<row r="{number}">{text_cell}<c r="C{number}"><v>3.0</v></c>{extra_xml}</row>'
    )


def test_duplicate_cells_are_decoded_once():
    workbook = Workbook(
        make_xlsx(
            {
                "s": "".join(
                    _build_row_xml(number, f'<c r="F{number}"/>')
                    for number in range(1, 501)
                )
            }
        )
    )
    with patch.object(workbook, "_value", wraps=workbook._value) as decode_spy:
        assert list(workbook.rows("s")) == [["é & x", None, "3"]] * 500
    assert decode_spy.call_count == 3


@pytest.mark.parametrize("block_bytes", [400, 1_000_000])
@pytest.mark.parametrize(
    ("middle", "expected"),
    [
        ("", []),
        ('<row r="21"/>\n', []),
        (f"<!-- {_build_row_xml(21)} -->", []),
        ('<row r="21" xmlns="other"><c r="A21"><v>1</v></c></row>', []),
        ("<row><c/><c><v>1</v></c></row>", [None, "1"]),
        ('<row r="21"><c r="A21"><v>1</v></c><c><v>2</v></c></row>', ["1", "2"]),
        (
            '<row r="21"><c r="B21"><v>2</v></c><c r="A21"><v>1</v></c></row>',
            ["1", "2"],
        ),
        ('<row r="21"><c r="A21"><v>1</v></c><c r="A21"/></row>', ["1"]),
        ('<row ht="9" r="21"><c t="b" r="B21"><v>1</v></c></row>', [None, "TRUE"]),
        (
            '<row r="21"><c r="A21" t="str"><v><![CDATA[</row><c r="B1"/>]]></v></c></row>',
            ['</row><c r="B1"/>'],
        ),
    ],
)
def test_parses_irregular_xml_mid_sheet(monkeypatch, block_bytes, middle, expected):
    monkeypatch.setattr("skillgrade.sources.sheet_xml._BYTES_PER_BLOCK", block_bytes)
    sheet_xml = "".join(
        [
            *map(_build_row_xml, range(1, 21)),
            middle,
            *map(_build_row_xml, range(22, 42)),
        ]
    )
    regular_rows = [["é & x", None, "3"]] * 20
    assert list(Workbook(make_xlsx({"s": sheet_xml})).rows("s")) == [
        *regular_rows,
        expected,
        *regular_rows,
    ]


# These malformed XML fragments are synthetic.
@pytest.mark.parametrize(
    "fault",
    [
        '<c r="D2">',
        '<c r="D2" r="E2"/>',
        '<c r="D2"><v>&what;</v></c>',
        "</row>",
        "\x01",
    ],
)
def test_malformed_xml_among_duplicate_cells_raises_parse_error(fault):
    with pytest.raises(ParseError):
        list(
            Workbook(
                make_xlsx(
                    {
                        "s": _build_row_xml(1)
                        + _build_row_xml(2, fault)
                        + _build_row_xml(3)
                    }
                )
            ).rows("s")
        )


def test_duplicate_cells_are_encoded_once(monkeypatch):
    monkeypatch.setattr(
        workbook_writer,
        "_cell_end",
        encode_spy := Mock(wraps=workbook_writer._cell_end),
    )
    values = ["007", None, "007", "<\x01_x0041_\r&"] * 7
    cell_types = ["text", "text", "number", "text"] * 7
    xml = workbook_writer._render_rows_xml(
        pa.array(range(1, 101)), pa.array([values] * 100), pa.array([cell_types] * 100)
    )
    actual = Workbook(make_xlsx({"s": "".join(xml.to_pylist())})).rows("s")
    assert list(actual) == [["007", None, "7", values[3]] * 7] * 100
    assert encode_spy.call_count == 4


def test_each_workbook_part_is_decompressed_once():
    content = make_xlsx({"s": _build_row_xml(1), "other": _build_row_xml(1)})
    with patch.object(
        zipfile.ZipFile, "open", autospec=True, side_effect=zipfile.ZipFile.open
    ) as open_spy:
        workbook = Workbook(content)
        list(workbook.rows("s"))
        workbook.check_unread_parts()
    parts = zipfile.ZipFile(io.BytesIO(content)).namelist()
    assert Counter(call.args[1] for call in open_spy.call_args_list) == Counter(parts)
