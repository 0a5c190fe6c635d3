"""Test data builders: a small synthetic organisation, and xlsx files built independently of the library's writer."""

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from xml.dom import minidom
from xml.sax.saxutils import escape

from pyspark.sql import SparkSession

from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.staging import Staging
from skillgrade.scoring.workbook import Sheets
from tests.support import create_input_df

CORE_CAPABILITIES = ("c1", "c2", "c3")
COMPLEMENTARY_CAPABILITIES = ("x1", "x2", "x3", "x4", "x5")
CAPABILITIES = CORE_CAPABILITIES + COMPLEMENTARY_CAPABILITIES
BEHAVIOURS = ("b1", "b2", "b3", "Domain expertise", "b5")
ASSESSMENT_DEFAULTS = {
    "rol": "Dev",
    "matricula_calificador": "lead",
    "rol_calificador": "LIDER",
    "chapter": "Data",
}
CATALOG_VERSIONS = [
    {
        "fk_chapter": 1,
        "rol": "Dev",
        "fk_capacidad": key,
        "subcategoria_capacidad": (
            "Principal" if name in CORE_CAPABILITIES else "Complementaria"
        ),
    }
    for key, name in enumerate(CAPABILITIES, 1)
]
CATALOG_ENTRIES = [
    {
        "rol": "Dev",
        "chapter": "Data",
        "capacidad": name,
        "subcategoria_capacidad": (
            "PRINCIPAL" if name in CORE_CAPABILITIES else "COMPLEMENTARIA"
        ),
    }
    for name in CAPABILITIES
]


def make_rating(
    person: str | None, item: str | None, level: float | None, **other
) -> dict:
    """Build a rating record usable in either staging table or either rating sheet."""
    item_fields = dict.fromkeys(("capacidad", "comportamiento", "competencia"), item)
    return {
        "id_carga": 1,
        "fecha": 20240630,
        "source_file": "a.xlsx",
        "matricula": person,
        **ASSESSMENT_DEFAULTS,
        **item_fields,
        "n_nivel": level,
    } | other


def make_catalog(
    spark: SparkSession,
    versions: Sequence[Mapping] = CATALOG_VERSIONS,
    chapters: Sequence[str] = ("Data",),
) -> Catalog:
    dimensions = (
        create_input_df(
            spark,
            f"d_{dimension}",
            (
                {f"pk_{dimension}": key, "descripcion": name}
                for key, name in enumerate(names, 1)
            ),
        )
        for dimension, names in (
            ("chapter", chapters),
            ("capacidad", CAPABILITIES),
            ("comportamiento", BEHAVIOURS),
        )
    )
    return Catalog.of(
        create_input_df(spark, "f_capacidad_categoria", versions), *dimensions
    )


def make_staging(
    spark: SparkSession,
    capabilities: Sequence[Mapping],
    behaviours: Sequence[Mapping] = (),
) -> Staging:
    return Staging(
        create_input_df(spark, "resultado_capacidad", capabilities),
        create_input_df(spark, "resultado_comportamiento", behaviours),
    )


def make_sheets(
    spark: SparkSession,
    capabilities: Sequence[Mapping],
    behaviours: Sequence[Mapping] = (),
    entries: Sequence[Mapping] = CATALOG_ENTRIES,
) -> Sheets:
    tables = {
        "hoja_capacidades": capabilities,
        "hoja_comportamiento": behaviours,
        "hoja_categoria": entries,
    }
    return Sheets.of(
        *(
            create_input_df(
                spark,
                name,
                ({"row_index": index, **row} for index, row in enumerate(rows)),
            )
            for name, rows in tables.items()
        )
    )


_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_row_xml(*values: str | float | None) -> str:
    """Build row XML without the optional cell references. Values starting with ``<c`` are inserted as raw XML."""
    cells = ""
    for value in values:
        if isinstance(value, str):
            cells += (
                value
                if value.startswith("<c")
                else f'<c t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        else:
            cells += "<c/>" if value is None else f"<c><v>{value}</v></c>"
    return f"<row>{cells}</row>"


def make_xlsx(
    sheets: Mapping[str, str], shared_strings: str = "", styles: str = ""
) -> bytes:
    """Build a workbook from each sheet's row XML. Non-standard part names force readers to resolve relationships."""
    sheet_rels = [
        (f"s{index}", "worksheet", f"/book/tab{index}.xml")
        for index in range(len(sheets))
    ]
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="s{index}"/>' for index, name in enumerate(sheets)
    )
    parts = {
        "book/main.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "book/texts.xml": f"<sst {_MAIN_XMLNS}>{shared_strings}</sst>",
        "book/looks.xml": f"<styleSheet {_MAIN_XMLNS}>{styles}</styleSheet>",
    }
    for index, rows_xml in enumerate(sheets.values()):
        parts[f"book/tab{index}.xml"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    for part, rels in (
        ("_rels/.rels", [("m", "officeDocument", "book/main.xml")]),
        (
            "book/_rels/main.xml.rels",
            [
                *sheet_rels,
                ("t", "sharedStrings", "texts.xml"),
                ("l", "styles", "looks.xml"),
            ],
        ),
    ):
        rel_elements = (
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in rels
        )
        parts[part] = f"<Relationships>{''.join(rel_elements)}</Relationships>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def read_workbook_cells(content: bytes) -> dict[str, list[dict]]:
    """Return each sheet's rows as dicts keyed by header. This slow reference reader assumes standard part names."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for parent in element.getElementsByTagName(tag)
            for node in parent.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        grid = {}
        for cell in find_elements(
            f"xl/{parts[sheet.getAttribute('r:id')].removeprefix('/xl/')}", "c"
        ):
            cell_type = cell.getAttribute("t")
            raw_value = get_text(cell, "v")
            value = (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else (
                    float(raw_value)
                    if raw_value and not cell_type
                    else get_text(cell, "t")
                )
            )
            column, row_number = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            if value != "":
                grid.setdefault(int(row_number), {})[column] = value
        sheets[sheet.getAttribute("name")] = [
            {
                header: grid.get(row_number, {}).get(column)
                for column, header in grid.get(1, {}).items()
            }
            for row_number in range(1, max(grid, default=1) + 1)
        ]
    return sheets
