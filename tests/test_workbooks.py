"""Tests for workbook ingestion, output naming and export, using hand-built files and an independent reference reader."""

import io
import os
import random
import re
import zipfile
from collections import Counter
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from skillgrade.plans.consolidation import consolidate_workbooks
from skillgrade.plans.output_names import (
    DEFAULT_PREFIX,
    choose_output_names,
    get_most_common_prefix,
)
from skillgrade.plans.result_workbooks import SheetTooLong, export_sheets, read_results
from skillgrade.plans.workbook_batch import WorkbookBatch
from skillgrade.plans.workbook_staging import get_last_period_end, stage_workbooks
from skillgrade.scoring.workbook import Sheets
from skillgrade.sources.files import create_file, list_files, extract_archive
from skillgrade.sources.rating_workbooks import (
    BEHAVIOUR_SHEET,
    CAPABILITY_SHEET,
    CATALOG_SHEET,
    RATING_SHEETS,
    Inbox,
    UnusableCatalog,
    extract_ratings,
    read_catalog,
)
from skillgrade.sources.tables import create_literal_df
from skillgrade.sources.xlsx import MAX_ROWS, Workbook
from tests.builders import (
    read_workbook_cells,
    make_rating,
    make_row_xml,
    make_sheets,
    make_xlsx,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    replace_table_rows,
    collect_sorted_rows,
    run_queries,
    settings,
    run_reference_sql,
)

PERSON_FIELDS = ("p", "Dev", "lead", "LIDER", "Data")
RESULT_PREFIX = "Team_scores (v.2)"


def _build_rating_workbook(
    capabilities_xml: str = "", extra_headers: tuple = (), shared_strings: str = ""
) -> bytes:
    sheets = {
        BEHAVIOUR_SHEET.name: make_row_xml(*BEHAVIOUR_SHEET.required),
        CAPABILITY_SHEET.name: make_row_xml(*CAPABILITY_SHEET.required, *extra_headers)
        + capabilities_xml,
    }
    return make_xlsx(sheets, shared_strings)


def _write_files(directory: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content)
    return str(directory)


def test_inbox_parses_all_cell_types_and_reports_unusable_files(spark, tmp_path):
    id_cells = [
        '<c t="s"><v>0</v></c>',
        "<c><f>7*100</f><v>7.0E2</v></c>",
        '<c t="str"><f>A1</f><v>007 </v></c>',
        '<c t="e"><v>#N/A</v></c>',
        '<c t="b"><v>1</v></c>',
        "a_x000D_b_x005F_x0041_",
    ]
    levels = [" 2.50 ", "3,5", "NA", 1e-7, "-1", "1e3"]
    rows_xml = "".join(
        make_row_xml(id_cell, *PERSON_FIELDS[1:], "c1", level)
        for id_cell, level in zip(id_cells, levels)
    )
    rows_xml += (
        '<row r="9"><c r="G9"><v>4</v></c></row><row r="12"><c r="A12" s="1"/></row>'
    )
    valid_workbook = _build_rating_workbook(
        rows_xml,
        shared_strings="<si><r><t>Nú</t></r><r><t>ñez</t></r><rPh><t>hint</t></rPh></si>",
    )
    # The corrupt files are synthetic test data.
    files = {
        "a #1 100%+.xlsx": (valid_workbook, "ok"),
        "headers only.xlsx": (_build_rating_workbook(), "ok"),
        "empty.xlsx": (b"", "unreadable"),
        "cut short.xlsx": (valid_workbook[:-40], "unreadable"),
        "flipped.xlsx": (valid_workbook.replace(b"hint", b"hunt"), "unreadable"),
        "broken row.xlsx": (
            _build_rating_workbook(make_row_xml(*PERSON_FIELDS) + "<row><c>"),
            "unreadable",
        ),
        "one sheet.xlsx": (make_xlsx({CAPABILITY_SHEET.name: ""}), "missing_sheet"),
        "lower case.xlsx": (
            make_xlsx(
                {
                    sheet.name: make_row_xml(*map(str.lower, sheet.required))
                    for sheet in RATING_SHEETS
                }
            ),
            "missing_column",
        ),
        **dict.fromkeys(
            ["B.XLSX", "c.xls", "~$a.xlsx", "_a.xlsx", ".a.xlsx", "old/a.xlsx"],
            (valid_workbook, "skipped"),
        ),
    }
    inbox = Inbox.read(
        spark,
        _write_files(tmp_path, {name: content for name, (content, _) in files.items()}),
    )
    assert dict(collect_sorted_rows(inbox.report().select("name", "status"))) == {
        name: status for name, (_, status) in files.items()
    }
    assert collect_sorted_rows(
        extract_ratings(inbox.scan, CAPABILITY_SHEET).select(
            "row_index", "matricula", "n_nivel"
        )
    ) == [
        (0, "Núñez", 2.5),
        (1, "700", None),
        (2, "007 ", None),
        (3, None, 1e-7),
        (4, "TRUE", -1.0),
        (5, "a\rb_x0041_", None),
        (6, None, None),
        (7, None, 4.0),
    ]


def test_large_sheet_read_is_all_or_nothing(spark, tmp_path):
    rows_xml = "".join(
        make_row_xml(*PERSON_FIELDS, "c1", 3, i) for i in range(25_000)
    ) + make_row_xml(*PERSON_FIELDS, "c1", 3, None, "wider")
    # The truncated row is synthetic test data.
    last_rows = {"whole.xlsx": '<row r="45000"/>', "broken.xlsx": "<row><c>"}
    files = {
        name: _build_rating_workbook(rows_xml + last_row, ("COUNT",))
        for name, last_row in last_rows.items()
    }
    parsed_df = Inbox.read(spark, _write_files(tmp_path, files)).scan.rows(
        CAPABILITY_SHEET
    )
    cells_df = parsed_df.selectExpr(
        "source_file",
        "row_index",
        "extras[0].text AS a",
        "extras[0].kind",
        "extras[1].text AS b",
    )
    expected = [("whole.xlsx", i, str(i), "number", None) for i in range(25_000)]
    assert collect_sorted_rows(cells_df) == [
        *expected,
        ("whole.xlsx", 25_000, None, "text", "wider"),
    ]


@pytest.mark.parametrize(
    ("content", "error"),
    [
        (None, FileNotFoundError),
        (make_xlsx({"Other": ""}), UnusableCatalog),
        (make_xlsx({CATALOG_SHEET.name: make_row_xml("ROL")}), UnusableCatalog),
    ],
    ids=["no file", "no sheet", "no column"],
)
def test_missing_or_invalid_catalog_raises(spark, tmp_path, content, error):
    with pytest.raises(error):
        read_catalog(
            spark,
            f"{_write_files(tmp_path, {'c.xlsx': content} if content else {})}/c.xlsx",
        )


def test_export_preserves_text_and_blank_rows(spark, tmp_path):
    rng = random.Random(1)
    edge_case_tokens = [
        "_",
        "x",
        "_x00",
        "0D",
        "d800",
        "\x00",
        "\x0b",
        "\uffff",
        " ",
        "\n",
        "é",
        "😀",
        "<>",
    ]
    notes = ["=1+1", "007", " a\r\nb\t", "<&>\"'", "_x0041_", "é" * 40_000]
    notes += [
        "".join(rng.choices(edge_case_tokens, k=rng.randint(1, 12)))
        for _ in range(2_000)
    ]
    behaviours = [make_rating("p", "b1", 2.5, evidencia=note) for note in notes] + [
        {"source_file": "a.xlsx", "evidencia": ""}
    ]
    manifest_df = export_sheets(make_sheets(spark, [], behaviours), str(tmp_path))
    sheet_df = (
        read_results(manifest_df)
        .where("sheet_no = 2")
        .select("position", "n_nivel", "note")
    )
    assert collect_sorted_rows(sheet_df) == [
        (position, 2.5, note) for position, note in enumerate(notes)
    ] + [(len(notes), None, None)]


def test_export_over_sheet_row_limit_raises_before_writing(spark, tmp_path):
    sheets = make_sheets(spark, [], [make_rating("p", "b1", 3)])
    oversized_df = sheets.behaviours.withColumn(
        "row_index", F.explode(F.sequence(F.col("row_index") + 1, F.lit(MAX_ROWS)))
    )
    with pytest.raises(SheetTooLong, match="a.xlsx"):
        export_sheets(
            Sheets.of(sheets.capabilities, oversized_df, sheets.catalog), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_output_names_fill_version_gaps_and_use_exact_matching(spark):
    used_versions = {
        "a.xlsx": [1, 3],
        "b.xlsx": [0, "01", 10**30],
        "1_a.xlsx": range(1, 300),
        "A.xlsx": [2],
        "other.xlsx": [1],
    }
    existing_outputs = [
        {"name": f"{RESULT_PREFIX}_{version}_{name}.xlsx"}
        for name, versions in used_versions.items()
        for version in versions
    ]
    inputs = [
        {"source_file": name}
        for name in ("a.xlsx", "a.xlsx", "b.xlsx", "1_a.xlsx", "c (1).*.xlsx")
    ]
    output_names_df = choose_output_names(
        create_literal_df(spark, inputs, {"source_file": "string"}),
        create_literal_df(spark, existing_outputs, {"name": "string"}),
    )
    assert dict(collect_sorted_rows(output_names_df.drop("output_name"))) == {
        "a.xlsx": 2,
        "b.xlsx": 1,
        "1_a.xlsx": 300,
        "c (1).*.xlsx": 1,
    }


def test_prefix_inference_picks_most_frequent_shortest_match(spark):
    def infer_prefix(*names: str) -> str:
        return get_most_common_prefix(
            create_literal_df(
                spark, [{"name": name} for name in names], {"name": "string"}
            )
        )

    assert (
        infer_prefix(
            "b_c_1_2_x.xlsx", "b_c_01_y.xlsx", "a_1_x.xlsx", "a_1_x.txt", "a_x.xlsx"
        )
        == "b_c"
    )
    assert (infer_prefix("b_1_x.xlsx", "a_1_x.xlsx"), infer_prefix("notes.xlsx")) == (
        "a",
        DEFAULT_PREFIX,
    )


def test_validation_stores_no_cells_and_staging_records_unusable_files(spark, tmp_path):
    input_dir = _write_files(
        tmp_path / "in",
        {
            "a.xlsx": _build_rating_workbook(
                make_row_xml(*PERSON_FIELDS, "c1", 4) * 50
            ),
            "b.xlsx": b"",
        },
    )
    assert Inbox.read(spark, input_dir, with_rows=False).scan.records.count() == 2
    stage_workbooks(Inbox.read(spark, input_dir), f"{tmp_path}/out")
    assert (
        spark.read.parquet(f"{tmp_path}/out/resultado_capacidad.parquet").count() == 50
    )
    unusable_df = spark.read.parquet(f"{tmp_path}/out/unusable_workbooks")
    assert collect_sorted_rows(unusable_df.drop("reason")) == [("b.xlsx", "unreadable")]


def test_dates_booleans_and_duplicate_headers_pass_through(spark, tmp_path):
    styles = (
        '<numFmts><numFmt numFmtId="170" formatCode="dd/mm/yyyy hh:mm"/>'
        '<numFmt numFmtId="171" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf/><xf numFmtId="171"/><xf numFmtId="170"/><xf numFmtId="14"/></cellXfs>'
    )
    cells = [
        f'<c s="{style}"><v>{value}</v></c>'
        for style, value in ((3, 45473), (2, 45473.5), (1, 12))
    ]
    header_xml = make_row_xml(*CAPABILITY_SHEET.required, "X", "X", None, "X.1", "ROL")
    capabilities_xml = header_xml + make_row_xml(
        *PERSON_FIELDS, "c1", 4, *cells, '<c t="b"><v>0</v></c>', "007"
    )
    sheets = {
        CAPABILITY_SHEET.name: capabilities_xml,
        BEHAVIOUR_SHEET.name: make_row_xml(*BEHAVIOUR_SHEET.required),
    }
    catalog = make_xlsx({CATALOG_SHEET.name: make_row_xml(*CATALOG_SHEET.required)})
    _write_files(
        tmp_path,
        {"in/a.xlsx": make_xlsx(sheets, styles=styles), "catalog.xlsx": catalog},
    )
    WorkbookBatch(
        spark,
        *(str(tmp_path / name) for name in ("in", "catalog.xlsx", "out")),
        prefix="Own",
    ).run()

    headers, values = Workbook(
        (tmp_path / "out" / "Own_1_a.xlsx.xlsx").read_bytes()
    ).rows("f_resultado_capacidad")
    assert [
        (header, value, getattr(value, "kind", "text"))
        for header, value in zip(headers, values)
    ][7:12] == [
        ("X", "45473", "date"),
        ("X.2", "45473.5", "date"),
        ("Unnamed: 9", "12", "number"),
        ("X.1", "FALSE", "boolean"),
        ("ROL.1", "007", "text"),
    ]


@pytest.fixture
def batch(spark, tmp_path):
    extra_headers = tuple(f"E{i}" for i in range(30))
    catalog_xml = make_row_xml("NOTA", *CATALOG_SHEET.required) + make_row_xml(
        "listed", "Dev", "Data", "c1", "PRINCIPAL"
    )
    files = {
        "in/a.xlsx": _build_rating_workbook(
            make_row_xml(*PERSON_FIELDS, "c1", 4, "rated", *range(30)),
            ("NOTA", *extra_headers),
        ),
        "in/b.xlsx": _build_rating_workbook(),
        "in/c.xlsx": b"not a workbook",
        "catalog.xlsx": make_xlsx({CATALOG_SHEET.name: catalog_xml}),
        f"out/{RESULT_PREFIX}_1_a.xlsx.xlsx": b"an earlier result",
    }
    _write_files(tmp_path, files)
    return lambda: WorkbookBatch(
        spark, *(str(tmp_path / name) for name in ("in", "catalog.xlsx", "out", "run"))
    )


def test_resumed_batch_preserves_extra_columns_and_existing_files(batch, tmp_path):
    interrupted_job = batch()
    interrupted_job.begin().write(
        interrupted_job.manifest.read().where("source_file = 'b.xlsx'"),
        interrupted_job.stamp(),
    )
    existing_outputs = {
        path: path.read_bytes() for path in (tmp_path / "out").iterdir()
    }
    batch().run()

    paths_by_suffix = {
        path.name.removeprefix(RESULT_PREFIX): path
        for path in (tmp_path / "out").iterdir()
    }
    assert sorted(paths_by_suffix) == [
        "_1_a.xlsx.xlsx",
        "_1_b.xlsx.xlsx",
        "_2_a.xlsx.xlsx",
    ]
    assert len(existing_outputs) == 2 and all(
        path.read_bytes() == content for path, content in existing_outputs.items()
    )
    assert collect_sorted_rows(interrupted_job.unusable.read().drop("reason")) == [
        ("c.xlsx", "unreadable")
    ]

    sheets = read_workbook_cells(paths_by_suffix["_2_a.xlsx.xlsx"].read_bytes())
    assert list(sheets) == [
        "f_resultado_capacidad",
        "f_resultado_comportamiento",
        "f_resultado_expertise",
    ]
    assert list(sheets["f_resultado_capacidad"][1].items())[6:] == [
        ("N_NIVEL", 4),
        ("NOTA_x", "rated"),
        *((f"E{i}", i) for i in range(30)),
        ("SUBCATEGORIA_CAPACIDAD", "PRINCIPAL"),
        ("NOTA_y", "listed"),
        ("N_NIVEL_EXPERTISE", 3),
    ]
    (header,) = read_workbook_cells(paths_by_suffix["_1_b.xlsx.xlsx"].read_bytes())[
        "f_resultado_capacidad"
    ]
    assert list(header)[7:] == ["SUBCATEGORIA_CAPACIDAD", "NOTA", "N_NIVEL_EXPERTISE"]


def test_task_retry_accepts_own_output_and_rejects_conflicting_file(batch, tmp_path):
    job = batch()
    export = job.begin()
    for _ in range(2):
        export.write(job.manifest.read().where("source_file = 'a.xlsx'"), job.stamp())
    conflicting_path = tmp_path / "out" / f"{RESULT_PREFIX}_1_b.xlsx.xlsx"
    conflicting_path.write_bytes(b"somebody else's")
    with pytest.raises(PythonException, match="not written by this run"):
        job.run()
    assert conflicting_path.read_bytes() == b"somebody else's"


def test_partial_write_is_hidden_and_cleaned_up(spark, tmp_path):
    def fail_mid_write(stream) -> None:
        stream.write(b"half")
        assert (
            len(list(tmp_path.iterdir())) == 1
            and list_files(spark, str(tmp_path)).isEmpty()
        )
        raise OSError("disk full")

    with pytest.raises(OSError, match="disk full"):
        create_file(f"file:{tmp_path}/a.xlsx", fail_mid_write)
    assert not list(tmp_path.iterdir())


def test_extract_archive_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="leads out of the folder"):
        extract_archive(
            spark.sql("SELECT '../escaped' AS ruta, X'00' AS contenido"),
            str(tmp_path / "share"),
        )


def test_last_period_end_is_latest_half_year_end_in_utc(spark):
    expected = {
        "2024-06-29 23:59:59": 20231231,
        "2024-06-30 00:00:00": 20240630,
        "2024-12-30 23:00:00": 20240630,
        "2024-12-31 01:00:00": 20241231,
    }
    with settings(spark, {"spark.sql.session.timeZone": "America/Lima"}):
        timestamps_df = (
            spark.range(1)
            .select(F.explode(F.lit(list(expected))).alias("utc"))
            .withColumn("at", F.expr("timestamp(utc || 'Z')"))
        )
        assert (
            dict(
                collect_sorted_rows(
                    timestamps_df.select("utc", get_last_period_end("at"))
                )
            )
            == expected
        )


class ReferenceArchive:
    """Archived workbooks parsed by the reference reader, with their sheets loaded into DuckDB."""

    def __init__(self, data_dir: str):
        self.db = connect_duckdb(data_dir)
        self.files = self.db.sql("FROM archivos").to_arrow_table().to_pylist()
        self.statuses, self.ratings = {}, []
        for file in self.files:
            directory, _, name = file["ruta"].partition("/")
            if directory == "Excel_entrada":
                self.statuses[name] = self._read(name, file)
        (catalog,) = self.db.sql("FROM archivo_catalogo").to_arrow_table().to_pylist()
        self.entries = self._typed(
            read_workbook_cells(catalog["contenido"])[CATALOG_SHEET.name]
        )
        self.usable = [name for name, status in self.statuses.items() if status == "ok"]
        replace_table_rows(self.db, "hoja_categoria", self.entries)
        for sheet, rating_type, table in zip(
            RATING_SHEETS,
            ("capacidad", "comportamiento"),
            ("hoja_capacidades", "hoja_comportamiento"),
        ):
            rows = [row for row in self.ratings if row["sheet"] == sheet.name]
            replace_table_rows(self.db, table, rows)
            staging_rows = (
                row
                | {
                    rating_type: row["item"],
                    "n_nivel": None if row["n_nivel"] is None else int(row["n_nivel"]),
                }
                for row in rows
            )
            replace_table_rows(self.db, f"resultado_{rating_type}", staging_rows)

    def free_paths(self, name: str) -> list[tuple[int, str]]:
        existing_paths = {file["ruta"] for file in self.files}
        ((prefix, _),) = Counter(
            re.split("_[0-9]", path)[0]
            for path in existing_paths
            if "Resultado/" in path
        ).most_common(1)
        candidates = (
            (version, f"{prefix}_{version}_{name}.xlsx")
            for version in range(1, len(self.files) + 3)
        )
        return [
            (version, path)
            for version, path in candidates
            if path not in existing_paths
        ]

    def sheet_lengths(self) -> dict[str, list[int]]:
        sheet_queries = (
            "domain_level_workbook",
            "behaviour_sheet",
            "overall_level_workbook",
        )
        row_counts = [
            Counter(run_reference_sql(self.db, query)["source_file"].to_pylist())
            for query in sheet_queries
        ]
        return {
            name: [counts_by_file[name] for counts_by_file in row_counts]
            for name in self.usable
        }

    def _read(self, name: str, file: dict) -> str:
        if (
            "/" in name
            or not name.endswith(".xlsx")
            or name.startswith(("~$", "_", "."))
        ):
            return "skipped"
        if not zipfile.is_zipfile(io.BytesIO(file["contenido"])):
            return "unreadable"
        sheets = read_workbook_cells(file["contenido"])
        if any(sheet.name not in sheets for sheet in RATING_SHEETS):
            return "missing_sheet"
        if any(
            set(sheet.required) - set(sheets[sheet.name][0]) for sheet in RATING_SHEETS
        ):
            return "missing_column"
        modified_date = int(file["modificado_en"].strftime("%Y%m%d"))
        period = max(
            end
            for year in range(2000, 2100)
            for end in (year * 10_000 + 630, year * 10_000 + 1231)
            if end <= modified_date
        )
        for sheet, item_column in zip(RATING_SHEETS, ("capacidad", "competencia")):
            metadata = {
                "source_file": name,
                "sheet": sheet.name,
                "fecha": period,
                "id_carga": period,
            }
            self.ratings += [
                row | metadata | {"item": row[item_column]}
                for row in self._typed(sheets[sheet.name])
            ]
        return "ok"

    @staticmethod
    def _typed(rows: list[dict]) -> list[dict]:
        def cast_value(header: str, value):
            if header != "N_NIVEL":
                return str(int(value)) if isinstance(value, float) else value
            return (
                float(value)
                if re.fullmatch(r" *-?[0-9]+(\.[0-9]+)? *", str(value))
                else None
            )

        return [
            {
                "row_index": index,
                **{
                    header.lower(): cast_value(header, value)
                    for header, value in row.items()
                },
            }
            for index, row in enumerate(rows[1:])
        ]


@pytest.fixture(scope="module")
def archive(medium_dir):
    return ReferenceArchive(medium_dir)


@pytest.fixture(scope="module")
def results(spark, medium_dir):
    batch_queries = [
        "stream_workbook_inbox",
        "workbook_batch_restart",
        "workbook_batch_rerun",
        "workbook_batch",
    ]
    batch_queries += ["workbook_consolidation"]
    read_queries = [
        "workbook_validation",
        "workbook_read_ratings",
        "workbook_read_catalog",
        "workbook_output_names",
    ]
    return run_queries(
        spark,
        medium_dir,
        [
            *batch_queries,
            "workbooks_to_warehouse",
            "workbook_rating_forms",
            *read_queries,
        ],
    )


def test_archive_validation_matches_reference(results, archive):
    sizes = {
        file["ruta"].removeprefix("Excel_entrada/"): len(file["contenido"])
        for file in archive.files
    }
    expected = [
        (f"Excel_entrada/{name}", status, sizes[name])
        for name, status in archive.statuses.items()
    ]
    assert collect_sorted_rows(results["workbook_validation"].result()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("name", "source"),
    [("workbook_read_ratings", "ratings"), ("workbook_read_catalog", "entries")],
)
def test_archive_ingestion_matches_reference(results, archive, name, source):
    result = results[name].result()
    columns = result.column_names
    assert collect_sorted_rows(result) == sorted(
        tuple(map(row.get, columns)) for row in getattr(archive, source)
    )


def test_archive_output_names_match_reference(results, medium_db, archive):
    table_source_files = medium_db.sql(
        "SELECT source_file FROM hoja_capacidades UNION SELECT source_file FROM hoja_comportamiento"
    )
    names = {name for name, status in archive.statuses.items() if status != "skipped"}
    names |= {name for (name,) in table_source_files.fetchall()}
    expected = [(name, *archive.free_paths(name)[0]) for name in names]
    assert any(version > 1 for _, version, _ in expected)
    assert collect_sorted_rows(results["workbook_output_names"].result()) == sorted(
        expected
    )


def test_archive_batch_matches_reference(results, archive):
    result = results["workbook_batch"].result()
    expected = run_reference_sql(archive.db, "overall_level_workbook").drop_columns(
        "position"
    )
    assert_same_rows(result.drop_columns("output_path"), expected)
    assert all(
        path == archive.free_paths(name)[0][1]
        for name, path in set(collect_sorted_rows(result.select([0, 1])))
    )


def test_archive_stream_matches_reference(results, archive):
    expected = run_reference_sql(archive.db, "overall_level_workbook").drop_columns(
        "position"
    )
    assert_same_rows(results["stream_workbook_inbox"].result(), expected)


def test_rerun_uses_next_available_version(results, archive):
    row_counts = archive.sheet_lengths()
    expected = [
        (name, run, *archive.free_paths(name)[run - 1], *row_counts[name])
        for name in row_counts
        for run in (1, 2)
    ]
    assert collect_sorted_rows(results["workbook_batch_rerun"].result()) == sorted(
        expected
    )


def test_restart_writes_one_output_per_input(results, archive):
    expected = [
        (archive.free_paths(name)[0][1], name, *row_counts)
        for name, row_counts in archive.sheet_lengths().items()
    ]
    assert collect_sorted_rows(results["workbook_batch_restart"].result()) == sorted(
        expected
    )


def test_staged_workbooks_are_scored_by_the_warehouse_rules(results, archive):
    assert_same_rows(
        results["workbooks_to_warehouse"].result(),
        run_reference_sql(archive.db, "warehouse_backfill"),
    )


def test_archive_consolidation_matches_reference(results, archive):
    files = {
        file["ruta"].removeprefix("Excel_entrada/"): file for file in archive.files
    }
    periods = {row["source_file"]: row["fecha"] for row in archive.ratings}
    records_by_key = {}
    for row in run_reference_sql(archive.db, "workbook_counters").to_pylist():
        if row["matricula"] is not None:
            record = row["source_file"], row["domain_level"], row["overall_level"]
            records_by_key.setdefault(
                (periods[row["source_file"]], row["matricula"]), []
            ).append(record)
    expected = []
    for key, records in sorted(records_by_key.items()):
        latest = max(
            sorted(records), key=lambda record: files[record[0]]["modificado_en"]
        )
        names, _, overall_levels = zip(*records)
        n_distinct = len({files[name]["contenido"] for name in names})
        expected.append(
            (
                *key,
                *latest,
                len(names),
                n_distinct,
                min(overall_levels),
                max(overall_levels),
                len(set(overall_levels)) > 1,
            )
        )
    assert collect_sorted_rows(results["workbook_consolidation"].result()) == expected


def test_consolidation_reports_conflicting_workbooks(spark, tmp_path):
    def build_workbook(level: int) -> bytes:
        behaviours_xml = (
            make_row_xml(*BEHAVIOUR_SHEET.required)
            + make_row_xml(*PERSON_FIELDS, "b1", level) * 4
            + make_row_xml("q")
        )
        return make_xlsx(
            {
                CAPABILITY_SHEET.name: make_row_xml(*CAPABILITY_SHEET.required),
                BEHAVIOUR_SHEET.name: behaviours_xml,
            }
        )

    files = {
        "early.xlsx": build_workbook(3),
        "late.xlsx": build_workbook(1),
        "copy.xlsx": build_workbook(1),
        "empty.xlsx": b"",
    }
    input_dir = _write_files(tmp_path / "in", files)
    output_dir = tmp_path / "out"
    for name in files:
        os.utime(Path(input_dir, name), (0, 1_720_000_000 - (name == "early.xlsx")))
    levels_df = consolidate_workbooks(
        Inbox.read(spark, input_dir), make_sheets(spark, []).catalog, str(output_dir)
    )
    assert collect_sorted_rows(levels_df) == [
        (20240630, "p", "copy.xlsx", None, 1, 3, 2, 1, 3, True),
        (20240630, "q", "copy.xlsx", None, 0, 3, 2, 0, 0, False),
    ]
    conflicts_df = spark.read.parquet(f"{output_dir}/conflicts").select(
        "matricula", "source_file", "overall_level"
    )
    assert collect_sorted_rows(conflicts_df) == [
        ("p", "copy.xlsx", 1),
        ("p", "early.xlsx", 3),
        ("p", "late.xlsx", 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/unusable_workbooks").drop("reason")
    ) == [("empty.xlsx", "unreadable")]


@pytest.mark.parametrize("recursive", [False, True])
def test_paginated_remote_listing_matches_local_listing(
    spark, tmp_path, monkeypatch, recursive
):
    names = [
        "a #1 100%.xlsx",
        "_hidden",
        ".hidden",
        "sub/deep/b.xlsx",
        f".{'0' * 32}.draft",
        "c",
        "d",
        "e",
    ]
    local_dir = _write_files(
        tmp_path, {name: b"x" * size for size, name in enumerate(names)}
    )
    mount_table = uuid4().hex
    monkeypatch.setattr("skillgrade.sources.files._FILES_PER_BATCH", 2)
    with settings(
        spark,
        {f"fs.viewfs.mounttable.{mount_table}.link./share": f"file://{local_dir}"},
    ):
        remote_df = list_files(spark, f"viewfs://{mount_table}/share", recursive)
        assert list_files(spark, f"viewfs://{mount_table}/share/absent").isEmpty()
    metadata_columns = "name", "n_bytes", F.unix_seconds("modificado_en")
    assert collect_sorted_rows(
        remote_df.select(*metadata_columns)
    ) == collect_sorted_rows(
        list_files(spark, local_dir, recursive).select(*metadata_columns)
    )
    assert len(remote_df.inputFiles()) == 3 + recursive


def test_each_lead_gets_blank_rating_form_for_their_team(results, medium_db, archive):
    ratings = run_reference_sql(medium_db, "standing_capabilities").to_pylist()
    latest_period = max(row["fecha"] for row in ratings)
    lead_assignments = {
        (row["matricula_calificador"], row["matricula"], row["rol"], row["chapter"])
        for row in ratings
        if row["fecha"] == latest_period
        and (row["rol_calificador"] or "").rstrip(" ").lower() == "lider"
    }
    behaviours = medium_db.sql(
        "SELECT descripcion FROM d_comportamiento WHERE pk_comportamiento <> 4"
    ).fetchall()
    forms = {}
    for lead, person, role, chapter in (
        assignment for assignment in lead_assignments if all(assignment[:2])
    ):
        entries = archive.entries if role and chapter else []
        capabilities = [
            entry["capacidad"]
            for entry in entries
            if (entry["rol"], entry["chapter"]) == (role, chapter)
        ]
        for sheet, items in zip(
            RATING_SHEETS, (capabilities, [name for (name,) in behaviours])
        ):
            forms.setdefault((lead, sheet.name), set()).update(
                (person, role, chapter, item) for item in items if item
            )
    expected = [
        (*form_key, index, person, role, "LIDER", chapter, item, None)
        for form_key, rows in sorted(forms.items())
        for index, (person, role, chapter, item) in enumerate(
            sorted(rows, key=lambda row: [v or "" for v in row])
        )
    ]
    assert (
        collect_sorted_rows(results["workbook_rating_forms"].result()) == expected != []
    )
