"""Tests for loading synthetic data from a staging database into a warehouse database in the Spark session catalog."""

from dataclasses import replace
from unittest.mock import Mock
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skillgrade.cli import REFUSED, main
from skillgrade.plans.loader import LoadRefused
from skillgrade.plans.named_tables import (
    TableNames,
    load_into_named_tables,
    create_named_table_loader,
)
from skillgrade.plans.recovery_drills import Outage
from skillgrade.schemas import to_ddl
from skillgrade.sources.catalog_tables import UnsuitableTable
from skillgrade.sources.facts import FACT_SCHEMAS, OVERALL, FactStore
from skillgrade.sources.tables import MissingColumns, MissingTable
from tests.builders import CAPABILITIES, make_catalog, make_rating, make_staging
from tests.support import collect_sorted_rows

JUNE, DECEMBER = 20240630, 20241231


@pytest.fixture
def databases(spark, tmp_path) -> tuple[str, str]:
    """Create the staging and warehouse databases.

    Load 3 reloads June and load 4 is invalid. The fact tables have reversed column order and one extra column.
    """
    staging, warehouse = (
        f"{layer}_{uuid4().hex}" for layer in ("staging", "warehouse")
    )
    for database in (staging, warehouse):
        spark.sql(
            f"CREATE DATABASE {database} LOCATION '{tmp_path}/the {database.partition('_')[0]}'"
        )
    assessments = [
        (1, JUNE, "Al"),
        (2, DECEMBER, "Bo"),
        (3, JUNE, "Cy"),
        (4, None, "Di"),
    ]
    ratings = [
        make_rating(person, name, 5, id_carga=load_id, fecha=period)
        for load_id, period, person in assessments
        for name in CAPABILITIES
    ]
    for kind, df in make_staging(spark, ratings).by_kind().items():
        df.write.saveAsTable(f"{staging}.resultado_{kind}")
    catalog = make_catalog(spark)
    catalog.versions.coalesce(1).write.saveAsTable(f"{warehouse}.f_capacidad_categoria")
    for name, df in catalog.dimensions.items():
        df.write.saveAsTable(f"{warehouse}.d_{name}")
    for (fact, schema), kind in zip(
        FACT_SCHEMAS.items(), ("parquet", "orc", "parquet")
    ):
        columns_ddl = f"note string, {to_ddl(dict(reversed(schema.items())))}".upper()
        spark.sql(
            f"CREATE TABLE {warehouse}.f_resultado_{fact} ({columns_ddl}) USING {kind} PARTITIONED BY (FK_FECHA)"
        )
    seed_rows_sql = (
        f"(matricula, note, fk_fecha) VALUES ('Old', 'kept', 1), ('Gone', NULL, {JUNE})"
    )
    spark.sql(f"INSERT INTO {warehouse}.f_resultado_expertise {seed_rows_sql}")
    return staging, warehouse


@pytest.fixture
def names(databases) -> TableNames:
    return TableNames.in_databases(*databases)


def _read_levels(spark, table: str) -> list[tuple]:
    return collect_sorted_rows(
        spark.table(table).select("fk_fecha", "matricula", "n_nivel")
    )


def test_load_overwrites_its_partition_using_refreshed_catalog(spark, names, tmp_path):
    for load_id in (1, 2):
        load_into_named_tables(spark, load_id, names)
    # Simulate an external writer adding an unrated core capability to the role, without refreshing this session.
    (file,) = (tmp_path / "the warehouse" / "f_capacidad_categoria").glob("*.parquet")
    new_rows = [
        {
            "fk_chapter": 1,
            "rol": "Dev",
            "fk_capacidad": 99,
            "subcategoria_capacidad": "Principal",
        }
    ]
    pq.write_table(
        pa.Table.from_pylist(new_rows, pq.read_schema(file)),
        file.with_name("added.parquet"),
    )
    files_before = set(tmp_path.rglob("*.parquet"))

    for _ in range(2):
        load_into_named_tables(spark, 3, names)
        assert _read_levels(spark, names.f_resultado_expertise) == [
            (1, "Old", None),
            (JUNE, "Cy", 1),
            (DECEMBER, "Bo", 5),
        ]
    assert _read_levels(spark, names.f_resultado_comportamiento) == [
        (JUNE, "Cy", 1),
        (DECEMBER, "Bo", 5),
    ]
    assert spark.table(names.f_resultado_capacidad).count() == 2 * len(CAPABILITIES)
    assert files_before < set(tmp_path.rglob("*.parquet"))

    loader = create_named_table_loader(spark, names)
    loader.withdraw(1)
    assert (
        loader.periods() == [JUNE, DECEMBER]
        and len(loader.store.tables[OVERALL].expire()) == 4
    )
    with pytest.raises(UnsuitableTable, match="backfill"):
        loader.rescore()


def test_interrupted_load_into_catalog_tables_resumes(spark, names, monkeypatch):
    failing_loader = create_named_table_loader(spark, names)
    monkeypatch.setattr(
        failing_loader.store.tables[OVERALL], "replace", Mock(side_effect=Outage)
    )
    with pytest.raises(Outage):
        failing_loader.load(3)
    assert _read_levels(spark, names.f_resultado_expertise) == [
        (1, "Old", None),
        (JUNE, "Gone", None),
    ]
    assert [
        change.id_carga for change in create_named_table_loader(spark, names).resume()
    ] == [3]
    assert _read_levels(spark, names.f_resultado_expertise) == [
        (1, "Old", None),
        (JUNE, "Cy", 5),
    ]


def test_invalid_table_or_load_is_rejected_before_any_write(
    spark, names, databases, tmp_path
):
    spark.sql(
        f"CREATE VIEW {databases[0]}.short AS SELECT * EXCEPT (n_nivel) FROM {names.resultado_capacidad}"
    )
    spark.sql(
        f"CREATE TABLE {databases[1]}.flat ({to_ddl(FACT_SCHEMAS[OVERALL])}) USING parquet"
    )
    files_before = set(tmp_path.rglob("*"))
    for load_id, overrides, expected_error in [
        (1, {"d_chapter": "nowhere.d_chapter"}, MissingTable),
        (1, {"f_resultado_expertise": f"{databases[1]}.absent"}, MissingTable),
        (1, {"resultado_capacidad": f"{databases[0]}.short"}, MissingColumns),
        (1, {"f_resultado_expertise": names.d_chapter}, MissingColumns),
        (1, {"f_resultado_expertise": f"{databases[1]}.flat"}, UnsuitableTable),
        (4, {}, LoadRefused),
    ]:
        with pytest.raises(expected_error):
            load_into_named_tables(spark, load_id, replace(names, **overrides))
    assert set(tmp_path.rglob("*")) == files_before


def test_fact_store_views_can_be_load_targets(spark, databases, tmp_path):
    store = FactStore(spark, str(tmp_path / "facts"))
    prefix = f"{databases[1]}.served"
    store.serve_as(prefix)
    views = {f"f_resultado_{fact}": f"{prefix}_{fact}" for fact in FACT_SCHEMAS}
    load_into_named_tables(spark, 2, TableNames.in_databases(*databases, **views))
    assert _read_levels(spark, f"{prefix}_{OVERALL}") == [(DECEMBER, "Bo", 5)]
    assert store.changes()[DECEMBER].id_carga == 2


def test_cli_accepts_databases_in_place_of_directories(
    spark, databases, names, tmp_path, capsys
):
    staging, warehouse = (f"db:{database}" for database in databases)
    warehouse_args = ["--data", warehouse, "--facts", warehouse]
    assert main(["load", *warehouse_args, "--load-id", "3"]) == REFUSED
    assert (
        main(
            [
                "load",
                *warehouse_args,
                "--staging",
                staging,
                "--load-id",
                "3",
                "--collation",
                "cs_as",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "reconcile",
                *warehouse_args,
                "--staging",
                staging,
                "--output",
                str(tmp_path / "report"),
            ]
        )
        == 0
    )
    assert "1 expertise 1 surplus and 0 missing rows" in capsys.readouterr().out
    assert _read_levels(spark, names.f_resultado_expertise) == [
        (JUNE, "Cy", 5),
        (DECEMBER, "Bo", 5),
    ]
