"""Shared fixtures for the Spark session and the test datasets."""

import os
import random
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skillgrade.schemas import INPUT_SCHEMAS
from skillgrade.session import build_session
from tests.support import connect_duckdb

_NON_NULLABLE_COLUMNS = {"id_carga", "fecha", "source_file", "row_index"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.log.level": "OFF",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    return build_session("local[*]", spark_conf)


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            f"set TEST_DATA_DIR to the folder that holds {name}",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_dataset_path("sf0.01")


def _inject_dirty_data(rows: list[dict], rng: random.Random) -> list[dict]:
    for row in rows:
        if "matricula" in row and rng.random() < 0.15:
            row["matricula"] = "EXT000000"
        for column, value in row.items():
            if column not in _NON_NULLABLE_COLUMNS and rng.random() < 0.015:
                row[column] = (
                    rng.choice([None, None, "", " ", f"{value.upper()}  "])
                    if isinstance(value, str)
                    else None
                )
    return rows if "row_index" in rows[0] else rows + rng.sample(rows, len(rows) // 20)


@pytest.fixture(scope="session")
def rough_dir(small_dir, tmp_path_factory) -> str:
    """Copy the small dataset and inject dirty data: extra nulls, blanks, duplicates and one skewed person key."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(11)
    for name in INPUT_SCHEMAS:
        source = Path(small_dir, f"{name}.parquet")
        target = output_dir / f"{name}.parquet"
        if name.startswith(("resultado_", "hoja_", "f_")):
            table = pq.read_table(source)
            pq.write_table(
                pa.Table.from_pylist(
                    _inject_dirty_data(table.to_pylist(), rng), table.schema
                ),
                target,
            )
        else:
            shutil.copyfile(source, target)
    return str(output_dir)


@pytest.fixture
def rough_db(rough_dir):
    return connect_duckdb(rough_dir)


@pytest.fixture
def medium_db(medium_dir):
    return connect_duckdb(medium_dir)
