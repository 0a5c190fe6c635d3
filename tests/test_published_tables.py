"""Tests for manifest-based table overwrites and the underlying versioned JSON store."""

import pytest
from pyspark.errors import PySparkException

from skillgrade.sources.published import PublishedTable
from skillgrade.sources.state import Folder, VersionedJsonStore
from tests.support import collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    published_table = PublishedTable(
        spark,
        str(tmp_path / "a table #1 100%"),
        {"id": "bigint", "part": "int"},
        ["part"],
    )
    published_table.replace(
        spark.range(3).selectExpr("id", "id - 1 AS part"), mark="first"
    )
    return published_table


def test_overwrite_can_read_same_table_and_preserves_reader_snapshots(table):
    snapshot_df = table.read()
    table.replace(table.read([-1]).selectExpr("id + 10 AS id", "part"), clearing=[0])
    assert collect_sorted_rows(table.read()) == [(2, 1), (10, -1)]
    assert collect_sorted_rows(snapshot_df) == [(0, -1), (1, 0), (2, 1)]
    assert sorted(path.rpartition("/")[2] for path in table.superseded()) == [
        "part=-1",
        "part=0",
    ]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(0, 8, numPartitions=8).selectExpr(
        "if(id = 7, raise_error('lost'), id) AS id", "0 AS part"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, clearing=[1], mark="second")
    assert table.mark() == "first" and collect_sorted_rows(table.read()) == [
        (0, -1),
        (1, 0),
        (2, 1),
    ]


def test_versioned_store_reads_latest_version_and_rejects_overwrites(spark, tmp_path):
    store = VersionedJsonStore(spark, str(tmp_path))
    for version in range(1, 20):
        store.update({"edition": version, **({"kept": True} if version == 1 else {})})
        assert store.read() == {"edition": version, "kept": True}
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_json("19.json", {})
