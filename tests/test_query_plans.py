"""Tests for the physical plan properties that the queries need to scale on a cluster."""

import re
from dataclasses import replace

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from skillgrade.queries import QUERIES
from skillgrade.scoring.warehouse import KeyedRatings, explain_capabilities
from tests.builders import make_catalog, make_rating, make_staging
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    settings,
    run_reference_sql,
)

NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("domain_level_warehouse", "resultado_capacidad"),
        ("overall_level_warehouse", "resultado_capacidad"),
        ("person_levels", "resultado_capacidad"),
        ("capability_counters", "resultado_capacidad"),
        ("overall_level_workbook", "hoja_capacidades"),
    ],
)
def test_scoring_scans_ratings_once_without_python_udfs(spark, small_dir, name, table):
    with settings(
        spark, NO_AUTO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        result_df = QUERIES[name](spark, small_dir)
        result_df.collect()
        plan = get_physical_plan(result_df)
    (scan,) = (
        line for line in plan.splitlines() if "FileScan" in line and table in line
    )
    assert not re.search("comentario|observacion", scan)
    assert not re.search(
        "Python|Arrow|CartesianProduct|NestedLoop|Exchange SinglePartition", plan
    )


def test_reports_push_down_active_load_filter_and_limit_groups_before_shuffle(
    spark, small_dir
):
    plan = get_physical_plan(QUERIES["top_experts"](spark, small_dir))
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert re.search(
            r"PushedFilters: .*In\(id_carga",
            get_physical_plan(QUERIES["top_experts"](spark, small_dir)),
        )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize(
    ("name", "n_joins"), [("capability_fact", 2), ("domain_level_warehouse", 8)]
)
def test_only_required_lookup_tables_are_joined(spark, small_dir, name, n_joins):
    result_df = QUERIES[name](spark, small_dir)
    result_df.collect()
    plan = get_physical_plan(result_df)
    assert len(re.findall(r"\w+Join ", plan)) == n_joins
    assert ("subcategoria_capacidad" in plan) == (name != "capability_fact")


def test_scoring_single_load_pushes_down_load_filter(spark, small_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            QUERIES["overall_level_warehouse"](spark, small_dir, loads=[4131])
        )
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "/resultado_" in line
    ]
    assert scans and all("EqualTo(id_carga,4131)" in scan for scan in scans)


@pytest.mark.parametrize(
    "name", ["domain_level_warehouse", "overall_level_warehouse", "behaviour_fact"]
)
@pytest.mark.parametrize(
    ("column", "staged_as"),
    [("id_carga",) * 2, ("fk_fecha", "fecha"), ("matricula",) * 2],
)
def test_filter_on_scores_is_pushed_down_to_single_scan_per_table(
    spark, small_dir, name, column, staged_as
):
    reference_table = run_reference_sql(connect_duckdb(small_dir), name)
    value = pc.max(reference_table[column]).as_py()
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        result_df = QUERIES[name](spark, small_dir).where(F.col(column) == value)
        assert_same_rows(result_df, reference_table.filter(pc.field(column) == value))
        scans = [
            line
            for line in get_physical_plan(result_df).splitlines()
            if "FileScan" in line and "/resultado_" in line
        ]
    assert len(scans) == 1 + (name != "domain_level_warehouse")
    assert all(f"EqualTo({staged_as},{value})" in scan for scan in scans)


def test_counter_join_spreads_hot_key_across_partitions(spark):
    staging = make_staging(spark, [make_rating("p", "c1", 3)])
    duplicates_df = spark.range(200_000, numPartitions=40).select(
        *(
            F.lit(value).cast(dtype).alias(name)
            for (name, dtype), value in zip(
                staging.capabilities.dtypes, staging.capabilities.first()
            )
        ),
        "id",
    )
    skewed_df = duplicates_df.withColumn(
        "matricula", F.expr("if(id % 100 = 0, string(id), 'shared')")
    ).drop("id")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, NO_AUTO_BROADCAST_CONF | shuffle_conf):
        catalog = make_catalog(spark)
        counters_df = explain_capabilities(
            KeyedRatings.from_staging(
                replace(staging, capabilities=skewed_df), catalog
            ),
            catalog,
        )
        partition_stats = (
            counters_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("my3_core"))
            .collect()
        )
    _, row_counts, max_counters = zip(*partition_stats)
    assert (
        max(max_counters) == 198_000
        and sum(row_counts) == 200_000
        and max(row_counts) < 30_000
    )
