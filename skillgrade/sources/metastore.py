"""Spark catalog helpers for exposing a selected set of partition directories as SQL tables and views."""

from collections.abc import Collection, Sequence
from itertools import dropwhile

from pyspark.sql import SparkSession

from skillgrade.schemas import Schema, to_ddl

# Placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# View property that stores the location of the underlying table.
HOME_PROPERTY = "skillgrade.home"


def partition_name(column: str, value: int | None) -> str:
    return f"{column}={NULL_PARTITION if value is None else value}"


def partition_value(name: str) -> int | None:
    """Parse the value of the first partition column from a partition name."""
    value = name.partition("/")[0].partition("=")[2]
    return None if value == NULL_PARTITION else int(value)


def quote_sql_string(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))


def _build_partition_predicates(partition: str, operator: str) -> list[str]:
    partition_spec = (segment.split("=", 1) for segment in partition.split("/"))
    return [
        f"{column} {operator} {'NULL' if value == NULL_PARTITION else quote_sql_string(value)}"
        for column, value in partition_spec
    ]


def partition_clause(partition: str) -> str:
    return f"PARTITION ({', '.join(_build_partition_predicates(partition, '='))})"


def list_partitions(spark: SparkSession, table: str) -> set[str]:
    return {row.partition for row in spark.sql(f"SHOW PARTITIONS {table}").collect()}


def describe_table(
    spark: SparkSession, table: str, partition: str | None = None
) -> dict[str, str]:
    """Return catalog metadata for a table or one of its partitions, such as ``Provider`` and ``Location``."""
    rows = spark.sql(
        f"DESCRIBE EXTENDED {table} {partition_clause(partition) if partition else ''}"
    ).collect()
    detail_rows = dropwhile(lambda row: not row.col_name.startswith("# Detailed"), rows)
    # The partition location is listed before the table location, so reverse the rows to give it precedence.
    return {row.col_name: row.data_type for row in reversed(list(detail_rows))}


def get_view_location(spark: SparkSession, name: str) -> str | None:
    """Return the data location of a view created by ``publish_partition_view``, or None for any other table or view."""
    return dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect()).get(HOME_PROPERTY)


def publish_partition_view(
    spark: SparkSession,
    view: str,
    location: str,
    schema: Schema,
    partition_by: Sequence[str],
    partitions: Collection[str],
) -> None:
    """Create or update ``view`` to expose only ``partitions`` (such as ``write=1/fk_fecha=2``) under ``location``.

    The partitions are first added to the external table ``<view>_writes``. The view is then switched atomically, so
    queries never see a mix of old and new partitions, and running queries keep the set they started with.
    """
    table_schema = {
        **schema,
        **{column: "string" for column in partition_by if column not in schema},
    }
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {view}_writes ({to_ddl(table_schema)}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION {quote_sql_string(location)}"
    )
    if new_partitions := sorted(
        set(partitions) - list_partitions(spark, f"{view}_writes")
    ):
        spark.sql(
            f"ALTER TABLE {view}_writes ADD {' '.join(map(partition_clause, new_partitions))}"
        )
    partition_filter = " OR ".join(
        " AND ".join(_build_partition_predicates(partition, "<=>"))
        for partition in sorted(partitions)
    )
    query = f"SELECT {', '.join(schema)} FROM {view}_writes WHERE {partition_filter or 'false'}"
    # CREATE OR REPLACE would briefly drop the view.
    if spark.catalog.tableExists(view):
        spark.sql(f"ALTER VIEW {view} AS {query}")
    else:
        spark.sql(
            f"CREATE VIEW {view} TBLPROPERTIES ({quote_sql_string(HOME_PROPERTY)} = {quote_sql_string(location)}) AS {query}"
        )


def drop_stale_partitions(
    spark: SparkSession, view: str, active_partitions: Collection[str]
) -> None:
    """Drop all but ``active_partitions`` from the view's backing table. It is external, so no files are deleted."""
    if stale_partitions := sorted(
        list_partitions(spark, f"{view}_writes") - set(active_partitions)
    ):
        spark.sql(
            f"ALTER TABLE {view}_writes DROP {', '.join(map(partition_clause, stale_partitions))}"
        )
