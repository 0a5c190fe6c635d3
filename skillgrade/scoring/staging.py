"""Access to the two staging tables and validation of their loads before publishing.

A load should contain one complete period. The accepted load with the highest id is the period's *active*
load (flagged ``standing``): backfills publish it and reports read it.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgrade.operators.joins import union_by_name
from skillgrade.schemas import INPUT_SCHEMAS
from skillgrade.scoring.catalog import Catalog
from skillgrade.session import run_concurrently
from skillgrade.sources.published import PublishedTable
from skillgrade.sources.tables import read_tables

ACCEPTED = "accepted"
KINDS = ("capacidad", "comportamiento")

LoadIds = Iterable[int] | None


class LoadValidationResult(NamedTuple):
    """Validation result for one load. The period (``fk_fecha``) is set only for accepted loads."""

    id_carga: int
    verdict: str
    fk_fecha: int | None
    standing: bool
    n_capability_rows: int
    n_behaviour_rows: int


@dataclass(frozen=True)
class Staging:
    """Rows of ``resultado_capacidad`` and ``resultado_comportamiento``."""

    capabilities: DataFrame
    behaviours: DataFrame

    @staticmethod
    def open(spark: SparkSession, data_dir: str) -> "Staging":
        """Read both tables. Raises ``MissingColumns`` if either lacks a required column."""
        return Staging(
            *read_tables(spark, data_dir, *(f"resultado_{kind}" for kind in KINDS))
        )

    def where(self, condition: Column | str) -> Self:
        return replace(
            self,
            capabilities=self.capabilities.where(condition),
            behaviours=self.behaviours.where(condition),
        )

    def only(self, load_ids: Iterable[int | None]) -> Self:
        """Filter to the given loads. The ids are literals, so the scan prunes the files of other loads."""
        return self.where(F.col("id_carga").isin(list(load_ids)))

    def identified(self) -> Self:
        """Filter to ratings with a non-null person id."""
        return self.where("matricula IS NOT NULL")

    def by_kind(self) -> dict[str, DataFrame]:
        return dict(zip(KINDS, (self.capabilities, self.behaviours)))

    def ratings(self) -> DataFrame:
        """Union both tables, adding ``kind`` and renaming the capability or behaviour column to ``item``."""
        return union_by_name(
            df.withColumnRenamed(kind, "item").withColumn("kind", F.lit(kind))
            for kind, df in self.by_kind().items()
        )

    def verdicts(self) -> DataFrame:
        """Return one row per load with the ``LoadValidationResult`` fields. Reads only the load and period columns."""
        is_capability = F.col("kind") == "capacidad"
        capability_period = F.when(is_capability, F.col("fecha"))
        n_capability_rows = F.count_if(is_capability)
        status = (
            F.when(n_capability_rows == 0, "no_capabilities")
            .when(F.count(capability_period) < n_capability_rows, "null_period")
            .when(
                F.min(capability_period) < F.max(capability_period), "several_periods"
            )
            .when(
                (F.count("fecha") < F.count("*")) | (F.min("fecha") < F.max("fecha")),
                "stray_behaviours",
            )
            .otherwise(ACCEPTED)
        )
        loads = (
            self.ratings()
            .groupBy("id_carga")
            .agg(
                status.alias("verdict"),
                F.when(status == ACCEPTED, F.max("fecha")).alias("fk_fecha"),
                n_capability_rows.alias("n_capability_rows"),
                F.count_if(~is_capability).alias("n_behaviour_rows"),
            )
        )
        is_latest = F.col("id_carga") == F.max("id_carga").over(
            Window.partitionBy("fk_fecha")
        )
        return loads.withColumn("standing", F.isnotnull("fk_fecha") & is_latest).select(
            *LoadValidationResult._fields
        )

    def validate(self) -> list[LoadValidationResult]:
        """Return the validation result of every load, sorted by ascending load id."""
        return sorted(LoadValidationResult(*row) for row in self.verdicts().collect())

    def standing(self) -> "Standing":
        """Filter to the active (latest accepted) load of each period."""
        active_loads = [
            LoadValidationResult(*row)
            for row in self.verdicts().where("standing").collect()
        ]
        ratings = self.only(load.id_carga for load in active_loads)
        return Standing(
            ratings.capabilities,
            ratings.behaviours,
            tuple(sorted(load.fk_fecha for load in active_loads)),
        )


@dataclass(frozen=True)
class Standing(Staging):
    """Ratings from the active loads, with their periods in ascending order."""

    periods: tuple[int, ...]

    @staticmethod
    def open(spark: SparkSession, data_dir: str) -> "Standing":
        return Staging.open(spark, data_dir).standing()

    def step_of(self, period_col: str) -> Column:
        """Return the zero-based index in ``periods`` of the value of ``period_col``."""
        return (F.array_position(self._calendar(), F.col(period_col)) - 1).cast("int")

    def period_at(self, index: Column) -> Column:
        """Return the period at the zero-based ``index``, or null if it is out of range."""
        return F.get(self._calendar(), index)

    def _calendar(self) -> Column:
        return F.lit(list(self.periods)).cast("array<int>")


class StagingStore:
    """Both staging tables under one directory, partitioned so that each load can be overwritten separately."""

    def __init__(self, spark: SparkSession, path: str):
        names = (f"resultado_{kind}" for kind in KINDS)
        self.tables = {
            name: PublishedTable(
                spark, f"{path}/{name}", INPUT_SCHEMAS[name], ["id_carga"]
            )
            for name in names
        }

    def read(self) -> Staging:
        return Staging(*(table.read() for table in self.tables.values()))

    def replace(self, staging: Staging) -> None:
        """Write the given loads, overwriting any that already exist."""
        for table, df in zip(self.tables.values(), staging.by_kind().values()):
            table.replace(df)


def open_warehouse(
    spark: SparkSession, data_dir: str, loads: LoadIds = None
) -> tuple[Staging, Catalog]:
    """Read the staged ratings, optionally filtered to ``loads``, and the catalog from ``data_dir``."""
    staging, catalog = run_concurrently(
        spark,
        lambda: Staging.open(spark, data_dir),
        lambda: Catalog.open(spark, data_dir),
    )
    return staging if loads is None else staging.only(loads), catalog


def open_standing(spark: SparkSession, data_dir: str) -> tuple[Standing, Catalog]:
    """Read the active loads and the catalog from ``data_dir``."""
    active_loads, catalog = run_concurrently(
        spark,
        lambda: Standing.open(spark, data_dir),
        lambda: Catalog.open(spark, data_dir),
    )
    return active_loads, catalog


def warehouse_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load's validation status (accepted or a rejection reason) and whether it is active for its period."""
    return Staging.open(spark, data_dir).verdicts()
