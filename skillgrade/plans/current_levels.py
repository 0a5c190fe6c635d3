"""Maintain a table of each person's latest level by upserting loads incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.operators.joins import union_by_name
from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.staging import (
    ACCEPTED,
    LoadValidationResult,
    Staging,
    open_warehouse,
)
from skillgrade.scoring.warehouse import KeyedRatings
from skillgrade.sources.published import PublishedTable
from skillgrade.sources.tables import create_literal_df
from skillgrade.sources.workspace import new_output_path

PERSON_LEVEL_SCHEMA = {
    "matricula": "string",
    "fk_fecha": "int",
    "id_carga": "bigint",
    "domain_level": "int",
    "overall_level": "int",
}


class CurrentLevels:
    """Maintains ``current_levels``, with one row per person, and its history table ``levels_by_load``.

    A person missing from a reloaded period falls back to an earlier level from the history table.
    The mark on ``current_levels`` is a per-period watermark of the last applied load. It is committed
    atomically with the rows, so an interrupted update resumes from the correct load.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._current = PublishedTable(
            spark, f"{path}/current_levels", PERSON_LEVEL_SCHEMA
        )
        self._by_load = PublishedTable(
            spark, f"{path}/levels_by_load", PERSON_LEVEL_SCHEMA, ["id_carga"]
        )

    def read(self) -> DataFrame:
        return self._current.read()

    def update(self, staging: Staging, catalog: Catalog) -> list[LoadValidationResult]:
        """Score all pending accepted loads in one pass, then merge them in order."""
        pending = self._pending(staging)
        if pending:
            ratings = staging.only(load.id_carga for load in pending).identified()
            self._by_load.replace(KeyedRatings.from_staging(ratings, catalog).people())
        for load in pending:
            self._merge(load)
        return pending

    def _pending(self, staging: Staging) -> list[LoadValidationResult]:
        """Return the accepted loads above their period's watermark. Only these are collected to the driver."""
        accepted = staging.verdicts().where(F.col("verdict") == ACCEPTED)
        watermarks = [
            {"fk_fecha": period, "applied": load_id}
            for period, load_id in self._applied().items()
        ]
        watermarks_df = create_literal_df(
            accepted.sparkSession, watermarks, {"fk_fecha": "int", "applied": "bigint"}
        )
        pending = accepted.join(watermarks_df, "fk_fecha", "left").where(
            "applied IS NULL OR id_carga > applied"
        )
        return sorted(
            LoadValidationResult(*row)
            for row in pending.select(*LoadValidationResult._fields).collect()
        )

    def _applied(self) -> dict[int, int]:
        return dict(self._current.mark() or [])

    def _merge(self, load: LoadValidationResult) -> None:
        watermarks = self._applied()
        current = self.read()
        incoming = self._by_load.read([load.id_carga])
        in_period = F.col("fk_fecha") == load.fk_fecha
        candidates = [current.where(~in_period), incoming]
        if load.fk_fecha in watermarks:
            dropped = current.where(in_period).join(incoming, "matricula", "left_anti")
            history = self._by_load.read(
                load_id
                for period, load_id in watermarks.items()
                if period < load.fk_fecha
            )
            candidates.append(history.join(dropped, "matricula", "left_semi"))
        latest = (
            F.expr(f"max_by({name}, fk_fecha) AS {name}")
            for name in PERSON_LEVEL_SCHEMA
            if name != "matricula"
        )
        watermarks[load.fk_fecha] = load.id_carga
        self._current.replace(
            union_by_name(candidates).groupBy("matricula").agg(*latest),
            mark=sorted(watermarks.items()),
        )


def current_level_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every accepted load into an empty table of latest levels and return the table."""
    levels = CurrentLevels(spark, new_output_path(spark, "levels"))
    levels.update(*open_warehouse(spark, data_dir))
    return levels.read()
