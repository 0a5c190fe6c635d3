"""Warehouse loader: publish, withdraw and rescore periods of the three fact tables, and resume interrupted changes."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.functions.text import DEFAULT_COLLATION
from skillgrade.operators.joins import union_by_name
from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.staging import (
    ACCEPTED,
    LoadValidationResult,
    Staging,
    open_warehouse,
)
from skillgrade.scoring.warehouse import KeyedRatings, build_domain_rows, to_result_rows
from skillgrade.session import run_concurrently
from skillgrade.sources.catalog_tables import UnsuitableTable
from skillgrade.sources.facts import (
    BEHAVIOUR,
    CAPABILITY,
    COMPUTED,
    LOAD,
    OVERALL,
    RATED,
    RESCORE,
    WITHDRAW,
    PeriodChange,
    FactStore,
)
from skillgrade.sources.workspace import materialize, new_output_path, scoped

log = logging.getLogger(__name__)


class LoadRefused(ValueError):
    """Raised when a load fails validation, before anything is written."""

    def __init__(self, load: LoadValidationResult):
        super().__init__(f"load {load.id_carga} is refused: {load.verdict}")
        self.load = load


class Loader:
    """Publishes staged loads to a fact store.

    Every change is recorded in the store's journal before the first write and marked finished after the
    last. Each write overwrites whole periods, so changes are idempotent, which lets ``resume``
    recover an interrupted change by replaying it.

    ``resume`` and ``rescore`` preserve the collation a period was loaded with. Reload the period to change it.
    """

    def __init__(self, staging: Staging, catalog: Catalog, store: FactStore):
        self.staging = staging
        self.catalog = catalog
        self.store = store

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        facts_dir: str | None = None,
        collation: str = DEFAULT_COLLATION,
    ) -> "Loader":
        """Create a loader that reads from ``data_dir`` and writes to ``facts_dir`` (default: a new scratch directory).

        Either location may be ``db:<database>``. ``collation`` controls how names are compared.
        """
        staging, catalog = open_warehouse(spark, data_dir)
        return cls(
            staging,
            catalog.under(collation),
            FactStore.open(spark, facts_dir or new_output_path(spark, "facts")),
        )

    def load(self, load_id: int | None) -> LoadValidationResult | None:
        """Validate and score one load, and overwrite its period. This is a no-op if the load has no staged rows."""
        validation_results = self.staging.only([load_id]).validate()
        if not validation_results:
            log.info("load %s has no staged rows", load_id)
            return None
        (load,) = validation_results
        if load.verdict != ACCEPTED:
            raise LoadRefused(load)
        self.publish([PeriodChange(LOAD, load.fk_fecha, load.id_carga)])
        return load

    @scoped
    def backfill(self, before: int | None = None) -> list[LoadValidationResult]:
        """Publish the latest accepted load of every period in one pass, and return those loads.

        This is equivalent to running all accepted loads in order, but superseded loads are never scored.
        Stored periods without a staged load are kept, and rejected loads are recorded in the store's ``refusals``.
        If ``before`` is given, only lower load ids are considered.
        """
        staging = (
            self.staging
            if before is None
            else self.staging.where(F.col("id_carga") < before)
        )
        validation_df = materialize(staging.verdicts(), "verdicts")
        loads = sorted(
            LoadValidationResult(*row)
            for row in validation_df.where("standing").collect()
        )
        run_concurrently(
            self.store.spark,
            lambda: self.store.refusals.replace(
                validation_df.where(F.col("verdict") != ACCEPTED)
            ),
            lambda: self.publish(
                [PeriodChange(LOAD, load.fk_fecha, load.id_carga) for load in loads]
            ),
        )
        return loads

    def publish(
        self, changes: Sequence[PeriodChange], scores_df: DataFrame | None = None
    ) -> None:
        """Score accepted loads for distinct periods in one batch, and overwrite those periods in all fact tables.

        Pass ``scores_df`` to reuse materialized scores computed for exactly these loads with this catalog.
        """
        if not changes:
            return
        periods = [change.fk_fecha for change in changes]
        ratings = KeyedRatings.from_staging(
            self.staging.only(change.id_carga for change in changes), self.catalog
        )
        rated_df = ratings.behaviour_rows().withColumn("origin", F.lit(RATED))
        with self.store.changing(
            [change._replace(collation=self.catalog.collation) for change in changes]
        ):
            run_concurrently(
                self.store.spark,
                lambda: self.store.replace(
                    CAPABILITY, ratings.capability_rows(), periods
                ),
                lambda: self._store_levels(
                    ratings.scores() if scores_df is None else scores_df,
                    [rated_df],
                    periods,
                ),
            )
        log.info("published loads %s", [change.id_carga for change in changes])

    def withdraw(self, period: int | None) -> None:
        """Remove a period from all three fact tables. This is a no-op if the period is not stored."""
        self.store.withdraw([period])

    def rescore(self, periods: Iterable[int] | None = None) -> None:
        """Recompute the levels of stored periods using this loader's catalog.

        Only the fact tables are read, so this works after staging is cleared. The original ratings are not rewritten.
        """
        target_periods = (
            self.periods()
            if periods is None
            else sorted(set(periods) & set(self.periods()))
        )
        journal = self.store.changes()
        changes = [
            journal.get(period, PeriodChange(RESCORE, period))
            for period in target_periods
        ]
        if any(change.action != RESCORE and not change.finished for change in changes):
            raise RuntimeError("a load is unfinished; resume it before rescoring")
        if not changes:
            return
        if "origin" not in self.store.tables[BEHAVIOUR].schema:
            raise UnsuitableTable(
                "this behaviour fact does not tell computed rows from rated ones; use a backfill"
            )
        with self.store.changing(
            [change._replace(action=RESCORE) for change in changes]
        ):
            for catalog, group_changes in self._by_collation(changes):
                group_periods = [change.fk_fecha for change in group_changes]
                rated_df = (
                    self.store.tables[BEHAVIOUR]
                    .read(group_periods)
                    .where(F.col("origin") == RATED)
                )
                self._store_levels(
                    KeyedRatings.from_facts(
                        self.store.read(CAPABILITY, group_periods), rated_df, catalog
                    ).scores()
                )

    def resume(self) -> list[PeriodChange]:
        """Replay every unfinished change in the journal, and return those changes."""
        unfinished = [
            change for change in self.store.changes().values() if not change.finished
        ]
        loads = [change for change in unfinished if change.action == LOAD]
        period_by_load_id = {
            load.id_carga: load.fk_fecha
            for load in self.staging.only(c.id_carga for c in loads).validate()
        }
        for change in loads:
            if period_by_load_id.get(change.id_carga) != change.fk_fecha:
                raise RuntimeError(
                    f"load {change.id_carga} is no longer staged as period {change.fk_fecha}"
                )
        for catalog, group_changes in self._by_collation(loads):
            Loader(self.staging, catalog, self.store).publish(group_changes)
        self.rescore(
            change.fk_fecha for change in unfinished if change.action == RESCORE
        )
        self.store.withdraw(
            change.fk_fecha for change in unfinished if change.action == WITHDRAW
        )
        return unfinished

    def periods(self) -> list[int]:
        """Return the stored periods in ascending order."""
        return self.store.periods()

    def _by_collation(
        self, changes: Iterable[PeriodChange]
    ) -> list[tuple[Catalog, list[PeriodChange]]]:
        """Group changes by collation (default: this catalog's), pairing each group with a catalog that uses it."""
        groups = defaultdict(list)
        for change in changes:
            groups[change.collation or self.catalog.collation].append(change)
        return [
            (self.catalog.under(collation), group_changes)
            for collation, group_changes in groups.items()
        ]

    @scoped
    def _store_levels(
        self,
        scores_df: DataFrame,
        rated_dfs: Sequence[DataFrame] = (),
        periods_to_clear: Sequence[int] = (),
    ) -> None:
        """Materialize the scores once, then write the overall fact, the computed behaviour rows and any ``rated_dfs``."""
        # Rebalance by period: each scoring task holds rows from every period and would otherwise write a file for each.
        scores_df = materialize(
            (
                scores_df
                if len(periods_to_clear) == 1
                else scores_df.hint("rebalance", "fk_fecha")
            ),
            "scores",
        )
        computed_df = build_domain_rows(scores_df).withColumn("origin", F.lit(COMPUTED))
        run_concurrently(
            self.store.spark,
            lambda: self.store.replace(
                BEHAVIOUR, union_by_name([*rated_dfs, computed_df]), periods_to_clear
            ),
            lambda: self.store.replace(
                OVERALL, to_result_rows(scores_df, "overall_level"), periods_to_clear
            ),
        )


def restore_before_last_load(loader: Loader) -> int | None:
    """Backfill the fact tables to their state before the latest accepted load, and return that load's id."""
    (last_load_id,) = (
        loader.staging.verdicts()
        .where(F.col("verdict") == ACCEPTED)
        .agg(F.max("id_carga"))
        .first()
    )
    if last_load_id is not None:
        loader.backfill(before=last_load_id)
    return last_load_id


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest accepted load on top of the earlier ones, and return all rows of the three fact tables."""
    loader = Loader.open(spark, data_dir)
    loader.load(restore_before_last_load(loader))
    return loader.store.read_all()


def warehouse_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three fact tables from the full staging history, and return the stored overall fact table."""
    loader = Loader.open(spark, data_dir)
    loader.backfill()
    return loader.store.read(OVERALL)


def warehouse_delete_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill, withdraw the oldest period, and return before and after row counts per fact table and period."""
    loader = Loader.open(spark, data_dir)
    loader.backfill()
    before_df = materialize(loader.store.census("rows_before"), "counts")
    loader.withdraw(min(loader.periods(), default=None))
    loader.store.expire()
    return before_df.join(
        loader.store.census("rows_after"), ["fact", "fk_fecha"], "left"
    ).fillna({"rows_after": 0})
