"""Storage for the three fact tables, with a journal that tracks whether they are consistent with each other."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgrade.operators.joins import union_by_name
from skillgrade.schemas import (
    BEHAVIOUR_FACT_SCHEMA,
    CAPABILITY_FACT_SCHEMA,
    ASSESSMENT_KEY_COLUMNS,
    OVERALL_FACT_SCHEMA,
)
from skillgrade.sources.catalog_tables import CatalogTable
from skillgrade.sources.metastore import get_view_location
from skillgrade.sources.published import PublishedTable
from skillgrade.sources.state import VersionedJsonStore
from skillgrade.sources.tables import DATABASE_PREFIX, read_named_table

CAPABILITY = "capacidad"
BEHAVIOUR = "comportamiento"
OVERALL = "expertise"
FACT_SCHEMAS = {
    CAPABILITY: CAPABILITY_FACT_SCHEMA,
    BEHAVIOUR: BEHAVIOUR_FACT_SCHEMA,
    OVERALL: OVERALL_FACT_SCHEMA,
}

# The behaviour fact stores submitted ratings and computed domain rows in separate partitions, since they
# can look identical. This lets a rescore overwrite only the computed rows.
RATED, COMPUTED = "rated", "computed"

LOAD = "load"
WITHDRAW = "withdraw"
RESCORE = "rescore"


class CopiesRemain(RuntimeError):
    """Raised when rows that must be purged remain in ``folders`` written by an earlier run."""

    def __init__(self, folders: Sequence[str]):
        super().__init__(
            f"{len(folders)} folders of earlier runs still hold rows that are no longer in force"
        )
        self.folders = folders


class PeriodChange(NamedTuple):
    """Journal entry for a period: its latest action, the resulting load ID and the highest request ID processed.

    ``collation`` is the collation used to compare names in that load.
    """

    action: str
    fk_fecha: int | None
    id_carga: int | None = None
    id_solicitud: int | None = None
    finished: bool = False
    collation: str | None = None


FactTable = PublishedTable | CatalogTable


def _open_published_fact(spark: SparkSession, fact: str, path: str) -> PublishedTable:
    subpartition_schema = {"origin": "string"} if fact == BEHAVIOUR else {}
    return PublishedTable(
        spark,
        path,
        {**FACT_SCHEMAS[fact], **subpartition_schema},
        ["fk_fecha", *subpartition_schema],
    )


class FactStore:
    """The ``f_resultado_<fact>`` tables under one directory, each of which can be overwritten by period.

    ``refusals`` records the reason for each load that the last backfill rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        tables: Mapping[str, FactTable] | None = None,
    ):
        self.spark = spark
        self.path = path
        self._journal = VersionedJsonStore(spark, f"{path}/_journal")
        self.refusals = PublishedTable(
            spark, f"{path}/refused_loads", {"id_carga": "bigint", "verdict": "string"}
        )
        self.tables = tables or {
            fact: _open_published_fact(spark, fact, f"{path}/f_resultado_{fact}")
            for fact in FACT_SCHEMAS
        }

    @classmethod
    def named(cls, spark: SparkSession, table_names: Mapping[str, str]) -> "FactStore":
        """Open the fact tables registered in the Spark catalog under the given names.

        Each is either a view published by a store or a regular table partitioned by ``fk_fecha``.
        For regular tables, the journal is stored in a hidden directory under the capability fact's location.
        """
        tables = {}
        for fact, table_name in table_names.items():
            read_named_table(spark, table_name, FACT_SCHEMAS[fact])
            location = get_view_location(spark, table_name)
            tables[fact] = (
                _open_published_fact(spark, fact, location)
                if location
                else CatalogTable(spark, table_name, FACT_SCHEMAS[fact], "fk_fecha")
            )
        capability_table = tables[CAPABILITY]
        path = (
            capability_table.uri.rpartition("/")[0]
            if isinstance(capability_table, PublishedTable)
            else f"{capability_table.uri}/_loader"
        )
        return cls(spark, path, tables)

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "FactStore":
        """Open the store in a directory or, for ``db:<database>``, that database's ``f_resultado_<fact>`` tables."""
        if not location.startswith(DATABASE_PREFIX):
            return cls(spark, location)
        return cls.named(
            spark,
            {
                fact: f"{location.removeprefix(DATABASE_PREFIX)}.f_resultado_{fact}"
                for fact in FACT_SCHEMAS
            },
        )

    def read(self, fact: str, periods: Iterable[int | None] | None = None) -> DataFrame:
        return self.tables[fact].read(periods).drop("origin")

    def read_all(self) -> DataFrame:
        """Return the union of all three tables, with a ``fact`` column identifying the source table."""
        facts_df = union_by_name(
            self.read(fact).withColumn("fact", F.lit(fact)) for fact in FACT_SCHEMAS
        )
        detail_columns = (
            "fk_capacidad",
            "fk_comportamiento",
            "n_nivel",
            "nivel",
            "flag_conocimiento",
            "comentario",
        )
        return facts_df.select(
            "fact", "fk_fecha", *ASSESSMENT_KEY_COLUMNS, *detail_columns
        )

    def census(self, count_column: str) -> DataFrame:
        """Return the row count per fact and period in ``count_column``."""
        return (
            self.read_all()
            .groupBy("fact", "fk_fecha")
            .agg(F.count("*").alias(count_column))
        )

    def periods(self) -> list[int]:
        """Return the non-null periods present in any fact table, in ascending order."""
        return sorted(self._held() - {None})

    def withdraw(self, periods: Iterable[int | None]) -> None:
        """Remove periods from all three fact tables, ignoring absent ones. None selects rows with a null period."""
        unfinished_periods = {
            period for period, change in self.changes().items() if not change.finished
        }
        if target_periods := (self._held() | unfinished_periods).intersection(periods):
            with self.changing(
                [PeriodChange(WITHDRAW, period) for period in target_periods]
            ):
                for table in self.tables.values():
                    table.withdraw(target_periods)

    def replace(
        self, fact: str, df: DataFrame, periods: Iterable[int | None] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, and clear any other existing data for ``periods``."""
        self.tables[fact].replace(df, clearing=periods)

    def serve_as(self, prefix: str) -> None:
        """Publish the fact tables as SQL views named ``<prefix>_<fact>``, which later writes keep up to date."""
        for fact, table in self.tables.items():
            table.serve_as(f"{prefix}_{fact}")

    def expire(self) -> list[str]:
        """Delete the superseded directories written by this run, and return those left by earlier runs."""
        return [folder for table in self.tables.values() for folder in table.expire()]

    def changes(self) -> dict[int | None, PeriodChange]:
        """Return the latest change for each period. An unfinished change may have left the tables inconsistent."""
        return {
            entry["fk_fecha"]: PeriodChange(**entry)
            for entry in self._journal.read().values()
        }

    @contextmanager
    def changing(self, changes: Sequence[PeriodChange]) -> Iterator[None]:
        """Record the changes as started, then as finished if the block exits without an error.

        A change with no request ID inherits its period's highest one, so a late-arriving request cannot undo it.
        """
        last_request_ids = {
            period: change.id_solicitud for period, change in self.changes().items()
        }
        changes = [
            (
                change._replace(id_solicitud=last_request_ids.get(change.fk_fecha))
                if change.id_solicitud is None
                else change
            )
            for change in changes
        ]
        self._record(changes, finished=False)
        yield
        self._record(changes, finished=True)

    def _held(self) -> set[int | None]:
        return set().union(*(table.values() for table in self.tables.values()))

    def _record(self, changes: Sequence[PeriodChange], finished: bool) -> None:
        self._journal.update(
            {
                str(change.fk_fecha): change._replace(finished=finished)._asdict()
                for change in changes
            }
        )
