"""Run the loader between databases, resolving every table by name in the Spark catalog."""

from dataclasses import asdict, dataclass, fields

from pyspark.sql import SparkSession

from skillgrade.functions.text import DEFAULT_COLLATION
from skillgrade.plans.loader import Loader
from skillgrade.schemas import INPUT_SCHEMAS
from skillgrade.scoring.catalog import Catalog
from skillgrade.scoring.staging import LoadValidationResult, Staging
from skillgrade.sources.facts import FACT_SCHEMAS, FactStore
from skillgrade.sources.tables import read_named_table


@dataclass(frozen=True)
class TableNames:
    """The qualified name of each table that a load reads or writes."""

    resultado_capacidad: str
    resultado_comportamiento: str
    f_capacidad_categoria: str
    d_chapter: str
    d_capacidad: str
    d_comportamiento: str
    f_resultado_capacidad: str
    f_resultado_comportamiento: str
    f_resultado_expertise: str

    @classmethod
    def in_databases(
        cls, staging: str, warehouse: str, **overrides: str
    ) -> "TableNames":
        """Return the default table names in the staging and warehouse databases, with any ``overrides`` applied."""
        tables = (field.name for field in fields(cls))
        defaults = {
            table: f"{staging if table.startswith('resultado_') else warehouse}.{table}"
            for table in tables
        }
        return cls(**defaults | overrides)


def create_named_table_loader(
    spark: SparkSession, table_names: TableNames, collation: str = DEFAULT_COLLATION
) -> Loader:
    """Create a loader over the current state of the named tables, including changes made by other sessions.

    Raises ``MissingTable``, ``MissingColumns`` or ``UnsuitableTable`` before anything is written.
    """
    qualified_names = asdict(table_names)
    input_dfs = [
        read_named_table(spark, name, INPUT_SCHEMAS[table])
        for table, name in qualified_names.items()
        if table in INPUT_SCHEMAS
    ]
    store = FactStore.named(
        spark, {fact: qualified_names[f"f_resultado_{fact}"] for fact in FACT_SCHEMAS}
    )
    return Loader(
        Staging(*input_dfs[:2]), Catalog.of(*input_dfs[2:]).under(collation), store
    )


def load_into_named_tables(
    spark: SparkSession,
    load_id: int | None,
    table_names: TableNames,
    collation: str = DEFAULT_COLLATION,
) -> LoadValidationResult | None:
    """Validate and score one staged load, and overwrite its period in the three named fact tables."""
    return create_named_table_loader(spark, table_names, collation).load(load_id)
