"""Scratch tables in the cluster's shared checkpoint directory.

Scratch tables survive executor loss. Each is scoped to the innermost ``scratch`` block or ``scoped`` function, and
is deleted when that scope exits. If the scope's result still reads the table, ownership moves to the parent scope
instead. Tables outside any scope are retained, like Spark's own checkpoints.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import fields, is_dataclass
from functools import wraps
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from skillgrade.session import enable_concurrent_writers
from skillgrade.sources.state import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Scratch:
    """Tracks the tables that ``materialize`` created in one scope, keyed by their unique directory names."""

    def __init__(self, parent: "Scratch | None" = None):
        self._outer = parent
        self._tables: dict[str, Folder] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def add(self, root: Folder, name: str) -> None:
        self._tables[name] = root

    def keep[Result](self, result: Result) -> Result:
        """Retain the tables read by ``result`` (a DataFrame, or a tuple or dataclass of them) beyond this scope."""
        for name in self._read_by(result):
            root = self._tables.pop(name)
            if self._outer:
                self._outer.add(root, name)
        return result

    def sweep(self, *retained_dfs: DataFrame) -> None:
        """Delete this scope's tables immediately, except those read by ``retained_dfs``."""
        for name in set(self._tables) - self._read_by(retained_dfs):
            self._tables.pop(name).remove(name)

    def _read_by(self, result: Any) -> set[str]:
        dfs = _iter_dataframes(result) if self._tables else ()
        return {file.split("/")[-2] for df in dfs for file in df.inputFiles()} & set(
            self._tables
        )


_CURRENT_SCRATCH: ContextVar[Scratch | None] = ContextVar("step", default=None)
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _iter_dataframes(value: Any) -> Iterator[DataFrame]:
    if isinstance(value, DataFrame):
        yield value
    elif isinstance(value, tuple | list):
        for item in value:
            yield from _iter_dataframes(item)
    elif is_dataclass(value):
        yield from _iter_dataframes(
            [getattr(value, field.name) for field in fields(value)]
        )


@contextmanager
def scratch() -> Iterator[Scratch]:
    """Open a scope whose scratch tables are deleted on exit, even on failure, unless retained with ``keep``."""
    scope = Scratch(_CURRENT_SCRATCH.get())
    token = _CURRENT_SCRATCH.set(scope)
    try:
        yield scope
    finally:
        _CURRENT_SCRATCH.reset(token)
        scope.sweep()


def scoped[**Arguments, Result](
    job: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate a function to clean up its scratch tables, except those that its result reads."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        with scratch() as scope:
            return scope.keep(job(*args, **kwargs))

    return wrapper


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skillgrade-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for persistent output."""
    return f"{_get_shared_root(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def new_scratch_table_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for an unpartitioned scratch table and register it with the current scope."""
    path = new_output_path(spark, prefix)
    if scope := _CURRENT_SCRATCH.get():
        scope.add(*_split_path(spark, path))
    return path


def _split_path(spark: SparkSession, path: str) -> tuple[Folder, str]:
    root, _, name = path.rpartition("/")
    return Folder(spark, root), name


def save(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` as a new Parquet table and return a DataFrame that reads it back."""
    if partition_by:
        enable_concurrent_writers(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once and truncate its lineage by writing it to the shared directory."""
    path = new_scratch_table_path(df.sparkSession, prefix)
    materialized_df = save(df, path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def drop_materialized(materialized_df: DataFrame) -> None:
    """Delete a table returned by ``materialize`` in this run before its scope exits. It must no longer be in use."""
    root, name = _split_path(
        materialized_df.sparkSession, _MATERIALIZED_PATHS.pop(materialized_df)
    )
    root.remove(name)


def materialize_with_metrics(
    df: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and also return the table-level aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, prefix), observation.get
