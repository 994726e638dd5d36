"""Intermediate results, materialized on shared storage to survive executor loss."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from entiloom.store.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[Folder]] = ContextVar("made_in_block")


@dataclass(frozen=True)
class WriteResult:
    """The output directory, row count and observed metrics of a completed write."""

    spark: SparkSession
    path: str
    schema: StructType
    count: int
    measures: Mapping[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        """The written rows, read back from the output directory."""
        return self.spark.read.schema(self.schema).parquet(self.path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that unset, and then gets the machine's temporary folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = f"file://{tempfile.gettempdir()}"
    return f"{root.rstrip('/')}/entiloom/{label}-{uuid4().hex}"


def write_rows(
    df: DataFrame,
    path: str,
    measures: Mapping[str, Column] | None = None,
    partition_by: str | None = None,
    compression: str | None = None,
    rows_per_page: int | None = None,
) -> WriteResult:
    """Write ``df`` to a new Parquet directory, computing the row count and ``measures`` in the same pass."""
    observation = Observation()
    aggregates = [column.alias(name) for name, column in (measures or {}).items()]
    observed_df = df.observe(observation, expr("count(1) AS row_count"), *aggregates)
    options = {"parquet.page.row.count.limit": rows_per_page} if rows_per_page else {}
    observed_df.write.options(**options).parquet(
        path, partitionBy=partition_by, compression=compression
    )
    metrics = observation.get
    return WriteResult(df.sparkSession, path, df.schema, metrics["row_count"], metrics)


def materialize(
    df: DataFrame, label: str, compression: str | None = None, **measures: Column
) -> WriteResult:
    """Write ``df`` to scratch storage to truncate its lineage and keep its values stable across reads."""
    folder = Folder(df.sparkSession, scratch_path(df.sparkSession, label))
    result = write_rows(df, folder.path, measures, compression=compression)
    _scoped_folders.get([]).append(folder)
    return result


@contextmanager
def discarding_scratch() -> Iterator[None]:
    """On exit, delete the directories that :func:`materialize` created within this context.

    Intended for jobs that commit all their results. Outside this context the directories are
    retained, because a returned DataFrame may still read from them.
    """
    created_folders: list[Folder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.system.delete(folder.location, True)
