"""Read workspace tables as of a specific commit."""

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number

from entiloom.store import clustering
from entiloom.store.clustering import Cells
from entiloom.store.tables import Table


@dataclass(frozen=True)
class Part:
    """One Parquet directory of a table. All its rows have the column values in ``labels``.

    The row count ``rows`` is unknown for imported files. ``bucket_bits`` is set only for clustered parts.
    """

    path: str
    labels: Mapping[str, str] = field(default_factory=dict)
    is_upsert: bool = False
    rows: int | None = None
    bucket_bits: int | None = None


@dataclass(frozen=True)
class Snapshot:
    """The tables as of one commit, along with the job metadata (``marks``) committed with them."""

    spark: SparkSession
    version: int = 0
    parts: Mapping[str, Sequence[Part]] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)
    cells: Cells | None = None

    def read(
        self,
        table: Table,
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
        **filters: str | None,
    ) -> DataFrame:
        """Read a table, with optional equality filters such as ``batch_id=...``.

        Parts whose labels conflict with a filter are pruned. ``prefilter`` runs before upserts are
        applied, so it must keep or drop all versions of a row together.
        """
        filters = {
            column: value for column, value in filters.items() if value is not None
        }
        pruned = self
        for column, value in filters.items():
            pruned = pruned.covering(column, [value])
        parts = pruned.parts.get(table.name, ())
        df = prefilter(
            self._scan(table, [part for part in parts if not part.is_upsert])
        )
        upserts = [self._scan(table, [part]) for part in parts if part.is_upsert]
        if upserts:
            numbered_dfs = (
                upsert.withColumn("upsert_no", lit(index))
                for index, upsert in enumerate(upserts)
            )
            all_upserts_df = prefilter(reduce(DataFrame.union, numbered_dfs))
            latest_df = (
                _latest_per_key(all_upserts_df, table.key)
                if len(upserts) > 1
                else all_upserts_df
            )
            df = latest_df.drop("upsert_no").unionByName(
                df.join(all_upserts_df, list(table.key), "left_anti")
            )
        for column, value in filters.items():
            df = df.filter(col(column) == value)
        return df

    def versions(self, table: Table) -> DataFrame:
        """Read all row versions, including superseded ones. Cheaper than ``read`` if duplicates are acceptable."""
        return self._scan(table, self.parts.get(table.name, ()))

    def covering(self, column: str, values: Collection[str]) -> "Snapshot":
        """Return a snapshot without the parts that have a ``column`` label outside ``values``."""

        def may_match(part: Part) -> bool:
            return column not in part.labels or part.labels[column] in values

        matching_parts = {
            name: list(filter(may_match, parts)) for name, parts in self.parts.items()
        }
        return replace(self, parts=matching_parts)

    def around(self, table: Table, keys_df: DataFrame, row_count: int) -> "Snapshot":
        """Return a snapshot of one clustered table, with best-effort pruning to the keys in ``keys_df``."""
        parts = self.parts.get(table.name, ())
        if any(
            part.bucket_bits is not None
            and clustering.can_skip(row_count, part.bucket_bits)
            for part in parts
        ):
            return replace(
                self.only(table, parts),
                cells=Cells.of(keys_df, table.cluster_by, row_count),
            )
        return self.only(table, parts)

    def only(self, table: Table, parts: Sequence[Part]) -> "Snapshot":
        """Return a snapshot containing only the given parts of a table."""
        return replace(self, parts={table.name: parts})

    def by_labels(self, table: Table) -> Iterator["Snapshot"]:
        """Group the table's parts by their labels and return one snapshot per group."""
        groups: dict[frozenset, list[Part]] = {}
        for part in self.parts.get(table.name, ()):
            groups.setdefault(frozenset(part.labels.items()), []).append(part)
        return (self.only(table, parts) for parts in groups.values())

    def labels(self, table: Table, column: str) -> set[str]:
        """Return the distinct values of the ``column`` label across the table's parts."""
        return {
            p.labels[column]
            for p in self.parts.get(table.name, ())
            if column in p.labels
        }

    def _scan(self, table: Table, parts: Sequence[Part]) -> DataFrame:
        scans = [
            table.scan(self.spark, paths)
            for paths in [[p.path for p in parts if p.bucket_bits is None]]
            if paths
        ]
        # Parts with bucket subdirectories must be read separately.
        single_bucket_parts = [part for part in parts if part.bucket_bits == 0]
        for group in filter(
            None, [single_bucket_parts, *([part] for part in parts if part.bucket_bits)]
        ):
            df = self.spark.read.schema(
                f"{table.schema}, {clustering.CLUSTERING_SCHEMA}"
            ).parquet(*(p.path for p in group))
            scans.append(
                (
                    self.cells.narrow(df, group[0].bucket_bits) if self.cells else df
                ).select(*table.columns)
            )
        return reduce(DataFrame.union, scans or [table.scan(self.spark, [])])


def _latest_per_key(upserts_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*key_columns).orderBy(desc("upsert_no"))
    return (
        upserts_df.withColumn("age", row_number().over(window))
        .filter("age = 1")
        .drop("age")
    )
