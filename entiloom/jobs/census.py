"""Collect statistics on a staging batch to limit reads and writes to the relevant parts of the store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl

from entiloom.jobs.parallel import run_in_parallel
from entiloom.operators.sizing import bloom_prefilter
from entiloom.store.snapshot import Snapshot
from entiloom.store.tables import ENTITIES, IDENTITY
from entiloom.store.workspace import Transaction

# A batch with more subtypes than this is treated as containing every subtype.
MAX_SUBTYPES = 100


@dataclass(frozen=True)
class Census:
    """A batch of staging ``rows`` with its row ``count`` and ``subtypes`` (``None`` if there are too many).

    A new entity's id is the ``staging_id`` of the row that creates it plus ``id_shift``.
    """

    rows: DataFrame
    count: int
    subtypes: list[str] | None
    id_shift: int

    @classmethod
    def take(cls, transaction: Transaction, staging_df: DataFrame) -> "Census":
        """Count the rows, claim their subtypes in the entities table, and reserve ids for new entities."""
        aggregates = F.count("*"), F.min("staging_id"), F.max("staging_id")
        stats, _ = run_in_parallel(
            transaction.before.spark,
            lambda: staging_df.groupBy(nvl("subtype", lit("")))
            .agg(*aggregates)
            .take(MAX_SUBTYPES + 1),
            lambda: transaction.next_id(ENTITIES),
        )
        if not stats:
            return cls(staging_df, 0, [], 0)
        subtypes = [row[0] for row in stats]
        if len(stats) > MAX_SUBTYPES:
            subtypes, stats = None, staging_df.agg(lit(None), *aggregates).collect()
        _, counts, min_ids, max_ids = zip(*stats)
        transaction.claim(ENTITIES, subtypes)
        first_id = transaction.reserve_ids(ENTITIES, max(max_ids) - min(min_ids) + 1)
        return cls(staging_df, sum(counts), subtypes, first_id - min(min_ids))

    @property
    def labels(self) -> dict[str, str]:
        """Labels shared by all entities that the batch writes. Rows without a subtype write no entities."""
        non_empty_subtypes = [subtype for subtype in self.subtypes or () if subtype]
        return (
            {"subtype": non_empty_subtypes[0]} if len(non_empty_subtypes) == 1 else {}
        )

    def nearby(self, snapshot: Snapshot) -> Snapshot:
        """Prune the directories, buckets and pages that cannot contain the batch's identity keys."""
        if self.subtypes is not None:
            snapshot = snapshot.covering("subtype", self.subtypes)
        return snapshot.around(ENTITIES, self.rows, self.count)

    def thinned(self, entities_df: DataFrame) -> DataFrame:
        """Prefilter entities before any shuffle, keeping all that match the batch and possibly false positives."""
        if self.subtypes is not None:
            entities_df = entities_df.filter(col("subtype").isin(self.subtypes))
        return bloom_prefilter(entities_df, self.rows, IDENTITY, self.count)
