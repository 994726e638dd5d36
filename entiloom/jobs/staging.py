"""Write mapped rows to the staging table and read them back.

A staged row is *pending* until a promotion or drain records its outcome. It is then *loaded*, or
*rejected* if it has a ``last_error``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from entiloom.store.scratch import WriteResult
from entiloom.store.snapshot import Snapshot
from entiloom.store.tables import DEAD_LETTERS, OUTCOMES, REQUIRED_FIELDS, STAGING
from entiloom.store.workspace import Transaction


def stage(
    transaction: Transaction, mapped_df: DataFrame, labels: Mapping[str, str | None]
) -> WriteResult:
    """Write mapped rows to staging and failed rows to the dead-letter table, in a single pass.

    ``mapped_df`` comes from ``apply_mapping`` and is tagged with feed, batch, partition and mode.
    """
    has_error = col("reason").isNotNull()
    now = lit(transaction.now)
    routed_df = mapped_df.withColumns(
        {
            "target": when(has_error, DEAD_LETTERS.name).otherwise(STAGING.name),
            "staging_id": when(
                ~has_error, transaction.fresh_ids(STAGING, labels["feed_name"])
            ),
            "ingested_at": now,
            "rejection_id": when(
                has_error, transaction.fresh_ids(DEAD_LETTERS, labels["feed_name"])
            ),
            "rejected_at": now,
        }
    )
    return transaction.append_split([STAGING, DEAD_LETTERS], routed_df, labels)


def get_pending_rows(
    snapshot: Snapshot,
    mode: str | None = None,
    feed_name: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Return unprocessed staging rows, optionally filtered by mode, feed or batch."""
    staging_df = snapshot.read(
        STAGING, mode=mode, feed_name=feed_name, batch_id=batch_id
    )
    outcomes = snapshot.read(OUTCOMES, feed_name=feed_name, batch_id=batch_id)
    return staging_df.filter("promoted_at IS NULL").join(
        outcomes, "staging_id", "left_anti"
    )


def staging_rows(
    snapshot: Snapshot, feed_name: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Return staging rows joined with their recorded ``promoted_at``, ``last_error`` and ``outcome``."""
    staging_df = snapshot.read(STAGING, feed_name=feed_name, batch_id=batch_id)
    outcomes = snapshot.read(
        OUTCOMES, feed_name=feed_name, batch_id=batch_id
    ).selectExpr(
        "staging_id",
        "outcome",
        "promoted_at AS stamped_at",
        "last_error AS stamped_error",
    )
    status_cols = {
        "promoted_at": coalesce("stamped_at", "promoted_at"),
        "last_error": expr("if(outcome IS NULL, last_error, stamped_error)"),
    }
    return (
        staging_df.join(outcomes, "staging_id", "left")
        .withColumns(status_cols)
        .drop("stamped_at", "stamped_error")
    )


def first_empty_field(prefix: str = "") -> Column:
    """Return the name of the first null or empty required field; whitespace does not count as empty."""
    cases = (
        f"WHEN coalesce({prefix}{name}, '') = '' THEN '{name}'"
        for name in REQUIRED_FIELDS
    )
    return expr(f"CASE {' '.join(cases)} END")
