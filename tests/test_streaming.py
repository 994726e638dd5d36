"""Tests that streaming results are unaffected by micro-batch boundaries, crashes and restarts."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from entiloom.feeds.customer_mapping import map_customers
from entiloom.feeds.tables import CUSTOMER_CHANGES, CUSTOMERS, ORDERS
from entiloom.functions.documents import canonicalize
from entiloom.jobs.drain import drain
from entiloom.queries.exports import create_trial_workspace
from entiloom.queries.statements import read_statements
from entiloom.store.files import Folder
from entiloom.store.tables import CHANGE_LOG, DEAD_LETTERS, ENTITIES, OUTCOMES, STAGING
from entiloom.streaming.sink import table_stream
from entiloom.streaming.sync import STREAM_RULES, drain_continuously, sync_continuously
from tests.support import model
from tests.support.compare import assert_rows_equal, collect_tuples

STATEMENTS = read_statements()


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that feeds batches to a stream, restarting it after each. The second crashes just after commit."""
    original_publish = Folder.publish_text

    def publish_and_crash(folder, name, text):
        published = original_publish(folder, name, text)
        if name.startswith("commits/"):
            raise OSError("crashed before Spark noted its progress")
        return published

    def deliver_batches(table, batches, start_query):
        input_dir = str(tmp_path / "inbox")
        for batch_index, batch_df in enumerate(batches):
            batch_df.write.parquet(input_dir, "append")
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="crashed"
                ):
                    patch.setattr(Folder, "publish_text", publish_and_crash)
                    start_query(
                        table_stream(spark, table, input_dir)
                    ).awaitTermination()
            start_query(table_stream(spark, table, input_dir)).awaitTermination()

    return deliver_batches


def split_into_random_batches(df):
    return df.randomSplit([1.0, 1.0, 1.0], seed=1)


def test_streaming_drain_matches_batch_drain(spark, awkward_folder, deliver):
    stream_workspace = create_trial_workspace(spark, awkward_folder, ENTITIES)
    staging_df = STAGING.load(spark, awkward_folder)
    batches = [
        staging_df.filter(col("staging_id").between(low, low + 3_499))
        for low in (-500, 3_000, 6_500)
    ]
    batches_with_duplicates = [
        batches[0],
        batches[1].union(batches[1]),
        batches[2].union(batches[0]),
    ]
    deliver(
        STAGING,
        batches_with_duplicates,
        lambda stream_df: drain_continuously(stream_workspace, stream_df),
    )
    assert stream_workspace.read(OUTCOMES).isEmpty()

    batch_workspace = create_trial_workspace(spark, awkward_folder, ENTITIES, STAGING)
    drain(batch_workspace, rules=STREAM_RULES)
    for table in (ENTITIES, CHANGE_LOG, DEAD_LETTERS):
        id_cols = (table.id_column, "subject_id")
        assert_rows_equal(
            stream_workspace.read(table).drop(*id_cols),
            collect_tuples(batch_workspace.read(table).drop(*id_cols)),
        )


def test_late_and_duplicate_changes_do_not_overwrite_newer_changes(
    spark, awkward_folder, deliver
):
    workspace = create_trial_workspace(spark, awkward_folder, ENTITIES)

    def start_query(stream_df):
        return sync_continuously(
            workspace, "customers", stream_df, map_customers, "feed_offset"
        )

    changes = model.table(awkward_folder, "customer_feed")
    entities_by_key = model.read_entities_by_key(awkward_folder)
    valid_changes = [
        row for row in changes if row["c_custkey"] and not model.failed_field(row)
    ]
    for row in valid_changes:
        entity = entities_by_key.setdefault(
            ("customer", row["c_name"]), {"context": None}
        )
        entity["context"] = model.deep_merge(
            entity["context"], model.build_connector_context(row)
        )

    changes_df = CUSTOMER_CHANGES.load(spark, awkward_folder)
    deliver(CUSTOMER_CHANGES, split_into_random_batches(changes_df), start_query)
    assert workspace.read(DEAD_LETTERS).count() == len(changes) - len(valid_changes)
    change_log_count = workspace.read(CHANGE_LOG).count()
    deliver(CUSTOMER_CHANGES, [changes_df], start_query)
    assert workspace.read(CHANGE_LOG).count() == change_log_count
    expected = [
        (*identity, model.canonical(entity["context"]))
        for identity, entity in entities_by_key.items()
    ]
    assert_rows_equal(
        workspace.read(ENTITIES).select(
            "subtype", "canonical_name", canonicalize("context")
        ),
        expected,
    )
