"""Tests for the side effects and idempotency of jobs that run on an existing staging table."""

import json
from collections import Counter
from datetime import timedelta

import pytest
from entiloom.feeds.feed import MergeRules
from entiloom.jobs import drain as draining
from entiloom.jobs import retention, run_records
from entiloom.jobs.dead_letters import restage_rejected
from entiloom.jobs.drain import Tally, drain
from entiloom.jobs.export import export_requests
from entiloom.jobs.promote import PromotionStats, promote
from entiloom.jobs.staging import get_pending_rows, staging_rows
from entiloom.queries.exports import create_trial_workspace
from entiloom.reports.runs import latest_watermarks
from entiloom.store.tables import (
    CHANGE_LOG,
    CONTEXT_FIELDS,
    DEAD_LETTERS,
    ENTITIES,
    OUTCOMES,
    RUNS,
    STAGING,
)
from tests.support import model
from tests.support.compare import assert_rows_equal, collect_dicts, collect_tuples


@pytest.fixture
def stocked(spark, awkward_folder):
    return create_trial_workspace(
        spark, awkward_folder, STAGING, ENTITIES, RUNS, CHANGE_LOG, DEAD_LETTERS
    )


def read_promotion_status(workspace):
    rows = collect_tuples(
        staging_rows(workspace.snapshot()).select(
            "staging_id", "promoted_at", "last_error"
        )
    )
    return {staging_id: status for staging_id, *status in rows}


def assert_ids_are_unique(workspace):
    for table in (ENTITIES, CHANGE_LOG, DEAD_LETTERS, STAGING):
        ids = [
            row[0] for row in workspace.read(table).select(table.id_column).collect()
        ]
        assert len(set(ids) - {None}) == len(ids), table.name


def test_promote_marks_only_pending_initial_rows_and_is_idempotent(
    stocked, awkward_folder
):
    status_before = read_promotion_status(stocked)
    existing_entities = collect_tuples(stocked.read(ENTITIES))
    stats = promote(stocked)
    updated_ids = {
        staging_id
        for staging_id, status in read_promotion_status(stocked).items()
        if status != status_before[staging_id]
    }
    assert updated_ids <= {
        row["staging_id"] for row in model.read_pending_rows(awkward_folder, "initial")
    }
    assert len(updated_ids) == stats.inserted + stats.skipped + stats.rejected
    assert_rows_equal(
        stocked.read(ENTITIES).filter("staging_id IS NULL"), existing_entities
    )
    assert promote(stocked) == PromotionStats()
    assert stocked.read(ENTITIES).count() == len(existing_entities) + stats.inserted
    assert_ids_are_unique(stocked)


def test_drain_writes_promotion_status_change_log_and_dead_letters(
    spark, stocked, awkward_folder, eager_splitting
):
    schema = model.table(awkward_folder, "context_fields")
    expected_rows = model.drain(
        model.read_pending_rows(awkward_folder, "incremental"),
        model.read_entities_by_key(awkward_folder),
        schema=schema,
    )
    stats = drain(
        stocked,
        rules=MergeRules(context_fields=CONTEXT_FIELDS.load(spark, awkward_folder)),
    )
    assert stats == Tally(**Counter(row["outcome"] for row in expected_rows))

    status_after = read_promotion_status(stocked)
    for row in expected_rows:
        promoted_at, last_error = status_after[row["staging_id"]]
        assert promoted_at == model.NOW and (last_error is not None) == (
            row["outcome"] == "rejected"
        )
    dead_letters = collect_dicts(
        stocked.read(DEAD_LETTERS).filter("failed_field IS NOT NULL")
    )
    assert sorted(
        model.canonical(model.parse_json(dead_letter["source_payload"]))
        for dead_letter in dead_letters
    ) == sorted(
        model.canonical(
            {name: row[name] for name in model.REQUIRED_FIELDS}
            | {"context": model.parse_json(row["context"])}
        )
        for row in expected_rows
        if row["outcome"] == "rejected"
    )
    identities_by_id = {
        entity["object_id"]: model.identity(entity)
        for entity in collect_dicts(stocked.read(ENTITIES))
    }
    for entry in collect_dicts(
        stocked.read(CHANGE_LOG).filter("staging_id IS NOT NULL")
    ):
        assert identities_by_id[entry["subject_id"]] == model.identity(
            json.loads(entry["metadata"])
        )
    assert_ids_are_unique(stocked)
    assert drain(stocked) == Tally()


def test_schema_rejected_rows_are_loaded_after_schema_is_removed(spark, awkward_folder):
    workspace = create_trial_workspace(spark, awkward_folder, STAGING, ENTITIES)
    context_fields_df = CONTEXT_FIELDS.load(spark, awkward_folder)
    drain(workspace, rules=MergeRules(context_fields=context_fields_df))
    assert (
        restage_rejected(workspace, context_fields=context_fields_df)
        .filter("reason IS NULL")
        .isEmpty()
    )

    restaged_count = (
        restage_rejected(workspace, include_superseded=True)
        .filter("reason IS NULL")
        .count()
    )
    assert restaged_count == workspace.read(OUTCOMES, rejected_by="schema").count() > 0
    stats = drain(workspace)
    assert (stats.created + stats.updated + stats.unchanged, stats.rejected) == (
        restaged_count,
        0,
    )
    assert restage_rejected(workspace).filter("reason IS NULL").isEmpty()
    assert_ids_are_unique(workspace)


def test_drain_commits_nothing_when_table_write_fails(stocked, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    snapshot_before = stocked.snapshot()
    monkeypatch.setattr(draining, "write_letters", raise_disk_full)
    with pytest.raises(OSError):
        drain(stocked)
    assert stocked.snapshot() == snapshot_before


def test_cleanup_defaults_to_dry_run_and_leaves_remaining_rows_intact(stocked):
    rows_before = collect_dicts(stocked.read(STAGING))
    assert retention.clean_up(stocked, 0, apply=True) == retention.CleanupStats(0, 0)
    candidate_count = retention.clean_up(stocked).candidate_count
    assert candidate_count and stocked.read(STAGING).count() == len(rows_before)
    assert retention.clean_up(stocked, apply=True) == retention.CleanupStats(
        candidate_count, candidate_count
    )
    rows_after = collect_dicts(stocked.read(STAGING))
    assert len(rows_after) == len(rows_before) - candidate_count and all(
        row in rows_before for row in rows_after
    )
    assert retention.clean_up(stocked, apply=True) == retention.CleanupStats(0, 0)


def test_cleanup_deletes_rows_processed_after_import(stocked):
    drain(stocked, batch_id="b0")
    promote(stocked, batch_id="b0")
    pending = {
        staging_id: status
        for staging_id, status in read_promotion_status(stocked).items()
        if status[0] is None
    }
    stocked.clock = lambda: model.NOW + timedelta(days=30)
    retention.clean_up(stocked, apply=True)
    assert (
        read_promotion_status(stocked) == pending and stocked.read(OUTCOMES).isEmpty()
    )


def test_purge_and_deduplication_preserve_resolved_rows(stocked):
    drain(stocked, batch_id="b0")
    resolved = {
        staging_id: status
        for staging_id, status in read_promotion_status(stocked).items()
        if status[0]
    }
    total_count = stocked.read(STAGING).count()
    duplicate_count = retention.deduplicate_retried_rows(stocked).count()
    purged_count = sum(
        row.purged_count for row in retention.purge_abandoned(stocked).collect()
    )
    status_after = read_promotion_status(stocked)
    assert (
        duplicate_count
        and purged_count
        and len(status_after) == total_count - duplicate_count - purged_count
    )
    assert {
        staging_id: status for staging_id, status in status_after.items() if status[0]
    } == resolved
    assert (
        retention.deduplicate_retried_rows(stocked).isEmpty()
        and retention.purge_abandoned(stocked).isEmpty()
    )


def test_reaping_and_seeding_preserve_existing_watermarks_and_are_idempotent(stocked):
    watermarks = collect_tuples(latest_watermarks(stocked.read(RUNS)))
    assert not run_records.reap_stuck_runs(stocked).isEmpty()
    assert_rows_equal(latest_watermarks(stocked.read(RUNS)), watermarks)
    assert run_records.seed_watermarks(stocked, "2026-04-01").count() == sum(
        row[-1] for row in watermarks
    )
    assert {row for row in watermarks if not row[-1]} < set(
        collect_tuples(latest_watermarks(stocked.read(RUNS)))
    )
    assert run_records.reap_stuck_runs(stocked).isEmpty()
    assert run_records.seed_watermarks(stocked, "2026-04-01").isEmpty()


def test_run_status_can_be_set_manually(stocked):
    run_records.set_status(stocked, "never", "running")
    assert_rows_equal(
        stocked.read(RUNS, run_id="never").select("status", "error"),
        [("running", "boom")],
    )
    with pytest.raises(LookupError):
        run_records.set_status(stocked, "unknown", "running")


def test_exported_requests_contain_each_row_once_in_order(
    spark, stocked, awkward_folder, eager_splitting, tmp_path
):
    export_requests(
        get_pending_rows(stocked.snapshot(), "incremental"),
        str(tmp_path / "requests"),
        request_rows=30,
    )
    bodies = [
        model.parse_json(row.value)
        for row in spark.read.text(str(tmp_path / "requests")).collect()
    ]
    batches = model.group_rows(
        model.read_pending_rows(awkward_folder, "incremental"),
        lambda row: row["batch_id"],
    )
    assert {
        (body["batch_id"], body["request_no"]): body["rows"] for body in bodies
    } == {
        (batch_id, start // 30 + 1): [
            {name: row[name] for name in model.REQUIRED_FIELDS}
            | {"context": model.parse_json(row["context"])}
            for row in rows[start : start + 30]
        ]
        for batch_id, rows in batches.items()
        for start in range(0, len(rows), 30)
    }
