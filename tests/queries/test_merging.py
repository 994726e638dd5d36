"""Tests of the promotion and drain queries against a row-by-row reference model."""

import math
from collections import Counter
from datetime import UTC

import pytest

from entiloom.operators import sizing
from entiloom.queries import merging
from tests.support import model
from tests.support.compare import assert_rows_equal, collect_dicts


def run_reference_drain(folder, **options):
    store = model.read_entities_by_key(folder)
    return (
        model.drain(model.read_pending_rows(folder, "incremental"), store, **options),
        store,
    )


def check_promoted_rows(spark, folder):
    store = model.read_entities_by_key(folder)
    expected = []
    for row in model.read_pending_rows(folder, "initial"):
        is_eligible = (
            all(row[name] for name in model.REQUIRED_FIELDS)
            and row["last_error"] is None
        )
        if is_eligible and store.setdefault(model.identity(row), row) is row:
            context = model.canonical(model.parse_json(row["context"]))
            expected.append(
                (
                    *model.identity(row),
                    row["staging_id"],
                    row["source"],
                    row["source_ref"],
                    context,
                )
            )
    assert_rows_equal(merging.promote_staged_rows(spark, folder), expected)


def check_outcomes(spark, folder):
    expected = [
        (row["staging_id"], *model.identity(row), row["outcome"], row["joined_paths"])
        + (row["error_path"] and f'field "{row["error_path"]}" is required',)
        for row in run_reference_drain(folder)[0]
    ]
    assert_rows_equal(merging.drain_staged_rows(spark, folder), expected)


def check_store(spark, folder):
    result_df = merging.merge_entity_store(spark, folder)
    store = run_reference_drain(folder)[1]
    expected = [
        (
            *entity_key,
            entity["source"],
            entity["source_ref"],
            model.canonical(entity["context"]),
        )
        + (entity["created_at"].astimezone(UTC), entity["updated_at"].astimezone(UTC))
        for entity_key, entity in store.items()
    ]
    assert_rows_equal(result_df.drop("object_id"), expected)
    object_ids = {
        model.identity(row): row["object_id"] for row in collect_dicts(result_df)
    }
    assert len(set(object_ids.values()) - {None}) == len(store)
    assert all(
        entity["object_id"] in (None, object_ids[entity_key])
        for entity_key, entity in store.items()
    )


def check_change_log(spark, folder):
    expected, entry_counts = [], Counter()
    for row in run_reference_drain(folder)[0]:
        if row["outcome"] in ("created", "updated"):
            entry_counts[model.identity(row)] += 1
            metadata = {name: row[name] for name in model.REQUIRED_FIELDS}
            if row["outcome"] == "updated":
                metadata = {
                    "subtype": row["subtype"],
                    "canonical_name": row["canonical_name"],
                }
                metadata["changed_paths"] = row["paths"]
            entry = (
                entry_counts[model.identity(row)],
                row["outcome"],
                model.canonical(metadata),
            )
            expected.append((row["staging_id"], *model.identity(row), *entry))
    assert_rows_equal(merging.merge_change_log(spark, folder), expected)


def check_tallies(spark, folder):
    expected = []
    for batch_id, rows in model.group_rows(
        run_reference_drain(folder)[0], lambda row: row["batch_id"]
    ).items():
        outcome_counts = Counter(row["outcome"] for row in rows)
        counts = [
            outcome_counts[outcome]
            for outcome in ("created", "updated", "unchanged", "rejected")
        ]
        expected.append(
            (batch_id, len(rows), *counts, sum(counts[:2]), math.ceil(len(rows) / 500))
        )
    assert_rows_equal(merging.merge_batch_tallies(spark, folder), expected)


def check_effective_changes(spark, folder):
    rows = run_reference_drain(folder, effective_only=True)[0]
    expected = [
        (row["staging_id"], row["outcome"], row["joined_paths"]) for row in rows
    ]
    assert_rows_equal(merging.merge_effective_changes(spark, folder), expected)


def check_schema_gate(spark, folder):
    rows = run_reference_drain(folder, schema=model.table(folder, "context_fields"))[0]
    expected = [
        (row["staging_id"], row["outcome"], row["rejected_by"], row["error_path"])
        for row in rows
    ]
    assert_rows_equal(merging.merge_with_schema_check(spark, folder), expected)


CHECKS = [
    check_promoted_rows,
    check_outcomes,
    check_store,
    check_change_log,
    check_tallies,
    check_effective_changes,
    check_schema_gate,
]


@pytest.mark.parametrize("check", CHECKS)
def test_matches_reference_model(spark, folder, check):
    check(spark, folder)


@pytest.mark.parametrize("check", CHECKS)
def test_matches_reference_model_with_hot_key_splitting(
    spark, awkward_folder, eager_splitting, check
):
    check(spark, awkward_folder)


@pytest.mark.parametrize("check", [check_promoted_rows, check_store])
def test_batches_too_large_to_broadcast(
    spark, awkward_folder, eager_splitting, monkeypatch, check
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(sizing, "FILTER_CAPACITY", 0)
    check(spark, awkward_folder)
