"""Test that every built-in job with a reference SQL statement matches that statement's result in DuckDB."""

import pytest

from entiloom.queries import (
    documents,
    drills,
    extraction,
    identities,
    loads,
    merging,
    monitoring,
    planning,
    streams,
    upkeep,
)
from entiloom.queries.statements import read_statements
from tests.support.compare import assert_matches_sql

STATEMENTS = read_statements()
MODULES = (
    documents,
    drills,
    extraction,
    identities,
    loads,
    merging,
    monitoring,
    planning,
    streams,
    upkeep,
)
JOBS = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if getattr(job, "__module__", None) == module.__name__
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_sql(spark, folder, name):
    assert_matches_sql(JOBS[name](spark, folder), STATEMENTS[name], folder)


@pytest.mark.parametrize(
    "name",
    [
        "cold_start_sync",
        "dead_letter_backlog",
        "entities_by_source_refs",
        "export_bulk_requests",
        "extract_changed_window",
        "plan_natural_partitions",
        "promote_row_status",
        "purge_abandoned_rows",
        "reject_reasons",
        "source_quality_report",
        "stream_changed_entities",
        "stream_order_rollup",
    ],
)
def test_splitting_hot_keys_preserves_results(
    spark, awkward_folder, eager_splitting, name
):
    assert_matches_sql(
        JOBS[name](spark, awkward_folder), STATEMENTS[name], awkward_folder
    )
