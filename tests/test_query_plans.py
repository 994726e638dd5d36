"""Tests for the physical plan properties that jobs need in order to scale to large tables."""

import pytest

from entiloom.feeds.customers import CustomerTables, customer_feed
from entiloom.queries import documents, extraction, identities, monitoring, planning
from tests.support.fixtures import get_sample_dir


@pytest.fixture(scope="module")
def shuffling(spark):
    """Return a session with automatic broadcast joins disabled and untruncated plan output."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    session.conf.set("spark.sql.debug.maxToStringFields", "2000")
    return session


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_file_scan(plan: str, table: str) -> str:
    return next(
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    )


def test_since_filter_is_pushed_down_and_orders_are_aggregated_before_shuffle(
    shuffling,
):
    source = customer_feed(
        CustomerTables.load(shuffling, get_sample_dir("sf0.001"))
    ).source
    plan = get_executed_plan(source.scan("2026-04-01"))
    assert "GreaterThan(updated_at," in find_file_scan(plan, "src_customers")
    assert (
        "struct<o_custkey:bigint,o_totalprice:decimal(12,2),o_orderdate:date>"
        in find_file_scan(plan, "src_orders")
    )
    assert "partial_sum(o_totalprice" in plan


@pytest.mark.parametrize(
    "job",
    [monitoring.recent_changes, monitoring.recent_rejects, monitoring.load_markers],
)
def test_window_group_limit_is_applied_before_shuffle(shuffling, job):
    before_shuffle = get_executed_plan(job(shuffling, get_sample_dir("sf0.001"))).split(
        "Exchange"
    )[1]
    assert "WindowGroupLimit" in before_shuffle


@pytest.mark.parametrize(
    "job",
    [
        documents.entities_by_source_refs,
        documents.entity_inventory,
        documents.schema_drift_report,
        documents.schema_violations,
        monitoring.changed_path_counts,
    ],
)
def test_documents_are_parsed_once_and_use_python_udf_only_as_fallback(shuffling, job):
    plan = get_executed_plan(job(shuffling, get_sample_dir("sf0.001")))
    assert (
        plan.count("parseJson")
        == plan.count("Python")
        == plan.count("respell(CASE WHEN")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        documents.document_changed_paths,
        documents.entity_facts,
        extraction.reconcile_source_and_store,
    ],
)
def test_document_plans_have_single_python_udf_step(shuffling, job):
    assert (
        get_executed_plan(job(shuffling, get_sample_dir("sf0.001"))).count(
            "ArrowEvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        extraction.map_customer_documents,
        extraction.rows_behind_watermark,
        identities.similar_name_lookup,
        monitoring.hot_identities,
        monitoring.overlapping_runs,
        planning.plan_range_partitions,
    ],
)
def test_plans_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    shuffling, job
):
    plan = get_executed_plan(job(shuffling, get_sample_dir("sf0.001")))
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "Python")
    )
