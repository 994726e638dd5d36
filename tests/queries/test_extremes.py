"""Test that job results are unaffected by JSON nesting depth, number formatting and extreme timestamps."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import unix_micros

from entiloom.queries import documents, loads, merging, monitoring, streams, upkeep
from tests.support import awkward
from tests.support.compare import assert_rows_equal
from tests.support.fixtures import get_sample_dir

FIXED_TIMESTAMP = datetime(2026, 4, 2, tzinfo=UTC)
LONG_FIVE = "5." + "0" * 1_200
LONG_FRACTION = "1" * 1_200 + ".5"


def build_synthetic_tables(extra: str) -> dict[str, list[tuple]]:
    """Build small synthetic tables with the JSON value ``extra`` embedded in every document."""
    context = f'{{"attributes": {{"b": {extra}}}, "measures": {{"account_balance_usd": {LONG_FIVE}, "a": 3e2}}}}'
    fractional_context = (
        f'{{"attributes": {{"b": {extra}}}, "measures": {{"a": {LONG_FRACTION}}}}}'
    )
    change_payload = f'{{"x": {extra}, "subtype": "customer", "canonical_name": "A", "changed_paths": ["a", {extra}]}}'
    marker = f'{{"x": {extra}, "feed_name": "f", "inserted_count": 9007199254740993e0, "rejected_count": 1e-400}}'
    source_row = f'{{"x": {extra}, "c_custkey": 9007199254740993e0, "c_name": "A", "updated_at": "2026-04-01"}}'
    rejected_row = f'{{"subtype":"customer", "source":"s", "source_ref":"9", "canonical_name":"N", "context":{context}}}'
    selection = f'{{"x": {extra}, "kind": "range", "column": "c_custkey", "start": 9007199254740993e0, "end": 1e400}}'
    return dict.fromkeys(awkward.build_edge_case_tables(), []) | {
        "context_fields": awkward.CONTEXT_FIELDS,
        "staging_rows": [
            (
                staging_id,
                "customer",
                "s",
                "5",
                "B",
                text,
                "b",
                "p",
                "incremental",
                FIXED_TIMESTAMP,
                None,
                None,
                "f",
            )
            for staging_id, text in enumerate([context, fractional_context])
        ],
        "entities": [
            (1, "customer", "s", "5", "A", context, FIXED_TIMESTAMP, FIXED_TIMESTAMP)
        ],
        "change_log": [
            (1, "updated", 1, change_payload, FIXED_TIMESTAMP),
            (2, "initial_load", None, marker, FIXED_TIMESTAMP),
        ],
        "dead_letters": [
            (
                1,
                "tpch_customer",
                "b",
                "p",
                "5",
                source_row,
                "TRANSFORM_ERROR",
                "old",
                FIXED_TIMESTAMP,
                None,
            ),
            (
                2,
                "f",
                "b",
                "p",
                "9",
                rejected_row,
                "BULK_API_ERROR",
                "old",
                FIXED_TIMESTAMP,
                None,
            ),
        ],
        "events": [
            (
                1,
                FIXED_TIMESTAMP.replace(tzinfo=None),
                1,
                "view",
                2e23,
                f'{{"x": {extra}}}',
            )
        ],
        "partition_messages": [
            (
                "m",
                "tpch_customer",
                "initial",
                "b",
                "r",
                "p",
                selection,
                None,
                FIXED_TIMESTAMP,
            )
        ],
        "src_regions": [(0, "NORTH")],
        "src_nations": [(0, "ZERO", 0)],
        "src_customers": [
            (2**53 + n, "A", None, 0, None, Decimal(0), None, None, FIXED_TIMESTAMP)
            for n in range(2)
        ],
    }


@pytest.fixture(scope="module", params=[1, 99, 900, 1_100, 12_000])
def deep_folder(request, tmp_path_factory) -> str:
    nested = '{"k":' * request.param + "[]" + "}" * request.param
    return awkward.write_tables(
        tmp_path_factory.mktemp("deep"),
        build_synthetic_tables(nested),
        get_sample_dir("sf0.001"),
    )


EXPECTED_RESULTS = [
    (
        documents.schema_violations,
        "staging_id path violation",
        [(1, "measures.a", "wrong_type")],
    ),
    (
        merging.merge_with_schema_check,
        "staging_id outcome",
        [(0, "created"), (1, "rejected")],
    ),
    (
        documents.schema_drift_report,
        "field_name json_type row_count",
        [("b", "object", 2), ("a", "number", 2), ("account_balance_usd", "number", 1)],
    ),
    (
        documents.entity_inventory,
        "with_attributes with_measures with_actors",
        [(1, 1, 0)],
    ),
    (documents.entities_by_source_refs, "account_balance_usd", [(5.0,)]),
    (
        loads.event_feed_sync,
        "merged_rows last_event_at latest_value",
        [(1, FIXED_TIMESTAMP, 2e23)],
    ),
    (loads.extract_and_stage, "status rows_staged", [("staged", 1)]),
    (
        upkeep.reprocess_dead_letters,
        "status source_ref",
        [("restaged", "9007199254740993")],
    ),
    (upkeep.restage_refused_rows, "status", [("restaged",)]),
    (monitoring.changed_path_counts, "path entry_count", [("a", 1)]),
    (monitoring.recent_changes, "log_id canonical_name", [(1, "A"), (2, None)]),
    (
        monitoring.load_markers,
        "feed_name inserted_count rejected_count",
        [("f", 2**53 + 1, None)],
    ),
    (
        streams.stream_change_counts,
        "change_type path_count",
        [("updated", 2), ("initial_load", 0)],
    ),
]


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    EXPECTED_RESULTS,
    ids=[job.__name__ for job, *_ in EXPECTED_RESULTS],
)
def test_nesting_depth_and_number_format_do_not_affect_results(
    spark, deep_folder, job, columns, expected
):
    assert_rows_equal(job(spark, deep_folder).select(columns.split()), expected)


def test_polling_handles_min_and_max_timestamps(spark, tmp_path):
    timestamps = [datetime.min.replace(tzinfo=UTC), datetime.max.replace(tzinfo=UTC)]
    customers = [
        (key, "A", None, 0, None, Decimal(0), None, None, ts)
        for key, ts in enumerate(timestamps)
    ]
    folder = awkward.write_tables(
        tmp_path, {"src_customers": customers}, get_sample_dir("sf0.001")
    )
    lag_micros = unix_micros("polled_at") - unix_micros("updated_at")
    lag_df = streams.stream_watermark_source(spark, folder).select(
        "c_custkey", lag_micros
    )
    assert_rows_equal(lag_df, [(0, 0), (1, 1)])
