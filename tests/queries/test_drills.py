"""Test the failure recovery drills against a row-by-row reference model."""

from entiloom.queries import drills
from tests.support import model
from tests.support.compare import assert_rows_equal


def test_sync_after_failed_run(spark, folder):
    rows = model.map_customers(folder, model.get_customer_watermark(folder))
    store = model.read_entities_by_key(folder)
    first_run_rows = model.drain(
        [row for row in rows if row["c_nationkey"] % 2 == 0], store
    )
    first_run_outcomes = {row["source_ref"]: row["outcome"] for row in first_run_rows}
    expected = [
        (
            row["source_ref"],
            row["canonical_name"],
            first_run_outcomes.get(row["source_ref"]),
            row["outcome"],
        )
        for row in model.drain(rows, store)
    ]
    assert_rows_equal(drills.sync_after_failed_run(spark, folder), expected)


def test_drain_resume(spark, folder):
    rows = model.drain(
        model.read_pending_rows(folder, "incremental"),
        model.read_entities_by_key(folder),
    )
    midpoint_id = rows and (rows[0]["staging_id"] + rows[-1]["staging_id"]) // 2
    expected = [
        (row["staging_id"], 1 + (row["staging_id"] > midpoint_id), row["outcome"])
        + (int(row["outcome"] in ("created", "updated")),)
        for row in rows
    ]
    assert_rows_equal(drills.drain_resume(spark, folder), expected)
