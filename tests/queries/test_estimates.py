"""Test that jobs with approximate results stay within their error bounds."""

from bisect import bisect_left, bisect_right
from itertools import pairwise

from entiloom.queries import monitoring, planning
from tests.support import model
from tests.support.compare import collect_dicts, collect_tuples


def assert_balanced(ranges: list[tuple], keys: list[int], num_ranges: int) -> None:
    """Assert that the ``(index, start, end, row_count)`` ranges partition the sorted keys roughly evenly."""
    ranges, num_ranges = sorted(ranges), min(num_ranges, len(keys))
    assert [index for index, *_ in ranges] == list(range(num_ranges))
    assert all(previous[2] == current[1] for previous, current in pairwise(ranges))
    assert not keys or (ranges[0][1], ranges[-1][2]) == (keys[0], keys[-1] + 1)
    for _, start, end, row_count in ranges:
        assert 0 < row_count == bisect_left(keys, end) - bisect_left(keys, start)
        assert abs(row_count - len(keys) / num_ranges) <= 0.005 * len(keys) + 2


def test_plan_balanced_ranges(spark, folder):
    keys = [row["c_custkey"] for row in model.table(folder, "src_customers")]
    assert_balanced(
        collect_tuples(planning.plan_balanced_ranges(spark, folder)), keys, 25
    )


def test_approx_identity_counts(spark, folder):
    rows = model.table(folder, "staging_rows")
    periods = model.group_rows(
        rows, lambda row: (row["feed_name"], str(row["ingested_at"].date()))
    )
    periods |= model.group_rows(rows, lambda row: (row["feed_name"], "all"))
    result = collect_tuples(monitoring.approx_identity_counts(spark, folder))
    assert sorted(row[:3] for row in result) == sorted(
        (*key, len(group)) for key, group in periods.items()
    )
    for feed_name, period, _, estimate in result:
        exact = len(set(map(model.identity, periods[feed_name, period])))
        assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_promote_latency_percentiles(spark, folder):
    resolved = [
        row for row in model.table(folder, "staging_rows") if row["promoted_at"]
    ]
    groups = model.group_rows(resolved, lambda row: (row["feed_name"], row["mode"]))
    result = collect_dicts(monitoring.promote_latency_percentiles(spark, folder))
    assert len(result) == len(groups)
    for actual in result:
        group = groups[actual["feed_name"], actual["mode"]]
        latencies = sorted(
            (row["promoted_at"] - row["ingested_at"]).total_seconds() for row in group
        )
        assert (actual["row_count"], actual["max_seconds"]) == (
            len(latencies),
            latencies[-1],
        )
        for percentile in (50, 95, 99):
            latency = actual[f"p{percentile}_seconds"]
            target_rank = percentile / 100 * len(latencies)
            tolerance = 0.005 * len(latencies) + 1
            min_rank = bisect_left(latencies, latency) + 1
            max_rank = bisect_right(latencies, latency)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= target_rank <= max_rank + tolerance
            )
