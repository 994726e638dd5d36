"""Tests for partitioning strategies and partitioned reads from tables, files, a SQL database and connectors."""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from entiloom.feeds.customers import CustomerTables
from entiloom.feeds.sample_data import generate_tables
from entiloom.feeds.tables import ORDERS
from entiloom.plans.partitioning import ByBalancedRange, ByDate, ByRange, ByValue
from entiloom.sources.connector import Connector, ConnectorSource, Partition
from entiloom.sources.parquet_connector import ParquetConnector
from entiloom.sources.table import TableSource, file_source
from tests.queries.test_estimates import assert_balanced
from tests.support import model
from tests.support.compare import assert_rows_equal, collect_tuples

APRIL_TIMESTAMP = "2026-04-01T00:00:00Z"
ACCOUNTS = [
    (1, 1, "it's ", Decimal("0.01"), datetime(2026, 4, 1, tzinfo=UTC)),
    (2, 1, "", Decimal("-5.50"), datetime(2026, 4, 1, 0, 0, 0, 1, UTC)),
    (3, None, None, None, datetime(2026, 4, 2, tzinfo=UTC)),
    (4, 7, "old", Decimal("1.00"), datetime(2026, 3, 1, tzinfo=UTC)),
    (
        2**53 + 1,
        2,
        "ünï 😀",
        Decimal("9.99"),
        datetime(2026, 4, 4, 16, 0, 0, 500_400, UTC),
    ),
]
QUERY_TEMPLATE = 'SELECT * FROM "ACCOUNTS" WHERE {{partition_filter}} {{since}}'


@pytest.fixture(scope="module")
def accounts(spark):
    schema = (
        "id bigint, branch int, name string, balance decimal(12,2), changed timestamp"
    )
    return spark.createDataFrame(ACCOUNTS, schema)


@pytest.mark.parametrize(
    "partitioning",
    [
        ByValue("c_nationkey"),
        ByValue("c_mktsegment", keep_null=True),
        ByValue("c_acctbal"),
        ByRange("c_custkey", 7),
        ByBalancedRange("c_custkey", 7),
        ByDate("updated_at", "hour"),
    ],
    ids=repr,
)
def test_all_partitioning_strategies_read_same_rows(
    spark, awkward_folder, partitioning
):
    tables = CustomerTables.load(spark, awkward_folder)
    source = TableSource(
        tables.customers, partitioning, "updated_at", tables.denormalise
    )
    for since in (None, APRIL_TIMESTAMP):
        assert_rows_equal(
            source.scan(since).drop("partition_key"),
            collect_tuples(tables.changed_between(since)),
        )


def test_range_partitions_cover_min_and_max_64_bit_keys(spark):
    keys = [(-(2**63),), (0,), (2**63 - 1,)]
    assert_rows_equal(
        TableSource(spark.createDataFrame(keys, ["id"]), ByRange("id", 3))
        .scan()
        .select("id"),
        keys,
    )


def test_adjacent_watermark_windows_have_no_overlaps_or_gaps(accounts):
    source = TableSource(accounts, ByRange("id", 3), "changed")
    assert_rows_equal(source.scan("", APRIL_TIMESTAMP).select("id"), [(1,), (4,)])
    assert_rows_equal(
        source.scan(APRIL_TIMESTAMP, source.watermark()).select("id"),
        [(2,), (3,), (2**53 + 1,)],
    )
    assert source.scan(source.watermark()).count() == 0


def test_plan_includes_only_changed_values_matching_filter(accounts):
    def get_partition_keys(partitioning, since=None):
        return sorted(
            row.partition_key
            for row in TableSource(accounts, partitioning, "changed")
            .plan(since)
            .collect()
        )

    assert get_partition_keys(ByValue("branch")) == ["branch=1", "branch=2", "branch=7"]
    assert get_partition_keys(ByValue("branch"), APRIL_TIMESTAMP) == [
        "branch=1",
        "branch=2",
    ]
    assert get_partition_keys(
        ByValue("branch", where="balance > 0"), APRIL_TIMESTAMP
    ) == ["branch=2"]
    assert get_partition_keys(ByRange("id", 3, where="id < 5"), "2030-01-01") == [
        "id=[1,3)",
        "id=[3,5)",
    ]
    assert get_partition_keys(ByDate("changed", look_back=1)) == [
        "changed=2026-04-04 00:00:00+00"
    ]


def test_look_back_does_not_truncate_incremental_read(accounts):
    source = TableSource(accounts, ByDate("changed", look_back=1), "changed")
    assert_rows_equal(
        source.scan(APRIL_TIMESTAMP).select("id"), [(2,), (3,), (2**53 + 1,)]
    )


@pytest.mark.parametrize(
    ("kind", "number"), [("bigint", int), ("decimal(20)", Decimal)]
)
def test_supports_numeric_watermark_column(accounts, kind, number):
    source = TableSource(
        accounts.withColumn("id", accounts.id.cast(kind)), ByValue("branch"), "id"
    )
    assert source.watermark() == str(2**53 + 1)
    assert_rows_equal(source.scan(str(2**53)).select("id"), [(number(2**53 + 1),)])


@pytest.mark.parametrize(
    "keys",
    [
        [5],
        [*range(24)],
        [n**7 for n in range(26)],
        [-(2**62), *range(2**62, 2**62 + 900)],
        [n**3 for n in range(60_000)],
    ],
    ids=len,
)
def test_balanced_ranges_handle_skewed_keys(spark, keys):
    plan_df = ByBalancedRange("key", 25).plan(
        spark.createDataFrame(pa.table({"key": keys})).repartition(5)
    )
    assert_balanced(
        collect_tuples(
            plan_df.select("partition_no", "range_start", "range_end", "estimated_rows")
        ),
        keys,
        25,
    )


def test_rejects_invalid_source_and_partitioning_arguments(accounts):
    for invalid_call in (
        lambda: ByRange("id", 0),
        lambda: ByDate("changed", "week"),
        lambda: TableSource(accounts, ByValue("absent")),
        lambda: TableSource(
            accounts.withColumnRenamed("id", "message_id"), ByValue("branch")
        ),
        lambda: TableSource(accounts, ByValue("branch")).plan(APRIL_TIMESTAMP),
        lambda: TableSource(accounts, ByRange("id", 2), "changed").plan("yesterday"),
    ):
        with pytest.raises(ValueError):
            invalid_call()


def test_csv_files_are_read_with_the_declared_schema(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("id,branch\n1,5\nnot a number,5\n3,\n")
    by_branch = ByValue("branch", keep_null=True)
    source = file_source(
        spark,
        str(tmp_path),
        "id bigint, branch int",
        by_branch,
        file_format="csv",
        header="true",
    )
    expected = [
        (1, 5, None, "branch=5"),
        (None, 5, "not a number,5", "branch=5"),
        (3, None, None, "branch=null"),
    ]
    assert_rows_equal(source.scan(), expected)
    assert_rows_equal(
        replace(source, watermark_column="id").scan(since="1"), expected[1:]
    )


@dataclass
class TracedConnector(Connector):
    """Connector that writes a marker file on each connect and disconnect to track calls across processes."""

    traces: str
    fails: bool
    schema = "n bigint"

    def connect(self):
        Path(self.traces, f"connected-{uuid4()}").touch()

    def disconnect(self):
        Path(self.traces, f"released-{uuid4()}").touch()

    def current_watermark(self):
        raise OSError("no watermark today")

    def list_partitions(self, since):
        return [Partition("only", {"n": 7})]

    def extract_partition(self, source_filter, since):
        yield pa.record_batch(
            {"n": pa.array([source_filter["n"]], pa.int32()), "undeclared": [0]}
        )
        if self.fails:
            raise OSError("connection lost")


def test_connector_disconnects_on_success_and_failure(spark, tmp_path):
    assert_rows_equal(
        ConnectorSource(spark, TracedConnector(str(tmp_path), fails=False)).scan(),
        [(7, "only")],
    )
    failing_source = ConnectorSource(spark, TracedConnector(str(tmp_path), fails=True))
    with pytest.raises(PythonException, match="connection lost"):
        failing_source.scan().collect()
    with pytest.raises(OSError):
        failing_source.watermark()
    assert (
        len(list(tmp_path.glob("connected-*")))
        == len(list(tmp_path.glob("released-*")))
        == 6
    )


def test_parquet_connector_splits_partitions_and_reads_each_row_group_once(
    spark, awkward_folder, tmp_path
):
    class TracedParquetConnector(ParquetConnector):
        def extract_together(self, source_filters, since):
            (tmp_path / uuid4().hex).touch()
            return ParquetConnector.extract_together(self, source_filters, since)

    source = ConnectorSource(
        spark,
        TracedParquetConnector(ORDERS, ORDERS.path_in(awkward_folder), "o_orderstatus"),
    )
    assert_rows_equal(
        source.plan().groupBy("partition_key").count(),
        [(f"o_orderstatus={status}", 3) for status in "NDX"],
    )
    assert_rows_equal(
        source.scan().drop("partition_key"),
        collect_tuples(ORDERS.load(spark, awkward_folder)),
    )
    assert len(list(tmp_path.iterdir())) == 3


def test_generated_tables_are_valid_and_deterministic(spark):
    tables = generate_tables(spark, 0.002, model.NOW)
    customers_df = tables.denormalise(tables.customers)
    agg_exprs = (
        "count(DISTINCT c_name)",
        "min(order_count)",
        "max(order_count)",
        "count(DISTINCT r_name)",
    )
    assert collect_tuples(customers_df.selectExpr(*agg_exprs)) == [(200, 1, 20, 5)]
    assert (
        tables.orders.select("o_orderkey").distinct().count() == tables.orders.count()
    )
    assert_rows_equal(
        generate_tables(spark, 0.002, model.NOW).orders, collect_tuples(tables.orders)
    )
    assert collect_tuples(
        generate_tables(spark, 0.002, model.NOW, seed=1).customers
    ) != collect_tuples(tables.customers)
