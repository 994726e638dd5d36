"""Generate synthetic source tables at any scale for feed demos and load tests."""

from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    format_string,
    get,
    lit,
    pmod,
    sequence,
    sha1,
    xxhash64,
)

from entiloom.feeds import tables
from entiloom.feeds.customers import CustomerTables
from entiloom.functions.times import MICROS_PER_DAY, shift_time, utc_date

CUSTOMERS_PER_SCALE = 100_000
MAX_ORDERS = 20
REGION_COUNT, NATION_COUNT = 5, 25
ACTIVE_DAYS = 30


def generate_tables(
    spark: SparkSession, scale: float, now: datetime, seed: int = 0
) -> CustomerTables:
    """Generate 100,000 customers per unit of ``scale`` with 1 to 20 orders each, updated in the last 30 days.

    Values are derived from a hash of the seed and the row key, so the output is deterministic
    regardless of partitioning or task retries.
    """

    def random_int(key_col: str, salt: str, upper_bound: int) -> Column:
        return pmod(xxhash64(lit(f"{seed} {salt}"), key_col), lit(upper_bound))

    def random_amount(key_col: str, min_usd: int, max_usd: int) -> Column:
        return (
            random_int(key_col, "cents", (max_usd - min_usd) * 100) / 100 + min_usd
        ).cast("decimal(12,2)")

    def random_timestamp(key_col: str) -> Column:
        return shift_time(
            lit(now),
            -random_int(key_col, f"age of {key_col}", ACTIVE_DAYS * MICROS_PER_DAY),
        )

    customer_keys = spark.range(1, int(CUSTOMERS_PER_SCALE * scale) + 1).toDF(
        "c_custkey"
    )
    customers = customer_keys.withColumns(
        {
            "c_name": format_string("Customer#%09d", "c_custkey"),
            "c_address": format_string(
                "%d Sample Street", random_int("c_custkey", "house", 999) + 1
            ),
            "c_nationkey": random_int("c_custkey", "nation", NATION_COUNT),
            "c_phone": format_string(
                "+999 %09d", random_int("c_custkey", "phone", 10**9)
            ),
            "c_acctbal": random_amount("c_custkey", -999, 9_999),
            "c_mktsegment": format_string(
                "SEGMENT %d", random_int("c_custkey", "segment", 5)
            ),
            "c_comment": sha1(col("c_custkey").cast("string")),
            "updated_at": random_timestamp("c_custkey"),
        }
    )
    order_no = explode(sequence(lit(0), random_int("c_custkey", "orders", MAX_ORDERS)))
    orders = customer_keys.withColumn("order_no", order_no).selectExpr(
        f"c_custkey * {MAX_ORDERS} + order_no AS o_orderkey", "c_custkey AS o_custkey"
    )
    orders = orders.withColumns(
        {
            "o_orderstatus": get(
                lit(["N", "D", "X"]), random_int("o_orderkey", "status", 3)
            ),
            "o_totalprice": random_amount("o_orderkey", 50, 500_000),
            "o_orderdate": utc_date(random_timestamp("o_orderkey")),
            "o_orderpriority": format_string(
                "PRIORITY %d", random_int("o_orderkey", "priority", 5)
            ),
            "updated_at": random_timestamp("o_orderkey"),
        }
    )
    nations = spark.range(NATION_COUNT, numPartitions=1).selectExpr(
        "id AS n_nationkey",
        "'NATION ' || id AS n_name",
        f"id % {REGION_COUNT} AS n_regionkey",
    )
    regions = spark.range(REGION_COUNT, numPartitions=1).selectExpr(
        "id AS r_regionkey", "'REGION ' || id AS r_name"
    )
    return CustomerTables(customers, orders, nations, regions)


def export_tables(source_tables: CustomerTables, folder: str) -> None:
    """Write the four tables to ``folder`` as Parquet. The table paths must not already exist."""
    source_tables.customers.write.parquet(tables.CUSTOMERS.path_in(folder))
    source_tables.orders.write.parquet(tables.ORDERS.path_in(folder))
    source_tables.nations.write.parquet(tables.NATIONS.path_in(folder))
    source_tables.regions.write.parquet(tables.REGIONS.path_in(folder))
