"""Source table schemas for the built-in feeds."""

from entiloom.store.tables import REQUIRED_FIELDS, Table

REGIONS = Table("src_regions", {"r_regionkey": "bigint", "r_name": "string"})

NATIONS = Table(
    "src_nations",
    {"n_nationkey": "bigint", "n_name": "string", "n_regionkey": "bigint"},
)

CUSTOMERS = Table(
    "src_customers",
    {
        "c_custkey": "bigint",
        "c_name": "string",
        "c_address": "string",
        "c_nationkey": "bigint",
        "c_phone": "string",
        "c_acctbal": "decimal(12,2)",
        "c_mktsegment": "string",
        "c_comment": "string",
        "updated_at": "timestamp",
    },
)

ORDERS = Table(
    "src_orders",
    {
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": "decimal(12,2)",
        "o_orderdate": "date",
        "o_orderpriority": "string",
        "updated_at": "timestamp",
    },
)

# Connector schema for a denormalised customer; the customer key, measures and timestamps are strings.
CONNECTOR_FIELDS = {
    **CUSTOMERS.columns,
    "c_custkey": "string",
    "c_acctbal": "string",
    "updated_at": "string",
    **NATIONS.columns,
    "r_name": "string",
    "order_count": "string",
    "total_orderprice": "string",
    "last_order_date": "string",
}
DELIVERY_FIELDS = {"feed_offset": "bigint", "received_at": "timestamp"}
CUSTOMER_CHANGES = Table("customer_feed", DELIVERY_FIELDS | CONNECTOR_FIELDS)

# Warehouse tables: the same data model with fewer columns, amounts as doubles and no update timestamps.
WAREHOUSE_REGIONS = Table("region", REGIONS.columns)
WAREHOUSE_NATIONS = Table("nation", NATIONS.columns)
WAREHOUSE_CUSTOMERS = Table(
    "customer",
    {
        "c_custkey": "bigint",
        "c_name": "string",
        "c_nationkey": "bigint",
        "c_acctbal": "double",
        "c_mktsegment": "string",
    },
)
WAREHOUSE_ORDERS = Table(
    "orders",
    {"o_custkey": "bigint", "o_totalprice": "double", "o_orderdate": "timestamp"},
)

PARTNER_RECORDS = Table(
    "partner_records",
    {"record_id": "bigint", **dict.fromkeys((*REQUIRED_FIELDS, "context"), "string")},
)
NAME_REVIEWS = Table(
    "name_reviews",
    {
        "review_id": "bigint",
        **dict.fromkeys(("subtype", "name_a", "name_b", "verdict"), "string"),
    },
)

EVENTS = Table(
    "events",
    {
        "event_id": "bigint",
        "ts": "timestamp",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
        "props": "string",
    },
)
