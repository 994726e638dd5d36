"""Row-by-row reference model of the jobs. It favors simplicity over speed and shares no code with the library."""

import json
import math
import re
import unicodedata
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal, localcontext

import pyarrow.parquet as pq

NOW = datetime(2026, 4, 11, tzinfo=UTC)
REQUIRED_FIELDS = ("subtype", "source", "source_ref", "canonical_name")
DIMENSIONS = (
    "attributes",
    "measures",
    "actors",
    "temporals",
    "locations",
    "intents",
    "processes",
)


def table(folder: str, name: str) -> list[dict]:
    """Read a table's rows, sorted by its first column."""
    arrow_table = pq.read_table(f"{folder}/{name}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


def read_pending_rows(folder: str, mode: str | None = None) -> list[dict]:
    rows = table(folder, "staging_rows")
    return [
        row
        for row in rows
        if row["promoted_at"] is None and mode in (None, row["mode"])
    ]


def identity(row: dict) -> tuple[str, str]:
    return row["subtype"], row["canonical_name"]


def group_rows(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_json(text: str | None):
    try:
        return json.loads(
            text or "", parse_float=Decimal, parse_int=Decimal, parse_constant=int
        )
    except ValueError:
        return None


def canonical(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{canonical(key)}:{canonical(value[key])}" for key in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(canonical, value)) + "]"
    if isinstance(value, str):
        escapes = {code: f"\\u{code:04X}" for code in range(32)}
        escapes |= {
            ord(character): f"\\{letter}"
            for character, letter in zip('"\\\b\f\n\r\t', '"\\bfnrt')
        }
        return f'"{value.translate(escapes)}"'
    if value is None or isinstance(value, bool):
        return json.dumps(value)
    with localcontext(prec=1_000):
        return f"{Decimal(str(value)).normalize():f}" if value else "0"


def json_type(value) -> str:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        Decimal: "number",
    }
    return type_names.get(type(value), "null")


def deep_merge(left, right):
    if not (isinstance(left, dict) and isinstance(right, dict)):
        return right
    return {
        **left,
        **{key: deep_merge(left.get(key), value) for key, value in right.items()},
    }


def find_changed_paths(left, right, path: tuple = ()) -> list[str]:
    if isinstance(left, dict) and isinstance(right, dict):
        changed_paths = []
        for key in sorted({*left, *right}):
            on_both_sides = key in left and key in right
            changed_paths += (
                find_changed_paths(left[key], right[key], (*path, key))
                if on_both_sides
                else [".".join((*path, key))]
            )
        return changed_paths
    return (
        [] if canonical(left) == canonical(right) else [".".join(path) if path else "$"]
    )


def read_entities_by_key(folder: str) -> dict[tuple, dict]:
    return {
        identity(row): row | {"context": parse_json(row["context"])}
        for row in table(folder, "entities")
    }


def drain(
    rows: list[dict], store: dict, effective_only: bool = False, schema: list[dict] = ()
) -> list[dict]:
    """Upsert valid rows into ``store`` in order and return every input row with its outcome."""
    results = []
    for row in rows:
        incoming = parse_json(row["context"])
        entity = store.get(identity(row))
        missing_fields = [name for name in REQUIRED_FIELDS if not row[name]]
        missing_fields += [] if isinstance(incoming, (dict, list)) else ["context"]
        violations = find_schema_violations(row, schema)
        result = {
            "paths": None,
            "rejected_by": None,
            "error_path": None,
            "outcome": "unchanged",
        }
        audit_fields = {
            "source": row["source"],
            "source_ref": row["source_ref"],
            "updated_at": NOW,
        }
        if missing_fields:
            result |= {
                "outcome": "rejected",
                "rejected_by": "required_field",
                "error_path": missing_fields[0],
            }
        elif violations:
            result |= {
                "outcome": "rejected",
                "rejected_by": "schema",
                "error_path": min(violations)[0],
            }
        elif entity is None:
            entity = store[identity(row)] = audit_fields | {
                "object_id": None,
                "context": incoming,
                "created_at": NOW,
            }
            result["outcome"] = "created"
        else:
            merged = deep_merge(entity["context"], incoming)
            if changed_paths := find_changed_paths(
                entity["context"], merged if effective_only else incoming
            ):
                entity.update(audit_fields, context=merged)
                result |= {"outcome": "updated", "paths": changed_paths}
        result["joined_paths"] = result["paths"] and ",".join(result["paths"])
        results.append(row | result | {"after": entity and entity["context"]})
    return results


def find_schema_violations(row: dict, schema: list[dict]) -> set[tuple[str, str]]:
    rules = {
        (rule["dimension"], rule["field_name"]): rule
        for rule in schema
        if rule["subtype"] == row["subtype"]
    }
    if not rules:
        return set()
    context = parse_json(row["context"])
    if not isinstance(context, dict):
        return {("$", "not_object")}
    violations, field_values = set(), {}
    for dimension, fields in context.items():
        if dimension not in {rule_dimension for rule_dimension, _ in rules}:
            violations.add((dimension, "unexpected"))
        elif not isinstance(fields, dict):
            violations.add((dimension, "not_object"))
        else:
            field_values |= {(dimension, name): value for name, value in fields.items()}
    for path in {*rules, *field_values}:
        if violation := _get_field_violation(
            rules.get(path), path in field_values, field_values.get(path)
        ):
            violations.add((".".join(path), violation))
    return violations


def _get_field_violation(rule: dict | None, is_present: bool, value) -> str | None:
    if rule is None:
        return "unexpected"
    if not is_present:
        return "missing" if rule["is_required"] else None
    if value is None:
        return None if rule["is_nullable"] else "null_value"
    if rule["field_type"] == "integer":
        type_matches = isinstance(value, Decimal) and value == int(value)
    elif rule["field_type"] == "datetime":
        type_matches = (
            isinstance(value, str)
            and re.fullmatch(r".{10}T.*(Z|[+-]\d\d:\d\d)", value)
            and parse_timestamp(value)
        )
    else:
        is_known_type = rule["field_type"] in (
            "string",
            "number",
            "boolean",
            "object",
            "array",
        )
        type_matches = not is_known_type or json_type(value) == rule["field_type"]
    if not type_matches:
        return "wrong_type"
    return (
        "not_allowed"
        if rule["allowed_values"] is not None and value not in rule["allowed_values"]
        else None
    )


def parse_timestamp(text: str | None) -> datetime | None:
    pattern = r"(\d{4})-(\d\d)-(\d\d)(?:[T ](\d\d):(\d\d):(\d\d)(?:\.(\d+))?(?:Z|([+-])(\d\d)(?::([0-5]\d))?)?)?"
    match = re.fullmatch(pattern, text or "", re.ASCII)
    if not match:
        return None
    *datetime_parts, fraction, sign, offset_hours, offset_minutes = match.groups("0")
    try:
        local_time = datetime(
            *map(int, datetime_parts), int(fraction[:6].ljust(6, "0")), tzinfo=UTC
        )
    except ValueError:
        return None
    return local_time + timedelta(
        hours=int(offset_hours), minutes=int(offset_minutes)
    ) * (1 if sign == "-" else -1)


def parse_number(text: str | None) -> float | None:
    text = (text or "").strip(" \t\n\r\f\v") or "0"
    try:
        return (
            float(text)
            if set(text) <= set("0123456789+-.eE") and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def format_iso_timestamp(timestamp: datetime | None) -> str | None:
    return (
        timestamp
        and f"{timestamp:%Y-%m-%dT%H:%M:%S}.{timestamp.microsecond // 1000:03d}Z"
    )


def failed_field(row: dict) -> str | None:
    """Return the first field of a connector row that cannot be mapped, or None if all are valid."""
    failures = {
        "c_custkey": row["c_custkey"] is None,
        "c_name": not row["c_name"],
        **{
            name: parse_number(row[name]) is None
            for name in ("c_acctbal", "order_count", "total_orderprice")
        },
        "updated_at": parse_timestamp(row["updated_at"]) is None,
        "last_order_date": row["last_order_date"] is not None
        and parse_timestamp(row["last_order_date"]) is None,
    }
    return next((name for name, is_invalid in failures.items() if is_invalid), None)


def build_connector_context(row: dict) -> dict:
    order_count = max(-(2**63), min(int(parse_number(row["order_count"])), 2**63 - 1))
    measures = (
        parse_number(row["c_acctbal"]),
        order_count,
        parse_number(row["total_orderprice"]),
    )
    return _build_context(
        row,
        *measures,
        parse_timestamp(row["updated_at"]),
        parse_timestamp(row["last_order_date"]),
    )


def extract_customers(folder: str, customers: list[dict] | None = None) -> list[dict]:
    """Map customers in known regions to staging rows, keeping the source columns. Ordered by key by default."""
    regions = {row["r_regionkey"]: row for row in table(folder, "src_regions")}
    nations = {
        row["n_nationkey"]: row | regions[row["n_regionkey"]]
        for row in table(folder, "src_nations")
        if row["n_regionkey"] in regions
    }
    orders_by_customer = group_rows(
        table(folder, "src_orders"), lambda order: order["o_custkey"]
    )
    rows = []
    for customer in table(folder, "src_customers") if customers is None else customers:
        if customer["c_nationkey"] in nations:
            row, orders = (
                customer | nations[customer["c_nationkey"]],
                orders_by_customer[customer["c_custkey"]],
            )
            last_order_at = max(
                (datetime.fromisoformat(str(order["o_orderdate"])) for order in orders),
                default=None,
            )
            total_spend = sum(order["o_totalprice"] for order in orders)
            context = _build_context(
                row,
                row["c_acctbal"],
                len(orders),
                total_spend,
                row["updated_at"],
                last_order_at,
            )
            required_values = ("customer", "tpch", str(row["c_custkey"]), row["c_name"])
            rows.append(
                row
                | dict(
                    zip(REQUIRED_FIELDS, required_values), context=canonical(context)
                )
            )
    return rows


def map_customers(
    folder: str, since: datetime | None = None, customers: list[dict] | None = None
) -> list[dict]:
    rows = extract_customers(folder, customers)
    return [
        row
        for row in rows
        if row["c_name"] and (since is None or row["updated_at"] > since)
    ]


def get_customer_watermark(folder: str) -> datetime | None:
    runs = [
        r
        for r in table(folder, "sync_runs")
        if (r["feed_name"], r["status"]) == ("tpch_customer", "succeeded")
    ]
    latest_run = max(
        runs, key=lambda run: (run["started_at"], run["run_id"]), default=None
    )
    return latest_run and parse_timestamp(latest_run["watermark_set"])


def get_max_updated_at(rows: list[dict]) -> datetime | None:
    return max((row["updated_at"].astimezone(UTC) for row in rows), default=None)


def _build_context(
    row: dict, balance, order_count, total_spend, updated_at, last_order_at
) -> dict:
    contact = {
        "phone": row["c_phone"],
        "street_address": row["c_address"],
        "comment": row["c_comment"],
    }
    return {
        "attributes": {"custkey": str(row["c_custkey"]), **contact},
        "measures": {
            "account_balance_usd": balance,
            "order_count": order_count,
            "lifetime_spend_usd": total_spend,
        },
        "actors": {"customer_name": row["c_name"]},
        "temporals": {
            "source_updated_at": format_iso_timestamp(updated_at),
            "last_order_at": format_iso_timestamp(last_order_at),
        },
        "locations": {
            "nation_key": row["n_nationkey"],
            "nation": row["n_name"],
            "region": row["r_name"],
        },
        "intents": {"market_segment": row["c_mktsegment"]},
        "processes": {
            "activity_state": "active" if order_count > 0 else "prospect",
            "order_count": order_count,
        },
    }


def extract_trigrams(text: str) -> frozenset[str]:
    normalized_chars = (
        c if c.isalpha() or unicodedata.category(c) == "Nd" else " "
        for c in text.lower()
    )
    return frozenset(
        f"  {word} "[i : i + 3]
        for word in "".join(normalized_chars).split()
        for i in range(len(word) + 1)
    )


def jaccard_similarity(left: frozenset, right: frozenset) -> float:
    return len(left & right) / max(len(left | right), 1)


def find_connected_components(edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for edge in edges:
        merged_component = set().union(*(components.get(node, {node}) for node in edge))
        components |= dict.fromkeys(merged_component, merged_component)
    return components
