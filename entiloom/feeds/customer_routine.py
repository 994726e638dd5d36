"""Plain Python version of the customer mapping, as an example row function for ``python_mapping``."""

import math
import re
from typing import Any

from entiloom.feeds.customer_mapping import SOURCE, SUBTYPE
from entiloom.functions.numbers import LONG_MAX, LONG_MIN, NUMBER_TEXT
from entiloom.functions.times import format_iso_millis, parse_epoch_micros

_NUMBER_OR_BLANK = re.compile(rf"({NUMBER_TEXT})|\s*", re.ASCII)


def map_customer_row(row: dict[str, Any]) -> dict[str, Any]:
    """Map one connector row, raising ``ValueError`` if a field is missing or cannot be parsed."""
    key, name = row["c_custkey"], row["c_name"]
    if key is None or not name:
        raise ValueError("a customer needs a key and a name")
    order_count = min(
        max(int(_parse_number_field(row, "order_count")), LONG_MIN), LONG_MAX
    )
    has_last_order = row["last_order_date"] is not None
    context = {
        "attributes": {
            "custkey": key,
            "phone": row["c_phone"],
            "street_address": row["c_address"],
            "comment": row["c_comment"],
        },
        "measures": {
            "account_balance_usd": _parse_number_field(row, "c_acctbal"),
            "order_count": order_count,
            "lifetime_spend_usd": _parse_number_field(row, "total_orderprice"),
        },
        "actors": {"customer_name": name},
        "temporals": {
            "source_updated_at": _normalize_timestamp_field(row, "updated_at"),
            "last_order_at": (
                _normalize_timestamp_field(row, "last_order_date")
                if has_last_order
                else None
            ),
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
    return dict(
        subtype=SUBTYPE,
        source=SOURCE,
        source_ref=key,
        canonical_name=name,
        context=context,
    )


def _parse_number_field(row: dict[str, Any], field: str) -> float:
    match = _NUMBER_OR_BLANK.fullmatch(row[field] or "")
    if match and math.isfinite(number := float(match[1] or 0)):
        return number
    raise ValueError(f"{field} is not a finite number")


def _normalize_timestamp_field(row: dict[str, Any], field: str) -> str:
    return format_iso_millis(parse_epoch_micros(row[field] or ""))
