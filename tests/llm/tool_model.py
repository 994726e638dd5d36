"""Pure-Python reference model of tool-call linking, one conversation at a time. Shares no code with the library."""

import re
from decimal import Decimal
from math import inf

from xxhash import xxh64_digest

from tests.support import model

_CYCLE_DEPTH = 10**9


def violations(value, schema, path: str = "$") -> list[str]:
    if isinstance(schema, bool):
        return [] if schema else [f"{path}: unexpected"]
    json_type = model.json_type(value)
    types = schema.get("type")
    size = len(value) if json_type in ("string", "array") else None

    def is_one_of(allowed: list) -> bool:
        return model.canonical(value) in map(model.canonical, allowed)

    validators = {
        "type": lambda _: json_type in types
        or ("integer" in types and isinstance(value, Decimal) and value == int(value)),
        "enum": is_one_of,
        "const": lambda expected: is_one_of([expected]),
        "minimum": lambda bound: json_type != "number" or value >= bound,
        "maximum": lambda bound: json_type != "number" or value <= bound,
        "exclusiveMinimum": lambda bound: json_type != "number" or value > bound,
        "exclusiveMaximum": lambda bound: json_type != "number" or value < bound,
        "minLength": lambda bound: json_type != "string" or size >= bound,
        "maxLength": lambda bound: json_type != "string" or size <= bound,
        "minItems": lambda bound: json_type != "array" or size >= bound,
        "maxItems": lambda bound: json_type != "array" or size <= bound,
        "pattern": lambda pattern: json_type != "string" or re.search(pattern, value),
        "anyOf": lambda options: any(
            not violations(value, option) for option in options
        ),
    }
    errors = [
        f"{path}: {name}"
        for name, is_valid in validators.items()
        if name in schema and not is_valid(schema[name])
    ]
    if json_type == "array":
        for index, item in enumerate(value):
            errors += violations(item, schema.get("items", True), f"{path}[{index}]")
    if json_type == "object":
        errors += [
            f"{path}.{name}: required"
            for name in schema.get("required", [])
            if name not in value
        ]
        for name, field_value in value.items():
            field_schema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            errors += violations(field_value, field_schema, f"{path}.{name}")
    return errors


def link(log: list[tuple], tools: dict) -> list[tuple]:
    """Return ``(conv_id, position, turn, role, call_id, errors, json)`` rows, with ``errors`` sorted."""
    return [
        (conv_id, position, *message)
        for conv_id, rows in model.group_rows(log, lambda row: row[0]).items()
        for position, (_, message) in enumerate(
            sorted(_messages_with_sort_keys(rows, tools), key=lambda pair: pair[0])
        )
    ]


def _messages_with_sort_keys(rows: list[tuple], tools: dict):
    """Yield a ``(sort_key, message)`` pair for each message in a conversation."""
    entries = []
    first_seen = {"tool_call": {}, "tool_result": {}}
    for _, turn, role, text in sorted(
        rows, key=lambda row: (_nulls_last(row[1]), _signed_hash(row[3]))
    ):
        body = model.parse_json(text) if role in first_seen else None
        entries.append(
            entry := {
                "turn": turn,
                "role": role,
                "text": text,
                **(body if isinstance(body, dict) else {}),
            }
        )
        if entry.get("id") is not None:
            first_seen[role].setdefault(entry["id"], entry)
    calls, results = first_seen.values()

    def compute_depth(call: dict, ancestors: tuple = ()) -> float:
        known_deps = [
            calls[dep_id] for dep_id in call.get("depends_on", []) if dep_id in calls
        ]
        same_turn_deps = [dep for dep in known_deps if dep["turn"] == call["turn"]]
        if call["id"] in ancestors:
            return _CYCLE_DEPTH
        return min(
            max(
                [
                    0,
                    *(
                        1 + compute_depth(dep, (*ancestors, call["id"]))
                        for dep in same_turn_deps
                    ),
                ]
            ),
            _CYCLE_DEPTH,
        )

    for entry in entries:
        turn = entry["turn"]
        role = entry["role"]
        call_id = entry.get("id")
        call, payload, errors = (
            calls.get(call_id),
            {"role": role, "content": entry["text"]},
            [],
        )
        sort_key = _nulls_last(turn), inf if role in first_seen else -1
        if role in first_seen and call_id is None:
            errors = ["malformed"]
        elif role in first_seen:
            is_first = first_seen[role][call_id] is entry
            sort_key = (
                (_nulls_last(call["turn"]), compute_depth(call))
                if is_first and call
                else sort_key
            )
            payload = {
                "role": role,
                "id": call_id,
                "name": call and call.get("name"),
                "content": entry.get("content"),
            }
            unmatched_errors = (
                ["no_call"]
                if not call
                else ["no_result"] if call_id not in results else []
            )
            errors = unmatched_errors if is_first else ["duplicate"]
            if role == "tool_call":
                name = entry.get("name")
                arguments = entry.get("arguments", {})
                dep_ids = sorted(set(entry.get("depends_on", [])))
                if (
                    isinstance(arguments, str)
                    and model.parse_json(arguments) is not None
                ):
                    arguments = model.parse_json(arguments)
                payload = {
                    "role": role,
                    "id": call_id,
                    "name": name,
                    "arguments": arguments,
                    "depends_on": dep_ids,
                }
                errors += (
                    violations(arguments, tools[name])
                    if name in tools
                    else ["unknown_tool"]
                )
                valid_dep_ids = {
                    other_id
                    for other_id, other in calls.items()
                    if _nulls_last(other["turn"]) <= sort_key[0]
                }
                if is_first and not valid_dep_ids.issuperset(dep_ids):
                    errors.append("bad_dependency")
                if is_first and compute_depth(call) == _CYCLE_DEPTH:
                    errors.append("cycle")
        text = model.canonical(payload)
        sort_key += call_id or "", role or "", _signed_hash(text), errors
        yield sort_key, (turn, role, call_id, sorted(errors), text)


def _signed_hash(text: str | None) -> int:
    return int.from_bytes(xxh64_digest((text or "").encode(), 42), signed=True)


def _nulls_last(turn: int | None) -> float:
    return inf if turn is None else turn
