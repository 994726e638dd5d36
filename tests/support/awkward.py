"""Generators for small edge-case tables. All data, including the malformed text, is synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

DOUBLE_PRECISION_LIMIT = 2**53
NAMES = [
    *["Walk-in Account"] * 9,
    *("walk-in  account", "Account, Walk-In", "Walkin Acount", "", " ", "--", "a", "A"),
    *(
        "Café Brume",
        "Cafe\u0301 Brume",
        'Quote " and \\ Co',
        "Line\nBreak Ltd",
        "Жук Тихий",
        "𝐀𝐁 𝐂😀",
    ),
    *(
        "Brisk Orchard",
        "Brisk Orchard ",
        "Brisk Orchards",
        "Brisk Orchard Ltd",
        "Mellow Quay",
        "Melow Quay",
    ),
]
TEXTS = [
    None,
    "",
    " ",
    "plain",
    "tab\there",
    'a "b" \\ c',
    "two\r\nlines",
    "ünï 😀 ",
    "[x]",
    "it's",
    "\x01",
]
TIMESTAMPS = [
    datetime(2026, month, day, hour, tzinfo=UTC) + timedelta(microseconds=micros)
    for month, day, hour in [
        (3, 8, 7),
        (4, 1, 0),
        (4, 4, 0),
        (4, 4, 16),
        (4, 8, 2),
        (4, 10, 23),
        (4, 12, 6),
    ]
    for micros in (-1, 0, 1, 500_400)
]
NUMBER_TEXTS = [
    None,
    "",
    " \t",
    "0",
    "-0",
    " 12.50 ",
    "+.5",
    "40.",
    "-0.9",
    "1e3",
    "2e23",
    "5e-324",
    "-1E30",
    "0.1",
]
BAD_NUMBERS = [
    "NaN",
    "12f",
    "1,204.50",
    "Infinity",
    "1e999",
    "0x10",
    ".",
    "1 2",
    "\u00a01",
    "١",
]
TIME_TEXTS = [
    *(
        "2026-04-01",
        "2026-04-01 00:00:00",
        "2026-04-01T02:00:00+02",
        "2026-03-31T18:30:00.000001-05:30",
    ),
    *(
        "2026-04-05T02:30:00.9999999Z",
        "2026-10-04 02:30:00",
        "1969-12-31T23:59:59.9995Z",
        "2024-02-29",
    ),
]
BAD_TIMES = [
    "",
    "soon",
    "2026-02-30",
    "2026-04-01T24:00:00Z",
    " 2026-04-01",
    "2026-04-01\n",
    "2026-4-1",
    "2026-04-01Z",
]
KEYS = ["a", "b", "a.b", "A", "", "é", "\uffff", "😀"]
LEAVES = [
    *(
        "null",
        "true",
        "false",
        "1",
        "1.0",
        "1e0",
        '"1"',
        "0",
        "-0.0",
        "2.50",
        "1E+2",
        "9007199254740993",
    ),
    *('""', '"x"', '"\\u0078"', '"\\u001f\\/\\\\u001f"'),
    *("{}", "[]", '[1, {"b": 1.0, "a": null}]', '[1.0,{"a":null,"b":1}]'),
]
INVALID_JSON = [
    "",
    "{",
    '{"a": 1} tail',
    '{"attributes": {"a": 1}}, "b": 2',
    "{}, {}",
    '{"a": NaN}',
    "{'a': 1}",
]
FIELD_VALUES = [
    *LEAVES,
    *(
        '"active"',
        '"2026-04-01T00:00:00.5+05:30"',
        '"2026-02-30T00:00:00Z"',
        '"2026-04-01 00:00:00Z"',
        '{"k": 1}',
    ),
]
CONTEXT_FIELDS = [
    ("customer", "attributes", "a", "string", False, True, None),
    ("customer", "attributes", "a.b", "anything", False, False, None),
    ("customer", "attributes", "b", "object", False, False, None),
    ("customer", "measures", "account_balance_usd", "number", False, True, None),
    ("customer", "measures", "a", "integer", False, False, None),
    ("customer", "processes", "activity_state", "string", False, True, ["active"]),
    ("customer", "temporals", "source_updated_at", "datetime", False, True, None),
    ("vendor", "attributes", "a", "boolean", True, True, None),
    ("vendor", "measures", "a", "array", True, False, None),
]
FIELD_CHANGES = [
    ("customer", "measures", "a", "any", False, True, None),
    ("customer", "attributes", "a", "string", False, False, None),
    ("customer", "a", "a", "any", False, True, None),
]


def write_tables(folder: Path, tables: dict[str, list[tuple]], schema_dir: str) -> str:
    """Write each table to Parquet, using the schema of the matching table in ``schema_dir``."""
    for name, rows in tables.items():
        schema = pq.read_schema(f"{schema_dir}/{name}.parquet").remove_metadata()
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=64)
    return str(folder)


def build_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = Random(seed)
    feed_rows = _generate_customer_feed(rng)
    tables = {
        **_generate_source_tables(rng),
        **_generate_warehouse_tables(rng),
        "customer_feed": feed_rows,
        "partition_messages": _generate_messages(rng),
        "staging_rows": _generate_staging_rows(rng),
        "entities": _generate_entities(rng),
        "change_log": _generate_change_log(rng),
        "dead_letters": _generate_dead_letters(rng, feed_rows)
        + _generate_bulk_api_dead_letters(Random(seed)),
        "sync_runs": _generate_runs(rng),
        "context_fields": list(CONTEXT_FIELDS),
        "events": _generate_events(rng),
        "context_field_changes": list(FIELD_CHANGES),
        **_generate_partner_tables(Random(seed)),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def random_nested_json(rng: Random, depth: int = 3) -> str:
    """Generate JSON text from a small key set, so objects and scalars often overwrite each other in merges."""
    if depth == 0 or rng.random() < 0.3:
        return rng.choice(LEAVES)
    keys = rng.sample(KEYS[: rng.choice((3, 3, 8))], rng.randint(0, 3))
    return _format_json_object(
        rng, {key: random_nested_json(rng, depth - 1) for key in keys}
    )


def random_document(rng: Random) -> str:
    draw = rng.random()
    if draw < 0.05:
        return rng.choice(INVALID_JSON)
    if draw < 0.45:
        return random_nested_json(rng)
    dimensions: dict[str, dict] = {}
    for _, dimension, field, *_ in rng.sample(CONTEXT_FIELDS, rng.randint(1, 3)):
        dimensions.setdefault(dimension, {})[field] = rng.choice(FIELD_VALUES)
    members = {
        name: _format_json_object(rng, fields) for name, fields in dimensions.items()
    }
    return _format_json_object(
        rng, members | ({"measures": random_nested_json(rng, 1)} if draw > 0.9 else {})
    )


def _format_json_object(rng: Random, members: dict[str, str]) -> str:
    whitespace = rng.choice(["", " ", "\n"])
    ensure_ascii = rng.random() < 0.5
    entries = (
        f"{json.dumps(key, ensure_ascii=ensure_ascii)}:{whitespace}{value}"
        for key, value in members.items()
    )
    return f"{whitespace}{{{','.join(entries)}}}"


def _random_amount(rng: Random) -> Decimal:
    return Decimal(rng.choice([0, 100, 1_000, -5, 250, 123_456, -99_999])) / 100


def _generate_source_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    customer_keys = [
        -3,
        0,
        *range(5, 200, 5),
        *range(DOUBLE_PRECISION_LIMIT, DOUBLE_PRECISION_LIMIT + 20),
        2**62,
    ]
    customers = [
        (
            key,
            choice(NAMES),
            choice(TEXTS),
            choice([-1, 0, 1, 1, 2, 3, 10, 99]),
            choice(TEXTS),
            _random_amount(rng),
        )
        + (
            choice([None, "", "TOYS", "toys", "null", "it's"]),
            choice(TEXTS),
            choice(TIMESTAMPS),
        )
        for key in customer_keys
    ]
    orders = [
        (
            key,
            choice([*customer_keys[::3], *[5] * 10, 7]),
            choice("NDX"),
            _random_amount(rng),
            choice(TIMESTAMPS).date(),
        )
        + (
            choice([None, "", "HIGH", "high"]),
            choice(TIMESTAMPS) - timedelta(days=choice([0, rng.randrange(60)])),
        )
        for key in [-(2**62) - 9, *range(150), DOUBLE_PRECISION_LIMIT + 1, 2**62 + 9]
    ]
    return {
        "src_regions": [(0, "NORTH"), (1, 'S"OUTH')],
        "src_nations": [
            (-1, "MINUS", 0),
            (0, "ZERO", 0),
            (1, "ÜNE", 1),
            (2, "", 1),
            (3, "ASTRAY", 9),
            (10, "TEN", 0),
        ],
        "src_customers": customers,
        "src_orders": orders,
    }


def _generate_warehouse_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    amounts = [
        *[0.1, 0.2, -7.25, 1e-5, 1234.56, 3e20, 0.0] * 5,
        None,
        float("nan"),
        float("inf"),
    ]
    order_dates = [None, datetime(2001, 4, 1), datetime(1969, 10, 5, 2, 30, 0, 999_999)]
    return {
        "region": [(0, "NORTH"), (1, None)],
        "nation": [(0, "ZERO", 0), (1, None, 1), (2, "ASTRAY", 9)],
        "customer": [
            (
                key,
                choice([None, *NAMES]),
                choice([None, 0, 0, 1, 1, 2]),
                choice(amounts),
                choice(TEXTS),
            )
            for key in range(80)
        ],
        "orders": [
            (
                key,
                choice([None, *range(0, 90, 2)]),
                "F",
                choice(amounts),
                choice(order_dates),
                None,
            )
            for key in range(120)
        ],
    }


def _generate_customer_feed(rng: Random) -> list[tuple]:
    choice = rng.choice

    def sample_value(valid: list, invalid: list):
        return choice(invalid if rng.random() < 0.08 else valid)

    rows = [
        (
            offset,
            choice(TIMESTAMPS),
            sample_value(
                [
                    "5",
                    "5",
                    "05",
                    "10",
                    "-3",
                    " 15",
                    str(DOUBLE_PRECISION_LIMIT + 1),
                    "x",
                ],
                [None, ""],
            ),
        )
        + (
            sample_value(NAMES, [None]),
            choice(TEXTS),
            choice([None, 1, 2]),
            choice(TEXTS),
            sample_value(NUMBER_TEXTS, BAD_NUMBERS),
        )
        + (
            choice(TEXTS),
            choice(TEXTS),
            sample_value(TIME_TEXTS, [None, *BAD_TIMES]),
            choice([None, 1, DOUBLE_PRECISION_LIMIT + 1]),
        )
        + (
            choice(TEXTS),
            choice([None, 0]),
            choice(TEXTS),
            sample_value(NUMBER_TEXTS, BAD_NUMBERS),
        )
        + (
            sample_value(NUMBER_TEXTS, BAD_NUMBERS),
            sample_value([None, *TIME_TEXTS], BAD_TIMES),
        )
        for offset in range(-6, 900, 3)
    ]
    return rows + rng.choices(rows, k=30)


def _generate_messages(rng: Random) -> list[tuple]:
    natural_template = '{"kind": "natural", "column": "%s", "value": %s}'
    range_template = '{"kind": "range", "column": "%s", "start": %s, "end": %s}'
    filters = [
        *(
            natural_template % ("c_nationkey", value)
            for value in ("1", '"1"', '"01"', "null", "-1", "77", "[1]")
        ),
        *(
            natural_template % ("c_mktsegment", value)
            for value in ('"TOYS"', '""', '"null"', "null")
        ),
        *(
            natural_template % ("c_custkey", DOUBLE_PRECISION_LIMIT + 1),
            natural_template % ("c_name", '"a"'),
            natural_template % ("C_NATIONKEY", 1),
        ),
        *(
            range_template % ("c_custkey", *bounds)
            for bounds in [
                (0, 50),
                (DOUBLE_PRECISION_LIMIT + 1, DOUBLE_PRECISION_LIMIT + 4),
                (4.5, 10.5),
                (9, 9),
                (50, 0),
            ]
        ),
        *(
            range_template % ("c_custkey", *bounds)
            for bounds in [(-1e30, 1e30), (10**25, 10**26), ('"0"', 9), (0, "null")]
        ),
        *(
            range_template % ("c_nationkey", -1, 2),
            range_template % ("c_mktsegment", 0, 9),
        ),
        *(
            '{"kind": "natural", "column": "c_custkey"}',
            '{"kind": "null", "column": "c_mktsegment"}',
        ),
        *('{"column": "c_custkey", "value": 5}', "[]", "null", *INVALID_JSON),
    ]
    watermarks = [None, "", "2026-04-01", "2026-04-04 18:00:00+02", "soon"]
    rows = [
        (
            f"m{index}-{since}",
            "tpch_customer",
            rng.choice(["initial", "incremental"]),
            f"b{index % 3}",
            "r",
        )
        + (f"p{index % 5}", source_filter, since, TIMESTAMPS[0])
        for index, source_filter in enumerate(filters)
        for since in rng.sample(watermarks, 3)
    ]
    return rows + rng.choices(rows, k=10)


def _generate_staging_rows(rng: Random) -> list[tuple]:
    choice = rng.choice
    rows = [
        (
            choice([*["customer"] * 9, "vendor", "vendor", "site", ""]),
            choice([*["crm", "tpch"] * 9, " ", ""]),
        )
        + (
            choice(["", *map(str, range(0, 3_000, 5))]),
            choice(NAMES),
            random_document(rng),
        )
        + (
            choice(["b0", "b0", "b1", "b2", "b9"]),
            "p",
            choice(["initial", "incremental", "incremental"]),
        )
        + (choice(TIMESTAMPS), choice([None, None, choice(TIMESTAMPS)]))
        + (
            choice([*[None] * 12, "", "Late", "late"]),
            choice(["tpch_customer", "crm_customer"]),
        )
        for _ in range(500)
    ]
    chained_rows = [
        (
            "site",
            "estate",
            str(index // 2),
            f"Yard {(index + 1) // 2 * 37 % 41}",
            "{}",
            "b4",
            "p",
            "initial",
        )
        + (TIMESTAMPS[0], TIMESTAMPS[1], None, "estate_site")
        for index in range(80)
    ]
    failed_rows = [
        (
            "site",
            "estate",
            "h",
            "Held",
            "{}",
            "b5",
            "p",
            "initial",
            TIMESTAMPS[0],
            None,
            "stuck",
            "estate_site",
        )
    ]
    retried_rows = [
        (*row[:4], f"{row[4]} ", *row[5:]) for row in rng.choices(rows, k=60)
    ]
    rows += chained_rows + failed_rows + retried_rows
    return [
        (staging_id, *row)
        for staging_id, row in zip(rng.sample(range(-50, 9_000), len(rows)), rows)
    ]


def _generate_entities(rng: Random) -> list[tuple]:
    choice = rng.choice
    entity_keys = [
        (subtype, name)
        for subtype in ("customer", "vendor", "")
        for name in sorted(set(NAMES))
    ]
    return [
        (
            index * 3,
            subtype,
            choice(["crm", "tpch"]),
            choice(["", "5", "10", str(index)]),
            name,
        )
        + (random_document(rng), choice(TIMESTAMPS), choice(TIMESTAMPS))
        for index, (subtype, name) in enumerate(rng.sample(entity_keys, 40))
    ]


def _generate_change_log(rng: Random) -> list[tuple]:
    choice = rng.choice

    def generate_metadata() -> str | None:
        counts = ["3", "3.0", "3.5", '"3"', "1e2", str(2**63), str(2**63 - 1), "null"]
        members = {
            "subtype": choice(['"customer"', '"customer"', '""', "5"]),
            "canonical_name": choice(['"Café"', "7", '{"a": 1}']),
            "changed_paths": choice(
                [
                    '["a", "a", "$"]',
                    '["a.b", 1, null, ["a"], "1"]',
                    "[]",
                    '"a"',
                    '{"a": "b"}',
                ]
            ),
            "feed_name": choice(['"one"', '"One"', '""', '"two"', "1", "null"]),
            "batch_id": choice(['"b1"', "1"]),
            "inserted_count": choice(counts),
            "rejected_count": choice(counts),
        }
        metadata_json = _format_json_object(
            rng, {key: value for key, value in members.items() if rng.random() < 0.9}
        )
        return choice(
            [
                *[metadata_json] * 12,
                None,
                "",
                "{",
                f"[{metadata_json}]",
                f"{metadata_json} tail",
            ]
        )

    change_types = ["created", "updated", "updated", "initial_load", "Updated"]
    return [
        (
            log_id,
            choice(change_types),
            choice([None, 1, 0, 0, 0, *range(0, 90, 3)]),
            generate_metadata(),
            choice(TIMESTAMPS),
        )
        for log_id in range(-9, 900, 3)
    ]


def _generate_dead_letters(rng: Random, feed_rows: list[tuple]) -> list[tuple]:
    choice = rng.choice
    fields = """c_custkey c_name c_address c_nationkey c_phone c_acctbal c_mktsegment c_comment updated_at
                n_nationkey n_name n_regionkey r_name order_count total_orderprice last_order_date""".split()

    def generate_payload() -> str:
        members = dict(zip(fields, choice(feed_rows)[2:]))
        members |= choice(
            [
                {},
                {"c_custkey": DOUBLE_PRECISION_LIMIT + 1},
                {"c_acctbal": 2.5},
                {"c_name": True},
                {"order_count": [1]},
            ]
        )
        payload_json = json.dumps(
            {
                key: value
                for key, value in members.items()
                if value is not None or choice([0, 1])
            }
        )
        return choice([*[payload_json] * 12, f"[{payload_json}]", "null", "{"])

    return [
        (
            index * 2,
            choice(["tpch_customer"] * 4 + ["crm_customer"]),
            "b1",
            choice([None, "p"]),
        )
        + (
            choice([None, "", "5", "10", *map(str, range(0, 200, 25))]),
            generate_payload(),
        )
        + (
            choice(["TRANSFORM_ERROR"] * 4 + ["BULK_API_ERROR"]),
            "old",
            choice(TIMESTAMPS),
            choice([None] * 4 + TIMESTAMPS[:1]),
        )
        for index in range(150)
    ]


def _generate_bulk_api_dead_letters(rng: Random) -> list[tuple]:
    def generate_payload() -> str:
        subtype = rng.choice(["customer", "site"])
        required_fields = {
            "subtype": subtype,
            "source": "crm",
            "source_ref": "5",
            "canonical_name": "A",
        }
        members = {
            name: rng.choice([f'"{text}"'] * 20 + ['""', "5", "null"])
            for name, text in required_fields.items()
        }
        return _format_json_object(
            rng,
            members
            | rng.choice(
                [{"context": random_document(rng)}] * 9 + [{}, {"context": '"{}"'}]
            ),
        )

    return [
        (
            index * 2 + 1,
            "crm_customer",
            "b2",
            "p",
            "5",
            generate_payload(),
            "BULK_API_ERROR",
            "old",
            TIMESTAMPS[0],
            None,
        )
        for index in range(80)
    ]


def _generate_partner_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    subtypes = ["customer", "customer", "vendor", ""]
    records = [
        (
            record_id,
            choice(subtypes),
            choice(["guild", "guild", "bureau", ""]),
            choice(["", *"abcdefgh"]),
            choice(NAMES),
        )
        + (random_document(rng),)
        for record_id in range(-4, 400, 2)
    ]
    verdicts = ["same", "same", "different", "unsure", "Same"]
    reviews = [
        (
            review_id,
            choice(subtypes),
            choice(NAMES),
            choice(NAMES),
            choice(verdicts),
            choice([None, "r1"]),
            choice(TIMESTAMPS),
        )
        for review_id in range(150)
    ]
    return {"partner_records": records, "name_reviews": reviews}


def _generate_runs(rng: Random) -> list[tuple]:
    choice = rng.choice

    def generate_run(index: int) -> tuple:
        feed_name = choice(["tpch_customer", "crm_customer", "Crm_customer"])
        started_at = choice(TIMESTAMPS)
        duration_seconds = choice([None, 0, -5, 1e-6, 0.5, 40, 899, 86_400 * 3])
        finished_at = (
            None
            if duration_seconds is None
            else started_at + timedelta(seconds=duration_seconds)
        )
        status = choice(["succeeded", "succeeded", "failed", "failed", "running"])
        batch_id = choice(
            ["b1", "b4", "b7"] if status == "running" else ["b0", "b1", "b8"]
        )
        return (
            (
                f"r{index}",
                feed_name,
                choice(["initial", "incremental"]),
                batch_id,
                started_at,
                finished_at,
                None,
            )
            + (choice([None, "", "soon", *TIME_TEXTS]), status, choice([None, "boom"]))
            + (choice([None, 0, 10, 2**31 - 1]), choice([None, 0, 3]))
        )

    latest_ts = TIMESTAMPS[-1] + timedelta(hours=1)
    return [
        *map(generate_run, range(250)),
        (
            "y",
            "tpch_customer",
            "initial",
            "b8",
            latest_ts,
            latest_ts,
            None,
            "2026-04-09",
            "succeeded",
            None,
            1,
            0,
        ),
        (
            "z",
            "tpch_customer",
            "initial",
            "b8",
            latest_ts,
            latest_ts,
            None,
            "2026-04-04 02:00:00+02",
            "succeeded",
            None,
            1,
            0,
        ),
        (
            "blank",
            "crm_customer",
            "initial",
            "b8",
            latest_ts,
            latest_ts,
            None,
            "",
            "succeeded",
            None,
            1,
            0,
        ),
        (
            "never",
            "legal_lease",
            "initial",
            "b6",
            TIMESTAMPS[0],
            None,
            None,
            "2026-04-01",
            "failed",
            "boom",
            None,
            None,
        ),
    ]


def _generate_events(rng: Random) -> list[tuple]:
    choice = rng.choice
    event_times = [
        None,
        *(
            datetime.combine(date(2024, 10, 6), timestamp.time())
            for timestamp in TIMESTAMPS
        ),
    ]
    values = [None, float("nan"), float("-inf"), 0.1, 2e23, -3.0]

    def generate_props() -> str | None:
        return choice(
            [
                *[random_nested_json(rng)] * 9,
                None,
                '{"a": 1, "a": {"b": 2}}',
                choice(INVALID_JSON),
            ]
        )

    rows = [
        (rng.randrange(4), choice(event_times), choice([None, 1, 1, 1, *range(2, 9)]))
        + (choice([None, "", "view", "view", "View"]), choice(values), generate_props())
        for _ in range(500)
    ]
    return rows + rng.choices(rows, k=50)
