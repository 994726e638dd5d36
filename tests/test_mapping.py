"""Tests for timestamp and number parsing, JSON serialization, and column-based and Python mappings."""

import json
import struct
from datetime import UTC, date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.functions import col, get_json_object, lit
from pyspark.sql.types import StringType

from entiloom.feeds.customer_mapping import map_customers
from entiloom.feeds.customer_routine import map_customer_row
from entiloom.feeds.mapping import apply_mapping, python_mapping, with_mapped_columns
from entiloom.feeds.tables import CONNECTOR_FIELDS, CUSTOMER_CHANGES
from entiloom.functions import times
from entiloom.functions.documents import canonicalize
from entiloom.functions.json_text import json_document
from entiloom.functions.numbers import truncate_to_long, to_number
from tests.support import awkward, model
from tests.support.compare import assert_rows_equal, collect_dicts, collect_tuples


def create_single_column_df(spark, values, data_type="string"):
    return spark.createDataFrame([(value,) for value in values], f"value {data_type}")


def test_timestamp_parsing_matches_in_spark_and_python(spark):
    texts = [
        *awkward.TIME_TEXTS,
        *awkward.BAD_TIMES,
        "2026-04-01T00:00:60",
        "2026-04-01T00:00:00+0200",
    ]
    actual = collect_tuples(
        create_single_column_df(spark, texts).select(times.parse_time(col("value")))
    )
    assert actual == [(model.parse_timestamp(text),) for text in texts]
    assert [(times.parse_datetime(text),) for text in awkward.TIME_TEXTS] == actual[
        : len(awkward.TIME_TEXTS)
    ]
    for text in texts[len(awkward.TIME_TEXTS) :]:
        with pytest.raises(ValueError):
            times.parse_datetime(text)


def test_timestamps_are_formatted_in_utc_during_session_dst_overlap(spark):
    cases = [
        (
            datetime(2026, 4, 4, 16, tzinfo=UTC),
            "2026-04-04T16:00:00.000Z",
            "2026-04-04 16:00:00+00",
        ),
        (
            datetime(2026, 4, 4, 17, 0, 0, 500_400, UTC),
            "2026-04-04T17:00:00.500Z",
            "2026-04-04 17:00:00.5004+00",
        ),
        (
            datetime(1969, 1, 1, 0, 0, 0, 999_999, UTC),
            "1969-01-01T00:00:00.999Z",
            "1969-01-01 00:00:00.999999+00",
        ),
    ]
    timestamps_df = create_single_column_df(
        spark, [case[0] for case in cases], "timestamp"
    )
    value = col("value")
    assert (
        collect_tuples(
            timestamps_df.select(
                value, times.iso_millis(value), times.format_timestamp_micros(value)
            )
        )
        == cases
    )


def test_utc_offset_can_roll_over_to_five_digit_year(spark):
    max_timestamp = times.parse_time(lit("9999-12-31T23:59:59-05:00"))
    assert collect_tuples(spark.range(1).select(times.iso_millis(max_timestamp))) == [
        ("+10000-01-01T04:59:59.000Z",)
    ]


def test_parses_numeric_strings(spark):
    texts = [*awkward.NUMBER_TEXTS, *awkward.BAD_NUMBERS]
    parsed_df = create_single_column_df(spark, texts).select(
        to_number(col("value"), StringType())
    )
    assert collect_tuples(parsed_df) == [(model.parse_number(text),) for text in texts]


def test_truncate_to_long_rounds_toward_zero_and_clamps_on_overflow(spark):
    numbers_df = create_single_column_df(
        spark, [2.9, -2.9, 1e30, -1e30, None], "double"
    )
    assert collect_tuples(numbers_df.select(truncate_to_long(col("value")))) == [
        (2,),
        (-2,),
        (2**63 - 1,),
        (-(2**63),),
        (None,),
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_exact_types_serialize_to_canonical_json(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    amounts = [None, *map(Decimal, ["0", "100", "-0.5", "0.000000001", "-1234.56"])]
    values = [
        (text, amount, [text]) for text, amount in zip(awkward.TEXTS, amounts * 2)
    ]
    df = session.createDataFrame(
        values, "text string, amount decimal(20,10), list array<string>"
    )
    layout = {
        "z": {"amount": df.amount, 'q"': df.text},
        "a": {},
        "l": df.list,
        "t": {"t": df.text},
    }
    expected = [
        {"z": {"amount": a, 'q"': t}, "a": {}, "l": items, "t": {"t": t}}
        for t, a, items in values
    ]
    assert collect_tuples(df.select(json_document(df, layout))) == [
        (model.canonical(doc),) for doc in expected
    ]


def test_doubles_serialize_to_shortest_round_trip_representation(spark):
    rng = Random(1)
    doubles = [0.1, 2e23, 1e23, 5e-324, 2e-3, 1e7, -1.7976931348623157e308]
    doubles += [rng.randrange(10**12) / 100 for _ in range(500)]
    doubles += [rng.uniform(-1, 1) * 10 ** rng.randrange(-5, 25) for _ in range(2_000)]
    doubles += [
        struct.unpack("d", struct.pack("q", rng.randrange(2**62)))[0]
        for _ in range(500)
    ]
    df = create_single_column_df(spark, doubles, "double")
    serialized = collect_tuples(df.select(json_document(df, {"v": col("value")})))
    assert [model.parse_json(text)["v"] for (text,) in serialized] == [
        Decimal(repr(double)) for double in doubles
    ]


def test_maps_prospect_with_large_key_and_null_fields(spark):
    row = dict.fromkeys(CONNECTOR_FIELDS) | {
        "c_custkey": "9007199254740993",
        "c_name": " Padded ",
        "c_acctbal": "-12.50",
        "updated_at": "2026-04-01 11:30:00.1239+02",
        "n_nationkey": 7,
    }
    df = spark.createDataFrame(
        [row], ", ".join(map(" ".join, CONNECTOR_FIELDS.items()))
    )
    (mapped,) = collect_dicts(apply_mapping(df, map_customers))
    assert [mapped[name] for name in model.REQUIRED_FIELDS] == [
        "customer",
        "tpch",
        "9007199254740993",
        " Padded ",
    ]
    assert json.loads(mapped["context"]) == {
        "attributes": {
            "custkey": "9007199254740993",
            "phone": None,
            "street_address": None,
            "comment": None,
        },
        "measures": {
            "account_balance_usd": -12.5,
            "order_count": 0,
            "lifetime_spend_usd": 0,
        },
        "actors": {"customer_name": " Padded "},
        "temporals": {
            "source_updated_at": "2026-04-01T09:30:00.123Z",
            "last_order_at": None,
        },
        "locations": {"nation_key": 7, "nation": None, "region": None},
        "intents": {"market_segment": None},
        "processes": {"activity_state": "prospect", "order_count": 0},
    }


def test_python_mapping_matches_column_mapping(spark, awkward_folder):
    changes_df = CUSTOMER_CHANGES.load(spark, awkward_folder)
    column_mapped_df, python_mapped_df = (
        apply_mapping(changes_df, mapping, "feed_offset").select(
            "source_position", "source_ref", "source_payload", canonicalize("context")
        )
        for mapping in (
            map_customers,
            python_mapping(map_customer_row, key="c_custkey"),
        )
    )
    assert_rows_equal(python_mapped_df, collect_tuples(column_mapped_df))


def test_python_mapping_preserves_decimal_precision(spark):
    def map_row(row):
        context = {"amount": Decimal(row["value"])}
        return {
            "subtype": "thing",
            "source": "test",
            "source_ref": "1",
            "canonical_name": "One",
            "context": context,
        }

    df = create_single_column_df(
        spark, ["12345678901234567.89", "-1E+30", "NaN"]
    ).coalesce(1)
    contexts = [
        row["context"]
        for row in collect_dicts(apply_mapping(df, python_mapping(map_row)))
    ]
    assert contexts == ['{"amount": 12345678901234567.89}', '{"amount": -1E+30}', None]


def test_customer_mappings_match_on_boundary_timestamps(spark):
    timestamps = [
        "0001-01-01T00:00:00+14",
        "0001-01-01",
        "9999-12-31T23:59:59.9999-05:30",
        "9999-12-31 23:59:59.999999",
    ]
    base_row = dict.fromkeys(CONNECTOR_FIELDS) | {"c_custkey": "1", "c_name": "One"}
    schema = ", ".join(map(" ".join, CONNECTOR_FIELDS.items()))
    df = spark.createDataFrame(
        [base_row | {"updated_at": timestamp} for timestamp in timestamps], schema
    )
    updated_at_col = get_json_object("context", "$.temporals.source_updated_at")
    column_mapped_rows = collect_tuples(
        apply_mapping(df, map_customers).select(updated_at_col)
    )
    assert (
        collect_tuples(
            apply_mapping(df, python_mapping(map_customer_row)).select(updated_at_col)
        )
        == column_mapped_rows
    )
    assert column_mapped_rows[0] == ("0000-12-31T10:00:00.000Z",)


def test_python_mapping_isolates_errors_per_row(spark):
    def map_row(row):
        result = {
            "subtype": "thing",
            "source": "test",
            "source_ref": "1",
            "canonical_name": "One",
        }
        return {
            "fine": result
            | {"context": {"price": Decimal("2.50"), "day": date(2026, 4, 1)}},
            "no text": result | {"source_ref": 1, "context": {}},
            "no JSON": result | {"context": {"price": float("nan")}},
            "nothing": None,
        }[row["value"]]

    df = create_single_column_df(
        spark, ["no text", "fine", "no JSON", "nothing", "raises"]
    ).coalesce(1)
    mapped = collect_dicts(apply_mapping(df, python_mapping(map_row)))
    assert [row["reason"] is None for row in mapped] == [
        False,
        True,
        False,
        False,
        False,
    ]
    assert json.loads(mapped[1]["context"]) == {"price": 2.5, "day": "2026-04-01"}
    assert json.loads(mapped[4]["source_payload"]) == {"value": "raises"}


def test_column_mapping_rejects_null_required_fields_and_unknown_dimensions(spark):
    df = create_single_column_df(spark, [None])
    value = col("value")
    required_cols = {
        "subtype": lit("thing"),
        "source": lit("test"),
        "source_ref": value,
        "canonical_name": value,
    }
    mapped_df = apply_mapping(
        df,
        lambda source_df: with_mapped_columns(source_df, **required_cols, context={}),
    )
    assert collect_tuples(mapped_df.select("failed_field", "context")) == [
        ("source_ref", None)
    ]
    with pytest.raises(ValueError, match="feelings"):
        with_mapped_columns(df, **required_cols, context={"feelings": {}})
