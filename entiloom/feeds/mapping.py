"""Map source rows to staging rows. Row-level errors are recorded in the output rather than raised.

A mapping is a function that takes a DataFrame of source rows and adds a column ``mapped_<name>`` for
each of ``MAPPED_FIELDS``. Define one with column expressions using :func:`with_mapped_columns`, or
in plain Python using :func:`python_mapping`.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from entiloom.functions import trees
from entiloom.functions.arrow import values_of
from entiloom.functions.json_text import Layout, json_document, json_record
from entiloom.sources.table import UNREADABLE_LINE
from entiloom.store.tables import DIMENSIONS, MAPPING_ERROR, REQUIRED_FIELDS

RowMapping = Callable[[DataFrame], DataFrame]

MAPPED_FIELDS = (*REQUIRED_FIELDS, "context", "failed_field", "reason")
# ``json`` can serialise a Decimal losslessly only as a string. This sentinel marks the quotes to strip.
_UNQUOTE = f"<{uuid4().hex}>"


@dataclass(frozen=True)
class ValidationCheck:
    """A check that rejects a row when ``fails`` is true, with the reason ``<field> <complaint>``."""

    field: str
    fails: Column
    complaint: str


def first_failure(
    checks: Sequence[ValidationCheck], describe: Callable[[ValidationCheck], str]
) -> Column:
    """Return the description of the first failed check, or null if all checks pass."""
    return coalesce(*(when(check.fails, describe(check)) for check in checks))


def with_mapped_columns(
    df: DataFrame,
    *,
    subtype: Column,
    source: Column,
    source_ref: Column,
    canonical_name: Column,
    context: Mapping[str, Layout],
    checks: Sequence[ValidationCheck] = (),
) -> DataFrame:
    """Add the mapped columns using expressions that run entirely in the JVM.

    ``context`` defines the fields of each dimension; omitted dimensions are empty. A row is invalid
    if it fails any of ``checks`` or a required field is null. Only the first failure is reported.
    """
    if unknown := set(context) - set(DIMENSIONS):
        raise ValueError(f"unknown dimensions: {', '.join(sorted(unknown))}")
    required_cols = dict(
        zip(REQUIRED_FIELDS, (subtype, source, source_ref, canonical_name))
    )
    checks = [
        *checks,
        *(
            ValidationCheck(name, col.isNull(), "is missing")
            for name, col in required_cols.items()
        ),
    ]
    mapped_cols = {
        **{name: col.cast("string") for name, col in required_cols.items()},
        "context": json_document(
            df, {name: context.get(name, {}) for name in DIMENSIONS}
        ),
        "failed_field": first_failure(checks, lambda check: check.field),
        "reason": first_failure(
            checks, lambda check: f"{check.field} {check.complaint}"
        ),
    }
    return df.withColumns(
        {f"mapped_{name}": value for name, value in mapped_cols.items()}
    )


def python_mapping(
    row_fn: Callable[[dict[str, Any]], Mapping[str, Any]], key: str | None = None
) -> RowMapping:
    """Build a mapping from a pure Python function that maps a single source row.

    ``row_fn`` returns ``subtype``, ``source``, ``source_ref``, ``canonical_name`` and a ``context``
    dict. If it raises, only that row fails, and its ``source_ref`` is taken from the ``key``
    column. Rows are passed to Python in Arrow batches.
    """
    mapped_type = pa.struct([(name, pa.string()) for name in MAPPED_FIELDS])
    mapped_names = [f"mapped_{name}" for name in MAPPED_FIELDS]

    def try_map_row(row: dict[str, Any]) -> dict[str, str | None]:
        source_ref = None if row.get(key) is None else str(row[key])
        try:
            result = row_fn(row)
            mapped = {
                name: _get_required_string(result, name) for name in REQUIRED_FIELDS
            }
            mapped["context"] = _serialize_context(result["context"])
        except Exception as error:
            return {
                "source_ref": source_ref,
                "reason": trees.storable(f"{type(error).__name__}: {error}"),
            }
        return mapped

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, columns = batch.column_names, map(values_of, batch.columns)
            results = [
                try_map_row(dict(zip(names, values))) for values in zip(*columns)
            ]
            yield pa.record_batch(
                [*batch.columns, *pa.array(results, mapped_type).flatten()],
                names + mapped_names,
            )

    def map_rows(df: DataFrame) -> DataFrame:
        schema = df.withColumns(
            dict.fromkeys(mapped_names, lit(None).cast("string"))
        ).schema
        return df.mapInArrow(map_batches, schema)

    return map_rows


def apply_mapping(
    df: DataFrame,
    mapping: RowMapping,
    position_col: str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Apply a mapping, returning one row per source row with the staging and dead-letter columns.

    Failed rows have a non-null ``reason``, a ``reason_code`` and their source columns as JSON in
    ``source_payload``. Valid rows have a ``context``. The ``carry`` columns are passed through
    unchanged and excluded from the payload.
    """
    reason = F.col("mapped_reason")
    failed_field = F.col("mapped_failed_field")
    if UNREADABLE_LINE in df.columns:
        is_corrupt = F.col(UNREADABLE_LINE).isNotNull()
        reason = when(
            is_corrupt, "the line does not fit the declared schema"
        ).otherwise(reason)
        failed_field = when(is_corrupt, UNREADABLE_LINE).otherwise(failed_field)
    has_error = reason.isNotNull()
    payload = json_record(*(name for name in df.columns if name not in carry))
    return mapping(df).select(
        *carry,
        *(F.col(f"mapped_{name}").alias(name) for name in REQUIRED_FIELDS),
        when(~has_error, F.col("mapped_context")).alias("context"),
        (F.col(position_col) if position_col else lit(None))
        .cast("bigint")
        .alias("source_position"),
        failed_field.alias("failed_field"),
        reason.alias("reason"),
        when(has_error, MAPPING_ERROR).alias("reason_code"),
        when(has_error, payload).alias("source_payload"),
    )


def _get_required_string(result: Mapping[str, Any], name: str) -> str:
    if not isinstance(result[name], str):
        raise TypeError(f"{name} must be text")
    return trees.storable(result[name])


def _serialize_context(context: Any) -> str:
    json_str = json.dumps(context, allow_nan=False, default=_json_default)
    return json_str.replace(f'"{_UNQUOTE}', "").replace(f'{_UNQUOTE}"', "")


def _json_default(value: Any) -> str:
    if isinstance(value, Decimal) and value.is_finite():
        return f"{_UNQUOTE}{value}{_UNQUOTE}"
    if isinstance(value, date):
        return value.isoformat()
    raise TypeError(f"a {type(value).__name__} cannot be written as JSON")
