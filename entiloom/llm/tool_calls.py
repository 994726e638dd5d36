"""Convert chat logs with tool calls into linked, ordered and validated training messages in canonical JSON.

A log has one row per message, ``conv_id, turn, role, text``. Two roles carry JSON in their text::

    tool_call      {"id": "b", "name": "fetch", "arguments": {...}, "depends_on": ["a"]}
    tool_result    {"id": "b", "content": ...}

Calls within a turn may be logged in any order, and results are logged as they arrive. This module uses
only built-in DataFrame functions and never collects a large conversation into one row or one task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_sort,
    asc_nulls_last,
    col,
    concat,
    count,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    nvl,
    parse_json,
    regexp_replace,
    spark_partition_id,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from entiloom.llm.tool_schemas import Schema, find_violations
from entiloom.llm.topological import INFINITE_DEPTH, compute_dependency_depths
from entiloom.operators.skew import number_rows, salt_join_sides
from entiloom.store.scratch import materialize

CALL, RESULT = "tool_call", "tool_result"

# Match an escaped backslash or surrogate pair, and the start of any surrogate. Lone surrogates are invalid Unicode.
_VALID_ESCAPE = r"\\\\|\\u[dD][89abAB]..\\u[dD][c-fC-F].."
_SURROGATE_ESCAPE = r"\\u[dD][89a-fA-F]"


def link_tool_calls(log: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per message: ``conv_id, position, turn, role, call_id, errors, json``.

    ``tools`` maps each tool to the JSON Schema of its arguments. ``position`` is zero-based within the
    conversation. Within a turn, plain messages come first, then calls ordered by dependency depth and
    id, each immediately followed by its result. ``json`` has sorted keys, no extra whitespace and no
    trailing zeros; arguments that were logged as a JSON string are decoded.

    No rows are dropped. ``errors`` lists each row's validation errors:

    - ``malformed``: not a JSON object with an id. This includes null or empty text, duplicate keys, lone
      surrogates and values too large for a variant. The raw text is kept as the message content.
    - ``duplicate``: an earlier call (or result) in the conversation has the same id, e.g. a repeated row.
    - ``no_result``, ``no_call``: no matching result or call. An orphaned result stays in its own turn.
    - ``unknown_tool``, or the violations of the tool's schema.
    - ``bad_dependency``: the call depends on a call that does not exist or is in a later turn.
    - ``cycle``: the call is blocked by a dependency cycle and is placed last in its turn.

    Rows with a null ``conv_id`` form one conversation, null turns sort last, and ties are broken by a
    hash of the message. Other columns are ignored, and an empty log produces an empty result.
    """
    rows = log.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "string(role) AS role",
        "string(text) AS text",
    )
    is_tool = nvl(col("role").isin(CALL, RESULT), lit(False))
    parsed = materialize(
        _parse_messages(rows.filter(is_tool), tools), "tool-messages"
    ).rows
    well_formed = parsed.filter("key.call_id IS NOT NULL")
    malformed = parsed.filter("key.call_id IS NULL")
    links = materialize(
        _pair_calls_with_results(well_formed),
        "tool-links",
        most_messages=nvl(F.max("messages"), lit(0)),
    )
    links_with_depth = links.rows.drop("messages").join(
        _compute_call_depths(links.rows).hint("shuffle_hash"), "key", "left"
    )
    linked = _salted_hash_join(
        well_formed, links_with_depth, "key", "rank", links.measures["most_messages"]
    )
    linked = linked.unionByName(malformed, allowMissingColumns=True)
    plain_messages = rows.filter(~is_tool).select(
        "conv_id",
        "turn",
        "role",
        array().cast("array<string>").alias("errors"),
        _to_canonical_json(content=col("text"), role=col("role")).alias("json"),
        col("turn").alias("shown_in"),
        spark_partition_id().alias("origin"),
    )
    messages = _with_position(
        _build_tool_messages(linked).unionByName(
            plain_messages, allowMissingColumns=True
        )
    )
    return messages.select(
        "conv_id", "position", "turn", "role", "call_id", "errors", "json"
    )


def _parse_messages(df: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Parse and validate each call and result once. ``rank`` orders messages that share an id."""

    def get_field(name: str, data_type: str = "variant") -> Column:
        return try_variant_get("message", f"$.{name}", data_type)

    is_valid_unicode = ~regexp_replace("text", _VALID_ESCAPE, "").rlike(
        _SURROGATE_ESCAPE
    )
    # explode(array(...)) stops Catalyst from re-parsing the JSON in every expression that uses it.
    df = df.select(
        "*",
        explode(array(when(is_valid_unicode, try_parse_json("text")))).alias("message"),
    )
    raw_arguments = nvl(get_field("arguments"), parse_json(lit("{}")))
    decoded_arguments = when(
        to_json(raw_arguments).startswith('"'),
        try_parse_json(get_field("arguments", "string")),
    )
    df = df.select(
        "*", explode(array(nvl(decoded_arguments, raw_arguments))).alias("arguments")
    )
    call_id = get_field("id", "string")
    name = get_field("name", "string")
    is_call = col("role") == CALL
    errors = when(call_id.isNull(), lit(["malformed"])).when(~is_call, array())
    for tool, schema in tools.items():
        errors = errors.when(name == tool, find_violations(col("arguments"), schema))
    return df.select(
        struct("conv_id", call_id.alias("call_id")).alias("key"),
        "turn",
        "role",
        when(is_call, name).alias("name"),
        when(is_call, array_distinct(get_field("depends_on", "array<string>"))).alias(
            "needs"
        ),
        when(call_id.isNull(), col("text").cast("variant"))
        .when(is_call, col("arguments"))
        .otherwise(get_field("content"))
        .alias("body"),
        errors.otherwise(lit(["unknown_tool"])).alias("errors"),
        struct(
            isnull("turn").alias("is_late"),
            "turn",
            xxhash64("text").alias("digest"),
            monotonically_increasing_id().alias("row_id"),
        ).alias("rank"),
    )


def _pair_calls_with_results(messages: DataFrame) -> DataFrame:
    """Return each id's first call, first result and ``messages`` count, deduplicating before the join."""
    first_call = F.min(struct("rank", "name", "needs"))
    first_result = F.min("rank")
    calls = (
        messages.filter(col("role") == CALL)
        .groupBy("key")
        .agg(first_call.alias("call"), count("*").alias("calls"))
    )
    results = (
        messages.filter(col("role") == RESULT)
        .groupBy("key")
        .agg(first_result.alias("result_rank"), count("*").alias("results"))
    )
    pairs = calls.join(results.hint("shuffle_hash"), "key", "full")
    return pairs.selectExpr(
        "key", "call", "result_rank", "nvl(calls, 0) + nvl(results, 0) AS messages"
    )


def _compute_call_depths(links: DataFrame) -> DataFrame:
    """For each call with dependencies, compute its ``depth`` within its turn and flag unmet ones with ``is_unmet``.

    Earlier turns always sort first, so each turn is treated as a separate graph.
    """
    turn = struct("call.rank.is_late", "call.rank.turn")
    dependencies = links.select(
        "key", turn.alias("turn"), explode("call.needs").alias("call_id")
    )
    dependencies = dependencies.select(
        "key", "turn", struct("key.conv_id", "call_id").alias("needed")
    )
    call_turns = links.filter("call IS NOT NULL").select(
        col("key").alias("needed"), turn.alias("needed_turn")
    )
    edges = (
        _salted_hash_join(dependencies, call_turns, "needed", "key")
        .filter("needed_turn IS NULL OR needed_turn >= turn")
        .selectExpr(
            "struct(key.conv_id, turn.turn) AS graph",
            "key.call_id AS node",
            "needed.call_id AS needed",
            "NOT needed_turn <=> turn AS is_unmet",
        )
    )
    materialized_edges = materialize(edges, "tool-dependencies").rows
    unmet = materialized_edges.filter("is_unmet").drop("needed")
    call_statuses = compute_dependency_depths(
        materialized_edges.filter("NOT is_unmet")
    ).unionByName(unmet, allowMissingColumns=True)
    key = struct("graph.conv_id", col("node").alias("call_id")).alias("key")
    depths = call_statuses.groupBy(key).agg(
        F.max("depth").alias("depth"), F.max("is_unmet").alias("is_unmet")
    )
    # Materialize the depths because numbering the messages reads them up to four times.
    return materialize(depths, "tool-depths").rows


def _build_tool_messages(linked: DataFrame) -> DataFrame:
    """Compute the errors and JSON of each call and result, along with the turn and depth it sorts by."""
    call_id = col("key.call_id")
    is_call = col("role") == CALL
    is_first = col("rank").eqNullSafe(
        when(is_call, col("call.rank")).otherwise(col("result_rank"))
    )
    is_paired = is_first & col("call").isNotNull()
    error_conditions = {
        "duplicate": call_id.isNotNull() & ~is_first,
        "no_result": is_first & is_call & isnull("result_rank"),
        "no_call": is_first & isnull("call"),
        "bad_dependency": is_first & is_call & col("is_unmet"),
        "cycle": is_first & is_call & (col("depth") == INFINITE_DEPTH),
    }
    link_errors = array_compact(
        array(*(when(condition, name) for name, condition in error_conditions.items()))
    )
    body, role = col("body"), col("role")
    dependencies = array_sort(nvl("needs", array()))
    json = (
        when(call_id.isNull(), _to_canonical_json(content=body, role=role))
        .when(
            is_call,
            _to_canonical_json(
                arguments=body,
                depends_on=dependencies,
                id=call_id,
                name=col("name"),
                role=role,
            ),
        )
        .otherwise(
            _to_canonical_json(
                content=body, id=call_id, name=col("call.name"), role=role
            )
        )
    )
    depth = when(~is_paired, INFINITE_DEPTH + 1).otherwise(nvl("depth", lit(0)))
    return linked.select(
        "key.conv_id",
        "turn",
        "role",
        call_id,
        concat(link_errors, "errors").alias("errors"),
        json.alias("json"),
        when(is_paired, col("call.rank.turn")).otherwise(col("turn")).alias("shown_in"),
        depth.alias("depth"),
        col("rank.row_id").alias("origin"),
    )


def _with_position(messages: DataFrame) -> DataFrame:
    """Add ``position``. Large conversations are split into ranges, within a turn or across identical rows if needed."""
    keyed = messages.withColumns(
        {"conversation": struct("conv_id"), "digest": xxhash64("json")}
    )
    order = [
        asc_nulls_last("shown_in"),
        "depth",
        "call_id",
        "role",
        "digest",
        "errors",
        "origin",
    ]
    return number_rows(keyed, ["conversation"], order, "number").withColumn(
        "position", col("number") - 1
    )


def _to_canonical_json(**columns: Column) -> Column:
    fields = (columns[name].alias(name) for name in sorted(columns))
    return to_json(struct(*fields), {"ignoreNullFields": "false"})


def _salted_hash_join(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_by: str,
    max_rows_per_key: int | None = None,
) -> DataFrame:
    """Left join to ``lookup``, salting hot keys. Its keys must be unique, so skew cannot inflate the hash table.

    Null fields in struct keys compare equal. Passing ``max_rows_per_key`` may avoid the scan for hot keys.
    """
    df, lookup = salt_join_sides(df, lookup, [join_key], salt_by, max_rows_per_key)
    return df.join(lookup.hint("shuffle_hash"), [join_key, "salt"], "left").drop("salt")
