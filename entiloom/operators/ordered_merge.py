"""Deep-merge the documents of each identity in order, applying each to the result of the previous ones.

Rows are shuffled by identity, sorted and scanned once, starting with the stored entity. To avoid
processing a hot identity in a single task, its rows are split into segments that run concurrently,
as in a parallel prefix sum:

1. each segment is compacted into one step equivalent to all of its documents;
2. the compacted steps are applied in order to get the entity state at the start of each segment;
3. each segment is replayed from its start state, like a regular identity.

Deep merge is not associative: a scalar that replaces an object removes keys that a later object
does not restore. A compacted step therefore consists of two documents. The *mask* is null wherever
the segment overwrote a value entirely, and the *patch* is the merge of the segment's documents.
Merging the mask and then the patch is equivalent to merging the documents one by one.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    lit,
    max_by,
    posexplode,
    struct,
    timestamp_micros,
    unix_micros,
)

from entiloom.functions import trees
from entiloom.operators.scan import scan_groups
from entiloom.operators.skew import split_hot_groups
from entiloom.store.tables import (
    CREATED,
    IDENTITY,
    REJECTED,
    REQUIRED_FIELDS,
    UNCHANGED,
    UPDATED,
)

_SEGMENT_KEY = [*IDENTITY, "segment_no"]
_CHANGE_COLUMNS = [
    "is_change",
    "is_refused",
    "object_id",
    "created_at",
    "source",
    "source_ref",
    "context",
]
_SUBJECT_SCHEMA = "object_id bigint, created_at bigint"
_NO_SUBJECT = (None, None)


def merge_in_order(
    changes: DataFrame,
    entities: DataFrame,
    order: Sequence[str],
    *,
    effective_only: bool = False,
    keep_versions: bool = False,
    change_count: int | None = None,
    screen: Callable[[DataFrame], DataFrame] = lambda rows: rows.withColumn(
        "is_refused", lit(False)
    ),
) -> DataFrame:
    """Apply ``changes`` to ``entities`` in ``order`` and report the outcome of each change.

    Changes have the entity columns; ``object_id`` and ``created_at`` are assigned to the entity if
    that row creates it. ``screen`` adds ``is_refused``, and optionally other columns, to the changes.
    A change is rejected if ``is_refused`` is true or a required field is missing.

    The result has one row per change, with its columns and:

    - ``outcome``: created, updated, unchanged or rejected;
    - ``changed_paths``: for an update, the paths where the stored and incoming documents differ or,
      with ``effective_only``, where the merge modifies the stored document;
    - ``missing_field``: the first required field missing from a rejected row;
    - ``object_id`` and ``created_at`` of the row's entity;
    - ``context``: a rejected row's own document or, with ``keep_versions``, the entity's after the change;
    - ``final_context``, ``final_source`` and ``final_source_ref``: the entity state at the end of a
      segment that wrote to it, set on that segment's last row. See :func:`get_final_entities`.
    """
    created_micros = unix_micros("created_at")
    changes = changes.withColumns(
        {"created_at": created_micros, "is_change": lit(True)}
    )
    stored = entities.select(
        *IDENTITY, "object_id", created_micros.alias("created_at"), "context"
    )
    start_states = stored.withColumn("segment_no", lit(0))
    rows, segments, hot_keys = split_hot_groups(
        changes, IDENTITY, order, change_count, screen
    )
    if segments is not None:
        rows = rows.unionByName(segments)
        hot_entities = start_states.join(hot_keys, IDENTITY, "left_semi")
        start_states = start_states.unionByName(
            _compute_segment_start_states(segments, hot_entities, order, change_count)
        )
    start_states = start_states.withColumns(
        {"is_change": lit(False), "is_refused": lit(False)}
    )
    replayed = scan_groups(
        rows.unionByName(start_states, allowMissingColumns=True),
        _SEGMENT_KEY,
        ["is_change", *order],
        _CHANGE_COLUMNS,
        partial(
            _replay_segment, effective_only=effective_only, keep_versions=keep_versions
        ),
        f"""outcome string, changed_paths array<string>, missing_field string, context string,
        {_SUBJECT_SCHEMA}, final_context string, final_source string, final_source_ref string""",
        change_count,
    )
    return replayed.filter("is_change").withColumn(
        "created_at", timestamp_micros("created_at")
    )


def get_final_entities(merged: DataFrame, has_segments: bool = True) -> DataFrame:
    """Return the final state of each entity created or updated in a :func:`merge_in_order` result."""
    states = merged.filter("final_context IS NOT NULL").selectExpr(
        *_SEGMENT_KEY,
        "object_id",
        "final_source AS source",
        "final_source_ref AS source_ref",
        "final_context AS context",
        "created_at",
    )
    if has_segments:
        latest_state = max_by(struct(*states.columns), "segment_no").alias("state")
        hot_key_states = (
            states.filter("segment_no > 0")
            .groupBy(*IDENTITY)
            .agg(latest_state)
            .select("state.*")
        )
        states = states.filter("segment_no = 0").unionByName(hot_key_states)
    return states.drop("segment_no")


def merge_objects(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    row_count: int | None = None,
) -> DataFrame:
    """Deep-merge each group's JSON objects from the ``context`` column in ``order``.

    Non-object values are skipped, and groups without any object are omitted.
    """
    regular_rows, segments, _ = split_hot_groups(rows, keys, order, row_count)

    def compact(
        df: DataFrame,
        group_keys: Sequence[str],
        sort_keys: Sequence[str],
        estimated_rows: int | None,
    ) -> DataFrame:
        step = partial(_compact_objects, with_mask="segment_no" in group_keys)
        scanned = scan_groups(
            df,
            group_keys,
            sort_keys,
            ["context"],
            step,
            "mask string, context string",
            estimated_rows,
        )
        return scanned.filter("context IS NOT NULL")

    merged = compact(regular_rows, keys, order, row_count).select(*keys, "context")
    if segments is None:
        return merged
    steps = compact(segments, [*keys, "segment_no"], order, row_count).select(
        *keys,
        "segment_no",
        posexplode(array("mask", "context")).alias("step_no", "context"),
    )
    return merged.union(
        compact(steps, keys, ["segment_no", "step_no"], None).select(*keys, "context")
    )


def _compute_segment_start_states(
    segments: DataFrame, stored: DataFrame, order: Sequence[str], row_count: int | None
) -> DataFrame:
    """Return the entity state at the start of each segment, with no row if the entity does not exist yet."""
    compacted = scan_groups(
        segments.select(*_SEGMENT_KEY, *order, *_CHANGE_COLUMNS),
        _SEGMENT_KEY,
        order,
        _CHANGE_COLUMNS,
        _compact_changes,
        f"{_SUBJECT_SCHEMA}, mask string, context string",
        row_count,
    )
    steps = compacted.filter("context IS NOT NULL").select(*stored.columns, "mask")
    start_states = scan_groups(
        steps.unionByName(stored.withColumn("mask", lit("null"))),
        IDENTITY,
        ["segment_no"],
        ["object_id", "created_at", "mask", "context"],
        _compute_prior_states,
        f"{_SUBJECT_SCHEMA}, context string",
    )
    return start_states.filter("context IS NOT NULL").drop("mask")


def _find_missing_field(row: tuple, document: trees.Tree) -> str | None:
    for name in REQUIRED_FIELDS:
        if not getattr(row, name):
            return name
    return None if type(document) in (dict, list) else "context"


def _replay_segment(
    rows: Iterator, effective_only: bool, keep_versions: bool
) -> Iterator[tuple]:
    """Apply one segment's changes in order. ``last_write`` is the last row that created or updated the entity."""
    subject = _NO_SUBJECT
    current = None
    last_write = None
    for row, is_last in rows:
        outcome = changed_paths = missing_field = output_context = None
        if not row.is_change:
            subject = (row.object_id, row.created_at)
            current = None if is_last else trees.parse(row.context)
        else:
            incoming = trees.parse(row.context or "")
            missing_field = _find_missing_field(row, incoming)
            if missing_field or row.is_refused:
                outcome = REJECTED
                output_context = trees.render(incoming)
            elif subject is _NO_SUBJECT:
                subject = (row.object_id, row.created_at)
                outcome = CREATED
                current = incoming
                last_write = row
            else:
                merged = trees.merge(current, incoming)
                changed_paths = (
                    trees.changed_paths(current, merged if effective_only else incoming)
                    or None
                )
                outcome = UPDATED if changed_paths else UNCHANGED
                if changed_paths:
                    current, last_write = merged, row
            if keep_versions and outcome != REJECTED:
                output_context = trees.render(current)
        final_state = (None, None, None)
        if is_last and last_write:
            final_state = (
                trees.render(current),
                last_write.source,
                last_write.source_ref,
            )
        yield outcome, changed_paths, missing_field, output_context, *subject, *final_state


def _compact_changes(rows: Iterator) -> Iterator[tuple]:
    """On a segment's last row, emit the id and creation time of the entity it would create, plus its mask and patch."""
    subject, mask, patch = _NO_SUBJECT, {}, None
    for row, is_last in rows:
        incoming = trees.parse(row.context or "")
        if not (row.is_refused or _find_missing_field(row, incoming)):
            if subject is _NO_SUBJECT:
                subject = (row.object_id, row.created_at)
            mask = trees.overwritten(mask, incoming)
            patch = trees.merge(patch, incoming)
        if is_last and subject is not _NO_SUBJECT:
            yield *subject, trees.render(mask), trees.render(patch)
        else:
            yield None, None, None, None


def _compute_prior_states(steps: Iterator) -> Iterator[tuple]:
    """Yield the entity state before each compacted step of one identity."""
    subject, current = _NO_SUBJECT, None
    for step, _ in steps:
        if subject is _NO_SUBJECT:
            yield None, None, None
            subject = (step.object_id, step.created_at)
        else:
            yield *subject, trees.render(current)
        current = trees.merge(
            trees.merge(current, trees.parse(step.mask)), trees.parse(step.context)
        )


def _compact_objects(rows: Iterator, with_mask: bool) -> Iterator[tuple]:
    """On a group's last row, emit the mask and patch of its documents, skipping non-objects."""
    mask, patch = {}, None
    for row, is_last in rows:
        incoming = trees.parse(row.context or "")
        if type(incoming) is dict:
            patch = trees.merge(patch, incoming)
            mask = trees.overwritten(mask, incoming) if with_mask else mask
        if is_last and patch is not None:
            yield trees.render(mask), trees.render(patch)
        else:
            yield None, None
