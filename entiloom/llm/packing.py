"""Pack documents into fixed-length sequences using best-fit bin packing in a tree reduction.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", ICML 2024). Each leaf packs its partition of the pieces and emits the bins that are nearly
full. Each underfull bin is passed to the parent as one item and packed with those of sibling nodes.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from entiloom.llm.columns import restore_columns, stash_columns
from entiloom.llm.reduction import tree_reduce
from entiloom.operators.skew import number_rows
from entiloom.store.scratch import materialize

# A sequence id bit-packs the tree level, the node and the bin index within that node.
_LEVEL_SHIFT, _NODE_SHIFT = 57, 26


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings.

    A bin is emitted once its fill ratio reaches ``min_fill``. Leaves hold about ``node_pieces`` pieces and
    internal nodes at most that many: each node forwards only its emptiest bins and emits the rest as is.
    """

    capacity: int = 2048
    min_fill: float = 0.995
    node_pieces: int = 32_768
    fan_in: int = 8


def split_into_pieces(
    documents: DataFrame,
    capacity: int,
    id_column: str = "doc_id",
    ids_column: str = "ids",
    id_bytes: int = 4,
) -> DataFrame:
    """Split binary token ids into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id, piece, start, length, ids``, where ``start`` is the token offset in the document.
    Null or empty ids produce no pieces, duplicate rows produce duplicate pieces, and other columns are ignored.
    """
    rows = documents.select(
        col(id_column).alias("doc_id"), col(ids_column).alias("ids")
    )
    piece_bytes = capacity * id_bytes
    indices_sql = f"IF(length(ids) > 0, sequence(0, int((length(ids) - 1) DIV {piece_bytes})), array())"
    split_sql = f"transform({indices_sql}, n -> substring(whole, n * {piece_bytes} + 1, {piece_bytes}))"
    # Each read of a column copies its value, so bind the ids to a lambda variable first.
    pieces = expr(f"transform(array(ids), whole -> {split_sql})[0]")
    return rows.select("doc_id", posexplode(pieces).alias("piece", "ids")).selectExpr(
        "doc_id",
        "piece",
        f"bigint(piece) * {capacity} AS start",
        f"length(ids) DIV {id_bytes} AS length",
        "ids",
    )


def pack_pieces(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    length_column: str = "length",
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``. Pieces in a sequence are contiguous from offset 0.

    All columns are shuffled through the tree reduction, so drop the token ids first and join them back
    with :func:`build_sequences`. Existing ``sequence_id`` and ``offset`` columns are replaced. Duplicate
    rows are packed separately, a null length counts as 0, and a length above the capacity raises an
    error. The result depends only on the rows, not on their order or partitioning.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = nvl(col(length_column).cast("bigint"), lit(0))
    digest = xxhash64(struct("*").cast("string"))
    materialized = materialize(
        stash_columns(
            pieces, length=length, digest=digest, row=monotonically_increasing_id()
        ),
        "pieces",
    )
    num_leaves = max(math.ceil(materialized.count / config.node_pieces), 1)
    # Salt duplicate rows with a row number so they spread across the leaves instead of causing skew.
    unassigned = (
        number_rows(materialized.rows, ["digest"], ["row"], "copy")
        .drop("row")
        .withColumns(
            {
                "node": pmod(xxhash64("digest", "copy"), lit(num_leaves)),
                "width": lit(num_leaves).cast("bigint"),
                "sequence_id": lit(0).cast("bigint"),
                "offset": lit(0).cast("bigint"),
            }
        )
    )
    assignments = tree_reduce(
        unassigned,
        [],
        ["digest"],
        config.fan_in,
        lambda *args: _pack_node(config, *args),
    )
    return assignments.select(*restore_columns(pieces), "sequence_id", "offset")


def build_sequences(assignments: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join ``assignments`` to ``pieces`` on ``doc_id`` and ``piece``, then concatenate token ids per sequence.

    Returns ``sequence_id``, ``ids``, and the ``doc_ids`` and ``offsets`` of the pieces, which a trainer
    uses to build attention masks. Rows that share a ``doc_id`` must be copies of the same document.
    """
    join_key = struct("doc_id", "piece").alias("key")
    unique_pieces = pieces.select(join_key, "ids").dropDuplicates(["key"])
    members = assignments.select(join_key, "doc_id", "sequence_id", "offset").join(
        unique_pieces, "key"
    )
    sorted_members = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    return (
        members.groupBy("sequence_id")
        .agg(sorted_members)
        .select(
            "sequence_id",
            aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
        )
    )


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items with best-fit decreasing and return each item's bin index and offset."""
    if sizes.min(initial=0) < 0 or sizes.max(initial=0) > capacity:
        raise ValueError(f"lengths must lie between 0 and {capacity}")
    bins, offsets = np.zeros((2, len(sizes)), np.int64)
    bins_by_free_space = defaultdict(list)
    # Bit r of the mask is set while some bin has a remaining capacity of exactly r.
    free_space_mask = num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets


def _pack_node(
    config: PackingConfig, rows: pa.Table, level: int, is_root: bool
) -> dict[str, np.ndarray]:
    """Pack one node's items: pieces at a leaf, or the children's underfull bins at an internal node."""
    lengths = rows["length"].to_numpy()
    fill_threshold = config.min_fill * config.capacity
    item_ids = (
        np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)[1]
        if level
        else np.arange(len(rows))
    )
    item_bins, item_offsets = best_fit(
        np.bincount(item_ids, lengths).astype(np.int64), config.capacity
    )
    bins = item_bins[item_ids]
    offsets = rows["offset"].to_numpy() + item_offsets[item_ids]
    if level:
        # Repack the individual pieces of bins that are still underfull, unless that needs more bins.
        is_underfull = (np.bincount(bins, lengths) < fill_threshold)[bins]
        new_bins, new_offsets = best_fit(lengths[is_underfull], config.capacity)
        if len(np.unique(new_bins)) <= len(freed_bins := np.unique(bins[is_underfull])):
            bins[is_underfull], offsets[is_underfull] = (
                freed_bins[new_bins],
                new_offsets,
            )
    bin_loads = np.bincount(bins, lengths)
    load_order = np.argsort(bin_loads, kind="stable")
    max_forwarded_pieces = 0 if is_root else config.node_pieces // config.fan_in
    should_forward = bin_loads < fill_threshold
    should_forward[load_order] &= (
        np.cumsum(np.bincount(bins)[load_order]) <= max_forwarded_pieces
    )
    return {
        "sequence_id": level << _LEVEL_SHIFT
        | rows["node"][0].as_py() << _NODE_SHIFT
        | bins,
        "offset": offsets,
        "open": should_forward[bins],
    }
