"""Tree reduction in which each node finalizes most of its rows and passes the rest to its parent."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, lit

from entiloom.store.scratch import materialize

# Takes a node's rows, its level and whether it is the root; returns updated values by column name.
Step = Callable[[pa.Table, int, bool], Mapping[str, np.ndarray]]


def tree_reduce(
    df: DataFrame,
    group_columns: Sequence[str],
    sort_columns: Sequence[str],
    fan_in: int,
    step: Step,
) -> DataFrame:
    """Apply ``step`` bottom-up, with one tree per distinct value of ``group_columns``.

    The ``node`` column holds a row's leaf index and ``width`` the number of leaves in its tree.
    ``step`` receives a node's rows sorted by ``sort_columns`` and sets the ``open`` column. Open rows
    from ``fan_in`` adjacent nodes are merged at the next level, so ``step`` must bound their number
    and leave none at the root. Each level costs one shuffle and is materialized, so losing an
    executor only requires recomputing its own work.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    df = df.withColumn("open", lit(True))
    finalized_dfs = []
    for level in count():
        reduced_df = df.groupBy(*group_columns, "node").applyInArrow(
            _make_level_reducer(step, sort_columns, level), df.schema.toNullable()
        )
        materialized = materialize(reduced_df, "tree-level", open=count_if("open"))
        finalized_dfs.append(materialized.rows.filter("NOT open"))
        if not materialized.measures["open"]:
            return reduce(DataFrame.union, finalized_dfs).drop("node", "width", "open")
        parent_columns = {
            "node": expr(f"node DIV {fan_in}"),
            "width": expr(f"(width + {fan_in - 1}) DIV {fan_in}"),
        }
        df = materialized.rows.filter("open").withColumns(parent_columns)


def _make_level_reducer(
    step: Step, sort_columns: Sequence[str], level: int
) -> Callable[[pa.Table], pa.Table]:
    def reduce_node(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in sort_columns])
        updated_columns = step(table, level, table["width"][0].as_py() <= 1)
        return pa.table(
            {
                name: updated_columns.get(name, table[name])
                for name in table.column_names
            }
        )

    return reduce_node
