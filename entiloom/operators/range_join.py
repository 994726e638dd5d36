"""Point-in-interval range join, implemented as an equi-join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    collect_set,
    explode,
    expr,
    floor,
    least,
    lit,
    log2,
    sequence,
)

from entiloom.operators.sizing import broadcast_if_small


def range_join(
    points: DataFrame, point: Column, intervals: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Join each row of ``points`` to the intervals where ``range_low <= point <= range_high``.

    ``point`` and both interval bounds are 64-bit integers; rows must also match on ``keys``. Values
    are bucketed into grids with cell widths 1, 16, 256, ... Each interval is assigned to the cells it
    overlaps (at most 17) on the coarsest grid whose cells are no wider than the interval. Each point
    looks up one cell on each grid in use (at most 16). A point is therefore compared only with
    nearby intervals, and with each only once, however much their lengths vary.
    """
    width = expr("CAST(range_high AS decimal(20)) - range_low + 1")
    cell_bits = least(floor(log2(width) / 4) * 4, lit(60)).cast("int")
    intervals = intervals.filter("range_low <= range_high").withColumn(
        "range_bits", cell_bits
    )
    grid_levels = intervals.agg(collect_set("range_bits")).first()[0]

    def get_cell_id(position: Column) -> Column:
        return call_function("shiftright", position, col("range_bits"))

    cell_ids = sequence(get_cell_id(col("range_low")), get_cell_id(col("range_high")))
    bucketed_intervals = intervals.withColumn("range_cell", explode(cell_ids))
    return (
        points.withColumn("range_bits", explode(lit(grid_levels).cast("array<int>")))
        .withColumn("range_cell", get_cell_id(point))
        .join(
            broadcast_if_small(bucketed_intervals), [*keys, "range_bits", "range_cell"]
        )
        .filter(point.between(col("range_low"), col("range_high")))
        .drop("range_bits", "range_cell", "range_low", "range_high")
    )
