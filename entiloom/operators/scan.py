"""A stateful scan over sorted groups, similar to a window function written in Python."""

from collections import deque, namedtuple
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from entiloom.functions.arrow import values_of
from entiloom.operators.sizing import estimate_task_count

Step = Callable[[Iterator[tuple[tuple, bool]]], Iterator[tuple]]


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    input_columns: Sequence[str],
    step: Step,
    result_ddl: str,
    row_count: int | None = None,
) -> DataFrame:
    """Scan each group in ``order`` and add the columns that ``step`` yields.

    ``step`` receives one group as ``(row, is_last)`` pairs, where each row has the fields in ``keys``
    and ``input_columns``. It must yield one tuple per row matching the schema in ``result_ddl``; these
    columns replace any with the same name. Unlike with ``applyInPandas``, Spark does the sorting,
    groups are streamed rather than held in memory, and unread columns stay in Arrow. ``row_count`` is
    an estimate used to choose the number of tasks.
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_types = [to_arrow_type(field.dataType) for field in result_schema]
    passthrough_columns = [
        name for name in df.columns if name not in result_schema.names
    ]
    fields = list(dict.fromkeys([*keys, *input_columns]))

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make_row = namedtuple("Row", fields)._make
        pending_batches = deque()

        def iter_rows() -> Iterator[tuple]:
            for batch in filter(len, batches):
                pending_batches.append(batch.select(passthrough_columns))
                yield from map(
                    make_row, zip(*(values_of(batch[name]) for name in fields))
                )

        groups = groupby(iter_rows(), itemgetter(*range(len(keys))))
        results = chain.from_iterable(step(_mark_last(group)) for _, group in groups)
        for first_result in results:
            batch = pending_batches.popleft()
            columns = map(
                pa.array,
                zip(first_result, *islice(results, len(batch) - 1)),
                result_types,
            )
            yield pa.record_batch(
                [*batch.columns, *columns],
                names=[*passthrough_columns, *result_schema.names],
            )

    schema = StructType(
        [*(df.schema[name] for name in passthrough_columns), *result_schema]
    )
    partition_args = (
        [] if row_count is None else [estimate_task_count(df.sparkSession, row_count)]
    )
    return (
        df.repartition(*partition_args, *keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(scan_partition, schema)
    )


def _mark_last(group: Iterator[tuple]) -> Iterator[tuple[tuple, bool]]:
    row = next(group)
    for next_row in group:
        yield row, False
        row = next_row
    yield row, True
