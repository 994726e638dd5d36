"""Hash clustering, which lets point lookups skip most of a table.

A key's *cell* is the prefix of its hash. Large writes are shuffled into *buckets* of adjacent
cells, one subdirectory each, and every file is sorted by cell and uses small pages. Lookups push
their cells down to the scan, so Spark prunes the other buckets and Parquet skips the other pages.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, shiftright, shiftrightunsigned, xxhash64

BUCKET_ROWS = 2**18
MAX_BUCKET_BITS = 16
PAGE_ROWS = 512
# Maximum number of cells pushed down to Parquet. Larger lookups use bucket pruning only.
MAX_PAGE_CELLS = 250
CLUSTERING_SCHEMA = "key_cell int, key_bucket int"

_CELL_BITS = 30
# Spark pushes longer IN lists down to Parquet as a single range filter.
_VALUES_PER_LIST = 10


@dataclass(frozen=True)
class Cells:
    """The hash prefixes of a set of keys, each ``bits`` bits long."""

    bits: int
    values: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, key_columns: Sequence[str], row_count: int) -> "Cells":
        """Collect the distinct cells of the keys in ``df``, at most ``2**MAX_BUCKET_BITS`` values."""
        bits = _CELL_BITS if row_count <= MAX_PAGE_CELLS else MAX_BUCKET_BITS
        return cls(
            bits,
            sorted(df.agg(collect_set(_top_hash_bits(key_columns, bits))).first()[0]),
        )

    def narrow(self, df: DataFrame, bucket_bits: int) -> DataFrame:
        """Filter a scan of a clustered directory to the rows that may belong to these cells."""
        if not self.values:
            return df.filter("false")
        if bucket_bits:
            df = df.filter(
                _build_in_predicate(
                    "key_bucket",
                    {value >> (self.bits - bucket_bits) for value in self.values},
                )
            )
        if self.bits == _CELL_BITS:
            offsets = range(0, len(self.values), _VALUES_PER_LIST)
            df = df.filter(
                " OR ".join(
                    _build_in_predicate(
                        "key_cell", self.values[i : i + _VALUES_PER_LIST]
                    )
                    for i in offsets
                )
            )
        return df


def can_skip(row_count: int, bucket_bits: int) -> bool:
    """Return whether a lookup of ``row_count`` rows is likely to skip any data in this bucket layout."""
    return row_count <= max(MAX_PAGE_CELLS, 4 << bucket_bits)


def bucket_bits_for(row_count: int) -> int:
    """Return log2 of the bucket count for ``row_count`` rows, allowing up to eight small buckets for parallelism."""
    full_bits, small_bits = (
        (max(row_count - 1, 0) // size).bit_length()
        for size in (BUCKET_ROWS, BUCKET_ROWS // 16)
    )
    return min(max(full_bits, min(small_bits, 3)), MAX_BUCKET_BITS)


def cluster_rows(
    df: DataFrame, key_columns: Sequence[str], bucket_bits: int
) -> DataFrame:
    """Bucket and sort rows for a clustered write. A single bucket needs no shuffle."""
    df = df.withColumn("key_cell", _top_hash_bits(key_columns, _CELL_BITS))
    if not bucket_bits:
        return df.sortWithinPartitions(key_columns[0], "key_cell")
    df = df.withColumn("key_bucket", shiftright("key_cell", _CELL_BITS - bucket_bits))
    return df.repartitionById(2**bucket_bits, "key_bucket").sortWithinPartitions(
        "key_bucket", key_columns[0], "key_cell"
    )


def _top_hash_bits(key_columns: Sequence[str], bits: int) -> Column:
    return shiftrightunsigned(xxhash64(*key_columns), 64 - bits).cast("int")


def _build_in_predicate(column: str, values: Sequence[int] | set[int]) -> str:
    return f"{column} IN ({', '.join(map(str, values))})"
