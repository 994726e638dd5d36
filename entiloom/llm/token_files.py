"""Read and write token ids as Huffman-coded binary files, in document order.

A folder contains ``shards/*.tok`` files and a Parquet table ``manifest`` with each file's name and
starting token offset. The manifest is written last and readers only use the files it lists, so task
retries and interrupted jobs are safe. Each file is self-contained::

    header        ``HEADER``; all numbers in the file are little-endian
    lengths       uint8 per token id: its code length, identical in all files of a folder
    doc_ids       int64 per document; the first ``num_null_ids`` entries represent null
    doc_tokens    int64 per document: its token count
    checkpoints   uint64 per block of ``block_tokens`` tokens: the bit offset of its first code
    stream        the encoded bitstream
"""

import math
import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    nvl,
    xxhash64,
)

from entiloom.llm.batches import binary_column, byte_view, iter_slices, chunk_ranges
from entiloom.llm.huffman import MAX_CODE_BITS, HuffmanCode, compute_code_lengths
from entiloom.store.files import Folder
from entiloom.store.scratch import discarding_scratch, materialize, write_rows

MAGIC = b"HUFTOK01"
# Fields: magic, CRC-32 of the body, num_lengths, block_tokens, num_documents, num_null_ids, num_tokens.
HEADER = "<8sIIIIIQ"
_MANIFEST_SCHEMA = (
    "part int, file string, documents bigint, tokens bigint, bytes bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, ids binary"
_DECODE_BATCH_SIZE = 2**21
_PARTS_PER_GROUP = 4096
# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


@dataclass(frozen=True)
class Shard:
    """In-memory representation of one token file."""

    code: HuffmanCode
    doc_ids: pa.Array
    doc_tokens: np.ndarray
    block_tokens: int
    checkpoints: np.ndarray
    stream: bytes

    def to_bytes(self) -> bytes:
        """Serialize the shard to the token file format."""
        doc_ids = self.doc_ids.fill_null(0).to_numpy()
        arrays = (
            self.code.lengths,
            doc_ids.astype("<i8"),
            self.doc_tokens.astype("<i8"),
            self.checkpoints.astype("<u8"),
        )
        body = b"".join([*(array.tobytes() for array in arrays), self.stream])
        sizes = (
            len(self.code.lengths),
            self.block_tokens,
            len(doc_ids),
            self.doc_ids.null_count,
            self.doc_tokens.sum(),
        )
        return struct.pack(HEADER, MAGIC, zlib.crc32(body), *sizes) + body

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        """Deserialize a token file; raise ``ValueError`` on a magic number or checksum mismatch."""
        header_size = struct.calcsize(HEADER)
        header = content[:header_size].ljust(header_size)
        body = memoryview(content)[header_size:]
        (
            magic,
            checksum,
            num_lengths,
            block_tokens,
            num_documents,
            num_null_ids,
            num_tokens,
        ) = struct.unpack(HEADER, header)
        if magic != MAGIC or checksum != zlib.crc32(body):
            raise ValueError("not an intact token file")
        arrays = []
        for dtype, count in (
            ("u1", num_lengths),
            ("<i8", num_documents),
            ("<i8", num_documents),
            ("<u8", -(-num_tokens // block_tokens)),
        ):
            arrays.append(np.frombuffer(body, dtype, count).copy())
            body = body[arrays[-1].nbytes :]
        doc_ids = pa.array(arrays[1], mask=np.arange(num_documents) < num_null_ids)
        return cls(
            HuffmanCode(arrays[0]), doc_ids, arrays[2], block_tokens, arrays[3], body
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the shard's token ids at positions ``[start, stop)``, decoding only the blocks needed."""
        start_block = start // self.block_tokens
        stop_block = -(-stop // self.block_tokens)
        if start >= stop:
            return np.zeros(0, "<u4")
        decoded = self.code.decode(
            self.stream, self.checkpoints[start_block:stop_block], self.block_tokens
        )
        return decoded[start - start_block * self.block_tokens :][
            : stop - start
        ].astype("<u4", copy=False)


def write_token_files(
    documents: DataFrame,
    path: str,
    id_column: str = "doc_id",
    ids_column: str = "ids",
    id_bytes: int = 4,
    max_bits: int = 18,
    block_tokens: int = 512,
    shard_tokens: int = 2**23,
) -> DataFrame:
    """Write binary token ids to a new folder in ascending document id order and return the manifest.

    A single Huffman code, limited to ``max_bits`` per token, is built from token frequencies over the
    whole input. Each file holds at most ``shard_tokens`` tokens, or one oversized document. Null
    document ids sort first, rows with duplicate document ids are all written, and a null ``ids_column``
    value is treated as empty. Empty input produces an empty manifest. Other columns are ignored.
    Tasks access the folder through PyArrow file systems.
    """
    folder = Folder(documents.sparkSession, path)
    if folder.has("manifest"):
        raise FileExistsError(f"{folder.path} already holds token files")
    folder.make("shards")
    shards_uri = _shards_uri(folder)
    df = documents.select(
        col(id_column).cast("bigint").alias("doc_id"),
        nvl(ids_column, lit(b"")).alias("ids"),
    )
    with discarding_scratch():
        df = df.withColumn("row", monotonically_increasing_id())
        # Materialize the token ids: they are expensive to compute, and both counting and encoding read them.
        materialized = materialize(df, "token-ids", "zstd", size=F.sum(length("ids")))
        code_lengths = compute_code_lengths(
            count_ids(materialized.rows, id_bytes), max_bits
        )

        def write_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            code = HuffmanCode(code_lengths)
            for shard_index, table in enumerate(
                _rebatch_by_bytes(batches, shard_tokens * id_bytes)
            ):
                data, offsets = byte_view(table["ids"].combine_chunks())
                ids = data.view(f"<u{id_bytes}")
                stream, checkpoints = code.encode(ids, block_tokens)
                doc_ids = table["doc_id"].combine_chunks()
                doc_tokens = np.diff(offsets) // id_bytes
                content = Shard(
                    code, doc_ids, doc_tokens, block_tokens, checkpoints, stream
                ).to_bytes()
                name = f"{partition_id:08d}-{shard_index:06d}.tok"
                _publish(shards_uri, name, content)
                columns = [
                    pa.array([partition_id], pa.int32()),
                    [name],
                    [len(table)],
                    [len(ids)],
                    [len(content)],
                ]
                yield pa.record_batch(
                    columns, names=["part", "file", "documents", "tokens", "bytes"]
                )

        # Leave 20% headroom per file so that an uneven range partition rarely needs a second file.
        num_partitions = max(
            math.ceil(
                (materialized.measures["size"] or 0) / id_bytes / (0.8 * shard_tokens)
            ),
            1,
        )
        sort_columns = col("doc_id"), xxhash64("ids"), col("row")
        sorted_df = materialized.rows.repartitionByRange(
            num_partitions, *sort_columns
        ).sortWithinPartitions(*sort_columns)
        files = materialize(
            sorted_df.mapInArrow(write_shards, _MANIFEST_SCHEMA), "token-files"
        ).rows
        return write_rows(_with_start_offsets(files), f"{folder.path}/manifest").rows


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's documents as ``doc_id``, ``start`` (global token offset) and ``ids`` (four bytes each)."""
    folder = Folder(spark, path)
    shards_uri = _shards_uri(folder)

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, shards_path = FileSystem.from_uri(shards_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with fs.open_input_stream(f"{shards_path}/{entry['file']}") as file:
                shard = Shard.from_bytes(file.read())
            offsets = np.append(0, np.cumsum(shard.doc_tokens))
            for start, stop in chunk_ranges(shard.doc_tokens, _DECODE_BATCH_SIZE):
                ids = binary_column(
                    shard.ids(offsets[start], offsets[stop]),
                    4 * (offsets[start : stop + 1] - offsets[start]),
                )
                columns = [
                    shard.doc_ids[start:stop],
                    entry["start"] + offsets[start:stop],
                    ids,
                ]
                yield pa.record_batch(columns, names=["doc_id", "start", "ids"])

    manifest = spark.read.parquet(f"{folder.path}/manifest")
    num_partitions = (manifest.agg(F.max("part")).first()[0] or 0) + 1
    return manifest.repartitionById(num_partitions, "part").mapInArrow(
        read_shards, _DOCUMENTS_SCHEMA
    )


def count_ids(df: DataFrame, id_bytes: int = 4) -> np.ndarray:
    """Count occurrences of each token id in the ``ids`` column. Each task pre-aggregates to one count per id."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for values in (
            values for batch in batches for values in iter_slices(batch["ids"])
        ):
            ids = byte_view(values)[0].view(f"<u{id_bytes}")
            if int(ids.max(initial=0)) >= 2**MAX_CODE_BITS:
                raise ValueError(f"ids must be below {2**MAX_CODE_BITS}")
            updated_counts = np.bincount(ids, minlength=len(counts))
            updated_counts[: len(counts)] += counts
            counts = updated_counts
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts > 0]], names=["id", "n"]
        )

    totals = (
        df.select("ids")
        .mapInArrow(count_partition, "id bigint, n bigint")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    ids, sums = (column.to_numpy() for column in totals.columns)
    counts = np.zeros(ids.max(initial=-1) + 1, np.int64)
    counts[ids] = sums
    return counts


def _rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables with at most ``max_bytes`` of token ids. An empty row counts as one byte."""
    buffered_batches = []
    sizes = np.zeros(0, np.int64)
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffered_batches, batch])
        sizes = np.append(sizes, np.maximum(np.diff(byte_view(batch["ids"])[1]), 1))
        *full_ranges, (remainder_start, _) = chunk_ranges(sizes, max_bytes)
        yield from (table[start:stop] for start, stop in full_ranges)
        buffered_batches = table[remainder_start:].to_batches()
        sizes = sizes[remainder_start:]
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Add each file's ``start`` token offset using a two-level prefix sum, within and across partition groups."""
    files = files.withColumn("group", expr(f"part DIV {_PARTS_PER_GROUP}"))
    totals = files.groupBy("group").agg(F.sum("tokens").alias("tokens"))
    group_offsets = totals.select(
        "group",
        (F.sum("tokens").over(Window.orderBy("group")) - col("tokens")).alias("start"),
    )
    offset_in_group = F.sum("tokens").over(
        Window.partitionBy("group").orderBy("file")
    ) - col("tokens")
    return (
        files.join(group_offsets, "group")
        .withColumn("start", col("start") + offset_in_group)
        .drop("group")
    )


def _shards_uri(folder: Folder) -> str:
    scheme, _, rest = folder.location.toUri().toASCIIString().partition(":")
    return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}/shards"


def _publish(folder_uri: str, name: str, content: bytes) -> None:
    fs, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{uuid4().hex}.draft"
    with fs.open_output_stream(temp_path) as file:
        file.write(content)
    fs.move(temp_path, f"{folder}/{name}")
