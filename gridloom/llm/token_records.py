"""Token ids as length-delimited binary records, with a separate index for random access.

A dataset is a directory with ``records/part-NNNNNN.bin`` and a Parquet table ``index``. Read in name
order, the files hold the documents by ascending id. All numbers are little-endian. Record layout::

    uint64  length of the payload
    uint32  masked CRC-32 of those eight bytes
    payload int64 doc_id, uint8 doc_id non-null flag, uint8 bytes per token id (2 or 4), token ids
    uint32  masked CRC-32 of the payload

Checksums are *masked* (rotated and offset) so that checksums embedded in the data cannot be
mistaken for a record's own.
"""

import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from gridloom.functions.draws import random_bits
from gridloom.llm.buffers import (
    SLICE_BYTES,
    Batches,
    lengths_to_offsets,
    pack_binary,
    run_offsets,
    group_batches_by_key,
    slice_batches,
)
from gridloom.llm.tables import coalesce_empty, with_prefix_sum
from gridloom.llm.tokenizing import TextEncoder
from gridloom.plans.joins import num_shuffle_partitions
from gridloom.sources.folders import exists, get_filesystem_and_path

INDEX_SCHEMA = "doc_id bigint, file int, offset bigint, length bigint, n_tokens bigint"

_LENGTH, _CHECKSUM, _HEADER = "<Q", "<I", "<q?B"
_LENGTH_BYTES, _CHECKSUM_BYTES, _HEADER_BYTES = map(
    struct.calcsize, (_LENGTH, _CHECKSUM, _HEADER)
)
# The standard CRC masking constant, as used in TFRecord files.
_MASK_DELTA = 0xA282EAD8


def write_records(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    n_files: int | None = None,
) -> None:
    """Tokenize each ``(doc_id, text)`` row, append ``end_id``, and write a new dataset at ``path``.

    A null or empty text produces only ``end_id``. Null ids sort first; duplicate ids get one record
    each, ordered by text; other columns are ignored. Each text is encoded whole, using tens of
    times its size in memory. Files are written atomically, a retried task writes identical bytes,
    and the index is committed last.
    """
    spark = documents.sparkSession
    if exists(spark, f"{path}/index/_SUCCESS"):
        raise FileExistsError(f"{path} already holds a dataset")
    encoder = TextEncoder(tokenizer_path)
    id_dtype = np.dtype("<u2" if max(encoder.n_ids - 1, end_id) < 2**16 else "<u4")
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    resolve_folder = _records_folder_resolver(spark, path)

    def write_file(file_number: int, batches: Batches) -> Batches:
        fs, folder = resolve_folder()
        fs.create_dir(folder)
        temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, compression=None) as file:
            for batch in batches:
                ids, offsets = broadcast_encoder.value.encode(batch["text"])
                ids = np.insert(ids, offsets[1:], end_id).astype(id_dtype)
                offsets = offsets + np.arange(len(offsets))
                sequences = (ids[start:stop] for start, stop in pairwise(offsets))
                records = list(
                    map(frame_record, batch["doc_id"].to_pylist(), sequences)
                )
                byte_offsets = file.tell() + lengths_to_offsets(list(map(len, records)))
                file.write(b"".join(records))
                file_numbers = np.full(len(batch), file_number, np.int32)
                yield pa.record_batch(
                    [
                        batch["doc_id"],
                        file_numbers,
                        byte_offsets[:-1],
                        np.diff(byte_offsets),
                        np.diff(offsets),
                    ],
                    ["doc_id", "file", "offset", "length", "n_tokens"],
                )
        fs.move(temp_path, f"{folder}/{_file_name(file_number)}")

    def write_files(batches: Batches) -> Batches:
        batches_by_file = group_batches_by_key(slice_batches(batches, "text"), "file")
        return chain.from_iterable(
            write_file(file_number, file_batches)
            for file_number, file_batches in batches_by_file
        )

    sorted_documents = (
        documents.select(
            col("doc_id").cast("bigint"), coalesce_empty("text").alias("text")
        )
        .repartitionByRange(n_files or num_shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("file", spark_partition_id())
    )
    sorted_documents.mapInArrow(write_files, INDEX_SCHEMA).write.parquet(
        f"{path}/index"
    )


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset's index and add ``start``, the number of tokens in all preceding records."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")
    return with_prefix_sum(index, col("n_tokens"), "start", [], col("file"), ["offset"])


def read_records(index: DataFrame, path: str) -> DataFrame:
    """Read the records for the given index rows as ``(doc_id, start, ids)``, preserving row order.

    ``ids`` holds packed little-endian 32-bit integers, ready for ``numpy.frombuffer``. A checksum
    or length mismatch fails the job.
    """
    resolve_folder = _records_folder_resolver(index.sparkSession, path)

    def fetch_records(
        entries: pa.RecordBatch,
    ) -> Iterator[tuple[int, int | None, np.ndarray]]:
        fs, folder = resolve_folder()
        columns = (
            entries[name].to_pylist()
            for name in ("file", "offset", "length", "n_tokens")
        )
        locations = sorted(zip(*columns, range(len(entries))))
        for file_number, file_locations in groupby(
            locations, key=lambda location: location[0]
        ):
            with fs.open_input_file(f"{folder}/{_file_name(file_number)}") as file:
                for _, offset, length, n_tokens, row_index in file_locations:
                    doc_id, ids = parse_record(file.read_at(length, offset))
                    if len(ids) != n_tokens:
                        raise ValueError(
                            f"the index disagrees with the record of {doc_id}"
                        )
                    yield row_index, doc_id, ids

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            byte_offsets = lengths_to_offsets(batch["length"].to_numpy())[:-1]
            for start, stop in pairwise(run_offsets(byte_offsets // SLICE_BYTES)):
                _, doc_ids, sequences = zip(*sorted(fetch_records(batch[start:stop])))
                ids = pack_binary(
                    np.hstack(sequences, dtype="<u4"),
                    lengths_to_offsets(list(map(len, sequences))),
                )
                columns = [
                    pa.array(doc_ids, pa.int64()),
                    batch["start"][start:stop],
                    ids,
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    return index.mapInArrow(read_partition, "doc_id bigint, start bigint, ids binary")


def read_shuffled(spark: SparkSession, path: str, seed: int) -> DataFrame:
    """Read all records in a seeded random order. Only the index is shuffled, not the token ids."""
    sort_key = random_bits(seed, "epoch", "file", "offset")
    return read_records(read_index(spark, path).orderBy(sort_key), path)


def frame_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    """Serialize one record, including its length prefix and checksums."""
    payload = (
        struct.pack(_HEADER, doc_id or 0, doc_id is not None, ids.itemsize)
        + ids.tobytes()
    )
    length = struct.pack(_LENGTH, len(payload))
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def parse_record(record: bytes) -> tuple[int | None, np.ndarray]:
    """Return a record's document id and token ids. Raises ``ValueError`` if it is corrupt."""
    payload = record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    length = struct.pack(_LENGTH, len(payload))
    if not record.startswith(length + _masked_checksum(length)):
        raise ValueError("a record's length is damaged")
    if not record.endswith(_masked_checksum(payload)):
        raise ValueError("a record's payload is damaged")
    doc_id, has_id, bytes_per_id = struct.unpack_from(_HEADER, payload)
    return doc_id if has_id else None, np.frombuffer(
        payload, f"<u{bytes_per_id}", offset=_HEADER_BYTES
    )


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    return struct.pack(
        _CHECKSUM, ((checksum >> 15 | checksum << 17) + _MASK_DELTA) % 2**32
    )


def _file_name(file_number: int) -> str:
    return f"part-{file_number:06d}.bin"


def _records_folder_resolver(
    spark: SparkSession, path: str
) -> Callable[[], tuple[FileSystem, str]]:
    """Return a function that gives tasks the filesystem and records directory, as Spark resolves them."""
    fs, records_path = get_filesystem_and_path(spark, f"{path}/records")
    uri = fs.makeQualified(records_path).toUri().toASCIIString()
    return lambda: FileSystem.from_uri(uri)
