"""Conversions between Arrow batches and NumPy arrays or row iterators."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# Bytes of text per kernel call. A kernel's working arrays are tens of times larger.
SLICE_BYTES = 2**21

_ROWS_PER_CHUNK = 128


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and row offsets of a non-null string or binary column."""
    _, offsets, data = (column := column.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row ``k`` holds ``values[offsets[k]:offsets[k + 1]]``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def unpack_binary(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a column built by ``pack_binary``."""
    data, offsets = flat_bytes(column)
    return (
        np.require(data.view(dtype), requirements="A"),
        offsets // np.dtype(dtype).itemsize,
    )


def to_padded_matrix(column: pa.Array, min_width: int = 0, fill: int = 0) -> np.ndarray:
    """Convert a non-null list column to a matrix of at least ``min_width`` columns, padded with ``fill``."""
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    matrix = np.full((len(column), lengths.max(initial=min_width)), fill, values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], boundaries, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of consecutive equal values."""
    lengths = np.diff(run_offsets(values))
    return ranges(np.zeros_like(lengths), lengths)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slice_batches(batches: Iterable[pa.RecordBatch], column: str) -> Batches:
    """Split batches into slices with about ``SLICE_BYTES`` of ``column`` each. Rows are never split."""
    for batch in batches:
        starts = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[:-1]
        for start, stop in pairwise(run_offsets(starts // SLICE_BYTES)):
            yield batch[start:stop]


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Batches]]:
    """Group consecutive rows by ``key``, yielding each key value with an iterator of its batches."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, stop in pairwise(run_offsets(keys)):
                yield int(keys[start]), batch[start:stop]

    for value, group in groupby(iter_keyed_slices(), key=lambda pair: pair[0]):
        yield value, (batch for _, batch in group)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows as tuples of Python values, converting in small chunks to limit memory use."""
    for batch in batches:
        chunk_size = min(
            _ROWS_PER_CHUNK, len(batch) * SLICE_BYTES // (batch.nbytes + 1) + 1
        )
        for start in range(0, len(batch), chunk_size):
            yield from zip(*batch[start : start + chunk_size].to_pydict().values())


def as_arrow_mapper(
    func: Callable[[Batches], Iterator[tuple]], schema: str
) -> Callable[[Batches], Batches]:
    """Adapt a function that yields tuples for use with ``mapInArrow``."""
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def mapper(batches: Batches) -> Batches:
        rows = func(batches)
        while chunk := list(islice(rows, _ROWS_PER_CHUNK)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, struct_type))

    return mapper
