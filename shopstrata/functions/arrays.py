"""Conversions between Arrow and NumPy, and array utilities shared by task code.

Spark converts arrays to and from Arrow element by element, but copies binary values in bulk. Arrays that are only
passed between Python tasks are therefore *packed* as binary.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def to_numpy_array(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_ragged(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    lists = _combine_chunks(column)
    return to_numpy_array(lists.flatten()), np.diff(to_numpy_array(lists.offsets))


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return to_ragged(column)[0].reshape(len(column), -1)


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_column(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(_lengths_to_offsets(lengths), pa.int32()), values
    )


def matrix_column(matrix: np.ndarray) -> pa.ListArray:
    return ragged_column(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def pack_ragged(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each list's raw bytes into one binary value. Takes the same inputs as ``ragged_column``."""
    buffers = [
        None,
        pa.py_buffer(_lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def unpack_ragged(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of ``pack_ragged`` into flattened values and list lengths."""
    packed = _combine_chunks(column.cast(pa.large_binary()))
    _, offset_bytes, data = packed.buffers()
    offsets = np.frombuffer(offset_bytes, np.int64, packed.offset + len(packed) + 1)[
        packed.offset :
    ]
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, np.diff(offsets) // values.itemsize


def pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    return pack_ragged(matrix, np.full(len(matrix), matrix.shape[1]))


def unpack_rows(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.float64
) -> np.ndarray:
    """Unpack the output of ``pack_rows`` into a matrix. The column must not be empty."""
    return unpack_ragged(column, dtype)[0].reshape(len(column), -1)


def with_columns(table: pa.Table, **columns: pa.Array | np.ndarray) -> pa.Table:
    return pa.table(
        {**dict(zip(table.column_names, table.columns, strict=True)), **columns}
    )


def deterministic_matmul(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute ``rows @ weights`` with a fixed summation order.

    BLAS rounding can depend on a row's position in the batch; here identical rows give bit-identical results.
    """
    result = np.zeros((weights.shape[1], len(rows)))
    for input_column, weight_row in zip(
        np.ascontiguousarray(rows.T), weights, strict=True
    ):
        result += weight_row[:, None] * input_column
    return result.T


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal consecutive keys."""
    changed = np.ones(len(keys[0]), dtype=bool)
    changed[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changed)


def run_start_per_element(*keys: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal consecutive keys."""
    starts = find_run_starts(*keys)
    return np.repeat(starts, np.diff(starts, append=len(keys[0])))


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``0 .. length - 1`` for the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def group_indices_by_key(keys: np.ndarray) -> dict[int, np.ndarray]:
    """Map each key to the indices where it occurs, in ascending key order."""
    order = np.argsort(keys, kind="stable")
    starts = find_run_starts(keys[order])
    return dict(
        zip(keys[order[starts]].tolist(), np.split(order, starts[1:]), strict=False)
    )


def argmin_per_group(cost: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return the index of the minimum cost for each key combination, breaking ties by lowest index."""
    order = np.lexsort((cost, *keys))
    return order[find_run_starts(*(key[order] for key in keys))]


def find_roots(parent: np.ndarray) -> np.ndarray:
    """Return the root of each node in a parent-pointer forest, where roots point to themselves."""
    while not np.array_equal(parent, grandparent := parent[parent]):
        parent = grandparent
    return parent


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group a stream of batches into ``(key, batches)`` pairs. The input must be sorted by ``key_col``."""
    chunks = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*find_run_starts(to_numpy_array(batch[key_col])), len(batch)]
        )
    )
    return groupby(chunks, lambda chunk: chunk[key_col][0].as_py())


def rebatch(batches: Iterable[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer, remaining = [], batch_size
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.Table.from_batches([*buffer, batch[:remaining]])
            buffer = []
            batch = batch[remaining:]
            remaining = batch_size
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < batch_size:
        yield pa.Table.from_batches(buffer)


def coalesce_arrays(
    chunks: Iterable[tuple[np.ndarray, ...]], min_rows: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Concatenate tuples of equal-length arrays field by field, flushing at ``min_rows`` rows or at end of input."""
    buffer, buffered_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_rows += len(chunk[0])
        if buffered_rows >= min_rows:
            yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
            buffer, buffered_rows = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer, strict=True)))
