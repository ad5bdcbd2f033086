"""Helpers for ragged arrays, stored as flat NumPy arrays or Arrow list arrays."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def parent_indices(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the row index of each element in a list column."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten_lists(lists).reshape(len(lists), -1)


def find_group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each group of equal keys. The arrays must already be sorted by those keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def positions_in_group(starts: np.ndarray, num_elements: int) -> np.ndarray:
    """Return each element's zero-based position within its group."""
    return np.arange(num_elements) - np.repeat(
        starts, np.diff(starts, append=num_elements)
    )


def to_list_array(values: np.ndarray | pa.Array, starts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct integers in ascending order. Sorting integers is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[find_group_starts(sorted_values)]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
