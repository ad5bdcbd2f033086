"""Find edges that connect all fingerprints within a given Hamming distance.

An *entry* assigns a fingerprint to the bucket ``(mask, key)``. It is a member if the key equals its own masked bits,
and a probe if it searches that bucket for neighbours.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopstrata.llm.ragged import find_group_starts
from shopstrata.llm.simhash import pigeonhole
from shopstrata.llm.simhash.components import to_star_edges
from shopstrata.llm.simhash.pigeonhole import BITS, CostModel, Part
from shopstrata.llm.tallies import sum_batch_counts
from shopstrata.operators.joins import lookup_join, checkpoint_with_size
from shopstrata.runtime import written

_MEMBER, _PROBE = 1, 2
_BUCKET_KEYS = ["mask", "key"]
_ENTRY_SCHEMA = "mask bigint, key bigint, fingerprint bigint, role tinyint"


def find_hamming_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    distance: int,
    bucket_rows: int,
    num_parts: int | None = None,
) -> DataFrame:
    """Return edges ``a, b`` with the same connected components as the graph of all pairs within ``distance``.

    ``fingerprints`` must be a materialised table of ``num_fingerprints`` distinct ``fingerprint`` values. Buckets are
    limited to roughly ``bucket_rows`` entries before verification, and each produces fewer edges than it has entries.
    """
    fingerprints = fingerprints.select("fingerprint")
    model = _build_cost_model(
        fingerprints,
        num_fingerprints,
        distance,
        num_parts or pigeonhole.choose_part_count(num_fingerprints, distance),
    )
    entries = _split_skewed_buckets(
        fingerprints.mapInArrow(partial(_generate_entries, model), _ENTRY_SCHEMA),
        distance,
        bucket_rows,
    )
    sorted_entries = entries.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        _BUCKET_KEYS
    )
    return sorted_entries.mapInArrow(
        partial(_verify_candidates, distance), "a bigint, b bigint"
    )


def _column_as_uint64(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy().view(np.uint64)


def _build_cost_model(
    fingerprints: DataFrame, num_fingerprints: int, distance: int, num_parts: int
) -> CostModel:
    def count_bit_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        bits = pigeonhole.to_bit_matrix(_column_as_uint64(batch, "fingerprint")).astype(
            float
        )
        return (bits.T @ bits).astype(np.int64).ravel()

    cooccurrences = sum_batch_counts(
        fingerprints, count_bit_cooccurrences, BITS * BITS
    ).reshape(BITS, BITS)
    parts = pigeonhole.partition_correlated_bits(
        cooccurrences, num_fingerprints, num_parts
    )
    num_bins = len(pigeonhole.compute_histograms(np.empty(0, np.uint64), parts))
    counts = sum_batch_counts(
        fingerprints,
        lambda batch: pigeonhole.compute_histograms(
            _column_as_uint64(batch, "fingerprint"), parts
        ),
        num_bins,
    )
    return CostModel.of(parts, counts, num_fingerprints, distance)


def _build_entry_batch(
    mask: np.uint64, key: np.ndarray, fingerprints: np.ndarray, role: np.ndarray | int
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "mask": np.full(len(key), mask).view(np.int64),
            "key": key.view(np.int64),
            "fingerprint": fingerprints.view(np.int64),
            "role": np.broadcast_to(role, len(key)).astype(np.int8),
        }
    )


def _generate_entries(
    model: CostModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = _column_as_uint64(batch, "fingerprint")
        for part, threshold in zip(
            model.parts,
            pigeonhole.allocate_thresholds(model.costs(fingerprints)),
            strict=True,
        ):
            mask = pigeonhole.part_bitmask(part)
            yield _build_entry_batch(
                mask,
                fingerprints & mask,
                fingerprints,
                np.where(threshold >= 0, _MEMBER | _PROBE, _MEMBER),
            )
            for num_flips in range(1, threshold.max(initial=0) + 1):
                probes = fingerprints[threshold >= num_flips]
                flip_masks = pigeonhole.bit_flip_masks(part, num_flips)
                keys = (probes & mask)[:, None] ^ flip_masks
                yield _build_entry_batch(
                    mask, keys.ravel(), probes.repeat(len(flip_masks)), _PROBE
                )


def _split_skewed_buckets(
    entries: DataFrame, distance: int, bucket_rows: int
) -> DataFrame:
    """Split oversized buckets until none remain. Every split adds bits to the mask, which guarantees termination."""
    finished = []
    while True:
        bucket_counts = entries.filter("mask != -1").groupBy(_BUCKET_KEYS).count()
        skewed_keys, size_bytes = checkpoint_with_size(
            bucket_counts.filter(col("count") > bucket_rows).select(_BUCKET_KEYS)
        )
        if not size_bytes:
            return reduce(DataFrame.unionByName, finished, entries)
        finished.append(
            lookup_join(entries, skewed_keys, _BUCKET_KEYS, "left_anti", size_bytes)
        )
        skewed_entries = lookup_join(
            entries, skewed_keys, _BUCKET_KEYS, "left_semi", size_bytes
        )
        entries = written(
            skewed_entries.mapInArrow(
                partial(_split, distance), _ENTRY_SCHEMA
            ).distinct()
        )


def _split(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split buckets by assigning the unmasked bits round-robin to ``distance + 1`` groups.

    Any pair within ``distance`` matches exactly on at least one group, so no pair is lost.
    """
    for batch in batches:
        masks = _column_as_uint64(batch, "mask")
        for mask in np.unique(masks):
            rows = batch.filter(masks == mask)
            key = _column_as_uint64(rows, "key")
            fingerprints = _column_as_uint64(rows, "fingerprint")
            unmasked_bits = [bit for bit in range(BITS) if not int(mask) >> bit & 1]
            if len(unmasked_bits) > distance:
                for group_index in range(distance + 1):
                    group_mask = pigeonhole.part_bitmask(
                        unmasked_bits[group_index :: distance + 1]
                    )
                    yield _build_entry_batch(
                        mask | group_mask,
                        key | (fingerprints & group_mask),
                        fingerprints,
                        rows["role"].to_numpy(),
                    )
            else:
                yield from _expand_to_exact_keys(
                    tuple(unmasked_bits), key, fingerprints, rows["role"].to_numpy()
                )


def _expand_to_exact_keys(
    unmasked_bits: Part, key: np.ndarray, fingerprints: np.ndarray, role: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Key members by their full fingerprint and emit probes for every combination of the unmasked bits.

    Used when too few unmasked bits remain to split a bucket further.
    """
    full_mask = pigeonhole.part_bitmask(range(BITS))
    is_member = role & _MEMBER > 0
    is_probe = role & _PROBE > 0
    yield _build_entry_batch(
        full_mask, fingerprints[is_member], fingerprints[is_member], _MEMBER
    )
    for num_flips in range(len(unmasked_bits) + 1):
        for flip_mask in pigeonhole.bit_flip_masks(unmasked_bits, num_flips):
            yield _build_entry_batch(
                full_mask, key[is_probe] | flip_mask, fingerprints[is_probe], _PROBE
            )


def _verify_candidates(
    distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield verified edges from entries sorted by bucket.

    The last bucket of each batch is buffered because it may continue in the next batch.
    """
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        last_bucket_start = int(
            find_group_starts(
                _column_as_uint64(rows, "mask"), _column_as_uint64(rows, "key")
            )[-1]
        )
        yield _build_edge_batch(rows[:last_bucket_start], distance)
        buffered = [rows[last_bucket_start:]]
    yield from (_build_edge_batch(rows, distance) for rows in buffered)


def _build_edge_batch(rows: pa.RecordBatch, distance: int) -> pa.RecordBatch:
    fingerprints = _column_as_uint64(rows, "fingerprint")
    role = rows["role"].to_numpy()
    starts = find_group_starts(
        _column_as_uint64(rows, "mask"), _column_as_uint64(rows, "key")
    )
    sizes = np.diff(starts, append=len(rows))
    bucket_end = np.repeat(starts + sizes, sizes)
    is_member = role & _MEMBER > 0
    is_probe = role & _PROBE > 0
    pairs = [np.empty((2, 0), np.uint64)]
    left = np.arange(len(rows))
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < bucket_end[left]]
        in_range = left[
            np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
            <= distance
        ]
        matches = in_range[
            is_probe[in_range] & is_member[in_range + offset]
            | is_member[in_range] & is_probe[in_range + offset]
        ]
        pairs.append(np.array([fingerprints[matches], fingerprints[matches + offset]]))
    src, dst = to_star_edges(*np.hstack(pairs).view(np.int64))
    return pa.record_batch({"a": src, "b": dst})
