"""The generalised pigeonhole principle for Hamming search (Qin et al., ICDE 2018).

Partition the bits into m parts and give part i a threshold t_i >= -1, with sum(t_i + 1) = distance + 1. Two
fingerprints within the distance then differ by at most t_i bits in some part. Thresholds are chosen per fingerprint,
so each can skip a part with many candidates and use a larger search radius in another.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb

import numpy as np

BITS = 64

# Approximate cost of one additional probe, measured in candidate verifications.
PROBE_COST = 32

_HISTOGRAM_BITS = 16

Part = tuple[int, ...]
"""Bit positions that make up one part of a fingerprint."""


def to_bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        fingerprints.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def part_bitmask(part: Sequence[int]) -> np.uint64:
    return np.uint64(sum(1 << int(bit) for bit in part))


def bit_flip_masks(part: Part, num_flips: int) -> np.ndarray:
    """Return every mask that flips exactly ``num_flips`` of the part's bits."""
    return np.array(
        [part_bitmask(bits) for bits in combinations(part, num_flips)], np.uint64
    )


def _count_probes(width: int, threshold: int) -> int:
    return sum(comb(width, num_flips) for num_flips in range(threshold + 1))


def choose_part_count(num_fingerprints: int, distance: int) -> int:
    """Return the number of parts with the lowest estimated search cost.

    Fewer, wider parts need more probes but produce fewer false positives, which pays off with billions of fingerprints.
    """

    def estimate_cost(num_parts: int) -> float:
        width = BITS // num_parts
        num_probes = sum(
            _count_probes(width, (distance + 1 + i) // num_parts - 1)
            for i in range(num_parts)
        )
        return num_probes * (PROBE_COST + num_fingerprints / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def partition_correlated_bits(
    cooccurrences: np.ndarray, num_fingerprints: int, num_parts: int
) -> tuple[Part, ...]:
    """Partition the bits into equal-width parts, greedily adding the bit most correlated with the current part.

    ``cooccurrences[i, j]`` counts the fingerprints with both bits set. Grouping correlated bits confines skew to a few
    parts, which the affected fingerprints can skip.
    """
    joint_probs = cooccurrences / max(num_fingerprints, 1)
    bit_probs = joint_probs.diagonal()
    stddev = np.sqrt(bit_probs * (1 - bit_probs)).clip(1e-9)
    correlation = np.abs(joint_probs - np.outer(bit_probs, bit_probs)) / np.outer(
        stddev, stddev
    )
    unassigned_bits, parts = list(range(BITS)), []
    for remaining_parts in range(num_parts, 0, -1):
        part = []
        for _ in range(len(unassigned_bits) // remaining_parts):
            affinity = correlation[
                np.ix_(unassigned_bits, part or unassigned_bits)
            ].sum(axis=1)
            part.append(unassigned_bits.pop(int(np.argmax(affinity))))
        parts.append(tuple(part))
    return tuple(parts)


def _split_part(part: Part) -> list[np.ndarray]:
    """Split a part into subparts narrow enough for an exact histogram."""
    return np.array_split(part, ceil(len(part) / _HISTOGRAM_BITS))


def _bits_to_ints(bits: np.ndarray, subpart: np.ndarray) -> np.ndarray:
    return bits[:, subpart] @ (1 << np.arange(len(subpart)))


def compute_histograms(fingerprints: np.ndarray, parts: Sequence[Part]) -> np.ndarray:
    """Return the concatenated value histograms of every part's subparts."""
    bits = to_bit_matrix(fingerprints)
    subparts = (subpart for part in parts for subpart in _split_part(part))
    return np.concatenate(
        [
            np.bincount(_bits_to_ints(bits, subpart), minlength=1 << len(subpart))
            for subpart in subparts
        ]
    )


@dataclass(frozen=True)
class CostModel:
    """Estimates candidate counts from exact subpart histograms, assuming a part's subparts are independent.

    ``shares[part][subpart][d, value]`` is the fraction of fingerprints whose subpart is at Hamming distance d from
    that value.
    """

    parts: tuple[Part, ...]
    shares: tuple[tuple[np.ndarray, ...], ...]
    fingerprints: int
    distance: int

    @classmethod
    def of(
        cls,
        parts: tuple[Part, ...],
        counts: np.ndarray,
        num_fingerprints: int,
        distance: int,
    ) -> "CostModel":
        sizes = [1 << len(subpart) for part in parts for subpart in _split_part(part)]
        histograms = iter(np.split(counts / max(num_fingerprints, 1), np.cumsum(sizes)))
        distributions = tuple(
            tuple(
                _distance_distribution(next(histograms), distance)
                for _ in _split_part(part)
            )
            for part in parts
        )
        return cls(parts, distributions, num_fingerprints, distance)

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the estimated candidate count plus probe cost, indexed by ``[part, threshold + 1, fingerprint]``."""
        bits = to_bit_matrix(fingerprints)
        radii = range(self.distance + 1)
        costs = np.zeros((len(self.parts), self.distance + 2, len(bits)))
        for part_costs, part, distributions in zip(
            costs, self.parts, self.shares, strict=True
        ):
            subparts = zip(_split_part(part), distributions, strict=True)
            pmf, *other_pmfs = (
                distribution[:, _bits_to_ints(bits, subpart)]
                for subpart, distribution in subparts
            )
            for other_pmf in other_pmfs:
                pmf = np.array(
                    [
                        (pmf[: radius + 1] * other_pmf[radius::-1]).sum(axis=0)
                        for radius in radii
                    ]
                )
            probe_counts = np.array(
                [[_count_probes(len(part), radius)] for radius in radii], float
            )
            part_costs[1:] = (
                self.fingerprints * pmf.cumsum(axis=0) + PROBE_COST * probe_counts
            )
        return costs


def _distance_distribution(frequencies: np.ndarray, distance: int) -> np.ndarray:
    """Return the fraction of fingerprints at Hamming distance d from each value, indexed by ``[d, value]``.

    The table is built one bit at a time: a fingerprint either matches on that bit, or is one bit closer to the value
    with that bit flipped.
    """
    values = np.arange(len(frequencies))
    table = np.vstack([frequencies, np.zeros((distance, len(frequencies)))])
    for bit in range(len(frequencies).bit_length() - 1):
        table[1:] += table[:-1, values ^ (1 << bit)]
    return table


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds, indexed by ``[part, fingerprint]``.

    Uses dynamic programming over the parts: ``min_costs[budget]`` is the minimum cost of the parts processed so far
    when ``sum(threshold + 1) == budget``.
    """
    num_parts, num_levels, num_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for part_costs in costs[1:]:
        options = [
            part_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_levels)
        ]
        min_costs = np.array([option.min(axis=0) for option in options])
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
    allocated = np.empty((num_parts, num_fingerprints), np.int64)
    remaining = np.full(num_fingerprints, num_levels - 1)
    for part_index in range(num_parts - 1, 0, -1):
        allocated[part_index] = backpointers[part_index - 1][
            remaining, np.arange(num_fingerprints)
        ]
        remaining -= allocated[part_index]
    allocated[0] = remaining
    return allocated - 1
