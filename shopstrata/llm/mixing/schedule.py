"""Allocate a token budget to each source and assign its blocks to shard slots."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np

from shopstrata.llm.ragged import splitmix64

_FEISTEL_ROUNDS = 6


def allocate_token_budget(
    sizes: Sequence[int], weights: Sequence[float], budget: float, max_epochs: int
) -> list[Fraction]:
    """Split the token budget by weight, capping each source at ``max_epochs`` times its size.

    Any excess is redistributed to the other sources by weight. Sources are processed in the order they reach their
    cap. If all of them are capped, the targets sum to less than the budget.
    """
    targets = [Fraction(0)] * len(sizes)
    active_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(active_weights.values())
    for i in sorted(active_weights, key=lambda i: sizes[i] / active_weights[i]):
        targets[i] = min(
            remaining_budget * active_weights[i] / remaining_weight,
            Fraction(max_epochs * sizes[i]),
        )
        remaining_budget = remaining_budget - targets[i]
        remaining_weight = remaining_weight - active_weights[i]
    return targets


def blocks_needed(target_tokens: int, source_size: int, block_size: int) -> int:
    """Return the number of blocks a source needs to reach ``target_tokens``. Each epoch may end in a partial block."""
    full_epochs, remainder = divmod(target_tokens, max(source_size, 1))
    return full_epochs * -(-source_size // block_size) + -(-remainder // block_size)


def sample_shard_counts(
    quotas: np.ndarray, num_shards: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield a multinomial sample of block counts per source for each of the evenly sized shards.

    Each source is weighted by its remaining quota and capped at it, so the counts across shards sum to the quotas.
    """
    remaining = quotas.copy()
    total = int(quotas.sum())
    for shard in range(num_shards):
        remaining_before = remaining.copy()
        target_remaining = total - total * (shard + 1) // num_shards
        while shortfall := remaining.sum() - target_remaining:
            remaining -= np.minimum(
                rng.multinomial(shortfall, remaining / remaining.sum()), remaining
            )
        yield remaining_before - remaining


def permute_indices(
    indices: np.ndarray, size: int, *keys: int | np.ndarray
) -> np.ndarray:
    """Apply a keyed pseudorandom permutation of ``range(size)``. Indices of ``size`` or more are unchanged.

    Uses a Feistel network over the next power of four, reapplied until the result is in range (cycle walking). The
    permutation is never materialised, so any task can compute any part of it.
    """
    key = np.zeros(len(indices), np.uint64)
    for key_part in keys:
        key = splitmix64(key + np.asarray(key_part).astype(np.uint64) + 1)
    half_bits = (max(size - 1, 1).bit_length() + 1) // 2
    half_mask = (1 << half_bits) - 1
    permuted = indices.astype(np.uint64)
    pending = np.flatnonzero(indices < size)
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & half_mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                splitmix64(splitmix64(key[pending] + round_index) + right) & half_mask
            )
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


def map_draws_to_blocks(
    draws: np.ndarray, source_size: int, target_tokens: int, block_size: int, *keys: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the epoch, block index and length for the given draws from a source.

    Each epoch shuffles the full blocks independently and puts any partial block last. The final draw is truncated so
    that the source contributes exactly ``target_tokens``.
    """
    epoch, position = np.divmod(draws, -(-source_size // block_size))
    epoch_size = np.minimum(source_size, target_tokens - epoch * source_size)
    length = np.minimum(block_size, epoch_size - position * block_size)
    return (
        epoch,
        permute_indices(position, source_size // block_size, *keys, epoch),
        length,
    )
