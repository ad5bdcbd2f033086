"""Apply BPE merge rules and compute the lookahead they need (based on Berglund and van der Merwe, NCMA 2023)."""

import heapq
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from shopstrata.llm.ragged import to_list_array

_DELETED = -1


class MergeList:
    """Merge rules ``(left, right, merged)`` over token ids, applied in rank order, leftmost match first.

    The list must be proper: each merged token is produced by exactly one rule, which precedes every rule that uses it.
    """

    def __init__(self, rules: Sequence[tuple[int, int, int]], vocab_size: int):
        self._tokens = vocab_size
        self._rank = {
            (left, right): rank for rank, (left, right, _) in enumerate(rules)
        }
        self._merged = [merged for _, _, merged in rules]
        self._pairs = pd.Index(
            [left * vocab_size + right for left, right, _ in rules], np.int64
        )
        self._merged_array = np.array(self._merged, np.int32)
        self.widths = _compute_token_widths(rules, vocab_size)
        self.lookahead = _compute_lookahead(rules, self.widths)

    def merge(self, symbols: Sequence[int]) -> list[int]:
        """Merge one symbol sequence into tokens, using a heap of adjacent pairs over a linked list."""
        tokens = [*symbols, _DELETED]
        next_index = list(range(1, len(tokens) + 1))
        prev_index = list(range(-1, len(tokens) - 1))
        heap = [
            (self._rank[pair], position)
            for position, pair in enumerate(pairwise(symbols))
            if pair in self._rank
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_index[left]
            if self._rank.get((tokens[left], tokens[right])) != rank:
                continue
            tokens[left], tokens[right] = self._merged[rank], _DELETED
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for position in (prev_index[left], left):
                if (
                    position >= 0
                    and (pair := (tokens[position], tokens[next_index[position]]))
                    in self._rank
                ):
                    heapq.heappush(heap, (self._rank[pair], position))
        return [token for token in tokens if token != _DELETED]

    def merge_words(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Merge a batch of short words into tokens, given their concatenated symbols.

        Words of equal length are stacked into a matrix for one vectorised merge step. Words that changed move on to the
        matrix for the next shorter length.
        """
        starts = np.cumsum(lengths) - lengths
        max_length = int(lengths.max(initial=1))
        word_indices = np.empty(0, np.int64)
        rows = np.empty((0, max_length), np.int32)
        finished_indices, finished_tokens = [], []
        for length in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == length)
            word_indices = np.append(word_indices, new_indices)
            rows = np.vstack(
                [rows, symbols[starts[new_indices, None] + np.arange(length)]]
            )
            positions, ranks = self._best_pairs(rows)
            is_done = ranks < 0
            finished_indices.append(word_indices[is_done])
            finished_tokens.append(
                to_list_array(rows[is_done].ravel(), length * np.arange(is_done.sum()))
            )
            word_indices = word_indices[~is_done]
            rows = rows[~is_done]
            positions = positions[~is_done]
            rows = np.where(
                np.arange(length - 1) < positions[:, None], rows[:, :-1], rows[:, 1:]
            )
            rows[np.arange(len(rows)), positions] = self._merged_array[ranks[~is_done]]
        return pa.concat_arrays(finished_tokens).take(
            np.argsort(np.concatenate(finished_indices))
        )

    def _best_pairs(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and rank of each row's highest-priority merge, taking the leftmost match.

        A rank of -1 means no rule matches; it sorts last when viewed as unsigned.
        """
        pair_keys = rows[:, :-1].astype(np.int64) * self._tokens + rows[:, 1:]
        ranks = np.full(rows.shape, -1)
        ranks[:, :-1] = self._pairs.get_indexer(pair_keys.ravel()).reshape(
            pair_keys.shape
        )
        positions = ranks.view(np.uint64).argmin(axis=1)
        return positions, ranks[np.arange(len(rows)), positions]


def _compute_token_widths(
    rules: Sequence[tuple[int, int, int]], vocab_size: int
) -> list[int]:
    """Return the number of symbols each token spans."""
    widths, seen = [1] * vocab_size, set()
    for left, right, merged in rules:
        if merged in seen:
            raise ValueError(
                f"token {merged} is made twice, or after it is used, so no lookahead is known to suffice"
            )
        seen.update((left, right, merged))
        widths[merged] = widths[left] + widths[right]
    return widths


def _compute_lookahead(
    rules: Sequence[tuple[int, int, int]], widths: Sequence[int]
) -> int:
    """Return the maximum number of trailing symbols whose tokens can be changed by further input.

    The unstable region starts at the first unread symbol. A rule extends it one token to the left if the rule's right
    token can begin at its boundary, and only later rules can extend it further. ``max_extent[t]`` is how far back the
    region can extend with token t at its boundary.
    """
    max_extent = [0] * len(widths)
    for left, right, merged in rules:
        max_extent[left] = max_extent[merged] = max(
            max_extent[left], max_extent[right] + widths[left]
        )
    return max(max_extent, default=0)


class WordTransducer:
    """Encodes a word of any length with a symbol buffer bounded by a small multiple of the lookahead."""

    def __init__(self, merges: MergeList):
        self._merges = merges
        self._stride = 4 * max(merges.lookahead, 1)
        self.window: list[int] = []

    def feed(self, symbols: np.ndarray) -> list[int]:
        """Consume symbols and return the tokens that are now stable. Encoding can restart after any stable token."""
        stable_tokens = []
        for start in range(0, len(symbols), self._stride):
            self.window += symbols[start : start + self._stride].tolist()
            if len(self.window) >= self._stride:
                stable_tokens += self._settle()
        return stable_tokens

    def finish(self) -> list[int]:
        """Flush the buffer at the end of a word and return the remaining tokens."""
        tokens, self.window = self._merges.merge(self.window), []
        return tokens

    def _settle(self) -> list[int]:
        stable_tokens = []
        consumed = 0
        stable_end = len(self.window) - self._merges.lookahead
        for token in self._merges.merge(self.window):
            if consumed + self._merges.widths[token] > stable_end:
                break
            consumed += self._merges.widths[token]
            stable_tokens.append(token)
        del self.window[:consumed]
        return stable_tokens
