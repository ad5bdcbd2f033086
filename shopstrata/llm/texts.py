"""Vectorised views of a batch of texts, for use inside Arrow tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

WHITESPACE = b" \t\n\v\f\r"
NON_ASCII = bytes(range(0x80, 0x100))


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of at most ``max_bytes`` to keep intermediate arrays small.

    Texts are never split, so a text over the limit gets its own slice. Nulls become empty strings.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield texts[start:stop].fill_null("")
        start = stop


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


@dataclass(frozen=True)
class ByteRuns:
    """Maximal runs of bytes selected by a mask, with each run's start offset, end offset and text index."""

    begin: np.ndarray
    end: np.ndarray
    text: np.ndarray


class TextBuffer:
    """A buffer of concatenated UTF-8 texts, each terminated by a newline."""

    def __init__(self, texts: pa.Array):
        encoded = to_utf8_bytes(texts)
        self.size = len(encoded)
        self.data = b"\n".join([*encoded, b""])
        self.starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])

    def marked(self, byte_values: bytes) -> np.ndarray:
        """Return a Boolean mask selecting the bytes that occur in ``byte_values``."""
        table = np.zeros(256, np.uint8)
        table[list(byte_values)] = 1
        return np.frombuffer(self.data.translate(table.tobytes()), bool)

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.add.reduceat(mask, self.starts[:-1], dtype=np.int64)

    def tally(self, text_indices: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, minlength=self.size)

    def runs(self, mask: np.ndarray) -> ByteRuns:
        """Find the runs of bytes selected by ``mask``, which must exclude newlines so that no run spans two texts."""
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        begin, end = boundaries[::2], boundaries[1::2]
        return ByteRuns(
            begin,
            end,
            np.repeat(
                np.arange(self.size), np.diff(np.searchsorted(begin, self.starts))
            ),
        )

    def spellings(self, runs: ByteRuns) -> pa.Array:
        """Return the bytes of each run."""
        offsets = np.append(
            np.column_stack([runs.begin, runs.end]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        runs_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return runs_and_gaps.take(np.arange(0, len(runs_and_gaps), 2))


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode the values as dense integer codes, one per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
