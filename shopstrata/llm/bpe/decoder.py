"""Decode a stream of token ids to text."""

import codecs

import numpy as np
import pyarrow as pa


class Decoder:
    """An incremental decoder that accepts ids in arbitrary chunks and emits only complete characters.

    A token can end mid-character, so incomplete UTF-8 sequences are buffered. A trailing space is also buffered,
    because none is emitted after the last word. Invalid bytes become U+FFFD, and unknown ids are skipped.
    """

    def __init__(self, bytes_by_id: pa.Array):
        self._spellings = bytes_by_id
        self.pending = b""

    def feed(self, ids: np.ndarray) -> str:
        token_bytes = self._spellings.take(
            ids[(ids >= 0) & (ids < len(self._spellings))]
        )
        data = (
            self.pending
            + bytes(token_bytes.buffers()[2] or b"")[: token_bytes.total_values_length]
        )
        text, consumed = codecs.utf_8_decode(data.removesuffix(b" "), "replace", False)
        self.pending = data[consumed:]
        return text

    def finish(self) -> str:
        remaining, self.pending = self.pending, b""
        return remaining.removesuffix(b" ").decode(errors="replace")
