"""64-bit SimHash of word shingles (Charikar, STOC 2002)."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shopstrata.llm.texts import iter_text_slices, to_utf8_bytes

HASH_SEED = 42

# Largest batch that cannot overflow a 16-bit counter.
_SHINGLES_PER_BATCH = (1 << 16) - 1


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Compute the text's SimHash fingerprint as a long.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, including duplicates. A shingle is
    ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. A shorter text forms a single shingle.
    Null texts and texts without words have fingerprint 0.
    """

    @arrow_udf("bigint")
    def simhash(column: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _compute_simhash(text, shingle_words)
            for texts in iter_text_slices(column)
            for text in to_utf8_bytes(texts)
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return simhash(text)


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        np.uint64,
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
