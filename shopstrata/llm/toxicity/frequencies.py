"""Document frequencies for a cue table of any size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or

from shopstrata.llm.ragged import distinct, splitmix64
from shopstrata.llm.texts import iter_text_slices
from shopstrata.llm.toxicity.cues import extract_cues

_MAX_BLOOM_FILTER_WORDS = 1 << 21


def add_document_frequencies(
    cues: DataFrame, num_cues: int, docs: DataFrame
) -> DataFrame:
    """Add each cue's exact document frequency as ``documents``, dropping cues whose ``code`` occurs in no text.

    ``cues`` should be materialised and have about ``num_cues`` rows. A size-capped Bloom filter keeps most other cues
    out of the shuffle. It has no false negatives, and the join removes its false positives.
    """
    bloom_filter = _build_bloom_filter(
        cues, min(max(num_cues, 1), _MAX_BLOOM_FILTER_WORDS)
    )

    def count_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_text_slices(batch["text"]):
                text_indices, codes = extract_cues(texts)
                word_indices, bit_masks = _bloom_filter_positions(
                    codes, len(bloom_filter)
                )
                if len(
                    matched := np.flatnonzero(bloom_filter[word_indices] & bit_masks)
                ):
                    encoded = pc.dictionary_encode(codes[matched])
                    num_codes = len(encoded.dictionary)
                    cue_indices = (
                        distinct(
                            text_indices[matched] * num_codes
                            + encoded.indices.to_numpy()
                        )
                        % num_codes
                    )
                    yield pa.record_batch(
                        {
                            "code": encoded.dictionary,
                            "documents": np.bincount(cue_indices),
                        }
                    )

    partial_counts = docs.select("text").mapInArrow(
        count_candidates, "code bigint, documents bigint"
    )
    return cues.join(
        partial_counts.groupBy("code").agg(F.sum("documents").alias("documents")),
        "code",
    )


def _build_bloom_filter(cues: DataFrame, num_words: int) -> np.ndarray:
    """Build a Bloom filter of ``num_words`` 32-bit words, setting one bit per cue."""

    def compute_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*_bloom_filter_positions(batch["code"].to_numpy(), num_words)],
                names=["word", "bit"],
            )

    positions = cues.select("code").mapInArrow(
        compute_positions, "word bigint, bit int"
    )
    word_masks = positions.groupBy("word").agg(bit_or("bit").alias("bits")).toArrow()
    bloom_filter = np.zeros(num_words, np.int32)
    bloom_filter[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return bloom_filter


def _bloom_filter_positions(
    codes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = splitmix64(codes)
    return ((hashes >> 32) * np.uint64(num_words) >> 32).view(np.int64), np.int32(
        1
    ) << (hashes & 31).astype(np.int32)
