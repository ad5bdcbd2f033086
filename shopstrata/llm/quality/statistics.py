"""Exact statistics over each document's full text, used as input to the quality rules."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopstrata.llm.ragged import distinct
from shopstrata.llm.texts import (
    NON_ASCII,
    WHITESPACE,
    ByteRuns,
    TextBuffer,
    factorize,
    iter_text_slices,
)

# Character classes to count, keyed by output column.
_COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_LETTERS = string.ascii_letters.encode() + NON_ASCII
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_letterless_words",
    *_COUNTED_CHARACTERS,
)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``COUNT_COLUMNS`` per row, without a shuffle. All counts are 0 for null or empty text.

    ``word_chars`` counts the code points in words. ``n_lines`` counts the non-blank lines, and ``n_dup_lines`` those
    that duplicate an earlier line. ``n_repeat_words`` counts the words covered by any word trigram that occurs more
    than once, including its first occurrence.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slice_counts = [
                _compute_counts(TextBuffer(texts))
                for texts in iter_text_slices(batch["text"])
            ]
            columns = {
                name: np.concatenate([counts[name] for counts in slice_counts])
                for name in COUNT_COLUMNS
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *COUNT_COLUMNS))
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        process_batches, schema
    )


def _compute_counts(buffer: TextBuffer) -> dict[str, np.ndarray]:
    in_word = ~buffer.marked(WHITESPACE)
    words = buffer.runs(in_word)
    lines = buffer.runs(~buffer.marked(b"\n"))
    has_letter = np.logical_or.reduceat(buffer.marked(_LETTERS), words.begin)
    has_word = np.logical_or.reduceat(in_word, lines.begin)
    line_keys = (factorize(buffer.spellings(lines)) * buffer.size + lines.text)[
        has_word
    ]
    n_lines = buffer.tally(lines.text[has_word])
    return {
        "n_words": buffer.tally(words.text),
        "word_chars": buffer.count(in_word & ~buffer.marked(_UTF8_CONTINUATIONS)),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - buffer.tally(distinct(line_keys) % buffer.size),
        "n_repeat_words": buffer.tally(words.text[_in_repeated_window(buffer, words)]),
        "n_letterless_words": buffer.tally(words.text[~has_letter]),
        **{
            name: buffer.count(buffer.marked(characters))
            for name, characters in _COUNTED_CHARACTERS.items()
        },
    }


def _in_repeated_window(buffer: TextBuffer, words: ByteRuns) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within the same text.

    Bigrams are factorized first, which keeps the trigram keys within 64 bits without hashing.
    """
    word_ids = factorize(buffer.spellings(words))
    num_words = len(words.text)
    starts = np.flatnonzero(words.text[:-2] == words.text[2:])
    bigram_ids = factorize(word_ids[starts] * num_words + word_ids[starts + 1])
    trigram_ids = factorize(
        (bigram_ids * num_words + word_ids[starts + 2]) * buffer.size
        + words.text[starts]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(num_words, bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return is_repeated
