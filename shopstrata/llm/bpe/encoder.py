"""Encode a UTF-8 stream to token ids in bounded memory."""

import codecs
import re
import unicodedata
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopstrata.llm.bpe.merges import WordTransducer
from shopstrata.llm.bpe.vocabulary import Vocabulary
from shopstrata.llm.ragged import flatten_lists
from shopstrata.llm.texts import WHITESPACE, TextBuffer

# Texts are separated by a byte that never occurs in UTF-8. It encodes to a sentinel id outside the vocabulary.
TEXT_SEPARATOR = b"\xff"
END_OF_TEXT = -1

_SHORT_WORD_BYTES = 48

# The word pattern needs no more lookahead than the length of its longest contraction.
_PATTERN_CONTEXT = 3
_WHITESPACE_PATTERN = re.compile(b"[%s]" % WHITESPACE)


class Encoder:
    """An incremental encoder that accepts arbitrary chunks and emits each token once later input cannot change it.

    Whitespace finalises all preceding tokens, so the whitespace-delimited *runs* within a chunk are deduplicated and
    encoded as a batch. A run that crosses a chunk boundary is handled by a ``RunTransducer``.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._open_run = RunTransducer(vocabulary)

    @property
    def held(self) -> int:
        """The amount of buffered input that has not been encoded yet."""
        return self._open_run.held

    def feed(self, chunk: bytes) -> np.ndarray:
        chunk = chunk.replace(TEXT_SEPARATOR, b" %s " % TEXT_SEPARATOR)
        first_space = _WHITESPACE_PATTERN.search(chunk)
        if not first_space:
            return np.array(self._open_run.feed(chunk), np.int32)
        last_space_index = max(map(chunk.rfind, WHITESPACE))
        leading_ids = self._open_run.finish(chunk[: first_space.start()])
        middle_ids = self._whole_runs(chunk[first_space.start() : last_space_index])
        trailing_ids = self._open_run.feed(chunk[last_space_index + 1 :])
        return np.concatenate(
            [
                np.array(leading_ids, np.int32),
                middle_ids,
                np.array(trailing_ids, np.int32),
            ]
        )

    def finish(self) -> np.ndarray:
        return np.array(self._open_run.finish(), np.int32)

    def _whole_runs(self, data: bytes) -> np.ndarray:
        buffer = TextBuffer(pa.array([data], pa.large_binary()))
        dict_encoded = pc.dictionary_encode(
            buffer.spellings(buffer.runs(~buffer.marked(WHITESPACE)))
        )
        short_runs = []
        fallback_tokens = []
        positions = []
        has_special = self._vocabulary.special_pattern.search
        is_separator = TEXT_SEPARATOR.__eq__
        for run in dict_encoded.dictionary.to_pylist():
            if (
                is_separator(run)
                or len(run) > _SHORT_WORD_BYTES
                or has_special(text := run.decode(errors="replace"))
            ):
                fallback_tokens.append(
                    [END_OF_TEXT] if is_separator(run) else self._open_run.finish(run)
                )
                positions.append(len(dict_encoded.dictionary) - len(fallback_tokens))
            else:
                positions.append(len(short_runs))
                short_runs.append(text)
        tokens = pa.concat_arrays(
            [
                self._short_runs(short_runs),
                pa.array(fallback_tokens[::-1], pa.list_(pa.int32())),
            ]
        )
        return flatten_lists(
            tokens.take(np.array(positions, np.int64)[dict_encoded.indices.to_numpy()])
        )

    def _short_runs(self, runs: list[str]) -> pa.ListArray:
        """Encode short runs as a batch. Each word ends well within the lookahead, so its tokens need no buffering."""
        words_by_run = list(map(self._vocabulary.words, runs))
        dict_encoded = pc.dictionary_encode(
            pa.array(list(chain.from_iterable(words_by_run)), pa.string())
        )
        lengths = pc.binary_length(dict_encoded.dictionary).to_numpy()
        symbols = self._vocabulary.symbols(
            dict_encoded.dictionary.buffers()[2] or b"", np.cumsum(lengths)
        )
        tokens_by_word = self._vocabulary.merges.merge_words(symbols, lengths).take(
            dict_encoded.indices
        )
        run_offsets = np.cumsum([0, *map(len, words_by_run)])
        return pa.ListArray.from_arrays(
            tokens_by_word.offsets.take(run_offsets), tokens_by_word.values
        )


class RunTransducer:
    """Encodes a whitespace-free run of any length in three stages, each buffering only ambiguous input.

    Bytes are buffered while they could belong to a special token or combine with the next character, normalised
    characters until their word boundaries are known, and a word's symbols until they leave the merge lookahead. Only a
    contiguous sequence of combining marks is buffered in full, because NFC reorders it.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._margin = max(map(len, vocabulary.special_ids), default=1)
        self._bytes = b""
        self._characters = ""
        self._word = WordTransducer(vocabulary.merges)

    @property
    def held(self) -> int:
        return len(self._bytes) + len(self._characters) + len(self._word.window)

    def feed(self, chunk: bytes) -> list[int]:
        data = self._bytes + chunk
        text, consumed = codecs.utf_8_decode(data, "replace", False)
        split_index = self._safe_cut(text)
        self._bytes = text[split_index:].encode() + data[consumed:]
        return self._advance(text[:split_index], ends=False)

    def finish(self, chunk: bytes = b"") -> list[int]:
        text, self._bytes = (self._bytes + chunk).decode(errors="replace"), b""
        return self._advance(text, ends=True)

    def _safe_cut(self, text: str) -> int:
        split_index = max(len(text) - self._margin, 0)
        while split_index and _may_combine(text[split_index]):
            split_index -= 1
        special_matches = self._vocabulary.special_pattern.finditer(text)
        return next(
            (
                match.start()
                for match in special_matches
                if match.start() < split_index < match.end()
            ),
            split_index,
        )

    def _advance(self, text: str, ends: bool) -> list[int]:
        *segments, last_segment = self._vocabulary.special_pattern.split(text)
        tokens = []
        for plain_text, special_token in zip(
            segments[::2], segments[1::2], strict=True
        ):
            tokens += [
                *self._split(plain_text, ends=True),
                self._vocabulary.special_ids[special_token],
            ]
        return tokens + self._split(last_segment, ends)

    def _split(self, plain_text: str, ends: bool) -> list[int]:
        """Split text into words and encode them.

        An incomplete word that is too long to be a contraction needs only its last two characters to resume matching.
        """
        text, self._characters = (
            self._characters + self._vocabulary.normalise(plain_text),
            "",
        )
        tokens = []
        stable_end = len(text) if ends else len(text) - _PATTERN_CONTEXT
        for start, end in self._vocabulary.word_spans(text):
            if end > stable_end:
                split_index = end - 2 if end - start > _PATTERN_CONTEXT else start
                self._characters = text[split_index:]
                return tokens + self._word.feed(
                    self._vocabulary.symbols(text[start:split_index].encode(), [])
                )
            word = text[start:end].encode()
            tokens += (
                self._word.feed(self._vocabulary.symbols(word, [len(word)]))
                + self._word.finish()
            )
        return tokens


def _may_combine(character: str) -> bool:
    """Return whether NFC may compose this character with the previous one: a mark, Hangul vowel or final consonant."""
    return (
        unicodedata.category(character).startswith("M")
        or "\u1160" <= character <= "\u11ff"
    )
