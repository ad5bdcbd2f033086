"""Parse a tokenizer file in the JSON format of the ``tokenizers`` library."""

import json
import re
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Regex, normalizers, pre_tokenizers

from shopstrata.llm.bpe.merges import MergeList

# Supported preprocessing: NFC, lowercasing, and splitting into words with this pattern, which drops whitespace.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

# Text using only lower code points is always in NFC, and its case and character classes match across Unicode versions.
_FIRST_COMBINING_MARK = "\u0300"


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: printable bytes map to themselves, the rest to code points from 256 upwards."""
    extra_code_points = count(256)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 0x20
            else next(extra_code_points)
        )
        for byte in range(256)
    ]


class Vocabulary:
    """The tokens, merge rules and pre-tokenizer defined by a tokenizer file.

    The ``tokenizers`` library is used only for its Unicode tables, which differ from Python's for rare characters.
    """

    def __init__(self, description: str):
        config = json.loads(description)
        model = config["model"]
        _validate_tokenizer_config(config)
        ids = model["vocab"]
        self._word_end = model["end_of_word_suffix"]
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._names = {
            token_id: token for token, token_id in (ids | self.special_ids).items()
        }
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        self.merges = MergeList(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], max(self._names) + 1
        )
        self._inner = np.array([ids[char] for char in _bytes_to_unicode()], np.int32)
        self._final = np.array(
            [ids[char + self._word_end] for char in _bytes_to_unicode()], np.int32
        )
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._simple_words = regex.compile(WORD_PATTERN).findall
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(
            Regex(WORD_PATTERN), "removed", invert=True
        )

    def normalise(self, text: str) -> str:
        return self._normalizer.normalize_str(text)

    def word_spans(self, normalised_text: str) -> list[tuple[int, int]]:
        return [span for _, span in self._splitter.pre_tokenize_str(normalised_text)]

    def words(self, text: str) -> list[str]:
        """Normalise text and split it into words. The text must not contain special tokens."""
        if text.isascii() or max(text) < _FIRST_COMBINING_MARK:
            return self._simple_words(text.lower())
        return [
            word for word, _ in self._splitter.pre_tokenize_str(self.normalise(text))
        ]

    def symbols(self, data: bytes, word_ends: Sequence[int] | np.ndarray) -> np.ndarray:
        """Map each byte to its base token id, using the end-of-word variant for the last byte of a word."""
        byte_values = np.frombuffer(data, np.uint8)
        end_indices = np.asarray(word_ends, np.int64) - 1
        symbols = self._inner[byte_values]
        symbols[end_indices] = self._final[byte_values[end_indices]]
        return symbols

    def spellings(self, readable: bool) -> pa.Array:
        """Return the decoded bytes for each id, with a trailing space at word ends. Unassigned ids map to empty bytes.

        With no decoder in the file, each token string is output as a separate word. ``readable`` decodes tokens back to
        text instead.
        """
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}

        def decode_token(token: str) -> bytes:
            if not readable or token in self.special_ids:
                return f"{token} ".encode()
            return bytes(
                map(char_to_byte.get, token.removesuffix(self._word_end))
            ) + b" " * token.endswith(self._word_end)

        token_ids = range(max(self._names) + 1)
        return pa.array(
            [
                decode_token(self._names[i]) if i in self._names else b""
                for i in token_ids
            ],
            pa.large_binary(),
        )


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    is_supported = (
        model["type"] == "BPE"
        and model.get("end_of_word_suffix")
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and steps[0] == _SPLIT_PRE_TOKENIZER
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only byte-level BPE with word ends, NFC, lower case and the usual word pattern is supported"
        )
