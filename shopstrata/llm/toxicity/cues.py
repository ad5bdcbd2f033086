"""Feature extraction for the classifier. A cue is a word, word stem or bigram, encoded as a 64-bit code."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopstrata.llm.ragged import distinct, splitmix64
from shopstrata.llm.texts import NON_ASCII, TextBuffer

STEM_BYTES = (4, 5, 6)

_WORD_BYTES = (string.ascii_lowercase + string.digits).encode() + NON_ASCII
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]+"
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def extract_cues(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and code of every cue occurrence.

    Words are lowercased runs of letters and digits, hashed by their length and their first and last eight bytes.
    Stems (word prefixes) let a rare inflection of a toxic word share the weights learned from its other forms.
    """
    buffer = TextBuffer(
        pc.utf8_lower(pc.replace_substring_regex(texts, _NON_ASCII_SEPARATORS, " "))
    )
    words = buffer.runs(buffer.marked(_WORD_BYTES))
    byte_windows = np.ndarray(
        len(buffer.data), "<u8", buffer.data + bytes(7), strides=(1,)
    )
    lengths = words.end - words.begin
    capped_lengths = np.minimum(lengths, 8)
    prefixes, suffixes = (
        byte_windows[start] & _LOW_BYTE_MASKS[capped_lengths]
        for start in (words.begin, words.end - capped_lengths)
    )
    hashes = splitmix64(prefixes + splitmix64(suffixes + lengths.astype(np.uint64)))
    same_text = words.text[:-1] == words.text[1:]
    cues = [
        (words.text, hashes),
        (words.text[1:][same_text], (splitmix64(hashes[:-1]) + hashes[1:])[same_text]),
    ]
    for size in STEM_BYTES:
        long_enough = np.flatnonzero(lengths >= size)
        cues.append(
            (words.text[long_enough], prefixes[long_enough] & _LOW_BYTE_MASKS[size])
        )
    text_indices, codes = map(np.concatenate, zip(*cues, strict=True))
    return text_indices, codes.view(np.int64)


def match_lexicon_cues(
    texts: pa.Array, lexicon: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, lexicon index) pairs of matching cues, in ascending order."""
    text_indices, codes = extract_cues(texts)
    cue_indices = (
        pc.index_in(codes, pa.array(lexicon, pa.int64())).fill_null(-1).to_numpy()
    )
    matched = np.flatnonzero(cue_indices >= 0)
    num_cues = max(len(lexicon), 1)
    return np.divmod(
        distinct(text_indices[matched] * num_cues + cue_indices[matched]), num_cues
    )
