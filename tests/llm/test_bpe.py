import json
import os
import random
from functools import cache
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopstrata.llm.bpe.decoder import Decoder
from shopstrata.llm.bpe.encoder import END_OF_TEXT, TEXT_SEPARATOR, Encoder
from shopstrata.llm.bpe.merges import MergeList, WordTransducer
from shopstrata.llm.bpe.tokenizer import BpeTokenizer
from shopstrata.llm.bpe.vocabulary import Vocabulary
from shopstrata.llm.queries import load_word_tokenizer
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    make_prose,
    with_conflicting_columns,
)

# Fragments that exercise token boundaries: contractions, special tokens, combining marks and unusual whitespace.
FRAGMENTS = [
    *"' s re l ll A é e 7 ! . <| |> İ Σ 😀 漢".split(),
    "<|endoftext|>",
    "<|startoftext|>",
    "endoftext",
]
FRAGMENTS += [
    *"\u0301\u0327\u0338\u1100\u1161\u11a8 \n\u00a0\u2003\x1c\x85\x00",
    "thethethe" * 9,
    "!'" * 30,
]


@cache
def vocabulary() -> Vocabulary:
    return Vocabulary(load_word_tokenizer().description)


@cache
def library() -> Tokenizer:
    return Tokenizer.from_str(load_word_tokenizer().description)


def expected_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


def encode_in_chunks(text: str, chunk_bytes: int) -> tuple[list[int], int]:
    """Encode the text in chunks and return the token ids and the encoder's peak buffered input size."""
    encoder = Encoder(vocabulary())
    data = text.encode()
    ids = []
    peak_buffered = 0
    for start in range(0, len(data), chunk_bytes):
        ids += encoder.feed(data[start : start + chunk_bytes]).tolist()
        peak_buffered = max(peak_buffered, encoder.held)
    return ids + encoder.finish().tolist(), peak_buffered


def apply_merges_sequentially(
    symbols: list[int], rules: list[tuple[int, int, int]]
) -> list[int]:
    for left, right, merged in rules:
        output = []
        for symbol in symbols:
            output[-1:] = (
                [merged]
                if output[-1:] == [left] and symbol == right
                else [*output[-1:], symbol]
            )
        symbols = output
    return symbols


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
    st.sampled_from([1, 3, 17, 10_000]),
)
def test_chunked_encoding_matches_reference(text, chunk_bytes):
    assert encode_in_chunks(text, chunk_bytes)[0] == expected_ids(text)


def test_encoder_handles_any_chunk_boundary_around_text_separator():
    texts = ["it's", "", "é ", " 7!"]
    stream = b"".join(text.encode() + TEXT_SEPARATOR for text in texts)
    for offset in range(len(stream)):
        encoder = Encoder(vocabulary())
        ids = [*encoder.feed(stream[:offset]), *encoder.feed(stream[offset:])]
        assert ids == [
            token for text in texts for token in (*expected_ids(text), END_OF_TEXT)
        ]


def test_low_code_point_classification_matches_reference():
    text = " ".join(
        f"a{chr(code_point)}b !{chr(code_point)}" for code_point in range(0x600)
    )
    assert encode_in_chunks(text, 1 << 20)[0] == expected_ids(text)


@settings(max_examples=200, deadline=None)
@given(st.integers(0, 10**6))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng, rules = random.Random(seed), {}
    for _ in range(rng.randrange(1, 14)):
        tokens = range(3 + len(rules))
        rules.setdefault((rng.choice(tokens), rng.choice(tokens)), len(tokens))
    rules = [(*pair, merged) for pair, merged in rules.items()]
    merges = MergeList(rules, 3 + len(rules))
    symbols = np.array(rng.choices(range(3), k=400), np.int32)
    transducer = WordTransducer(merges)
    assert transducer.feed(symbols) + transducer.finish() == apply_merges_sequentially(
        symbols.tolist(), rules
    )
    bounds = [0, *sorted(rng.sample(range(1, 400), 40)), 400]
    words = [
        apply_merges_sequentially(symbols[start:end].tolist(), rules)
        for start, end in pairwise(bounds)
    ]
    assert merges.merge_words(symbols, np.diff(bounds)).to_pylist() == words


def test_lookahead_equals_merge_chain_length():
    chain = MergeList(
        [(symbol, symbol + 1, 20 - symbol) for symbol in reversed(range(9))], 21
    )
    assert chain.lookahead == 9
    assert chain.merge(range(9))[0] != chain.merge(range(10))[0]
    with pytest.raises(ValueError, match="made twice"):
        MergeList([(0, 1, 2), (1, 0, 2)], 3)


@pytest.mark.parametrize("alphabet", ["a", "etaoinshr", "!?.-", "漢字語", "ab1'"])
def test_very_long_word_is_encoded_in_constant_memory(alphabet):
    buffer_limit = 8 * vocabulary().merges.lookahead
    text = "".join(random.Random(0).choices(alphabet, k=10 * buffer_limit))
    ids, peak_buffered = encode_in_chunks(text, 500)
    assert ids == expected_ids(text) and peak_buffered < buffer_limit


@pytest.mark.parametrize("portion", [1, 2, 100])
def test_decoder_emits_complete_characters_across_token_boundaries(portion):
    ids = np.array(expected_ids("Çà 😀🦩 漢字 <|endoftext|>"))
    decoder = Decoder(vocabulary().spellings(readable=True))
    parts = [
        decoder.feed(ids[start : start + portion])
        for start in range(0, len(ids), portion)
    ]
    assert "".join(parts) + decoder.finish() == "çà 😀🦩 漢字 <|endoftext|>"
    assert (
        decoder.feed(np.array(expected_ids("🦩")[:-1])) + decoder.finish() == "\ufffd"
    )


@pytest.mark.parametrize("chunk_bytes", [4099, 1 << 20])
def test_edge_case_encoding_and_decoding_match_reference(spark, chunk_bytes):
    rows = [*edge_case_rows(), *((doc_id, make_prose(doc_id)) for doc_id in range(50))]
    tokenizer = BpeTokenizer(load_word_tokenizer().description, chunk_bytes=chunk_bytes)
    actual = (
        tokenizer.encode(with_conflicting_columns(documents(spark, rows)), decoded=True)
        .toArrow()
        .to_pylist()
    )
    assert [(row["doc_id"], row["text"]) for row in actual] == rows
    for row in actual:
        assert row["token_ids"] == expected_ids(row["text"]) and row["row"] == "mine"
        assert row["decoded"] == library().decode(
            row["token_ids"], skip_special_tokens=False
        )


def test_decode_skips_invalid_ids_and_encode_handles_empty_input(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 10**6, *expected_ids("cat")],)],
        "token_ids array<int>",
    )
    assert [
        row.decoded for row in load_word_tokenizer().decode(df.coalesce(1)).collect()
    ] == ["", "", "cat</w>"]
    assert load_word_tokenizer().encode(documents(spark, [])).collect() == []


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="supported"):
        BpeTokenizer.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )
    with pytest.raises(ValueError, match="supported"):
        Vocabulary(
            json.dumps(
                json.loads(load_word_tokenizer().description) | {"normalizer": None}
            )
        )
