from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shopstrata.llm.mixing.mixture import Mixer
from shopstrata.llm.mixing.schedule import (
    allocate_token_budget,
    permute_indices,
    sample_shard_counts,
)
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)

WEIGHTS = {"hot": 1, "": 2, "é": 5, "rare": 5, "blank": 3, None: 2}
SOURCES = ["hot"] * 120 + ["", "é", None, "unwanted"] * 30 + ["rare"]
MIXER = Mixer(WEIGHTS, block_size=32, shards=5)

# Each word encodes its document ID and position, so every output word can be traced back to the input.
ROWS = [
    (n, "\n".join(f"{n}:{pos}" for pos in range(n * 37 % 101)), source)
    for n, source in enumerate(SOURCES)
]
ROWS += [(1000, None, "blank"), (1001, " ", "blank")]


def expected_allocations(sizes: list[int], weights: list[int]) -> list[Fraction]:
    capped = set()
    while True:
        remaining = sum(sizes) - sum(3 * sizes[i] for i in capped)
        tokens_per_weight = Fraction(
            remaining,
            sum(weight for i, weight in enumerate(weights) if i not in capped) or 1,
        )
        targets = [
            3 * size if i in capped else weights[i] * tokens_per_weight
            for i, size in enumerate(sizes)
        ]
        over_cap = {i for i, size in enumerate(sizes) if targets[i] > 3 * size}
        if not over_cap:
            return targets
        capped |= over_cap


@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(0, 5)), max_size=8))
def test_token_allocation_matches_iterative_redistribution(sources):
    sizes = [size for size, _ in sources]
    weights = [weight for _, weight in sources]
    assert allocate_token_budget(sizes, weights, sum(sizes), 3) == expected_allocations(
        sizes, weights
    )


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 1000])
def test_permute_indices_is_bijective_and_depends_on_key(size):
    first, second = (
        permute_indices(np.arange(size + 1), size, 42, key).tolist() for key in (0, 1)
    )
    assert (
        sorted(first) == list(range(size + 1))
        and first[-1] == size
        and (size < 16 or first != second)
    )


def test_shard_counts_have_multinomial_variance_and_sum_to_quotas():
    counts = np.array(
        list(
            sample_shard_counts(
                np.array([50_000, 0, 30_000, 20_001]), 100, np.random.default_rng(0)
            )
        )
    )
    assert counts.sum(axis=0).tolist() == [50_000, 0, 30_000, 20_001] and set(
        counts.sum(axis=1)
    ) == {1000, 1001}
    assert counts[:, 0].std() == pytest.approx((1000 * 0.5 * 0.5) ** 0.5, rel=0.3)


@pytest.fixture(scope="module")
def mixture(spark):
    return MIXER.mix(with_conflicting_columns(documents(spark, ROWS)))


def test_each_source_meets_target_regardless_of_partitioning(spark, mixture):
    sources = [*WEIGHTS, "unwanted"]
    usage = {row.doc_id: row for row in mixture.usage().collect()}
    sizes = [
        sum(
            len(split_words(text))
            for _, text, doc_source in ROWS
            if doc_source == source
        )
        for source in sources
    ]
    for source, size, target in zip(
        sources, sizes, expected_allocations(sizes, [*WEIGHTS.values(), 0]), strict=True
    ):
        rows = [usage[doc_id] for doc_id, _, doc_source in ROWS if doc_source == source]
        assert {(row.source_size, row.target) for row in rows} == {
            (size, float(target))
        }
        assert sum(row.taken for row in rows) == round(target) and all(
            row.taken <= 3 * row.size for row in rows
        )
    repartitioned_mix = MIXER.mix(
        with_conflicting_columns(documents(spark, ROWS)).repartition(7),
        carried=["doc_id"],
    )
    assert row_multiset(repartitioned_mix.usage()) == Counter(
        map(tuple, usage.values())
    )


def test_blocks_and_documents_contain_exactly_the_sampled_words(mixture):
    blocks = mixture.blocks().collect()
    doc_rows = mixture.documents().collect()
    word_counts = Counter(word for block in blocks for word in block.tokens)
    assert word_counts == Counter(
        word for row in doc_rows for word in split_words(row.text)
    )
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == {
        row.doc_id: row.taken for row in mixture.usage().filter("taken > 0").collect()
    }
    assert (
        sum(len(block.tokens) != 32 for block in blocks) <= 3 * len(WEIGHTS)
        and max(word_counts.values()) == 3
    )
    for shard in range(5):
        shard_blocks = sorted(
            (block for block in blocks if block.shard == shard),
            key=lambda block: block.slot,
        )
        assert [block.slot for block in shard_blocks] == list(
            range(len(shard_blocks))
        ) and len({block.source for block in shard_blocks[:15]}) > 1
    complete_docs = [
        row
        for row in doc_rows
        if split_words(row.text) == split_words(ROWS[row.doc_id][1])
    ]
    assert complete_docs and all(
        row.text == ROWS[row.doc_id][1] and row.size == "mine" for row in complete_docs
    )


@pytest.mark.parametrize(
    "rows",
    [edge_case_rows() + [(5, "same row")] * 100, [(1, None)], []],
    ids=["odd", "null", "none"],
)
def test_single_source_is_sampled_exactly_once(spark, rows):
    mixture = Mixer({None: 1}).mix(documents(spark, rows))
    assert row_multiset(mixture.usage().select("doc_id", "taken")) == Counter(
        (n, len(split_words(text))) for n, text in rows
    )
    assert row_multiset(mixture.documents().select("doc_id", "text")) == Counter(
        row for row in rows if split_words(row[1])
    )
