from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from shopstrata.llm.simhash import links, pigeonhole
from shopstrata.llm.simhash.components import connected_components
from shopstrata.llm.simhash.dedup import SimHashDedup
from shopstrata.runtime import create_small_dataframe
from tests.comparing import computed_ahead, sorted_rows
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    make_prose,
    with_conflicting_columns,
    split_words,
)

RNG = np.random.default_rng(0)
ROWS = [
    *edge_case_rows(),
    *((doc_id, make_prose(doc_id)) for doc_id in range(100)),
    *((doc_id, make_prose(0).replace("k", "K")) for doc_id in range(100, 220)),
    *(
        (doc_id, f"{make_prose(doc_id % 3, 300)} {make_prose(doc_id, doc_id % 7)}")
        for doc_id in range(220, 360)
    ),
]


def simhash(text: str | None) -> int:
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected_component_labels(n_vertices: int, edges) -> list[int]:
    """Label each vertex with the smallest vertex ID in its connected component."""
    labels = np.arange(n_vertices)
    for src, dst in edges:
        if labels[src] != labels[dst]:
            labels[labels == max(labels[src], labels[dst])] = min(
                labels[src], labels[dst]
            )
    return labels.tolist()


def hamming_labels(fingerprints: np.ndarray, max_distance: int) -> list[int]:
    return connected_component_labels(
        len(fingerprints),
        np.argwhere(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
        ),
    )


def skewed_fingerprints() -> np.ndarray:
    """Generate random fingerprints, a cluster sharing 40 bits, and all 16 fingerprints sharing a 60-bit prefix."""
    uniform = RNG.integers(0, 2**64, 200, np.uint64)
    cluster = [
        uniform[0] ^ pigeonhole.part_bitmask(RNG.choice(24, 5, replace=False) * 2)
        for _ in range(500)
    ]
    return np.unique(
        np.concatenate([uniform, cluster, uniform[1] ^ np.arange(16, dtype=np.uint64)])
    )


FINGERPRINTS = skewed_fingerprints()
SEARCH_CASES = [
    (2, 40, None),
    (3, 150, None),
    (2, 100, 2),
    (1, 10_000, 1),
    (0, 10, None),
]


@pytest.fixture(scope="module")
def results(spark):
    docs = with_conflicting_columns(documents(spark, ROWS))
    fingerprints = spark.createDataFrame(
        pa.table({"fingerprint": FINGERPRINTS.view(np.int64)})
    ).coalesce(2)
    jobs = {
        "groups": lambda: row_multiset(SimHashDedup().groups(docs)),
        "kept": lambda: SimHashDedup().deduplicate(docs).toArrow(),
        "none": lambda: sorted_rows(
            SimHashDedup().groups(SimHashDedup().deduplicate(docs.limit(0)))
        ),
        **{
            case: lambda case=case: sorted_rows(
                links.find_hamming_edges(fingerprints, len(FINGERPRINTS), *case)
            )
            for case in SEARCH_CASES
        },
    }
    with computed_ahead(lambda name: jobs[name](), jobs) as futures:
        yield lambda name: futures[name].result()


def test_groups_match_brute_force_and_dedup_keeps_one_row_per_group(results):
    fingerprints = np.array([simhash(text) for _, text in ROWS], np.uint64)
    labels = hamming_labels(fingerprints, 2)
    min_id_by_label = {}
    for label in set(labels):
        ids = [
            row[0]
            for row, row_label in zip(ROWS, labels, strict=True)
            if row_label == label and row[0] is not None
        ]
        min_id_by_label[label] = min(ids, default=None)
    expected = zip(
        (row[0] for row in ROWS),
        fingerprints.view(np.int64).tolist(),
        map(min_id_by_label.get, labels),
        strict=True,
    )
    assert (
        results("groups") == Counter(expected)
        and len(min_id_by_label) < len(set(fingerprints)) - 10
    )

    deduped = [
        (labels[ROWS.index((row["doc_id"], row["text"]))], row["doc_id"])
        for row in results("kept").to_pylist()
    ]
    assert Counter(deduped) == Counter(min_id_by_label.items())
    assert (
        set(results("kept")["fingerprint"].to_pylist()) == {"mine"}
        and results("none") == []
    )


@pytest.mark.parametrize("case", SEARCH_CASES, ids=str)
def test_splitting_skewed_buckets_preserves_components(results, case):
    edges = np.searchsorted(
        FINGERPRINTS, np.array(results(case), np.int64).view(np.uint64)
    )
    assert connected_component_labels(len(FINGERPRINTS), edges) == hamming_labels(
        FINGERPRINTS, case[0]
    )


def test_fully_split_bucket_preserves_all_matching_pairs():
    fingerprints = np.arange(64, dtype=np.uint64)
    entries = [
        links._build_entry_batch(
            pigeonhole.part_bitmask(range(6, 64)),
            np.zeros(64, np.uint64),
            fingerprints,
            3,
        )
    ]
    while (pa.concat_batches(entries)["mask"].to_numpy() != -1).any():
        entries = [batch for batch in links._split(2, entries) if len(batch)]
    rows = pa.concat_batches(entries).to_pylist()
    assert {
        row["key"]
        for row in rows
        if row["role"] & 1 and row["key"] == row["fingerprint"]
    } == set(range(64))
    probed_pairs = {(row["fingerprint"], row["key"]) for row in rows if row["role"] & 2}
    assert probed_pairs >= {
        pair
        for pair in product(range(64), repeat=2)
        if (pair[0] ^ pair[1]).bit_count() <= 2
    }


@pytest.mark.parametrize(("parts", "distance"), [(1, 2), (2, 3), (3, 2), (4, 5)])
def test_threshold_allocation_minimises_cost(parts, distance):
    costs = RNG.random((parts, distance + 2, 30)).cumsum(axis=1)
    valid = [
        choice
        for choice in product(range(distance + 2), repeat=parts)
        if sum(choice) == distance + 1
    ]
    cheapest = np.argmin(
        [costs[range(parts), choice].sum(axis=0) for choice in valid], axis=0
    )
    assert np.array_equal(
        pigeonhole.allocate_thresholds(costs).T + 1, np.array(valid)[cheapest]
    )


def test_correlated_bits_form_one_part_skipped_by_clustered_fingerprints():
    shared_bits = range(0, 63, 3)
    fingerprints = RNG.integers(0, 2**64, 60_000, np.uint64)
    fingerprints[:20_000] |= pigeonhole.part_bitmask(shared_bits)
    bits = pigeonhole.to_bit_matrix(fingerprints).astype(float)
    parts = pigeonhole.partition_correlated_bits(bits.T @ bits, len(fingerprints), 3)
    assert sorted(parts[0]) == list(shared_bits) and sorted(
        bit for part in parts for bit in part
    ) == list(range(64))
    model = pigeonhole.CostModel.of(
        parts, pigeonhole.compute_histograms(fingerprints, parts), len(fingerprints), 2
    )
    thresholds = pigeonhole.allocate_thresholds(model.costs(fingerprints))
    assert (thresholds[0, :20_000] == -1).all() and (
        thresholds[:, 20_000:] == 0
    ).mean() > 0.99
    assert [
        pigeonhole.choose_part_count(count, 2) for count in (10**6, 10**10)
    ] == [3, 2]


def test_connected_components_of_chain_star_and_clique(spark):
    edges = [
        *pairwise(range(100)),
        *((leaf, 500) for leaf in range(100, 500)),
        *combinations(range(501, 510), 2),
    ]
    roots, _ = connected_components(
        create_small_dataframe(spark, edges, {"a": "bigint", "b": "bigint"})
    )
    min_vertex_by_root = {}
    assert [
        min_vertex_by_root.setdefault(root, vertex)
        for vertex, root in sorted_rows(roots)
    ] == connected_component_labels(510, edges)
