"""Test the LLM queries on the sample tables with production settings."""

import zlib
from collections import Counter
from hashlib import sha1, sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from shopstrata.llm import queries
from tests.comparing import computed_ahead, sorted_rows
from tests.llm.corpora import split_words
from tests.llm.test_ann import brute_force_neighbors
from tests.llm.test_bpe import expected_ids, library
from tests.llm.test_mixing import expected_allocations
from tests.llm.test_quality import base_counts
from tests.llm.test_secrets import expected_spans
from tests.llm.test_simhash import hamming_labels, simhash

QUERIES = (
    queries.nearest_embeddings,
    queries.near_duplicate_groups,
    queries.archive_round_trip,
    queries.quality_verdicts,
    queries.shuffled_shards,
    queries.source_mix,
    queries.license_findings,
    queries.secret_findings,
    queries.toxicity_scores,
    queries.token_round_trip,
)

# Maps each notice in the sample documents to its licence identifier.
NOTICES = {
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "General Public License, version 3": "GPL-3.0-only",
    "Apache License, Version 2.0": "Apache-2.0",
    "MIT License": "MIT",
    "All rights reserved": "All-Rights-Reserved",
}


@pytest.fixture(scope="module")
def results(spark, medium_data, large_data):
    def run_query(query):
        return sorted_rows(
            query(
                spark, large_data if query is queries.toxicity_scores else medium_data
            )
        )

    with computed_ahead(run_query, QUERIES) as futures:
        yield lambda query: futures[query].result()


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet").select(columns)
    return sorted(tuple(row.values()) for row in arrow_table.to_pylist())


@pytest.fixture(scope="module")
def texts(medium_data):
    return table(medium_data, "documents", "doc_id", "text")


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_archive_round_trip(results, medium_data):
    pages = [
        (page_id, html.encode())
        for page_id, html in table(medium_data, "pages", "page_id", "html")
    ]
    expected = [
        (page_id, len(payload), sha1(payload).hexdigest()) for page_id, payload in pages
    ]
    assert [row[:3] for row in results(queries.archive_round_trip)] == expected


def test_nearest_embeddings(results, medium_data):
    expected = brute_force_neighbors(
        table(medium_data, "embeddings", "vec_id", "embedding"), 20
    )
    actual = results(queries.nearest_embeddings)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert (
        np.mean(
            [
                row == pytest.approx(exact, rel=1e-12)
                for row, exact in zip(actual, expected, strict=True)
            ]
        )
        >= 0.9
    )


def test_quality_verdicts(results, medium_data, texts):
    actual = results(queries.quality_verdicts)
    assert [row[:6] for row in actual] == [
        (doc_id, *base_counts(text)) for doc_id, text in texts
    ]
    labels = dict(table(medium_data, "labels", "doc_id", "quality"))
    assert (
        np.mean(
            [
                row[7] == labels[row[0]]
                for row in actual
                if row[0] in labels and not row[6]
            ]
        )
        > 0.98
    )


def test_shuffled_shards(results, texts):
    actual = results(queries.shuffled_shards)
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts
    ]
    assert [(*row[:4], row[6]) for row in actual] == expected
    counts = Counter(row[4] for row in actual)
    assert sorted(row[4:6] for row in actual) == [
        (shard, slot) for shard in range(24) for slot in range(counts[shard])
    ]
    assert max(counts.values()) - min(counts.values()) <= 1


def test_near_duplicate_groups(results, texts):
    fingerprints = [simhash(text) for _, text in texts]
    labels = hamming_labels(np.array(fingerprints, np.uint64), 2)
    expected = [
        (row[0], f"{fingerprint:016x}", texts[label][0])
        for row, fingerprint, label in zip(texts, fingerprints, labels, strict=True)
    ]
    assert results(queries.near_duplicate_groups) == expected


def test_source_mix(results, medium_data, texts):
    actual = results(queries.source_mix)
    source_by_id = dict(table(medium_data, "documents", "doc_id", "source"))
    assert [row[:2] for row in actual] == [
        (doc_id, len(split_words(text))) for doc_id, text in texts
    ]
    groups = [
        [row for row in actual if source_by_id[row[0]] == source]
        for source in sorted(set(source_by_id.values()))
    ]
    sizes = [sum(row[1] for row in group) for group in groups]
    targets = expected_allocations(
        sizes, [(5, 2, 1)[i % 3] for i in range(len(groups))]
    )
    for group, size, target in zip(groups, sizes, targets, strict=True):
        assert {row[2:4] for row in group} == {(size, float(target))} and sum(
            row[4] for row in group
        ) == round(target)


def test_license_findings(results, texts):
    expected = [
        {name for notice, name in NOTICES.items() if notice in text}
        for _, text in texts
    ]
    assert [
        set(row[2]) for row in results(queries.license_findings)
    ] == expected and any(expected)


def test_secret_findings(results, texts):
    expected = []
    for doc_id, text in texts:
        spans = expected_spans(text)
        serialised = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        kinds = [span[2] for span in spans]
        expected.append(
            (
                doc_id,
                *map(kinds.count, ("assign", "access", "hex")),
                sha256_hex(serialised),
                serialised,
            )
        )
    assert results(queries.secret_findings) == expected and any(
        row[-1] for row in expected
    )


def test_toxicity_scores_on_held_out_labels(results, large_data):
    actual = results(queries.toxicity_scores)
    labels = dict(table(large_data, "labels", "doc_id", "toxic"))
    assert all(
        row[1] == (zlib.crc32(str(row[0]).encode()) % 5 == 0)
        and row[3] == (row[2] >= 0.5)
        for row in actual
    )
    confusion_matrix = Counter(
        (labels[row[0]], row[3]) for row in actual if row[1] and row[0] in labels
    )
    assert (
        confusion_matrix[1, 1] > 5 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 100 * confusion_matrix[0, 1]
    )


def test_token_round_trip(results, texts):
    expected = []
    for doc_id, text in texts:
        ids = expected_ids(text)
        decoded = library().decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(decoded))
        )
    assert results(queries.token_round_trip) == expected
