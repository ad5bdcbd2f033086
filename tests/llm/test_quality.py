from collections import Counter

import numpy as np
import pytest

from shopstrata.llm.quality.forest import IsolationForest
from shopstrata.llm.quality.statistics import compute_text_statistics
from shopstrata.llm.quality.verdicts import QualityFilter
from shopstrata.runtime import create_small_dataframe
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    make_prose,
    with_conflicting_columns,
    split_words,
)

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int"}
BASE_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def base_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_corrupted_text(seed: int) -> str:
    """Generate corrupted prose that still passes the base rules."""
    words = make_prose(seed).split()
    return [" | ".join(words), "### ".join(words), "!! ".join(words).upper()][seed % 3]


@pytest.mark.parametrize(
    "rows",
    [edge_case_rows(), [(1, None)], [(1, "a b"), (2, "c a b c"), (3, "a b c")], []],
)
def test_statistics_match_python_reference(spark, rows):
    actual = compute_text_statistics(
        with_conflicting_columns(documents(spark, rows)).coalesce(1)
    ).select("doc_id", *BASE_COUNT_COLUMNS)
    assert row_multiset(actual) == Counter(
        (doc_id, *base_counts(text)) for doc_id, text in rows
    )


def test_isolation_forest_flags_outliers_and_is_neutral_on_degenerate_samples():
    points = np.random.default_rng(0).normal(size=(500, 3))
    inlier_score, outlier_score = IsolationForest.grow(points, 50, 64, 0).anomaly(
        np.array([[0, 0, 0], [6, 6, 6]])
    )
    assert inlier_score < 0.5 < 0.65 < outlier_score
    for sample in (np.ones((40, 3)), points[:1], points[:0]):
        assert IsolationForest.grow(sample, 5, 64, 0).anomaly(
            points[:3]
        ) == pytest.approx(0.5)


def test_calibrated_threshold_generalises_to_unlabelled_documents(spark):
    bad_ids = {doc_id for doc_id in range(900) if doc_id % 11 == 0 or doc_id >= 600}
    texts = [
        (
            n,
            (
                make_corrupted_text(min(n, 600))
                if n in bad_ids
                else make_prose(n, 100 + n)
            ),
        )
        for n in range(900)
    ]
    edge_case_labels = [(None, 0), (1, None), (2, 0), (2, 1), (4, 7), (0, 0)]
    labels = create_small_dataframe(
        spark,
        [(n, int(n not in bad_ids)) for n in range(0, 900, 3)] + edge_case_labels,
        LABELS_SCHEMA,
    )
    docs = with_conflicting_columns(documents(spark, texts + edge_case_rows()))
    verdicts = (
        QualityFilter(trees=100, usual_threshold=0.3).verdicts(docs, labels).collect()
    )
    rejected_ids = {
        row.doc_id for row in verdicts if row.doc_id in range(900) and not row.kept
    }
    assert len(verdicts) == docs.count() and verdicts[0].threshold > 0.5
    assert len(bad_ids - rejected_ids) <= 5 and len(rejected_ids - bad_ids) <= 12
    for row in verdicts:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert row.kept == (not row.base_failed and row.anomaly <= row.threshold)


@pytest.mark.parametrize(
    ("rows", "kept"),
    [([], []), ([(1, "")], [False]), ([(1, make_prose(1))] * 2, [True, True])],
)
def test_falls_back_to_base_rules_without_labels_or_variance(spark, rows, kept):
    verdicts = QualityFilter(trees=5).verdicts(
        documents(spark, rows), create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert [row.kept for row in verdicts.collect()] == kept
