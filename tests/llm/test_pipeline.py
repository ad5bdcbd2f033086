from collections import Counter

import pytest

import corpus_pipeline
from shopstrata.operators import joins
from shopstrata.runtime import create_small_dataframe, written
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    make_prose,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_bpe import expected_ids
from tests.llm.test_toxicity import make_toxic_text

LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}

# Inject synthetic insults, exact duplicates and a fake credential into an otherwise clean corpus.
TOXIC_TEXTS = {doc_id: make_toxic_text(doc_id) for doc_id in range(0, 900, 5)}
DUPLICATE_TEXTS = dict.fromkeys(range(901, 1200, 5), make_prose(1))
SECRET_TEXTS = {2: f"{make_prose(2)} password = made-up-123"}
TEXTS = (
    {doc_id: make_prose(doc_id) for doc_id in range(900)}
    | TOXIC_TEXTS
    | DUPLICATE_TEXTS
    | SECRET_TEXTS
)
ROWS = [
    *((doc_id, text, "aabc"[doc_id % 4]) for doc_id, text in TEXTS.items()),
    *edge_case_rows(),
]


def write_input_tables(spark, directory, rows) -> str:
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{directory}/documents.parquet"
    )
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_TEXTS)) for doc_id in range(min(len(rows), 600))
    ]
    create_small_dataframe(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_input_tables(spark, tmp_path_factory.mktemp("corpus"), ROWS)


@pytest.fixture(scope="module")
def outputs(spark, data_dir):
    tables = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(written(stage(spark, tables[-1], data_dir)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    return tables


def test_each_stage_processes_full_output_of_previous_stage(outputs):
    raw, non_toxic, deduped, redacted, mixed = (
        row_multiset(table.select("doc_id", "text")) for table in outputs[:-1]
    )
    assert raw - non_toxic == Counter(TOXIC_TEXTS.items())
    blank_or_duplicate = [
        (10_001, ""),
        (10_002, " \t\r\n\x0b\x0c"),
        (None, None),
        (10_003, "one"),
    ]
    assert non_toxic - deduped == Counter(
        [*DUPLICATE_TEXTS.items(), *blank_or_duplicate]
    )
    assert (deduped - redacted, redacted - deduped) == (
        Counter(SECRET_TEXTS.items()),
        {(2, f"{make_prose(2)} [REDACTED]"): 1},
    )
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in rows.elements())
        for rows in (redacted, mixed)
    )
    assert (
        abs(words_after - words_before) <= 2
        and max(mixed.values()) in (2, 3)
        and redacted - mixed
    )
    assert outputs[-2].filter("NOT n_chars <=> length(text)").isEmpty()
    encoded = Counter(
        (row.doc_id, tuple(row.token_ids)) for row in outputs[-1].collect()
    )
    assert encoded == Counter(
        (doc_id, tuple(expected_ids(text))) for doc_id, text in mixed.elements()
    )


def test_output_is_unchanged_with_lookup_broadcasts_disabled(
    spark, data_dir, outputs, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    assert row_multiset(
        corpus_pipeline.run(spark, data_dir).drop("token_ids")
    ) == row_multiset(outputs[-1].drop("token_ids"))


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [])).collect()
        == []
    )
