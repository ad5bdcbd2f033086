import numpy as np
import pyarrow as pa
import pytest

from shopstrata.llm.toxicity.classifier import ToxicityTrainer
from shopstrata.llm.toxicity.cues import extract_cues, match_lexicon_cues
from shopstrata.llm.toxicity.frequencies import add_document_frequencies
from shopstrata.llm.toxicity.risk import (
    TrainingExamples,
    compute_margins,
    risk_gradient,
    sigmoid,
)
from shopstrata.runtime import create_small_dataframe
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    make_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


def make_toxic_text(doc_id: int) -> str:
    """Generate prose containing a synthetic insult with a suffix unique to this document."""
    insult = ["“Zorblax", "QUIMPH", "grrnak"][doc_id % 3]
    return f"{make_prose(doc_id, 60)} {insult}{doc_id}! {make_prose(-doc_id, 60)}"


ROWS = [
    (doc_id, make_toxic_text(doc_id) if doc_id % 5 == 0 else make_prose(doc_id))
    for doc_id in range(1500)
]


def collect_scores(model, docs) -> list[float]:
    return [score for (score,) in docs.select(model.score()).collect()]


@pytest.mark.parametrize("memorised", [False, True])
def test_risk_gradient_matches_finite_differences_with_non_negative_correction(
    memorised,
):
    examples = TrainingExamples(
        *np.array([[0, 0, 1, 2], [0, 1, 1, 2], [4, 0, 0, 0], [0, 1, 2, 9]])
    )
    parameters = np.array([6.0 * memorised, 0.2, 0.1, -2.0])
    prior = 0.3

    def objective(values):
        scores = sigmoid(compute_margins(values, examples.row, examples.cue, 4))
        negative_term = (
            np.average(scores, weights=examples.unlabelled) - prior * scores[0]
        )
        return -negative_term if memorised else prior * (1 - scores[0]) + negative_term

    negative_risk, gradient = risk_gradient(parameters, examples, prior)
    numerical_gradient = [
        (objective(parameters + step) - objective(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(4)
    ]
    assert (negative_risk < 0) == memorised and gradient == pytest.approx(
        numerical_gradient, abs=1e-8
    )


def test_detects_unlabelled_toxic_documents_from_positive_labels_only(spark):
    rows = [*ROWS, (5000, f"{make_prose(0, 40_000)} grrnakest"), *edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows))
    labels = create_small_dataframe(
        spark,
        [*((doc_id, 1) for doc_id in range(0, 500, 5)), (0, 1), (None, 1), (1, None)],
        LABELS_SCHEMA,
    )
    trainer = ToxicityTrainer(shard_documents=600, max_positives=90)
    model = trainer.fit(docs, labels, prior=0.2)
    scores = np.array(collect_scores(model, docs))
    assert (
        (scores[:1500] >= 0.5) == (np.arange(1500) % 5 == 0)
    ).mean() > 0.99 and scores[1500] >= 0.5
    assert (
        scores[1501] == scores[1502] == scores.min() >= 0
        and (scores[1501:] < 0.5).all()
    )
    assert np.array_equal(
        trainer.fit(docs.repartition(5), labels, prior=0.2).parameters, model.parameters
    )


@pytest.mark.parametrize(
    ("rows", "labels", "prior"),
    [
        (ROWS[:9], [], 0),
        (ROWS[:9], [(0, 1), (1, 0), (2, 0), (3, 0)], 0.25),
        ([(1, None)], [(1, 1)], 1),
        ([], [], 0),
    ],
)
def test_scores_fall_back_to_prior_without_evidence(spark, rows, labels, prior):
    docs = documents(spark, rows)
    model = ToxicityTrainer().fit(
        docs, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )
    assert collect_scores(model, docs) == pytest.approx([prior] * len(rows), abs=1e-5)


def test_learns_rare_insult_among_many_more_frequent_cues(spark):
    # The filler words and their stems yield 160,000 cues shared by four positives; the synthetic insult is in only three.
    filler = [f"{i:04x}xyz" for i in range(40_000)]
    rng = np.random.default_rng(0)
    texts = [f"zorblax note{i}" for i in range(3)]
    texts += [" ".join(rng.permutation(filler)) for _ in range(30)]
    texts += [f"note{i}" for i in range(1000)]
    labels = create_small_dataframe(
        spark, [(doc_id, 1) for doc_id in range(7)], LABELS_SCHEMA
    )
    model = ToxicityTrainer().fit(
        documents(spark, list(enumerate(texts))), labels, prior=0.007
    )
    toxic_score, non_toxic_score = collect_scores(
        model, documents(spark, [(0, "you zorblax"), (1, "you there")])
    )
    assert non_toxic_score < 0.5 <= toxic_score


@pytest.mark.parametrize("expected_cues", [1, 10_000])
def test_document_frequencies_are_exact_regardless_of_prefilter_saturation(
    spark, expected_cues
):
    texts = pa.array([text for _, text in ROWS[:40]])
    codes = np.unique(extract_cues(texts)[1])[::3]
    cues = create_small_dataframe(
        spark, [(code,) for code in codes.tolist()], {"code": "bigint"}
    )
    frequencies = add_document_frequencies(
        cues, expected_cues, documents(spark, [*ROWS[:40], (40, None)]).repartition(3)
    )
    assert dict(frequencies.collect()) == dict(
        zip(codes, np.bincount(match_lexicon_cues(texts, codes)[1]), strict=True)
    )
