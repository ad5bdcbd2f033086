"""Training and applying the toxicity classifier."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    ceil,
    col,
    count,
    desc,
    lit,
    pmod,
    transform,
    xxhash64,
)

from shopstrata.llm.columns import bound, words
from shopstrata.llm.draws import bottom_k_sample
from shopstrata.llm.labels import resolve_labels
from shopstrata.llm.ragged import to_list_array, distinct, flatten_lists, parent_indices
from shopstrata.llm.texts import iter_text_slices
from shopstrata.llm.toxicity.cues import extract_cues, match_lexicon_cues
from shopstrata.llm.toxicity.frequencies import add_document_frequencies
from shopstrata.llm.toxicity.risk import (
    TrainingExamples,
    compute_margins,
    minimise_risk,
    sigmoid,
)
from shopstrata.operators.joins import lookup_join, estimate_table_bytes
from shopstrata.runtime import (
    checkpoint_with_metrics,
    repartition_and_group,
    write_with_metrics,
)

MIN_SUPPORT = 3
MIN_ODDS_RATIO = 2
EXPECTED_FALSE_CUES = 20

_MIN_PRIOR = 1e-6
_DUPLICATE_GROUP_WEIGHT = 1 << 20
_DUPLICATE_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Linear toxicity classifier. ``parameters`` holds one weight per lexicon cue, followed by the bias."""

    lexicon: np.ndarray
    parameters: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each text is toxic. Null and empty texts have no cues and score lowest."""

        @arrow_udf("double")
        def toxicity(column: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    np.concatenate([[], *map(self._margins, iter_text_slices(column))])
                )
            )

        return toxicity(text)

    def _margins(self, texts: pa.Array) -> np.ndarray:
        return compute_margins(
            self.parameters, *match_lexicon_cues(texts, self.lexicon), len(texts)
        )


@dataclass(frozen=True)
class ToxicityTrainer:
    """Positive-unlabelled (PU) trainer: confirmed toxic documents are positives and the full corpus is unlabelled.

    Up to ``max_positives`` positives are sampled by id. Cues found in at least ``MIN_SUPPORT`` of them are counted
    across the corpus, and up to ``max_cues`` that are significantly enriched in the positives form the lexicon. The
    corpus is then split into shards of about ``shard_documents`` documents. One classifier is trained per shard
    against the positives, and their parameters are averaged. No negative labels are used as training examples.
    """

    max_positives: int = 20_000
    max_cues: int = 1 << 14
    shard_documents: int = 1 << 16
    steps: int = 200
    rate: float = 0.2
    penalty: float = 1e-5
    seed: int = 42

    def fit(
        self, docs: DataFrame, labels: DataFrame, prior: float | None = None
    ) -> ToxicityModel:
        """Fit a model. ``labels`` has ``doc_id`` and ``toxic`` (1 if confirmed); see ``resolve_labels`` for edge cases.

        ``prior`` is the fraction of toxic documents in the corpus and defaults to their fraction in the labels. Pass it
        if only toxic documents are labelled. Duplicate ids count as one positive, null ids are unlabelled, and other
        columns are ignored. If no cue is selected (e.g. no positives or no documents), every text scores the prior.
        """
        labels, metrics = checkpoint_with_metrics(
            resolve_labels(labels, "toxic"), toxic="sum(label)", share="avg(label)"
        )
        prior = (metrics["share"] or 0.0) if prior is None else prior
        prior = min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)
        docs = docs.select("doc_id", "text")
        positives, num_positives = self._positives(
            docs, labels.filter("label = 1"), metrics["toxic"] or 0
        )
        num_docs = docs.count()
        lexicon = self._lexicon(docs, positives, num_positives / max(num_docs, 1))
        initial_params = np.append(
            np.zeros(len(lexicon)), math.log(prior / (1 - prior))
        )
        if not len(lexicon):
            return ToxicityModel(lexicon, initial_params)
        num_shards = math.ceil(num_docs / self.shard_documents)
        shard_id = pmod(
            xxhash64(lit(self.seed), "doc_id", "text"), lit(num_shards)
        ).cast("int")
        unlabelled_sets = _count_cue_sets(docs, lexicon, shard_id.alias("shard"))
        positive_sets = _count_cue_sets(positives, lexicon).toArrow()
        return ToxicityModel(
            lexicon,
            self._averaged(
                unlabelled_sets, num_shards, positive_sets, initial_params, prior
            ),
        )

    def _positives(
        self, docs: DataFrame, positive_labels: DataFrame, num_labels: int
    ) -> tuple[DataFrame, int]:
        hashed_ids = positive_labels.select(
            "doc_id", xxhash64(lit(self.seed), "doc_id").alias("draw")
        )
        sampled_ids = bottom_k_sample(
            hashed_ids, self.max_positives, num_labels
        ).select("doc_id")
        matched = lookup_join(
            docs,
            sampled_ids,
            ["doc_id"],
            "left_semi",
            estimate_table_bytes(self.max_positives, 1),
        )
        positives, metrics = write_with_metrics(
            matched.groupBy("doc_id").agg(F.min("text").alias("text")), count="count(*)"
        )
        return positives, metrics["count"]

    def _lexicon(
        self, docs: DataFrame, positives: DataFrame, base_rate: float
    ) -> np.ndarray:
        """Select enriched cues. The Chernoff bound limits false discoveries to about ``EXPECTED_FALSE_CUES``.

        Each duplicate group counts as one document; otherwise every word of a heavily duplicated text would look toxic.
        A cue also needs an odds ratio of at least ``MIN_ODDS_RATIO``. In a large corpus even a tiny enrichment of a
        common word is statistically significant, and such words would dominate every document's cue set.
        """
        partial_counts = _add_duplicate_weights(positives).mapInArrow(
            _count_all_cues, "code bigint, count bigint, votes bigint"
        )
        support = partial_counts.groupBy("code").agg(
            F.sum("count").alias("count"), F.sum("votes").alias("votes")
        )
        frequent_cues, metrics = write_with_metrics(
            support.filter(f"votes >= {MIN_SUPPORT * _DUPLICATE_GROUP_WEIGHT}"),
            cues="count(*)",
        )
        if not metrics["cues"]:
            return np.empty(0, np.int64)

        def score_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pos_freq, weights, doc_freq = (
                    batch[name].to_numpy() for name in ("count", "votes", "documents")
                )
                evidence = (
                    _enrichment(pos_freq, doc_freq, base_rate)
                    * weights
                    / (_DUPLICATE_GROUP_WEIGHT * pos_freq)
                )
                evidence[
                    pos_freq * (1 - base_rate)
                    < MIN_ODDS_RATIO * base_rate * (doc_freq - pos_freq)
                ] = 0
                yield pa.record_batch(
                    {"code": batch["code"], "votes": weights, "evidence": evidence}
                )

        candidates = add_document_frequencies(frequent_cues, metrics["cues"], docs)
        scored = candidates.mapInArrow(
            score_cues, "code bigint, votes bigint, evidence double"
        )
        significant = scored.filter(
            col("evidence") > max(math.log(metrics["cues"] / EXPECTED_FALSE_CUES), 0)
        )
        return (
            significant.orderBy(desc("evidence"), desc("votes"), "code")
            .limit(self.max_cues)
            .toArrow()[0]
            .to_numpy()
        )

    def _averaged(
        self,
        unlabelled: DataFrame,
        num_shards: int,
        positives: pa.Table,
        initial_params: np.ndarray,
        prior: float,
    ) -> np.ndarray:
        """Train one model per shard and average them. Decimal sums make the result independent of task order."""
        steps = self.steps
        learning_rate = self.rate
        penalty = self.penalty

        def train_shard(shard: pa.Table) -> pa.Table:
            parameters = minimise_risk(
                _build_examples(positives, shard),
                initial_params,
                prior,
                steps,
                learning_rate,
                penalty,
            )
            return pa.table(
                {
                    "place": np.flatnonzero(parameters),
                    "value": parameters[parameters != 0],
                }
            )

        shard_params = repartition_and_group(
            unlabelled, "shard", num_shards
        ).applyInArrow(train_shard, "place bigint, value double")
        parameters = np.zeros_like(initial_params)
        for index, total in (
            shard_params.groupBy("place")
            .agg(F.sum(col("value").cast("decimal(18, 9)")))
            .collect()
        ):
            parameters[index] = float(total) / num_shards
        return parameters


def _add_duplicate_weights(positives: DataFrame) -> DataFrame:
    """Group exact and near duplicates by MinHash, and split each group's weight evenly across its rows as ``votes``."""

    def min_hash(tokens: Column) -> Column:
        return array_min(
            transform(
                tokens,
                lambda _, i: xxhash64(F.slice(tokens, i + 1, _DUPLICATE_SHINGLE_WORDS)),
            )
        )

    duplicate_groups = positives.select(
        "doc_id", bound(words("text"), min_hash).alias("family")
    )
    weight = ceil(
        _DUPLICATE_GROUP_WEIGHT / count("*").over(Window.partitionBy("family"))
    )
    return lookup_join(
        positives, duplicate_groups.select("doc_id", weight.alias("votes")), ["doc_id"]
    )


def _count_all_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = batch["votes"].to_numpy()
        for texts in iter_text_slices(batch["text"]):
            codes = distinct(extract_cues(texts)[1])
            text_indices, cue_indices = match_lexicon_cues(texts, codes)
            weighted_counts = np.bincount(cue_indices, weights[text_indices]).astype(
                np.int64
            )
            yield pa.record_batch(
                {
                    "code": codes,
                    "count": np.bincount(cue_indices),
                    "votes": weighted_counts,
                }
            )
            weights = weights[len(texts) :]


def _enrichment(
    pos_freq: np.ndarray, doc_freq: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each cue's positive rate against the base rate, or 0 if it is no higher."""
    evidence = np.zeros(len(doc_freq))
    is_enriched = pos_freq > base_rate * doc_freq
    hits = pos_freq[is_enriched]
    misses = (doc_freq - pos_freq)[is_enriched]
    doc_freq = doc_freq[is_enriched]
    evidence[is_enriched] = hits * np.log(
        hits / (base_rate * doc_freq)
    ) + misses * np.log(misses.clip(1) / ((1 - base_rate) * doc_freq))
    return evidence


def _cue_set_column(lexicon: np.ndarray) -> Column:
    @arrow_udf("array<int>")
    def extract_cue_sets(column: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.list_(pa.int32()))]
        for texts in iter_text_slices(column):
            text_indices, cue_indices = match_lexicon_cues(texts, lexicon)
            chunks.append(
                to_list_array(
                    cue_indices.astype(np.int32),
                    np.searchsorted(text_indices, np.arange(len(texts))),
                )
            )
        return pa.concat_arrays(chunks)

    return extract_cue_sets("text").alias("cues")


def _count_cue_sets(docs: DataFrame, lexicon: np.ndarray, *keys: Column) -> DataFrame:
    """Count documents per key and set of ``cues``, adding a hash of the set as the deterministic sort key ``order``."""
    return (
        docs.groupBy(*keys, _cue_set_column(lexicon))
        .count()
        .withColumn("order", xxhash64("cues"))
    )


def _build_examples(positives: pa.Table, unlabelled: pa.Table) -> TrainingExamples:
    """Build the sparse training matrix. Rows are sorted first because floating-point sums depend on row order."""
    positives = positives.sort_by("order")
    unlabelled = unlabelled.sort_by("order")
    return TrainingExamples(
        row=np.append(
            parent_indices(positives["cues"]),
            parent_indices(unlabelled["cues"]) + len(positives),
        ),
        cue=np.append(
            flatten_lists(positives["cues"]), flatten_lists(unlabelled["cues"])
        ).astype(np.intp),
        positives=np.append(positives["count"], np.zeros(len(unlabelled))),
        unlabelled=np.append(np.zeros(len(positives)), unlabelled["count"]),
    )
