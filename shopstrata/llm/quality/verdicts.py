"""Keep the documents that pass the base rules and are not flagged as anomalies by an isolation forest."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit

from shopstrata.llm.draws import bottom_k_sample
from shopstrata.llm.labels import resolve_labels
from shopstrata.llm.quality.forest import IsolationForest
from shopstrata.llm.quality.statistics import compute_text_statistics
from shopstrata.llm.ragged import flatten_lists
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import write_with_metrics

# Forest features as (numerator, denominator). All are ratios, so length alone does not make a document an outlier.
RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_punctuation", "word_chars"),
    ("n_punctuation + n_digits", "word_chars"),
    ("n_letterless_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
)

SCORE_STEPS = 10_000


@dataclass(frozen=True)
class QualityFilter:
    """Filters documents with base rules and an isolation forest.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent``
    percent of its words are in repeated trigrams.

    Each of the ``trees`` is fitted on ``tree_size`` documents sampled from those that pass. Keep the trees small:
    low-quality documents form clusters, whose members mask each other in a large sample. For the same reason,
    documents are deduplicated before sampling.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 400
    tree_size: int = 64
    usual_threshold: float = 0.65
    seed: int = 42

    def verdicts(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return ``compute_text_statistics`` per row, plus ``base_failed``, ``anomaly``, ``threshold`` and ``kept``.

        ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad); see ``resolve_labels`` for edge cases. The
        threshold minimises the number of misclassified labelled rows. Ties go to the value closest to
        ``usual_threshold``, which is also the result when there are no labels. Null and empty texts fail the base
        rules. Duplicate rows get the same result, other columns are ignored, and empty input gives empty output.
        """
        base_failed_sql = f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        features_sql = f"array({', '.join(f'({numerator}) / greatest({denominator}, 1)' for numerator, denominator in RATIO_FEATURES)})"
        stats_df, metrics = write_with_metrics(
            compute_text_statistics(docs).selectExpr(
                "*", f"{base_failed_sql} AS base_failed"
            ),
            distinct=f"approx_count_distinct(if(base_failed, NULL, xxhash64({features_sql})))",
        )
        features_df = stats_df.filter("NOT base_failed").selectExpr(
            f"{features_sql} AS point", f"xxhash64({features_sql}) AS draw"
        )
        sample = bottom_k_sample(
            features_df.distinct(), self.trees * self.tree_size, metrics["distinct"]
        ).toArrow()
        forest = IsolationForest.grow(
            _to_feature_matrix(sample["point"]), self.trees, self.tree_size, self.seed
        )
        scored_df = stats_df.withColumn(
            "step", _quantised_anomaly_score(forest, expr(features_sql))
        )
        threshold = self._calibrate(scored_df.filter("NOT base_failed"), labels)
        return scored_df.select(
            *stats_df.columns,
            (col("step") / SCORE_STEPS).alias("anomaly"),
            lit(threshold / SCORE_STEPS).alias("threshold"),
            (~col("base_failed") & (col("step") <= threshold)).alias("kept"),
        )

    def _calibrate(self, scored_df: DataFrame, labels: DataFrame) -> int:
        """Return the quantised threshold that misclassifies the fewest labelled rows.

        Scores are quantised to ``SCORE_STEPS`` steps, so a fixed-size histogram summarises the labelled rows exactly.
        """
        labelled_df = lookup_join(
            scored_df.select("doc_id", "step"),
            resolve_labels(labels, "quality"),
            ["doc_id"],
        )
        histogram = np.zeros((2, SCORE_STEPS + 1), np.int64)
        for label, step, count in (
            labelled_df.groupBy("label", "step").count().collect()
        ):
            histogram[label, step] = count
        bad_kept, good_kept = histogram.cumsum(axis=1)
        errors = bad_kept + good_kept[-1] - good_kept
        best_thresholds = np.flatnonzero(errors == errors.min())
        return int(
            best_thresholds[
                np.argmin(np.abs(best_thresholds - self.usual_threshold * SCORE_STEPS))
            ]
        )


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_lists(features).reshape(-1, len(RATIO_FEATURES))


def _quantised_anomaly_score(forest: IsolationForest, features: Column) -> Column:
    @arrow_udf("int")
    def score_anomalies(points: pa.Array) -> pa.Array:
        return pa.array(
            np.rint(forest.anomaly(_to_feature_matrix(points)) * SCORE_STEPS).astype(
                np.int32
            )
        )

    return score_anomalies(features)
