"""Graph-based index for approximate nearest neighbour search."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit, xxhash64

from shopstrata.llm.ann.descent import run_nn_descent, build_search_edges
from shopstrata.llm.ann.exact import exact_top_k
from shopstrata.llm.ann.lists import Lists
from shopstrata.llm.ann.vertices import Vertices
from shopstrata.llm.draws import bottom_k_sample
from shopstrata.llm.ragged import lists_to_matrix
from shopstrata.operators.ordering import top_n_per_group
from shopstrata.runtime import create_small_dataframe, written, write_with_metrics

RESULT_SCHEMA = {"query_id": "bigint", "rank": "int", "id": "bigint", "score": "double"}

DEFAULT_DEGREE = 32

_ROUNDING_TOLERANCE = 1e-12

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NeighbourGraph:
    """Distributed index for ``k``-nearest-neighbour queries. Index-sized data is never collected to the driver."""

    vertices: Vertices
    links: DataFrame
    k: int
    seed: int
    degree: int = DEFAULT_DEGREE

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        k: int,
        degree: int = DEFAULT_DEGREE,
        tolerance: float = 0.1,
        block_size: int = 8192,
        seed: int = 42,
    ) -> "NeighbourGraph":
        """Build an index from the output of ``filter_valid_vectors``.

        NN-descent stops when the fraction of edges replaced in an iteration is at most ``tolerance``; the search
        compensates for any edges still missing. Each task processes at most ``block_size`` vertices.
        """
        vertices = Vertices.of(vectors, k + 1, block_size)
        if not vertices.count:
            return cls(
                vertices, vertices.table.selectExpr("vertex", "ids AS links"), k, seed
            )
        return cls(
            vertices,
            written(
                build_search_edges(
                    run_nn_descent(vertices, degree, tolerance, seed), degree
                )
            ),
            k,
            seed,
            degree,
        )

    def search(
        self,
        queries: DataFrame,
        beam: int = 128,
        target_recall: float = 0.93,
        probes: int = 256,
    ) -> DataFrame:
        """Return up to ``k`` approximate nearest neighbours per query as ``query_id, rank, id, score``.

        ``queries`` is the output of ``filter_valid_vectors``. The score is the double-precision inner product.
        Ties are broken by lowest id, and a query's own id is excluded.

        Beam search starts from random vertices, keeps the top ``beam`` per query, and greedily expands newly added
        vertices until none remain. Recall is estimated against brute-force results for up to ``probes`` sampled
        queries. While it is below ``target_recall``, the beam width doubles for all queries and the search continues.
        """
        query_df, metrics = write_with_metrics(
            queries.selectExpr("id AS owner", "vector"), count="count(*)"
        )
        if not metrics["count"] or not self.vertices.count:
            return create_small_dataframe(queries.sparkSession, [], RESULT_SCHEMA)
        beams = Lists.empty(query_df, metrics["count"])
        beam_width = max(beam, self.k + 1)
        estimate_recall = self._recall_gauge(query_df, beams.count, probes)
        while True:
            entry_points = self.vertices.scattered(
                "owner", beam_width, self.seed
            ).alias("candidates")
            beams = beams.opened().consider(
                query_df.select("owner", entry_points),
                self.vertices,
                beam_width,
                beams.count * beam_width,
            )
            frontier_col = "neighbours"
            frontier_size = beams.count * beam_width
            while beams.fresh:
                candidates = self._next_hop(beams, frontier_col)
                beams = beams.consider(
                    candidates,
                    self.vertices,
                    beam_width,
                    2 * self.degree * frontier_size,
                )
                frontier_col, frontier_size = "fresh", beams.fresh
            recall = estimate_recall(beams)
            log.info("a beam of %d reaches a recall of %.4f", beam_width, recall)
            if recall >= target_recall or beam_width >= self.vertices.count:
                return self._results(self._leading(beams.table))
            beam_width *= 2

    def _next_hop(self, beams: Lists, frontier_col: str) -> DataFrame:
        """Expand the frontier by one hop to get each query's next candidates.

        Frequently visited vertices skew the join. Both sides are scans, so AQE can split the skewed partitions.
        """
        frontier = beams.table.select("owner", explode(frontier_col).alias("vertex"))
        return frontier.join(self.links, "vertex").selectExpr(
            "owner", "links AS candidates"
        )

    def _recall_gauge(
        self, queries: DataFrame, num_queries: int, probes: int
    ) -> Callable[[Lists], float]:
        """Return a function that estimates recall against exact results for a sample of the queries.

        Results tied with a query's lowest ground-truth score are interchangeable, but do not count towards
        missing higher-scoring results.
        """
        hashed_queries = queries.withColumn("draw", xxhash64(lit(self.seed), "owner"))
        sample = (
            bottom_k_sample(hashed_queries, probes, num_queries)
            .toArrow()
            .sort_by("owner")
        )
        query_ids = sample["owner"].to_numpy()
        query_vectors = lists_to_matrix(sample["vector"]).astype(float)

        def collect_results(top_vertices: DataFrame) -> tuple[np.ndarray, np.ndarray]:
            results = self._results(top_vertices).toArrow()
            return (
                np.searchsorted(query_ids, results["query_id"].to_numpy()),
                results["score"].to_numpy(),
            )

        exact_query_indices, exact_scores = collect_results(
            exact_top_k(self.vertices, query_ids, query_vectors, self.k + 1)
        )
        cutoff_scores = np.full(len(query_ids), np.inf)
        np.minimum.at(cutoff_scores, exact_query_indices, exact_scores)

        def count_hits(query_indices: np.ndarray, scores: np.ndarray) -> np.ndarray:
            at_cutoff = np.isclose(
                scores, cutoff_scores[query_indices], rtol=_ROUNDING_TOLERANCE, atol=0
            )
            above_cutoff = ~at_cutoff & (scores > cutoff_scores[query_indices])
            return np.array(
                [
                    np.bincount(query_indices[mask], minlength=len(query_ids))
                    for mask in (above_cutoff, at_cutoff)
                ]
            )

        expected_hits = count_hits(exact_query_indices, exact_scores)

        def estimate_recall(beams: Lists) -> float:
            sampled_beams = beams.table.filter(col("owner").isin(query_ids.tolist()))
            actual_hits = count_hits(*collect_results(self._leading(sampled_beams)))
            return (
                float(
                    np.minimum(actual_hits, expected_hits).sum() / expected_hits.sum()
                )
                if expected_hits.any()
                else 1.0
            )

        return estimate_recall

    def _leading(self, beams: DataFrame) -> DataFrame:
        """Select the top ``k + 1`` vertices per beam, since one of them may contain only the query's own id."""
        top_vertices_sql = f"inline(slice(arrays_zip(neighbours, scores), 1, {self.k + 1})) AS (vertex, score)"
        return beams.selectExpr("owner AS query_id", top_vertices_sql)

    def _results(self, top_vertices: DataFrame) -> DataFrame:
        joined = top_vertices.join(self.vertices.table, "vertex")
        candidates = joined.selectExpr(
            "query_id", "explode(ids) AS id", "score"
        ).filter("id != query_id")
        return top_n_per_group(
            candidates, ["query_id"], [desc("score"), "id"], self.k, "rank"
        ).select(*RESULT_SCHEMA)
