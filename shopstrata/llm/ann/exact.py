"""Brute-force search for a small set of queries, used as ground truth when measuring recall."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from shopstrata.llm.ann.vertices import Vertices
from shopstrata.llm.ragged import lists_to_matrix
from shopstrata.operators.ordering import top_n_per_group


def exact_top_k(
    vertices: Vertices, query_ids: np.ndarray, query_vectors: np.ndarray, k: int
) -> DataFrame:
    """Return the exact top ``k`` vertices per query as ``query_id, vertex, score``, using a single scan.

    ``query_vectors`` has one row for each entry in ``query_ids``.
    """

    def partition_top_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vertex_ids = np.empty((len(query_ids), 0), np.int64)
        scores = np.empty((len(query_ids), 0))
        for batch in batches:
            vertex_ids = np.hstack(
                [vertex_ids, np.tile(batch["vertex"].to_numpy(), (len(query_ids), 1))]
            )
            scores = np.hstack(
                [
                    scores,
                    query_vectors @ lists_to_matrix(batch["vector"]).astype(float).T,
                ]
            )
            top_indices = np.argpartition(scores, -min(k, scores.shape[1]), axis=1)[
                :, -k:
            ]
            vertex_ids = np.take_along_axis(vertex_ids, top_indices, 1)
            scores = np.take_along_axis(scores, top_indices, 1)
        repeated_query_ids = query_ids.repeat(scores.shape[1])
        yield pa.record_batch(
            {
                "query_id": repeated_query_ids,
                "vertex": vertex_ids.ravel(),
                "score": scores.ravel(),
            }
        )

    schema = "query_id bigint, vertex bigint, score double"
    candidates = vertices.table.select("vertex", "vector").mapInArrow(
        partition_top_k, schema
    )
    return top_n_per_group(
        candidates, ["query_id"], [desc("score"), "vertex"], k, "rank"
    ).drop("rank")
