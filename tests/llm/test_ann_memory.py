"""Tests that per-task memory in the neighbor graph depends on block size, not on table size or beam width."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import expr

from shopstrata.llm.ann import descent, lists
from shopstrata.llm.ann.vertices import Vertices
from shopstrata.llm.ragged import flatten_lists
from shopstrata.runtime import create_small_dataframe, written


def random_vertices(spark, count, block_size):
    rows = enumerate(np.random.default_rng(0).normal(size=(count, 4)).tolist())
    df = create_small_dataframe(
        spark, rows, {"vertex": "bigint", "vector": "array<double>"}
    )
    return Vertices(written(df), count, block_size)


def test_hub_block_receives_bounded_number_of_vectors(spark, monkeypatch):
    original_local_join = descent._local_join

    def bounded_local_join(vectors, degree):
        if len(vectors) > 16 * 128:
            raise MemoryError("too many vectors in one task")
        return original_local_join(vectors, degree)

    monkeypatch.setattr(descent, "_local_join", bounded_local_join)
    neighbor_lists = descent.run_nn_descent(
        random_vertices(spark, 6000, 128), degree=32, tolerance=0.99, seed=0
    )
    assert neighbor_lists.table.filter("size(neighbours) = 32").count() == 6000


def test_large_candidate_sets_are_split_across_block_replicas(spark, monkeypatch):
    original_score = lists._score

    def bounded_score(block, requests, width):
        if len(flatten_lists(requests["candidates"])) > 2 * 128 * 64:
            raise MemoryError("too many candidates in one task")
        return original_score(block, requests, width)

    monkeypatch.setattr(lists, "_score", bounded_score)
    vertices = random_vertices(spark, 512, 64)
    empty_lists = lists.Lists.empty(
        vertices.table.withColumnRenamed("vertex", "owner"), 512
    )
    all_candidates = empty_lists.table.select(
        "owner", expr("sequence(0L, 511L) AS candidates")
    )
    actual = (
        empty_lists.consider(all_candidates, vertices, 3, 512 * 512)
        .table.orderBy("owner")
        .collect()
    )
    points = np.array([row.vector for row in actual])
    assert [row.neighbours for row in actual] == np.argsort(-points @ points.T)[
        :, :3
    ].tolist()


def test_score_requests_do_not_duplicate_vectors_per_block():
    owner_ids = list(range(50))
    queries = pa.table(
        {
            "owner": owner_ids,
            "vector": [[0.5] * 64] * 50,
            "bar": [0.0] * 50,
            "neighbours": [[0]] * 50,
        }
    )
    routed = lists._build_score_requests(
        queries,
        pa.table({"owner": owner_ids[1:], "candidates": [list(range(400))] * 49}),
        400,
    )
    assert routed["vector"].nbytes < 2 * queries["vector"].nbytes
    expected_requests = [
        {"candidates": [block], "block": block} for block in range(1, 400)
    ]
    assert routed["requests"].to_pylist() == [[]] + [expected_requests] * 49
