"""Connected components for graphs of any size and topology."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from shopstrata.operators.joins import lookup_join, estimate_table_bytes
from shopstrata.runtime import write_with_metrics


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to a minimal equivalent set, connecting each vertex to the smallest in its component."""
    vertices, endpoints = np.unique(np.array([src, dst]), return_inverse=True)
    root = np.arange(len(vertices))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = vertices != vertices[root]
    return vertices[is_leaf], vertices[root][is_leaf]


def connected_components(edges: DataFrame) -> tuple[DataFrame, int]:
    """Return a ``vertex, root`` table for the endpoints of edges ``a, b``, and an upper bound on its size in bytes.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each iteration ranks vertices by a new hash
    and merges each into the minimum-hash vertex among itself and its neighbours. Every iteration removes a constant
    fraction of the vertices, even on long chains. High-degree vertices only pass through partial aggregations and
    skew-safe joins.
    """
    levels = []
    edges, edge_metrics = write_with_metrics(edges.filter("a != b"), count="count(*)")
    while edge_metrics["count"]:
        parents, vertex_metrics = write_with_metrics(
            _min_hash_neighbours(edges, seed=len(levels)), count="count(*)"
        )
        size_bytes = estimate_table_bytes(vertex_metrics["count"], 2)
        levels.append((parents, size_bytes))
        contracted = replace_with_roots(
            replace_with_roots(edges, "a", parents, size_bytes),
            "b",
            parents,
            size_bytes,
            keyed_like=edges,
        ).filter("a != b")
        remaining = contracted.selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        ).distinct()
        edges, edge_metrics = write_with_metrics(remaining, count="count(*)")
    roots, size_bytes = levels.pop() if levels else (edges.toDF("vertex", "root"), 0)
    for parents, parents_bytes in reversed(levels):
        roots = replace_with_roots(parents, "root", roots, size_bytes)
        size_bytes = parents_bytes
    return roots.select("vertex", "root"), size_bytes


def replace_with_roots(
    df: DataFrame,
    column: str,
    roots: DataFrame,
    size_bytes: int,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Replace each vertex in ``column`` with its root, if it has one."""
    root_lookup = roots.selectExpr(f"vertex AS {column}", "root AS above")
    joined = lookup_join(df, root_lookup, [column], "left", size_bytes, keyed_like)
    return joined.withColumn(column, coalesce("above", column)).drop("above")


def _min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b)"
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS vertex", f"{min_hash_endpoint} AS offer"
    )
    return candidates.groupBy("vertex").agg(
        expr(f"min_by(offer, xxhash64({seed}, offer)) AS root")
    )
