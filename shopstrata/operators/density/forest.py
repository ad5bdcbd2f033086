"""Minimum spanning forests using Boruvka's algorithm.

In each round, every vertex hooks onto a neighbour along its minimum-weight edge, and each resulting tree is contracted
into its root. Rounds run as Spark joins, at least halving the graph each time, until it fits within a fixed row limit.
The remaining rounds run on the driver.

An edge connects the vertices ``left`` and ``right``, has a ``weight``, and retains its original endpoints ``src, dst``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from shopstrata.functions.arrays import to_numpy_array, find_roots, matrix_column
from shopstrata.operators.joins import lookup_join, estimate_table_bytes
from shopstrata.runtime import checkpoint_with_count, run_concurrently, written

EDGE_SCHEMA = "left bigint, right bigint, src bigint, dst bigint, weight double"


@dataclass(frozen=True)
class Forest:
    """A spanning forest: the selected ``edges`` and, in ``paths``, the contraction history of each ``vertex``.

    ``groups[i]`` is the root of the vertex's component before round ``i``. ``hooks[i]`` is the weight of the edge that
    root hooked along, 0 if it remained a root, and infinity at the last of the ``steps``, when no edges remain. The
    maximum edge weight on the forest path between two vertices is the largest hook of either before their groups match.
    """

    edges: DataFrame
    paths: DataFrame
    vertex_count: int
    trees: int
    steps: int

    @property
    def paths_size(self) -> int:
        return estimate_table_bytes(self.vertex_count, 1 + 2 * self.steps)


def build_spanning_forest(
    vertices: DataFrame, vertex_count: int, edges: DataFrame, max_rows: int
) -> Forest:
    """Build a minimum spanning forest over ``vertex, mass`` rows.

    When two vertices select each other, the one with the greater mass remains the root.
    """
    nested_edges = edges.selectExpr(
        "left", "right", "struct(weight, src, dst, left, right) AS edge"
    )
    return _contract_graph(vertices, vertex_count, nested_edges, max_rows)


def _contract_graph(
    vertices: DataFrame, vertex_count: int, edges: DataFrame, max_rows: int
) -> Forest:
    deduplicated_edges = (
        edges.filter("left != right")
        .selectExpr(
            "least(left, right) AS left", "greatest(left, right) AS right", "edge"
        )
        .groupBy("left", "right")
        .agg(F.min("edge").alias("edge"))
    )
    edges, edge_count = checkpoint_with_count(deduplicated_edges)
    if edge_count == 0:
        paths = vertices.selectExpr(
            "vertex", "array(vertex) AS groups", "array(double('inf')) AS hooks"
        )
        return Forest(edges.select("edge.*"), paths, vertex_count, vertex_count, 1)
    if max(vertex_count, edge_count) <= max_rows:
        return _finish_in_memory(vertices, edges)

    hooks = _hook_vertices(vertices, vertex_count, edges)
    contracted_edges = edges
    for side in ("left", "right"):
        roots = hooks.selectExpr(f"vertex AS {side}", "root")
        joined = lookup_join(
            contracted_edges,
            roots,
            [side],
            size=estimate_table_bytes(vertex_count, 2),
            keyed_like=edges,
        )
        contracted_edges = joined.drop(side).withColumnRenamed("root", side)
    contracted_vertices = written(
        hooks.groupBy(col("root").alias("vertex")).agg(F.sum("mass").alias("mass"))
    )
    contracted_forest = _contract_graph(
        contracted_vertices, contracted_vertices.count(), contracted_edges, max_rows
    )
    root_paths = contracted_forest.paths.withColumnRenamed("vertex", "root")
    paths = lookup_join(
        hooks, root_paths, ["root"], size=contracted_forest.paths_size
    ).selectExpr(
        "vertex",
        "array_prepend(groups, vertex) AS groups",
        "array_prepend(hooks, coalesce(edge.weight, 0D)) AS hooks",
    )
    selected_edges = hooks.filter("edge IS NOT NULL").select("edge.*")
    return Forest(
        selected_edges.unionByName(contracted_forest.edges),
        written(paths),
        vertex_count,
        contracted_forest.trees,
        contracted_forest.steps + 1,
    )


def _hook_vertices(
    vertices: DataFrame, vertex_count: int, edges: DataFrame
) -> DataFrame:
    """Run one round and return ``vertex, mass``, the hook ``edge`` (null for a root) and the tree's ``root``."""
    directed_edges = edges.selectExpr(
        "edge", "stack(2, left, right, right, left) AS (vertex, target)"
    )
    min_edges = directed_edges.groupBy("vertex").agg(
        F.min(struct("edge", "target")).alias("choice")
    )
    choices = written(
        vertices.join(min_edges, "vertex", "left").select("vertex", "mass", "choice.*")
    )
    reversed_choices = choices.selectExpr(
        "target AS vertex", "vertex AS target", "mass AS mutual_mass"
    )
    is_root = "target IS NULL OR mass > mutual_mass OR (mass = mutual_mass AND vertex < target)"
    hooks = written(
        choices.join(reversed_choices, ["vertex", "target"], "left").selectExpr(
            "vertex",
            "mass",
            f"if({is_root}, NULL, edge) AS edge",
            f"if({is_root}, vertex, target) AS root",
        )
    )
    while True:
        parent_lookup = hooks.selectExpr("vertex AS root", "root AS next")
        joined = lookup_join(
            hooks, parent_lookup, ["root"], size=estimate_table_bytes(vertex_count, 2)
        )
        hooks = written(
            joined.selectExpr(
                "vertex", "mass", "edge", "next AS root", "next != root AS moved"
            )
        )
        if hooks.filter("moved").isEmpty():
            return hooks.drop("moved")


def _finish_in_memory(vertices: DataFrame, edges: DataFrame) -> Forest:
    """Run the remaining rounds on the driver with NumPy. The caller must check that both row counts fit the limit."""
    spark = vertices.sparkSession
    flat_edges = edges.selectExpr("left AS low", "right AS high", "edge.*")
    vertex_table, edge_table = run_concurrently(
        spark, vertices.toArrow, flat_edges.toArrow
    )
    vertex_table = vertex_table.sort_by("vertex")
    edge_table = edge_table.sort_by(
        [(name, "ascending") for name in ("weight", "src", "dst")]
    )
    ids = to_numpy_array(vertex_table["vertex"])
    mass = to_numpy_array(vertex_table["mass"])
    weight = to_numpy_array(edge_table["weight"])
    endpoints = np.searchsorted(
        ids, [to_numpy_array(edge_table["low"]), to_numpy_array(edge_table["high"])]
    )

    vertex_indices = np.arange(len(ids))
    group = vertex_indices
    groups = []
    hooks = []
    selected_edges = []
    while len(
        crossing_edges := np.flatnonzero(group[endpoints[0]] != group[endpoints[1]])
    ):
        min_edges = np.full(len(ids), len(weight))
        np.minimum.at(
            min_edges,
            group[endpoints[:, crossing_edges]].ravel(),
            np.tile(crossing_edges, 2),
        )
        active_roots = np.flatnonzero(min_edges < len(weight))
        target = vertex_indices.copy()
        target[active_roots] = (
            group[endpoints[:, min_edges[active_roots]]].sum(axis=0) - active_roots
        )
        group_mass = np.bincount(group, mass, len(ids))
        has_priority = (group_mass > group_mass[target]) | (
            (group_mass == group_mass[target]) & (vertex_indices <= target)
        )
        is_root = (target[target] == vertex_indices) & has_priority
        groups.append(ids[group])
        hooks.append(np.where(is_root, 0.0, weight.take(min_edges, mode="clip"))[group])
        selected_edges.append(min_edges[~is_root])
        group = find_roots(np.where(is_root, vertex_indices, target))[group]

    paths = {
        "vertex": ids,
        "groups": matrix_column(np.column_stack([*groups, ids[group]])),
        "hooks": matrix_column(np.column_stack([*hooks, np.full(len(ids), np.inf)])),
    }
    forest_edges = edge_table.drop_columns(["low", "high"]).take(
        np.concatenate(selected_edges)
    )
    tree_count = len(np.unique(group))
    step_count = len(groups) + 1
    return Forest(
        spark.createDataFrame(forest_edges),
        spark.createDataFrame(pa.table(paths)),
        len(ids),
        tree_count,
        step_count,
    )
