"""Prune the spanning tree to the few vertices that can affect the cluster hierarchy.

As the edge weight increases, a vertex accumulates shops until it merges into another vertex. If it has not reached the
minimum cluster size by then, it never becomes a cluster, and its shops can be assigned directly to the other vertex.
The remaining vertices are *anchors*; there is roughly one per leaf of the hierarchy.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
)

from shopstrata.operators.density.forest import Forest
from shopstrata.operators.joins import lookup_join, estimate_table_bytes
from shopstrata.operators.ordering import top_n_per_group
from shopstrata.runtime import checkpoint, checkpoint_with_count

# Edge weights are clamped to this minimum so that lambda (1 / weight) stays finite.
MIN_WEIGHT = 1e-9

# One row per vertex that a basin successively belongs to, over the weight interval from `reached` to `hook`.
_GROUP_MEMBERSHIPS_SQL = """
    inline(filter(
        transform(hooks, (hook, i) -> struct(
            groups[i] AS vertex, greatest(array_max(slice(hooks, 1, i)), 0D) AS reached, hook AS hook
        )),
        stay -> stay.hook > stay.reached
    ))
"""


@dataclass(frozen=True)
class Anchors:
    """A tree of ``count`` anchors, with every point assigned to one of them. Anchors have even ``node`` ids.

    ``links`` has ``node, target, weight``; the root links to itself with infinite weight. An anchor's incoming links all
    have a lower weight than its outgoing link. ``floor`` is the level at which the target becomes part of a cluster.
    ``members`` has each ``point``, its ``shops`` count, the ``level`` (edge weight) at which it joins a cluster, and
    the ``node`` of the anchor it belongs to at that level.
    """

    count: int
    links: DataFrame
    members: DataFrame


def find_anchors(points: DataFrame, forest: Forest, min_cluster_size: int) -> Anchors:
    """Build the anchor tree and assign each point to an anchor.

    ``points`` must have ``basin, core, shops`` and at least ``min_cluster_size`` shops; ``forest`` must span its basins.
    """
    memberships = forest.paths.withColumnRenamed("vertex", "basin").selectExpr(
        "basin", _GROUP_MEMBERSHIPS_SQL
    )
    core_level = greatest("core", lit(MIN_WEIGHT))
    eligible = (
        lookup_join(
            points,
            memberships,
            ["basin"],
            size=estimate_table_bytes(forest.vertex_count * forest.steps, 4),
        )
        .filter(core_level < col("hook"))
        .groupBy("vertex")
        .agg(F.sum("shops").alias("shops"))
        .filter(col("shops") >= min_cluster_size)
    )
    anchors, count = checkpoint_with_count(
        eligible.selectExpr("vertex", "2 * monotonically_increasing_id() AS node")
    )

    anchor_paths = checkpoint(
        lookup_join(
            memberships, anchors, ["vertex"], size=estimate_table_bytes(count, 2)
        )
        .groupBy("basin")
        .agg(
            sort_array(collect_list(struct("reached", "vertex", "node"))).alias("route")
        )
    )
    links = anchor_paths.filter("route[0].vertex = basin").selectExpr(
        "route[0].node AS node",
        "coalesce(get(route, 1).node, route[0].node) AS target",
        "coalesce(get(route, 1).reached, double('inf')) AS weight",
    )
    members = (
        lookup_join(
            points,
            anchor_paths,
            ["basin"],
            size=estimate_table_bytes(forest.vertex_count, 1 + 3 * forest.steps),
        )
        .withColumn("level", greatest(core_level, expr("route[0].reached")))
        .selectExpr(
            "point",
            "shops",
            "level",
            "array_max(filter(route, stay -> stay.reached <= level)).node AS node",
        )
    )

    # An anchor becomes part of a cluster when its own members reach the minimum size, or another anchor links to it.
    start_levels = _find_min_size_levels(members, min_cluster_size).union(
        links.select("target", "weight")
    )
    floors = checkpoint(start_levels.groupBy("node").agg(F.min("level").alias("floor")))
    size_bytes = estimate_table_bytes(count, 2)
    clamped = lookup_join(members, floors, ["node"], size=size_bytes).withColumn(
        "level", greatest("level", "floor")
    )
    links = lookup_join(
        links, floors.withColumnRenamed("node", "target"), ["target"], size=size_bytes
    )
    return Anchors(count, links, clamped.drop("floor"))


def _find_min_size_levels(members: DataFrame, min_cluster_size: int) -> DataFrame:
    """Return the lowest ``level``, if any, at which the direct members of each ``node`` reach ``min_cluster_size``."""
    first_members = top_n_per_group(
        members, ["node"], ["level"], min_cluster_size, "rank"
    )
    cumulative_shops = F.sum("shops").over(Window.partitionBy("node").orderBy("level"))
    eligible = first_members.withColumn("held", cumulative_shops).filter(
        col("held") >= min_cluster_size
    )
    return eligible.groupBy("node").agg(F.min("level").alias("level"))
