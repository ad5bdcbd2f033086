"""Condensed cluster tree construction, cluster stability and excess-of-mass cluster selection.

Nothing is collected to the driver. The links between anchors are partitioned into ``bands`` of bounded size, which are
merged in parallel. Stability and selection then run as one task per band, with joins passing results to the next band.
Points are sorted once, without their vectors, regardless of the number of bands.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, last, lit, struct

from shopstrata.operators.density.anchors import Anchors
from shopstrata.operators.density.bands import (
    MERGED_SCHEMA,
    STABILITY_SCHEMA,
    Band,
    Lineage,
    merge,
    select,
)
from shopstrata.operators.joins import lookup_join, estimate_table_bytes
from shopstrata.operators.ordering import with_position, with_running_totals
from shopstrata.runtime import (
    checkpoint,
    repartition_and_group,
    written,
    write_with_metrics,
)

CLUSTER_SCHEMA = (
    "node bigint, parent bigint, depth bigint, owner bigint, transient boolean, size bigint, first_key bigint, "
    "birth_lambda double, end_lambda double, stability double"
)

_TOTAL_AGGREGATES = (
    "sum(size) AS size",
    "sum(mass) AS mass",
    "sum(best) AS best",
    "min(first_key) AS first_key",
    "min(end) AS end",
)


@dataclass(frozen=True)
class Hierarchy:
    """A tree of at most ``bound`` clusters (``CLUSTER_SCHEMA``), with the deepest ``node`` containing each ``point``."""

    clusters: DataFrame
    points: DataFrame
    bound: int

    def report(self) -> DataFrame:
        """Return the tree with clusters numbered from 0, ordered by depth and then by smallest shop key."""
        numbered = with_position(self.clusters, ["depth", "first_key"], "position")
        parents = numbered.selectExpr("node AS parent", "position - 1 AS parent_node")
        return lookup_join(
            numbered, parents, ["parent"], "left", estimate_table_bytes(self.bound, 2)
        ).selectExpr(
            "position - 1 AS node",
            "parent_node",
            "size",
            "birth_lambda",
            "end_lambda",
            "stability",
            "owner = node AS selected",
        )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _map_in_single_partition(
    df: DataFrame, kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            yield from kernel(pa.Table.from_batches(all_batches)).to_batches()

    return df.repartition(1).mapInArrow(apply_kernel, schema)


def _find_clusters_after_bands(links: DataFrame, anchor_count: int) -> DataFrame:
    """Return the ``cluster`` containing each ``anchor`` after every ``band`` in which it has an incoming link.

    An anchor's incoming links all precede its outgoing link, so the split of the latest one identifies the cluster.
    The only exception is the first link into an undersized anchor: it creates no split, so the anchor inherits the
    final cluster of the link's other endpoint.
    """
    last_link = F.max(
        expr("struct(place, node, split, floor >= weight AS too_small)")
    ).alias("last")
    incoming_links = (
        links.filter("node != anchor")
        .groupBy("anchor", "band")
        .agg(count("*").alias("links"), last_link)
    )
    window_clause = "OVER (PARTITION BY anchor ORDER BY band)"
    clusters = written(
        incoming_links.selectExpr(
            "anchor",
            "band",
            f"lead(band) {window_clause} IS NULL AS final",
            f"if(sum(links) {window_clause} = 1 AND last.too_small, last.node, last.split) AS cluster",
        )
    )
    while True:
        final_clusters = clusters.filter("final").selectExpr(
            "anchor AS cluster", "cluster AS next"
        )
        joined = lookup_join(
            clusters,
            final_clusters,
            ["cluster"],
            "left",
            estimate_table_bytes(anchor_count, 2),
        )
        joined, metrics = write_with_metrics(joined, moved="count(next)")
        clusters = joined.selectExpr(
            "anchor", "band", "final", "coalesce(next, cluster) AS cluster"
        )
        if not metrics["moved"]:
            return clusters.drop("final")


def _resolve_link_endpoints(links: DataFrame, anchor_count: int) -> DataFrame:
    """Replace each link's endpoints with the clusters containing them after all lower-weight bands are merged."""
    endpoints = links.selectExpr(
        "explode(array(node, target)) AS anchor", "band"
    ).distinct()
    history = endpoints.join(
        _find_clusters_after_bands(links, anchor_count), ["anchor", "band"], "left"
    )
    preceding_window = (
        Window.partitionBy("anchor")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_cluster = coalesce(
        last("cluster", ignorenulls=True).over(preceding_window), "anchor"
    )
    start_clusters = written(
        history.select("anchor", "band", start_cluster.alias("start"))
    )
    resolved_links = links
    for endpoint_col in ("node", "target"):
        cluster_lookup = start_clusters.withColumnRenamed("anchor", endpoint_col)
        joined = lookup_join(
            resolved_links,
            cluster_lookup,
            [endpoint_col, "band"],
            size=estimate_table_bytes(2 * anchor_count, 3),
            keyed_like=links,
        )
        resolved_links = joined.drop(endpoint_col).withColumnRenamed(
            "start", endpoint_col
        )
    return resolved_links


def _merge_band(links: pa.Table) -> pa.Table:
    merged = merge(links)
    return merged.append_column("band", pa.repeat(links["band"][0], len(merged)))


def _merge_bands(anchors: Anchors, links_per_band: int) -> list[DataFrame]:
    """Return the merged bands in ascending weight order.

    Each band's starting clusters are resolved up front with joins, so the bands can be merged independently.
    """
    links = anchors.links.selectExpr("*", "target AS anchor", "node + 1 AS split")
    if anchors.count <= links_per_band:
        return [checkpoint(_map_in_single_partition(links, merge, MERGED_SCHEMA))]
    ranked_links = with_position(links, ["weight", "split"], "place")
    band_count = math.ceil(anchors.count / links_per_band)
    banded_links = written(
        ranked_links.selectExpr("*", f"int((place - 1) DIV {links_per_band}) AS band")
    )
    by_band = repartition_and_group(
        _resolve_link_endpoints(banded_links, anchors.count), "band", band_count
    )
    merged = written(by_band.applyInArrow(_merge_band, f"{MERGED_SCHEMA}, band int"))
    return [
        merged.filter(col("band") == band).drop("band") for band in range(band_count)
    ]


def _assign_points_to_nodes(members: DataFrame, merged: DataFrame) -> DataFrame:
    """Assign each point to its ``node``: the anchor's id plus that anchor's cumulative steps at the point's level."""
    steps = merged.filter("step != 0").selectExpr(
        "anchor AS node", "weight AS level", "step"
    )
    events = members.withColumn("step", lit(0)).unionByName(
        steps, allowMissingColumns=True
    )
    point_offsets = with_running_totals(
        events, ["node"], ["level", "point"], ["step"]
    ).filter("point IS NOT NULL")
    return checkpoint(
        point_offsets.selectExpr("point", "shops", "level", "node + step_upto AS node")
    )


def _stability_kernel(rows: pa.Table) -> pa.Table:
    band = Band.of(rows)
    return (
        band.weigh(rows.filter(rows["size"].is_valid()))
        if len(band.closed)
        else pa.table({})
    )


def _compute_band_stability(
    band: DataFrame, node_totals: DataFrame, lower_bands: list[DataFrame]
) -> DataFrame:
    """Compute the stability of a band's clusters from their own points and their children in lower-weight bands."""
    if lower_bands:
        children = _union_all(lower_bands).selectExpr(
            "parent", "size", "size / birth", "best", "first_key", "birth"
        )
        node_totals = (
            node_totals.union(children)
            .groupBy("node")
            .agg(*map(expr, _TOTAL_AGGREGATES))
        )
    return _map_in_single_partition(
        band.join(node_totals, "node", "left"), _stability_kernel, STABILITY_SCHEMA
    )


def _select(rows: pa.Table) -> pa.Table:
    parent_rows = (
        rows["above"].drop_null().to_pylist() if "above" in rows.column_names else []
    )
    lineages = (
        (row["node"], row["transient"], Lineage(*map(row.get, Lineage._fields)))
        for row in parent_rows
    )
    return select(
        rows,
        {
            node: lineage.of_children(node, transient)
            for node, transient, lineage in lineages
        },
    )


def _select_clusters(
    stability_df: DataFrame, higher_bands: list[DataFrame]
) -> DataFrame:
    """Select a band's clusters, propagating lineage from any parents in higher-weight bands."""
    if higher_bands:
        parents = _union_all(higher_bands).select(
            col("node").alias("parent"), struct("*").alias("above")
        )
        stability_df = stability_df.join(parents, "parent", "left")
    return written(_map_in_single_partition(stability_df, _select, CLUSTER_SCHEMA))


def condense_hierarchy(anchors: Anchors, links_per_band: int) -> Hierarchy:
    """Merge the bands, compute stability bottom-up band by band, then select clusters top-down."""
    *lower_bands, top_band = bands = list(_merge_bands(anchors, links_per_band))
    points = _assign_points_to_nodes(anchors.members, _union_all(bands))
    contributions = points.selectExpr(
        "node",
        "shops AS size",
        "shops / level AS mass",
        "0D AS best",
        "point AS first_key",
        "level AS end",
    )
    node_totals = contributions.groupBy("node").agg(*map(expr, _TOTAL_AGGREGATES))
    stabilities = []
    if lower_bands:
        node_totals = written(node_totals)
    for band in lower_bands:
        stabilities.append(
            written(_compute_band_stability(band, node_totals, stabilities))
        )
    selections = []
    for stability_df in reversed(
        [*stabilities, _compute_band_stability(top_band, node_totals, stabilities)]
    ):
        selections.append(_select_clusters(stability_df, selections))
    return Hierarchy(
        _union_all(selections).filter("NOT transient"),
        points.select("point", "node"),
        2 * anchors.count,
    )
