"""NN-descent (Dong, Charikar and Li, WWW 2011): build a k-NN graph by exploring neighbours of neighbours.

Every vertex starts with random neighbours. Each iteration runs a local join around every vertex (the *hub*): its
forward and reverse neighbours are compared pairwise, and each keeps its best candidates. Pairs in which both edges
to the hub are old are skipped because they have already been compared.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    desc,
    expr,
    lit,
    xxhash64,
)

from shopstrata.llm.ann.lists import CANDIDATE_SCHEMA, Lists, build_candidate_table
from shopstrata.llm.ann.vertices import Vertices
from shopstrata.llm.ragged import (
    flatten_lists,
    find_group_starts,
    lists_to_matrix,
    parent_indices,
    positions_in_group,
)
from shopstrata.operators.ordering import top_n_per_group
from shopstrata.runtime import repartition_and_group

# Number of candidates kept per vertex from each hub's local join. Ties can exceed this limit.
LOCAL_JOIN_CANDIDATES = 6

_HUBS_PER_BATCH = 64


def run_nn_descent(
    vertices: Vertices, degree: int, tolerance: float, seed: int
) -> Lists:
    """Find the top ``degree`` neighbours of each vertex.

    Stops when the fraction of edges replaced in an iteration is at most ``tolerance``.
    """
    neighbour_lists = Lists.empty(
        vertices.table.withColumnRenamed("vertex", "owner"), vertices.count
    )
    random_candidates = array_remove(
        vertices.scattered("owner", degree, seed), col("owner")
    ).alias("candidates")
    neighbour_lists = neighbour_lists.consider(
        neighbour_lists.table.select("owner", random_candidates),
        vertices,
        degree,
        degree * vertices.count,
    )
    while neighbour_lists.fresh > tolerance * degree * vertices.count:
        seed += 1
        neighbour_lists = neighbour_lists.absorb(
            _generate_candidates(neighbour_lists.table, vertices, degree, seed),
            degree,
            vertices.hub_blocks(degree),
        )
    return neighbour_lists


def build_search_edges(neighbour_lists: Lists, degree: int) -> DataFrame:
    """Return ``vertex, links``: the union of each vertex's neighbours and its top ``degree`` reverse neighbours."""
    edges = neighbour_lists.table.selectExpr(
        "owner", "inline(arrays_zip(neighbours, scores))"
    )
    top_incoming = top_n_per_group(
        edges, ["neighbours"], [desc("scores"), "owner"], degree, "rank"
    )
    backward = top_incoming.groupBy(col("neighbours").alias("vertex")).agg(
        collect_list("owner").alias("backward")
    )
    forward = neighbour_lists.table.selectExpr("owner AS vertex", "neighbours")
    return forward.join(backward, "vertex", "left").selectExpr(
        "vertex", "array_union(neighbours, coalesce(backward, array())) AS links"
    )


def _generate_candidates(
    neighbours_df: DataFrame, vertices: Vertices, degree: int, seed: int
) -> DataFrame:
    """Run the local join on each block of hubs, shuffling each neighbour's vector once per block.

    Each iteration resamples at most ``2 * degree`` incoming edges per vertex to bound the neighbourhood size.
    """
    edge_sql = "struct(other AS other, array_contains(fresh, other) AS is_fresh)"
    edges = neighbours_df.selectExpr(
        "owner", f"inline(transform(neighbours, other -> {edge_sql}))"
    )
    sampled_edges = top_n_per_group(
        edges, ["other"], [xxhash64(lit(seed), "other", "owner")], 2 * degree, "turn"
    )
    symmetric_edges = sampled_edges.selectExpr(
        "stack(2, owner, other, other, owner) AS (hub, owner)", "is_fresh"
    ).repartition("owner")
    num_blocks = vertices.hub_blocks(degree)
    memberships = symmetric_edges.groupBy(
        "owner", vertices.block_of("hub", num_blocks)
    ).agg(expr("collect_list(2 * hub + if(is_fresh, 0, 1)) AS seats"))
    block_neighbours = memberships.join(
        neighbours_df.select("owner", "vector", "bar"), "owner"
    )
    return repartition_and_group(block_neighbours, "block", num_blocks).applyInArrow(
        lambda block: _local_join(block, degree), CANDIDATE_SCHEMA
    )


def _local_join(guests: pa.Table, degree: int) -> pa.Table:
    guests = guests.sort_by("owner")
    vertex_ids = guests["owner"].to_numpy()
    thresholds = guests["bar"].to_numpy()
    vectors = lists_to_matrix(guests["vector"])
    candidates = []
    for row_indices, is_new in _iter_neighbourhood_batches(guests):
        is_valid = row_indices >= 0
        batch_vectors = vectors[row_indices].astype(float)
        scores = batch_vectors @ batch_vectors.transpose(0, 2, 1)
        pair_mask = (
            (is_new[:, :, None] | is_new[:, None, :])
            & is_valid[:, :, None]
            & is_valid[:, None, :]
        )
        pair_mask &= ~np.eye(row_indices.shape[1], dtype=bool) & (
            scores >= thresholds[row_indices][:, :, None]
        )
        over_limit = pair_mask.sum(axis=2) > LOCAL_JOIN_CANDIDATES
        if over_limit.any():
            masked_scores = np.where(pair_mask[over_limit], scores[over_limit], -np.inf)
            pair_mask[over_limit] = (
                masked_scores
                >= np.partition(masked_scores, -LOCAL_JOIN_CANDIDATES, axis=1)[
                    :, -LOCAL_JOIN_CANDIDATES, None
                ]
            )
        hub, src, dst = np.nonzero(pair_mask)
        candidates.append(
            (
                row_indices[hub, src],
                vertex_ids[row_indices[hub, dst]],
                scores[pair_mask],
            )
        )
    return build_candidate_table(
        vertex_ids, *map(np.concatenate, zip(*candidates, strict=True)), degree
    )


def _iter_neighbourhood_batches(
    guests: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield neighbour row indices, padded with -1, and a new-edge mask for batches of hubs with similar degree.

    Each ``seats`` entry encodes an edge as ``2 * hub``, plus 1 if the edge is old. Neighbours linked in both
    directions are deduplicated, preferring the new edge.
    """
    encoded_edges = flatten_lists(guests["seats"])
    edge_rows = parent_indices(guests["seats"])
    order = np.lexsort((encoded_edges, edge_rows, encoded_edges >> 1))
    order = order[find_group_starts(encoded_edges[order] >> 1, edge_rows[order])]
    starts = find_group_starts(encoded_edges[order] >> 1)
    sizes = np.diff(starts, append=len(order))
    coords = np.repeat(np.arange(len(starts)), sizes), positions_in_group(
        starts, len(order)
    )
    row_indices = np.full((len(starts), sizes.max()), -1)
    is_new = np.zeros((len(starts), sizes.max()), bool)
    row_indices[coords], is_new[coords] = (
        edge_rows[order],
        encoded_edges[order] & 1 == 0,
    )
    hubs_by_size = np.argsort(sizes, kind="stable")
    for start in range(0, len(hubs_by_size), _HUBS_PER_BATCH):
        hubs = hubs_by_size[start : start + _HUBS_PER_BATCH]
        yield row_indices[hubs, : sizes[hubs[-1]]], is_new[hubs, : sizes[hubs[-1]]]
