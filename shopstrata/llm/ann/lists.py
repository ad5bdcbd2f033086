"""Top-k neighbour lists, maintained per vertex during NN-Descent and per query during search.

Each row holds an ``owner``, its ``vector``, its ``neighbours`` and their ``scores`` in descending score order, and the
``fresh`` neighbours added by the last update. ``bar`` is the minimum score required of a new candidate.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
)

from shopstrata.llm.ann.vertices import Vertices
from shopstrata.llm.ragged import (
    to_list_array,
    distinct,
    flatten_lists,
    find_group_starts,
    lists_to_matrix,
    parent_indices,
    positions_in_group,
)
from shopstrata.operators.joins import lookup_join, checkpoint_with_size
from shopstrata.runtime import repartition_and_group, written, write_with_metrics
from shopstrata.schema import extend_schema

CANDIDATE_SCHEMA = "owner bigint, neighbours array<bigint>, scores array<double>"

_PAIRS_PER_BATCH = 2048
_REQUESTS_PER_VERTEX = 32


@dataclass(frozen=True)
class Lists:
    """A materialised table of ``count`` neighbour lists with a total of ``fresh`` newly added entries."""

    table: DataFrame
    count: int
    fresh: int

    @classmethod
    def empty(cls, owners_df: DataFrame, count: int) -> "Lists":
        empty_columns = (
            "cast(array() AS array<bigint>) AS neighbours",
            "cast(array() AS array<double>) AS scores",
        )
        return cls(
            owners_df.selectExpr(
                "owner", "vector", *empty_columns, "double('-infinity') AS bar"
            ),
            count,
            0,
        )

    def consider(
        self, candidates_df: DataFrame, vertices: Vertices, width: int, candidates: int
    ) -> "Lists":
        """Score rows of ``owner, candidates``, skipping existing neighbours, and merge the results into the lists.

        ``candidates`` is an upper bound on the candidate count. It sizes the partitions, so wider lists get more tasks.
        """
        blocks = vertices.blocks_for(self.count, candidates + self.count * width)
        current_df = self.table.select("owner", "vector", "bar", "neighbours")
        vertex_blocks = vertices.blocks
        routed_df = (
            _group_by_owner_block(current_df, blocks)
            .cogroup(_group_by_owner_block(candidates_df, blocks))
            .applyInArrow(
                lambda lists, candidate_table: _build_score_requests(
                    lists, candidate_table, vertex_blocks
                ),
                extend_schema(
                    current_df.drop("neighbours").schema,
                    "requests array<struct<candidates: array<bigint>, block: int>>",
                ),
            )
        )
        requests = routed_df.selectExpr("owner", "vector", "bar", "inline(requests)")
        return self.absorb(
            score_candidates(requests, self.count, vertices, width, candidates),
            width,
            blocks,
        )

    def absorb(self, scored_df: DataFrame, width: int, blocks: int) -> "Lists":
        """Merge scored candidates into the current lists, keeping the top ``width`` neighbours per owner."""
        current_df = self.table.select("owner", "vector", "neighbours", "scores")
        merged_df = (
            _group_by_owner_block(current_df, blocks)
            .cogroup(_group_by_owner_block(scored_df, blocks))
            .applyInArrow(
                lambda lists, scored_table: _merge_candidates(
                    lists, scored_table, width
                ),
                extend_schema(current_df.schema, "fresh array<bigint>, bar double"),
            )
        )
        table, metrics = write_with_metrics(merged_df, fresh="sum(size(fresh))")
        return Lists(table, self.count, metrics["fresh"] or 0)

    def opened(self) -> "Lists":
        """Return the lists with their score threshold reset, so they can grow to a larger width."""
        return Lists(self.table.withColumn("bar", lit(-np.inf)), self.count, self.fresh)


def _group_by_owner_block(rows: DataFrame, blocks: int) -> GroupedData:
    """Group rows by owner hash. Every column is re-aliased so that DataFrames with shared lineage can be cogrouped."""
    aliased_columns = (f"{name} AS {name}" for name in rows.columns)
    return repartition_and_group(
        rows.selectExpr(
            *aliased_columns, f"int(pmod(xxhash64(owner), {blocks})) AS block"
        ),
        "block",
        blocks,
    )


def top_k_per_row(
    row: np.ndarray, vertex: np.ndarray, score: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices of each row's top ``width`` distinct vertices, ordered by row and descending score.

    Ties go to the lower vertex id. Duplicate vertices within a row keep their first occurrence.
    """
    pair_keys = row * (vertex.max(initial=0) + 1) + vertex
    order = np.argsort(pair_keys, kind="stable")
    order = order[find_group_starts(pair_keys[order])]
    order = order[np.lexsort((-score[order], row[order]))]
    return order[positions_in_group(find_group_starts(row[order]), len(order)) < width]


def build_candidate_table(
    owner: np.ndarray,
    row: np.ndarray,
    vertex: np.ndarray,
    score: np.ndarray,
    width: int,
) -> pa.Table:
    """Return the owner and top ``width`` candidates of each non-empty row."""
    top_indices = top_k_per_row(row, vertex, score, width)
    starts = find_group_starts(row[top_indices])
    neighbours = to_list_array(vertex[top_indices], starts)
    scores = to_list_array(score[top_indices], starts)
    return pa.table(
        {
            "owner": owner[row[top_indices[starts]]],
            "neighbours": neighbours,
            "scores": scores,
        }
    )


def _merge_candidates(lists: pa.Table, scored_table: pa.Table, width: int) -> pa.Table:
    lists = lists.sort_by("owner")
    owner_indices = np.searchsorted(
        lists["owner"].to_numpy(), scored_table["owner"].to_numpy()
    )
    current_neighbours = flatten_lists(lists["neighbours"])
    row = np.append(
        parent_indices(lists["neighbours"]),
        owner_indices[parent_indices(scored_table["neighbours"])],
    )
    vertex = np.append(current_neighbours, flatten_lists(scored_table["neighbours"]))
    score = np.append(
        flatten_lists(lists["scores"]), flatten_lists(scored_table["scores"])
    )
    top_indices = top_k_per_row(row, vertex, score, width)
    fresh_indices = top_indices[top_indices >= len(current_neighbours)]
    starts, fresh_starts = (
        np.searchsorted(row[indices], np.arange(len(lists)))
        for indices in (top_indices, fresh_indices)
    )
    thresholds = np.full(len(lists), -np.inf)
    is_full = np.diff(starts, append=len(top_indices)) == width
    thresholds[is_full] = score[top_indices[starts[is_full] + width - 1]]
    return pa.table(
        {
            "owner": lists["owner"],
            "vector": lists["vector"],
            "neighbours": to_list_array(vertex[top_indices], starts),
            "scores": to_list_array(score[top_indices], starts),
            "fresh": to_list_array(vertex[fresh_indices], fresh_starts),
            "bar": thresholds,
        }
    )


def score_candidates(
    requests: DataFrame, count: int, vertices: Vertices, width: int, candidates: int = 0
) -> DataFrame:
    """Score the requests of ``count`` owners by vertex block and return the top candidates that meet the threshold.

    Requests come from ``_build_score_requests``. Each block is replicated until its share of ``candidates`` fits in a
    task. If a block could exceed the per-task request limit, requests are counted first and only hot blocks are
    replicated.
    """
    blocks_df = vertices.table.select(
        "vertex", col("vector").alias("point"), vertices.block_of("vertex")
    )
    max_task_requests = _REQUESTS_PER_VERTEX * vertices.block_size
    if count <= max_task_requests:
        num_replicas = max(
            math.ceil(candidates / vertices.blocks / vertices.task_candidates), 1
        )
        first_task = col("block") * num_replicas
        num_tasks = vertices.blocks * num_replicas
        replicated_df = blocks_df.withColumn(
            "task", explode(sequence(first_task, first_task + num_replicas - 1))
        )
        salted_df = requests.withColumn(
            "task", first_task + pmod(F.hash("owner"), lit(num_replicas))
        )
        groups = repartition_and_group(replicated_df, "task", num_tasks).cogroup(
            repartition_and_group(salted_df, "task", num_tasks)
        )
    else:
        requests = written(requests)
        load_factor = greatest(
            F.count("*") / max_task_requests,
            F.sum(size("candidates")) / vertices.task_candidates,
        )
        replica_counts_df, size_bytes = checkpoint_with_size(
            requests.groupBy("block").agg(ceil(load_factor).alias("copies"))
        )
        salted_df = lookup_join(
            requests, replica_counts_df, ["block"], size=size_bytes
        ).selectExpr("*", "pmod(hash(owner), copies) AS copy")
        replicated_df = lookup_join(
            blocks_df, replica_counts_df, ["block"], size=size_bytes
        ).selectExpr("*", "explode(sequence(0, copies - 1)) AS copy")
        groups = replicated_df.groupBy("block", "copy").cogroup(
            salted_df.groupBy("block", "copy")
        )
    return groups.applyInArrow(
        lambda block, block_requests: _score(block, block_requests, width),
        CANDIDATE_SCHEMA,
    )


def _build_score_requests(
    lists: pa.Table, candidate_table: pa.Table, blocks: int
) -> pa.Table:
    """Return ``owner, vector, bar, requests``, with each owner's new ``candidates`` grouped by ``block``.

    The owner's vector is sent once to each of those blocks. Spark makes the copies row by row, so no task holds them
    all in memory.
    """
    lists = lists.sort_by("owner")
    vertex = flatten_lists(candidate_table["candidates"])
    current_neighbours = flatten_lists(lists["neighbours"])
    slots_per_block = (
        max(vertex.max(initial=0), current_neighbours.max(initial=0)) // blocks + 1
    )

    def encode_keys(rows: np.ndarray, vertices: np.ndarray) -> np.ndarray:
        return (
            rows * blocks + vertices % blocks
        ) * slots_per_block + vertices // blocks

    owner_indices = np.searchsorted(
        lists["owner"].to_numpy(), candidate_table["owner"].to_numpy()
    )
    candidate_keys = distinct(
        encode_keys(
            owner_indices[parent_indices(candidate_table["candidates"])], vertex
        )
    )
    new_keys = candidate_keys[
        ~np.isin(
            candidate_keys,
            encode_keys(parent_indices(lists["neighbours"]), current_neighbours),
            assume_unique=True,
        )
    ]
    request_keys, slots = np.divmod(new_keys, slots_per_block)
    starts = find_group_starts(request_keys)
    fields = to_list_array(slots * blocks + request_keys % blocks, starts), pa.array(
        request_keys[starts] % blocks, pa.int32()
    )
    requests = pa.StructArray.from_arrays(fields, ["candidates", "block"])
    requests_by_owner = to_list_array(
        requests, np.searchsorted(request_keys[starts] // blocks, np.arange(len(lists)))
    )
    return lists.select(["owner", "vector", "bar"]).append_column(
        "requests", requests_by_owner
    )


def _score(block: pa.Table, requests: pa.Table, width: int) -> pa.Table:
    row = parent_indices(requests["candidates"])
    vertex = flatten_lists(requests["candidates"])
    score = np.empty(len(row))
    if len(row):
        block = block.sort_by("vertex")
        block_vectors = lists_to_matrix(block["point"]).astype(float)
        owner_vectors = lists_to_matrix(requests["vector"])
        vertex_indices = np.searchsorted(block["vertex"].to_numpy(), vertex)
        for start in range(0, len(row), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            score[batch] = np.einsum(
                "ij,ij->i",
                owner_vectors[row[batch]].astype(float),
                block_vectors[vertex_indices[batch]],
            )
    meets_threshold = score >= requests["bar"].to_numpy()[row]
    return build_candidate_table(
        requests["owner"].to_numpy(),
        row[meets_threshold],
        vertex[meets_threshold],
        score[meets_threshold],
        width,
    )
