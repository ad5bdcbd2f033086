"""k-nearest-neighbor join (based on Lu, Shen, Chen and Ooi, 2012) using three shuffles and no cross join.

1. Route each query to its home block. That block's points and the other blocks' extents bound its search radius.
2. Probe the other blocks within that radius. Each returns a shortlist of closer candidates.
3. Merge those shortlists with the home block's own shortlist and pass the result to the caller's callback.

The home block's shortlist is the largest, so it is recomputed in the last step instead of being stored and shuffled.
Every step processes queries in batches (``portion``), which bounds task memory regardless of query count and ``k``.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from shopstrata.functions.arrays import (
    to_ragged,
    to_numpy_array,
    concat_ranges,
    rebatch,
    matrix_column,
    pack_ragged,
    ragged_column,
    run_start_per_element,
    group_sorted_batches,
    unpack_ragged,
    unpack_rows,
    with_columns,
)
from shopstrata.operators.spatial.blocks import (
    DEFAULT_LIMITS,
    BlockedPoints,
    Budget,
    Grid,
    ProbeCogroup,
    group_by_task,
)
from shopstrata.operators.spatial.index import ShopIndex, checkpoint_packed_vectors
from shopstrata.operators.spatial.tiles import (
    TILE_POINTS,
    NearestScan,
    RadiusScan,
    FixedRadiusScan,
    TiledBlock,
)
from shopstrata.runtime import checkpoint, release_shuffles, settled
from shopstrata.schema import SHOP_ID, extend_schema

QUERY_BATCH_SIZE = 1 << 14

# Query-neighbor pairs per scan. Finding and ranking a neighbor takes 10x its record size, so batches are chunked.
SCAN_PAIRS = 1 << 16

# By Hoeffding's inequality, a sample of this size overestimates recall by this margin with probability below 1e-4.
RECALL_SAMPLE_SIZE = 2000
RECALL_MARGIN = 0.05

Neighbors = np.ndarray
"""Structured array of ``key``, ``distance`` and any carried columns, with one row per query, sorted by distance."""

Summarize = Callable[[pa.Table, Neighbors], dict[str, pa.Array | np.ndarray]]
"""Executor-side callback that computes new columns for a batch of queries from their neighbors."""

_Candidates = tuple[np.ndarray, np.ndarray]
"""Parallel arrays of query row indices and candidate shop records."""

_ADDRESS_SCHEMA = "home int, portion bigint, slot bigint"
_REPLY_SCHEMA = f"{_ADDRESS_SCHEMA}, shortlist binary"
_INITIAL_SEARCH_SCHEMA = f"{_ADDRESS_SCHEMA}, radius double, blocks array<bigint>"


def _top_k_indices(
    query_idx: np.ndarray, distance: np.ndarray, tiebreaker: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` pairs, ordered by query, distance and tiebreaker."""
    by_distance = np.argsort(distance)
    order = by_distance[
        np.sort(query_idx[by_distance] * len(query_idx) + np.arange(len(query_idx)))
        % max(len(query_idx), 1)
    ]
    run_starts = run_start_per_element(query_idx[order], distance[order])
    tied = np.flatnonzero(
        np.bincount(run_starts, minlength=len(run_starts))[run_starts] > 1
    )
    order[tied] = order[tied[np.lexsort((tiebreaker[order[tied]], run_starts[tied]))]]
    return order[np.arange(len(order)) - run_start_per_element(query_idx[order]) < k]


def _filter_candidates(
    query_mask: np.ndarray, shortlists: Iterable[_Candidates]
) -> Iterator[_Candidates]:
    """Filter each shortlist to the queries selected by ``query_mask``."""
    for rows, records in shortlists:
        selected = np.flatnonzero(query_mask[rows])
        yield rows[selected], records.take(selected)


@dataclass(frozen=True)
class _SearchKernels:
    """Executor-side code for the three steps. A query's address is its ``home`` task, ``portion`` and ``slot``."""

    grid: Grid
    k: int
    slack: float
    record: np.dtype
    query_columns: Sequence[str]
    portion_pairs: int

    @property
    def _portion_size(self) -> int:
        return min(QUERY_BATCH_SIZE, math.ceil(self.portion_pairs / self.k))

    def _tiled(self, points: pa.Table) -> TiledBlock | None:
        return (
            TiledBlock(unpack_rows(points["vector"]), max(TILE_POINTS, 2 * self.k))
            if points.num_rows
            else None
        )

    def _scanned_together(
        self, block: TiledBlock, queries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Group nearby queries into chunks of up to about ``SCAN_PAIRS`` neighbors, returned as sorted row indices."""
        by_tile = np.argsort(
            block.tree.locate(block.tree.project(queries)), kind="stable"
        )
        return map(
            np.sort,
            np.array_split(
                by_tile, math.ceil(len(queries) * min(self.k / SCAN_PAIRS, 1))
            ),
        )

    def _trimmed(self, *shortlists: _Candidates) -> _Candidates:
        """Return each query's ``k`` nearest shops, ordered by query and distance."""
        rows, records = map(np.concatenate, zip(*shortlists, strict=True))
        top_k = _top_k_indices(rows, records["distance"].copy(), records["key"], self.k)
        return rows[top_k], records.take(top_k)

    def _thinned(self, shortlists: list[_Candidates]) -> list[_Candidates]:
        """Apply ``_trimmed`` to a batch's shortlists, ranking about ``SCAN_PAIRS`` candidates at a time."""
        chunk_ids = (
            np.cumsum(
                sum(
                    np.bincount(slots, minlength=self._portion_size)
                    for slots, _ in shortlists
                )
            )
            // SCAN_PAIRS
        )
        return [
            self._trimmed(*_filter_candidates(chunk_ids == chunk_id, shortlists))
            for chunk_id in np.unique(chunk_ids)
        ]

    def _candidates(self, points: pa.Table, scan: NearestScan) -> _Candidates:
        """Return an unordered superset of each query's nearest shops in this block."""
        keys, key_counts = to_ragged(points["keys"])
        query_idx, point_idx, distance = scan.pairs()
        repeats = key_counts[point_idx]
        if repeats.sum() > len(point_idx) + SCAN_PAIRS // 2:
            top_k = _top_k_indices(query_idx, distance, point_idx, self.k)
            query_idx = query_idx[top_k]
            point_idx = point_idx[top_k]
            distance = distance[top_k]
            # Expand each point to only as many shops as still fit in the top k after the strictly closer ones.
            offsets = np.cumsum(key_counts[point_idx]) - key_counts[point_idx]
            num_closer = (
                offsets[run_start_per_element(query_idx, distance)]
                - offsets[run_start_per_element(query_idx)]
            )
            repeats = np.clip(self.k - num_closer, 0, key_counts[point_idx])
        query_idx = query_idx.repeat(repeats)
        point_idx = point_idx.repeat(repeats)
        distance = distance.repeat(repeats)
        records = np.empty(len(query_idx), self.record)
        records["key"], records["distance"] = (
            keys[
                (np.cumsum(key_counts) - key_counts)[point_idx] + concat_ranges(repeats)
            ],
            distance,
        )
        for name in self.record.names[2:]:
            records[name] = to_numpy_array(points[name])[point_idx]
        return query_idx, records

    def _started(
        self, block: TiledBlock | None, probes: pa.Table, portion: int
    ) -> pa.Table:
        probes = probes.sort_by(self.query_columns[0])
        queries = unpack_rows(probes["vector"])
        radius = np.full(probes.num_rows, np.inf)
        if block:
            for chunk in self._scanned_together(block, queries):
                scan = RadiusScan(
                    block, queries[chunk], radius[chunk], self.k, self.slack
                )
                radius[chunk] = np.fmin(radius[chunk], scan.radius())
        rows, blocks = self.grid.blocks_of(
            *self.grid.cells_with_nearest(queries, radius / (1 + self.slack), self.k)
        )
        is_remote = blocks != probes["block"][0].as_py()
        return with_columns(
            probes.select(self.query_columns),
            home=probes["task"],
            portion=np.full(len(queries), portion),
            slot=np.arange(len(queries)),
            radius=radius,
            blocks=ragged_column(
                blocks[is_remote], np.bincount(rows[is_remote], minlength=len(queries))
            ),
        )

    def start(
        self, points: pa.Table, probes: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.Table]:
        """Assign each query its address, a search ``radius`` and the other ``blocks`` within that radius."""
        block = self._tiled(points)
        for batch_id, batch in enumerate(rebatch(probes, self._portion_size)):
            yield self._started(block, batch, batch_id)

    def start_at_home(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Like ``start``, but use the block's own points as queries and batch them by spatial locality."""
        points = pa.Table.from_batches(batches).sort_by("point")
        block = self._tiled(points)
        num_batches = math.ceil(points.num_rows / self._portion_size)
        by_tile = np.argsort(block.leaf, kind="stable")
        for batch_id, rows in enumerate(
            np.array_split(
                by_tile, min(1 << (num_batches - 1).bit_length(), len(by_tile))
            )
        ):
            yield from self._started(block, points.take(rows), batch_id).to_batches()

    def visit(
        self, points: pa.Table, probes: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.Table]:
        """Yield a shortlist for each probe that has at least one of this block's shops within its radius."""
        if not (block := self._tiled(points)):
            return
        for batch in rebatch(probes, self._portion_size):
            queries = unpack_rows(batch["vector"])
            radius = to_numpy_array(batch["radius"])
            for chunk in self._scanned_together(block, queries):
                scan = NearestScan(
                    block, queries[chunk], radius[chunk], self.k, self.slack
                )
                rows, records = self._trimmed(self._candidates(points, scan))
                lengths = np.bincount(rows, minlength=len(chunk))
                addresses = batch.select(["home", "portion", "slot"]).take(chunk)
                yield with_columns(
                    addresses, shortlist=pack_ragged(records, lengths)
                ).filter(lengths > 0)

    def _nearest(
        self,
        points: pa.Table,
        block: TiledBlock | None,
        batch: pa.Table,
        shortlists: list[_Candidates],
    ) -> Neighbors:
        """Return the nearest neighbors of a query batch among this block's shops and the other blocks' shortlists."""
        if not block:
            return np.concatenate(
                [records for _, records in self._thinned(shortlists)]
            ).reshape(batch.num_rows, -1)
        queries = unpack_rows(batch["vector"])
        neighbors = np.empty((batch.num_rows, self.k), self.record)
        width = 0
        # With slack, a search bounded by the radius could prune the points that the radius was derived from.
        radius = (
            np.full(len(queries), np.inf)
            if self.slack
            else to_numpy_array(batch["radius"])
        )
        for chunk in self._scanned_together(block, queries):
            scan = FixedRadiusScan(
                block, queries[chunk], radius[chunk], self.k, self.slack
            )
            rows, local_records = self._candidates(points, scan)
            remote_candidates = _filter_candidates(
                np.bincount(chunk, minlength=self._portion_size) > 0, shortlists
            )
            top_records = self._trimmed(
                (chunk[rows], local_records), *remote_candidates
            )[1]
            width = len(top_records) // len(chunk)
            neighbors[chunk, :width] = top_records.reshape(len(chunk), width)
        return neighbors[:, :width]

    def merge(
        self, points: pa.Table, rows: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Table, Neighbors]]:
        """Merge each batch's shortlists into the ``k`` nearest neighbors, pruning incrementally to bound memory."""
        block = self._tiled(points)
        for _, batches in group_sorted_batches(rows, "portion"):
            query_tables, shortlists, num_unpruned = [], [], 0
            for batch in rebatch(batches, math.ceil(self._portion_size / 2)):
                query_tables.append(
                    batch.select([*self.query_columns, "slot", "radius"]).filter(
                        batch["vector"].is_valid()
                    )
                )
                records, lengths = unpack_ragged(batch["shortlist"], self.record)
                shortlists.append(
                    (to_numpy_array(batch["slot"]).repeat(lengths), records)
                )
                num_unpruned += len(records)
                if num_unpruned > self.portion_pairs:
                    shortlists = self._thinned(shortlists)
                    num_unpruned = 0
            queries = pa.concat_tables(query_tables).sort_by("slot")
            yield queries.select(self.query_columns), self._nearest(
                points, block, queries, shortlists
            )


@dataclass(frozen=True)
class KnnJoin:
    """Finds the ``k`` nearest shops among the points, breaking ties by the smaller key.

    Each method appends the columns that ``summarize`` computes from the neighbors, as declared in ``added_schema``.
    ``carried`` names any extra point columns that ``summarize`` needs. The search is exact unless ``slack`` is
    positive, in which case the i-th neighbor found is at most ``1 + slack`` times as far away as the true one.
    """

    points: BlockedPoints
    k: int
    slack: float = 0.0
    carried: Mapping[str, DTypeLike] = field(default_factory=dict)

    def of_points(
        self, count: int, summarize: Summarize, added_schema: str
    ) -> DataFrame:
        """Self-join the ``count`` indexed points in batches. Each point's neighbor list starts with its own shops."""
        queries = self.points.select("shops", "keys", *self.carried)
        kernels = self._steps(queries.table)
        self_cogroup = queries.at_home(count)

        def start_search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return kernels.start_at_home(batches)

        initial_df = group_by_task(
            self_cogroup.probes, self_cogroup.tasks
        ).applyInArrow(
            start_search, extend_schema(queries.table.schema, _INITIAL_SEARCH_SCHEMA)
        )
        return self._finish(
            kernels, self._searched.at_home(count), initial_df, summarize, added_schema
        )

    def of_shops(
        self, vectors: DataFrame, summarize: Summarize, added_schema: str
    ) -> DataFrame:
        """Find neighbors for a separate set of query shops, given as ``shop_id`` and the array column ``vector``.

        Shops with identical vectors share a query, salted to keep both the ID lists and the number of queries small.
        """
        grid = self.points.grid
        shops, count, _ = checkpoint_packed_vectors(
            vectors.select(SHOP_ID, "vector"), grid.dimensions
        )
        salt = expr(f"pmod(hash({SHOP_ID}), {math.isqrt(count) + 1})")
        queries = (
            shops.groupBy("vector", salt)
            .agg(collect_list(SHOP_ID).alias("ids"))
            .select("vector", "ids")
        )
        # Materialize the block assignments, or Spark recomputes them for each filter with an extra Python worker per task.
        probes = settled(
            queries.withColumn("blocks", array(grid.block_of("vector", "ids")))
        )
        kernels = self._steps(queries)
        home_cogroup = self._searched.meet(probes, count)
        initial_df = home_cogroup.run(
            kernels.start, extend_schema(queries.schema, _INITIAL_SEARCH_SCHEMA)
        )
        result_df = self._finish(
            kernels, home_cogroup, initial_df, summarize, added_schema, "vector"
        )
        return result_df.select(explode("ids").alias(SHOP_ID), "*").drop("ids")

    @property
    def _searched(self) -> BlockedPoints:
        return self.points.select("keys", *self.carried)

    def _steps(self, queries: DataFrame) -> _SearchKernels:
        record_dtype = np.dtype(
            [("key", np.int64), ("distance", np.float64), *self.carried.items()]
        )
        return _SearchKernels(
            self.points.grid,
            self.k,
            self.slack,
            record_dtype,
            queries.columns,
            self.points.budget.portion_pairs,
        )

    def _finish(
        self,
        kernels: _SearchKernels,
        home_cogroup: ProbeCogroup,
        initial_df: DataFrame,
        summarize: Summarize,
        added_schema: str,
        *drop_cols: str,
    ) -> DataFrame:
        def merge_and_summarize(
            points: pa.Table, rows: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.Table]:
            for queries, neighbors in kernels.merge(points, rows):
                yield with_columns(queries, **summarize(queries, neighbors))

        checkpointed_df = checkpoint(initial_df)
        release_shuffles(initial_df)

        def run_wave(wave_filter: str) -> DataFrame:
            probes = checkpointed_df.filter(wave_filter).select(
                "home", "portion", "slot", "vector", "radius", "blocks"
            )
            replies = self._searched.meet(probes, home_cogroup.count).run(
                kernels.visit, extend_schema([], _REPLY_SCHEMA)
            )
            # Converting consecutive null arrays to Arrow takes quadratic time, so pad the replies with empty arrays.
            array_cols = (
                name
                for name, dtype in checkpointed_df.dtypes
                if name in kernels.query_columns and dtype.startswith("array")
            )
            replies = replies.selectExpr(
                "*", *(f"array() AS {name}" for name in array_cols)
            )
            queries = (
                checkpointed_df.filter(wave_filter)
                .drop("blocks")
                .withColumn("shortlist", lit(b""))
            )
            merge_input = queries.unionByName(
                replies, allowMissingColumns=True
            ).withColumnRenamed("home", "task")
            schema = extend_schema(
                merge_input.schema[: len(kernels.query_columns)], added_schema
            )
            return (
                replace(home_cogroup, probes=merge_input)
                .run(merge_and_summarize, schema, "portion")
                .drop(*drop_cols)
            )

        return self.points.in_waves(
            run_wave, "home + portion", home_cogroup.count, checkpointed_df
        )


_NEIGHBOR_LISTS_SCHEMA = "neighbor_keys array<bigint>, distances array<double>"
_EXPLODE_NEIGHBORS_SQL = "posexplode(neighbor_keys) AS (place, neighbor)"


def _to_neighbor_lists(_: pa.Table, neighbors: Neighbors) -> dict[str, pa.Array]:
    return {
        "neighbor_keys": matrix_column(neighbors["key"]),
        "distances": matrix_column(neighbors["distance"]),
    }


def find_similar_shops(
    vectors: DataFrame, k: int, slack: float = 0.0, budget: Budget = DEFAULT_LIMITS
) -> DataFrame:
    """Return ``shop_id, neighbor_rank, neighbor_id, distance`` for each shop's ``k`` nearest other shops."""
    return _knn_self_join(ShopIndex.build(vectors, k + 1, budget), k, slack)


def find_similar_shops_with_recall_check(
    vectors: DataFrame,
    k: int,
    slack: float,
    min_recall: float,
    budget: Budget = DEFAULT_LIMITS,
) -> DataFrame:
    """Like ``find_similar_shops``, but require a recall of at least ``min_recall``.

    Recall is the fraction of rows no farther than the true ``k``-th neighbor, estimated from an exact search on about
    ``RECALL_SAMPLE_SIZE`` shops. If the estimate is below ``min_recall + RECALL_MARGIN``, the search is retried with
    a third of the slack, and then falls back to an exact search.
    """
    index = ShopIndex.build(vectors, k + 1, budget)
    if index.shop_count > RECALL_SAMPLE_SIZE:
        sample_df = vectors.filter(
            pmod(xxhash64(SHOP_ID, lit(k)), lit(index.shop_count)) < RECALL_SAMPLE_SIZE
        )
        exact_neighbors = KnnJoin(index.points, k + 1).of_shops(
            sample_df, _to_neighbor_lists, _NEIGHBOR_LISTS_SCHEMA
        )
        radii = checkpoint(
            exact_neighbors.selectExpr(SHOP_ID, "array_max(distances) AS radius")
        )
        for trial_slack in (slack, slack / 3):
            pairs = _knn_self_join(index, k, trial_slack)
            recall = (
                pairs.join(radii, SHOP_ID)
                .selectExpr("avg(double(distance <= radius))")
                .first()[0]
            )
            if recall >= min_recall + RECALL_MARGIN:
                return pairs
    return _knn_self_join(index, k, 0.0)


def _knn_self_join(index: ShopIndex, k: int, slack: float) -> DataFrame:
    neighbor_lists = checkpoint(
        KnnJoin(index.points, k + 1, slack).of_points(
            index.point_count, _to_neighbor_lists, _NEIGHBOR_LISTS_SCHEMA
        )
    )
    rank_expr = "if(own_rank BETWEEN 1 AND place, place, place + 1) AS neighbor_rank"
    pairs = (
        index.per_shop(
            neighbor_lists, "neighbor_keys", "distances", numbers=2 * (k + 1)
        )
        .selectExpr(
            "key",
            "distances",
            "array_position(neighbor_keys, key) AS own_rank",
            _EXPLODE_NEIGHBORS_SQL,
        )
        .selectExpr("key", rank_expr, "neighbor", "distances[place] AS distance")
        .filter(f"neighbor != key AND neighbor_rank <= {k}")
    )
    return index.with_ids(index.with_ids(pairs), "neighbor", "neighbor_id")


def find_nearest_shops(
    queries: DataFrame,
    reference_shops: DataFrame,
    k: int,
    budget: Budget = DEFAULT_LIMITS,
) -> DataFrame:
    """Return ``shop_id, neighbor_rank, neighbor_id, distance`` for each query shop's ``k`` nearest reference shops."""
    index = ShopIndex.build(reference_shops, k, budget)
    pairs = (
        KnnJoin(index.points, k)
        .of_shops(
            queries.filter(lit(index.shop_count > 0)),
            _to_neighbor_lists,
            _NEIGHBOR_LISTS_SCHEMA,
        )
        .selectExpr(SHOP_ID, "distances", _EXPLODE_NEIGHBORS_SQL)
        .selectExpr(
            SHOP_ID,
            "place + 1 AS neighbor_rank",
            "neighbor",
            "distances[place] AS distance",
        )
    )
    return index.with_ids(pairs, "neighbor", "neighbor_id")
