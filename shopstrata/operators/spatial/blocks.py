"""Partitioning points into blocks of bounded size, and bringing queries to the blocks they concern."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from shopstrata.functions.arrays import (
    to_numpy_array,
    concat_ranges,
    group_sorted_batches,
    unpack_rows,
)
from shopstrata.operators.joins import (
    lookup_join,
    build_key_filter,
    estimate_table_bytes,
)
from shopstrata.operators.spatial.extents import (
    BLOCK_EXTENT_SCHEMA,
    Extents,
    compute_block_extent,
)
from shopstrata.operators.spatial.splits import SPLIT_AXES, Boxes, SplitTree
from shopstrata.runtime import (
    checkpoint_with_count,
    checkpoint_with_metrics,
    repartition_and_group,
    release_shuffles,
    settled,
    repartition_by_group_id,
)
from shopstrata.sources.tensors import Tensors

SAMPLE_PER_CELL = 64
MAX_SAMPLE = 1 << 20
GRID_AXES = 32
PARALLEL_CELLS = 32

# In few dimensions boxes alone rule out most of space. More balls a block would cost more to test than they save.
SMALL_BALL_COUNT = 128

# With more probes than this, tasks no longer share partitions, whose sort would spill.
SHARED_PARTITION_PROBES = 1 << 18

# One wave of a large search makes about so many visits for each query or point, whichever are more.
WAVE_COPIES = 4

_EXTENT_TENSORS = ("low", "high", "ball_leaves", "centres", "radii", "sizes")
_HASH_RANGE = 1 << 40

Kernel = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.Table]]
"""Task code that holds a block's points while the probes sent to it stream past."""


@dataclass(frozen=True)
class Budget:
    """Bounds on what one task or one collect may hold. They change how work is divided, never an exact result."""

    block_points: int = 1 << 17
    task_probes: int = 1 << 18
    grid_cells: int = 1 << 16
    grid_balls: int = 1 << 16
    graph_rows: int = 1 << 18
    portion_pairs: int = 1 << 19
    wave_visits: int = 1 << 21


DEFAULT_LIMITS = Budget()


@dataclass(frozen=True)
class Grid:
    """Cells of space, at most ``Budget.grid_cells`` of them, so a grid has a bounded size whatever the data.

    A cell is one block, or several filled by hash if it is too full. Cell ``c`` starts at block ``first_block[c]``.
    """

    tree: SplitTree
    first_block: np.ndarray
    extents: Extents | None = None

    @classmethod
    def fit(cls, shops: DataFrame, count: int, dimensions: int, budget: Budget) -> Self:
        """Place the cuts by a bounded hash sample of ``key, vector``.

        The number of cells grows with the square root of the count, for parallelism, up to ``PARALLEL_CELLS``. In many
        dimensions a query is copied to a good share of all cells, so there are more only if a block cannot hold one.
        """
        parallel = min(math.sqrt(count) / 20, PARALLEL_CELLS)
        cells = min(max(parallel, count / budget.block_points, 1), budget.grid_cells)
        depth = math.ceil(math.log2(cells))
        wanted = min(SAMPLE_PER_CELL << depth, MAX_SAMPLE)
        rate = wanted / max(count, wanted)
        drawn = pmod(xxhash64("key"), lit(_HASH_RANGE)) < rate * _HASH_RANGE
        sample = shops.filter(drawn).select("vector").toArrow()["vector"]
        vectors = (
            np.unique(unpack_rows(sample), axis=0)
            if len(sample)
            else np.zeros((1, dimensions))
        )
        tree = SplitTree.grow(vectors, depth, GRID_AXES)
        estimate = (
            np.bincount(tree.locate(tree.project(vectors)), minlength=tree.leaves)
            / rate
        )
        blocks = np.maximum(np.rint(estimate / budget.block_points), 1).astype(np.int64)
        return cls(tree, np.concatenate([[0], np.cumsum(blocks)]))

    @classmethod
    def from_tensors(cls, tensors: Tensors) -> Self:
        tree = SplitTree(
            tensors["origin"],
            tensors["basis"],
            tensors["axes"].astype(np.int64),
            tensors["cuts"],
        )
        extents = (
            Extents(tree, *(tensors[name] for name in _EXTENT_TENSORS))
            if "ball_leaves" in tensors
            else None
        )
        return cls(tree, tensors["first_block"].astype(np.int64), extents)

    def tensors(self) -> Tensors:
        extents = (
            {name: getattr(self.extents, name) for name in _EXTENT_TENSORS}
            if self.extents
            else {}
        )
        return {**vars(self.tree), "first_block": self.first_block, **extents}

    @property
    def blocks(self) -> int:
        return int(self.first_block[-1])

    @property
    def dimensions(self) -> int:
        return len(self.tree.origin)

    @cached_property
    def regions(self) -> Extents | Boxes:
        """What queries are routed by: the cells' true extents once they are known, else the cuts alone."""
        return self.extents or self.tree.regions()

    def cells_with_nearest(
        self, vectors: np.ndarray, reach: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of a query row and a cell that may hold one of its ``k`` nearest points within its reach."""
        if self.extents:
            return self.extents.with_nearest(vectors, reach, k)
        return self.regions.within(vectors, lambda rows, _: reach[rows])

    def block_of(self, vector: str, spread_by: str) -> Column:
        """The block of each vector; within a cell of several blocks, the hash of ``spread_by`` decides."""

        @arrow_udf("bigint")
        def block(vectors: pa.Array, hashes: pa.Array) -> pa.Array:
            cell = self.tree.locate(self.tree.project(unpack_rows(vectors)))
            return pa.array(
                self.first_block[cell]
                + to_numpy_array(hashes) % np.diff(self.first_block)[cell]
            )

        return block(vector, xxhash64(spread_by))

    def cell_of(self, blocks: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first_block, blocks, side="right") - 1

    def blocks_of(
        self, rows: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand pairs of a row and a cell to pairs of that row and each of the cell's blocks."""
        counts = np.diff(self.first_block)[cells]
        return rows.repeat(counts), self.first_block[cells].repeat(
            counts
        ) + concat_ranges(counts)


@dataclass(frozen=True)
class ProbeCogroup:
    """Points and the copies of ``count`` probes, with the ``task``, one of about ``tasks``, in which they meet."""

    points: DataFrame
    probes: DataFrame
    tasks: int
    count: int

    def run(self, kernel: Kernel, schema: StructType, *order: str) -> DataFrame:
        """Run the kernel in each task that has probes. It gets the points by ``point``, and the probes in this order.

        A cogroup would hold all of a task's probes and results at once. Sorted behind the points, they can stream.
        """
        sides = {"point": self.points.drop("task"), "probe": self.probes}
        names = {side: rows.columns for side, rows in sides.items()}
        kinds = {
            f"{side}_{name}": kind
            for side, rows in sides.items()
            for name, kind in rows.dtypes
        }

        def tagged(rows: DataFrame, side: str) -> DataFrame:
            # Converting a run of null arrays to Arrow takes quadratic time, so the other side gets empty ones instead.
            values = {
                name: "array()" if kind.startswith("array") else "NULL"
                for name, kind in kinds.items()
            }
            values |= {f"{side}_{name}": name for name in names[side]}
            columns = (f"{value} AS {name}" for name, value in values.items())
            return rows.selectExpr(
                "int(task) AS task", f"{side == 'probe'} AS is_probe", *columns
            )

        def untagged(
            batches: Iterator[pa.RecordBatch], side: str
        ) -> Iterator[pa.RecordBatch]:
            own = [f"{side}_{name}" for name in names[side]]
            return (batch.select(own).rename_columns(names[side]) for batch in batches)

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, of_task in group_sorted_batches(batches, "task"):
                points = pa.table({})
                for is_probe, rows in group_sorted_batches(of_task, "is_probe"):
                    if not is_probe:
                        points = pa.Table.from_batches(untagged(rows, "point")).sort_by(
                            "point"
                        )
                        continue
                    for result in kernel(points, untagged(rows, "probe")):
                        yield from result.to_batches()

        both = tagged(self.points, "point").union(tagged(self.probes, "probe"))
        crowded = self.count > SHARED_PARTITION_PROBES
        placed = (
            both.repartitionById(self.tasks, "task")
            if crowded
            else repartition_by_group_id(both, "task", self.tasks)
        )
        lined_up = placed.sortWithinPartitions(
            "task", "is_probe", *(f"probe_{name}" for name in order)
        )
        return lined_up.mapInArrow(work, schema)


@dataclass(frozen=True)
class BlockedPoints:
    """Distinct points with the columns ``block, point``, the packed ``vector``, and any others."""

    grid: Grid
    table: DataFrame
    budget: Budget = DEFAULT_LIMITS

    def select(self, *columns: str) -> Self:
        return replace(
            self, table=self.table.select("point", "block", "vector", *columns)
        )

    def regridded(self, condition: str) -> Self:
        """The points that meet an SQL condition, on a grid of their own so that no block is left empty."""
        kept, count = checkpoint_with_count(self.table.filter(condition))
        grid = Grid.fit(
            kept.withColumnRenamed("point", "key"),
            count,
            self.grid.dimensions,
            self.budget,
        )
        return replace(
            self,
            grid=grid,
            table=kept.withColumn("block", grid.block_of("vector", "point")),
        ).outlined()

    def outlined(self) -> Self:
        """The same points on a grid that knows their extents, which hold only as long as no point is removed.

        One row per block is collected. The blocks share ``Budget.grid_balls``, and each has one ball at least.
        """
        tree, balls = self.grid.tree, self.budget.grid_balls // self.grid.blocks
        if tree.leaves == 1:
            return self
        if self.grid.dimensions <= SPLIT_AXES:
            balls = min(balls, SMALL_BALL_COUNT)
        blocks = group_by_task(
            self.table.selectExpr("point", "block", "vector", "block AS task"),
            self.grid.blocks,
        )
        outlines = blocks.applyInArrow(
            lambda points: compute_block_extent(tree, points, balls),
            BLOCK_EXTENT_SCHEMA,
        )
        found = outlines.toArrow().sort_by("block")
        release_shuffles(outlines)
        extents = Extents.of_blocks(
            tree, self.grid.cell_of(to_numpy_array(found["block"])), found
        )
        return replace(self, grid=replace(self.grid, extents=extents))

    def at_home(self, count: int) -> ProbeCogroup:
        """Each block of the ``count`` points with its own points as the probes."""
        points = self.table.withColumn("task", col("block").cast("int"))
        return ProbeCogroup(points, points, self.grid.blocks, count)

    def meet(
        self,
        probes: DataFrame,
        count: int,
        sample: DataFrame | None = None,
        ratio: int = 1,
    ) -> ProbeCogroup:
        """Send each of ``count`` probes to all blocks in its array ``blocks``, adding its ``block`` and ``task`` there.

        Probes are read twice if they are more than one task may take, or too few to be worth moving every block.
        If they are costly, a ``sample`` of one probe in ``ratio`` can tell instead how many tasks each block needs.
        """
        visits = probes.withColumn("block", explode("blocks")).drop("blocks")
        points, visits = (
            rows.withColumn("task", col("block")) for rows in (self.table, visits)
        )
        tasks = self.grid.blocks
        if count > self.budget.task_probes:
            counted = (
                visits
                if sample is None
                else sample.select(explode("blocks").alias("block"))
            )
            loads = counted.groupBy("block").agg(
                (ratio * F.count("*")).alias("visitors")
            )
            points, visits, tasks = self._with_lanes(points, visits, loads)
        elif count < self.grid.blocks:
            points = build_key_filter(visits.select("block").distinct())(points)
        return ProbeCogroup(
            points, visits.withColumn("task", col("task").cast("int")), tasks, count
        )

    def in_waves(
        self,
        search: Callable[[str], DataFrame],
        number: str,
        count: int,
        probes: DataFrame,
        ratio: int = 1,
    ) -> DataFrame:
        """Unite what ``search`` finds under SQL conditions that divide ``count`` probes by their integer ``number``.

        In many dimensions a probe visits a good share of all blocks, so visits grow faster than the table. A wave's
        copies leave the disk before the next begins. ``probes`` has the ``blocks`` of one probe in ``ratio``.
        """
        points = int(self.grid.extents.sizes.sum()) if self.grid.extents else 0
        allowed, waves = (
            max(WAVE_COPIES * max(count, points), self.budget.wave_visits),
            1,
        )
        if count * self.grid.blocks > allowed:
            waves = math.ceil(
                ratio
                * (probes.selectExpr("sum(size(blocks))").first()[0] or 0)
                / allowed
            )
        if waves <= 1:
            return search("true")
        return reduce(
            DataFrame.union,
            (
                settled(search(f"pmod({number}, {waves}) = {wave}"))
                for wave in range(waves)
            ),
        )

    def _with_lanes(
        self, points: DataFrame, visits: DataFrame, loads: DataFrame
    ) -> tuple[DataFrame, DataFrame, int]:
        """Share the visitors of a popular block among several tasks, each with its own copy of the block."""
        extra = loads.selectExpr(
            "block", f"(visitors - 1) div {self.budget.task_probes} AS _extra"
        )
        popular, found = checkpoint_with_metrics(
            extra.filter("_extra > 0"), blocks="count(*)", lanes="sum(_extra)"
        )
        if not found["blocks"]:
            return points, visits, self.grid.blocks

        def assigned(rows: DataFrame, lane: Column) -> DataFrame:
            joined = lookup_join(
                rows,
                popular,
                ["block"],
                "left",
                estimate_table_bytes(found["blocks"], 2),
            )
            laned = joined.fillna(0, "_extra").withColumn("_lane", lane)
            return laned.withColumn(
                "task", expr(f"block + _lane * {self.grid.blocks | 1}")
            ).select(*rows.columns)

        # An odd stride through a power of two spreads the lanes of one block evenly over the partitions.
        return (
            assigned(points, explode(sequence(lit(0), "_extra"))),
            assigned(visits, pmod(xxhash64(*visits.columns), col("_extra") + 1)),
            1 << (self.grid.blocks + found["lanes"] - 1).bit_length(),
        )


def group_by_task(rows: DataFrame, tasks: int) -> GroupedData:
    """Group rows by their ``task``. All columns are named anew, so that a table can be cogrouped with itself."""
    renamed = (
        f"int({name}) AS {name}" if name == "task" else f"{name} AS {name}"
        for name in rows.columns
    )
    return repartition_and_group(rows.selectExpr(*renamed), "task", tasks)
