"""Graph vertices: deduplicated vectors, numbered sequentially and partitioned into blocks."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, mode, size

from shopstrata.operators.ordering import top_n_per_group, with_position
from shopstrata.runtime import written, write_with_metrics
from shopstrata.schema import quoted

# Maximum number of candidates, or of neighbour vectors, that a task may hold per vertex in its block.
_CANDIDATES_PER_VERTEX = 128
_NEIGHBOURS_PER_VERTEX = 12


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return a materialised table of ``id, vector`` with one row per id.

    Drops null ids and vectors that are null, empty, all zero or contain null or non-finite values. Duplicate ids keep
    the vector that sorts first. Only vectors of the most common dimension are returned.
    """
    vectors_df = df.selectExpr(
        f"bigint({quoted(id_column)}) AS id", f"{quoted(vector_column)} AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    valid_df = vectors_df.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    deduplicated_df = written(
        valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    )
    dimension = deduplicated_df.agg(mode(size("vector"), deterministic=True)).first()[0]
    return deduplicated_df.filter(size("vector") == (dimension or 0))


@dataclass(frozen=True)
class Vertices:
    """A table of ``vertex, vector, ids``, numbered from 0 by minimum id so that vertices and ids break ties alike."""

    table: DataFrame
    count: int
    block_size: int

    @classmethod
    def of(cls, vectors_df: DataFrame, max_ids: int, block_size: int) -> "Vertices":
        """Build one vertex per distinct vector with its lowest ``max_ids`` ids, enough for a result of that length."""
        grouped = top_n_per_group(
            vectors_df, ["vector"], ["id"], max_ids, "copy"
        ).groupBy("vector")
        distinct_df = grouped.agg(
            F.min("id").alias("least"), collect_list("id").alias("ids")
        )
        numbered_df = with_position(distinct_df, ["least"], "place").selectExpr(
            "place - 1 AS vertex", "vector", "ids"
        )
        table, metrics = write_with_metrics(numbered_df, count="count(*)")
        return cls(table, metrics["count"], block_size)

    def blocks_for(self, num_rows: int, num_candidates: int = 0) -> int:
        min_blocks = math.ceil(
            max(num_rows / self.block_size, num_candidates / self.task_candidates)
        )
        return max(self.table.sparkSession.sparkContext.defaultParallelism, min_blocks)

    @property
    def blocks(self) -> int:
        return self.blocks_for(self.count)

    @property
    def task_candidates(self) -> int:
        return _CANDIDATES_PER_VERTEX * self.block_size

    def hub_blocks(self, degree: int) -> int:
        """Return the block count at which a task can hold the vectors of all its vertices' in- and out-neighbours."""
        if self.count <= _NEIGHBOURS_PER_VERTEX * self.block_size:
            return self.blocks
        return max(
            self.blocks,
            self.blocks_for(2 * degree * self.count // _NEIGHBOURS_PER_VERTEX),
        )

    def block_of(self, vertex_column: str, num_blocks: int | None = None) -> Column:
        return (
            (col(vertex_column) % (num_blocks or self.blocks))
            .cast("int")
            .alias("block")
        )

    def scattered(self, owner_column: str, sample_size: int, seed: int) -> Column:
        """Return a stratified sample of up to ``sample_size`` distinct vertices as an array, one per vertex range."""
        sample_size = min(sample_size, self.count)
        vertex_expr = f"bigint(i) * {self.count} DIV {sample_size} + pmod(xxhash64({seed}, {owner_column}, i), {self.count // sample_size})"
        return expr(f"transform(sequence(0, {sample_size - 1}), i -> {vertex_expr})")
