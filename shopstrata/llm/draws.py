"""Deterministic random draws derived only from row contents and a seed, so task retries and reruns are reproducible."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from shopstrata.operators.joins import lookup_join, checkpoint_with_size

MAX_ROWS_PER_DRAW = 64

_COPIES_PER_ROW = 4096
_SAMPLE_MARGIN = 100


def bottom_k_sample(df: DataFrame, sample_size: int, population_size: int) -> DataFrame:
    """Return a uniform sample: the ``sample_size`` rows with the lowest 64-bit ``draw``.

    ``population_size`` is the approximate number of distinct draws. Draws far above the expected cutoff are filtered
    out first, so the sort cost does not grow with the table.
    """
    fraction = (2 * sample_size + _SAMPLE_MARGIN) / max(population_size, 1)
    return (
        df.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw")
        .limit(sample_size)
    )


@dataclass(frozen=True)
class SkewedDraws:
    """The checkpointed ``draws`` shared by more than ``MAX_ROWS_PER_DRAW`` rows, and their ``size`` in bytes."""

    draws: DataFrame
    size: int

    @classmethod
    def among(cls, df: DataFrame) -> Self:
        return cls(
            *checkpoint_with_size(
                df.groupBy("draw")
                .count()
                .filter(col("count") > MAX_ROWS_PER_DRAW)
                .select("draw")
            )
        )

    def told_apart(self, df: DataFrame) -> DataFrame:
        """Salt the ``draw`` of heavily duplicated rows so that each copy gets its own value instead of the row hash.

        These duplicates would otherwise land in one task. They are counted and then regenerated with a copy index, so
        the result does not depend on input order.
        """
        if not self.size:
            return df
        counts_df = (
            lookup_join(df, self.draws, ["draw"], "left_semi", self.size)
            .groupBy(df.columns)
            .count()
        )
        chunks_df = counts_df.selectExpr(
            "*", f"explode(sequence(0, count - 1, {_COPIES_PER_ROW})) AS first"
        )
        copies_df = chunks_df.repartition("draw", "first").selectExpr(
            "*",
            f"explode(sequence(first, least(first + {_COPIES_PER_ROW}, count) - 1)) AS copy",
        )
        salted_df = copies_df.withColumn("draw", xxhash64("draw", "copy")).select(
            df.columns
        )
        return salted_df.unionByName(
            lookup_join(df, self.draws, ["draw"], "left_anti", self.size)
        )


def told_apart(df: DataFrame) -> DataFrame:
    """Detect the ``SkewedDraws`` in a DataFrame and salt them."""
    return SkewedDraws.among(df).told_apart(df)
