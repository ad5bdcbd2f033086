"""Feature scaling by median and interquartile range, robust to outliers such as very large wholesalers.

MLlib's ``RobustScaler`` does not interpolate quantiles and zeroes out any feature whose range is 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, lit

from shopstrata.functions.scalars import quantile_range_or_one
from shopstrata.functions.wide import finite_sql
from shopstrata.operators.quality import filter_valid_shops
from shopstrata.operators.quantiles import (
    QUARTILES,
    approx_quantiles,
    exact_quantiles,
    build_feature_index,
)
from shopstrata.runtime import collect_bounded, create_small_dataframe
from shopstrata.schema import FEATURES, SHOP_ID, Schema, quoted, require_columns
from shopstrata.sources.tables import read_parquet, write_parquet

SCALER_SCHEMA: Schema = {
    "feature": "string",
    "feature_no": "int",
    "center": "double",
    "scale": "double",
}
MAX_FEATURES = 10_000


def compute_scaler_statistics(
    features: DataFrame, names: Sequence[str] = FEATURES, exact: bool = True
) -> DataFrame:
    """Return ``feature, feature_no, value_count, q1, center, q3, scale``, ignoring non-finite values per feature."""
    require_columns(features.columns, names, "the feature table")
    quartiles = (exact_quantiles if exact else approx_quantiles)(
        features, [], names, QUARTILES
    )
    return (
        build_feature_index(features.sparkSession, names)
        .join(broadcast(quartiles), "place", "left")
        .select(
            "feature",
            (col("place") + 1).alias("feature_no"),
            coalesce("value_count", lit(0)).alias("value_count"),
            "q1",
            col("median").alias("center"),
            "q3",
            quantile_range_or_one(col("q1"), col("q3")).alias("scale"),
        )
    )


@dataclass(frozen=True)
class RobustScaler:
    """Scales each named feature as ``(value - center) / scale``. The center is ``None`` if fitted without values."""

    features: tuple[str, ...]
    centers: tuple[float | None, ...]
    scales: tuple[float, ...]

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> Self:
        stats = collect_bounded(
            stats_df.select(*SCALER_SCHEMA), MAX_FEATURES, "scaler rows"
        ).sort_by("feature_no")
        return cls(
            *(tuple(stats[name].to_pylist()) for name in ("feature", "center", "scale"))
        )

    @classmethod
    def fit(
        cls, features: DataFrame, names: Sequence[str] = FEATURES, exact: bool = True
    ) -> Self:
        return cls.from_table(compute_scaler_statistics(features, names, exact))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls.from_table(read_parquet(spark, path, SCALER_SCHEMA))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = zip(
            self.features,
            range(1, len(self.features) + 1),
            self.centers,
            self.scales,
            strict=True,
        )
        write_parquet(
            create_small_dataframe(spark, rows, SCALER_SCHEMA).coalesce(1), path
        )

    def _formulas(self) -> dict[str, str]:
        return {
            name: (
                "double(NULL)"
                if center is None
                else f"({quoted(name)} - {center!r}D) / {scale!r}D"
            )
            for name, center, scale in zip(
                self.features, self.centers, self.scales, strict=True
            )
        }

    def transform(self, features: DataFrame) -> DataFrame:
        """Scale every shop's features, matching columns by name. Non-finite values become null."""
        require_columns(
            features.columns, [SHOP_ID, *self.features], "the feature table"
        )
        scaled_exprs = (
            f"if({finite_sql(name)}, {expr}, NULL) AS {quoted(name)}"
            for name, expr in self._formulas().items()
        )
        return features.selectExpr(SHOP_ID, *scaled_exprs)

    def vectors(self, features: DataFrame) -> DataFrame:
        """Return ``shop_id`` and the scaled feature ``vector`` for valid shops. This is the input to every model."""
        vector_expr = f"array({', '.join(self._formulas().values())}) AS vector"
        return filter_valid_shops(features, self.features).selectExpr(
            SHOP_ID, vector_expr
        )
