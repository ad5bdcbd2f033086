"""Column names and declared schemas shared by all jobs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

Schema = dict[str, str]
"""Column names and their Spark SQL types, in order."""

SHOP_ID = "shop_id"
SHOP_MONTH = (SHOP_ID, "year", "month")
SALES_KEY = (SHOP_ID, "product_id", "year", "month")

CALENDAR_MONTHS = range(1, 13)

# The 29 shop features, in model input order.
SEASONALITY = (
    *(f"avg_sales_qty_month_{month}" for month in CALENDAR_MONTHS),
    *(f"avg_unique_products_month_{month}" for month in CALENDAR_MONTHS),
)
VARIATION = ("cv_monthly_sales_qty", "cv_monthly_unique_products")
ENTROPY = ("monthly_sales_entropy",)
GROWTH = ("median_yoy_sales_growth", "median_yoy_spread_growth")
FEATURES = (*SEASONALITY, *VARIATION, *ENTROPY, *GROWTH)

# The two clustering strategies, identified by their label columns, and the noise label for unclustered shops.
LATENT = "latent_cluster"
RAW = "raw_cluster"
STRATEGIES = (LATENT, RAW)
NOISE = -1


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def strength_column(strategy: str) -> str:
    """Return the name of a strategy's membership strength column."""
    return f"{strategy}_strength"


def sales_schema(id_type: str = "bigint") -> Schema:
    return {
        SHOP_ID: id_type,
        "product_id": id_type,
        "year": "int",
        "month": "int",
        "sales_qty": "double",
    }


def updates_schema(id_type: str = "bigint") -> Schema:
    return {
        "update_id": "bigint",
        "received_at": "timestamp_ntz",
        **sales_schema(id_type),
    }


def features_schema(
    id_type: str = "bigint", feature_cols: Iterable[str] = FEATURES
) -> Schema:
    return {SHOP_ID: id_type, **dict.fromkeys(feature_cols, "double")}


def feature_names(features_df: DataFrame) -> list[str]:
    """Return the feature column names: every column except the shop ID."""
    return [name for name in features_df.columns if name != SHOP_ID]


ASSIGNMENT: Schema = {
    LATENT: "int",
    strength_column(LATENT): "double",
    RAW: "int",
    strength_column(RAW): "double",
}


def predictions_schema(id_type: str = "bigint") -> Schema:
    return {**features_schema(id_type), **ASSIGNMENT}


def history_schema(id_type: str = "bigint") -> Schema:
    return {
        SHOP_ID: id_type,
        "run_date": "date",
        "model_version": "string",
        **ASSIGNMENT,
    }


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


def require_columns(
    available_cols: Iterable[str], required_cols: Iterable[str], table_name: str
) -> None:
    """Raise a ``SchemaError`` listing any missing required columns."""
    available_cols = set(available_cols)
    missing_cols = [name for name in required_cols if name not in available_cols]
    if missing_cols:
        raise SchemaError(f"{table_name} has no column {', '.join(missing_cols)}")


def id_type_of(df: DataFrame) -> str:
    """Return the SQL type of the shop ID column."""
    require_columns(df.columns, [SHOP_ID], "the table")
    return dict(df.dtypes)[SHOP_ID]


def extend_schema(fields: Iterable[StructField], extra_ddl: str) -> StructType:
    """Build a schema from nullable copies of ``fields``, followed by the fields in ``extra_ddl``."""
    nullable_fields = [StructField(field.name, field.dataType) for field in fields]
    return StructType(nullable_fields + StructType.fromDDL(extra_ddl).fields)
