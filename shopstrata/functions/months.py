"""Helpers for pivoting a year's months into arrays, so that a shuffle moves one row instead of twelve.

Each pivoted row has a ``first_month`` and arrays of twelve *slots*. Months 1 to 12 share the row with
``first_month = 1``. Any other month, such as a year-end posting to month 13, gets a separate row and uses only slot 0.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from shopstrata.schema import SHOP_ID

MONTH_SLOTS = range(12)
SHOP_YEAR_KEYS = (SHOP_ID, "year", "first_month")
PRODUCT_YEAR_KEYS = (*SHOP_YEAR_KEYS, "product_id")

# SQL aggregate that builds a bitmask of the slots with at least one row.
SLOT_MASK = "bit_or(shiftleft(1, slot))"


def add_month_slots(df: DataFrame) -> DataFrame:
    """Add ``first_month`` and ``slot`` columns derived from ``month``."""
    is_calendar_month = "month BETWEEN 1 AND 12"
    first_month = f"if({is_calendar_month}, 1, month) AS first_month"
    slot = f"if({is_calendar_month}, month - 1, 0) AS slot"
    return df.selectExpr("*", first_month, slot)


def array_over_slots(template: str, alias: str) -> Column:
    """Build an array column by substituting each slot index for ``{slot}`` in a SQL template."""
    return expr(
        f"array({', '.join(template.format(slot=slot) for slot in MONTH_SLOTS)}) AS {alias}"
    )


def sum_over_slots(template: str, alias: str) -> Column:
    """Sum a SQL template over all slots, substituting each slot index for ``{slot}``."""
    return expr(
        f"{' + '.join(template.format(slot=slot) for slot in MONTH_SLOTS)} AS {alias}"
    )


def explode_months(df: DataFrame, array_col: str, value_col: str) -> DataFrame:
    """Explode ``array_col`` into one row per non-null element, adding ``value_col``, ``slot`` and ``month``."""
    exploded = df.selectExpr(
        "*", f"posexplode({array_col}) AS (slot, {value_col})"
    ).filter(f"{value_col} IS NOT NULL")
    return exploded.selectExpr("*", "first_month + slot AS month")
