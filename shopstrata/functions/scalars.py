"""Column expressions with the edge-case handling that features and reports rely on. All are safe in ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit, log, rint, signum, when

from shopstrata.schema import NOISE


def is_finite(value: Column) -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def finite_or_zero(value: Column) -> Column:
    return finite_or_null(value).otherwise(0.0)


def finite_sum(value: Column) -> Column:
    """Sum the finite values in a group, returning 0 if there are none."""
    return coalesce(F.sum(finite_or_null(value)), lit(0.0))


def round_scaled(value: Column, decimals: int) -> Column:
    """Scale, round half to even, and scale back.

    ``round`` and ``bround`` use the decimal representation instead and round 1.015 to 1.02, not 1.01.
    """
    factor = 10.0**decimals
    return rint(value * factor) / factor


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient if the denominator is positive, otherwise 0."""
    return when(denominator > 0, numerator / denominator).otherwise(0.0)


def entropy_term(share: Column) -> Column:
    """Return ``-p ln p`` for a positive share ``p``, otherwise 0."""
    return when(share > 0, -share * log(share)).otherwise(0.0)


def growth_rate(current: Column, previous: Column) -> Column:
    """Return ``current / previous - 1``.

    If ``previous`` is 0, the result is infinity with the sign of ``current``, or null if both are 0.
    """
    growth_from_zero = when(current != 0, signum(current) * math.inf)
    return when(previous == 0, growth_from_zero).otherwise(current / previous - 1)


def quantile_range_or_one(low: Column, high: Column) -> Column:
    """Return ``high - low`` for use as a divisor, falling back to 1 if the quantiles are equal or null."""
    return when(high > low, high - low).otherwise(1.0)


def cluster_label(cluster: Column) -> Column:
    """Format a cluster id as a report label. Returns null for null input."""
    return when(cluster == NOISE, "NOISE (-1)").otherwise(
        concat(lit("CLUSTER "), cluster.cast("string"))
    )
