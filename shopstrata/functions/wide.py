"""Expressions over many numeric columns or a whole vector, mostly spelled in SQL so that each is built in one call."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, get, lit

from shopstrata.functions.arrays import to_matrix, matrix_column
from shopstrata.schema import quoted


def finite_sql(name: str) -> str:
    """SQL condition: the column holds a finite number."""
    return f"abs({quoted(name)}) < double('inf')"


def all_finite(names: Sequence[str]) -> Column:
    """True if every column holds a finite number, else false."""
    return expr(f"coalesce({' AND '.join(map(finite_sql, names))}, false)")


def finite_or_null_exprs(names: Sequence[str]) -> list[str]:
    """SQL for the columns under their own names, with null for NaN and the infinities."""
    return [
        f"if({finite_sql(name)}, {quoted(name)}, NULL) AS {quoted(name)}"
        for name in names
    ]


def assemble_vector(names: Sequence[str]) -> Column:
    return expr(f"cast(array({', '.join(map(quoted, names))}) AS array<double>)")


def per_column(template: str, names: Sequence[str], alias: str) -> Column:
    """The array of an SQL expression, evaluated with each column in place of ``{name}``."""
    return expr(
        f"array({', '.join(template.format(name=quoted(name)) for name in names)}) AS {alias}"
    )


def vector_element_exprs(vector: str, names: Sequence[str]) -> list[str]:
    """SQL for the elements of an array column as named columns."""
    return [
        f"{quoted(vector)}[{place}] AS {quoted(name)}"
        for place, name in enumerate(names)
    ]


def name_at(names: Sequence[str], place: Column) -> Column:
    """The name at a place counted from 0."""
    return get(lit(list(names)), place)


def euclidean_distance(left: str, right: str, dimensions: int) -> Column:
    """Distance between two array columns, unrolled so that it stays in generated code."""
    gaps = (
        f"({quoted(left)}[{place}] - {quoted(right)}[{place}])"
        for place in range(dimensions)
    )
    return expr(f"sqrt({' + '.join(f'{gap} * {gap}' for gap in gaps)})")


def is_finite_vector(vector: str, dimensions: int) -> Column:
    """True if the array column holds exactly that many finite numbers."""
    elements = " AND ".join(
        f"abs(get({quoted(vector)}, {place})) < double('inf')"
        for place in range(dimensions)
    )
    return expr(f"size({quoted(vector)}) = {dimensions} AND {elements}")


def map_vectors(
    function: Callable[[np.ndarray], np.ndarray], vector: Column | str
) -> Column:
    """Apply a function on matrices to an array column, a batch at a time."""

    @arrow_udf("array<double>")
    def mapped(vectors: pa.Array) -> pa.Array:
        return matrix_column(function(to_matrix(vectors)))

    return mapped(vector)
