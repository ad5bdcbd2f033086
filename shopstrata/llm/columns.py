"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    element_at,
    lit,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from shopstrata.schema import quoted

WORD_REGEX = r"[^\x20\x09-\x0D]+"

_SCAN_CHUNK_SIZE = 256


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_REGEX), 0)


def pack_columns(column_names: Iterable[str]) -> Column:
    """Pack input columns into a struct named ``row`` to avoid name collisions with an operator's internal columns."""
    return struct(*map(quoted, column_names)).alias("row")


def row_hash(column_names: Iterable[str], seed: int) -> Column:
    """Return a seeded hash of columns of any type that is sensitive to the position of nulls."""
    columns = [col(quoted(name)) for name in column_names]
    return xxhash64(
        lit(seed),
        *(
            part
            for column in columns
            for part in (column.isNull(), column.cast("string"))
        )
    )


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), func)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running aggregate of an integer array under ``combine``, with a leading zero.

    The array is processed in chunks, because appending to the full result would copy it for every element.
    """

    def scan_chunk(results: Column, chunk: Column) -> Column:
        chunk_results = aggregate(
            chunk,
            F.slice(results, -1, 1),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )
        return concat(results, F.slice(chunk_results, 2, _SCAN_CHUNK_SIZE))

    return bound(
        values,
        lambda items: aggregate(
            sequence(lit(1), size(items) + 1, lit(_SCAN_CHUNK_SIZE)),
            array(lit(0)).cast("array<int>"),
            lambda acc, start: scan_chunk(acc, F.slice(items, start, _SCAN_CHUNK_SIZE)),
        ),
    )
