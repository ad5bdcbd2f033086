"""Join a large, possibly skewed fact table to a lookup table with one or a few rows per key."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

from shopstrata.functions.arrays import to_numpy_array, matrix_column
from shopstrata.runtime import checkpoint, checkpoint_with_metrics
from shopstrata.schema import quoted

BROADCAST_BYTES = 64 << 20
MAX_PUSHDOWN_KEYS = 200

# A key with this share of the fact rows is a hot key, and is salted across up to SALT_BUCKETS tasks.
HOT_KEY_SHARE = 0.001
SALT_BUCKETS = 1024

# Bloom filter sizing: one bitmap row per BLOOM_KEYS_PER_ROW keys, capped at 32 MB in total.
BLOOM_BITS_PER_ROW = 1 << 20
BLOOM_KEYS_PER_ROW = 1 << 15
BLOOM_MAX_ROWS = 1 << 8

_FIELD_BYTES = 16

KeyFilter = Callable[[DataFrame], DataFrame]
"""A function that filters a DataFrame to the rows matching a set of keys."""


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
    keyed_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a lookup table without sending all rows of a hot key to a single task.

    A lookup of at most ``BROADCAST_BYTES`` is broadcast. Otherwise, the fact table's hot keys are salted.
    ``size`` is a known upper bound on the lookup's size in bytes (see ``estimate_table_bytes``). If omitted, it is
    computed with ``checkpoint_with_size``. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Detecting hot keys requires a scan of the facts. If they are expensive to compute, pass a materialised table with
    the same key distribution as ``keyed_like`` to scan that instead.
    """
    if size is None:
        lookup, size = checkpoint_with_size(lookup)
    if size <= BROADCAST_BYTES:
        return facts.join(broadcast(lookup), list(keys), how)
    return _salted_join(
        facts,
        lookup,
        keys,
        how,
        build_hot_key_condition(facts if keyed_like is None else keyed_like, keys),
    )


def build_key_filter(keys: DataFrame) -> KeyFilter:
    """Build a reusable semi-join filter from a single column of distinct keys, which are computed only once.

    A small key set becomes an ``IN`` predicate instead, so Parquet statistics can skip most of a large table.
    """
    return _make_key_filter(*checkpoint_with_size(keys))


def build_approx_key_filter(keys: DataFrame) -> KeyFilter:
    """Build a filter like ``build_key_filter`` that never shuffles the filtered table. Key types must match the table's.

    A key set too large to broadcast uses a Bloom filter, so a few false-positive keys also pass with all their rows.
    """
    checkpointed_keys, size = checkpoint_with_size(keys)
    if size <= BROADCAST_BYTES:
        return _make_key_filter(checkpointed_keys, size)
    split_facts = _build_bloom_filter(checkpointed_keys)
    return lambda df: split_facts(df)[0]


def _make_key_filter(checkpointed_keys: DataFrame, size: int) -> KeyFilter:
    [column] = checkpointed_keys.columns
    if size <= estimate_table_bytes(MAX_PUSHDOWN_KEYS, 1):
        matches_key = col(column).isin([key for (key,) in checkpointed_keys.collect()])
        return lambda df: df.filter(matches_key)
    return lambda df: lookup_join(df, checkpointed_keys, [column], "left_semi", size)


def anti_join_keys(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join on all columns of ``keys``, shuffling only the fact rows that may match. Key types must be the same.

    Each key sets one bit in a broadcast Bloom filter. Fact rows whose bit is unset cannot match and bypass the join.
    Both inputs are read more than once, so they should be materialised.
    """
    candidates, unmatched = _build_bloom_filter(keys)(facts)
    return candidates.join(keys, keys.columns, "left_anti").unionByName(unmatched)


def _build_bloom_filter(
    keys: DataFrame,
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Return a function that splits fact rows into possible matches for ``keys`` and definite non-matches."""
    key_hash = xxhash64(*keys.columns)
    num_rows = min(keys.count() // BLOOM_KEYS_PER_ROW + 1, BLOOM_MAX_ROWS)
    position_columns = {
        "_row": shiftrightunsigned(key_hash, 32) % num_rows,
        "_bit": pmod(key_hash, lit(BLOOM_BITS_PER_ROW)),
    }

    def build_bitmap_row(positions: pa.Table) -> pa.Table:
        words = np.zeros(BLOOM_BITS_PER_ROW // 64, np.int64)
        bits = to_numpy_array(positions["_bit"])
        np.bitwise_or.at(words, bits // 64, 1 << bits % 64)
        return pa.table(
            {"_row": positions["_row"][:1], "_words": matrix_column(words[None])}
        )

    positions_by_row = (
        keys.withColumns(position_columns).select(*position_columns).groupBy("_row")
    )
    bloom_filter = checkpoint(
        positions_by_row.applyInArrow(
            build_bitmap_row, "_row bigint, _words array<bigint>"
        )
    )
    may_match = expr(
        "coalesce(getbit(_words[int(_bit div 64)], int(_bit % 64)), 0) = 1"
    )

    def split_facts(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
        joined = facts.withColumns(position_columns).join(
            broadcast(bloom_filter), "_row", "left"
        )
        return joined.filter(may_match).select(*facts.columns), joined.filter(
            ~may_match
        ).select(*facts.columns)

    return split_facts


def estimate_table_bytes(rows: int, fields_per_row: int) -> int:
    """Return an upper bound on the size of a numeric table in bytes."""
    return rows * fields_per_row * _FIELD_BYTES


def checkpoint_with_size(lookup: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a table of numeric, temporal and string columns and return it with an upper bound on its byte size."""
    length_exprs = (
        f"coalesce(octet_length({quoted(name)}), 0)"
        for name, dtype in lookup.dtypes
        if dtype == "string"
    )
    checkpointed, metrics = checkpoint_with_metrics(
        lookup, count="count(*)", text_bytes=f"sum({' + '.join(['0L', *length_exprs])})"
    )
    return checkpointed, estimate_table_bytes(metrics["count"], len(lookup.columns)) + (
        metrics["text_bytes"] or 0
    )


def build_hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate matching every key with ``HOT_KEY_SHARE`` of the rows, with a bounded number of false positives."""
    key_hash = xxhash64(*keys)
    return key_hash.isin(
        rows.select(key_hash.alias("key")).freqItems(["key"], HOT_KEY_SHARE).first()[0]
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, is_hot: Column
) -> DataFrame:
    """Join with hot keys salted by input partition, replicating their lookup rows to every salt bucket.

    Salting by input partition preserves the input distribution, spreads even identical rows, and gives the same result
    when a task is retried.
    """
    cast_lookup = lookup.withColumns(
        {key: col(key).try_cast(facts.schema[key].dataType) for key in keys}
    )
    salted_facts = facts.withColumn(
        "_salt", when(is_hot, spark_partition_id() % SALT_BUCKETS).otherwise(0)
    )
    salted_lookup = cast_lookup.withColumn(
        "_salt", explode(sequence(lit(0), when(is_hot, SALT_BUCKETS - 1).otherwise(0)))
    )
    return salted_facts.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
