"""Inverted index from trigrams to documents, with posting lists stored as bitmaps.

Each posting list is split into *segments* of 64 consecutive document numbers, with one row per segment and one bit per
document. This avoids skew even when a trigram occurs in every document, and makes intersection a bitwise AND.
"""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    octet_length,
    struct,
)

from shopstrata.llm.secrets.trigrams import AllOf, Query


def posting_position_columns() -> list[Column]:
    """Return a document's ``segment`` and ``bit`` columns. Position collisions produce false-positive candidates."""
    doc_number = "coalesce(bigint(doc_id), xxhash64(text))"
    return [
        expr(f"shiftright({doc_number}, 6) AS segment"),
        expr(f"shiftleft(1L, int({doc_number} & 63)) AS bit"),
    ]


def build_trigram_postings(
    docs: DataFrame, query_trigrams: Collection[str] | None = None
) -> DataFrame:
    """Build ``trigram, segment, bits`` postings from the byte trigrams of each document's full lowercased text.

    If the queries are known in advance, pass ``query_trigrams`` to build a much smaller index of only those trigrams.
    """
    lowercased = docs.select(
        *posting_position_columns(), expr("binary(lower(text)) AS bytes")
    )
    positions = lowercased.selectExpr(
        "*", "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS place"
    )
    trigrams = positions.selectExpr(
        "string(substring(bytes, place, 3)) AS trigram", "segment", "bit"
    )
    predicate = (
        octet_length("trigram") == 3
        if query_trigrams is None
        else col("trigram").isin(sorted(query_trigrams))
    )
    return (
        trigrams.filter(predicate)
        .groupBy("trigram", "segment")
        .agg(bit_or("bit").alias("bits"))
    )


def find_candidates(postings: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return one row per ``segment`` that has candidates, with a bitmap column of matching documents per query."""
    bitmap_by_trigram = map_from_entries(collect_list(struct("trigram", "bits")))
    per_segment = postings.groupBy("segment").agg(bitmap_by_trigram.alias("lists"))
    candidates = per_segment.select(
        "segment",
        *(_query_bitmap(query).alias(name) for name, query in queries.items()),
    )
    return candidates.filter(
        reduce(lambda acc, name: acc | (col(name) != 0), queries, lit(False))
    )


def _query_bitmap(query: Query) -> Column:
    if isinstance(query, str):
        return coalesce(col("lists")[query], lit(0))
    terms = map(_query_bitmap, query.terms)
    if isinstance(query, AllOf):
        return reduce(lambda left, right: left.bitwiseAND(right), terms)
    return reduce(lambda left, right: left.bitwiseOR(right), terms)
