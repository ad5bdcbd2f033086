"""Group near-duplicate documents and deduplicate a corpus to one document per group."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, xxhash64

from shopstrata.llm.columns import pack_columns, row_hash
from shopstrata.llm.simhash.components import connected_components, replace_with_roots
from shopstrata.llm.simhash.fingerprints import fingerprint
from shopstrata.llm.simhash.links import find_hamming_edges
from shopstrata.llm.simhash.pigeonhole import BITS
from shopstrata.operators.joins import lookup_join, estimate_table_bytes
from shopstrata.runtime import written, write_with_metrics

_ROW_KEY = ["id_hash", "row_hash"]


@dataclass(frozen=True)
class SimHashDedup:
    """Groups documents whose fingerprints differ in at most ``max_distance`` bits. No such pair is missed.

    ``bucket_rows`` and ``parts`` (the number of bit partitions) only affect performance, never the result. By default,
    the number of parts with the lowest estimated cost is used.
    """

    shingle_words: int = 3
    max_distance: int = 2
    bucket_rows: int = 2048
    parts: int | None = None

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < BITS:
            raise ValueError(
                f"shingle_words must be positive and max_distance from 0 to {BITS - 1}"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its component.

        Null texts and texts without words share fingerprint 0. Each row is grouped by its own text, even if IDs are
        duplicated. A group with only null IDs has a null ``component_id``. Other columns are ignored.
        """
        fingerprints = written(docs.select("doc_id", self._fingerprint()))
        grouped = lookup_join(
            fingerprints,
            self._leaders(fingerprints, col("doc_id")),
            ["fingerprint"],
            "left",
        )
        return grouped.select(
            "doc_id", "fingerprint", coalesce("leader", "doc_id").alias("component_id")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per group, the one with the smallest ID (nulls last), preserving all columns.

        Ties on ID are broken by row hash, and only one copy of identical rows is kept.
        """
        key_columns = [
            xxhash64("doc_id").alias("id_hash"),
            row_hash(docs.columns, 0).alias("row_hash"),
        ]
        fingerprints = written(docs.select("doc_id", *key_columns, self._fingerprint()))
        sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", *_ROW_KEY)
        representatives = self._leaders(fingerprints, sort_key).selectExpr(
            "fingerprint",
            "leader.id_hash AS leader_id",
            "leader.row_hash AS leader_row",
        )
        is_representative = expr(
            "id_hash = leader_id AND row_hash = leader_row AS leads"
        )
        key_counts = (
            lookup_join(fingerprints, representatives, ["fingerprint"])
            .groupBy(*_ROW_KEY, is_representative)
            .count()
        )
        duplicate_keys, metrics = write_with_metrics(
            key_counts.filter("NOT leads OR count > 1").drop("count"),
            rows="count(*)",
            repeated="count_if(leads)",
        )
        keyed_docs = docs.select(pack_columns(docs.columns), *key_columns)
        size_bytes = estimate_table_bytes(metrics["rows"], 3)
        deduped = lookup_join(
            keyed_docs,
            duplicate_keys,
            _ROW_KEY,
            "left_anti",
            size_bytes,
            keyed_like=fingerprints,
        )
        if metrics["repeated"]:
            exact_duplicates = lookup_join(
                keyed_docs,
                duplicate_keys.filter("leads"),
                _ROW_KEY,
                "left_semi",
                size_bytes,
                keyed_like=fingerprints,
            )
            deduped = deduped.unionByName(exact_duplicates.dropDuplicates(_ROW_KEY))
        return deduped.select("row.*")

    def _fingerprint(self) -> Column:
        return fingerprint("text", self.shingle_words).alias("fingerprint")

    def _leaders(self, fingerprints: DataFrame, sort_key: Column) -> DataFrame:
        """Return ``fingerprint, leader`` for groups with multiple rows, where ``leader`` is the minimum ``sort_key``.

        Fingerprints are deduplicated before the search, so any number of exact duplicates is processed as one row.
        """
        per_fingerprint = fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("best"), count("*").alias("rows")
        )
        vertices, metrics = write_with_metrics(per_fingerprint, count="count(*)")
        edges = find_hamming_edges(
            vertices, metrics["count"], self.max_distance, self.bucket_rows, self.parts
        )
        roots, size_bytes = connected_components(edges)
        with_roots = written(
            replace_with_roots(
                vertices.withColumn("root", col("fingerprint")),
                "root",
                roots,
                size_bytes,
            )
        )
        groups = with_roots.groupBy("root").agg(
            F.min("best").alias("leader"), F.sum("rows").alias("rows")
        )
        duplicate_groups, metrics = write_with_metrics(
            groups.filter("rows > 1").drop("rows"), count="count(*)"
        )
        joined = lookup_join(
            with_roots,
            duplicate_groups,
            ["root"],
            size=estimate_table_bytes(metrics["count"], 5),
        )
        return joined.select("fingerprint", "leader")
