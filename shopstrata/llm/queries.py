"""Run each corpus operator with its production settings on a directory with one ``<table>.parquet`` per table.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality, toxic)``,
``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding)``.
"""

import os
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from shopstrata.llm.ann.graph import NeighbourGraph
from shopstrata.llm.ann.vertices import filter_valid_vectors
from shopstrata.llm.bpe.tokenizer import BpeTokenizer
from shopstrata.llm.licenses.scan import scan_licenses
from shopstrata.llm.mixing.mixture import Mixer, Source
from shopstrata.llm.quality.verdicts import QualityFilter
from shopstrata.llm.secrets.rules import BASE_RULES
from shopstrata.llm.secrets.scan import find_secrets
from shopstrata.llm.sharding import ShardShuffle
from shopstrata.llm.simhash.dedup import SimHashDedup
from shopstrata.llm.toxicity.classifier import ToxicityTrainer, ToxicityModel
from shopstrata.llm.warc.normaliser import normalise_archives
from shopstrata.llm.warc.reader import (
    summarise_page_payloads,
    read_index,
    read_indexed_records,
)
from shopstrata.llm.warc.records import CorruptArchiveError
from shopstrata.llm.warc.writer import PageArchiver
from shopstrata.runtime import new_work_path

NUM_SHARDS = 24
NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
NUM_FOLDS = 5
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
RECORD_OVERHEAD_BYTES = 8
TOKENIZER_FILE = "word_bpe_49k.json"


def _cycle_source_weights(sources: list[Source]) -> list[int]:
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


DEDUPLICATOR = SimHashDedup(shingle_words=3, max_distance=2)
MIXER = Mixer(_cycle_source_weights, share=1.0, max_epochs=3, shards=NUM_SHARDS)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the pages as whole-file gzip streams, make them seekable, then read back and summarise each page."""
    work_dir = new_work_path(spark, "archives")
    streams = PageArchiver().write(
        read_table(spark, data_dir, "pages"), f"{work_dir}/streams"
    )
    if (
        corrupt_archive := normalise_archives(streams, f"{work_dir}/seekable")
        .filter("damage IS NOT NULL")
        .first()
    ):
        raise CorruptArchiveError(f"{corrupt_archive.source}: {corrupt_archive.damage}")
    return summarise_page_payloads(
        read_indexed_records(
            read_index(spark, f"{work_dir}/seekable"), f"{work_dir}/seekable"
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product for each embedding whose ID is divisible by 20."""
    vectors_df = filter_valid_vectors(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    neighbours_df = NeighbourGraph.build(vectors_df, NUM_NEIGHBOURS).search(
        vectors_df.filter(col("id") % QUERY_STRIDE == 0)
    )
    return neighbours_df.withColumnRenamed("id", "vec_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it fails the base rules, and whether it is kept."""
    verdicts_df = QualityFilter().verdicts(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly", "threshold"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to 24 shuffled shards and return each one's shard and slot. Null text counts as empty."""
    sharded_df = ShardShuffle(NUM_SHARDS).write(
        read_table(spark, data_dir, "documents"), new_work_path(spark, "shards")
    )
    return sharded_df.selectExpr(
        "doc_id",
        f"bigint(octet_length(coalesce(text, ''))) + {RECORD_OVERHEAD_BYTES} AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum ID in its near-duplicate group."""
    groups_df = DEDUPLICATOR.groups(_read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 5, 2, 1."""
    return MIXER.mix(
        read_table(spark, data_dir, "documents"), carried=["doc_id"]
    ).usage()


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the IDs of its licence-related sentences."""
    return scan_licenses(_read_texts(spark, data_dir)).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per base kind, a digest of those spans, and the spans of all kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _is_held_out() -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0, lit(False)
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity model, holding out the labels of one of five folds for evaluation."""
    return ToxicityTrainer().fit(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out. Null IDs are never held out."""
    docs = _read_texts(spark, data_dir)
    score = train_toxicity_model(spark, docs, data_dir).score()
    scored_df = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def load_word_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the production tokenizer. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return BpeTokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_digests() -> list[Column]:
    """Return columns for comparing tokenizer runs: the token count, and digests of the IDs and the decoded text."""
    return [
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and return digests of both results."""
    return (
        load_word_tokenizer()
        .encode(_read_texts(spark, data_dir), decoded=True)
        .select("doc_id", *token_digests())
    )
