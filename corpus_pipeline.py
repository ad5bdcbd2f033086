"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the output of the previous one. Intermediate results are written as Parquet to shared storage,
so losing an executor only requires recomputing its partitions of the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shopstrata.llm import queries
from shopstrata.llm.secrets.scan import redact_secrets
from shopstrata.runtime import written


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with toxicity below 0.5. Null and empty texts score lowest; duplicate rows score the same."""
    return docs.filter(
        queries.train_toxicity_model(spark, docs, sf_dir).score()
        < queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group. Null and empty texts form a single group."""
    return queries.DEDUPLICATOR.deduplicate(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Null texts and texts with no secrets are unchanged."""
    return _update_char_count(redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix, with at most three copies of each.

    Null is treated as a separate source. Empty texts are dropped.
    """
    return _update_char_count(queries.MIXER.mix(docs).documents())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null texts have no tokens."""
    encoded = queries.load_word_tokenizer().encode(
        docs.select("doc_id", "source", "text"), decoded=True
    )
    return encoded.select("doc_id", *queries.token_digests(), "source", "token_ids")


def _update_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for _, stage in intermediate_stages:
        docs = written(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
