"""Human-annotated document labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def resolve_labels(labels_df: DataFrame, label_column: str) -> DataFrame:
    """Return one ``doc_id, label`` row per document.

    Drops null ids, labels other than 0 and 1, and documents with conflicting labels.
    """
    typed_df = labels_df.select("doc_id", col(label_column).cast("int").alias("label"))
    labels_by_doc = typed_df.filter("doc_id IS NOT NULL AND label IN (0, 1)").groupBy(
        "doc_id"
    )
    label_range_df = labels_by_doc.agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_range_df.filter("label = highest").drop("highest")
