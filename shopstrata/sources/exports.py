"""Parsing of raw sales exports: CSV files with a header row that may contain malformed lines.

Spark's CSV reader silently repairs stray quotes, supports only one null marker and does not track line numbers. These
files are therefore read as text and validated line by line with built-in expressions, so every line is accounted for.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    trim,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from shopstrata.functions.scalars import finite_or_null, finite_sum
from shopstrata.operators.joins import lookup_join
from shopstrata.runtime import checkpoint
from shopstrata.schema import Schema, sales_schema
from shopstrata.sources.tables import NULL_MARKERS

EXPORT_SCHEMA = sales_schema("string")
LINES_SCHEMA: Schema = {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
SCAN_SCHEMA: Schema = {"file_id": "string", "split": "bigint", "line_text": "string"}

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of ID length.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_RECORD = rf"\A(?:(?:{_FIELD}),){{{len(EXPORT_SCHEMA) - 1}}}(?:{_FIELD})\z"
_NUMBER_FORMATS = {
    "int": r"\A *+[+-]?[0-9]++ *+\z",
    "double": r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z",
}


def _parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed fields, a ``blank`` flag and the rejection ``reason``. Only invalid lines keep their raw text."""
    record = col("record")
    unquoted_fields = transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),")),
        lambda field: replace(
            regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"')
        ),
    )
    fields = when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_RECORD), unquoted_fields
    )
    strip_cr_sql = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    raw_fields_df = (
        lines_df.withColumn("record", expr(strip_cr_sql))
        .withColumn("fields", fields)
        .withColumns(
            {
                f"{name}_text": get("fields", index)
                for index, name in enumerate(EXPORT_SCHEMA)
            }
        )
    )

    typed_cols = {}
    reason = when(~size("fields").eqNullSafe(len(EXPORT_SCHEMA)), "shape")
    for name, dtype in EXPORT_SCHEMA.items():
        raw_value = col(f"{name}_text")
        has_value = ~raw_value.isin(*NULL_MARKERS)
        if dtype == "string":
            typed_cols[name] = when(has_value, raw_value)
        else:
            numeric_value = when(
                raw_value.rlike(_NUMBER_FORMATS[dtype]), raw_value.try_cast(dtype)
            )
            typed_cols[name] = (
                finite_or_null(numeric_value) if dtype == "double" else numeric_value
            )
            reason = reason.when(has_value & col(name).isNull(), name)
    return (
        raw_fields_df.withColumns(typed_cols)
        .withColumns({"reason": reason, "blank": trim(record) == ""})
        .withColumn("line_text", when(col("reason").isNotNull(), col("line_text")))
        .select(*lines_df.columns, *EXPORT_SCHEMA, "blank", "reason")
    )


def _add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Convert each line's sequence number within its file split to a file-level ``line_no``."""
    cumulative_window = Window.partitionBy("file_id").orderBy("split")
    split_offsets_df = (
        lines_df.groupBy("file_id", "split")
        .agg(F.min("serial").alias("first"), count("*").alias("lines"))
        .select(
            "file_id",
            "split",
            (F.sum("lines").over(cumulative_window) - expr("lines + first - 1")).alias(
                "shift"
            ),
        )
    )
    return lookup_join(lines_df, split_offsets_df, ["file_id", "split"]).withColumn(
        "line_no", expr("serial + shift")
    )


@dataclass(frozen=True)
class Export:
    """Parsed export lines, each classified as skipped (header or blank), loaded or quarantined."""

    lines: DataFrame

    @classmethod
    def from_lines(cls, lines_df: DataFrame) -> "Export":
        """Parse a DataFrame with columns ``file_id, line_no, line_text``."""
        return cls(checkpoint(_parse_lines(lines_df)))

    @classmethod
    def from_scan(cls, scan_df: DataFrame) -> "Export":
        """Parse the output of ``scan_files``. Large files are split across tasks like any text file."""
        return cls(
            _add_line_numbers(
                checkpoint(
                    _parse_lines(
                        scan_df.withColumn("serial", monotonically_increasing_id())
                    )
                )
            )
        )

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> "Export":
        """Parse all files under a directory, using each file's path as its ``file_id``."""
        return cls.from_scan(scan_files(spark.read, input_dir))

    def _records(self) -> DataFrame:
        return self.lines.filter("line_no != 1 AND NOT blank")

    def sales(self) -> DataFrame:
        """Return valid lines as typed rows with their ``file_id``. IDs remain strings, exactly as written."""
        return (
            self._records().filter("reason IS NULL").select("file_id", *EXPORT_SCHEMA)
        )

    def quarantine(self) -> DataFrame:
        """Return invalid lines verbatim with their location and first rejection reason: ``shape`` or a field name."""
        return (
            self._records()
            .filter("reason IS NOT NULL")
            .select("file_id", "line_no", "reason", "line_text")
        )

    def ledger(self) -> DataFrame:
        """Return the skipped, loaded and quarantined line counts and the total loaded quantity for each file."""
        is_skipped = expr("line_no = 1 OR blank")
        is_loaded = ~is_skipped & col("reason").isNull()
        return self.lines.groupBy("file_id").agg(
            count_if(is_skipped).alias("skipped_lines"),
            count_if(is_loaded).alias("loaded_lines"),
            count_if(~is_skipped & ~is_loaded).alias("quarantined_lines"),
            finite_sum(when(is_loaded, col("sales_qty"))).alias("sales_qty"),
        )


def scan_files(reader: DataFrameReader | DataStreamReader, input_dir: str) -> DataFrame:
    """Read all files under a directory as ``SCAN_SCHEMA`` rows, in batch or streaming mode. Lines end only at LF."""
    text_df = reader.schema("value string").text(
        input_dir, lineSep="\n", recursiveFileLookup=True
    )
    return text_df.select(
        "_metadata.file_path", "_metadata.file_block_start", "value"
    ).toDF(*SCAN_SCHEMA)
