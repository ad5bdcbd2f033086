"""Parquet and CSV (with header) table I/O. Reads match columns by name against a declared schema.

Overwriting a Parquet table adds a new version (see ``versions``), and readers use the current one. CSV output is
consumed by external systems, so its current files are stored directly under the table path.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, TimestampType

from shopstrata.schema import Schema, SchemaError, to_ddl, quoted, require_columns
from shopstrata.sources import files, versions

# Escape quotes by doubling them and preserve whitespace, so that any string ID round-trips unchanged.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Field values treated as null after unquoting.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null", "NULL")

CSV_HISTORY = "_history"

_NON_PART_FILE_GLOB = "{[^p_.]*,p,p[^a]*,pa,pa[^r]*,par,par[^t]*,part,part[^-]*}"
_PARTITION = "partition"
_NUMERIC_TYPES = ("int", "bigint", "double")
_DATETIME_TYPES = ("date", "timestamp_ntz")


def conform_to_schema(table: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select and cast the declared columns. Raise ``SchemaError`` if one is missing or unexpectedly non-numeric.

    Timestamps are converted to ``date`` or ``timestamp_ntz`` in UTC, regardless of the session time zone.
    """
    source_schema = table.schema
    require_columns(source_schema.names, schema, table_name)

    def build_cast_expr(column: str, dtype: str) -> str:
        source_type = source_schema[column].dataType
        expr = quoted(column)
        if dtype in _NUMERIC_TYPES and not isinstance(source_type, NumericType):
            raise SchemaError(
                f"column {column} of {table_name} is {source_type.simpleString()}, not numeric"
            )
        if dtype in _DATETIME_TYPES and isinstance(source_type, TimestampType):
            expr = f"timestampadd(MICROSECOND, unix_micros({expr}), TIMESTAMP_NTZ '1970-01-01')"
        return f"cast({expr} AS {dtype}) AS {quoted(column)}"

    return table.selectExpr(
        *(build_cast_expr(column, dtype) for column, dtype in schema.items())
    )


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read Parquet and validate its schema. Passing the schema to the reader would fill missing columns with nulls."""
    return conform_to_schema(
        spark.read.parquet(versions.current_version_path(spark, path)), schema, path
    )


def _scan_csv(
    spark: SparkSession, path: str, csv_schema: Schema, multiline: bool
) -> DataFrame:
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "multiLine": multiline,
    }
    return (
        spark.read.schema(to_ddl(csv_schema))
        .options(**CSV_OPTIONS, **strict_options)
        .csv(path)
    )


def _parse_column_sql(column: str, dtype: str) -> str:
    """Build SQL to cast a string column, accepting common forms like ``nan``, ``inf``, ``2021.0`` and null markers."""
    identifier = quoted(column)
    if dtype == "string":
        return identifier
    cast_exprs = [
        f"try_cast({identifier} AS {dtype})",
        f"try_cast(regexp_replace({identifier}, '[.]0+$', '') AS {dtype})",
    ]
    error_expr = f"if({identifier} NOT IN {NULL_MARKERS}, raise_error('cannot read ' || {identifier} || ' as {dtype}'), NULL)"
    return f"coalesce({', '.join(cast_exprs)}, {error_expr}) AS {identifier}"


def read_csv(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read well-formed CSV with a header row, in any column order. A malformed value fails the job.

    Files are split across tasks at line breaks. Multiline values are supported only in Spark-written part files.
    """
    path = versions.current_version_path(spark, path)
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    require_columns(header, schema, path)
    multiline = (
        "string" in schema.values()
        and files.find_any_match(spark, f"{path}/part-*") is not None
    )
    raw_df = _scan_csv(spark, path, dict.fromkeys(header, "string"), multiline)
    return raw_df.selectExpr(
        *(_parse_column_sql(column, dtype) for column, dtype in schema.items())
    )


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether the file, or any file in the directory, has a CSV extension."""
    path = versions.current_version_path(spark, path).rstrip("/")
    return (
        path.endswith((".csv", ".csv.gz"))
        or files.find_any_match(spark, f"{path}/*.csv*") is not None
    )


def column_names(spark: SparkSession, path: str) -> list[str]:
    """Return a table's column names in their stored order."""
    current_path = versions.current_version_path(spark, path)
    return (
        spark.read.options(**CSV_OPTIONS).csv
        if is_csv(spark, path)
        else spark.read.parquet
    )(current_path).columns


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a file or directory as CSV if the file extension indicates it, otherwise as Parquet."""
    return (read_csv if is_csv(spark, path) else read_parquet)(spark, path, schema)


def write_parquet(table: DataFrame, path: str) -> DataFrame:
    """Replace a Parquet table with a new version and return a DataFrame that reads it."""
    with versions.replacing(table.sparkSession, path) as version_dir:
        table.write.parquet(version_dir)
    return table.sparkSession.read.schema(table.schema).parquet(version_dir)


def write_csv(table: DataFrame, path: str) -> DataFrame:
    """Replace a directory's CSV files, so any reader sees only these rows, and return a DataFrame that reads them.

    The files are first written, with headers, to a hidden staging directory, so a failed write changes nothing.
    The replaced files are archived there. ``_SUCCESS`` is absent while the files are being swapped.
    """
    spark = table.sparkSession
    conflicting_path = (
        path
        if files.is_file(spark, path)
        else files.find_any_match(spark, f"{path}/{_NON_PART_FILE_GLOB}")
    )
    if conflicting_path:
        raise FileExistsError(
            f"cannot write to {path}: {conflicting_path} is not an earlier output"
        )
    staging_dir = versions.next_version_path(spark, f"{path}/{CSV_HISTORY}")
    table.write.options(**CSV_OPTIONS).csv(staging_dir)
    for pattern in ("_SUCCESS", "part-*"):
        files.move_into(spark, f"{path}/{pattern}", f"{staging_dir}/replaced")
    for pattern in ("part-*", "_SUCCESS"):
        files.move_into(spark, f"{staging_dir}/{pattern}", path)
    csv_schema = dict(table.dtypes)
    return _scan_csv(spark, path, csv_schema, "string" in csv_schema.values())


def write_partitions(
    table: DataFrame, path: str, partition_col: str, partition_ids: Iterable[int]
) -> None:
    """Overwrite only the given partitions of an integer column. Those with no rows in ``table`` become empty."""
    spark = table.sparkSession
    version_dir = versions.next_version_path(table.sparkSession, path)
    table.withColumn(_PARTITION, table[partition_col]).write.partitionBy(
        _PARTITION
    ).parquet(version_dir)
    for partition_id in set(partition_ids):
        versions.mark_complete(spark, f"{version_dir}/{_PARTITION}={partition_id}")


def read_partitions(
    spark: SparkSession, path: str, schema: Schema, partition_id: int | None = None
) -> DataFrame:
    """Read the latest version of one partition written by ``write_partitions``, or of all partitions by default."""
    latest_dirs = {}
    for partition_dir in versions.iter_completed_versions(
        spark, path, f"{_PARTITION}={'*' if partition_id is None else partition_id}"
    ):
        latest_dirs.setdefault(partition_dir.rsplit("/", 1)[1], partition_dir)
    return spark.read.schema(to_ddl(schema)).parquet(*latest_dirs.values())
