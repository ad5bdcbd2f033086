import math

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from shopstrata.plans.sales import ingest_export
from shopstrata.runtime import create_small_dataframe
from shopstrata.schema import SchemaError
from shopstrata.sources import files
from shopstrata.sources.exports import Export
from shopstrata.sources.tables import (
    conform_to_schema,
    read_table,
    write_csv,
    write_parquet,
)
from tests.comparing import file_mtimes, sorted_rows
from tests.odd_tables import EXPORT_LINES, HEADER

KEY_VALUE_SCHEMA = {"key": "int", "value": "string"}


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "30000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_every_line_of_a_split_file_is_loaded_skipped_or_quarantined(
    spark, small_splits, tmp_path
):
    lines = EXPORT_LINES * 3
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "big.csv").write_bytes(
        "\n".join([f"﻿{HEADER}\r", *(text for text, _ in lines)]).encode()
    )
    (tmp_path / "in" / "header.csv").write_text(HEADER)
    export = Export.read(spark, str(tmp_path / "in"))
    for _ in range(2):
        sales_df, quarantine_df = ingest_export(
            export, str(tmp_path / "sales"), str(tmp_path / "quarantine")
        )

    valid_rows = [outcome for _, outcome in lines if isinstance(outcome, tuple)]
    invalid_rows = [
        (line_number, outcome, text)
        for line_number, (text, outcome) in enumerate(lines, 2)
        if isinstance(outcome, str)
    ]
    assert sorted(sorted_rows(sales_df.drop("file_id")), key=repr) == sorted(
        valid_rows, key=repr
    )
    assert sorted_rows(quarantine_df.drop("file_id")) == invalid_rows
    assert [row[1:4] for row in sorted_rows(export.ledger())] == [
        (7, len(valid_rows), len(invalid_rows)),
        (1, 0, 0),
    ]


def test_csv_round_trips_edge_case_ids_and_numbers(spark, tmp_path):
    whitespace_ids = [" a", "a ", " ", "\ta", "a\rb", "a\r", "a\nb"]
    escaped_ids = ["a,b", '"', '""', 'a"b', "\\", '\\"']
    ids = [*whitespace_ids, *escaped_ids, "#a", "\ufeffa", "id", "x" * 50_000, None]
    numbers = [0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, math.inf, None] * 3
    df = create_small_dataframe(
        spark, zip(ids, numbers, strict=True), {"id": "string", "number": "double"}
    )
    assert sorted_rows(write_csv(df, str(tmp_path))) == sorted_rows(df)
    assert sorted_rows(
        read_table(spark, str(tmp_path), {"number": "double", "id": "string"})
    ) == sorted_rows(df.select("number", "id"))


def test_csv_parses_numeric_formats_from_other_tools(spark, tmp_path):
    (tmp_path / "table.csv").write_bytes(
        b"id,year,qty\r\n1,2021.0,inf\r\n2,NA,-inf\r\n3,,N/A\r\n4,7,nan\r\n"
    )
    df = read_table(
        spark,
        str(tmp_path / "table.csv"),
        {"id": "bigint", "year": "int", "qty": "double"},
    )
    *rows, last_row = sorted_rows(df)
    assert rows == [
        (1, 2021, math.inf),
        (2, None, -math.inf),
        (3, None, None),
    ] and math.isnan(last_row[2])


@pytest.mark.parametrize("year", ["2021.5", "last"])
def test_csv_rejects_invalid_integers(spark, tmp_path, year):
    (tmp_path / "table.csv").write_text(f"year\n{year}\n")
    with pytest.raises(PySparkException, match=f"cannot read {year} as int"):
        read_table(spark, str(tmp_path / "table.csv"), {"year": "int"}).collect()


def test_schema_error_names_missing_or_non_numeric_column(spark, tmp_path):
    df = create_small_dataframe(spark, [(1, "x")], KEY_VALUE_SCHEMA)
    write_csv(df, str(tmp_path))
    with pytest.raises(SchemaError, match="price"):
        read_table(spark, str(tmp_path), {"key": "int", "price": "double"})
    with pytest.raises(SchemaError, match="value.*not numeric"):
        conform_to_schema(df, {"value": "double"}, "pairs")


def test_timestamps_are_cast_to_dates_in_utc(spark):
    midnight_df = spark.sql("SELECT TIMESTAMP '2024-01-01 00:00:00 UTC' AS shipped")
    assert (
        str(
            conform_to_schema(midnight_df, {"shipped": "date"}, "lines").first().shipped
        )
        == "2024-01-01"
    )


@pytest.mark.parametrize("write", [write_parquet, write_csv])
@pytest.mark.parametrize("name", ["notes.txt", "partners.csv", "p"])
def test_write_refuses_to_overwrite_non_table_paths(spark, tmp_path, name, write):
    (tmp_path / name).write_text("keep me")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(path))
    assert (tmp_path / name).read_text() == "keep me"


@pytest.mark.parametrize("write", [write_parquet, write_csv])
def test_overwrite_retains_old_files_and_readers_ignore_failed_writes(
    spark, tmp_path, write
):
    def read_current_rows():
        return sorted_rows(read_table(spark, str(tmp_path), {"id": "bigint"}))

    def get_file_names_and_mtimes():
        return {(path.name, mtime) for path, mtime in file_mtimes(tmp_path).items()}

    original_df = write(spark.range(2), str(tmp_path))
    original_mtimes_by_path = file_mtimes(tmp_path)
    original_files = get_file_names_and_mtimes()
    with pytest.raises(PySparkException, match="stopped for the test"):
        write(
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('stopped for the test')) AS id"
            ),
            str(tmp_path),
        )
    assert read_current_rows() == [(0,), (1,)]
    write(spark.range(5, 6), str(tmp_path))
    assert (
        read_current_rows() == [(5,)] and original_files <= get_file_names_and_mtimes()
    )
    if write is write_parquet:
        assert (
            sorted_rows(original_df) == [(0,), (1,)]
            and original_mtimes_by_path.items() <= file_mtimes(tmp_path).items()
        )


@pytest.mark.parametrize("rows", [3, 0])
def test_external_csv_readers_see_only_current_rows(spark, tmp_path, rows):
    for row_count in (50, rows):
        write_csv(spark.range(row_count), str(tmp_path))
    expected = [(row_id,) for row_id in range(rows)]
    for recursive in (False, True):
        csv_df = spark.read.csv(
            str(tmp_path), "id bigint", header=True, recursiveFileLookup=recursive
        )
        assert sorted_rows(csv_df) == expected
    assert (
        sorted(
            duckdb.sql(f"FROM read_csv('{tmp_path}/*.csv', header = true)").fetchall()
        )
        == expected
    )
