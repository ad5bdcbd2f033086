"""Ingest sales exports and upsert restated figures into the stored sales table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shopstrata.operators.sales import FIRST_ROW_FLAG, flag_first_row_per_key
from shopstrata.operators.updates import never_updated, superseding, unkeyed
from shopstrata.runtime import run_concurrently
from shopstrata.schema import SALES_KEY, sales_schema, updates_schema
from shopstrata.sources.exports import Export
from shopstrata.sources.keyed_table import KeyedTable
from shopstrata.sources.tables import write_parquet


def ingest_export(
    export: Export, sales_path: str, quarantine_path: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the typed sales table and the quarantine table of invalid lines, and return both as written."""
    sales, quarantine = run_concurrently(
        export.lines.sparkSession,
        lambda: write_parquet(export.sales(), sales_path),
        lambda: write_parquet(export.quarantine(), quarantine_path),
    )
    return sales, quarantine


def get_update_quarantine_table(
    spark: SparkSession, path: str, id_type: str = "bigint"
) -> KeyedTable:
    """Return the quarantine table for updates with a null key column, deduplicated by ``update_id``."""
    return KeyedTable(spark, path, updates_schema(id_type), ["update_id"])


class SalesStore:
    """Sales table that records the ``update_id`` and ``received_at`` of the update behind each restated figure.

    Tracking this per key makes merges idempotent and independent of batch size and order.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint"):
        schema = {
            **sales_schema(id_type),
            "update_id": "bigint",
            "received_at": "timestamp_ntz",
        }
        self.table = KeyedTable(spark, f"{path}/sales", schema, SALES_KEY)
        self.quarantine = get_update_quarantine_table(
            spark, f"{path}/quarantine", id_type
        )

    def load(self, sales: DataFrame) -> None:
        """Overwrite the table with a full load of ``sales``."""
        self.table.replace(never_updated(sales))

    def merge(self, updates: DataFrame) -> None:
        """Upsert only the updates that supersede the stored state. The previous version stays readable throughout."""
        run_concurrently(
            self.table.spark,
            lambda: self.table.upsert(self._winners(updates)),
            lambda: self.quarantine.upsert(unkeyed(updates).distinct()),
        )

    def _winners(self, updates: DataFrame) -> DataFrame:
        return superseding(updates, self.table.read())


class FlaggedSalesStore(SalesStore):
    """Sales store that also persists ``FIRST_ROW_FLAG``, for jobs that repeatedly rebuild the monthly series."""

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint"):
        super().__init__(spark, path, id_type)
        self.table = replace(
            self.table, schema={**self.table.schema, FIRST_ROW_FLAG: "boolean"}
        )

    def load(self, sales: DataFrame) -> None:
        self.table.replace(flag_first_row_per_key(never_updated(sales)), in_ranges=True)

    def _winners(self, updates: DataFrame) -> DataFrame:
        return super()._winners(updates).withColumn(FIRST_ROW_FLAG, lit(True))
