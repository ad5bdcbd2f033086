"""Streaming jobs for raw sales exports, restated figures and monthly aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, count, expr, lit

from shopstrata.functions.months import (
    PRODUCT_YEAR_KEYS,
    SHOP_YEAR_KEYS,
    SLOT_MASK,
    add_month_slots,
    array_over_slots,
)
from shopstrata.functions.scalars import finite_or_zero
from shopstrata.operators.joins import build_key_filter
from shopstrata.operators.sales import filter_dated_sales, explode_monthly_series
from shopstrata.operators.updates import keyed, latest_updates, unkeyed
from shopstrata.plans.sales import get_update_quarantine_table
from shopstrata.runtime import checkpoint, map_concurrently, run_concurrently
from shopstrata.schema import SALES_KEY, SHOP_ID, sales_schema, updates_schema
from shopstrata.sources.exports import EXPORT_SCHEMA, SCAN_SCHEMA, Export, scan_files
from shopstrata.sources.keyed_table import KeyedTable
from shopstrata.streaming.jobs import (
    FILES_PER_BATCH,
    Sink,
    StreamJob,
    landing_stream_reader,
)


class ExportIngest(StreamJob):
    """Ingests each CSV export once as it lands and records per-file totals in a ledger."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, SCAN_SCHEMA)

        def make_file_keyed_table(name: str, **columns: str) -> KeyedTable:
            return KeyedTable(
                spark, f"{folder}/{name}", {"file_id": "string", **columns}, ["file_id"]
            )

        count_columns = dict.fromkeys(
            ("skipped_lines", "loaded_lines", "quarantined_lines"), "bigint"
        )
        self.sales = make_file_keyed_table("sales", **EXPORT_SCHEMA)
        self.quarantine = make_file_keyed_table(
            "quarantine", line_no="bigint", reason="string", line_text="string"
        )
        self.ledger = make_file_keyed_table(
            "ledger", **count_columns, sales_qty="double"
        )

    def source(
        self, landing_path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        return scan_files(
            landing_stream_reader(self.spark, files_per_batch), landing_path
        )

    def sinks(self, stream: DataFrame) -> dict[str, Sink]:
        return {"exports": Sink(stream, self._load)}

    def _load(self, lines: DataFrame, batch_id: int) -> None:
        export = Export.from_scan(lines)
        run_concurrently(
            self.spark,
            lambda: self.sales.append(export.sales(), batch_id),
            lambda: self.quarantine.append(export.quarantine(), batch_id),
            lambda: self.ledger.append(export.ledger(), batch_id),
        )


class LatestFigures(StreamJob):
    """Maintains the latest message and the number of ``versions`` for each shop, product and month.

    Uses no streaming state. Messages are deduplicated and stored by key, and each batch reads back only the messages
    of the affected shops.
    """

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "bigint"):
        super().__init__(spark, folder, updates_schema(id_type))
        schema = {
            **sales_schema(id_type),
            "update_id": "bigint",
            "received_at": "timestamp_ntz",
            "versions": "bigint",
        }
        self.figures = KeyedTable(spark, f"{folder}/figures", schema, SALES_KEY)
        self.messages = KeyedTable(
            spark, f"{folder}/messages", self.arriving, SALES_KEY
        )
        self.quarantine = get_update_quarantine_table(
            spark, f"{folder}/quarantine", id_type
        )

    def sinks(self, stream: DataFrame) -> dict[str, Sink]:
        return {"messages": Sink(stream.select(*self.arriving), self._take)}

    def _take(self, updates: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._restate(keyed(updates), batch_id),
            lambda: self.quarantine.upsert(unkeyed(updates).distinct()),
        )

    def _restate(self, updates: DataFrame, batch_id: int) -> None:
        """Recompute each key in the batch from its full message history, so replays are idempotent."""
        history = self.messages.read(
            build_key_filter(updates.select(SHOP_ID).distinct())
        )
        combined = updates.withColumn("arrives", lit(True)).unionByName(
            history.withColumn("arrives", lit(False))
        )
        messages = combined.groupBy(*self.arriving).agg(
            bool_or("arrives").alias("arrives"), bool_and("arrives").alias("is_new")
        )
        figures = latest_updates(
            messages,
            count("*").alias("versions"),
            bool_or("arrives").alias("is_touched"),
        )
        run_concurrently(
            self.spark,
            lambda: self.figures.upsert(figures.filter("is_touched")),
            lambda: self.messages.append(messages.filter("is_new"), batch_id),
        )


class MonthlySales(StreamJob):
    """Maintains each shop's monthly sales quantity and exact distinct product count.

    Months are never finalized, so their products must be retained indefinitely. Streaming state would need one entry
    per sales row; the ``seen`` table needs one per shop, year and product, and each batch reads only the affected part.
    """

    def __init__(self, spark: SparkSession, folder: str, id_type: str = "bigint"):
        super().__init__(spark, folder, sales_schema(id_type))
        key_schema = {SHOP_ID: id_type, "year": "int", "first_month": "int"}
        metrics_schema = {"quantities": "array<double>", "products": "array<bigint>"}
        self.series = KeyedTable(
            spark, f"{folder}/monthly", key_schema | metrics_schema, SHOP_YEAR_KEYS
        )
        self.seen = KeyedTable(
            spark,
            f"{folder}/seen",
            key_schema | {"product_id": id_type, "mask": "int"},
            PRODUCT_YEAR_KEYS,
        )

    def monthly(self) -> DataFrame:
        """Return ``monthly_sales_qty`` and ``monthly_unique_products`` for each observed shop and month."""
        return explode_monthly_series(self.series.read())

    def sinks(self, stream: DataFrame) -> dict[str, Sink]:
        return {"monthly": Sink(filter_dated_sales(stream), self._add)}

    def _add(self, sales: DataFrame, batch_id: int) -> None:
        year_filter, shop_filter = map_concurrently(
            self.spark,
            lambda key: build_key_filter(sales.select(key).distinct()),
            ["year", SHOP_ID],
        )

        def filter_affected(df: DataFrame) -> DataFrame:
            return shop_filter(year_filter(df))

        incoming = add_month_slots(sales).withColumn(
            "quantity", finite_or_zero(col("sales_qty"))
        )
        deltas = checkpoint(
            incoming.unionByName(
                self.seen.read(filter_affected), allowMissingColumns=True
            )
            .groupBy(*PRODUCT_YEAR_KEYS)
            .agg(
                array_over_slots(
                    "sum(quantity) FILTER (WHERE slot = {slot})", "quantities"
                ),
                expr(
                    f"{SLOT_MASK} & if(product_id IS NULL, 0, ~coalesce(bit_or(mask), 0)) AS mask"
                ),
            )
            .filter("mask IS NOT NULL")
        )
        totals = (
            deltas.select(
                "*", array_over_slots("bigint(getbit(mask, {slot}))", "products")
            )
            .unionByName(self.series.read(filter_affected), allowMissingColumns=True)
            .groupBy(*SHOP_YEAR_KEYS)
            .agg(
                array_over_slots("sum(quantities[{slot}])", "quantities"),
                array_over_slots("sum(products[{slot}])", "products"),
                expr("count(mask) > 0 AS is_changed"),
            )
        )
        # Commit the totals first. If the batch is then replayed, they are skipped and only the masks are written.
        self.series.upsert(totals.filter("is_changed"), batch=batch_id)
        self.seen.append(deltas.filter("mask != 0"), batch_id)
