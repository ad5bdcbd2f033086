"""Streaming jobs that update shop eligibility and features from new and restated sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shopstrata.functions.months import SHOP_YEAR_KEYS
from shopstrata.operators.eligibility import (
    DEFAULT_RULE,
    EligibilityRule,
    get_active_periods,
    detect_eligibility_changes,
    filter_new_periods,
)
from shopstrata.operators.joins import build_approx_key_filter, build_key_filter
from shopstrata.operators.sales import filter_dated_sales
from shopstrata.operators.updates import keyed, touched_shops
from shopstrata.plans.feature_store import FeatureStore
from shopstrata.plans.sales import FlaggedSalesStore
from shopstrata.runtime import checkpoint, run_concurrently
from shopstrata.schema import SHOP_ID, SHOP_MONTH, updates_schema
from shopstrata.sources.keyed_table import KeyedTable
from shopstrata.streaming.jobs import Sink, StreamJob


class EligibilityLog(StreamJob):
    """Logs when shops gain or lose eligibility, in the order in which messages were received.

    ``known`` stores the baseline months, and ``added`` stores when each additional month was first received. A late
    message can move that timestamp earlier, so the log is recomputed for every shop in a batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: EligibilityRule = DEFAULT_RULE,
        id_type: str = "bigint",
    ):
        super().__init__(spark, folder, updates_schema(id_type))
        self.rule = rule
        known_schema = {
            SHOP_ID: id_type,
            "year": "int",
            "first_month": "int",
            "mask": "int",
        }
        added_schema = {
            SHOP_ID: id_type,
            "year": "int",
            "month": "int",
            "received_at": "timestamp_ntz",
        }
        state_schema = {
            "eligible": "boolean",
            "total_active_months": "bigint",
            "active_years": "bigint",
        }
        changes_schema = {
            SHOP_ID: id_type,
            "change_no": "int",
            "received_at": "timestamp_ntz",
            **state_schema,
        }
        self.known = KeyedTable(spark, f"{folder}/known", known_schema, SHOP_YEAR_KEYS)
        self.added = KeyedTable(spark, f"{folder}/added", added_schema, SHOP_MONTH)
        self.changes = KeyedTable(spark, f"{folder}/changes", changes_schema, [SHOP_ID])

    def begin_with(self, sales: DataFrame) -> None:
        """Initialize the baseline months from ``sales``, unless the baseline table already exists."""
        if not self.known.exists():
            self.known.replace(get_active_periods(filter_dated_sales(sales)))

    def sinks(self, stream: DataFrame) -> dict[str, Sink]:
        return {"updates": Sink(keyed(stream).select(*self.added.schema), self._revise)}

    def _revise(self, updates: DataFrame, batch_id: int) -> None:
        shop_filter = build_key_filter(updates.select(SHOP_ID).distinct())
        baseline = self.known.read(shop_filter)
        new_periods = checkpoint(
            filter_new_periods(_earliest_arrival_per_shop_month(updates), baseline)
        )
        changes = detect_eligibility_changes(
            baseline,
            _earliest_arrival_per_shop_month(
                self.added.read(shop_filter).unionByName(new_periods)
            ),
            self.rule,
        )
        run_concurrently(
            self.spark,
            lambda: self.added.append(new_periods, batch_id),
            lambda: self.changes.upsert(
                changes, removed=new_periods.select(SHOP_ID).distinct()
            ),
        )


def _earliest_arrival_per_shop_month(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*SHOP_MONTH).agg(F.min("received_at").alias("received_at"))


class FeatureRefresh(StreamJob):
    """Merges each batch of messages into the stored sales and rebuilds features for the affected shops."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rule: EligibilityRule = DEFAULT_RULE,
        id_type: str = "bigint",
    ):
        super().__init__(spark, folder, updates_schema(id_type))
        self.sales = FlaggedSalesStore(spark, folder, id_type)
        self.features = FeatureStore(spark, f"{folder}/features", rule, id_type)

    def begin_with(self, sales: DataFrame) -> None:
        """Initialize the sales and feature tables, skipping any that already exist."""
        if not self.sales.table.exists():
            self.sales.load(sales)
        if not self.features.table.exists():
            self.features.rebuild(self.sales.table.read())

    def sinks(self, stream: DataFrame) -> dict[str, Sink]:
        return {"updates": Sink(stream, self._refresh)}

    def _refresh(self, updates: DataFrame, _: int) -> None:
        affected_shops = touched_shops(updates).select(
            col(SHOP_ID).cast(self.arriving[SHOP_ID])
        )
        _, shop_filter = run_concurrently(
            self.spark,
            lambda: self.sales.merge(updates),
            lambda: build_approx_key_filter(affected_shops),
        )
        self.features.refresh(shop_filter, self.sales.table.read(shop_filter))
