"""Analyse scoring run history: assignments with a ``run_date`` and ``model_version`` that may contain duplicates."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit, max_by, when

from shopstrata.functions.scalars import cluster_label
from shopstrata.operators.agreement import agreement, closest_predecessors
from shopstrata.operators.joins import lookup_join, estimate_table_bytes
from shopstrata.runtime import collect_bounded, create_small_dataframe
from shopstrata.schema import LATENT, NOISE, SHOP_ID, STRATEGIES

# Upper bound: one run per day for the years 1 to 9999.
MAX_RUNS = date.max.toordinal()

RUN_PAIR_KEYS = ("run_date", "previous_run_date", "cluster_type")


def deduplicate_history(history: DataFrame, *columns: str) -> DataFrame:
    """Select ``shop_id, run_date`` and the given columns, dropping duplicate rows."""
    return history.select(SHOP_ID, "run_date", *columns).distinct()


def get_latest_run(history: DataFrame, *columns: str) -> DataFrame:
    """Return ``shop_id`` and the given columns for the latest run, dropping duplicate rows."""
    latest_run_date = history.select(F.max("run_date")).scalar()
    return (
        history.filter(col("run_date") == latest_run_date)
        .select(SHOP_ID, *columns)
        .distinct()
    )


def collect_run_dates(history: DataFrame) -> list[date]:
    return sorted(
        collect_bounded(history.select("run_date").distinct(), MAX_RUNS, "run dates")[
            "run_date"
        ].to_pylist()
    )


def _with_adjacent_runs(history: DataFrame) -> DataFrame:
    """Add ``previous_run_date`` and ``next_run_date``, based on all runs rather than only those containing the shop."""
    dates = collect_run_dates(history)
    rows = zip(dates, [None, *dates], [*dates[1:], None], strict=False)
    schema = {"run_date": "date", "previous_run_date": "date", "next_run_date": "date"}
    calendar = create_small_dataframe(history.sparkSession, rows, schema)
    return lookup_join(
        history, calendar, ["run_date"], size=estimate_table_bytes(len(dates), 3)
    )


def compute_run_transitions(history: DataFrame) -> DataFrame:
    """Count cluster transitions between consecutive runs for each strategy, keyed by ``RUN_PAIR_KEYS``.

    Each row is emitted twice: for the run pair it ends and for the pair it starts. Grouping by shop and run pair then
    replaces a full outer self-join and deduplicates in the same shuffle.
    """
    labels = ", ".join(STRATEGIES)
    null_labels = ", ".join("NULL" for _ in STRATEGIES)
    transition_columns = [
        f"{side}_{strategy}" for side in ("from", "to") for strategy in STRATEGIES
    ]
    run_pairs_expr = (
        f"stack(2, run_date, previous_run_date, {null_labels}, {labels}, next_run_date, run_date, {labels}, {null_labels})"
        f" AS (run_date, previous_run_date, {', '.join(transition_columns)})"
    )
    per_strategy = ", ".join(
        f"'{strategy}', from_{strategy}, to_{strategy}" for strategy in STRATEGIES
    )
    return (
        _with_adjacent_runs(history)
        .selectExpr(SHOP_ID, run_pairs_expr)
        .filter("run_date IS NOT NULL AND previous_run_date IS NOT NULL")
        .groupBy(SHOP_ID, "run_date", "previous_run_date")
        .agg(*(F.max(column).alias(column) for column in transition_columns))
        .selectExpr(
            "*",
            f"stack({len(STRATEGIES)}, {per_strategy}) AS (cluster_type, from_cluster, to_cluster)",
        )
        .groupBy(*RUN_PAIR_KEYS, "from_cluster", "to_cluster")
        .agg(count("*").alias("shops"))
    )


def compute_migration(history: DataFrame) -> DataFrame:
    """Compute shop migration between labels across consecutive runs. A shop missing from a run is ``ABSENT``."""
    label_exprs = (
        coalesce(cluster_label(col(f"{side}_cluster")), lit("ABSENT")).alias(
            f"{side}_label"
        )
        for side in ("from", "to")
    )
    share = col("shops") / F.sum("shops").over(
        Window.partitionBy(*RUN_PAIR_KEYS, "from_cluster")
    )
    return compute_run_transitions(history).select(
        *RUN_PAIR_KEYS, *label_exprs, "shops", share.alias("share_of_from")
    )


def stability(history: DataFrame) -> DataFrame:
    """Measure clustering agreement between consecutive runs for each strategy."""
    return agreement(compute_run_transitions(history), RUN_PAIR_KEYS)


def find_predecessors(history: DataFrame) -> DataFrame:
    """Find each cluster's closest match in the previous run. A shared predecessor indicates a split."""
    return (
        closest_predecessors(
            compute_run_transitions(history), ["run_date", "cluster_type"]
        )
        .filter(col("to_cluster") != NOISE)
        .withColumnsRenamed(
            {"to_cluster": "cluster", "from_cluster": "previous_cluster"}
        )
    )


def build_membership_intervals(history: DataFrame, strategy: str = LATENT) -> DataFrame:
    """Build SCD Type 2 intervals of consecutive runs in which a shop's model version and label are unchanged.

    ``valid_to`` is the next run's date (exclusive), or null for an interval that includes the latest run.
    """
    shop_window = Window.partitionBy(SHOP_ID).orderBy("run_date")
    match_columns = {
        "run_date": "previous_run_date",
        "model_version": "model_version",
        strategy: strategy,
    }
    continues_interval = lit(True)
    for lag_column, current_column in match_columns.items():
        continues_interval &= lag(lag_column).over(shop_window) == col(current_column)
    return (
        _with_adjacent_runs(history)
        .select(
            SHOP_ID,
            "run_date",
            "previous_run_date",
            "next_run_date",
            "model_version",
            strategy,
        )
        .distinct()
        .withColumn("starts", when(continues_interval, 0).otherwise(1))
        .withColumn("spell_no", F.sum("starts").over(shop_window).cast("int"))
        .groupBy(SHOP_ID, "spell_no", "model_version", strategy)
        .agg(
            F.min("run_date").alias("valid_from"),
            max_by("next_run_date", "run_date").alias("valid_to"),
            count("*").alias("runs"),
        )
    )
