"""Tests for operators that handle skewed keys and large sorts without overloading a single task."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, spark_partition_id

from shopstrata.operators import joins, quantiles
from shopstrata.operators.ordering import (
    top_n_per_group,
    with_position,
    with_running_totals,
)
from shopstrata.operators.quantiles import SMALL_GROUP_THRESHOLD, exact_quantiles
from shopstrata.runtime import collect_bounded, get_shared_folder
from tests.comparing import (
    assert_same_table,
    with_read_counter,
    physical_plan,
    sorted_rows,
)


@pytest.fixture
def facts(spark):
    return spark.range(0, 9000, 1, 16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "1 AS amount"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(0, 5000, 2).selectExpr("int(id) AS key", "'name ' || id AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_falls_back_to_salting_above_broadcast_threshold(
    facts, lookup, monkeypatch, how
):
    assert "Broadcast" in physical_plan(joins.lookup_join(facts, lookup, ["key"], how))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    salted_df = joins.lookup_join(facts, lookup, ["key"], how)
    assert "Broadcast" not in physical_plan(salted_df)
    assert_same_table(salted_df, facts.join(lookup, "key", how))


def test_hot_key_detection_with_keyed_like_avoids_extra_fact_scan(
    spark, facts, lookup, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    tracked_df, rows_read = with_read_counter(facts)
    joined_df = joins.lookup_join(tracked_df, lookup, ["key"], "left", keyed_like=facts)
    assert rows_read.value == 0
    assert (
        sorted_rows(joined_df) == sorted_rows(facts.join(lookup, "key", "left"))
        and rows_read.value == 9000
    )


def test_salting_distributes_identical_rows_across_partitions(
    spark, facts, lookup, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        partition_sizes = (
            joins.lookup_join(facts, lookup, ["key"], "left")
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(size for _, size in partition_sizes) < 3000


def test_positions_and_running_totals_span_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        df = spark.range(2000).selectExpr(
            "if(id < 700, 0, id % 5) AS key",
            "id * 7919 % 2000 AS place",
            "id % 3 AS amount",
        )
        order_cols = ["key", "place"]
        numbered = (
            with_position(df, order_cols, "position")
            .toArrow()
            .to_pandas()
            .sort_values(order_cols)
        )
        totals = (
            with_running_totals(df, ["key"], "place", ["amount"])
            .toArrow()
            .to_pandas()
            .sort_values(order_cols)
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert numbered.position.tolist() == list(range(1, 2001))
    assert totals.amount_upto.equals(totals.groupby("key").amount.cumsum())
    assert totals.amount_total.equals(totals.groupby("key").amount.transform("sum"))


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group(spark, count):
    top_df = top_n_per_group(
        spark.range(5000).withColumn("key", col("id") % 2),
        ["key"],
        ["id"],
        count,
        "rank",
    )
    assert sorted_rows(top_df) == [(i, i % 2, i // 2 + 1) for i in range(2 * count)]
    assert count > 1000 or "Partial" in physical_plan(top_df)


def test_quantiles_are_exact_across_group_sizes_and_distributions(spark):
    rng = np.random.default_rng(0)
    groups = [
        np.array([4.0]),
        np.array([1.0, 2.0]),
        rng.normal(size=4999),
        rng.normal(size=5000),
        rng.normal(size=SMALL_GROUP_THRESHOLD - 1),
        rng.normal(size=SMALL_GROUP_THRESHOLD),
        rng.standard_cauchy(150_002),
        np.arange(70_000.0),
        np.repeat([0.0, 1.0], 10_000),
        np.concatenate([np.zeros(20_000), rng.normal(size=30_001)]),
    ]
    table = pa.table(
        {
            "key": np.repeat(range(len(groups)), list(map(len, groups))),
            "value": np.concatenate(groups),
        }
    )
    probabilities = {
        "least": 0.0,
        "q1": 0.25,
        "median": 0.5,
        "p99": 0.99,
        "greatest": 1.0,
    }
    actual = sorted_rows(
        exact_quantiles(
            spark.createDataFrame(table), ["key"], ["value"], probabilities
        ).drop("place")
    )
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())))
        for key, values in enumerate(groups)
    ]
    assert actual == [pytest.approx(row, rel=1e-12) for row in expected]


def test_exact_quantiles_raises_when_quantile_is_outside_bracket(spark, monkeypatch):
    monkeypatch.setattr(quantiles, "BRACKET_MARGIN", -0.1)
    with pytest.raises(SparkRuntimeException, match="outside its bracket"):
        exact_quantiles(spark.range(10_000), [], ["id"], quantiles.MEDIAN).collect()


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_shared_folder_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)
    yarn_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(yarn_session)
