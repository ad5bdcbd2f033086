from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import create_map, lit, udf

from shopstrata.llm import sharding
from shopstrata.llm.draws import told_apart
from shopstrata.llm.sharding import ShardShuffle
from tests.comparing import with_read_counter
from tests.llm.corpora import (
    row_multiset,
    documents,
    edge_case_rows,
    make_prose,
    with_conflicting_columns,
)

ROWS = [
    *edge_case_rows(),
    *((doc_id, make_prose(doc_id, 20)) for doc_id in range(600)),
    *[(7, "the same row")] * 303,
]
SHUFFLE = ShardShuffle(shards=7, bucket_bytes=50_000)


def test_writes_each_row_once_to_balanced_shards_in_slot_order(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, ROWS)).withColumn(
        "tags", create_map(lit("a"), lit(1))
    )
    stored = SHUFFLE.write(docs, str(tmp_path / "shards"))
    assert row_multiset(stored.drop("shard", "slot", "tags")) == row_multiset(
        docs.drop("shard", "slot", "tags")
    )
    counts = []
    for shard in range(7):
        slots_per_file = [
            pq.read_table(path)["slot"].to_pylist()
            for path in tmp_path.glob(f"shards/shard={shard}/*.parquet")
        ]
        slots = sorted(slot for file_slots in slots_per_file for slot in file_slots)
        assert all(
            file_slots == sorted(file_slots) for file_slots in slots_per_file
        ) and slots == list(range(len(slots)))
        counts.append(len(slots))
    assert max(counts) - min(counts) == 1


def test_order_is_random_and_depends_only_on_seed(spark):
    docs = documents(spark, ROWS)
    baseline = SHUFFLE.assign(docs).toArrow()
    assert (
        row_multiset(baseline)
        == row_multiset(SHUFFLE.assign(docs.repartition(5)))
        != row_multiset(ShardShuffle(7, 1, 50_000).assign(docs))
    )
    order = baseline.sort_by([("shard", "ascending"), ("slot", "ascending")])[
        "doc_id"
    ].to_pylist()
    ids = [doc_id for doc_id in order if doc_id in range(8, 600)]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.15
    assert 110 < order[: len(order) // 2].count(7) < 190


def test_fisher_yates_permutations_are_uniform():
    rng, counts = np.random.default_rng(0), Counter()
    for _ in range(12_000):
        items = np.arange(3)
        sharding._fisher_yates(items, rng)
        counts[tuple(items)] += 1
    assert set(counts) == set(permutations(range(3))) and all(
        1870 < count < 2130 for count in counts.values()
    )


def test_duplicate_rows_get_distinct_random_keys(spark):
    df = spark.range(10_000).selectExpr(
        "greatest(id, 9000) AS value", "greatest(id, 9000) AS draw"
    )
    rekeyed = told_apart(df).toArrow()
    assert (
        row_multiset(rekeyed.select(["value"])) == row_multiset(df.select("value"))
        and len(rekeyed["draw"].unique()) == 10_000
    )


@pytest.mark.parametrize("rows", [0, 2])
def test_fewer_rows_than_shards(spark, tmp_path, rows):
    stored = SHUFFLE.write(
        documents(spark, ROWS[:rows]), str(tmp_path / "shards")
    ).collect()
    assert (
        [row.slot for row in stored]
        == [0] * rows
        == [0] * len({row.shard for row in stored})
    )


def test_input_is_read_twice(spark):
    df, read_counter = with_read_counter(spark.range(0, 300, 1, 3))
    assert (
        len(ShardShuffle(3).assign(df).collect()) == 300
        and read_counter.value == 2 * 300
    )


def test_raises_if_input_changes_after_counting(spark, tmp_path):
    @udf("boolean")
    def is_visible(row_id):
        return row_id < 100 or (tmp_path / "delivered").exists()

    assigned = ShardShuffle(2).assign(
        spark.range(0, 200, 1, 2).filter(is_visible("id"))
    )
    (tmp_path / "delivered").touch()
    with pytest.raises(PythonException, match="changed after they were counted"):
        assigned.collect()
