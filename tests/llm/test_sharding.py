"""Tests that shards are balanced, ordered and complete."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stormledger.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    CLASHING_NAMES,
    EDGE_CASE_DOCUMENTS,
    table,
    get_preserved_columns,
    with_clashing_columns,
)


def collect_in_slot_order(sharded_df) -> list:
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    next_slot = Counter()
    for row in rows:
        assert row.slot == next_slot[row.shard]
        next_slot[row.shard] += 1
    return rows


def test_splits_hot_key_across_shards_and_keeps_small_groups_together(spark):
    def build_sharded_df(num_partitions):
        df = spark.range(30_000, numPartitions=num_partitions).selectExpr(
            "id AS doc_id",
            "IF(id % 3 = 0, 2000, id % 5000) AS key",
            "1 + id % 7 * (id % 500) AS size",
        )
        return assign_shards(df, F.col("key"), F.col("size"), shards=16)

    rows = collect_in_slot_order(build_sharded_df(2))
    assert sorted(row.doc_id for row in rows) == list(range(30_000))
    assert [row.key for row in rows] == sorted(row.key for row in rows)
    shard_sizes = Counter()
    shards_by_key = defaultdict(set)
    for row in rows:
        shard_sizes[row.shard] += row.size
        shards_by_key[row.key].add(row.shard)
    assert [shard_sizes[n] for n in range(16)] == pytest.approx(
        [shard_sizes.total() / 16] * 16, rel=0.01
    )
    assert [key for key, shards in shards_by_key.items() if len(shards) > 1] == [2000]
    repartitioned_df = build_sharded_df(7)
    assert collect_in_slot_order(repartitioned_df) == rows
    assert (
        "Python" not in repartitioned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_edge_case_documents_are_sharded_by_text_and_written(spark, tmp_path):
    documents_df = with_clashing_columns(table(spark, EDGE_CASE_DOCUMENTS))
    sharded_df = assign_shards(
        documents_df, F.col("text"), F.length("text") % 100, shards=3
    )
    assert get_preserved_columns(sharded_df) == set(CLASHING_NAMES) - {"shard", "slot"}
    write_shards(sharded_df, str(tmp_path / "shards"))
    rows = collect_in_slot_order(spark.read.parquet(str(tmp_path / "shards")))
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        EDGE_CASE_DOCUMENTS
    )
    assert [row.text for row in rows] == [
        None,
        None,
        *sorted(row.text for row in rows[2:]),
    ]
    assert {row.shard for row in rows} == {0, 1, 2}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "same")] * 5])
def test_handles_unsplittable_tables(spark, rows):
    sharded_df = assign_shards(table(spark, rows), F.col("text"), F.length("text"))
    assert [row.slot for row in collect_in_slot_order(sharded_df)] == list(
        range(len(rows))
    )
