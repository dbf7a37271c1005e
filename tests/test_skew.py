"""Test that the code paths for large or skewed data match the results of the standard ones."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from stormledger.operators import components, joins, versions
from stormledger.session import settings
from tests.support import collect_multiset


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower every size threshold to force the large-data code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 3)
    monkeypatch.setattr(components, "EDGES_PER_TASK", 16)
    monkeypatch.setattr(versions, "BLOOM_FILTER_WORDS", 4)
    monkeypatch.setattr("stormledger.layers.warehouse._FEW_TASKS", 0)
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 20 END AS key"
    skewed_df = spark.range(0, 600, numPartitions=6).selectExpr(key_expr, "id")
    lookup_df = spark.range(0, 30, 2).selectExpr("id AS key", "-id AS found")
    assert collect_multiset(
        joins.salted_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_multiset(skewed_df.join(lookup_df, "key", how))


def test_join_distributes_duplicate_rows_across_partitions(spark, as_if_huge):
    skewed_df = spark.range(0, 3200, numPartitions=32).selectExpr("id DIV 5000 AS key")
    joined_df = joins.Lookup.of(spark.range(9).toDF("key")).join_to(skewed_df, ["key"])
    rows_per_partition = collect_multiset(joined_df.select(F.spark_partition_id()))
    assert sum(rows_per_partition.values()) == 3200
    assert max(rows_per_partition.values()) <= 3200 / 3


def make_edges(shape: str) -> list[tuple[int, int]]:
    rng = random.Random(1)
    shuffled = rng.sample(range(1000), 1000)
    return {
        "empty": [],
        "chain": [(n, n + 1) for n in range(1000)],
        "shuffled chain": list(zip(shuffled, shuffled[1:])),
        "hubs": [(0, n) for n in range(1, 400)] + [(n, 999) for n in range(500, 999)],
        "random": [(rng.randrange(900), rng.randrange(900)) for _ in range(600)] * 2,
    }[shape]


@pytest.mark.parametrize(
    "shape", ["empty", "chain", "shuffled chain", "hubs", "random"]
)
def test_connected_components_match_set_union_reference(spark, as_if_huge, shape):
    edges, expected = make_edges(shape), {}
    for a, b in edges:
        if a != b:
            merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
            expected.update(dict.fromkeys(merged, merged))

    labels_df = components.connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    actual = defaultdict(list)
    for node, component in labels_df.collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(expected.values()))
    )
    assert all(component in members for component, members in actual.items())
