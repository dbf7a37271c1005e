"""Tests comparing the Voronoi join with brute-force inner product search."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from stormledger.llm import search
from stormledger.llm.search import quantize, top_inner_products
from tests.llm.support import table, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"
SMALL_TILES = {"pivots": 24, "queries_per_tile": 16, "candidates_per_tile": 50}


def brute_force_neighbors(rows, every: int, k: int) -> Counter:
    expected = Counter()
    for query_index, (query_id, query) in enumerate(rows):
        candidates = (
            row
            for i, row in enumerate(rows)
            if i != query_index and query_id % every == 0
        )
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        expected.update(
            (query_id, rank, hit[1], -hit[0]) for rank, hit in enumerate(scored[:k], 1)
        )
    return expected


def search_all(vectors_df, every: int, k: int = 5, **options) -> Counter:
    neighbors_df = top_inner_products(
        vectors_df, F.col("vec_id") % every == 0, k, **options
    )
    return Counter(map(tuple, neighbors_df.collect()))


def test_clustered_search_is_exact_and_prunes_routes(spark, monkeypatch):
    rng = np.random.default_rng(0)
    plans = []
    original_plan = search._plan
    monkeypatch.setattr(
        search, "_plan", lambda *args: plans.append(original_plan(*args)) or plans[0]
    )
    points = 1000 * np.eye(8, dtype=int)[rng.integers(8, size=600)]
    points += rng.integers(30, size=(600, 8))
    rows = list(enumerate(points.tolist()))
    assert search_all(
        table(spark, rows, VECTOR_SCHEMA), 5, **SMALL_TILES
    ) == brute_force_neighbors(rows, 5, 5)
    groups, routes = plans[0]
    assert len(routes) < 0.5 * len(groups["group"].unique()) * len(
        routes["cell"].unique()
    )


@pytest.mark.parametrize("width, spread", [(2, 4), (3, 1000), (16, 10**8)])
def test_handles_mixed_norms_ties_and_heavily_duplicated_vector(spark, width, spread):
    points = np.random.default_rng(width).integers(-spread, spread, (450, width))
    points[::3], points[10] = points[0], 0
    rows = list(enumerate(points.tolist(), -20))
    assert search_all(
        table(spark, rows, VECTOR_SCHEMA), 5, **SMALL_TILES
    ) == brute_force_neighbors(rows, 5, 5)


def test_deduplicates_queries_and_caps_duplicate_candidates(spark, monkeypatch):
    plan_inputs, original_plan = [], search._plan
    monkeypatch.setattr(
        search,
        "_plan",
        lambda *args: plan_inputs.append(args[1]) or original_plan(*args),
    )
    rows = [
        (vec_id // 2, [7, 7] if vec_id % 3 else [9, vec_id % 2])
        for vec_id in range(600)
    ]
    assert search_all(
        table(spark, rows, VECTOR_SCHEMA), 2, **SMALL_TILES
    ) == brute_force_neighbors(rows, 2, 5)
    assert (plan_inputs[0].queries.sum(), plan_inputs[0].candidates.sum()) == (3, 3 * 6)


def test_rows_with_duplicate_ids_can_match_each_other(spark):
    points = np.random.default_rng(1).integers(-2, 3, (120, 2)).tolist()
    rows = [(i % 3, point) for i, point in enumerate(points)]
    assert search_all(
        table(spark, rows, VECTOR_SCHEMA), 2, **SMALL_TILES
    ) == brute_force_neighbors(rows, 2, 5)


def test_handles_edge_case_vectors(spark):
    valid_rows = [(0, [0.5, -0.001]), (0, [0.5, -0.001]), (1, [0.25]), (2, [])]
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
        [1e30, 1.0],
        [1e9, 0.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 1.0])]
    vectors_df = with_clashing_columns(
        table(spark, rows, "vec_id long, vector array<float>")
    )
    quantized_rows = [(0, [128, -1]), (0, [128, -1]), (1, [64]), (2, [])]
    neighbors = search_all(
        vectors_df.withColumn("vector", quantize(F.col("vector"))), 2
    )
    assert neighbors == brute_force_neighbors(quantized_rows, 2, 5)


def test_queries_can_be_excluded_from_candidates(spark):
    vectors_df = table(spark, [(0, [9]), (2, [8]), (3, [1])], VECTOR_SCHEMA)
    neighbors = search_all(vectors_df, 2, is_candidate=F.col("vec_id") == 3)
    assert neighbors == Counter([(0, 1, 3, 9), (2, 1, 3, 8)])


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(1, [1]), (3, [2])]])
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    assert not search_all(table(spark, rows, VECTOR_SCHEMA), 2)
