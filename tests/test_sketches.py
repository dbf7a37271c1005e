"""Test that approximate profiles stay within their error bounds relative to exact counts."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from stormledger.operators import sketches
from stormledger.plans import exploring
from stormledger.plans.events_sql import is_blank, union
from stormledger.schemas import SOURCE_COLUMNS
from tests.support import multiset, event, collect_multiset, run_sql, write_tables


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_percentiles(result_df, amounts_by_type: dict) -> None:
    rows = result_df.collect()
    assert multiset(*((r.event_type, r.percentile) for r in rows)) == multiset(
        *(
            (event_type, percentile)
            for event_type in amounts_by_type
            for percentile in (50, 90, 99)
        )
    )
    for row in rows:
        amounts = sorted(amounts_by_type[row.event_type])
        min_rank = bisect_left(amounts, row.impact_usd) + 1
        max_rank = bisect_right(amounts, row.impact_usd)
        tolerance = len(amounts) / 1000 + 1
        assert row.event_count == len(amounts)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(amounts) * row.percentile / 100
            <= max_rank + tolerance
        )


def assert_heavy_hitters(result_df, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    rows = result_df.collect()
    narratives = {row.narrative for row in rows}
    assert len(narratives) == len(rows)
    assert {
        text for text, count in exact_counts.items() if count >= total / 200
    } <= narratives
    for text, estimate, narrative_rows in rows:
        assert narrative_rows == total
        assert exact_counts[text] >= total / 400
        assert abs(estimate - exact_counts[text]) <= total / 400


def test_estimates_cardinality_per_year_and_overall(spark, data_dir):
    count_sql = "SELECT source_year, '@', count(@), count(DISTINCT @) FROM storm_events"
    exact = run_sql(
        union(f"{count_sql} GROUP BY ROLLUP (source_year)", SOURCE_COLUMNS), data_dir
    )
    estimates = exploring.approx_column_cardinality(spark, data_dir).collect()
    actual = {row[:2]: row[2:] for row in estimates}
    assert len(actual) == exact.num_rows
    for year, column, non_null, distinct in zip(*exact.to_pydict().values()):
        assert actual[year, column][0] == non_null
        assert abs(actual[year, column][1] - distinct) <= (
            max(2, 0.05 * distinct) if non_null else 0
        )


def test_sketches_new_year_incrementally_without_historical_rows(spark, tmp_path):
    target = str(tmp_path / "sketches")
    write_tables(tmp_path, storm_events=[event("1"), event("2")])
    exploring.approx_column_cardinality(spark, str(tmp_path), target)
    write_tables(tmp_path, storm_events=[event(n, source_year=2025) for n in "234"])
    estimates_df = exploring.approx_column_cardinality(
        spark, str(tmp_path), target, since_year=2025
    )
    assert collect_multiset(
        estimates_df.filter("column_name = 'event_id'").drop("column_name")
    ) == multiset((2024, 2, 2), (2025, 3, 3), (None, 5, 4))


def test_percentiles_beyond_sketch_capacity_and_double_precision(spark):
    base = Decimal("9000000000000000.01")
    facts_df = spark.range(300_000).selectExpr(
        "'Hail' AS event_type",
        f"CAST({base} + id * 7 AS decimal(18,2)) AS financial_impact_usd",
    )
    amounts = [base + n * 7 for n in range(300_000)]
    assert_percentiles(sketches.impact_percentiles(facts_df), {"Hail": amounts})


def test_frequent_narratives(spark, data_dir):
    exact_counts = run_sql(
        f"""SELECT event_narrative, count(*) FROM storm_events
            WHERE NOT {is_blank("event_narrative")} GROUP BY ALL""",
        data_dir,
    )
    result_df = exploring.approx_frequent_narratives(spark, data_dir)
    assert_heavy_hitters(result_df, dict(zip(*exact_counts.to_pydict().values())))


@pytest.mark.parametrize("tasks", [1, 100])
def test_finds_heavy_hitters_at_threshold_in_high_cardinality_data(spark, tasks):
    narrative_expr = """CASE WHEN id % 200 = 0 THEN 'spread thinly' WHEN id < 1006 THEN 'all at the start'
                   WHEN id % 401 = 0 THEN 'too rare' WHEN id % 3 = 0 THEN 'hot'
                   ELSE string(id) END AS event_narrative"""
    df = spark.range(0, 200_000, numPartitions=tasks).selectExpr(narrative_expr)
    assert_heavy_hitters(sketches.find_frequent_narratives(df), collect_multiset(df))


def test_blank_narratives_return_no_rows(spark):
    blank_df = spark.createDataFrame([(None,), (" ",)], "event_narrative string")
    assert sketches.find_frequent_narratives(blank_df).collect() == []
