"""Tests for cleaning and fact building on a few events with hand-computed expected results."""

from datetime import datetime
from functools import reduce

import pytest

from stormledger import RiskWeights, to_gold, to_silver
from stormledger.operators import checks, cleaning, facts, reports
from stormledger.operators.checks import Assertions
from stormledger.operators.columns import union_all
from stormledger.operators.dimensions import (
    build_event_type_dimension,
    build_state_dimension,
)
from stormledger.schemas import GOLD_TYPES, SILVER_TYPES
from tests.support import multiset, event, make_df, collect_multiset

TORNADO = event(
    "1",
    event_type="Tornado",
    injuries_direct="2",
    injuries_indirect="1",
    deaths_direct="1",
    damage_property="1.50M",
    damage_crops="25.00K",
    begin_lat="31.5",
)
EVENTS = [
    TORNADO,
    TORNADO,
    event(
        "2",
        state="FLORIDA",
        event_type="Flood",
        deaths_direct="3000",
        damage_property="7.00B",
    ),
    event("9993", state="ALABAMA", begin_date_time="10-MAR-24 02:30:00"),
    event("4", state="GULF OF MEXICO"),
    event("5", state="DISTRICT OF COLUMBIA"),
    event("6", state="Texas"),
    event(
        "7",
        begin_date_time="30-FEB-24 00:00:00",
        deaths_direct="1",
        damage_property="abcK",
    ),
]


@pytest.fixture(scope="module")
def raw(spark):
    return make_df(spark, EVENTS)


@pytest.fixture(scope="module")
def silver(raw):
    return to_silver(raw)


@pytest.fixture(scope="module")
def gold(silver):
    return to_gold(silver)


def apply(rows, step):
    return step(rows)


def test_layers_match_declared_schemas(raw, silver, gold):
    assert len(cleaning.keep_core_columns(raw).columns) == 24
    assert silver.dtypes == list(SILVER_TYPES.items())
    assert gold.dtypes == list(GOLD_TYPES.items())


def test_union_matches_columns_by_name_and_preserves_all_rows(raw, silver):
    combined_df = to_silver(union_all([raw, raw.select(sorted(raw.columns))]))
    assert collect_multiset(combined_df) == collect_multiset(silver) + collect_multiset(
        silver
    )
    assert silver.count() == len(EVENTS)


def test_chained_transforms_reproduce_silver_and_gold(raw, silver, gold):
    steps = [
        cleaning.keep_core_columns,
        cleaning.clean_counts,
        cleaning.clean_timestamps,
        cleaning.clean_coordinates,
        cleaning.clean_damage,
        cleaning.flag_test_events,
    ]
    cleaned_df = reduce(apply, steps, cleaning.clean_counts(raw, ["year"], "int"))
    assert collect_multiset(cleaned_df, *SILVER_TYPES) == collect_multiset(silver)

    steps = [
        facts.restrict_to_states,
        facts.fact_dimensions,
        facts.classify_state_type,
        facts.calendar_columns,
        facts.flag_hazards,
        facts.casualty_totals,
        facts.financial_impact,
        facts.risk_score,
    ]
    assert collect_multiset(
        reduce(apply, steps, cleaned_df), *GOLD_TYPES
    ) == collect_multiset(gold)


def test_computes_financial_impact_and_risk_score(gold):
    assert collect_multiset(
        gold, "event_id", "financial_impact_usd", "severity_risk_score"
    ) == multiset(
        ("1", 1_525_000, 2_825_000),
        ("1", 1_525_000, 2_825_000),
        ("2", 7_000_000_000, 10_000_000_000),
        ("9993", 0, 0),
        ("7", None, None),
    )


def test_facts_can_be_rescored_with_custom_weights(silver, gold):
    weights = RiskWeights(injury_usd=1, death_usd=10)
    rescored_df = facts.risk_score(gold, weights)
    assert collect_multiset(rescored_df) == collect_multiset(
        to_gold(silver, weights=weights)
    )
    assert rescored_df.filter("event_id = '1'").first().severity_risk_score == 1_525_013


def test_overflow_returns_null_without_raising(spark):
    max_bigint = str(2**63 - 1)
    records = [
        event("1", damage_property="9e15", damage_crops="9e15"),
        event("2", deaths_direct=max_bigint),
        event("3", deaths_direct=max_bigint, deaths_indirect="1"),
    ]
    gold = to_gold(to_silver(make_df(spark, records)))
    assert collect_multiset(
        gold, "deaths_total", "financial_impact_usd", "severity_risk_score"
    ) == multiset((0, None, None), (2**63 - 1, 0, None), (None, 0, None))


def test_all_scope_keeps_every_row_and_flags_only_marine_zones(silver):
    gold = to_gold(silver, scope="all")
    assert gold.count() == len(EVENTS)
    assert collect_multiset(
        gold.filter("state_type <> 'STATE'"), "event_id", "state_type"
    ) == multiset(("4", "MARINE"))
    with pytest.raises(ValueError):
        to_gold(silver, scope="land")


def test_whole_rounding_applies_to_damage_and_coordinates(raw):
    tornado = to_silver(raw, rounding="whole").filter("event_id = '1'").first()
    assert (tornado.damage_property_usd, tornado.begin_lat) == (2_000_000, 32.0)


def test_quality_report_fails_only_violated_assertions(silver, gold):
    report_df = checks.quality_report(
        {"silver": silver, "gold": gold}, checks.build_layer_assertions()
    )
    results = report_df.collect()
    assert len(results) == 23
    assert {tuple(row[:4]) for row in results if not row.passed} == {
        ("silver", "event_id", "unique", 1),
        ("gold", "event_id", "unique", 1),
        ("gold", "month", "not_null", 1),
        ("gold", "month_name", "not_null", 1),
        ("gold", "begin_datetime", "not_null", 1),
    }


def test_each_assertion_type_detects_violations_in_arbitrary_tables(spark):
    child_rows = [(1, "x"), (1, "y"), (2, "y"), (None, "ok")]
    child_df = spark.createDataFrame(child_rows, "id int, tag string")
    parent_df = spark.createDataFrame([(2,), (2,), (None,)], "id int")
    assertions = {
        "child": Assertions(["id"], ["id"], {"tag": ["ok"]}, {"id": "parent"}),
        "parent": Assertions(not_null=["id"]),
    }
    report_df = checks.quality_report(
        {"child": child_df, "parent": parent_df}, assertions
    )
    assert collect_multiset(report_df, "model", "check_name", "failures") == multiset(
        ("child", "not_null", 1),
        ("child", "unique", 1),
        ("child", "accepted_values", 2),
        ("child", "relationships", 2),
        ("parent", "not_null", 1),
    )


@pytest.mark.parametrize(
    "slicers, ids",
    [
        ({}, ["1", "1", "2", "9993", "7"]),
        ({"years": []}, []),
        ({"states": ["FLORIDA", "ALABAMA"], "is_test_event": False}, ["2"]),
        ({"event_types": ["Tornado"], "is_flood": None}, ["1", "1"]),
        ({"since": datetime(2024, 5, 7, 18, 42)}, ["1", "1", "2"]),
        ({"since": "2024-03-10 02:30:00", "before": "2024-05-07 18:42:00"}, ["9993"]),
    ],
)
def test_each_event_filter_is_optional(gold, slicers, ids):
    assert collect_multiset(
        reports.slice_events(gold, **slicers), "event_id"
    ) == multiset(*ids)


def test_state_event_matrix_fills_empty_cells_with_zero(gold):
    assert collect_multiset(
        reports.state_event_matrix(gold, ["Tornado", "Hail"])
    ) == multiset(("TEXAS", 2, 1), ("FLORIDA", 0, 0), ("ALABAMA", 0, 1))


def test_dimensions_cover_all_states_and_event_types(spark, gold):
    states_df = make_df(spark, [{"state": "GUAM", "state_abbr": "GU"}], "state_lookup")
    event_types_df = make_df(
        spark, [{"event_type": "Hail", "event_category": "Ice"}], "event_type_lookup"
    )
    assert collect_multiset(build_state_dimension(states_df), "state_abbr") == {
        None: 50
    }
    assert collect_multiset(
        build_event_type_dimension(gold, event_types_df)
    ) == multiset(("Hail", "Ice"), ("Tornado", "Other"), ("Flood", "Other"))
