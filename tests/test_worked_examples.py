"""Test jobs on a few synthetic events against hand-computed results instead of reference SQL."""

from datetime import datetime

import pytest

from stormledger.plans import exploring, loading, preparing, quality, reporting
from tests.support import (
    multiset,
    to_csv_text,
    event,
    file_name,
    write_landing_file,
    collect_multiset,
    write_tables,
)


def make_storm_event(
    event_id, state, event_type, year, begin_date, damage=None, **overrides
) -> dict:
    begin_date_time = begin_date and f"{begin_date} 12:00:00"
    dimensions = {"state": state, "event_type": event_type, "year": year}
    return event(
        event_id,
        **dimensions,
        begin_date_time=begin_date_time,
        damage_property=damage,
        **overrides,
    )


# Iowa and Ohio tie on risk, Utah's risk is null, 2023 is missing, and gold excludes the last three rows.
STORMS = [
    make_storm_event(
        "1", "TEXAS", "Hail", "2024", "07-MAY-24", "1K", damage_crops="2K"
    ),
    make_storm_event(
        "1", "TEXAS", "Hail", "2025", "07-MAY-25", "3K", injuries_indirect="1"
    ),
    make_storm_event(None, "TEXAS", None, "2025", "01-JAN-25"),
    make_storm_event("4", "OHIO", "Flood", "2022", "31-DEC-22", "5K"),
    make_storm_event("5", "IOWA", "Flood", "2025", None, "5K"),
    make_storm_event(
        "6",
        "UTAH",
        "Heat",
        None,
        "07-MAY-24",
        "abcK",
        damage_crops="4K",
        deaths_direct="2",
    ),
    make_storm_event("7", "Texas", "Hail", "2024", "07-MAY-24", "9K"),
    make_storm_event("8", "LAKE ERIE", "Hail", "2024", "07-MAY-24"),
    make_storm_event("9", None, "Hail", "2024", "07-MAY-24", deaths_direct="1"),
]
EXPECTED = {
    reporting.events_by_state: [
        ("TEXAS", 2, 1),
        ("IOWA", 1, 2),
        ("OHIO", 1, 3),
        ("UTAH", 1, 4),
    ],
    reporting.events_by_type: [
        ("Flood", 2, 1),
        ("Hail", 2, 2),
        ("Heat", 1, 3),
        (None, 0, 4),
    ],
    reporting.property_damage_by_state: [
        ("IOWA", 5000, 1, 1),
        ("OHIO", 5000, 2, 2),
        ("TEXAS", 4000, 3, 3),
        ("UTAH", None, 4, 4),
    ],
    reporting.crop_damage_by_state: [
        ("UTAH", 4000, 1),
        ("TEXAS", 2000, 2),
        ("IOWA", 0, 3),
        ("OHIO", 0, 4),
    ],
    reporting.impact_by_type: [
        ("Flood", 10_000, 0, 10_000, 1),
        ("Hail", 4000, 2000, 6000, 2),
        (None, 0, 0, 0, 3),
        ("Heat", None, 4000, None, 4),
    ],
    reporting.events_by_month: [
        (1, "January", 1),
        (5, "May", 3),
        (12, "December", 1),
        (None, None, 1),
    ],
    reporting.month_year_matrix: [
        (1, 0, 0, 0, 1),
        (5, 0, 0, 1, 1),
        (12, 1, 0, 0, 0),
        (None, 0, 0, 0, 1),
    ],
    reporting.yearly_growth: [
        (2022, 1, None, None),
        (2024, 1, None, None),
        (2025, 3, 1, 200),
        (None, 1, None, None),
    ],
    reporting.state_event_matrix: [
        ("TEXAS", "Hail", 2),
        ("TEXAS", None, 1),
        ("OHIO", "Flood", 1),
        ("IOWA", "Flood", 1),
        ("UTAH", "Heat", 1),
    ],
    reporting.risk_by_state: [
        ("TEXAS", 106_000, 1),
        ("IOWA", 5000, 2),
        ("OHIO", 5000, 3),
        ("UTAH", None, 4),
    ],
    reporting.risk_ranking: [
        ("TEXAS", 3, 106_000, 1, 106_000 / 3, 1, 1),
        ("IOWA", 1, 5000, 2, 5000, 5000 / 106_000, 2),
        ("OHIO", 1, 5000, 2, 5000, 5000 / 106_000, 3),
        ("UTAH", 1, None, 4, None, None, 4),
    ],
    reporting.zone_breakdown: [
        ("TEXAS", None, None, None, 3, 1, 0, 6000, 106_000),
        ("IOWA", None, None, None, 1, 0, 0, 5000, 5000),
        ("OHIO", None, None, None, 1, 0, 0, 5000, 5000),
        ("UTAH", None, None, None, 1, 0, 2, None, None),
    ],
    exploring.damage_coverage: [
        ("TEXAS", "Hail", 0, 0, 0, 2, 2000, 2000),
        ("TEXAS", None, 1, 0, 0, 0, None, 0),
        ("OHIO", "Flood", 0, 0, 0, 1, 5000, 5000),
        ("IOWA", "Flood", 0, 0, 0, 1, 5000, 5000),
        ("UTAH", "Heat", 0, 1, 0, 0, None, 0),
    ],
    quality.excluded_places: [
        ("Texas", "misspelled_state", 1, 9000, 9000),
        ("LAKE ERIE", "marine_zone", 1, 0, 0),
        (None, "missing", 1, 0, 1_000_000),
    ],
    quality.unscored_events: [
        ("6", "UTAH", None, "Heat", 0, 2, "first.csv", "abcK", "4K")
    ],
}


@pytest.fixture(scope="module")
def storms_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("worked"), storm_events=STORMS)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_handles_ties_null_groups_and_missing_years(spark, storms_dir, job):
    assert collect_multiset(job(spark, storms_dir)) == multiset(*EXPECTED[job])


def test_filters_report_by_year(spark, storms_dir):
    filtered_df = reporting.risk_by_state(spark, storms_dir, years=[2022, 2024])
    assert collect_multiset(filtered_df) == multiset(
        ("OHIO", 5000, 1), ("TEXAS", 3000, 2)
    )


def test_year_comparison_counts_missing_groups_as_zero(spark, storms_dir):
    comparison_df = reporting.compare_years(spark, storms_dir).filter(
        "measure = 'events'"
    )
    assert collect_multiset(comparison_df.drop("measure")) == multiset(
        ("state", "TEXAS", 1, 2, 1, 100),
        ("state", "IOWA", 0, 1, 1, None),
        ("event_type", "Hail", 1, 1, 0, 0),
        ("event_type", "Flood", 0, 1, 1, None),
        ("event_type", None, 0, 1, 1, None),
    )


def test_depth_distinguishes_null_groups_from_subtotals(spark, storms_dir):
    texas_df = reporting.drill_down(spark, storms_dir).filter("state = 'TEXAS'")
    assert collect_multiset(
        texas_df, "depth", "event_type", "month", "event_count"
    ) == multiset(
        (1, None, None, 3),
        (2, None, None, 1),
        (2, "Hail", None, 2),
        (3, None, 1, 1),
        (3, "Hail", 5, 2),
    )
    null_year_df = reporting.calendar_rollup(spark, storms_dir).filter(
        "begin_year IS NULL"
    )
    assert collect_multiset(null_year_df, "depth", "event_count") == multiset(
        (0, 6), (1, 1), (2, 1), (3, 1)
    )


def test_year_to_date_impact_fills_missing_months_and_includes_prior_year(
    spark, storms_dir
):
    ytd_df = reporting.year_to_date_impact(spark, storms_dir)
    assert collect_multiset(
        ytd_df.filter("state = 'TEXAS' AND month IN (4, 6)").drop("state")
    ) == multiset(
        (2024, 4, 0, 0, 0, 0, None),
        (2024, 6, 0, 0, 1, 3000, None),
        (2025, 4, 0, 0, 1, 0, 0),
        (2025, 6, 0, 0, 2, 3000, 3000),
    )


def test_dedup_keeps_latest_load_and_breaks_ties_by_greatest_raw_text(spark, tmp_path):
    events = [
        event("1", state="UTAH"),
        event("1", state="IOWA", loaded_at=datetime(2026, 1, 1)),
        *(event("2", damage_property=token) for token in ("10K", "9K", None)),
        *[event(None)] * 2,
    ]
    deduplicated_df = preparing.dedup_events(
        spark, write_tables(tmp_path, storm_events=events)
    )
    assert collect_multiset(
        deduplicated_df, "event_id", "state", "damage_property_usd", "copies"
    ) == multiset(
        ("1", "IOWA", 0, 2), ("2", "TEXAS", 9000, 3), *[(None, "TEXAS", 0, 1)] * 2
    )


def test_revision_diff_compares_distinct_rows_with_previous_revision(spark, tmp_path):
    write_landing_file(
        tmp_path,
        file_name(stamp=3),
        to_csv_text(event("4"), event("2", wfo="X"), *[event("1")] * 2),
    )
    write_landing_file(tmp_path, file_name(stamp=1), to_csv_text(*map(event, "123")))
    write_landing_file(tmp_path, file_name(stamp=2), to_csv_text(event(None)))
    write_landing_file(tmp_path, file_name(stamp=2, feed="01"), to_csv_text(event("9")))
    diff_df = loading.file_revision_diff(spark, "", landing=str(tmp_path))
    assert collect_multiset(diff_df, "event_id", "change_kind") == multiset(
        ("2", "changed"), ("3", "removed"), ("4", "added")
    )
    assert set(collect_multiset(diff_df, "previous_file")) == {file_name(stamp=1)}


def test_drift_compares_only_consecutive_years(spark, tmp_path):
    states_by_year = {
        2021: ["OHIO"],
        2023: ["OHIO", "UTAH"],
        2024: ["OHIO", "IOWA", "IOWA", None],
    }
    events = [
        event(state=state, source_year=year)
        for year in states_by_year
        for state in states_by_year[year]
    ]
    drift_df = exploring.profile_drift(
        spark, write_tables(tmp_path, storm_events=events)
    )
    assert collect_multiset(drift_df.filter("column_name = 'state'")) == multiset(
        (2024, "state", 1, 1, 25, 0, 0.75)
    )
