"""Tests for refreshes, releases, event history and the catalog against hand-computed results."""

from datetime import datetime, timedelta
from itertools import permutations

import pytest

from stormledger import EventHistory, LandingFolder, RawLayer, TableStore, Warehouse
from stormledger.operators.checks import build_layer_assertions
from stormledger.plans import preparing
from tests.support import (
    make_arrival,
    multiset,
    to_csv_text,
    event,
    file_name,
    make_df,
    write_landing_file,
    collect_multiset,
    stop_at_commit,
    write_tables,
)


def make_arrivals_df(spark, *records):
    return make_df(spark, list(records), "storm_arrivals")


def collect_state_map(warehouse):
    state_map_df = warehouse.store.read("dashboard").filter("visual = 'state_map'")
    return collect_multiset(
        state_map_df.filter("year_slice <> 'all'"), "year_slice", "label", "amount"
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    seeded_warehouse = Warehouse(spark, str(tmp_path / "layers"))
    events = [
        event(str(year), year=str(year), source_year=year) for year in (2022, 2023)
    ]
    seeded_warehouse.raw.append_rows(make_df(spark, events))
    seeded_warehouse.refresh()
    return seeded_warehouse


def test_corrections_propagate_without_rewriting_unaffected_partitions(
    spark, warehouse, tmp_path
):
    (unaffected_partition,) = (
        path for path in warehouse.store.locations("gold") if "year=2022" in path
    )
    corrections = make_arrivals_df(
        spark,
        make_arrival(2, "2023", issued_day=2, state="OHIO", year="2025"),
        make_arrival(3, "2023", issued_day=1, state="UTAH"),
        make_arrival(4, "later", state="GUAM"),
        make_arrival(5, None),
    )
    warehouse.update(arrivals=corrections)
    assert collect_state_map(warehouse) == multiset(
        ("2022", "TEXAS", 1), ("2025", "OHIO", 1)
    )
    assert collect_multiset(warehouse.arrivals.quarantine(), "arrival_id") == multiset(
        5
    )

    write_landing_file(
        tmp_path / "landing",
        file_name(),
        to_csv_text(event("later"), event("new", state="IOWA")),
    )
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    warehouse.update(landing)
    assert collect_state_map(warehouse) == multiset(
        ("2022", "TEXAS", 1), ("2024", "IOWA", 1), ("2025", "OHIO", 1)
    )
    assert unaffected_partition in warehouse.store.locations("gold")
    assert warehouse.store.read("quality").count() == 23
    assert set(collect_multiset(warehouse.reconcile(), "balanced")) == {True}

    version = warehouse.store.version
    warehouse.update(landing, corrections)
    assert warehouse.store.version == version


@pytest.mark.parametrize("commit", [2, 3])
def test_interrupted_update_resumes_without_original_input(spark, warehouse, commit):
    with stop_at_commit(commit):
        warehouse.update(
            arrivals=make_arrivals_df(spark, make_arrival(1, "2023", state="OHIO"))
        )
    warehouse.update()
    assert collect_state_map(warehouse) == multiset(
        ("2022", "TEXAS", 1), ("2024", "OHIO", 1)
    )


def test_file_revision_preserves_appended_rows_with_same_source_file(spark, tmp_path):
    warehouse = Warehouse(spark)
    warehouse.raw.append_rows(
        make_df(spark, [event("stored", source_file=file_name())])
    )
    for stamp in (1, 2):
        write_landing_file(
            tmp_path, file_name(stamp=stamp), to_csv_text(event(f"revision {stamp}"))
        )
    warehouse.raw.load_files(LandingFolder(spark, str(tmp_path)))
    assert warehouse.raw.rows().count() == 3
    assert collect_multiset(warehouse.current_rows(), "event_id") == multiset(
        "stored", "revision 2"
    )


def test_late_arriving_version_reinstates_previous_no_op_update(spark):
    july_dates = [datetime(2026, 7, day) for day in (1, 2, 3)]
    unchanged_df = make_arrivals_df(
        spark, make_arrival(1, "1", issued_day=3), make_arrival(4, None)
    )
    tied_arrivals = make_arrival(2, "1", 2, state="UTAH"), make_arrival(
        3, "1", 2, state="OHIO", wfo=""
    )
    late_df = make_arrivals_df(spark, *tied_arrivals)
    for batches in permutations([unchanged_df, late_df]):
        history = EventHistory(TableStore(spark))
        history.start(make_df(spark, [event("1"), event("2"), event(None)]))
        for batch in batches:
            history.merge(batch)
        history_columns = (
            "version_no",
            "arrival_id",
            "valid_from",
            "valid_to",
            "changed_columns",
        )
        assert collect_multiset(
            history.read().filter("event_id = '1'"), *history_columns
        ) == multiset(
            (1, None, None, july_dates[1], None),
            (2, 3, july_dates[1], july_dates[2], "state,wfo"),
            (3, 1, july_dates[2], None, "state,wfo"),
        )

    version = history.store.version
    history.merge(late_df.union(unchanged_df))
    assert history.store.version == version
    assert collect_multiset(history.quarantine(), "arrival_id") == multiset(None, 4)
    for day, state in zip(july_dates, ("TEXAS", "OHIO", "TEXAS")):
        assert collect_multiset(history.as_of(day), "event_id", "state") == multiset(
            ("1", state), ("2", "TEXAS")
        )


def test_long_event_history_has_consecutive_version_numbers(spark):
    # These timestamps span the daylight saving time gap in the session time zone.
    timestamps = [
        datetime(2026, 3, 8, 1, 30) + timedelta(seconds=11 * n) for n in range(900)
    ]
    versions = (
        make_arrival(n, "1", issued_at=ts, wfo=str(n // 3))
        for n, ts in enumerate(timestamps)
    )
    history = EventHistory(TableStore(spark))
    history.start(make_df(spark, []))
    history.merge(make_arrivals_df(spark, *versions))
    end_times = [*timestamps[3::3], None]
    expected = multiset(
        *((n + 1, 3 * n, end, end is None) for n, end in enumerate(end_times))
    )
    assert (
        collect_multiset(
            history.read(), "version_no", "arrival_id", "valid_to", "is_current"
        )
        == expected
    )


def test_repairs_use_only_unambiguous_labels_and_valid_timestamps(spark, tmp_path):
    def make_bad_timestamp_event(event_id, yearmonth, day, time, **overrides):
        time_parts = {
            "begin_yearmonth": yearmonth,
            "begin_day": day,
            "begin_time": time,
        }
        return event(event_id, begin_date_time="soon", **time_parts, **overrides)

    events = [
        make_bad_timestamp_event(
            "all", "202203", "13", "230", state=" teXas", event_type="FLOOD ", year=None
        ),
        make_bad_timestamp_event("midnight", "202402", "29", "5", event_type="HAIL"),
        make_bad_timestamp_event(
            "no date", "202302", "29", "5", state="TEXAſ", year=""
        ),
        make_bad_timestamp_event("no hour", "202402", "1", "2400"),
        make_bad_timestamp_event("no minute", "202402", "1", "60"),
        make_bad_timestamp_event("padded", "202402", " 1", "5", state=None),
        event(
            "readable",
            begin_yearmonth="199901",
            begin_day="1",
            begin_time="0",
            year="22",
        ),
    ]
    event_types = [
        {"event_type": name, "event_category": "Any"}
        for name in ("Flood", "Hail", "hail")
    ]
    states = [{"state": "TEXAS", "state_abbr": "TX"}]
    write_tables(
        tmp_path,
        storm_events=events,
        state_lookup=states,
        event_type_lookup=event_types,
    )
    assert collect_multiset(
        preparing.repair_event_fields(spark, tmp_path).drop("end_date_time")
    ) == multiset(
        ("all", "TEXAS", "Flood", 2022, datetime(2022, 3, 13, 2, 30), 4),
        ("midnight", "TEXAS", "HAIL", 2024, datetime(2024, 2, 29, 0, 5), 1),
        ("no date", "TEXAſ", "Hail", None, None, 0),
        ("no hour", "TEXAS", "Hail", 2024, None, 0),
        ("no minute", "TEXAS", "Hail", 2024, None, 0),
        ("padded", None, "Hail", 2024, None, 0),
        ("readable", "TEXAS", "Hail", 22, datetime(2024, 5, 7, 18, 42), 0),
    )
