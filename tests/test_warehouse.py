"""Test that incremental refreshes match a full rebuild, rewrite only changes and recover from crashes."""

import pytest

from stormledger import EventRegister, LandingFolder, RiskWeights, TableStore, Warehouse
from stormledger.plans import building, exploring, loading, quality, reporting
from tests.support import (
    HEADER,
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


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Return a helper that writes and loads landing files, refreshes, and lists the rebuilt years."""

    def load_and_refresh(files: dict[str, str]) -> list[int]:
        for name, content in files.items():
            write_landing_file(tmp_path / "landing", name, content)
        warehouse.raw.load_files(LandingFolder(spark, str(tmp_path / "landing")))
        return [partition["source_year"] for partition in warehouse.refresh()]

    return load_and_refresh


def test_revision_overwrites_only_its_feed_and_year(warehouse, deliver):
    deliver(
        {
            file_name(2023): to_csv_text(event("old year")),
            file_name(2024, stamp=2): to_csv_text(event("kept"), event("withdrawn")),
            file_name(2024, feed="2"): to_csv_text(event("near feed")),
            file_name(2024, feed="700"): to_csv_text(event("far feed")),
        }
    )
    initial_locations = {
        table: set(warehouse.store.locations(table)) for table in ("silver", "gold")
    }

    assert deliver(
        {file_name(2024, stamp=5): to_csv_text(event("kept", year="2023"))}
    ) == [2024]
    assert collect_multiset(warehouse.gold(), "event_id") == multiset(
        "old year", "kept", "near feed", "far feed"
    )
    assert warehouse.raw.rows().count() == 6
    for table, locations in initial_locations.items():
        assert len(locations) == 3
        assert len(locations - set(warehouse.store.locations(table))) == 1


def test_stale_rejected_and_empty_revisions_do_not_overwrite(warehouse, deliver):
    deliver({file_name(stamp=5): to_csv_text(event("current"))})
    noop_revisions = {
        file_name(stamp=1): to_csv_text(event("older")),
        file_name(stamp=6): HEADER + "\n",
        file_name(stamp=7): HEADER + "\nonly,rejected\n",
        file_name(stamp=8): "WRONG\n",
    }
    assert deliver(noop_revisions) == []
    assert collect_multiset(warehouse.gold(), "event_id") == multiset("current")

    version = warehouse.store.version
    assert deliver({}) == []
    assert warehouse.store.version == version


def test_revision_without_facts_clears_its_gold_partition(warehouse, deliver):
    deliver({file_name(stamp=1): to_csv_text(event("1"))})
    deliver({file_name(stamp=2): to_csv_text(event("1", state="GUAM"))})
    assert (warehouse.silver().count(), warehouse.gold().count()) == (1, 0)


def test_changing_risk_weights_rebuilds_all_facts(spark, warehouse, deliver):
    deliver(
        {
            file_name(year): to_csv_text(event(deaths_direct="1"))
            for year in (2023, 2024)
        }
    )
    reweighted = Warehouse(spark, warehouse.store.folder.uri, RiskWeights(death_usd=7))
    reweighted.refresh()
    assert collect_multiset(reweighted.gold(), "severity_risk_score") == multiset(7, 7)


def test_refresh_succeeds_after_full_table_overwrite(spark, warehouse, deliver):
    deliver({file_name(2023): to_csv_text(event("1"))})
    building.build_gold(spark, warehouse.store.folder.uri, warehouse.store.folder.uri)
    assert deliver({file_name(2024): to_csv_text(event("2"))}) == [2023, 2024]
    assert collect_multiset(warehouse.gold(), "event_id") == multiset("1", "2")


def test_reports_and_catalog_clients_read_materialized_tables(
    spark, warehouse, deliver
):
    deliver(
        {
            file_name(stamp=n): to_csv_text(event(damage_crops=f"{n}K")) + "x\n"
            for n in (1, 2)
        }
    )
    report_df = reporting.risk_by_state(spark, warehouse.store.folder.uri)
    assert collect_multiset(report_df) == multiset(("TEXAS", 2000, 1))
    assert report_df.inputFiles() == warehouse.gold().inputFiles()
    tokens_df = exploring.top_damage_tokens(spark, warehouse.store.folder.uri)
    assert collect_multiset(tokens_df, "token") == multiset("2K")

    warehouse.publish_to_catalog("default")
    view_names = [
        "bronze_storm_events_2024",
        "silver_storm_events",
        "gold_storm_events",
    ]
    view_dfs = map(spark.newSession().table, view_names)
    # The raw layer keeps both revisions.
    assert [(df.count(), len(df.columns)) for df in view_dfs] == [
        (2, 51),
        (1, 25),
        (1, 22),
    ]


def test_gold_is_built_from_stored_silver_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, storm_events=[event(damage_property="0.50M")])
    target = str(tmp_path / "built")
    building.build_silver(spark, data_dir, target, rounding="whole")
    assert collect_multiset(
        building.build_gold(spark, target, target), "severity_risk_score"
    ) == multiset(10**6)
    assert collect_multiset(quality.quality_report(spark, target), "passed") == {
        True: 23
    }


def test_layer_views_are_visible_across_sessions_and_reruns_are_idempotent(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, storm_events=[event("1"), event("2", source_year=2023)]
    )
    options = {"target": str(tmp_path / "built"), "database": "clients"}
    jobs = {
        "bronze_storm_events_2023": (loading.publish_bronze_views, 1),
        "silver_storm_events": (building.build_silver, 2),
        "gold_storm_events": (building.build_gold, 2),
        "dashboard": (reporting.publish_dashboard, 10),
    }
    for view, (job, expected_count) in [*jobs.items()] * 2:
        job(spark, data_dir, **options)
        assert spark.newSession().table(f"clients.{view}").count() == expected_count

    spark.sql(
        "CREATE VIEW clients.bronze_storm_events_1999 AS SELECT 'by a client' AS note"
    )
    single_year_dir = write_tables(tmp_path, storm_events=[event()])
    loading.publish_bronze_views(spark, single_year_dir, database="clients")
    bronze_views_df = spark.sql("SHOW VIEWS IN clients LIKE 'bronze*'")
    assert collect_multiset(bronze_views_df, "viewName") == multiset(
        *(f"bronze_storm_events_{n}" for n in (1999, 2024))
    )


def test_views_reflect_subsequent_loads(spark, warehouse, deliver):
    deliver({file_name(2023): to_csv_text(event("1"))})
    warehouse.publish_to_catalog("following")
    deliver({file_name(2024): to_csv_text(event("2"))})
    assert collect_multiset(
        spark.table("following.bronze_storm_events_2024"), "event_id"
    ) == multiset("2")
    assert collect_multiset(
        spark.table("following.gold_storm_events"), "event_id"
    ) == multiset("1", "2")


def test_reconciliation_detects_stale_layer(spark, tmp_path, warehouse, deliver):
    deliver({file_name(2023): to_csv_text(event("1"))})
    write_landing_file(tmp_path / "landing", file_name(2024), to_csv_text(event("2")))
    warehouse.raw.load_files(LandingFolder(spark, str(tmp_path / "landing")))
    assert collect_multiset(
        warehouse.reconcile(), "source_year", "balanced"
    ) == multiset((2023, True), (2024, False))


@pytest.mark.parametrize("commit", [1, 2, 3])
def test_full_build_recovers_from_crash_after_any_layer(spark, tmp_path, commit):
    paths = {
        "landing": str(tmp_path / "landing"),
        "target": str(tmp_path / "warehouse"),
    }
    duplicates = [event("1", damage_property="2K")] * 2
    write_landing_file(
        tmp_path / "landing",
        file_name(),
        to_csv_text(*duplicates, event("2", state="OHIO")),
    )
    with stop_at_commit(commit):
        building.run_full_build(spark, "", **paths)
    assert collect_multiset(building.run_full_build(spark, "", **paths)) == multiset(
        ("TEXAS", 2, 4000, 4000, 1), ("OHIO", 1, 0, 0, 2)
    )
    quality_df = TableStore(spark, paths["target"]).read("quality")
    assert collect_multiset(quality_df, "passed") == {True: 21, False: 2}


def test_new_year_load_is_idempotent_and_preserves_existing_partitions(
    spark, tmp_path, warehouse
):
    existing_events = [event("1"), event("2", source_year=2023)]
    late_events = [
        event("3", source_year=2025),
        event("4", source_year=2025, year=None),
    ]
    warehouse.raw.append_rows(make_df(spark, existing_events))
    warehouse.refresh()
    initial_locations = {
        table: warehouse.store.locations(table)
        for table in ("records", "silver", "gold")
    }

    data_dir = write_tables(tmp_path, storm_events=existing_events + late_events)
    with stop_at_commit(2):
        building.absorb_new_year(spark, data_dir, warehouse.store.folder.uri)
    for _ in range(2):
        facts_df = building.absorb_new_year(spark, data_dir, warehouse.store.folder.uri)
        assert collect_multiset(facts_df, "event_id", "year", "is_new") == multiset(
            ("1", 2024, False), ("2", 2024, False), ("3", 2024, True), ("4", None, True)
        )
    for table, locations in initial_locations.items():
        assert warehouse.store.locations(table)[:-1] == locations


def test_register_merge_is_idempotent_and_ignores_stale_updates(spark, tmp_path):
    register = EventRegister(TableStore(spark, str(tmp_path)))
    initial_df = make_df(spark, [event("kept"), event("fixed", wfo="ABC"), event(None)])
    first_batch = [
        make_arrival(1, "fixed", 5, state="OHIO"),
        make_arrival(2, "new", 1),
        make_arrival(3, None),
    ]
    second_batch = [
        make_arrival(4, "fixed", 2, state="UTAH"),
        make_arrival(5, "new", 1, state="IOWA"),
    ]
    batches = [
        make_df(spark, batch, "storm_arrivals") for batch in (first_batch, second_batch)
    ]

    register.start(initial_df)
    with stop_at_commit(1):
        register.merge(batches[0])
    for _ in range(2):
        register.start(initial_df)
        for batch in batches:
            register.merge(batch)

    assert collect_multiset(
        register.read(), "event_id", "state", "wfo", "arrival_id", "change_kind"
    ) == multiset(
        ("kept", "TEXAS", None, None, "kept"),
        ("fixed", "OHIO", None, 1, "updated"),
        ("new", "IOWA", None, 5, "inserted"),
    )
    assert collect_multiset(register.quarantine(), "arrival_id") == multiset(None, 3)
