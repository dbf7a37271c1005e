"""Test that partitioned writes buffer a bounded number of rows per task. All records are synthetic."""

from collections import Counter
from contextlib import ExitStack
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stormledger import TableStore, Warehouse, session
from stormledger.layers import raw
from stormledger.plans.building import absorb_new_year
from stormledger.plans.loading import publish_bronze_views
from stormledger.sources.inputs import input_path, read_input
from tests.support import (
    make_arrival,
    make_arrow_table,
    event,
    make_df,
    collect_multiset,
    write_tables,
)

MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
FILES, YEARS = 12, (2023, 2024)


@pytest.fixture
def plain(spark):
    """Return a session without the library's config that fully packs scan partitions, as for large tables."""
    new_session = spark.newSession()
    new_session.conf.unset(MAX_WRITERS_KEY)
    new_session.conf.set("spark.sql.files.minPartitionNum", 1)
    # Each file has a 16 MB open cost, so tasks in every layer should read at most one file.
    new_session.conf.set("spark.sql.files.openCostInBytes", "16m")
    return new_session


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write input files that each contain one event per year."""
    input_dir = Path(input_path(tmp_path, "storm_events"))
    input_dir.mkdir()
    for file_index in range(FILES):
        events = [event(f"{year}{file_index}", source_year=year) for year in YEARS]
        pq.write_table(
            make_arrow_table("storm_events", events),
            input_dir / f"{file_index}.parquet",
        )
    return str(tmp_path)


@pytest.fixture
def mixed_years(monkeypatch) -> list[dict]:
    """Return events over eight years, 4x the per-task sort limit. Most share one year and a null ID."""
    monkeypatch.setattr(raw, "ROWS_PER_SORT", 50)
    uniform_events = [event(str(i), source_year=2016 + i % 8) for i in range(40)]
    return uniform_events + [
        event(None, source_year=2020, cz_name=str(i)) for i in range(160)
    ]


def get_write_limits(spark) -> tuple[str | None, str | None]:
    return spark.conf.get(MAX_WRITERS_KEY, None), spark.conf.get(
        MAX_PARTITION_BYTES_KEY, None
    )


def count_rows_per_task(store: TableStore, table_name: str) -> list[int]:
    task_id = F.regexp_extract(F.input_file_name(), r"part-\d+-[0-9a-f-]{36}", 0)
    return list(collect_multiset(store.read(table_name).select(task_id)).values())


def assert_written_in_small_tasks(store: TableStore, *table_names: str) -> None:
    for table_name in table_names:
        rows_per_file = collect_multiset(
            store.read(table_name).select(F.input_file_name())
        )
        assert rows_per_file.total() == FILES * len(YEARS)
        assert set(rows_per_file.values()) == {1}


def test_correction_rewrites_year_partition_in_small_tasks_without_sorting(
    plain, data_dir, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    limits_by_table = {}

    def record_limits_and_write(writer: DataFrameWriter, path: str) -> None:
        table = path.rpartition("write=")[2].partition("-")[0]
        limits_by_table[table] = get_write_limits(plain)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_limits_and_write)
    warehouse = Warehouse(plain)
    warehouse.raw.append_rows(read_input(plain, data_dir, "storm_events"))
    warehouse.refresh()
    warehouse.arrivals.take_in(
        make_df(plain, [make_arrival(1, "20240", state="OHIO")], "storm_arrivals")
    )
    warehouse.refresh()
    assert collect_multiset(warehouse.gold(), "state") == Counter(TEXAS=23, OHIO=1)
    assert_written_in_small_tasks(warehouse.store, "silver", "gold")
    partitioned_tables = ("records", "arrival_log", "silver", "gold")
    assert {limits_by_table[table] for table in partitioned_tables} == {
        ("8", str(16 * 2**20))
    }
    assert limits_by_table["manifest"] == get_write_limits(plain) == (None, None)


def test_overlapping_writes_keep_limits_until_last_write_exits(plain):
    first_write = ExitStack()
    first_write.enter_context(session.partitioned_write(plain))
    with pytest.raises(InterruptedError), session.partitioned_write(plain):
        first_write.close()
        assert get_write_limits(plain) == ("8", str(16 * 2**20))
        raise InterruptedError
    assert get_write_limits(plain) == (None, None)


@pytest.mark.parametrize(
    "own, used",
    [("1000", 1000), ("1000b", 1000), ("64k", 2**16), ("2MB", 2**21), ("1g", 2**24)],
)
def test_write_respects_session_max_writers_and_lower_max_partition_bytes(
    plain, own, used
):
    with session.settings(plain, {MAX_WRITERS_KEY: 3, MAX_PARTITION_BYTES_KEY: own}):
        with session.partitioned_write(plain):
            assert get_write_limits(plain) == ("3", str(used))
        assert get_write_limits(plain) == ("3", own)


def test_new_year_load_bounds_task_size_in_all_layers(plain, data_dir):
    store = TableStore(plain)
    facts_df = absorb_new_year(plain, data_dir, store.folder.uri)
    assert collect_multiset(facts_df, "source_year", "is_new") == {
        (2023, False): FILES,
        (2024, True): FILES,
    }
    assert_written_in_small_tasks(store, "records", "silver", "gold")


def test_publish_bronze_views_bounds_task_size(plain, data_dir):
    store = TableStore(plain)
    bronze_df = publish_bronze_views(plain, data_dir, store.folder.uri, "small_tasks")
    assert collect_multiset(bronze_df, "view_name") == {
        f"bronze_storm_events_{year}": FILES for year in YEARS
    }
    assert_written_in_small_tasks(store, "records")


def test_publish_bronze_views_bounds_task_size_for_multi_year_row_group(
    plain, tmp_path, mixed_years
):
    store = TableStore(plain)
    data_dir = write_tables(tmp_path, storm_events=mixed_years)
    bronze_df = publish_bronze_views(plain, data_dir, store.folder.uri, "mixed_years")
    assert collect_multiset(bronze_df, "view_name", "event_id", "cz_name") == Counter(
        (
            f"bronze_storm_events_{row['source_year']}",
            row["event_id"],
            row.get("cz_name"),
        )
        for row in mixed_years
    )
    assert max(count_rows_per_task(store, "records")) <= raw.ROWS_PER_SORT


@pytest.mark.parametrize("open_files, sizes", [(9, [200]), (0, [50] * 4)])
def test_raw_rows_are_shuffled_only_when_write_requires_sort(
    plain, mixed_years, open_files, sizes
):
    store = TableStore(plain)
    with session.settings(plain, {MAX_WRITERS_KEY: open_files}):
        raw.RawLayer(store).append_rows(make_df(plain, mixed_years).coalesce(1))
    assert count_rows_per_task(store, "records") == sizes


def test_new_year_load_bounds_task_size_with_many_prior_years(
    plain, tmp_path, mixed_years
):
    events = [*mixed_years, event("new", source_year=2024)]
    store = TableStore(plain)
    data_dir = write_tables(tmp_path, storm_events=events)
    facts_df = absorb_new_year(plain, data_dir, store.folder.uri)
    assert collect_multiset(facts_df, "event_id", "source_year", "is_new") == Counter(
        (row["event_id"], row["source_year"], row["source_year"] == 2024)
        for row in events
    )
    for table_name in ("records", "silver", "gold"):
        assert max(count_rows_per_task(store, table_name)) <= raw.ROWS_PER_SORT


def test_silver_write_bounds_task_size_for_year_in_single_row_group(plain, tmp_path):
    num_events = 2_500
    narrative_length = 20_000
    rng = Random(1)
    # Use random narratives so that the data does not compress.
    narratives = (rng.randbytes(narrative_length // 2).hex() for _ in range(num_events))
    events = [event(str(i), event_narrative=text) for i, text in enumerate(narratives)]
    store = TableStore(plain)
    data_dir = write_tables(tmp_path, storm_events=events)
    facts_df = absorb_new_year(plain, data_dir, store.folder.uri)
    assert collect_multiset(facts_df, "event_id") == Counter(
        map(str, range(num_events))
    )
    assert (
        max(count_rows_per_task(store, "silver")) * narrative_length
        <= 2 * session.SCAN_BYTES_PER_WRITING_TASK
    )
