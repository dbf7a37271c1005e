"""Tests for batch and streaming ingestion of landing files. Malformed files are synthetic."""

import csv
import io
import os
import random
from datetime import datetime
from functools import partial

import pytest

from stormledger import FileLayout, LandingFolder, RawLayer, TableStore
from stormledger.layers.raw import Delivery
from stormledger.plans import loading
from stormledger.plans.loading_sql import LANDING_QUARANTINE, LOADED_RECORDS
from stormledger.schemas import SOURCE_COLUMNS
from stormledger.session import settings
from stormledger.sources import record_texts
from stormledger.sources.inputs import read_input
from stormledger.sources.landing import restore_landing_folder
from stormledger.streaming.files import ingest_new_files, watch_landing_folder
from tests.support import (
    HEADER,
    assert_same_table,
    multiset,
    csv_line,
    to_csv_text,
    event,
    file_name,
    make_df,
    write_landing_file,
    collect_multiset,
    run_sql,
    stop_at_commit,
)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def landing(spark, folder):
    return LandingFolder(spark, str(folder))


@pytest.fixture
def raw(spark, tmp_path):
    return RawLayer(TableStore(spark, str(tmp_path / "store")))


@pytest.fixture
def use_blocks_of(monkeypatch):
    """Return a setter for the maximum bytes per text file partition. Parquet is unaffected."""
    stored_lines = record_texts._stored_lines

    def read_in_blocks(block_bytes, spark, paths):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
            return stored_lines(spark, paths)

    return lambda size: monkeypatch.setattr(
        record_texts, "_stored_lines", partial(read_in_blocks, size)
    )


@pytest.fixture(params=["batch", "stream"])
def load(request, landing, raw):
    if request.param == "batch":
        return lambda: raw.load_files(landing)
    return lambda: ingest_new_files(landing, raw)


def test_load_without_new_files_skips_validation_and_commit(
    folder, landing, raw, monkeypatch
):
    write_landing_file(folder, file_name(), HEADER + "\n")
    raw.load_files(landing)
    version = raw.store.version
    monkeypatch.setattr(landing, "screen", lambda files: pytest.fail("screened again"))
    raw.load_files(landing)
    assert (raw.loads, raw.store.version) == (1, version)


def test_each_file_is_loaded_once_regardless_of_modification_time(folder, raw, load):
    load()
    assert raw.rows().count() == 0

    write_landing_file(folder, file_name(), to_csv_text(event("1"), event("1")))
    load()
    version = raw.store.version
    load()
    assert raw.store.version == version

    os.utime(
        write_landing_file(folder, file_name(year=1999), to_csv_text(event("2"))),
        (1000, 1000),
    )
    write_landing_file(folder, file_name(), to_csv_text(event("changed after loading")))
    load()
    assert collect_multiset(raw.rows(), "event_id", "source_year") == multiset(
        ("1", 2024), ("1", 2024), ("2", 1999)
    )


@pytest.mark.parametrize("commit_survives", [False, True])
def test_interrupted_load_does_not_lose_or_duplicate_rows(
    folder, raw, load, commit_survives
):
    write_landing_file(folder, file_name(stamp=1), to_csv_text(event("1")))
    with stop_at_commit(1, commit_survives):
        load()
    write_landing_file(folder, file_name(stamp=2), to_csv_text(event("2")))
    load()
    assert collect_multiset(raw.rows(), "event_id") == multiset("1", "2")
    assert collect_multiset(raw.manifest(), "loaded_records") == multiset(1, 1)


def test_bad_files_and_records_are_quarantined_without_failing_the_load(
    folder, raw, load
):
    write_landing_file(
        folder,
        file_name(stamp=1),
        to_csv_text(event("1")) + "2,short\n" + "," * 30_000 + "\n",
    )
    write_landing_file(folder, file_name(stamp=2), "," * 500_000)
    write_landing_file(folder, file_name(stamp=3), "")
    (folder / file_name(stamp=4)).write_bytes(bytes(range(256)))
    write_landing_file(folder, "copy [1].csv", to_csv_text(event("3")))
    load()
    assert collect_multiset(raw.rows(), "event_id") == multiset("1")
    assert collect_multiset(
        raw.quarantine(), "file_name", "reason", "record"
    ) == multiset(
        (file_name(stamp=1), "field_count", "2,short"),
        (file_name(stamp=1), "field_count", "," * 30_000),
        *((file_name(stamp=stamp), "bad_header", None) for stamp in (2, 3, 4)),
        ("copy [1].csv", "bad_name", None),
    )


def test_malformed_quoting_does_not_affect_other_files(folder, landing, raw):
    write_landing_file(
        folder, file_name(feed="1"), HEADER + '\n2,"never closed\n3,a"b"c\n'
    )
    write_landing_file(folder, file_name(feed="2"), to_csv_text(event("1")))
    raw.load_files(landing)
    assert collect_multiset(raw.rows(), "event_id") == multiset("1")


def test_temp_file_can_be_renamed_during_load(folder, landing):
    temp_file = write_landing_file(folder, file_name() + ".tmp", to_csv_text(event()))
    listing = landing.listing()
    temp_file.rename(folder / file_name())
    assert collect_multiset(landing.screen(listing), "status") == multiset("bad_name")


def test_rejected_file_is_retried_when_modified(folder, raw, load):
    write_landing_file(folder, file_name(), HEADER[:100])
    load()
    write_landing_file(folder, file_name(), to_csv_text(event("1")))
    load()
    assert collect_multiset(raw.rows(), "event_id") == multiset("1")
    assert collect_multiset(raw.manifest(), "status") == multiset(
        "bad_header", "loaded"
    )


def test_backlog_is_loaded_in_batches(folder, landing, raw):
    for feed in "1234":
        write_landing_file(folder, file_name(feed=feed), to_csv_text(event(feed)))
    raw.load_files(landing, files_per_load=2)
    assert raw.loads == 2
    assert collect_multiset(raw.rows(), "event_id") == multiset(*"1234")


def test_stream_loads_only_files_not_already_batch_loaded(folder, landing, raw):
    write_landing_file(folder, file_name(feed="1"), to_csv_text(event("1")))
    raw.load_files(landing)
    for feed in "23":
        write_landing_file(folder, file_name(feed=feed), to_csv_text(event(feed)))
    watch_landing_folder(landing, raw, files_per_batch=1).awaitTermination()
    os.utime(
        write_landing_file(folder, file_name(feed="4"), to_csv_text(event("4"))),
        (1000, 1000),
    )
    watch_landing_folder(landing, raw).awaitTermination()
    assert collect_multiset(raw.rows(), "event_id") == multiset(*"1234")


@pytest.mark.parametrize("block_bytes", [101, len(HEADER) + 1, 30_000])
def test_block_reads_match_reference_sql(
    spark, messy_dir, raw, use_blocks_of, block_bytes
):
    restored = restore_landing_folder(read_input(spark, messy_dir, "landing_files"))
    use_blocks_of(block_bytes)
    raw.load_files(LandingFolder(spark, restored.folder.uri, split_bytes=0))
    expected = run_sql(LOADED_RECORDS, messy_dir)
    assert_same_table(raw.rows().select(expected.schema.names).toArrow(), expected)
    assert_same_table(
        raw.quarantine().toArrow(), run_sql(LANDING_QUARANTINE, messy_dir)
    )


@pytest.mark.parametrize("split_bytes", [2**30, 0], ids=["whole", "in blocks"])
def test_special_characters_round_trip(spark, folder, raw, use_blocks_of, split_bytes):
    rng, special_chars = random.Random(5), '"",\r\n\\ \t\0#a\u2028\ufeff'

    def random_text() -> str | None:
        return "".join(rng.choices(special_chars, k=rng.randrange(6))) or None

    records = [
        {column: random_text() for column in SOURCE_COLUMNS} for _ in range(1500)
    ]
    lines = (csv_line(record, rng.choice(["\n", "\r\n"])) for record in records)
    write_landing_file(folder, file_name(), HEADER + "\n" + "".join(lines))
    use_blocks_of(5000)
    raw.load_files(LandingFolder(spark, str(folder), split_bytes=split_bytes))
    written = multiset(*(tuple(record.values()) for record in records))
    loaded = collect_multiset(raw.rows(), *SOURCE_COLUMNS)
    assert ((written - loaded).total(), (loaded - written).total()) == (0, 0)


@pytest.mark.parametrize("split_bytes", [2**30, 0], ids=["whole", "in blocks"])
def test_handles_unescaped_quotes_wide_records_and_trailing_carriage_returns(
    folder, landing, raw, load, use_blocks_of, split_bytes
):
    use_blocks_of(700)
    landing.split_bytes = split_bytes
    valid_lines = [
        csv_line(event(str(n), event_narrative='a\n"b",\n')) for n in range(98)
    ]
    unescaped_line = csv_line(event("stray", event_narrative="2 INCH hail")).replace(
        " INCH", '"'
    )
    edge_cases = [
        unescaped_line,
        "," * 140_000 + "\r\n",
        csv_line(event("return", data_source="CSV\r")),
    ]
    write_landing_file(
        folder,
        file_name(),
        "".join([HEADER + "\n", *valid_lines[:5], *edge_cases, *valid_lines[5:]]),
    )
    load()
    assert collect_multiset(raw.rows(), "event_narrative", "data_source") == {
        ('a\n"b",\n', "CSV"): 98,
        ('2" hail', "CSV"): 1,
        (None, "CSV\r"): 1,
    }
    assert collect_multiset(raw.quarantine(), "record") == multiset("," * 140_000)


@pytest.mark.parametrize("block_bytes", [1, 7, 2**30])
def test_record_boundaries_match_csv_reader_with_random_quoting(
    folder, landing, use_blocks_of, block_bytes
):
    def parse(text: str) -> list[tuple]:
        return [
            tuple(record)
            for record in csv.reader(io.StringIO(text, newline=""))
            if record
        ]

    content = "".join(random.Random(3).choices('""",,\n\na', k=3000))
    write_landing_file(folder, "any.csv", "header\n" + content)
    use_blocks_of(block_bytes)
    landing.split_bytes = 0
    rows = landing.record_texts(landing.listing()).filter("NOT is_header").collect()
    assert multiset(
        *(record for row in rows for record in parse(row.text)[:1])
    ) == multiset(*parse(content))


def test_whole_file_and_block_reads_match_on_random_bytes(
    folder, landing, use_blocks_of
):
    rng = random.Random(8)
    parts = [
        b'"',
        b'"',
        b",",
        b"\n",
        b"\r",
        b"\r\n",
        b"a",
        b"\0",
        b"\xc3",
        b"\xef\xbb\xbf",
    ]
    for name in [*map(str, range(24)), "a b+%20", "[a]{b}*", "é"]:
        (folder / f"{name}.csv").write_bytes(b"".join(rng.choices(parts, k=40)))
    whole_file_records = collect_multiset(landing.record_texts(landing.listing()))
    use_blocks_of(16)
    landing.split_bytes = 0
    assert (
        collect_multiset(landing.record_texts(landing.listing())) == whole_file_records
    )


def test_oversized_field_is_quarantined_in_chunks_without_data_loss(
    folder, landing, raw, use_blocks_of, monkeypatch
):
    monkeypatch.setattr(record_texts, "LONGEST_RECORD_BYTES", 1000)
    field_lines = ['"opened', *(f"line {number}" for number in range(500)), 'closed"']
    write_landing_file(
        folder, file_name(), "\n".join([HEADER, *field_lines, csv_line(event("1"))])
    )
    use_blocks_of(700)
    landing.split_bytes = 0
    raw.load_files(landing)
    chunks = [row.record for row in raw.quarantine().collect()]
    assert (
        multiset(*"\n".join(chunks).split("\n")) == multiset(*field_lines)
        and max(map(len, chunks)) < 1000
    )
    assert collect_multiset(raw.rows(), "event_id") == multiset("1")


@pytest.mark.parametrize(
    "name, now", [("a.csv", ""), ("a.csv", "a\n12"), ("_a.csv", "a\n1")]
)
def test_large_file_read_raises_on_listing_mismatch(folder, landing, name, now):
    file = write_landing_file(folder, name, "a\n1")
    listing, landing.split_bytes = landing.listing(), 0
    file.write_text(now)
    with pytest.raises(OSError, match="changed while"):
        landing.record_texts(listing)


@pytest.mark.parametrize("streamed", [False, True])
def test_unexpected_files_and_subdirectories_do_not_affect_loaded_rows(
    folder, landing, raw, streamed
):
    write_landing_file(folder, file_name(feed="1" * 21), to_csv_text(event("1")))
    write_landing_file(folder, "_spark_metadata", "")
    write_landing_file(
        folder / "done=2025", file_name(feed="2"), to_csv_text(event("2"))
    )
    write_landing_file(
        folder / file_name(feed="3"), file_name(feed="4"), to_csv_text(event("4"))
    )
    for feed in ("1*", "1[x]", "1{", "1 %20", "1:"):
        write_landing_file(folder, file_name(feed=feed), to_csv_text(event("5")))
    if streamed:
        watch_landing_folder(landing, raw).awaitTermination()
    else:
        raw.load_files(landing)
    assert collect_multiset(raw.rows(), "event_id") == multiset("1")


def test_unreadable_file_is_not_committed(folder, landing, raw):
    file = write_landing_file(folder, file_name(), to_csv_text(event("1")))
    delivery = Delivery.of(landing, landing.listing())
    file.write_text("")
    with pytest.raises(
        Exception, match="changed while"
    ), raw.store.transaction() as txn:
        raw.append_delivery(txn, delivery)
    assert raw.loads == 0


def test_stream_validates_each_file_once(folder, landing, raw, monkeypatch):
    file_counts, original_screen = [], landing.screen
    monkeypatch.setattr(
        landing,
        "screen",
        lambda files: file_counts.append(files.count()) or original_screen(files),
    )
    for feed in "123456":
        write_landing_file(folder, file_name(feed=feed), to_csv_text(event(feed)))
    watch_landing_folder(landing, raw, files_per_batch=1).awaitTermination()
    assert file_counts == [1] * 6 and collect_multiset(
        raw.rows(), "event_id"
    ) == multiset(*"123456")


def test_stream_reads_large_files_in_blocks(spark, folder, raw):
    small_file = write_landing_file(
        folder, file_name(feed="1"), to_csv_text(event("1"))
    )
    write_landing_file(folder, file_name(feed="2"), to_csv_text(event("2"), event("3")))
    landing = LandingFolder(spark, str(folder), split_bytes=small_file.stat().st_size)
    watch_landing_folder(landing, raw, files_per_batch=1).awaitTermination()
    assert collect_multiset(raw.rows(), "event_id") == multiset(*"123")


def test_yearly_views_expose_source_columns_and_are_replaced_on_publish(
    spark, folder, landing, raw
):
    write_landing_file(folder, file_name(2023), to_csv_text(event("1", year="2021")))
    raw.load_files(landing)
    assert raw.publish_views("yearly") == ["yearly_2023"]

    write_landing_file(folder, file_name(2023, feed="2"), to_csv_text(event("2")))
    write_landing_file(folder, file_name(2024), to_csv_text(event("3")))
    raw.load_files(landing)
    assert raw.publish_views("yearly") == ["yearly_2023", "yearly_2024"]
    assert spark.table("yearly_2023").columns == list(SOURCE_COLUMNS)
    assert collect_multiset(spark.table("yearly_2023"), "event_id") == multiset(
        "1", "2"
    )


def test_restore_preserves_modification_times_when_utime_has_no_effect(
    spark, monkeypatch
):
    monkeypatch.setattr(os, "utime", lambda *_, **__: None)
    file = {
        "file_name": "a.csv",
        "modified_at": datetime(2023, 3, 12, 2, 30),
        "content": "text",
    }
    inventory = restore_landing_folder(
        make_df(spark, [file], "landing_files")
    ).inventory()
    assert collect_multiset(inventory, "last_modified") == multiset(file["modified_at"])


def test_files_from_earlier_batches_are_not_quarantined_twice(
    spark, messy_dir, raw, monkeypatch
):
    monkeypatch.setattr(os, "utime", lambda *_, **__: None)
    loaded_df = loading.ingest_new_files(spark, messy_dir, target=raw.store.folder.uri)
    assert_same_table(loaded_df.toArrow(), run_sql(LOADED_RECORDS, messy_dir))
    assert_same_table(
        raw.quarantine().toArrow(), run_sql(LANDING_QUARANTINE, messy_dir)
    )


def test_restore_rejects_path_traversal_and_does_not_overwrite_files(spark, folder):
    def restore(name: str) -> None:
        file = {
            "file_name": name,
            "modified_at": datetime(2024, 1, 1),
            "content": "archived",
        }
        restore_landing_folder(make_df(spark, [file], "landing_files"), str(folder))

    with pytest.raises(Exception, match="not a plain file name"):
        restore("../outside.csv")
    existing_file = write_landing_file(folder, "a.csv", "present")
    restore("a.csv")
    assert existing_file.read_text() == "present"


def test_layout_supports_custom_file_names_and_column_order(spark, folder, raw):
    layout = FileLayout(prefix="storms-v1.", columns=SOURCE_COLUMNS[::-1])
    write_landing_file(
        folder,
        "storms-v1.0_d2022_c20260625.csv",
        f"{layout.header}\r\nCSV{',' * 50}7\r\n",
    )
    write_landing_file(folder, file_name(), to_csv_text(event()))
    watch_landing_folder(
        LandingFolder(spark, str(folder), layout), raw
    ).awaitTermination()
    assert collect_multiset(
        raw.rows(), "event_id", "data_source", "source_year"
    ) == multiset(("7", "CSV", 2022))
    assert collect_multiset(raw.quarantine(), "reason") == multiset("bad_name")
    with pytest.raises(ValueError):
        FileLayout(columns=SOURCE_COLUMNS[1:])
