"""Test that writes to stored tables are atomic."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from stormledger import TableStore
from stormledger.operators import joins
from stormledger.sources import store as store_module
from stormledger.sources.keyed import KeyedTable
from stormledger.workspace import new_scratch_path, get_shared_folder
from tests.support import multiset, collect_multiset


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


def make_year_name_df(spark, *rows):
    return spark.createDataFrame(list(rows), "year int, name string")


def test_publish_overwrites_table_and_preserves_reader_snapshot(spark, store):
    snapshot_df = store.publish(
        "t", make_year_name_df(spark, (1, "a"), (None, "b")), partition_by=["year"]
    )
    store.publish("t", make_year_name_df(spark, (2, "c")))
    assert collect_multiset(TableStore(spark, store.folder.uri).read("t")) == multiset(
        (2, "c")
    )
    assert collect_multiset(spark.read.parquet(*store.locations("t"))) == multiset(
        (2, "c")
    )
    assert collect_multiset(snapshot_df) == multiset((1, "a"), (None, "b"))


def test_publish_preserves_existing_files(spark, tmp_path):
    (tmp_path / "t").mkdir()
    (tmp_path / "t" / "notes.txt").write_text("keep me")
    published_df = TableStore(spark, str(tmp_path)).publish(
        "t", make_year_name_df(spark, (1, "a"))
    )
    assert collect_multiset(published_df) == multiset((1, "a"))
    assert (tmp_path / "t" / "notes.txt").read_text() == "keep me"


def test_failed_transaction_leaves_no_visible_changes(spark, store):
    store.publish("t", make_year_name_df(spark, (1, "a")))
    with pytest.raises(InterruptedError), store.transaction() as txn:
        txn.append("t", make_year_name_df(spark, (2, "b")))
        txn.append("other", make_year_name_df(spark, (3, "c")))
        txn.marks["done"] = 1
        raise InterruptedError
    assert collect_multiset(store.read("t")) == multiset((1, "a"))
    assert (store.has("other"), store.mark("done")) == (False, 0)
    with pytest.raises(LookupError):
        store.read("other")


def test_commit_fails_on_concurrent_write_conflict(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as txn:
        txn.append("t", make_year_name_df(spark, (1, "slow")))
        TableStore(spark, store.folder.uri).publish(
            "t", make_year_name_df(spark, (2, "fast"))
        )
    assert collect_multiset(store.read("t"), "name") == multiset("fast")


def test_finds_latest_of_many_commits(spark, store):
    for commit_number in range(1, 24):
        with store.transaction() as txn:
            txn.marks["n"] = commit_number
        assert TableStore(spark, store.folder.uri).mark("n") == commit_number


def test_append_rejects_schema_mismatch(spark, store):
    store.publish("t", make_year_name_df(spark, (1, "a")))
    with pytest.raises(ValueError), store.transaction() as txn:
        txn.append("t", spark.range(1))


def test_overwrites_or_clears_only_specified_partitions(spark, store):
    def overwrite_years(years, *rows):
        with store.transaction() as txn:
            txn.replace_partitions(
                "t", make_year_name_df(spark, *rows), ["year"], [(y,) for y in years]
            )
        return collect_multiset(store.read("t"))

    overwrite_years([1, 2, 11], (1, "a"), (2, "b"), (11, "c"))
    assert overwrite_years([1, 2], (2, "new")) == multiset((2, "new"), (11, "c"))
    assert overwrite_years([2, 11]) == multiset()


def test_compaction_merges_files_and_allows_further_appends(spark, store):
    def append(name: str):
        with store.transaction() as txn:
            txn.append("t", make_year_name_df(spark, (1, name)), ["year"])

    append("a")
    append("b")
    store.compact("t")
    assert len(store.read("t").inputFiles()) == 1
    append("c")
    assert collect_multiset(store.read("t")) == multiset((1, "a"), (1, "b"), (1, "c"))


@pytest.mark.parametrize("rows", [[], [(1, "a"), (None, "b")]])
def test_catalog_view_exposes_table_to_other_sessions(spark, store, rows):
    table_df = store.publish(
        "t", make_year_name_df(spark, *rows), partition_by=["year"]
    )
    store.publish_view("default.pairs", "t")
    view_df = spark.newSession().table("default.pairs")
    assert (view_df.dtypes, collect_multiset(view_df)) == (
        table_df.dtypes,
        multiset(*rows),
    )


def test_keyed_table_keeps_latest_version_across_upserts_and_compaction(spark, store):
    table = KeyedTable(store, "t", "name", ["year"])

    def upsert(*rows):
        with store.transaction() as txn:
            table.apply(txn, table.winners(make_year_name_df(spark, *rows)))
        return collect_multiset(table.read(), "name", "year")

    assert upsert((1, "a"), (2, "a"), (5, "b")) == multiset(("a", 2), ("b", 5))
    assert upsert((3, "a"), (4, "b"), (1, "c")) == multiset(
        ("a", 3), ("b", 5), ("c", 1)
    )
    assert upsert((3, "a"), (2, "c")) == multiset(("a", 3), ("b", 5), ("c", 2))
    table.compact()
    assert store.read("t").count() == 3
    assert upsert((9, "b"), (1, "a")) == multiset(("a", 3), ("b", 9), ("c", 2))


def test_repeated_upserts_keep_directories_and_superseded_rows_bounded(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "WRITES_PER_MERGE", 2)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 200)
    table = KeyedTable(store, "t", "name", ["year"])
    for year in range(10):
        with store.transaction() as txn:
            table.apply(
                txn,
                table.winners(
                    make_year_name_df(spark, (year, "a"), (year, f"only {year}"))
                ),
            )
        assert len(store.locations("t")) <= 3
    assert collect_multiset(table.read()) == multiset(
        (9, "a"), *((year, f"only {year}") for year in range(10))
    )
    assert store.read("t").filter("name = 'a'").count() == 3


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert Path(new_scratch_path(spark, "x")).parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
