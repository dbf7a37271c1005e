"""Parquet tables with atomic commits.

Overwriting a Parquet directory exposes partial data to readers, and retrying an append duplicates
rows. To avoid both, every write goes to a new directory, and a small versioned commit file then
lists the directories that make up each table::

    <path>/writes/write=<table>-<generation>-<id>/...parquet
    <path>/_commits/<version>.json

Files are never overwritten or deleted. An interrupted job leaves only unreferenced directories
and is safe to rerun. A store supports a single writer and any number of concurrent readers.

Clients read through Spark catalog views, which each commit updates to reference its directories.
"""

import json
import re
import threading
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stormledger.functions.sql import literal, quoted
from stormledger.parallel import run_in_parallel
from stormledger.session import SCAN_BYTES_PER_WRITING_TASK, partitioned_write
from stormledger.sources.files import Folder
from stormledger.workspace import new_scratch_path

# Spark replaces a view by dropping it first, so catalog access must be serialized across threads.
CATALOG_LOCK = threading.RLock()
WRITES_PER_MERGE = 8

_VIEW_COMMENT = "Published by stormledger"
# A write task buffers one row group per open file, and each downstream task reads at least one.
_SMALL_ROW_GROUPS = {"parquet.block.size": SCAN_BYTES_PER_WRITING_TASK}


class TableStore:
    """Named tables stored under ``path``, which defaults to a new scratch directory.

    Views are created in ``database``, which defaults to the session's current database.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.database = database or spark.catalog.currentDatabase()
        self.folder = Folder(spark, path or new_scratch_path(spark, "tables"))
        self._version = 0
        self._commit = json.dumps({"tables": {}, "marks": {}, "views": {}})

    @property
    def version(self) -> int:
        """The number of commits so far."""
        self._catch_up()
        return self._version

    def has(self, name: str) -> bool:
        return name in self._state()["tables"]

    def mark(self, name: str, default: int = 0) -> int:
        """Return a progress counter that was committed atomically with the data."""
        return self._state()["marks"].get(name, default)

    def locations(self, name: str) -> list[str]:
        """Return a table's current Parquet directories, for clients that read files directly."""
        return [
            f"{self.folder.uri}/{folder}" for folder in self._table(name)["folders"]
        ]

    def read(self, name: str) -> DataFrame:
        """Return the table's latest committed snapshot, which is unaffected by later commits."""
        return _scan(self, self._table(name))

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Create or replace a table and return a DataFrame over the stored data."""
        with self.transaction() as txn:
            return txn.replace(name, df, partition_by)

    def publish_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several independent tables in one transaction, writing them in parallel."""
        with self.transaction() as txn:
            run_in_parallel(
                self.spark, *(partial(txn.replace, *table) for table in tables.items())
            )

    def publish_view(
        self, view: str, name: str, columns: Iterable[str] = (), condition: str = "true"
    ) -> None:
        """Create or replace a catalog view kept in sync with a table. No rows are copied."""
        self._table(name)
        with self.transaction() as txn:
            txn.show(view, name, columns, condition)

    def drop_views(self, pattern: str, keep: Sequence[str]) -> None:
        """Drop this library's views matching ``pattern``, except ``keep``. No data is deleted."""
        with CATALOG_LOCK:
            if not self.spark.catalog.databaseExists(self.database):
                return
            views_df = self.spark.sql(f"SHOW VIEWS IN {quoted(self.database)}")
            for _, name, is_temporary in views_df.collect():
                if is_temporary or name in keep or not re.fullmatch(pattern, name):
                    continue
                view = f"{quoted(self.database)}.{quoted(name)}"
                if self.spark.catalog.getTable(view).description == _VIEW_COMMENT:
                    self.spark.sql(f"DROP VIEW {view}")

    def qualified(self, view: str) -> str:
        """Return the database-qualified view name."""
        return view if "." in view else f"{self.database}.{view}"

    def compact(self, name: str) -> None:
        """Compact the small files left by repeated appends without changing the data."""
        table = self._table(name)
        if any(map(_is_write_root, table["folders"][1:])):
            df = self.read(name).hint("rebalance", *table["partition_by"])
            self.publish(name, df, table["partition_by"])

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction that commits when the ``with`` block exits without an error."""
        txn = Transaction(self, **self._state())
        base_version = self._version
        base_commit = self._commit
        yield txn
        new_commit = json.dumps(
            {"tables": txn.tables, "marks": txn.marks, "views": txn.views}
        )
        if new_commit != base_commit:
            self.folder.create_text(_commit_path(base_version + 1), new_commit)
        base_tables = json.loads(base_commit)["tables"]
        view_updates = [
            partial(self._create_view, view, txn.tables[name], *selection)
            for view, (name, *selection) in txn.views.items()
            if name in txn.tables
            and (view in txn.shown or txn.tables[name] != base_tables.get(name))
        ]
        if view_updates:
            with CATALOG_LOCK:
                run_in_parallel(self.spark, *view_updates)

    def _create_view(
        self, view: str, table: dict, columns: list[str], condition: str
    ) -> None:
        df, root = _scan(self, table), self.folder.uri
        dtypes = dict(df.dtypes)
        view_dtypes = {quoted(column): dtypes[column] for column in columns or dtypes}
        if not df.isEmpty():
            path_glob = quoted(f"{root}/{{{','.join(table['folders'])}}}")
            source = (
                f"parquet.{path_glob} WITH ('basePath' = {literal(f'{root}/writes')})"
            )
            cast_exprs = (
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in view_dtypes.items()
            )
            query = f"SELECT {', '.join(cast_exprs)} FROM {source} WHERE {condition}"
        else:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {column}"
                for column, dtype in view_dtypes.items()
            )
            query = f"SELECT {', '.join(null_exprs)} LIMIT 0"
        *database, name = map(quoted, view.split("."))
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {'.'.join(database)}")
        view = ".".join([*database, name])
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} COMMENT '{_VIEW_COMMENT}' AS {query}"
        )

    def _table(self, name: str) -> dict:
        tables = self._state()["tables"]
        if name not in tables:
            raise LookupError(
                f"no table {name!r} has been published in {self.folder.uri}"
            )
        return tables[name]

    def _state(self) -> dict:
        self._catch_up()
        return json.loads(self._commit)

    def _catch_up(self) -> None:
        """Load the latest commit using exponential search, as streaming can create many commits."""
        latest_version, step = self._version, 1
        while step:
            if self.folder.exists(_commit_path(latest_version + step)):
                latest_version = latest_version + step
                step = step * 2
            else:
                step //= 2
        if latest_version != self._version:
            self._version, self._commit = latest_version, self.folder.read_text(
                _commit_path(latest_version)
            )


class Transaction:
    """Writes staged for commit. Each write returns only its own rows, read back from storage."""

    def __init__(
        self, store: TableStore, tables: dict[str, dict], marks: dict, views: dict
    ):
        self.store = store
        self.tables = tables
        self.marks = marks
        self.views = views
        self.shown: set[str] = set()

    def read(self, name: str) -> DataFrame:
        """Read a table, including this transaction's uncommitted writes."""
        return _scan(self.store, self.tables[name])

    def show(
        self, view: str, name: str, columns: Iterable[str] = (), condition: str = "true"
    ) -> None:
        """Register a catalog view that tracks a table from this commit on. No rows are copied."""
        view = self.store.qualified(view)
        self.views[view] = [name, list(columns), condition]
        self.shown.add(view)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> DataFrame:
        """Replace the entire table with ``df``."""
        self.forget(name)
        return self.append(name, df, partition_by, **options)

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = (), **options
    ) -> DataFrame:
        """Append ``df``, creating the table if needed. ``options`` are passed to Spark's writer."""
        table = self._table(name, df, partition_by)
        folder = self._write(name, df, options)
        table["folders"].append(folder)
        return _scan(self.store, table, [folder])

    def merge_small_writes(self, name: str) -> None:
        """Compact the latest writes whenever enough of the same generation have accumulated.

        When called after each append, this keeps both the directory count and write amplification
        logarithmic in the number of appends.
        """
        table = self.tables[name]
        while len(latest_folders := table["folders"][-WRITES_PER_MERGE:]) < len(
            table["folders"]
        ):
            generation, *other_generations = {
                int(folder.split("-")[-2]) for folder in latest_folders
            }
            if other_generations:
                return
            df = _scan(self.store, table, latest_folders).hint(
                "rebalance", *table["partition_by"]
            )
            table["folders"][-WRITES_PER_MERGE:] = [
                self._write(name, df, {}, generation + 1)
            ]

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        partitions: Iterable[tuple],
    ) -> DataFrame:
        """Replace the listed partitions with ``df``, leaving other partitions' files untouched.

        A listed partition with no rows in ``df`` becomes empty. Partition values must be numbers
        or strings that need no path escaping, and the table must only be written by this method.
        """
        table = self._table(name, df, partition_by)
        if not self.has_partitions(name):
            raise ValueError(f"table {name!r} was not written partition by partition")
        template = "".join(f"/{column}={{}}" for column in partition_by)
        suffixes = tuple(template.format(*values) for values in partitions)
        written_folders = []
        if suffixes:
            root = self._write(name, df, {})
            written_folders = [
                root + suffix
                for suffix in suffixes
                if self.store.folder.exists(root + suffix)
            ]
        table["folders"] = [
            f for f in table["folders"] if not f.endswith(suffixes)
        ] + written_folders
        return _scan(self.store, table, written_folders)

    def has_partitions(self, name: str) -> bool:
        """Return whether the table exists and its layout supports ``replace_partitions``."""
        return name in self.tables and not any(
            map(_is_write_root, self.tables[name]["folders"])
        )

    def forget(self, name: str) -> None:
        """Unregister a table if it exists, without deleting its files."""
        self.tables.pop(name, None)

    def _table(self, name: str, df: DataFrame, partition_by: Sequence[str]) -> dict:
        """Get or create the table's metadata, validating that the schema and partitioning match."""
        new_table = {
            "schema": df.schema.jsonValue(),
            "partition_by": list(partition_by),
            "folders": [],
        }
        stored_spec, incoming_spec = (
            f"{StructType.fromJson(table['schema']).simpleString()} by {table['partition_by']}"
            for table in (self.tables.setdefault(name, new_table), new_table)
        )
        if stored_spec != incoming_spec:
            raise ValueError(f"table {name!r} holds {stored_spec}, not {incoming_spec}")
        return self.tables[name]

    def _write(
        self, name: str, df: DataFrame, options: dict, generation: int = 0
    ) -> str:
        folder = f"writes/write={name}-{generation}-{uuid.uuid4().hex[:16]}"
        partition_by = self.tables[name]["partition_by"]
        if partition_by:
            options = _SMALL_ROW_GROUPS | options
        writer = df.write.options(**options).partitionBy(*partition_by)
        with partitioned_write(df.sparkSession) if partition_by else nullcontext():
            writer.parquet(f"{self.store.folder.uri}/{folder}")
        return folder


def _is_write_root(folder: str) -> bool:
    """Return whether ``folder`` is the root of a write rather than a partition directory."""
    return folder.count("/") == 1


def _commit_path(version: int) -> str:
    return f"_commits/{version:012d}.json"


def _scan(
    store: TableStore, table: dict, folders: Sequence[str] | None = None
) -> DataFrame:
    """Read a table, optionally restricted to the given ``folders``."""
    root = store.folder.uri
    schema = StructType.fromJson(table["schema"])
    folders = table["folders"] if folders is None else folders
    reader = store.spark.read.schema(schema)
    if folders:
        reader = reader.option("basePath", f"{root}/writes")
    df = reader.parquet(*(f"{root}/{folder}" for folder in folders))
    return df.selectExpr(*map(quoted, schema.names))
