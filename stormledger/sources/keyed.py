"""A merge-on-read table with one current row per key, maintained by batch upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators import joins
from stormledger.operators.columns import derive_columns
from stormledger.operators.joins import Lookup
from stormledger.operators.versions import get_latest_per_key
from stormledger.sources.store import TableStore, Transaction


@dataclass(frozen=True)
class KeyedTable:
    """A table of the latest row for each non-null ``key``, as ordered by the ``version`` columns.

    Corrections are spread across the table, so copy-on-write would rewrite nearly every file on
    each merge. Instead, a merge appends only the upserted rows, each tagged with the merge number
    of the row it supersedes, and reads filter out superseded rows. The table is compacted once
    the superseded keys exceed the broadcast threshold, so reads never shuffle it.
    """

    store: TableStore
    name: str
    key: str
    version: Sequence[str]

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self.store.read(self.name)).drop("_merge", "_displaces")

    def winners(self, incoming_df: DataFrame, recall: Sequence[str] = ()) -> DataFrame:
        """Return the latest incoming row per key, if it is new or newer than the stored row.

        The ``previous`` struct holds the ``recall`` columns of the row it would supersede, and is
        null for a new key. Only the table's key, version and ``recall`` columns are scanned.
        """
        latest_df = get_latest_per_key(incoming_df, self.key, self.version)
        if not self.store.has(self.name):
            previous = F.struct("_merge", *self.version, *recall)
            inserts_df = latest_df.withColumn("_merge", F.lit(0))
            return inserts_df.withColumn(
                "previous", F.when(F.lit(False), previous)
            ).drop("_merge")
        stored_df = self.previous(
            Lookup.of(incoming_df.select(self.key).distinct()), recall
        )
        stored_version = F.struct(*(f"previous.{column}" for column in self.version))
        return (
            latest_df.join(stored_df, self.key, "left")
            .filter(
                F.col("previous").isNull() | (F.struct(*self.version) > stored_version)
            )
            .selectExpr(*incoming_df.columns, "previous")
        )

    def previous(self, keys: Lookup, recall: Sequence[str] = ()) -> DataFrame:
        """Return each matching key with the ``previous`` struct needed to supersede its row."""
        return (
            keys.join_to(self.store.read(self.name), [self.key], "left_semi")
            .groupBy(self.key)
            .agg(F.max(F.struct("_merge", *self.version, *recall)).alias("previous"))
        )

    def apply(self, txn: Transaction, upserts_df: DataFrame) -> None:
        """Upsert rows into the table. Call at most once per table in a transaction."""
        merge_count_key = f"{self.name}_merges"
        txn.marks[merge_count_key] = merge_no = txn.marks.get(merge_count_key, 0) + 1
        displaces_expr = (
            "previous._merge" if "previous" in upserts_df.columns else "int(NULL)"
        )
        tagged_df = derive_columns(
            upserts_df, {"_merge": str(merge_no), "_displaces": displaces_expr}
        )
        appended_df = txn.append(self.name, tagged_df.drop("previous"))
        displaced_bytes_key = f"{self.name}_displaced_bytes"
        added_bytes = self._displaced(appended_df).size_bytes if merge_no > 1 else 0
        txn.marks[displaced_bytes_key] = (
            txn.marks.get(displaced_bytes_key, 0) + added_bytes
        )
        if added_bytes and txn.marks[displaced_bytes_key] > joins.BROADCAST_BYTES:
            self._compact(txn)
        else:
            txn.merge_small_writes(self.name)

    def compact(self) -> None:
        """Force a compaction, rewriting the table without its superseded rows."""
        with self.store.transaction() as txn:
            self._compact(txn)

    def _compact(self, txn: Transaction) -> None:
        current_df = self._current(txn.read(self.name))
        txn.replace(self.name, derive_columns(current_df, {"_displaces": "int(NULL)"}))
        txn.marks[f"{self.name}_displaced_bytes"] = 0

    def _displaced(self, stored_df: DataFrame) -> Lookup:
        updates_df = stored_df.filter("_displaces IS NOT NULL")
        return Lookup.of_stored(
            updates_df.select(self.key, F.col("_displaces").alias("_merge"))
        )

    def _current(self, stored_df: DataFrame) -> DataFrame:
        current_df = self._displaced(stored_df).join_to(
            stored_df, [self.key, "_merge"], "left_anti"
        )
        return current_df.selectExpr(*stored_df.columns)
