"""Raw layer for individual reports, storing each arrival unmodified and exactly once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.numbers import to_whole_number
from stormledger.operators.columns import derive_columns
from stormledger.operators.joins import Lookup
from stormledger.operators.versions import ARRIVAL_VERSION_COLUMNS
from stormledger.sources.inputs import INPUT_TYPES
from stormledger.sources.store import TableStore

# Partition by the report's year, falling back to the year of issued_at if it is missing or invalid.
_PARSED_YEAR = to_whole_number("year", "int")
_SOURCE_YEAR = (
    f"IF({_PARSED_YEAR} BETWEEN 1900 AND 2100, {_PARSED_YEAR}, year(issued_at))"
)


class ArrivalLog:
    """Append-only log of arrivals, each tagged with the ``batch_no`` that first ingested it."""

    def __init__(self, store: TableStore):
        self.store = store

    @property
    def batches(self) -> int:
        """The last committed batch number, or 0 if no batch has been committed."""
        return self.store.mark("arrival_batches")

    def take_in(self, arrivals_df: DataFrame) -> None:
        """Append new arrivals, deduplicated by ``arrival_id``. Skip the write if none are new."""
        new_df = arrivals_df.select(*INPUT_TYPES["storm_arrivals"])
        if self.batches:
            existing_df = self.store.read("arrival_log").select("arrival_id")
            new_ids = Lookup.of(
                new_df.select("arrival_id")
                .distinct()
                .join(existing_df, "arrival_id", "anti")
            )
            if new_ids.is_empty:
                return
            new_df = new_ids.join_to(new_df, ["arrival_id"], "left_semi")
        with self.store.transaction() as txn:
            txn.marks["arrival_batches"] = batch_no = self.batches + 1
            metadata_exprs = {"batch_no": str(batch_no), "source_year": _SOURCE_YEAR}
            batch_df = derive_columns(
                new_df.dropDuplicates(["arrival_id"]), metadata_exprs
            )
            txn.append("arrival_log", batch_df, ["source_year"])
            txn.merge_small_writes("arrival_log")

    def rows(self) -> DataFrame:
        """Return all ingested versions of every event."""
        return self.store.read("arrival_log").filter("event_id IS NOT NULL")

    def newest(self) -> Lookup:
        """Return ``arrival_id``, ``batch_no`` and ``source_year`` of each event's latest version."""
        version = F.max(
            F.struct(*ARRIVAL_VERSION_COLUMNS, "batch_no", "source_year")
        ).alias("version")
        latest_df = self.rows().groupBy("event_id").agg(version)
        return Lookup.of(latest_df.select("event_id", "version.*").drop("issued_at"))

    def quarantine(self) -> DataFrame:
        """Return the arrivals excluded from processing because they have no event ID."""
        missing_id_df = self.store.read("arrival_log").filter("event_id IS NULL")
        return derive_columns(missing_id_df, {"reason": "'missing_event_id'"})
