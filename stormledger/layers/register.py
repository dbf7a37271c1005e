"""Silver table with one row per event, updated by upserting individual reports."""

from pyspark.sql import DataFrame

from stormledger.operators.cleaning import to_silver
from stormledger.operators.columns import derive_columns
from stormledger.operators.versions import ARRIVAL_VERSION_COLUMNS, dedup_events
from stormledger.parallel import run_in_parallel
from stormledger.schemas import SILVER_TYPES, SOURCE_COLUMNS
from stormledger.sources.keyed import KeyedTable
from stormledger.sources.store import TableStore, Transaction

QUARANTINE_TABLE = "reports_without_id"


def quarantine_reports_without_id(txn: Transaction, reports_df: DataFrame) -> None:
    """Quarantine reports that have no event ID, unmodified. Each arrival is stored only once."""
    missing_id_df = reports_df.filter("event_id IS NULL")
    arrivals_df = missing_id_df.filter("arrival_id IS NOT NULL").distinct()
    if txn.store.has(QUARANTINE_TABLE):
        arrivals_df = arrivals_df.join(
            txn.store.read(QUARANTINE_TABLE), "arrival_id", "left_anti"
        )
    new_df = missing_id_df.filter("arrival_id IS NULL").unionByName(arrivals_df)
    reason = "'missing_event_id' AS reason"
    txn.append(
        QUARANTINE_TABLE,
        new_df.selectExpr(*SOURCE_COLUMNS, *ARRIVAL_VERSION_COLUMNS, reason),
    )
    txn.merge_small_writes(QUARANTINE_TABLE)


class EventRegister:
    """Table holding the latest version of each event from the yearly files and later arrivals."""

    def __init__(self, store: TableStore):
        self.store = store
        self.events = KeyedTable(store, "events", "event_id", ARRIVAL_VERSION_COLUMNS)

    def start(self, raw_df: DataFrame) -> None:
        """Initialize the register from raw rows unless it exists. Any arrival supersedes them."""
        if self.store.has(self.events.name):
            return
        null_version_exprs = {
            "issued_at": "CAST(NULL AS timestamp_ntz)",
            "arrival_id": "bigint(NULL)",
        }
        reports_df = derive_columns(raw_df, null_version_exprs)
        events_df = to_silver(
            dedup_events(reports_df.filter("event_id IS NOT NULL")),
            ARRIVAL_VERSION_COLUMNS,
        )
        self._commit(derive_columns(events_df, {"change_kind": "'kept'"}), reports_df)

    def merge(self, arrivals_df: DataFrame) -> None:
        """Upsert a batch of arrivals.

        A stored row is replaced only by a newer version, so batches may arrive out of order,
        overlap or be replayed.
        """
        reports_df = to_silver(
            arrivals_df.filter("event_id IS NOT NULL"), ARRIVAL_VERSION_COLUMNS
        )
        upserts_df = self.events.winners(reports_df, recall=["change_kind"])
        change_kind = (
            "IF(previous.change_kind IN ('kept', 'updated'), 'updated', 'inserted')"
        )
        self._commit(
            derive_columns(upserts_df, {"change_kind": change_kind}), arrivals_df
        )

    def read(self) -> DataFrame:
        """Return each event with its arrival ID, if any, and change kind (kept/updated/inserted)."""
        return self.events.read().selectExpr(*SILVER_TYPES, "arrival_id", "change_kind")

    def quarantine(self) -> DataFrame:
        """Return the reports that could not be merged because they have no event ID."""
        return self.store.read(QUARANTINE_TABLE)

    def _commit(self, upserts_df: DataFrame, reports_df: DataFrame) -> None:
        with self.store.transaction() as txn:
            run_in_parallel(
                self.store.spark,
                lambda: self.events.apply(txn, upserts_df),
                lambda: quarantine_reports_without_id(txn, reports_df),
            )
