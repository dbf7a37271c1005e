"""Persistent version history of every event, for reproducing point-in-time results."""

from datetime import datetime

from pyspark.sql import DataFrame

from stormledger.functions.sql import literal
from stormledger.layers.arrivals import ArrivalLog
from stormledger.operators.columns import derive_columns
from stormledger.operators.facts import DEFAULT_WEIGHTS, RiskWeights
from stormledger.operators.history import build_event_history, build_initial_history
from stormledger.operators.joins import Lookup
from stormledger.operators.versions import ARRIVAL_VERSION_COLUMNS, dedup_events
from stormledger.parallel import run_in_parallel
from stormledger.schemas import GOLD_TYPES, SOURCE_COLUMNS
from stormledger.sources.keyed import KeyedTable
from stormledger.sources.store import TableStore


class EventHistory:
    """SCD Type 2 table holding each event version with its facts and validity period.

    All raw versions are retained, including no-op updates, because a late-arriving version can fall
    between two identical ones. Each batch rewrites only the affected events, in a single commit.
    """

    def __init__(self, store: TableStore, weights: RiskWeights = DEFAULT_WEIGHTS):
        self.store = store
        self.weights = weights
        self.arrivals = ArrivalLog(store)
        self.periods = KeyedTable(store, "history", "event_id", ["version_no"])

    def start(self, raw_df: DataFrame) -> None:
        """Initialize the history from each event's latest raw row. No-op if it already exists."""
        if self.store.has(self.periods.name):
            return
        events_df = dedup_events(raw_df.filter("event_id IS NOT NULL")).select(
            *SOURCE_COLUMNS
        )
        missing_id_df = derive_columns(
            raw_df.filter("event_id IS NULL"), {"reason": "'missing_event_id'"}
        )
        with self.store.transaction() as txn:
            originals_df, _ = run_in_parallel(
                self.store.spark,
                lambda: txn.replace("originals", events_df),
                lambda: txn.replace(
                    "originals_without_id", missing_id_df.hint("rebalance")
                ),
            )
            self.periods.apply(txn, build_initial_history(originals_df, self.weights))

    def merge(self, arrivals_df: DataFrame) -> None:
        """Merge a batch of arrivals. Batches may arrive out of order, overlap or be replayed."""
        self.arrivals.take_in(arrivals_df)
        last_merged_batch = self.store.mark("history_through")
        latest_batch = self.arrivals.batches
        if last_merged_batch == latest_batch:
            return
        log_df = self.arrivals.rows()
        affected_ids = Lookup.of(
            log_df.filter(f"batch_no > {last_merged_batch}")
            .select("event_id")
            .distinct()
        )
        versions_df = log_df.select(
            *SOURCE_COLUMNS, *ARRIVAL_VERSION_COLUMNS
        ).unionByName(self.store.read("originals"), allowMissingColumns=True)
        history_df = build_event_history(
            affected_ids.join_to(versions_df, ["event_id"], "left_semi"), self.weights
        )
        # An event's new first version supersedes all rows written by its previous merge.
        previous_df = derive_columns(
            self.periods.previous(affected_ids), {"version_no": "1"}
        )
        updates_df = history_df.join(previous_df, ["event_id", "version_no"], "left")
        with self.store.transaction() as txn:
            self.periods.apply(txn, updates_df.select(*history_df.columns, "previous"))
            txn.marks["history_through"] = latest_batch

    def read(self) -> DataFrame:
        """Return one row per version, with the fact columns followed by ``PERIOD_COLUMNS``."""
        return self.periods.read()

    def as_of(self, timestamp: datetime | str) -> DataFrame:
        """Return the facts for all locations, using the versions in effect at a UTC timestamp."""
        as_of_expr = f"CAST({literal(str(timestamp))} AS timestamp_ntz)"
        is_outside_period = f"valid_from > {as_of_expr} OR valid_to <= {as_of_expr}"
        return (
            self.read().filter(f"({is_outside_period}) IS NOT TRUE").select(*GOLD_TYPES)
        )

    def quarantine(self) -> DataFrame:
        """Return the raw rows and arrivals excluded from the history for having no event ID."""
        return self.store.read("originals_without_id").unionByName(
            self.arrivals.quarantine(), allowMissingColumns=True
        )
