"""Streaming tables built from individual reports: new, late, corrected and redelivered events."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stormledger.layers.register import quarantine_reports_without_id
from stormledger.operators.cleaning import to_silver
from stormledger.operators.columns import derive_columns, union_all
from stormledger.operators.facts import restrict_to_states, to_gold
from stormledger.operators.versions import ARRIVAL_VERSION_COLUMNS
from stormledger.parallel import run_in_parallel
from stormledger.schemas import GOLD_TYPES, MONEY_TOTAL, to_ddl
from stormledger.session import settings
from stormledger.sources.files import Folder
from stormledger.sources.inputs import INPUT_TYPES
from stormledger.sources.keyed import KeyedTable
from stormledger.sources.store import TableStore, Transaction
from stormledger.streaming.sink import UNLIMITED_FILE_AGE, start_stream
from stormledger.workspace import materialize

BATCH_BYTES = 2**30

_ARRIVAL_SCHEMA = to_ddl(INPUT_TYPES["storm_arrivals"])
_REPLAY_TABLE = "replayed_arrivals"


def read_arrivals(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a folder of Parquet report files as a stream.

    Each micro-batch contains at most ``batch_bytes`` of files, or a single larger file.
    """
    reader = spark.readStream.schema(_ARRIVAL_SCHEMA)
    return reader.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(path)


def replay_arrivals(store: TableStore, path: str, num_batches: int = 3) -> DataFrame:
    """Replay an arrivals table in about ``num_batches`` micro-batches, or more for large inputs.

    A folder is streamed in place. The file source cannot stream a single-file table, so it is
    split into multiple files in the store on first use.
    """
    arrivals_df = store.spark.read.schema(_ARRIVAL_SCHEMA).parquet(path)
    if Folder(store.spark, path).is_a_file():
        if not store.has(_REPLAY_TABLE):
            records_per_file = math.ceil(arrivals_df.count() / num_batches)
            with store.transaction() as txn:
                txn.replace(
                    _REPLAY_TABLE, arrivals_df, maxRecordsPerFile=records_per_file
                )
        (path,) = store.locations(_REPLAY_TABLE)
    bytes_per_batch = Folder(store.spark, path).size_bytes() // num_batches + 1
    return read_arrivals(store.spark, path, min(bytes_per_batch, BATCH_BYTES))


class ArrivalStream(ABC):
    """Base class for streams that incrementally update the store table ``name`` from arrivals."""

    name: str
    output_mode = "append"

    def __init__(self, store: TableStore):
        self.store = store

    @abstractmethod
    def prepare(self, arrivals_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that produce the input to ``write_batch``."""

    @abstractmethod
    def write_batch(self, txn: Transaction, batch_df: DataFrame) -> None:
        """Update the table with one prepared micro-batch."""

    def start(self, arrivals_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without ``every``, process the available data and stop."""

        def write_cached_batch(txn: Transaction, batch_df: DataFrame) -> None:
            try:
                self.write_batch(txn, batch_df.persist())
            finally:
                batch_df.unpersist()

        prepared_df = self.prepare(arrivals_df)
        return start_stream(
            prepared_df,
            self.store,
            self.name,
            write_cached_batch,
            every,
            self.output_mode,
        )

    def catch_up(self, arrivals_df: DataFrame) -> DataFrame:
        """Process all available data and return the updated table."""
        self.start(arrivals_df).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the table as of the last committed micro-batch."""
        return self.store.read(self.name)


class DeliveredFacts(ArrivalStream):
    """Facts for the 50 states, deduplicated by arrival ID with no limit on redelivery delay.

    A redelivery is an exact duplicate, including its arrival time. The table is partitioned by
    arrival month, so each batch is anti-joined against the months it spans. This avoids
    accumulating streaming state.
    """

    name = "delivered_facts"

    def prepare(self, arrivals_df: DataFrame) -> DataFrame:
        delivery_columns = ["arrival_id", "issued_at", "arrival_month"]
        with_month_df = derive_columns(
            arrivals_df, {"arrival_month": "year(arrived_at) * 100 + month(arrived_at)"}
        )
        return to_gold(
            to_silver(with_month_df, delivery_columns), delivery_columns
        ).selectExpr(*delivery_columns, *GOLD_TYPES)

    def write_batch(self, txn: Transaction, batch_df: DataFrame) -> None:
        facts_df = batch_df.dropDuplicates(["arrival_id"])
        if self.store.has(self.name):
            existing_df = _filter_to_batch_ranges(
                self.store.read(self.name), batch_df, "arrival_month", "arrival_id"
            )
            facts_df = facts_df.join(existing_df, "arrival_id", "left_anti")
        txn.append(self.name, facts_df, ["arrival_month"])
        txn.merge_small_writes(self.name)

    def read(self) -> DataFrame:
        return super().read().drop("arrival_month")


class LatestEvents(ArrivalStream):
    """The latest version of each event in any location. Reports without an ID are quarantined."""

    name = "latest_events"

    def __init__(self, store: TableStore):
        super().__init__(store)
        self.events = KeyedTable(store, self.name, "event_id", ARRIVAL_VERSION_COLUMNS)

    def prepare(self, arrivals_df: DataFrame) -> DataFrame:
        reports_df = arrivals_df.selectExpr(
            "*", "IF(event_id IS NULL, struct(*), NULL) AS unidentified"
        )
        return _to_event_versions(reports_df, "unidentified")

    def write_batch(self, txn: Transaction, batch_df: DataFrame) -> None:
        versions_df = batch_df.filter("event_id IS NOT NULL").drop("unidentified")
        missing_id_df = batch_df.filter("event_id IS NULL").select("unidentified.*")
        run_in_parallel(
            batch_df.sparkSession,
            lambda: quarantine_reports_without_id(txn, missing_id_df),
            lambda: self.events.apply(txn, self.events.winners(versions_df)),
        )

    def read(self) -> DataFrame:
        return self.events.read()


class StateRisk(ArrivalStream):
    """Event count, impact and risk by state and year, using the latest version of each event.

    Each batch adds its latest versions to the running totals and retracts the versions they
    supersede. Each sum tracks its count of non-null values, so it reverts to null when the last
    one is retracted.
    """

    name = "state_risk"

    _AMOUNTS = {
        "impact_usd": "financial_impact_usd",
        "risk_score": "severity_risk_score",
    }
    _COUNTED = ("state", "year", *_AMOUNTS.values())

    def __init__(self, store: TableStore):
        super().__init__(store)
        self.events = KeyedTable(
            store, "state_risk_events", "event_id", ARRIVAL_VERSION_COLUMNS
        )

    def prepare(self, arrivals_df: DataFrame) -> DataFrame:
        versions_df = _to_event_versions(arrivals_df.filter("event_id IS NOT NULL"))
        return versions_df.select("event_id", *ARRIVAL_VERSION_COLUMNS, *self._COUNTED)

    def write_batch(self, txn: Transaction, batch_df: DataFrame) -> None:
        upserts_df = materialize(self.events.winners(batch_df, recall=self._COUNTED))
        self.events.apply(txn, upserts_df)

        entry_dfs = [
            self._entries(upserts_df, +1),
            self._entries(upserts_df.select("previous.*"), -1),
        ]
        if self.store.has(self.name):
            entry_dfs.append(super().read())
        entries_df = union_all(entry_dfs)
        sum_exprs = (
            F.expr(f"CAST(sum({c}) AS {dtype}) AS {c}")
            for c, dtype in entries_df.dtypes[2:]
        )
        txn.replace(
            self.name,
            entries_df.groupBy("state", "year")
            .agg(*sum_exprs)
            .filter("event_count > 0"),
        )

    def read(self) -> DataFrame:
        sum_exprs = (
            f"IF({metric}_terms > 0, {metric}, NULL) AS {metric}"
            for metric in self._AMOUNTS
        )
        return super().read().selectExpr("state", "year", "event_count", *sum_exprs)

    def _entries(self, versions_df: DataFrame, sign: int) -> DataFrame:
        delta_exprs = [f"{sign}L AS event_count"]
        for metric, source_column in self._AMOUNTS.items():
            delta_exprs.append(
                f"CAST({sign} * {source_column} AS {MONEY_TOTAL}) AS {metric}"
            )
            delta_exprs.append(
                f"IF({source_column} IS NULL, 0L, {sign}L) AS {metric}_terms"
            )
        return restrict_to_states(versions_df).selectExpr("state", "year", *delta_exprs)


class QualityMonitor(ArrivalStream):
    """Counts of missing, invalid and late values by arrival date, with one state row per day."""

    name = "arrival_quality"
    output_mode = "complete"

    def __init__(
        self,
        store: TableStore,
        expected_years: tuple[int, int] = (2022, 2026),
        late_after_hours: int = 24,
    ):
        super().__init__(store)
        first_year, last_year = expected_years
        self.problems = {
            "missing_keys": "event_id IS NULL OR state IS NULL OR event_type IS NULL",
            "bad_begin_times": "begin_date_time IS NULL",
            "bad_damage": "damage_property_usd IS NULL OR damage_crops_usd IS NULL",
            "unexpected_years": f"(year BETWEEN {first_year:d} AND {last_year:d}) IS NOT TRUE",
            "late_rows": f"arrived_at > issued_at + INTERVAL '{late_after_hours:d}' HOUR",
        }

    def prepare(self, arrivals_df: DataFrame) -> DataFrame:
        count_exprs = (
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in self.problems.items()
        )
        return (
            to_silver(arrivals_df, ["issued_at", "arrived_at"])
            .groupBy(F.expr("date(arrived_at) AS arrival_date"))
            .agg(F.count("*").alias("row_count"), *count_exprs)
        )

    def start(self, arrivals_df: DataFrame, every: str | None = None) -> StreamingQuery:
        # Spark writes one state file per shuffle partition per batch, regardless of state size.
        with settings(arrivals_df.sparkSession, {"spark.sql.shuffle.partitions": 2}):
            return super().start(arrivals_df, every)

    def write_batch(self, txn: Transaction, batch_df: DataFrame) -> None:
        txn.replace(self.name, batch_df)


def _filter_to_batch_ranges(
    target_df: DataFrame, batch_df: DataFrame, *columns: str
) -> DataFrame:
    """Filter the target table to the batch's min/max range in each column to enable file skipping."""
    ranges_df = batch_df.selectExpr(
        *(f"array(min({column}), max({column}))" for column in columns)
    )
    for column, (min_value, max_value) in zip(columns, ranges_df.first()):
        target_df = target_df.filter(F.col(column).between(min_value, max_value))
    return target_df


def _to_event_versions(arrivals_df: DataFrame, *extra_columns: str) -> DataFrame:
    passthrough_columns = (*ARRIVAL_VERSION_COLUMNS, *extra_columns)
    return to_gold(
        to_silver(arrivals_df, passthrough_columns), passthrough_columns, scope="all"
    ).selectExpr(
        "event_id",
        "arrival_id",
        "issued_at",
        "state",
        "event_type",
        "year",
        "begin_datetime",
        "financial_impact_usd",
        "severity_risk_score",
        *extra_columns,
    )
