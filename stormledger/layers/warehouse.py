"""Raw, silver and gold layers in one folder, updated incrementally from files and event reports."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.sql import is_in
from stormledger.layers.arrivals import ArrivalLog
from stormledger.layers.raw import PARTITION_COLUMNS, RawLayer
from stormledger.operators.checks import (
    REPORTING_YEARS,
    Assertions,
    build_layer_assertions,
    quality_report,
)
from stormledger.operators.cleaning import to_silver
from stormledger.operators.columns import derive_columns, union_all
from stormledger.operators.facts import DEFAULT_WEIGHTS, RiskWeights, to_gold
from stormledger.operators.joins import Lookup
from stormledger.operators.reports import dashboard_figures
from stormledger.parallel import run_in_parallel
from stormledger.schemas import GOLD_TYPES, LINEAGE_COLUMNS, SILVER_TYPES
from stormledger.sources.landing import LandingFolder
from stormledger.sources.store import TableStore, Transaction
from stormledger.vocabulary import US_STATES

SILVER_VIEW = "silver_storm_events"
GOLD_VIEW = "gold_storm_events"

_LINEAGE = (*LINEAGE_COLUMNS, "feed_group")
# Individual event reports get a dedicated partition within each year.
_DEFAULT_FEED_GROUP = {"feed_group": "'arrivals'"}
_FEW_TASKS = 100


class Warehouse:
    """Medallion warehouse: raw keeps the full history; silver and gold hold the current records.

    A file supersedes earlier revisions of the same feed and year. The latest individual report for
    an event supersedes all other rows with that event ID, including rows loaded later.

    Each step commits independently and skips completed work, so an interrupted run can be resumed
    by repeating the same call.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        weights: RiskWeights = DEFAULT_WEIGHTS,
        database: str | None = None,
    ):
        self.store = TableStore(spark, path, database)
        self.raw = RawLayer(self.store)
        self.arrivals = ArrivalLog(self.store)
        self.weights = weights

    def current_rows(self) -> DataFrame:
        """Return the raw rows not superseded by a file revision or a newer report."""
        return self._current_rows("true", self._corrections())

    def silver(self) -> DataFrame:
        """Return the cleaned table, including lineage columns."""
        return self.store.read("silver").drop("feed_group")

    def gold(self) -> DataFrame:
        """Return the fact table, including lineage columns."""
        return self.store.read("gold").drop("feed_group")

    def build(
        self, landing: LandingFolder, assertions: Mapping[str, Assertions] | None = None
    ) -> DataFrame:
        """Load new files, refresh silver and gold, publish views and return the quality report."""
        self.raw.load_files(landing)
        self.refresh()
        self.publish_to_catalog()
        return self.check(assertions)

    def update(
        self,
        landing: LandingFolder | None = None,
        arrivals: DataFrame | None = None,
        years: Sequence[int] = REPORTING_YEARS,
    ) -> None:
        """Ingest new data and refresh silver, gold, ``dashboard`` and ``quality``.

        Failed assertions do not drop rows. If there is no new input, all tables are unchanged.
        """
        if landing is not None:
            self.raw.load_files(landing)
        if arrivals is not None:
            self.arrivals.take_in(arrivals)
        self.refresh()
        with self.store.transaction() as txn:
            report_version = [txn.marks.get("refreshes"), *years]
            if txn.marks.get("reported_on") == report_version:
                return
            txn.marks["reported_on"] = report_version
            tables = {"silver": self.silver(), "gold": self.gold()}
            run_in_parallel(
                self.store.spark,
                lambda: txn.replace("dashboard", dashboard_figures(tables["gold"])),
                lambda: txn.replace(
                    "quality", quality_report(tables, build_layer_assertions(years))
                ),
            )

    def refresh(self) -> list[Row]:
        """Rebuild and return the partitions affected by new current files or reports.

        Silver and gold are committed atomically. All partitions are rebuilt if the risk weights
        have changed or either table has been fully overwritten since the last refresh.
        """
        weights = asdict(self.weights)
        watermarks = {
            "refreshed_through": self.raw.loads,
            "corrected_through": self.arrivals.batches,
        }
        with self.store.transaction() as txn:
            committed = {key: txn.marks.get(key, 0) for key in watermarks}
            can_update = all(map(txn.has_partitions, ("silver", "gold")))
            if not (can_update and weights.items() <= txn.marks.items()):
                txn.forget("silver")
                txn.forget("gold")
                committed = dict.fromkeys(watermarks, 0)
            if committed == watermarks:
                return []
            corrections = self._corrections()
            stale = self._stale_partitions(txn, corrections, **committed)
            cleaned_df = to_silver(
                self._current_rows(_build_partition_filter(stale), corrections),
                _LINEAGE,
            )
            silver_df = txn.replace_partitions(
                "silver", cleaned_df, PARTITION_COLUMNS, stale
            )
            gold_df = to_gold(silver_df, _LINEAGE, weights=self.weights)
            txn.replace_partitions("gold", gold_df, PARTITION_COLUMNS, stale)
            txn.marks.update(
                weights | watermarks, refreshes=txn.marks.get("refreshes", 0) + 1
            )
        return stale

    def check(self, assertions: Mapping[str, Assertions] | None = None) -> DataFrame:
        """Run the assertions and store the results. Failures are reported but do not drop rows."""
        tables = {"silver": self.silver(), "gold": self.gold()}
        report_df = quality_report(tables, assertions or build_layer_assertions())
        return self.store.publish("quality", report_df)

    def publish_to_catalog(self, database: str | None = None) -> None:
        """Register SQL views for the yearly raw data, silver, gold and the dashboard, if any."""
        store = TableStore(
            self.store.spark, self.store.folder.uri, database or self.store.database
        )
        RawLayer(store).publish_views()
        with store.transaction() as txn:
            txn.show(SILVER_VIEW, "silver", SILVER_TYPES)
            txn.show(GOLD_VIEW, "gold", GOLD_TYPES)
            txn.show("dashboard", "dashboard")

    def reconcile(self) -> DataFrame:
        """Reconcile counts of staged records and event reports across layers, per source year.

        Each count is taken directly from its own layer, never derived from another, so
        ``balanced`` is false if a layer has missing or duplicated rows or is stale.
        """
        silver_df, raw_dfs, superseded_dfs = (
            self.silver(),
            [self.raw.rows()],
            [self.raw.superseded_rows()],
        )
        if corrections := self._corrections():
            raw_dfs.append(self.arrivals.rows())
            superseded_dfs += [
                corrections.join_to(self.raw.current_rows(), ["event_id"], "left_semi"),
                corrections.join_to(self.arrivals.rows(), ["arrival_id"], "left_anti"),
            ]
        metric_dfs = {
            "accepted_files": self.raw.manifest().filter("status = 'loaded'"),
            "rejected_records": self.raw.quarantine().filter("reason = 'field_count'"),
            "raw_rows": union_all(df.select("source_year") for df in raw_dfs),
            "superseded_rows": union_all(
                df.select("source_year") for df in superseded_dfs
            ),
            "silver_rows": silver_df,
            "excluded_rows": silver_df.filter(
                f"{is_in('state', US_STATES)} IS NOT TRUE"
            ),
            "gold_rows": self.gold(),
        }
        balanced_expr = (
            "raw_rows = superseded_rows + silver_rows"
            " AND silver_rows = gold_rows + excluded_rows AS balanced"
        )
        tagged_dfs = (
            df.selectExpr("source_year", f"'{name}' AS figure")
            for name, df in metric_dfs.items()
        )
        return (
            union_all(tagged_dfs)
            .groupBy("source_year")
            .agg(
                *(
                    F.expr(f"count_if(figure = '{name}') AS {name}")
                    for name in metric_dfs
                )
            )
            .selectExpr("*", balanced_expr)
        )

    def _corrections(self) -> Lookup | None:
        return self.arrivals.newest() if self.arrivals.batches else None

    def _current_rows(self, condition: str, corrections: Lookup | None) -> DataFrame:
        raw_df = self.raw.current_rows(condition)
        if not corrections:
            return raw_df
        reports_df = derive_columns(
            self.arrivals.rows(), _DEFAULT_FEED_GROUP | {"loaded_at": "arrived_at"}
        )
        reports_df = corrections.join_to(
            reports_df.filter(condition), ["arrival_id"], "left_semi"
        )
        uncorrected_df = corrections.join_to(raw_df, ["event_id"], "left_anti")
        return uncorrected_df.unionByName(reports_df, allowMissingColumns=True).select(
            raw_df.columns
        )

    def _stale_partitions(
        self,
        txn: Transaction,
        corrections: Lookup | None,
        refreshed_through: int,
        corrected_through: int,
    ) -> list[Row]:
        """Return the partitions with new files, new reports or rows those reports supersede."""
        affected_dfs = [
            self.raw.revisions().filter(f"is_current AND load_no > {refreshed_through}")
        ]
        if corrections:
            new_reports = Lookup.of_stored(
                corrections.rows.filter(f"batch_no > {corrected_through}")
            )
            affected_dfs.append(derive_columns(new_reports.rows, _DEFAULT_FEED_GROUP))
            if txn.has_partitions("silver") and not new_reports.is_empty:
                affected_dfs.append(
                    new_reports.join_to(txn.read("silver"), ["event_id"], "left_semi")
                )
        partitions_df = union_all(df.select(*PARTITION_COLUMNS) for df in affected_dfs)
        return sorted(partitions_df.distinct().collect())


def replace_gold(
    txn: Transaction, gold_df: DataFrame, weights: RiskWeights, view: str = GOLD_VIEW
) -> DataFrame:
    """Overwrite the gold table and record its risk weights so downstream jobs can reuse them."""
    txn.marks.update(asdict(weights))
    txn.show(view, "gold", GOLD_TYPES)
    return txn.replace("gold", repartition_by_year(gold_df), ["year"]).drop(
        *LINEAGE_COLUMNS
    )


def repartition_by_year(gold_df: DataFrame) -> DataFrame:
    """Prepare the fact table for a write partitioned by year.

    Each task writes a small file for every late-arriving or mistyped year in its input. With many
    tasks, this justifies a rebalance, which evens out partition sizes and splits skewed years.
    """
    num_partitions = gold_df.select().rdd.getNumPartitions()
    return gold_df.hint("rebalance", "year") if num_partitions > _FEW_TASKS else gold_df


def _build_partition_filter(partitions: list[Row]) -> str:
    """Build a predicate that uses only partition columns, to enable partition pruning."""
    partition_keys = ["/".join(map(str, partition)) for partition in partitions]
    return is_in(f"concat_ws('/', {', '.join(PARTITION_COLUMNS)})", partition_keys)
