"""Raw (bronze) layer: all ingested records, unmodified, plus a manifest of source files."""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.operators.columns import derive_columns
from stormledger.operators.joins import Lookup
from stormledger.schemas import SOURCE_COLUMNS, SOURCE_TYPES
from stormledger.session import get_max_concurrent_writers, partitioned_write
from stormledger.sources.landing import LandingFolder
from stormledger.sources.store import TableStore, Transaction
from stormledger.workspace import materialize, new_scratch_path

FILES_PER_LOAD = 50_000
ROWS_PER_SORT = 100_000
VIEW_PREFIX = "bronze_storm_events"

# Partition by year and by group of up to 100 feeds, the unit that a single revision invalidates.
PARTITION_COLUMNS = ("source_year", "feed_group")
_FEED_GROUP = "coalesce('f' || left(feed, length(feed) - 2), 'none')"

# If the average input file is smaller than this, records are compacted into fewer output files.
_SMALL_FILE_BYTES = 32 * 2**20

_FILE_KEY = ["source_file", "source_year"]
_RECORD_TYPES = {
    **SOURCE_TYPES,
    "source_file": "string",
    "source_year": "int",
    "file_size_bytes": "bigint",
    "file_modified_at": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
    "feed_group": "string",
    "bad_record": "string",
    "area": "string",
}
_MANIFEST_TYPES = {
    "file_name": "string",
    "source_year": "int",
    "status": "string",
    "loaded_records": "bigint",
    "rejected_records": "bigint",
    "file_size_bytes": "bigint",
    "file_modified_at": "timestamp_ntz",
    "feed": "string",
    "stamp": "string",
    "feed_group": "string",
    "load_no": "int",
}


@dataclass(frozen=True)
class Delivery:
    """A batch of files with their validation status, and the records of the accepted files."""

    files: Lookup
    records: DataFrame

    @classmethod
    def of(cls, landing: LandingFolder, files_df: DataFrame) -> "Delivery":
        """Build a delivery from a file listing, validating the files only once."""
        num_partitions = landing.spark.sparkContext.defaultParallelism
        validated_files = Lookup.of(
            landing.screen(files_df.repartition(num_partitions, "file_name"))
        )
        return cls(
            validated_files,
            landing.records(validated_files.rows.filter("status = 'loaded'")),
        )

    def report(self) -> DataFrame:
        """Return the files with the record counts a load would produce, as a dry run."""
        return _with_record_counts(self.files.rows, self.records)


def iter_deliveries(
    landing: LandingFolder, files_df: DataFrame, files_per_load: int = FILES_PER_LOAD
) -> Iterator[Delivery]:
    """Validate a materialized file listing in bounded batches, always yielding at least one."""
    num_batches = math.ceil(files_df.count() / files_per_load)
    if num_batches <= 1:
        yield Delivery.of(landing, files_df)
        return
    path = new_scratch_path(landing.spark, "portions")
    batch_id_col = F.expr(f"monotonically_increasing_id() DIV {files_per_load}")
    sorted_df = files_df.coalesce(1).sortWithinPartitions("file_name")
    sorted_df.withColumn("portion", batch_id_col).write.partitionBy("portion").parquet(
        path
    )
    for batch_id in range(num_batches):
        yield Delivery.of(
            landing, landing.spark.read.parquet(f"{path}/portion={batch_id}")
        )


class RawLayer:
    """Append-only storage of source records.

    Each load commits its records, quarantined records and manifest rows atomically, so a file is
    in the manifest if and only if its records are stored, and is never loaded twice.
    """

    def __init__(self, store: TableStore):
        self.store = store

    @property
    def loads(self) -> int:
        """The last committed load number, or 0 if no load has been committed."""
        return self.store.mark("loads")

    def load_files(
        self, landing: LandingFolder, files_per_load: int = FILES_PER_LOAD
    ) -> None:
        """Incrementally load unprocessed files, committing every ``files_per_load`` files."""
        files_df = landing.listing()
        if self.loads:
            files_df = materialize(self.unseen(files_df))
            if files_df.isEmpty():
                return
        for delivery in iter_deliveries(landing, files_df, files_per_load):
            with self.store.transaction() as txn:
                self.append_delivery(txn, delivery)

    def unseen(self, files_df: DataFrame) -> DataFrame:
        """Filter a listing to new files and previously rejected files that have since changed."""
        if not self.loads:
            return files_df
        is_processed = F.expr(
            "file.file_name = seen.file_name AND (seen.status = 'loaded' AND seen.feed IS NOT NULL"
            " OR file.file_size_bytes = seen.file_size_bytes"
            " AND file.file_modified_at = seen.file_modified_at)"
        )
        return files_df.alias("file").join(
            self.manifest().alias("seen"), is_processed, "left_anti"
        )

    def append_delivery(self, txn: Transaction, delivery: Delivery) -> None:
        """Append a delivery in a single pass over its records. Fails if any file is unreadable."""
        files = delivery.files
        keyed_df = delivery.records.withColumn("file_name", F.col("source_file"))
        records_df = derive_columns(
            files.join_to(keyed_df, ["file_name"], "inner"),
            {
                "area": "IF(bad_record IS NULL, 'raw', 'quarantine')",
                "feed_group": _FEED_GROUP,
                "loaded_at": "convert_timezone('UTC', localtimestamp())",
            },
        )
        if files.rows.selectExpr(f"avg(file_size_bytes) < {_SMALL_FILE_BYTES}").first()[
            0
        ]:
            records_df = records_df.hint("rebalance", "area", *PARTITION_COLUMNS)
        written_df = _append_records(txn, records_df)
        _append_manifest(txn, _with_record_counts(files.rows, written_df))

    def append_rows(self, df: DataFrame) -> None:
        """Append pre-parsed records that have ``source_file`` and ``source_year`` columns.

        Pass complete files, because previously loaded files are skipped. These files belong to no
        feed, so they never supersede other files and are never superseded.
        """
        if self.loads:
            loaded_files = self.manifest().filter("status = 'loaded' AND feed IS NULL")
            loaded_files = Lookup.of_stored(
                loaded_files.select("file_name", "source_year").toDF(*_FILE_KEY)
            )
            df = loaded_files.join_to(df, _FILE_KEY, "left_anti")
            if df.isEmpty():
                return
        with self.store.transaction() as txn:
            _append_parsed(txn, df)

    def replace_rows(self, txn: Transaction, df: DataFrame) -> DataFrame:
        """Overwrite the layer with pre-parsed records (see ``append_rows``) and return them."""
        txn.forget("records")
        txn.forget("manifest")
        return _append_parsed(txn, df)

    def rows(self) -> DataFrame:
        """Return the loaded records from all revisions, with their load metadata."""
        return (
            self.store.read("records").filter("area = 'raw'").drop("area", "bad_record")
        )

    def current_rows(self, condition: str = "true") -> DataFrame:
        """Return the records matching a SQL condition, excluding those from superseded files."""
        return self._join_revised_files(self.rows().filter(condition), "left_anti")

    def superseded_rows(self) -> DataFrame:
        """Return the records from files superseded by a later revision."""
        return self._join_revised_files(self.rows(), "left_semi")

    def years(self) -> list[int]:
        """Return the source years that have records."""
        return _collect_years(self.manifest())

    def year(self, source_year: int) -> DataFrame:
        """Return the source columns for one year, pruning the partitions of all other years."""
        return (
            self.rows()
            .filter(f"source_year = {source_year:d}")
            .selectExpr(*SOURCE_COLUMNS)
        )

    def manifest(self) -> DataFrame:
        """Return one row per processed file, with its status and record counts."""
        return self.store.read("manifest")

    def quarantine(self) -> DataFrame:
        """Return rejected files and the raw text of malformed records, with rejection reasons."""
        rejected_files_df = self.manifest().filter("status <> 'loaded'")
        bad_records_df = self.store.read("records").filter("area = 'quarantine'")
        return rejected_files_df.selectExpr(
            "file_name", "source_year", "status AS reason", "string(NULL) AS record"
        ).union(
            bad_records_df.selectExpr(
                "source_file", "source_year", "'field_count'", "bad_record"
            )
        )

    def revisions(self) -> DataFrame:
        """Return files with records, flagged ``is_current`` unless superseded by a later stamp."""
        latest_stamp = F.max("stamp").over(
            Window.partitionBy("source_year", F.coalesce("feed", "file_name"))
        )
        return (
            self.manifest()
            .filter("loaded_records > 0")
            .withColumn("is_current", F.col("stamp").eqNullSafe(latest_stamp))
            .withColumnRenamed("file_name", "source_file")
        )

    def publish_views(self, prefix: str = VIEW_PREFIX) -> list[str]:
        """Publish a catalog view ``<prefix>_<year>`` for each stored year and return the names.

        Subsequent loads are reflected in the views and add views for new years. Views under the
        same prefix for any other year are dropped.
        """
        with self.store.transaction() as txn:
            txn.marks["year_views"] = self.store.qualified(prefix)
            views = _register_year_views(txn)
        self.store.drop_views(rf"{re.escape(prefix)}_-?\d+", keep=views)
        return views

    def _join_revised_files(self, df: DataFrame, how: str) -> DataFrame:
        superseded_df = (
            self.revisions().filter("NOT is_current").select(*_FILE_KEY, "feed_group")
        )
        return Lookup.of(superseded_df).join_to(df, superseded_df.columns, how)


def _append_parsed(txn: Transaction, df: DataFrame) -> DataFrame:
    records_df = _conform_to_schema(
        derive_columns(df, {"area": "'raw'", "feed_group": "'none'"}), _RECORD_TYPES
    )
    written_df = _append_records(txn, _repartition_for_write(records_df))
    counts_df = _count_records_by_file(written_df, "source_year")
    _append_manifest(
        txn, derive_columns(counts_df, {"status": "'loaded'", "feed": "string(NULL)"})
    )
    return written_df


def _repartition_for_write(records_df: DataFrame) -> DataFrame:
    """Range-partition the records by year if writing them would otherwise require a large sort.

    A task that reaches the concurrent writer limit sorts its remaining rows, and no scan setting
    can split a large row group. The row hash splits large years across partitions and is
    deterministic across task retries.
    """
    spark = records_df.sparkSession
    partition_stats_df = records_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count(*) AS size"),
        F.expr(
            f"count(DISTINCT struct(source_year)) >= {get_max_concurrent_writers(spark)} AS sorts"
        ),
    )
    summary_df = partition_stats_df.selectExpr(
        "sum(size)", f"any(sorts AND size > {ROWS_PER_SORT})"
    )
    with partitioned_write(spark):
        total_rows, has_large_sort = summary_df.first()
    if not has_large_sort:
        return records_df
    num_partitions = math.ceil(total_rows / ROWS_PER_SORT)
    return records_df.repartitionByRange(
        num_partitions, "source_year", F.xxhash64(*records_df.columns)
    )


def _append_records(txn: Transaction, records_df: DataFrame) -> DataFrame:
    return txn.append(
        "records",
        _conform_to_schema(records_df, _RECORD_TYPES),
        ["area", *PARTITION_COLUMNS],
    )


def _append_manifest(txn: Transaction, files_df: DataFrame) -> None:
    txn.marks["loads"] = load_no = txn.marks.get("loads", 0) + 1
    manifest_df = derive_columns(
        files_df, {"load_no": str(load_no), "feed_group": _FEED_GROUP}
    )
    txn.append(
        "manifest", _conform_to_schema(manifest_df, _MANIFEST_TYPES).hint("rebalance")
    )
    txn.merge_small_writes("manifest")
    if "year_views" in txn.marks:
        _register_year_views(txn)


def _register_year_views(txn: Transaction) -> list[str]:
    view_names, prefix = [], txn.marks["year_views"]
    for view in [view for view in txn.views if view.rpartition("_")[0] == prefix]:
        del txn.views[view]
    for year in _collect_years(txn.read("manifest")):
        view = f"{prefix}_{year}"
        txn.show(
            view, "records", SOURCE_COLUMNS, f"area = 'raw' AND source_year = {year:d}"
        )
        view_names.append(view.rpartition(".")[2])
    return view_names


def _collect_years(manifest_df: DataFrame) -> list[int]:
    years_df = manifest_df.filter("loaded_records > 0").select("source_year").distinct()
    return sorted(year for (year,) in years_df.collect())


def _conform_to_schema(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Select the given columns in order, filling missing columns with typed nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            name if name in existing_columns else f"CAST(NULL AS {t}) AS {name}"
            for name, t in types.items()
        )
    )


def _count_records_by_file(records_df: DataFrame, *group_keys: str) -> DataFrame:
    return records_df.groupBy(F.col("source_file").alias("file_name"), *group_keys).agg(
        F.expr("count_if(bad_record IS NULL) AS loaded_records"),
        F.expr("count(bad_record) AS rejected_records"),
    )


def _with_record_counts(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    joined_df = files_df.join(_count_records_by_file(records_df), "file_name", "left")
    return joined_df.fillna(0, ["loaded_records", "rejected_records"])
