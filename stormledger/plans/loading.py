"""Jobs that ingest staged CSV files into the raw layer.

They read from the ``landing`` folder. If it is omitted, the files archived in the
``landing_files`` table are restored to a scratch folder first.
"""

from pyspark.sql import DataFrame, SparkSession

from stormledger.functions.sql import quoted
from stormledger.layers.raw import RawLayer, iter_deliveries
from stormledger.operators.columns import prepend_labels, union_all
from stormledger.operators.inference import STANDARD_TOLERANCE, with_inferred_types
from stormledger.operators.versions import diff_revisions
from stormledger.plans.events import (
    Landing,
    iter_landing_batches,
    resolve_landing_folder,
)
from stormledger.schemas import SOURCE_COLUMNS
from stormledger.sources.inputs import read_input
from stormledger.sources.store import CATALOG_LOCK, TableStore
from stormledger.streaming import files

_LOADED_COLUMNS = (
    *SOURCE_COLUMNS,
    "source_file",
    "source_year",
    "file_size_bytes",
    "file_modified_at",
)


def load_landing_files(
    spark: SparkSession,
    data_dir: str,
    landing: Landing = None,
    target: str | None = None,
) -> DataFrame:
    """Load new staged files into the raw layer, unchanged, and return all its records."""
    raw_layer = RawLayer(TableStore(spark, target))
    raw_layer.load_files(resolve_landing_folder(spark, data_dir, landing))
    return raw_layer.rows().selectExpr(*_LOADED_COLUMNS)


def ingest_new_files(
    spark: SparkSession,
    data_dir: str,
    landing: Landing = None,
    target: str | None = None,
) -> DataFrame:
    """Stream new staged files into the raw layer, each exactly once, and return all its records.

    Archived files are replayed in two chronological batches, with a stream restart in between.
    """
    raw_layer = RawLayer(TableStore(spark, target))
    for folder in iter_landing_batches(spark, data_dir, landing):
        files.ingest_new_files(folder, raw_layer)
    return raw_layer.rows().selectExpr(*_LOADED_COLUMNS)


def landing_quarantine(
    spark: SparkSession,
    data_dir: str,
    landing: Landing = None,
    target: str | None = None,
) -> DataFrame:
    """Load new staged files and return quarantined data with reasons, for correction upstream."""
    raw_layer = RawLayer(TableStore(spark, target))
    raw_layer.load_files(resolve_landing_folder(spark, data_dir, landing))
    return raw_layer.quarantine()


def landing_load_report(
    spark: SparkSession, data_dir: str, landing: Landing = None
) -> DataFrame:
    """Dry-run the load and report each staged file's status and record counts."""
    folder = resolve_landing_folder(spark, data_dir, landing)
    return union_all(
        delivery.report() for delivery in iter_deliveries(folder, folder.listing())
    ).select("file_name", "source_year", "status", "loaded_records", "rejected_records")


def landing_inventory(
    spark: SparkSession, data_dir: str, landing: Landing = None
) -> DataFrame:
    """List every staged file with its size, checksum and modification time."""
    return resolve_landing_folder(spark, data_dir, landing).inventory()


def read_csv_inferred(
    spark: SparkSession,
    data_dir: str,
    landing: Landing = None,
    tolerance: float = STANDARD_TOLERANCE,
) -> DataFrame:
    """Read staged CSV files for exploration, inferring the schema from headers and values.

    No data is dropped: ``bad_record`` holds any record that does not match its header, and the
    ``unreadable`` map holds values that cannot be cast to their column's type.
    """
    csv_df = resolve_landing_folder(spark, data_dir, landing).read_by_header()
    return with_inferred_types(csv_df, tolerance, skip=("source_file", "bad_record"))


def file_revision_diff(
    spark: SparkSession,
    data_dir: str,
    landing: Landing = None,
    target: str | None = None,
) -> DataFrame:
    """Return the events added, removed or changed by each file revision."""
    raw_layer = RawLayer(TableStore(spark, target))
    raw_layer.load_files(resolve_landing_folder(spark, data_dir, landing))
    return diff_revisions(raw_layer.rows(), raw_layer.revisions())


def publish_bronze_views(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Store the raw rows by year, publish one catalog view per year, and return their union."""
    raw_layer = RawLayer(TableStore(spark, target, database))
    raw_layer.append_rows(read_input(spark, data_dir, "storm_events"))
    with CATALOG_LOCK:
        view_dfs = [
            prepend_labels(
                spark.table(raw_layer.store.qualified(quoted(view))), view_name=view
            )
            for view in raw_layer.publish_views()
        ]
    return union_all(
        view_dfs
        or [prepend_labels(raw_layer.rows().select(*SOURCE_COLUMNS), view_name="")]
    )
