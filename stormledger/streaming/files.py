"""Exactly-once streaming ingestion of files from the landing folder into the raw layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stormledger.layers.raw import FILES_PER_LOAD, Delivery, RawLayer
from stormledger.session import settings
from stormledger.sources.landing import LandingFolder
from stormledger.sources.record_texts import escape_glob
from stormledger.sources.store import Transaction
from stormledger.streaming.sink import UNLIMITED_FILE_AGE, start_stream

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def watch_landing_folder(
    landing: LandingFolder,
    raw_layer: RawLayer,
    every: str | None = None,
    files_per_batch: int = FILES_PER_LOAD,
) -> StreamingQuery:
    """Start or resume streaming the landing folder into the raw layer.

    The stream emits only file names. Each micro-batch validates and reads its files with the same
    logic and manifest as a batch load, so streaming and batch loads can share one raw layer.
    """
    # Use a glob matching only the folder: with a plain path, Spark looks for a file sink log in it.
    folder_glob = escape_glob(landing.folder.uri) + "/{/}"
    file_names_df = (
        landing.spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE)
        .options(
            pathGlobFilter="*.csv", recursiveFileLookup=True, ignoreMissingFiles=True
        )
        .load(folder_glob)
        .selectExpr("substring_index(path, '/', -1) AS file_name")
    )

    def load_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_files = raw_layer.unseen(landing.look_up(batch_df.distinct()))
        raw_layer.append_delivery(txn, Delivery.of(landing, new_files))

    return start_stream(file_names_df, raw_layer.store, "landing", load_batch, every)


def ingest_new_files(landing: LandingFolder, raw_layer: RawLayer) -> None:
    """Stream all available files, then run a batch load for those the file source misses.

    These are empty, hidden and incomplete files, and rejected files corrected under the same name.
    """
    # Spark launches one listing task per file in a batch unless listing parallelism is capped.
    parallelism = landing.spark.sparkContext.defaultParallelism
    with settings(landing.spark, {_LISTING_PARALLELISM_KEY: parallelism}):
        watch_landing_folder(landing, raw_layer).awaitTermination()
    raw_layer.load_files(landing)
