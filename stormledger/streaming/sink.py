"""An idempotent ``foreachBatch`` sink for exactly-once writes to a table store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stormledger.sources.store import TableStore, Transaction

# By default, the file source ignores files over a week older than the newest one it has seen.
UNLIMITED_FILE_AGE = "365000d"


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    write_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the stream ``name``, keeping its checkpoint in the store.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as ``"1 minute"``. The batch ID is committed in the same transaction as the data, so a
    batch that Spark replays after a restart is not written twice.
    """
    batch_id_key = f"{name}_batch"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as txn:
            if batch_id > txn.marks.get(batch_id_key, -1):
                write_batch(txn, batch_df)
                txn.marks[batch_id_key] = batch_id
            else:
                # Stateful operators save their state only if the batch is computed.
                batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.folder.uri}/_checkpoints/{name}")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
        .start()
    )
