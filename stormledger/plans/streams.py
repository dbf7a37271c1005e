"""Streaming jobs that process all available data in the arrivals table and then stop.

If the table is a directory that keeps receiving files, a later run with the same ``target``
resumes with the new files.
"""

from pyspark.sql import DataFrame, SparkSession

from stormledger.sources.inputs import input_path
from stormledger.sources.store import TableStore
from stormledger.streaming.arrivals import (
    ArrivalStream,
    DeliveredFacts,
    LatestEvents,
    QualityMonitor,
    StateRisk,
    replay_arrivals,
)


def stream_arrivals_to_gold(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean incoming reports and append each arrival to a fact table exactly once."""
    return _catch_up(DeliveredFacts(TableStore(spark, target)), data_dir)


def stream_latest_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain a table of the latest version of each event as reports and corrections arrive."""
    return _catch_up(LatestEvents(TableStore(spark, target)), data_dir)


def stream_state_risk(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update event counts, impact and risk per state and year as corrections arrive."""
    return _catch_up(StateRisk(TableStore(spark, target)), data_dir)


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count missing values, unparseable values and late rows in the stream per arrival date."""
    return _catch_up(QualityMonitor(TableStore(spark, target)), data_dir)


def _catch_up(stream: ArrivalStream, data_dir: str) -> DataFrame:
    arrivals = replay_arrivals(stream.store, input_path(data_dir, "storm_arrivals"))
    return stream.catch_up(arrivals)
