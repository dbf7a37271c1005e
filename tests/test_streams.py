"""Test that arrival streams stay correct across corrections, redeliveries, crashes and restarts."""

import pyarrow.parquet as pq
import pytest

from stormledger import TableStore
from stormledger.plans import streams, streams_sql
from stormledger.sources.inputs import input_path
from stormledger.streaming.arrivals import (
    DeliveredFacts,
    LatestEvents,
    QualityMonitor,
    StateRisk,
    read_arrivals,
    replay_arrivals,
)
from tests.support import (
    make_arrival,
    make_arrow_table,
    assert_same_table,
    multiset,
    collect_multiset,
    run_sql,
    stop_at_commit,
)

SQL_BY_STREAM = {
    DeliveredFacts: streams_sql.DELIVERED_FACTS,
    LatestEvents: streams_sql.LATEST_EVENTS,
    StateRisk: streams_sql.STATE_RISK,
    QualityMonitor: streams_sql.ARRIVAL_QUALITY,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes one file per arrivals table, then resumes a stream from saved state."""
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()

    def run_stream(stream_class, *tables):
        for table in tables:
            pq.write_table(
                table, source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
            )
        stream = stream_class(TableStore(spark, str(tmp_path / "store")))
        return stream.catch_up(read_arrivals(spark, str(source_dir), batch_bytes=1))

    return run_stream


def arrivals(*records):
    return make_arrow_table("storm_arrivals", list(records))


@pytest.mark.parametrize("stream", SQL_BY_STREAM)
def test_stream_recovers_from_crashes_before_and_after_commit(
    messy_dir, deliver, stream
):
    table = pq.read_table(input_path(messy_dir, "storm_arrivals"))
    with stop_at_commit(2, survives=False):
        deliver(stream, table[:70], table[70:140])
    with stop_at_commit(2, survives=True):
        deliver(stream, table[140:210])
    result_df = deliver(stream, table[210:])
    assert_same_table(result_df.toArrow(), run_sql(SQL_BY_STREAM[stream], messy_dir))


def test_correction_retracts_previous_version_from_aggregate(deliver):
    def ingest_and_get_totals(*records):
        return collect_multiset(deliver(StateRisk, arrivals(*records)))

    unparseable = make_arrival(2, "b", damage_property="abcK")
    assert ingest_and_get_totals(
        make_arrival(1, "a", damage_property="5K"), unparseable
    ) == multiset(("TEXAS", 2024, 2, 5000, 5000))
    assert ingest_and_get_totals(
        make_arrival(3, "a", 9, state="OHIO", year=None, deaths_direct="1")
    ) == multiset(("TEXAS", 2024, 1, None, None), ("OHIO", None, 1, 0, 1_000_000))
    assert ingest_and_get_totals(
        make_arrival(4, "b", 2, state="GUAM"), make_arrival(5, "a", 3), unparseable
    ) == multiset(("OHIO", None, 1, 0, 1_000_000))


def test_records_without_event_id_are_quarantined(spark, tmp_path, deliver):
    latest_df = deliver(
        LatestEvents, arrivals(make_arrival(1, None), make_arrival(2, "a"))
    )
    quarantine_df = TableStore(spark, str(tmp_path / "store")).read(
        "reports_without_id"
    )
    assert collect_multiset(latest_df, "event_id") == multiset("a")
    assert collect_multiset(quarantine_df, "arrival_id", "reason") == multiset(
        (1, "missing_event_id")
    )


def test_replay_produces_multiple_batches_and_query_stays_active(
    spark, messy_dir, tmp_path
):
    monitor = QualityMonitor(TableStore(spark, str(tmp_path)))
    replay = replay_arrivals(monitor.store, input_path(messy_dir, "storm_arrivals"))
    query = monitor.start(replay, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert monitor.store.mark("arrival_quality_batch") == 2


def test_rerun_on_same_target_is_idempotent(spark, messy_dir, tmp_path):
    for _ in range(2):
        counts_df = streams.stream_quality_monitor(spark, messy_dir, str(tmp_path))
        assert_same_table(
            counts_df.toArrow(), run_sql(streams_sql.ARRIVAL_QUALITY, messy_dir)
        )
