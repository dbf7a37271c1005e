"""Spark session configuration. These settings reduce runtime and memory use without changing results."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

# Raw rows are about 20x larger in memory than in Parquet.
SCAN_BYTES_PER_WRITING_TASK = 16 * 2**20

_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Larger methods are not JIT-compiled, which is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A task writes only a few year partitions, so concurrent writers are faster than sorting wide rows.
    _MAX_WRITERS_KEY: "8",
    # Recording the Python call site of each column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_writes_lock = threading.Lock()
_running_writes: Counter[SparkSession] = Counter()
_write_settings: dict[SparkSession, ExitStack] = {}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("stormledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def partitioned_write(spark: SparkSession) -> Iterator[None]:
    """Bound per-task memory for partitioned writes in the block, regardless of table size.

    By default, each write task first sorts all its rows. This enables concurrent output writers
    instead, and caps the input split size so the fallback sort stays small when a task has more
    output partitions than writers. Threads may overlap: the original session settings are restored
    when the last one exits.
    """
    with _writes_lock:
        if not _running_writes[spark]:
            _write_settings[spark] = ExitStack()
            _write_settings[spark].enter_context(
                settings(spark, _get_write_limits(spark))
            )
        _running_writes[spark] += 1
    try:
        yield
    finally:
        with _writes_lock:
            _running_writes[spark] -= 1
            if not _running_writes[spark]:
                del _running_writes[spark]
                _write_settings.pop(spark).close()


def get_max_concurrent_writers(spark: SparkSession) -> int:
    """Return the partition count at which a ``partitioned_write`` task falls back to sorting."""
    return int(_get_write_limits(spark)[_MAX_WRITERS_KEY])


def _get_write_limits(spark: SparkSession) -> dict[str, str | int]:
    """Return write limits, preserving any writer limit or smaller split size set on the session."""
    return {
        _MAX_WRITERS_KEY: spark.conf.get(_MAX_WRITERS_KEY, None)
        or DEFAULT_SETTINGS[_MAX_WRITERS_KEY],
        _MAX_PARTITION_BYTES_KEY: min(
            _parse_byte_size(spark.conf.get(_MAX_PARTITION_BYTES_KEY)),
            SCAN_BYTES_PER_WRITING_TASK,
        ),
    }


def _parse_byte_size(size: str) -> int:
    """Convert a size string such as ``1024``, ``64k`` or ``128MB`` to a number of bytes."""
    size = size.strip().lower().removesuffix("b")
    return int(size.rstrip("kmgtp")) * 1024 ** ("kmgtp".find(size[-1]) + 1)
