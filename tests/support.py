"""Helpers for building small test inputs and comparing results. All records are synthetic."""

import csv
import io
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stormledger.schemas import SOURCE_COLUMNS, to_ddl
from stormledger.sources.files import Folder
from stormledger.sources.inputs import INPUT_TYPES, input_path
from stormledger.sources.layout import DEFAULT_LAYOUT

HEADER = DEFAULT_LAYOUT.header

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def event(event_id="1", **changes) -> dict:
    """Build a valid raw hail event with no damage or casualties, then apply ``changes``."""
    return {
        "event_id": event_id,
        "episode_id": "10",
        "state": "TEXAS",
        "year": "2024",
        "event_type": "Hail",
        "begin_date_time": "07-MAY-24 18:42:00",
        "end_date_time": "07-MAY-24 19:00:00",
        "data_source": "CSV",
        "source_year": 2024,
        "source_file": "first.csv",
        "loaded_at": datetime(2025, 3, 1),
        **changes,
    }


def make_arrival(arrival_id: int, event_id, issued_day: int = 1, **changes) -> dict:
    """Build an arrival record issued on ``issued_day`` of July 2026 and received an hour later."""
    timestamps = {
        "issued_at": datetime(2026, 7, issued_day),
        "arrived_at": datetime(2026, 7, issued_day, 1),
    }
    return event(event_id, arrival_id=arrival_id, **{**timestamps, **changes})


def make_arrow_table(name: str, records: list[dict]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in INPUT_TYPES[name].items()}
    )
    return pa.Table.from_pylist(records, schema)


def make_df(spark, records: list[dict], name: str = "storm_events"):
    """Create a DataFrame from records using the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(name, records), to_ddl(INPUT_TYPES[name])
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    for name in INPUT_TYPES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), input_path(data_dir, name)
        )
    return str(data_dir)


def csv_line(record: dict, end: str = "\n", quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(
        record.get(column) for column in SOURCE_COLUMNS
    )
    return buffer.getvalue().removesuffix("\r\n") + end


def to_csv_text(*records: dict) -> str:
    return HEADER + "\n" + "".join(map(csv_line, records))


def file_name(year: int = 2024, stamp: int = 1, feed: str = "1") -> str:
    return f"details_f{feed}_d{year}_c202601{stamp:02d}.csv"


def write_landing_file(landing_dir: Path, name: str, content: str) -> Path:
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / name).write_bytes(content.encode())
    return landing_dir / name


def collect_multiset(df, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, or of values if there is only one column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def multiset(*items) -> Counter:
    return Counter(items)


@contextmanager
def stop_at_commit(number: int, survives: bool = False):
    """Inject and expect a failure just before commit ``number``, or just after if ``survives``."""
    original_create_text = Folder.create_text
    commit_counter = count(1)

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        should_fail = next(commit_counter) == number
        if survives or not should_fail:
            original_create_text(folder, name, text)
        if should_fail:
            raise InterruptedError("stopped on purpose")

    with patch.object(Folder, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TYPES:
            connection.read_parquet(input_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point noise."""

    def get_sorted_rows(table: pa.Table) -> list[tuple]:
        rows = zip(*(column.to_pylist() for column in table.columns))
        return sorted(
            rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
        )

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-12)
            if isinstance(value, float)
            else value
        )

    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        get_sorted_rows(actual), get_sorted_rows(expected)
    ):
        assert actual_row == expected_row or actual_row == tuple(
            map(approx_if_float, expected_row)
        )
