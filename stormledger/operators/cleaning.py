"""Parse raw strings into the cleaned (silver) table. Cleaning drops columns, never rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stormledger.functions.damage import (
    Rounding,
    extract_damage_unit,
    parse_damage_usd,
    reported_usd,
)
from stormledger.functions.numbers import to_double, to_whole_number
from stormledger.functions.sql import isolate_codegen, literal, quoted
from stormledger.functions.text import blank_to_null, is_blank
from stormledger.functions.times import (
    CENTURY_PIVOT,
    to_local_time,
    to_utc,
    utc_offset_hours,
)
from stormledger.operators.columns import derive_columns
from stormledger.schemas import (
    CASUALTY_COLUMNS,
    COORDINATE_COLUMNS,
    DAMAGE_COLUMNS,
    SILVER_TYPES,
    SOURCE_COLUMNS,
    TIME_COLUMNS,
)
from stormledger.vocabulary import TEST_EVENT_PREFIX

CORE_COLUMNS = tuple(
    c for c in SOURCE_COLUMNS if c in SILVER_TYPES or c in DAMAGE_COLUMNS
)


def to_silver(
    raw: DataFrame, carry: Sequence[str] = (), rounding: Rounding = "exact"
) -> DataFrame:
    """Clean raw rows from any number of years; ``carry`` lists extra columns to pass through.

    All cleaning steps below are applied in one projection, which is pipelined with the scan, needs
    no shuffle and also works on streaming DataFrames.
    """
    parse_exprs = {
        **_count_exprs(["year"], "int"),
        **_count_exprs(CASUALTY_COLUMNS, "bigint"),
        **_timestamp_exprs(TIME_COLUMNS, CENTURY_PIVOT),
        **_coordinate_exprs(COORDINATE_COLUMNS, rounding),
        **_damage_exprs(DAMAGE_COLUMNS, rounding),
        **_test_flag_exprs(TEST_EVENT_PREFIX),
    }
    select_exprs = (
        f"{parse_exprs[c]} AS {c}" if c in parse_exprs else c for c in SILVER_TYPES
    )
    return raw.selectExpr(*select_exprs, *map(quoted, carry))


def keep_core_columns(raw: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the 24 core source columns; the other 27 are constant, redundant or sparse."""
    return raw.selectExpr(*CORE_COLUMNS, *map(quoted, carry))


def clean_counts(
    rows: DataFrame, columns: Sequence[str] = CASUALTY_COLUMNS, kind: str = "bigint"
) -> DataFrame:
    """Parse string columns as integers; invalid values become null."""
    return derive_columns(rows, _count_exprs(columns, kind))


def clean_timestamps(
    rows: DataFrame, columns: Sequence[str] = TIME_COLUMNS, pivot: int = CENTURY_PIVOT
) -> DataFrame:
    """Parse string columns as local timestamps; invalid values become null."""
    return derive_columns(rows, _timestamp_exprs(columns, pivot))


def clean_coordinates(
    rows: DataFrame,
    columns: Sequence[str] = COORDINATE_COLUMNS,
    rounding: Rounding = "exact",
) -> DataFrame:
    """Parse string columns as decimal degrees, or whole degrees with ``rounding="whole"``."""
    return derive_columns(rows, _coordinate_exprs(columns, rounding))


def clean_damage(
    rows: DataFrame,
    columns: Sequence[str] = DAMAGE_COLUMNS,
    rounding: Rounding = "exact",
) -> DataFrame:
    """Add ``<column>_usd`` with the dollar amount parsed from each damage column."""
    return derive_columns(rows, _damage_exprs(columns, rounding))


def flag_test_events(rows: DataFrame, prefix: str = TEST_EVENT_PREFIX) -> DataFrame:
    """Add ``is_test_event``. Rows are kept, since an ID prefix alone does not prove test data."""
    return derive_columns(rows, _test_flag_exprs(prefix))


def drop_test_events(rows: DataFrame) -> DataFrame:
    """Drop rows flagged as test events. Rows with a null ID are not flagged and are kept."""
    return rows.filter("is_test_event IS NOT TRUE")


def add_damage_flags(raw: DataFrame, keep: Sequence[str] = ("event_id",)) -> DataFrame:
    """Return each damage amount, its unit and flags distinguishing unreported from zero damage."""
    damage_exprs = []
    for column in DAMAGE_COLUMNS:
        damage_type = column.removeprefix("damage_")
        damage_exprs += [
            f"{isolate_codegen(parse_damage_usd(column))} AS {column}_usd",
            f"{extract_damage_unit(column)} AS {damage_type}_unit",
            f"{isolate_codegen(reported_usd(column))} <=> 0 AS {damage_type}_is_zero",
            f"{is_blank(column)} AS {damage_type}_is_missing",
        ]
    return raw.selectExpr(*map(quoted, keep), *damage_exprs)


def normalize_timezones(silver: DataFrame) -> DataFrame:
    """Add the UTC offset parsed from ``cz_timezone``, and the begin and end timestamps in UTC."""
    with_offset = derive_columns(
        silver, {"utc_offset_hours": utc_offset_hours("cz_timezone")}
    )
    return derive_columns(
        with_offset,
        {
            "begin_utc": to_utc("begin_date_time", "utc_offset_hours"),
            "end_utc": to_utc("end_date_time", "utc_offset_hours"),
        },
    )


def blanks_to_null(
    rows: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS
) -> DataFrame:
    """Replace blank and "NULL" strings with nulls; ``nulled_values`` counts them per row."""
    blank_flags = (
        f"CAST({c} IS NOT NULL AND {is_blank(c)} AS int)" for c in map(quoted, columns)
    )
    null_exprs = {c: blank_to_null(quoted(c)) for c in columns}
    return derive_columns(
        rows, {**null_exprs, "nulled_values": isolate_codegen(" + ".join(blank_flags))}
    )


def _count_exprs(columns: Sequence[str], kind: str) -> dict[str, str]:
    return {c: to_whole_number(quoted(c), kind) for c in columns}


def _timestamp_exprs(columns: Sequence[str], pivot: int) -> dict[str, str]:
    return {c: isolate_codegen(to_local_time(quoted(c), pivot)) for c in columns}


def _coordinate_exprs(columns: Sequence[str], rounding: Rounding) -> dict[str, str]:
    template = "round({})" if rounding == "whole" else "{}"
    return {c: template.format(to_double(quoted(c))) for c in columns}


def _damage_exprs(columns: Sequence[str], rounding: Rounding) -> dict[str, str]:
    return {
        f"{c}_usd": isolate_codegen(parse_damage_usd(quoted(c), rounding))
        for c in columns
    }


def _test_flag_exprs(prefix: str) -> dict[str, str]:
    return {"is_test_event": f"startswith(event_id, {literal(prefix)})"}
