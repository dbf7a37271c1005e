"""Columns and SQL types of the tables that the library reads and publishes."""

from collections.abc import Mapping

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

# Columns of a yearly storm file, in file order. All are read as strings.
SOURCE_COLUMNS = tuple("""
    event_id episode_id state state_fips year month_name event_type
    cz_type cz_fips cz_name wfo
    begin_date_time end_date_time cz_timezone
    begin_yearmonth begin_day begin_time end_yearmonth end_day end_time
    injuries_direct injuries_indirect deaths_direct deaths_indirect
    damage_property damage_crops
    source magnitude magnitude_type flood_cause category
    tor_f_scale tor_length tor_width
    tor_other_wfo tor_other_cz_state tor_other_cz_fips tor_other_cz_name
    begin_range begin_azimuth begin_location end_range end_azimuth end_location
    begin_lat begin_lon end_lat end_lon
    episode_narrative event_narrative data_source
    """.split())
SOURCE_TYPES = dict.fromkeys(SOURCE_COLUMNS, "string")

TIME_COLUMNS = ("begin_date_time", "end_date_time")
CASUALTY_COLUMNS = (
    "injuries_direct",
    "injuries_indirect",
    "deaths_direct",
    "deaths_indirect",
)
DAMAGE_COLUMNS = ("damage_property", "damage_crops")
COORDINATE_COLUMNS = ("begin_lat", "begin_lon", "end_lat", "end_lon")
NARRATIVE_COLUMNS = ("episode_narrative", "event_narrative")

# Silver schema: one cleaned, typed row per raw row.
SILVER_TYPES = {
    "event_id": "string",
    "episode_id": "string",
    "state": "string",
    "year": "int",
    "event_type": "string",
    "cz_fips": "string",
    "cz_name": "string",
    "wfo": "string",
    "begin_date_time": "timestamp_ntz",
    "end_date_time": "timestamp_ntz",
    "cz_timezone": "string",
    "injuries_direct": "bigint",
    "injuries_indirect": "bigint",
    "deaths_direct": "bigint",
    "deaths_indirect": "bigint",
    "damage_property_usd": MONEY,
    "damage_crops_usd": MONEY,
    "source": "string",
    "begin_lat": "double",
    "begin_lon": "double",
    "end_lat": "double",
    "end_lon": "double",
    "episode_narrative": "string",
    "event_narrative": "string",
    "is_test_event": "boolean",
}

# Gold (fact table) schema: one row per event, typed for filtering and aggregation in BI tools.
GOLD_TYPES = {
    "event_id": "string",
    "state": "string",
    "state_type": "string",
    "year": "int",
    "month": "int",
    "month_name": "string",
    "event_type": "string",
    "cz_name": "string",
    "cz_fips": "string",
    "wfo": "string",
    "begin_datetime": "timestamp_ntz",
    "end_datetime": "timestamp_ntz",
    "injuries_total": "bigint",
    "deaths_total": "bigint",
    "damage_property_usd": MONEY,
    "damage_crops_usd": MONEY,
    "financial_impact_usd": MONEY,
    "event_count": "bigint",
    "severity_risk_score": MONEY,
    "is_tornado": "boolean",
    "is_flood": "boolean",
    "is_test_event": "boolean",
}
GOLD_MONEY_COLUMNS = tuple(
    name for name, data_type in GOLD_TYPES.items() if data_type == MONEY
)

# Raw columns retained in the stored silver and gold tables to trace each row to its source.
LINEAGE_COLUMNS = ("source_file", "source_year", *DAMAGE_COLUMNS)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
