"""Detail tables for the sparse raw columns excluded from the silver table."""

from pyspark.sql import DataFrame

from stormledger.functions.numbers import to_double
from stormledger.functions.sql import literal, is_in
from stormledger.functions.text import is_blank
from stormledger.vocabulary import TORNADO, WIND_MAGNITUDE_TYPES


def tornado_detail(raw: DataFrame) -> DataFrame:
    """Return each tornado's rating, length in miles, width in yards and continuation location."""
    return raw.filter(f"event_type = {literal(TORNADO)}").selectExpr(
        "event_id",
        "tor_f_scale",
        _double_expr("tor_length"),
        _double_expr("tor_width"),
        "tor_other_wfo",
        "tor_other_cz_state",
        "tor_other_cz_fips",
        "tor_other_cz_name",
    )


def flood_detail(raw: DataFrame) -> DataFrame:
    """Return the flood cause for each event that reports one."""
    with_cause = raw.filter(
        f"flood_cause IS NOT NULL AND NOT {is_blank('flood_cause')}"
    )
    return with_cause.select("event_id", "event_type", "flood_cause")


def wind_detail(raw: DataFrame) -> DataFrame:
    """Return the speed in knots and magnitude type for events whose magnitude is a wind speed."""
    return raw.filter(is_in("magnitude_type", WIND_MAGNITUDE_TYPES)).selectExpr(
        "event_id", "event_type", _double_expr("magnitude"), "magnitude_type"
    )


def location_detail(raw: DataFrame) -> DataFrame:
    """Return each event's begin and end points as miles and azimuth from a named location."""
    return raw.selectExpr(
        "event_id",
        _double_expr("begin_range"),
        "begin_azimuth",
        "begin_location",
        _double_expr("end_range"),
        "end_azimuth",
        "end_location",
    )


def _double_expr(column: str) -> str:
    return f"{to_double(column)} AS {column}"
