"""Validate and parse numeric strings.

A valid number is an optional sign and ASCII digits, with an optional decimal point and exponent.
Leading and trailing spaces are ignored. Spark's casts are more permissive (``NaN``, ``Infinity``,
``1d``, tabs), so every cast is guarded by a regex check.
"""

import sys

from stormledger.functions.sql import matches

_NUMBER_PATTERN = r" *[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *"
_INTEGER_PATTERN = r" *[+-]?[0-9]++ *"


def is_number(text: str) -> str:
    """Check whether the string is a valid number of any magnitude."""
    return matches(text, _NUMBER_PATTERN)


def is_integer(text: str) -> str:
    """Check whether the string is an optionally signed sequence of digits that fits in a bigint."""
    return f"({matches(text, _INTEGER_PATTERN)} AND try_cast({text} AS bigint) IS NOT NULL)"


def to_double(text: str) -> str:
    """Cast the string to a double; null if it is non-numeric or overflows."""
    value = f"try_cast({text} AS double)"
    return f"IF({is_number(text)} AND abs({value}) <= {sys.float_info.max}D, {value}, NULL)"


def to_whole_number(text: str, data_type: str = "bigint") -> str:
    """Cast to an integer ``data_type``, rounding half away from zero; null if invalid or too large.

    Nearly all counts are ``0`` and the rest are plain digits, so those fast paths are tried first.
    """
    rounded = f"try_cast({round_number(text, 38, 0)} AS {data_type})"
    return (
        f"CASE WHEN {text} = '0' THEN 0 "
        f"WHEN {is_number(text)} THEN coalesce(try_cast({text} AS {data_type}), {rounded}) END"
    )


def round_number(number: str, precision: int, scale: int) -> str:
    """Cast a validated numeric string to a decimal, rounding half away from zero; null on overflow.

    Values that underflow a double are replaced with 0 first, because expanding ``1e-999999999``
    digit by digit would stall the task.
    """
    safe_number = f"IF(try_cast({number} AS double) = 0, '0', {number})"
    return f"try_cast({safe_number} AS decimal({precision},{scale}))"
