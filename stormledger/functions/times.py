"""Parse local timestamps such as ``07-MAY-23 18:42:00`` and time zone labels such as ``CST-6``."""

from string import ascii_lowercase, ascii_uppercase

from stormledger.functions.sql import literal, matches
from stormledger.vocabulary import MONTH_NAMES

# Two-digit years at or above the pivot map to the 1900s; those below it map to the 2000s.
CENTURY_PIVOT = 70

_TIMESTAMP_PATTERN = r"[0-9]{2}-[A-Za-z]{3}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]"
_TIMEZONE_PATTERN = r"\A *[A-Za-z]+([+-]?[0-9]{1,2}) *\z"
_MONTH_NUMBERS = "map({})".format(
    ", ".join(
        f"'{name[:3].upper()}', '{number}'"
        for number, name in enumerate(MONTH_NAMES, 1)
    )
)


def to_local_time(text: str, pivot: int = CENTURY_PIVOT) -> str:
    """Parse the string as a ``timestamp_ntz``; null for an unexpected format or an invalid date.

    The components are rearranged into ISO order and cast, because Spark's pattern-based parsers
    either raise on malformed input or shift times that fall in a DST gap of the session time zone.
    """
    year = f"substr({text}, 8, 2)"
    century = f"IF({year} >= '{pivot:02d}', '19', '20')"
    raw_month = f"substr({text}, 4, 3)"
    upper_month = f"translate({raw_month}, '{ascii_lowercase}', '{ascii_uppercase}')"
    month = f"coalesce({_MONTH_NUMBERS}[{raw_month}], {_MONTH_NUMBERS}[{upper_month}])"
    iso = f"concat({century}, {year}, '-', {month}, '-', substr({text}, 1, 2), substr({text}, 10))"
    return f"IF({matches(text, _TIMESTAMP_PATTERN)}, try_cast({iso} AS timestamp_ntz), NULL)"


def time_from_parts(yearmonth: str, day: str, time: str) -> str:
    """Build a local timestamp from unpadded parts like ``202305``, ``7``, ``842``; null if invalid."""
    patterns = {yearmonth: "(?!0000)[0-9]{6}", day: "[0-9]{1,2}", time: "[0-9]{1,4}"}
    are_digits = " AND ".join(
        matches(part, pattern) for part, pattern in patterns.items()
    )
    date_args = f"int({yearmonth}) DIV 100, int({yearmonth}) % 100, int({day})"
    time_args = f"int({time}) DIV 100, int({time}) % 100, 0"
    return f"IF({are_digits}, try_make_timestamp_ntz({date_args}, {time_args}), NULL)"


def month_name(month: str) -> str:
    """Map a month number (1-12) to its full English name."""
    return f"get(array({', '.join(map(literal, MONTH_NAMES))}), {month} - 1)"


def utc_offset_hours(tz_label: str) -> str:
    """Extract the UTC offset in hours: -6 for ``CST-6``, 10 for ``GST10``, null for ``CST``."""
    return f"try_cast(regexp_extract({tz_label}, r'{_TIMEZONE_PATTERN}', 1) AS int)"


def to_utc(local_time: str, offset_hours: str) -> str:
    """Convert a local timestamp to UTC using a fixed offset."""
    return f"({local_time} - {offset_hours} * INTERVAL '1' HOUR)"
