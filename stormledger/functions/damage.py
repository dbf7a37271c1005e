"""Parse damage tokens such as ``2.50K``, ``0.50M`` or ``7B`` into US dollar amounts."""

from typing import Literal

from stormledger.functions.numbers import is_number, round_number
from stormledger.schemas import MONEY

Rounding = Literal["exact", "whole"]

# Base-10 exponent for each unit suffix.
UNIT_EXPONENTS = {"K": 3, "M": 6, "B": 9}

# The source's value for "no damage", which accounts for most tokens.
NO_DAMAGE_TOKEN = "0.00K"


def parse_damage_usd(token: str, rounding: Rounding = "exact") -> str:
    """Parse a damage token into the USD amount stored in the silver table.

    A missing token yields 0. A token with a unit suffix but a non-numeric prefix yields null; any
    other unparseable token yields 0. An amount that overflows the money type yields null.

    With ``rounding="whole"``, the number is rounded to an integer before the unit is applied, to
    match systems that parse it without decimals: ``0.50M`` becomes 1,000,000 instead of 500,000.
    """
    return _parse_amount(token, rounding, fallback="0")


def reported_usd(token: str) -> str:
    """Parse the explicitly reported amount; null if the token is missing or unparseable."""
    return _parse_amount(token, "exact", fallback="NULL")


def extract_damage_unit(token: str) -> str:
    """Extract the token's unit suffix in uppercase; null if it does not end in a known unit."""
    cases = " ".join(
        f"WHEN {_has_unit(token, unit)} THEN '{unit}'" for unit in UNIT_EXPONENTS
    )
    return f"CASE {cases} END"


def _has_unit(token: str, unit: str) -> str:
    return f"(endswith({token}, '{unit}') OR endswith({token}, '{unit.lower()}'))"


def _parse_amount(token: str, rounding: Rounding, fallback: str) -> str:
    cases = [
        f"WHEN {token} IS NULL THEN {fallback}",
        f"WHEN {token} = '{NO_DAMAGE_TOKEN}' THEN 0",
    ]
    for unit, exponent in UNIT_EXPONENTS.items():
        number = f"replace(replace({token}, '{unit}'), '{unit.lower()}')"
        amount = f"IF({is_number(number)}, {_scale_by_power_of_ten(number, exponent, rounding)}, NULL)"
        cases.append(f"WHEN {_has_unit(token, unit)} THEN {amount}")
    cases.append(
        f"WHEN {is_number(token)} THEN {_scale_by_power_of_ten(token, 0, rounding)}"
    )
    return f"CASE {' '.join(cases)} ELSE {fallback} END"


def _scale_by_power_of_ten(number: str, exponent: int, rounding: Rounding) -> str:
    """Multiply by ``10**exponent``, rounding only once (to the result's cents in exact mode)."""
    if rounding not in ("exact", "whole"):
        raise ValueError(f"rounding must be 'exact' or 'whole', not {rounding!r}")
    scale = exponent + 2 if rounding == "exact" else 0
    return f"try_cast({round_number(number, 18, scale)} * {10**exponent} AS {MONEY})"
