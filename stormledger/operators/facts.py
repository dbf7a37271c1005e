"""Build the gold fact table, one row per event, from the cleaned silver table."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from stormledger.functions.sql import literal, is_in, quoted
from stormledger.functions.times import month_name
from stormledger.operators.columns import derive_columns
from stormledger.schemas import GOLD_TYPES, MONEY
from stormledger.vocabulary import FLOOD_TYPES, MARINE_ZONES, TORNADO, US_STATES

Scope = Literal["states", "all"]


@dataclass(frozen=True)
class RiskWeights:
    """Risk score weights per injury and per death, in whole US dollars."""

    injury_usd: int = 100_000
    death_usd: int = 1_000_000


DEFAULT_WEIGHTS = RiskWeights()

_DIMENSIONS = {
    "begin_datetime": "begin_date_time",
    "end_datetime": "end_date_time",
    "event_count": "1L",
}
_STATE_TYPE = {"state_type": f"IF({is_in('state', MARINE_ZONES)}, 'MARINE', 'STATE')"}
_HAZARD_FLAGS = {
    "is_tornado": f"event_type = {literal(TORNADO)}",
    "is_flood": is_in("event_type", FLOOD_TYPES),
}
_CASUALTY_TOTALS = {
    f"{casualty}_total": f"try_add(coalesce({casualty}_direct, 0), coalesce({casualty}_indirect, 0))"
    for casualty in ("injuries", "deaths")
}
_FINANCIAL_IMPACT = {
    "financial_impact_usd": f"try_cast(damage_property_usd + damage_crops_usd AS {MONEY})"
}


def to_gold(
    silver: DataFrame,
    extra_columns: Sequence[str] = (),
    scope: Scope = "states",
    weights: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Build fact rows for the 50 states, or for all locations with ``scope="all"``.

    ``extra_columns`` are passed through unchanged. Requires no join or shuffle.
    """
    if scope not in ("states", "all"):
        raise ValueError(f"scope must be 'states' or 'all', not {scope!r}")
    events = restrict_to_states(silver) if scope == "states" else silver
    exprs = (
        _DIMENSIONS | _STATE_TYPE | _calendar_exprs("begin_date_time") | _HAZARD_FLAGS
    )
    facts = risk_score(
        derive_columns(events, exprs | _CASUALTY_TOTALS | _FINANCIAL_IMPACT), weights
    )
    return cast_to_types(facts, GOLD_TYPES, extra_columns)


def restrict_to_states(rows: DataFrame, states: Sequence[str] = US_STATES) -> DataFrame:
    """Keep rows whose state exactly matches one of ``states``. Supports predicate pushdown."""
    return rows.filter(is_in("state", states))


def fact_dimensions(silver: DataFrame) -> DataFrame:
    """Add reporting aliases for the timestamps and an ``event_count`` of 1 for clients to sum."""
    return derive_columns(silver, _DIMENSIONS)


def classify_state_type(rows: DataFrame) -> DataFrame:
    """Add ``state_type``: MARINE for marine zones, which a state map cannot show, else STATE."""
    return derive_columns(rows, _STATE_TYPE)


def calendar_columns(rows: DataFrame, column: str = "begin_date_time") -> DataFrame:
    """Add the ``month`` number and ``month_name`` of a timestamp column."""
    return derive_columns(rows, _calendar_exprs(column))


def flag_hazards(rows: DataFrame) -> DataFrame:
    """Add ``is_tornado`` and ``is_flood``; both are null when the event type is null."""
    return derive_columns(rows, _HAZARD_FLAGS)


def casualty_totals(silver: DataFrame) -> DataFrame:
    """Add injury and death totals (direct plus indirect), treating null counts as 0."""
    return derive_columns(silver, _CASUALTY_TOTALS)


def financial_impact(silver: DataFrame) -> DataFrame:
    """Add the sum of property and crop damage; null if either is null."""
    return derive_columns(silver, _FINANCIAL_IMPACT)


def risk_score(rows: DataFrame, weights: RiskWeights = DEFAULT_WEIGHTS) -> DataFrame:
    """Set the risk score to financial impact plus weighted casualties; null if the impact is null.

    Uses only fact columns, so stored facts can be rescored with different weights.
    """
    score = (
        "financial_impact_usd"
        f" + injuries_total * {weights.injury_usd:d}BD + deaths_total * {weights.death_usd:d}BD"
    )
    return derive_columns(
        rows, {"severity_risk_score": f"try_cast({score} AS {MONEY})"}
    )


def cast_to_types(
    rows: DataFrame, types: Mapping[str, str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Select and cast the given columns in order; values that fail to cast become null."""
    casts = (
        f"try_cast({quoted(c)} AS {dtype}) AS {quoted(c)}" for c, dtype in types.items()
    )
    return rows.selectExpr(*casts, *map(quoted, extra_columns))


def _calendar_exprs(column: str) -> dict[str, str]:
    month = f"month({quoted(column)})"
    return {"month": month, "month_name": month_name(month)}
