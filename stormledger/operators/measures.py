"""Aggregate measures and ranking logic shared by all reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stormledger.schemas import MONEY_TOTAL

# Aggregates over the fact table. Sums ignore nulls and return null if there are no non-null values.
MEASURES = {
    "event_count": "count(*)",
    "injuries": "try_sum(injuries_total)",
    "deaths": "try_sum(deaths_total)",
    "property_usd": "sum(damage_property_usd)",
    "crops_usd": "sum(damage_crops_usd)",
    "impact_usd": "sum(financial_impact_usd)",
    "risk_score": "sum(severity_risk_score)",
}
HEADLINE = ("event_count", "impact_usd", "risk_score")

_COUNTS = ("event_count", "injuries", "deaths")


def measures(*names: str) -> list[Column]:
    """Return aggregate expressions for the named fact table measures."""
    return [F.expr(f"{MEASURES[name]} AS {name}") for name in names]


def rollup_measures(*names: str) -> list[Column]:
    """Return expressions that roll up finer-grained measures, preserving their types."""
    return [
        F.expr(
            f"CAST(try_sum({name}) AS {'bigint' if name in _COUNTS else MONEY_TOTAL}) AS {name}"
        )
        for name in names
    ]


def aggregate_measures(
    gold: DataFrame, by: Sequence[str], names: Sequence[str] = HEADLINE
) -> DataFrame:
    """Compute the named measures per group. Partial aggregation keeps skewed groups cheap."""
    return gold.groupBy(*by).agg(*measures(*names))


def ranking_window(
    measure: str, label: str, partition_by: Sequence[str] = ()
) -> WindowSpec:
    """Return the shared ranking window: ``measure`` descending, ties by ``label``, nulls last.

    Apply it only to aggregated rows, one per state or label.
    """
    order_by = (F.desc_nulls_last(measure), F.asc_nulls_last(label))
    return Window.partitionBy(*partition_by).orderBy(*order_by)


def rank_groups(
    groups: DataFrame,
    measure: str,
    label: str,
    top: int | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based ``rank_no`` to aggregated rows, optionally keeping the first ``top`` ranks."""
    window = ranking_window(measure, label, partition_by)
    ranked = groups.withColumn("rank_no", F.row_number().over(window))
    return ranked if top is None else ranked.filter(F.col("rank_no") <= top)


def most_common_event_type(count_col: str) -> Column:
    """Aggregate to the event type with the highest ``count_col``, breaking ties alphabetically."""
    candidate = f"IF(event_type IS NULL, NULL, struct(-{count_col}, event_type))"
    return F.expr(f"min({candidate}).event_type AS main_event_type")
