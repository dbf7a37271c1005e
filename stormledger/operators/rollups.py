"""Subtotals along the dashboard's hierarchies.

A rollup expands each input row once per level, so the facts are pre-aggregated to the finest
grain and only that small result is rolled up.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators.columns import derive_columns
from stormledger.operators.dimensions import enrich_event_type, enrich_state
from stormledger.operators.measures import HEADLINE, rollup_measures, aggregate_measures


def drill_down(
    gold: DataFrame, hierarchy: Sequence[str] = ("state", "event_type", "month")
) -> DataFrame:
    """Compute totals at every level of ``hierarchy``.

    ``depth`` is the number of grouping columns, which distinguishes subtotals from null keys.
    """
    depth_expr = " - ".join(
        [str(len(hierarchy)), *(f"grouping({column})" for column in hierarchy)]
    )
    return (
        aggregate_measures(gold, hierarchy)
        .rollup(*hierarchy)
        .agg(F.expr(f"{depth_expr} AS depth"), *rollup_measures(*HEADLINE))
        .select("depth", *hierarchy, *HEADLINE)
    )


def calendar_rollup(gold: DataFrame) -> DataFrame:
    """Roll up totals by the year, quarter and month of the begin time."""
    period_exprs = {
        "begin_year": "year(begin_datetime)",
        "quarter": "quarter(begin_datetime)",
    }
    return drill_down(
        derive_columns(gold, period_exprs), ["begin_year", "quarter", "month"]
    )


def region_category_rollup(
    gold: DataFrame, states_df: DataFrame, event_types_df: DataFrame
) -> DataFrame:
    """Aggregate by region and event category, with subtotals for each and a grand total."""
    totals_df = aggregate_measures(gold, ["state", "event_type"])
    grouping_expr = "elt(int(grouping_id()) + 1, 'both', 'region', 'category', 'total') AS grouped_by"
    return (
        enrich_event_type(enrich_state(totals_df, states_df), event_types_df)
        .cube("state_region", "event_category")
        .agg(F.expr(grouping_expr), *rollup_measures(*HEADLINE))
        .select("grouped_by", "state_region", "event_category", *HEADLINE)
    )
