"""Fact table reports on storm events by location, type and financial impact."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.sql import literal
from stormledger.operators.columns import filter_without_pushdown
from stormledger.operators.measures import (
    ranking_window,
    rank_groups,
    aggregate_measures,
)
from stormledger.schemas import MONEY_TOTAL

# Maps each dashboard visual to its label column and measure.
DASHBOARD_VISUALS = {
    "state_map": ("state", "event_count"),
    "type_bar": ("event_type", "event_count"),
    "damage_bar": ("state", "property_usd"),
    "monthly_trend": ("month", "event_count"),
    "risk_ranking": ("state", "risk_score"),
}


def events_by_state(gold: DataFrame, top_n: int | None = 10) -> DataFrame:
    """Return the top states by event count, counting only non-null event IDs."""
    return _rank_by_event_count(gold, "state", top_n)


def events_by_type(gold: DataFrame, top_n: int | None = None) -> DataFrame:
    """Rank event types by event count, counting only non-null event IDs."""
    return _rank_by_event_count(gold, "event_type", top_n)


def property_damage_by_state(gold: DataFrame, num_tiers: int = 5) -> DataFrame:
    """Rank states by property damage and assign equal-sized tiers for a choropleth map."""
    ranked_df = rank_groups(
        aggregate_measures(gold, ["state"], ["property_usd"]), "property_usd", "state"
    )
    tier = F.ntile(num_tiers).over(ranking_window("property_usd", "state"))
    return ranked_df.withColumn("damage_tier", tier)


def crop_damage_by_state(gold: DataFrame) -> DataFrame:
    """Rank states by crop damage."""
    return rank_groups(
        aggregate_measures(gold, ["state"], ["crops_usd"]), "crops_usd", "state"
    )


def impact_by_type(gold: DataFrame) -> DataFrame:
    """Rank event types by financial impact, broken down into property and crop damage."""
    totals_df = aggregate_measures(
        gold, ["event_type"], ["property_usd", "crops_usd", "impact_usd"]
    )
    return rank_groups(totals_df, "impact_usd", "event_type")


def state_event_matrix(
    gold: DataFrame, pivot_types: Sequence[str] | None = None
) -> DataFrame:
    """Count events per state and type, pivoting ``pivot_types`` into columns if provided."""
    counts_df = aggregate_measures(gold, ["state", "event_type"], ["event_count"])
    if pivot_types is None:
        return counts_df
    return (
        counts_df.groupBy("state")
        .pivot("event_type", list(pivot_types))
        .sum("event_count")
        .fillna(0)
    )


def state_type_affinity(gold: DataFrame) -> DataFrame:
    """Compute each type's share of events per state and overall, and their ratio, ``lift``."""
    state_window = Window.partitionBy("state")
    event_count = F.col("event_count")
    total_events = F.sum(event_count).over(Window.partitionBy())
    return (
        state_event_matrix(gold)
        .withColumn("all_events", total_events)
        .withColumn("state_share", event_count / F.sum(event_count).over(state_window))
        .withColumn(
            "type_events", F.sum(event_count).over(Window.partitionBy("event_type"))
        )
        .withColumn("overall_share", F.expr("type_events / all_events"))
        .withColumn("lift", F.expr("state_share / overall_share"))
        .withColumn(
            "rank_in_state", F.rank().over(state_window.orderBy(event_count.desc()))
        )
        .drop("all_events", "type_events")
    )


def zone_breakdown(gold: DataFrame) -> DataFrame:
    """Aggregate events, casualties, impact and risk by county or zone and forecast office."""
    return aggregate_measures(
        gold,
        ["state", "cz_fips", "cz_name", "wfo"],
        ["event_count", "injuries", "deaths", "impact_usd", "risk_score"],
    )


def dashboard_figures(gold: DataFrame) -> DataFrame:
    """Return the labels and amounts for every visual, per year and for ``all`` years.

    A single scan pre-aggregates the facts into a small cube that feeds all visuals and slices.
    """
    grain = ["year", "state", "event_type", "month"]
    cube_df = aggregate_measures(
        gold, grain, ["event_count", "property_usd", "risk_score"]
    )
    stack_args = ", ".join(
        f"'{visual}', string({label}), CAST({measure} AS {MONEY_TOTAL})"
        for visual, (label, measure) in DASHBOARD_VISUALS.items()
    )
    return (
        cube_df.selectExpr(
            "year",
            f"stack({len(DASHBOARD_VISUALS)}, {stack_args}) AS (visual, label, amount)",
        )
        .selectExpr("*", "explode(array('all', string(year))) AS year_slice")
        .filter("year_slice IS NOT NULL")
        .groupBy("year_slice", "visual", "label")
        .agg(F.sum("amount").cast(MONEY_TOTAL).alias("amount"))
    )


def slice_events(
    gold: DataFrame,
    years: Sequence[int] | None = None,
    states: Sequence[str] | None = None,
    event_types: Sequence[str] | None = None,
    since: datetime | str | None = None,
    before: datetime | str | None = None,
    derived: bool = False,
    **flags: bool | None,
) -> DataFrame:
    """Return the facts that match all provided filters; null column values never match.

    ``since`` (inclusive) and ``before`` (exclusive) bound the local begin time, and ``flags``
    filter boolean columns, e.g. ``is_flood=True``. For stored facts, all filters are pushed down to
    the scan. Set ``derived`` for facts computed from raw text so timestamps are parsed only once.
    """
    for column, values in (
        ("state", states),
        ("event_type", event_types),
        ("year", years),
    ):
        if values is not None:
            gold = gold.filter(F.col(column).isin(list(values)))
    for flag, flag_value in flags.items():
        if flag_value is not None:
            gold = gold.filter(F.col(flag) == flag_value)
    time_filters = [
        f"begin_datetime {comparison} CAST({literal(str(bound))} AS timestamp_ntz)"
        for comparison, bound in ((">=", since), ("<", before))
        if bound is not None
    ]
    if not time_filters:
        return gold
    return (
        filter_without_pushdown(gold, " AND ".join(time_filters))
        if derived
        else gold.filter(" AND ".join(time_filters))
    )


def lookup_by_key(df: DataFrame, value: str, key: str = "event_id") -> DataFrame:
    """Return rows whose key equals ``value``. Parquet statistics let the scan skip most data."""
    return df.filter(F.col(key) == str(value))


def _rank_by_event_count(
    gold: DataFrame, group_column: str, top_n: int | None
) -> DataFrame:
    counts_df = gold.groupBy(group_column).agg(F.count("event_id").alias("event_count"))
    return rank_groups(counts_df, "event_count", group_column, top_n)
