"""Reporting jobs for the storm dashboard. All reports cover gold events in the 50 states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators import reports, risk, rollups, trends
from stormledger.operators.checks import REPORTING_YEARS
from stormledger.plans.events import gold_events, is_layer_built, silver_events
from stormledger.sources.inputs import read_input
from stormledger.sources.store import TableStore

# Year filter for a report; None disables it. Stored partitions for other years are pruned.
Years = Sequence[int] | None


def events_by_state(
    spark: SparkSession, data_dir: str, top: int = 10, years: Years = None
) -> DataFrame:
    """Return the states with the most storm events."""
    return reports.events_by_state(_load_facts(spark, data_dir, years), top)


def events_by_type(
    spark: SparkSession, data_dir: str, years: Years = None
) -> DataFrame:
    """Rank event types by event count."""
    return reports.events_by_type(_load_facts(spark, data_dir, years))


def property_damage_by_state(
    spark: SparkSession, data_dir: str, tiers: int = 5, years: Years = None
) -> DataFrame:
    """Rank states by property damage and bucket them into tiers for a map."""
    return reports.property_damage_by_state(_load_facts(spark, data_dir, years), tiers)


def crop_damage_by_state(
    spark: SparkSession, data_dir: str, years: Years = None
) -> DataFrame:
    """Rank states by crop damage."""
    return reports.crop_damage_by_state(_load_facts(spark, data_dir, years))


def impact_by_type(
    spark: SparkSession, data_dir: str, years: Years = None
) -> DataFrame:
    """Rank event types by financial impact, split into property and crop damage."""
    return reports.impact_by_type(_load_facts(spark, data_dir, years))


def events_by_month(
    spark: SparkSession, data_dir: str, years: Years = None
) -> DataFrame:
    """Count events per calendar month to show seasonality."""
    return trends.events_by_month(_load_facts(spark, data_dir, years))


def month_year_matrix(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORTING_YEARS
) -> DataFrame:
    """Pivot event counts into a month-by-year matrix for a heat map."""
    return trends.month_year_matrix(gold_events(spark, data_dir), years)


def yearly_growth(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Count events per year, with year-over-year growth."""
    return trends.yearly_growth(_load_facts(spark, data_dir, years))


def monthly_trend(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Aggregate event counts and total risk by year and month for trend lines."""
    return trends.monthly_trend(_load_facts(spark, data_dir, years))


def compare_years(
    spark: SparkSession, data_dir: str, base_year: int = 2024, new_year: int = 2025
) -> DataFrame:
    """Compare event counts, impact and risk between two years, by state and by event type."""
    return trends.compare_years(gold_events(spark, data_dir), base_year, new_year)


def year_to_date_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return YTD event counts and impact by state and month, with the prior year's YTD impact."""
    return trends.year_to_date_impact(gold_events(spark, data_dir))


def state_event_matrix(
    spark: SparkSession,
    data_dir: str,
    types: Sequence[str] | None = None,
    years: Years = None,
) -> DataFrame:
    """Count events per state and event type, pivoting on ``types`` if provided."""
    return reports.state_event_matrix(_load_facts(spark, data_dir, years), types)


def risk_by_state(
    spark: SparkSession, data_dir: str, top: int = 10, years: Years = None
) -> DataFrame:
    """Return the states with the highest total risk from damage, injuries and deaths."""
    return risk.risk_by_state(_load_facts(spark, data_dir, years), top)


def risk_ranking(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Rank all states by risk, with risk per event, ratio to the top state and a risk level."""
    return risk.risk_ranking(_load_facts(spark, data_dir, years))


def drill_down(spark: SparkSession, data_dir: str, years: Years = None) -> DataFrame:
    """Compute subtotals for the state, event type and month hierarchy."""
    return rollups.drill_down(_load_facts(spark, data_dir, years))


def calendar_rollup(
    spark: SparkSession, data_dir: str, years: Years = None
) -> DataFrame:
    """Compute subtotals by year, quarter and month."""
    return rollups.calendar_rollup(_load_facts(spark, data_dir, years))


def region_category_rollup(
    spark: SparkSession, data_dir: str, years: Years = None
) -> DataFrame:
    """Roll up event counts, impact and risk by region and event category."""
    return rollups.region_category_rollup(
        _load_facts(spark, data_dir, years),
        read_input(spark, data_dir, "state_lookup"),
        read_input(spark, data_dir, "event_type_lookup"),
    )


def zone_breakdown(
    spark: SparkSession, data_dir: str, years: Years = None
) -> DataFrame:
    """Aggregate events, casualties, impact and risk by county or zone and forecast office."""
    return reports.zone_breakdown(_load_facts(spark, data_dir, years))


def publish_dashboard(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish per-year and overall metrics for the five visuals as the ``dashboard`` table."""
    metrics_df = reports.dashboard_figures(gold_events(spark, data_dir))
    with TableStore(spark, target, database).transaction() as txn:
        txn.show("dashboard", "dashboard")
        return txn.replace("dashboard", metrics_df)


def slice_events(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] | None = (2024, 2025),
    states: Sequence[str] | None = ("TEXAS", "OKLAHOMA", "KANSAS", "MISSOURI"),
    event_types: Sequence[str] | None = (
        "Tornado",
        "Hail",
        "Thunderstorm Wind",
        "Flash Flood",
    ),
    since: str | None = "2024-03-01",
    before: str | None = "2025-09-01",
    is_test_event: bool | None = False,
    is_tornado: bool | None = None,
    is_flood: bool | None = None,
) -> DataFrame:
    """Apply the dashboard filters to gold events; set a filter to None to disable it.

    The defaults select two seasons of severe storms on the southern plains.
    """
    flags = {
        "is_test_event": is_test_event,
        "is_tornado": is_tornado,
        "is_flood": is_flood,
    }
    gold_df = gold_events(spark, data_dir)
    is_derived = not is_layer_built(spark, data_dir, "gold")
    return reports.slice_events(
        gold_df, years, states, event_types, since, before, is_derived, **flags
    )


def lookup_event(
    spark: SparkSession, data_dir: str, event_id: str = "1000001"
) -> DataFrame:
    """Return all silver records for an event ID, regardless of location."""
    return reports.lookup_by_key(silver_events(spark, data_dir), event_id)


def _load_facts(spark: SparkSession, data_dir: str, years: Years) -> DataFrame:
    return reports.slice_events(gold_events(spark, data_dir), years)
