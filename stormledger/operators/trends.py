"""Monthly and yearly trends in storm activity."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.operators.columns import derive_columns
from stormledger.operators.measures import rollup_measures, aggregate_measures
from stormledger.schemas import MONEY_TOTAL

_COMPARED_MEASURES = {
    "events": "event_count",
    "impact": "impact_usd",
    "risk": "risk_score",
}


def events_by_month(gold: DataFrame) -> DataFrame:
    """Count events per calendar month across all years."""
    return aggregate_measures(gold, ["month", "month_name"], ["event_count"])


def events_by_year(gold: DataFrame) -> DataFrame:
    """Count events by the ``year`` column."""
    return aggregate_measures(gold, ["year"], ["event_count"])


def yearly_growth(gold: DataFrame) -> DataFrame:
    """Count events per year, with year-over-year percent growth if the prior year has events."""
    year_window = Window.orderBy("year")
    is_consecutive = F.lag("year").over(year_window) + 1 == F.col("year")
    return (
        events_by_year(gold)
        .withColumn(
            "previous_count",
            F.when(is_consecutive, F.lag("event_count").over(year_window)),
        )
        .withColumn(
            "growth_pct",
            F.expr("100 * (event_count - previous_count) / previous_count"),
        )
    )


def month_year_matrix(gold: DataFrame, years: Sequence[int]) -> DataFrame:
    """Count events per month, with one ``y<year>`` column for each of the given years."""
    count_exprs = (F.expr(f"count_if(year = {year:d}) AS `y{year}`") for year in years)
    return (
        gold.filter(F.col("year").isin(list(years))).groupBy("month").agg(*count_exprs)
    )


def monthly_trend(gold: DataFrame) -> DataFrame:
    """Return event count and total risk per year and month."""
    return aggregate_measures(gold, ["year", "month"], ["event_count", "risk_score"])


def compare_years(
    gold: DataFrame,
    base_year: int,
    new_year: int,
    dimensions: Sequence[str] = ("state", "event_type"),
) -> DataFrame:
    """Compare event count, impact and risk between two years for each dimension member."""
    cube_df = aggregate_measures(
        gold.filter(F.col("year").isin(base_year, new_year)), ["year", *dimensions]
    )
    dimension_args = ", ".join(
        f"'{dimension}', string({dimension})" for dimension in dimensions
    )
    measure_args = ", ".join(
        f"'{name}', CAST({column} AS {MONEY_TOTAL})"
        for name, column in _COMPARED_MEASURES.items()
    )

    def build_year_total_expr(year: int) -> str:
        return f"CAST(coalesce(sum(value) FILTER (WHERE year = {year:d}), 0) AS {MONEY_TOTAL})"

    return (
        cube_df.selectExpr(
            "*", f"stack({len(dimensions)}, {dimension_args}) AS (dimension, member)"
        )
        .selectExpr(
            "*", f"stack({len(_COMPARED_MEASURES)}, {measure_args}) AS (measure, value)"
        )
        .groupBy("dimension", "member", "measure")
        .agg(
            F.expr(f"{build_year_total_expr(base_year)} AS base_value"),
            F.expr(f"{build_year_total_expr(new_year)} AS new_value"),
        )
        .selectExpr("*", f"CAST(new_value - base_value AS {MONEY_TOTAL}) AS difference")
        .selectExpr(
            "*",
            "try_divide(100 * double(difference), double(base_value)) AS change_pct",
        )
    )


def year_to_date_impact(gold: DataFrame) -> DataFrame:
    """Compute YTD events and impact per state for all twelve months, with prior-year YTD impact.

    After aggregation each state has twelve rows per year, so the window partitions are small.
    """
    group_columns = ["state", "begin_year"]
    monthly_df = aggregate_measures(
        derive_columns(gold, {"begin_year": "year(begin_datetime)"}),
        [*group_columns, "month"],
        ["event_count", "impact_usd"],
    )
    gap_filled_df = (
        monthly_df.repartition("state")
        .selectExpr("*", "explode(IF(month IS NULL, NULL, sequence(1, 12))) AS slot")
        .selectExpr(
            *group_columns,
            "slot AS month",
            "IF(slot = month, event_count, 0) AS event_count",
            "IF(slot = month, coalesce(impact_usd, 0), 0) AS impact_usd",
        )
        .groupBy(*group_columns, "month")
        .agg(*rollup_measures("event_count", "impact_usd"))
    )
    ytd_window = Window.partitionBy(*group_columns).orderBy("month")
    prior_year_window = (
        Window.partitionBy("state", "month").orderBy("begin_year").rangeBetween(-1, -1)
    )
    return gap_filled_df.select(
        "*",
        F.sum("event_count").over(ytd_window).alias("ytd_events"),
        F.sum("impact_usd").over(ytd_window).cast(MONEY_TOTAL).alias("ytd_impact_usd"),
    ).withColumn(
        "prior_ytd_impact_usd", F.max("ytd_impact_usd").over(prior_year_window)
    )
