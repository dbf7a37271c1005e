"""State risk rankings, their top contributing events and sensitivity analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.operators.columns import filter_without_pushdown
from stormledger.operators.facts import DEFAULT_WEIGHTS, RiskWeights
from stormledger.operators.measures import (
    ranking_window,
    rank_groups,
    aggregate_measures,
)
from stormledger.schemas import MONEY_TOTAL


def risk_by_state(gold: DataFrame, top_n: int | None = 10) -> DataFrame:
    """Return the top states by total risk score."""
    return rank_groups(
        aggregate_measures(gold, ["state"], ["risk_score"]),
        "risk_score",
        "state",
        top_n,
    )


def state_scorecard(gold: DataFrame) -> DataFrame:
    """Return event count, impact and risk for each state, ranked by risk."""
    return rank_groups(aggregate_measures(gold, ["state"]), "risk_score", "state")


def risk_ranking(gold: DataFrame, num_levels: int = 4) -> DataFrame:
    """Return each state's rank, risk per event, risk relative to the top state, and risk level."""
    risk = F.col("risk_score").cast("double")
    return aggregate_measures(gold, ["state"], ["event_count", "risk_score"]).select(
        "*",
        F.rank()
        .over(Window.orderBy(F.desc_nulls_last("risk_score")))
        .alias("risk_rank"),
        (risk / F.col("event_count")).alias("risk_per_event"),
        F.try_divide(risk, F.max(risk).over(Window.partitionBy())).alias(
            "share_of_top"
        ),
        F.ntile(num_levels)
        .over(ranking_window("risk_score", "state"))
        .alias("risk_level"),
    )


def weight_sensitivity(
    gold: DataFrame,
    scenarios: Sequence[RiskWeights],
    baseline: RiskWeights = DEFAULT_WEIGHTS,
) -> DataFrame:
    """Rank states under each weight scenario and report the rank change from ``baseline``.

    Risk is linear in the weights, so a single scan sums its three components per state and the
    scenarios are evaluated on those 50 rows.
    """

    def build_casualty_sum_expr(column: str) -> str:
        casualty_expr = f"IF(financial_impact_usd IS NULL, 0, {column})"
        return f"sum(CAST({casualty_expr} AS decimal(19,0)))"

    def build_risk_expr(injury_usd: int | str, death_usd: int | str) -> str:
        return f"try_cast(impact + injuries * {injury_usd} + deaths * {death_usd} AS {MONEY_TOTAL})"

    stack_args = ", ".join(f"{s.injury_usd:d}L, {s.death_usd:d}L" for s in scenarios)
    weight_columns = ["injury_usd", "death_usd"]
    return (
        gold.groupBy("state")
        .agg(
            F.expr("sum(financial_impact_usd) AS impact"),
            F.expr(f"{build_casualty_sum_expr('injuries_total')} AS injuries"),
            F.expr(f"{build_casualty_sum_expr('deaths_total')} AS deaths"),
        )
        .withColumn(
            "usual_risk",
            F.expr(build_risk_expr(baseline.injury_usd, baseline.death_usd)),
        )
        .withColumn(
            "usual_rank", F.row_number().over(ranking_window("usual_risk", "state"))
        )
        .selectExpr(
            "*", f"stack({len(scenarios)}, {stack_args}) AS (injury_usd, death_usd)"
        )
        .withColumn("risk_score", F.expr(build_risk_expr(*weight_columns)))
        .withColumn(
            "rank_no",
            F.row_number().over(ranking_window("risk_score", "state", weight_columns)),
        )
        .selectExpr(
            *weight_columns,
            "state",
            "risk_score",
            "rank_no",
            "usual_rank - rank_no AS places_gained",
        )
    )


def rank_shift(gold: DataFrame, new_source_year: int | None) -> DataFrame:
    """Compare state event counts, risk and rank before and after loading ``new_source_year``."""
    is_earlier = F.col("source_year") < F.lit(new_source_year)
    has_prior_events = F.col("events_before") > 0
    prior_rank_window = ranking_window("risk_before", "state").partitionBy(
        has_prior_events
    )
    return (
        gold.groupBy("state")
        .agg(
            F.count_if(is_earlier).alias("events_before"),
            F.count("*").alias("events_after"),
            F.sum(F.when(is_earlier, F.col("severity_risk_score"))).alias(
                "risk_before"
            ),
            F.sum("severity_risk_score").alias("risk_after"),
        )
        .withColumn(
            "rank_before",
            F.when(has_prior_events, F.row_number().over(prior_rank_window)),
        )
        .withColumn(
            "rank_after", F.row_number().over(ranking_window("risk_after", "state"))
        )
        .withColumn("places_gained", F.expr("rank_before - rank_after"))
    )


def costliest_events(gold: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the highest-risk events per state and year, with their share of the group's risk.

    Spark applies the row number limit within each task before the shuffle, so even the state with
    the most events shuffles only ``top_n`` rows per task and year.
    """
    events_df = filter_without_pushdown(
        gold.select("state", "year", "event_id", "event_type", "severity_risk_score"),
        "severity_risk_score > 0",
    ).withColumn("group", F.struct("state", "year"))
    group_risk_df = events_df.groupBy("group").agg(
        F.sum("severity_risk_score").alias("group_risk")
    )
    rank_window = Window.partitionBy("state", "year").orderBy(
        F.desc("severity_risk_score"),
        F.asc_nulls_last("event_id"),
        F.asc_nulls_last("event_type"),
    )
    return (
        events_df.withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .join(group_risk_df, "group")
        .selectExpr(
            "state",
            "year",
            "rank_no",
            "event_id",
            "event_type",
            "severity_risk_score",
            "double(severity_risk_score) / double(group_risk) AS risk_share",
        )
    )
