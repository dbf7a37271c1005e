"""Data quality checks. Each check returns its violations, so an empty result means it passed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stormledger.functions.sql import literal, matches, is_in, quoted
from stormledger.functions.text import is_blank
from stormledger.operators.columns import (
    unpivot_columns,
    derive_columns,
    prepend_labels,
    create_string_df,
    union_all,
    filter_without_pushdown,
)
from stormledger.operators.measures import HEADLINE, aggregate_measures
from stormledger.vocabulary import MARINE_ZONES, US_STATES

REPORTING_YEARS = (2022, 2023, 2024, 2025)

# Layer summary metrics: name -> (aggregate function, input expression).
_SUMMARY_METRICS = {
    "row_count": ("sum", "1"),
    "null_event_ids": ("sum", "int(event_id IS NULL)"),
    "test_events": ("sum", "int(is_test_event)"),
    "null_begin_times": ("sum", "int(begin_datetime IS NULL)"),
    "state_rows": ("sum", "int(state_type = 'STATE')"),
    "marine_rows": ("sum", "int(state_type = 'MARINE')"),
    "max_impact_usd": ("max", "financial_impact_usd"),
    "max_risk_score": ("max", "severity_risk_score"),
    "first_year": ("min", "year"),
    "last_year": ("max", "year"),
}


@dataclass(frozen=True)
class Assertions:
    """Constraints for one table. ``relationships`` maps a foreign key to its parent table."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted_values: Mapping[str, Sequence] = field(default_factory=dict)
    relationships: Mapping[str, str] = field(default_factory=dict)


class DataQualityError(Exception):
    """Raised when failed assertions in the quality report block tables from being published."""

    def __init__(self, failed_checks: Sequence[Row]):
        names = (
            f"{row.model}.{row.column_name} {row.check_name}" for row in failed_checks
        )
        super().__init__(f"failed assertions: {', '.join(sorted(names))}")


def build_layer_assertions(
    years: Sequence[int] = REPORTING_YEARS,
) -> dict[str, Assertions]:
    """Build the 23 assertions for the silver and gold tables."""
    required_cols = ("event_id", "state", "year", "event_type", "is_test_event")
    derived_cols = (
        "state_type",
        "month",
        "month_name",
        "begin_datetime",
        "is_tornado",
        "is_flood",
    )
    return {
        "silver": Assertions(
            required_cols, unique=["event_id"], accepted_values={"year": years}
        ),
        "gold": Assertions(
            required_cols + derived_cols,
            unique=["event_id"],
            accepted_values={
                "year": years,
                "state_type": ("STATE", "MARINE"),
                "month": range(1, 13),
            },
            relationships={"event_id": "silver"},
        ),
    }


def check_not_null(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per null in ``columns``, with the ``keep`` columns of the offending row."""
    null_checks = ", ".join(
        f"IF({quoted(c)} IS NULL, {literal(c)}, NULL)" for c in columns
    )
    return df.selectExpr(
        f"explode(array({null_checks})) AS column_name", *map(quoted, keep)
    ).filter("column_name IS NOT NULL")


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate non-null keys with their ``row_count``."""
    return _count_by_key(df, key).filter("row_count > 1")


def check_accepted_values(df: DataFrame, accepted: Mapping[str, Sequence]) -> DataFrame:
    """Return each column's unaccepted values as strings, with their ``row_count``. Nulls pass."""
    grouped = df.groupBy(
        *(_unaccepted_value(c, values).alias(c) for c, values in accepted.items())
    )
    return (
        unpivot_columns(
            grouped.agg(F.count("*").alias("_rows")), list(accepted), keep=["_rows"]
        )
        .filter("value IS NOT NULL")
        .groupBy("column_name", F.col("value").alias("bad_value"))
        .agg(F.sum("_rows").alias("row_count"))
    )


def check_relationship(
    child: DataFrame, parent: DataFrame, key: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return non-null child keys missing from the parent, with ``row_count`` per ``by`` group.

    Both sides are aggregated by key before the join, so duplicate keys cannot cause skew.
    ``check_unique`` uses the same aggregation, so Spark reuses one shuffle for both checks.
    """
    parent_keys = _count_by_key(parent, key).withColumnRenamed(
        "row_count", "parent_rows"
    )
    return (
        _count_by_key(child, key, by)
        .join(parent_keys, key, "left")
        .filter("parent_rows IS NULL")
        .select(*by, key, "row_count")
    )


def check_year_matches_date(
    silver: DataFrame, keep: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Return rows where ``year`` differs from the year of ``begin_date_time``."""
    years_df = silver.select(
        *keep, "year", "begin_date_time", F.year("begin_date_time").alias("begin_year")
    )
    return filter_without_pushdown(years_df, "year <> begin_year")


def check_numeric_overflow(
    df: DataFrame,
    columns: Sequence[str],
    data_type: str,
    keep: Sequence[str] = ("event_id",),
) -> DataFrame:
    """Return one row per value in ``columns`` that would overflow the SQL type ``data_type``."""
    amounts = unpivot_columns(df, columns, keep).withColumnRenamed("value", "amount")
    return amounts.filter(
        F.col("amount").isNotNull() & F.col("amount").try_cast(data_type).isNull()
    )


def check_risk_not_null(gold: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return fact rows with a null risk score, including the casualties that go unscored."""
    output_cols = [
        "event_id",
        "state",
        "year",
        "event_type",
        "injuries_total",
        "deaths_total",
        *keep,
    ]
    scores = gold.select(*output_cols, "severity_risk_score")
    return filter_without_pushdown(scores, "severity_risk_score IS NULL").drop(
        "severity_risk_score"
    )


def summarize_excluded_locations(facts: DataFrame) -> DataFrame:
    """Return totals and a ``reason`` for each ``state`` value that is not an exact US state name.

    A misspelled state differs from a valid one only in case or spaces, and should be corrected.
    """
    states_no_spaces = [state.replace(" ", "") for state in US_STATES]
    reason_expr = f"""
        CASE WHEN {is_blank("state")} THEN 'missing'
             WHEN {is_in("state", MARINE_ZONES)} THEN 'marine_zone'
             WHEN {matches("replace(state, ' ')", f"(?i){'|'.join(states_no_spaces)}")}
             THEN 'misspelled_state'
             ELSE 'other_place' END AS reason"""
    excluded_df = facts.filter(f"{is_in('state', US_STATES)} IS NOT TRUE")
    return aggregate_measures(excluded_df, ["state"]).selectExpr(
        "state", reason_expr, *HEADLINE
    )


def quality_report(
    tables: Mapping[str, DataFrame], assertions: Mapping[str, Assertions]
) -> DataFrame:
    """Return one row per assertion, with its number of ``failures`` and whether it ``passed``.

    A failure is a null, a duplicate key, a distinct unaccepted value or an orphaned row. All
    not-null and accepted-values assertions on a table share one scan.
    """
    results = []
    for model, constraints in assertions.items():
        df = tables[model]
        summaries = [
            _summarize_violations(check_unique(df, key), key, "unique", "count(*)")
            for key in constraints.unique
        ]
        for key, parent in constraints.relationships.items():
            orphans = check_relationship(df, tables[parent], key)
            summaries.append(
                _summarize_violations(
                    orphans, key, "relationships", "coalesce(sum(row_count), 0)"
                )
            )
        if constraints.not_null or constraints.accepted_values:
            summaries.append(_count_value_failures(df, constraints))
        results += [prepend_labels(summary, model=model) for summary in summaries]
    return union_all(results).selectExpr("*", "failures = 0 AS passed")


def summarize_layers(facts: DataFrame, layers: Mapping[str, str]) -> DataFrame:
    """Compute sanity-check metrics for each named subset of the fact table.

    ``layers`` maps each subset name to a SQL predicate. Rows are aggregated by a bitmask of the
    subsets they belong to, so overlapping subsets need no extra scans.
    """
    bitmask_expr = " + ".join(
        f"IF({predicate}, {2**i}, 0)" for i, predicate in enumerate(layers.values())
    )
    tagged_df = derive_columns(facts, {"membership": bitmask_expr})
    metrics_df = tagged_df.groupBy("membership").agg(
        *(
            F.expr(f"{func}({expr}) AS {name}")
            for name, (func, expr) in _SUMMARY_METRICS.items()
        )
    )
    id_counts_df = (
        tagged_df.filter("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(F.bit_or("membership").alias("membership"))
        .groupBy("membership")
        .agg(F.count("*").alias("distinct_event_ids"))
    )

    def roll_up_metric(name: str, agg_func: str) -> Column:
        agg_expr = f"{agg_func}({name}) FILTER (WHERE bit_get(membership, place) = 1)"
        return F.expr(
            f"coalesce({agg_expr}, 0)" if agg_func == "sum" else agg_expr
        ).alias(name)

    first_metric, *other_metrics = (
        roll_up_metric(name, agg_func)
        for name, (agg_func, _) in _SUMMARY_METRICS.items()
    )
    return (
        metrics_df.join(id_counts_df, "membership", "full")
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(literal, layers))})) AS (place, layer)",
        )
        .unionByName(
            create_string_df(facts.sparkSession, "layer", layers),
            allowMissingColumns=True,
        )
        .groupBy("layer")
        .agg(first_metric, roll_up_metric("distinct_event_ids", "sum"), *other_metrics)
    )


def _count_by_key(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(*by, key)
        .agg(F.count("*").alias("row_count"))
    )


def _unaccepted_value(column: str, accepted: Sequence) -> Column:
    value = F.col(quoted(column))
    return F.when(~value.isin(list(accepted)), value.cast("string"))


def _summarize_violations(
    violations: DataFrame, column: str, check_name: str, agg_expr: str
) -> DataFrame:
    summary_df = violations.selectExpr(f"{agg_expr} AS failures")
    return prepend_labels(summary_df, column_name=column, check_name=check_name)


def _count_value_failures(df: DataFrame, constraints: Assertions) -> DataFrame:
    """Count not-null and accepted-values failures, grouping by low-cardinality invalid values."""
    group_cols = []
    count_exprs = [F.count("*")]
    result_exprs = []
    for i, column in enumerate(constraints.not_null):
        count_exprs.append(F.expr(f"count_if({quoted(column)} IS NULL) AS nulls_{i}"))
        result_exprs.append(
            f"{literal(column)}, 'not_null', coalesce(sum(nulls_{i}), 0)"
        )
    for i, (column, accepted) in enumerate(constraints.accepted_values.items()):
        group_cols.append(_unaccepted_value(column, accepted).alias(f"outlier_{i}"))
        result_exprs.append(
            f"{literal(column)}, 'accepted_values', count(DISTINCT outlier_{i})"
        )
    stack_expr = f"stack({len(result_exprs)}, {', '.join(result_exprs)}) AS (column_name, check_name, failures)"
    return df.groupBy(*group_cols).agg(*count_exprs).selectExpr(stack_expr)
