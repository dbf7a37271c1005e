"""Approximate data profiling in a single scan and fixed memory, regardless of table size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.sql import quoted
from stormledger.functions.text import is_blank
from stormledger.operators.columns import unpivot_columns, filter_without_pushdown
from stormledger.schemas import MONEY

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LOG2_REGISTERS = 14

# A KLL sketch of this size has a rank error of about 0.02%.
_KLL_SIZE = 16_384

# Number of intermediate sketches that the per-task frequent-items sketches are merged into.
_MERGE_FAN_IN = 64


def column_sketches(
    df: DataFrame, columns: Sequence[str], period_column: str
) -> DataFrame:
    """Compute a non-null count and a mergeable HyperLogLog sketch per period and column."""
    agg_exprs = (
        F.expr(
            f"struct(count({c}) AS non_null_count, hll_sketch_agg("
            f"IF({c} IS NULL, NULL, xxhash64({c})), {_HLL_LOG2_REGISTERS}) AS sketch) AS {c}"
        )
        for c in map(quoted, columns)
    )
    wide_df = df.groupBy(period_column).agg(*agg_exprs)
    return unpivot_columns(wide_df, columns, keep=[period_column]).select(
        period_column, "column_name", "value.*"
    )


def cardinality_estimates(sketches_df: DataFrame, period_column: str) -> DataFrame:
    """Estimate distinct counts per column and period; all-period totals have a null period."""
    grouping_sets = [[period_column, "column_name"], ["column_name"]]
    return sketches_df.groupingSets(grouping_sets, period_column, "column_name").agg(
        F.sum("non_null_count").alias("non_null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def impact_percentiles(
    gold: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of positive financial impact per event type.

    The sketch stores integer cents, so every result is an amount present in the data.
    """
    positive_impact_df = filter_without_pushdown(
        gold.select("event_type", "financial_impact_usd"), "financial_impact_usd > 0"
    )
    sketches_df = positive_impact_df.groupBy("event_type").agg(
        F.expr("count(*) AS event_count"),
        F.expr(
            f"kll_sketch_agg_bigint(bigint(financial_impact_usd * 100), {_KLL_SIZE}) AS sketch"
        ),
    )
    stack_args = ", ".join(
        f"{p:d}, kll_sketch_get_quantile_bigint(sketch, {p / 100}D)"
        for p in percentiles
    )
    return sketches_df.selectExpr(
        "event_type",
        "event_count",
        f"stack({len(percentiles)}, {stack_args}) AS (percentile, cents)",
    ).selectExpr(
        "event_type",
        "percentile",
        "event_count",
        f"CAST(cents * 0.01 AS {MONEY}) AS impact_usd",
    )


def find_frequent_narratives(
    df: DataFrame, column: str = "event_narrative", one_in: int = 200
) -> DataFrame:
    """Find narratives in at least ``1 / one_in`` of non-blank rows, without counting every value.

    The frequent-items sketch never underestimates, and overestimates by less than a quarter of the
    threshold. All values that reach the threshold are returned, and none below half of it.
    """
    quoted_column = quoted(column)
    max_tracked = 15 * one_in
    partial_df = (
        df.filter(f"NOT {is_blank(quoted_column)}")
        .groupBy(F.spark_partition_id() % _MERGE_FAN_IN)
        .agg(
            F.expr("count(*) AS narrative_rows"),
            F.expr(
                f"approx_top_k_accumulate({quoted_column}, {max_tracked}) AS sketch"
            ),
        )
    )
    merged_df = partial_df.groupBy(F.lit(column).alias("column_name")).agg(
        F.expr("sum(narrative_rows) AS narrative_rows"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
    )
    return merged_df.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {2 * one_in})) AS (narrative, count_estimate)",
        "narrative_rows",
    ).filter(f"count_estimate * {one_in:d} >= narrative_rows")
