"""Profile raw storm records and report how cleaning affects their values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.damage import (
    NO_DAMAGE_TOKEN,
    extract_damage_unit,
    parse_damage_usd,
    reported_usd,
)
from stormledger.functions.sql import isolate_codegen
from stormledger.functions.text import is_blank
from stormledger.operators import profiling
from stormledger.operators.cleaning import clean_timestamps, to_silver
from stormledger.operators.columns import unpivot_columns, derive_columns
from stormledger.operators.inference import infer_column_types
from stormledger.schemas import (
    CASUALTY_COLUMNS,
    COORDINATE_COLUMNS,
    DAMAGE_COLUMNS,
    MONEY_TOTAL,
    SOURCE_COLUMNS,
    TIME_COLUMNS,
)

TYPED_COLUMNS = (
    "year",
    *TIME_COLUMNS,
    *CASUALTY_COLUMNS,
    *DAMAGE_COLUMNS,
    *COORDINATE_COLUMNS,
)


def inspect_source(raw: DataFrame) -> dict[str, DataFrame]:
    """Return the reports for a year-by-year source inspection, keyed by table name."""
    year_keys = ["source_year"]
    categorical_columns = ["event_type", "year", "month_name"]
    schema_df = profiling.profile_schema(raw.selectExpr(*SOURCE_COLUMNS)).drop(
        "data_type"
    )
    return {
        "source_summary": summarize_source(raw),
        "source_preview": preview_source(raw),
        "source_columns": schema_df.join(
            infer_column_types(raw, SOURCE_COLUMNS), "column_name", "left"
        ),
        "source_frequencies": profiling.value_counts(
            raw, categorical_columns, year_keys, in_order=["year"]
        ),
        "source_damage_tokens": profiling.top_values(raw, DAMAGE_COLUMNS, by=year_keys),
    }


def preview_source(raw: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` records with the lowest event IDs in each source year.

    The IDs are collected first so that the full-width scan can skip most of the table.
    """
    sort_keys = ["event_id"]
    year_keys = ["source_year"]
    first_ids = profiling.preview(
        raw.select(*year_keys, *sort_keys), sort_keys, n, year_keys
    )
    predicate = F.lit(False)
    for source_year, last_id in (
        first_ids.groupBy(*year_keys).agg(F.max_by(*sort_keys, "row_no")).collect()
    ):
        in_id_range = F.lit(True) if last_id is None else F.col("event_id") <= last_id
        predicate |= (F.col("source_year") == source_year) & in_id_range
    return profiling.preview(
        raw.filter(predicate).selectExpr(*year_keys, *SOURCE_COLUMNS),
        sort_keys,
        n,
        year_keys,
    )


def summarize_source(raw: DataFrame) -> DataFrame:
    """Summarize shape, nulls, duplicate IDs, event types and date range per source year."""
    null_check_columns = ("state", "event_type", *DAMAGE_COLUMNS)
    stats = (
        clean_timestamps(raw, ["begin_date_time"])
        .groupBy("source_year")
        .agg(
            F.expr("count(*) AS row_count"),
            *(
                F.expr(f"count_if({c} IS NULL) AS missing_{c}")
                for c in null_check_columns
            ),
            F.expr("count(DISTINCT event_type) AS event_types"),
            F.expr("min(begin_date_time) AS first_begin"),
            F.expr("max(begin_date_time) AS last_begin"),
            F.expr("count_if(begin_date_time IS NULL) AS invalid_begin_dates"),
        )
    )
    duplicates = profiling.duplicate_count(raw, "event_id", by=["source_year"])
    return stats.join(duplicates, "source_year").selectExpr(
        "source_year",
        "row_count",
        f"{len(SOURCE_COLUMNS)} AS column_count",
        *(f"missing_{c}" for c in null_check_columns),
        "duplicates AS duplicate_event_ids",
        "event_types",
        "first_begin",
        "last_begin",
        "invalid_begin_dates",
    )


def invalid_value_counts(raw: DataFrame) -> DataFrame:
    """Count missing, malformed and post-cleaning null values for each column that cleaning casts.

    Missing plus malformed equals the null count, except for damage columns, where cleaning
    converts missing tokens and some malformed ones to 0.
    """
    raw_exprs = {f"{c}_is_missing": f"{c} IS NULL" for c in TYPED_COLUMNS}
    raw_exprs |= {
        f"{c}_stated": isolate_codegen(reported_usd(c)) for c in DAMAGE_COLUMNS
    }

    def build_counts_expr(column: str) -> str:
        is_damage = column in DAMAGE_COLUMNS
        parsed, cleaned = (
            (f"{column}_stated", f"{column}_usd") if is_damage else (column, column)
        )
        return f"""struct(
            count_if({column}_is_missing) AS missing_count,
            count_if(NOT {column}_is_missing) - count({parsed}) AS malformed_count,
            count(*) - count({cleaned}) AS null_after_cleaning) AS {column}"""

    stats = to_silver(derive_columns(raw, raw_exprs), list(raw_exprs)).selectExpr(
        *map(build_counts_expr, TYPED_COLUMNS)
    )
    return unpivot_columns(stats, TYPED_COLUMNS).select("column_name", "value.*")


def damage_token_profile(
    raw: DataFrame, columns: Sequence[str] = DAMAGE_COLUMNS
) -> DataFrame:
    """Return the row count and percentage of each damage token class, per column."""
    token_class = f"""
        CASE WHEN token IS NULL THEN 'missing'
             WHEN token = '{NO_DAMAGE_TOKEN}' THEN 'zero_k'
             WHEN amount IS NULL THEN 'malformed'
             WHEN amount = 0 THEN 'other_zero'
             ELSE coalesce({extract_damage_unit("token")}, 'plain') END AS token_class"""
    total_rows = F.sum("row_count").over(Window.partitionBy("column_name"))
    return (
        derive_columns(_count_tokens(raw, columns), {"amount": reported_usd("token")})
        .groupBy("column_name", F.expr(token_class))
        .agg(F.sum("row_count").alias("row_count"))
        .withColumn("share_pct", 100 * F.col("row_count") / total_rows)
    )


def damage_rounding_audit(
    raw: DataFrame, columns: Sequence[str] = DAMAGE_COLUMNS
) -> DataFrame:
    """Return each token's exact amount, its amount if rounded before scaling, and the total error."""
    amounts = {
        f"{mode}_usd": parse_damage_usd("token", mode) for mode in ("exact", "whole")
    }
    rounding_error = (
        f"try_cast((whole_usd - exact_usd) * row_count AS {MONEY_TOTAL}) AS gap_usd"
    )
    tokens = _count_tokens(raw, columns).filter("token IS NOT NULL")
    return derive_columns(tokens, amounts).selectExpr("*", rounding_error)


def damage_coverage(
    raw: DataFrame,
    by: Sequence[str] = ("state", "event_type"),
    column: str = "damage_property",
) -> DataFrame:
    """Count missing, malformed, zero and nonzero damage, with means over reported and all rows."""
    reported_count = "sum(IF(amount IS NULL, 0, count))"
    total_usd = "double(sum(amount * count))"
    return (
        derive_columns(
            raw.groupBy(*by, column).count(), {"amount": reported_usd(column)}
        )
        .groupBy(*by)
        .agg(
            F.expr(f"sum(IF({is_blank(column)}, count, 0)) AS missing_count"),
            F.expr(
                f"sum(IF({is_blank(column)}, 0, count)) - {reported_count} AS malformed_count"
            ),
            F.expr("sum(IF(amount = 0, count, 0)) AS zero_count"),
            F.expr("sum(IF(amount <> 0, count, 0)) AS nonzero_count"),
            F.expr(f"try_divide({total_usd}, {reported_count}) AS mean_reported_usd"),
            F.expr(f"coalesce({total_usd}, 0) / sum(count) AS mean_all_usd"),
        )
    )


def _count_tokens(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per column and token, so heavily repeated tokens are parsed only once."""
    grouped = unpivot_columns(raw, columns).groupBy(
        "column_name", F.col("value").alias("token")
    )
    return grouped.agg(F.count("*").alias("row_count"))
