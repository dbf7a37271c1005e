"""Repair event labels, timestamps and years from fallback data so events stay in the reports."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.times import time_from_parts
from stormledger.operators.cleaning import to_silver
from stormledger.operators.columns import derive_columns
from stormledger.operators.joins import Lookup
from stormledger.schemas import SILVER_TYPES

# The source also stores each timestamp in these component columns.
TIME_PARTS = {
    f"{prefix}_date_time": (f"{prefix}_yearmonth", f"{prefix}_day", f"{prefix}_time")
    for prefix in ("begin", "end")
}


def repair_events(raw: DataFrame, label_lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Clean and repair raw rows, counting the values repaired per row in ``repaired_values``.

    ``label_lookups`` maps each label column to a table of canonical values with that column name.
    Unparseable timestamps are rebuilt from their components, and unparseable years are taken from
    the begin time. Successfully parsed values are preserved, even if implausible.
    """
    df = to_silver(raw, [part for parts in TIME_PARTS.values() for part in parts])
    repairable_columns = [*label_lookups, *TIME_PARTS, "year"]
    df = derive_columns(
        df, {f"_cleaned_{column}": column for column in repairable_columns}
    )
    for column, canonical_df in label_lookups.items():
        df = standardize_labels(df, column, canonical_df)
    time_exprs = {
        c: f"coalesce({c}, {time_from_parts(*parts)})"
        for c, parts in TIME_PARTS.items()
    }
    df = derive_columns(
        derive_columns(df, time_exprs),
        {"year": "coalesce(year, year(begin_date_time))"},
    )
    repair_count_expr = " + ".join(
        f"int(NOT {column} <=> _cleaned_{column})" for column in repairable_columns
    )
    return df.selectExpr(*SILVER_TYPES, f"{repair_count_expr} AS repaired_values")


def standardize_labels(
    df: DataFrame, column: str, canonical_df: DataFrame
) -> DataFrame:
    """Replace labels with their unique canonical match, ignoring ASCII case and outer spaces."""
    normalized_key = {
        "_folded": f"translate(trim({column}), '{ascii_lowercase}', '{ascii_uppercase}')"
    }
    label_lookup = Lookup.of(
        derive_columns(canonical_df.select(column).distinct(), normalized_key)
        .groupBy("_folded")
        .agg(F.min(column).alias("_proper"), F.count("*").alias("_entries"))
        .filter("_entries = 1")
        .drop("_entries")
    )
    joined_df = label_lookup.join_to(derive_columns(df, normalized_key), ["_folded"])
    return derive_columns(joined_df, {column: f"coalesce(_proper, {column})"}).select(
        df.columns
    )
