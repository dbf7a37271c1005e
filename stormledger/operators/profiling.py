"""Generic data profiling: nulls, constant and redundant columns, value frequencies and drift.

Values are compared as exact strings. Each profile covers all its columns in one scan and
returns a DataFrame that can be stored and compared over time.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.sql import literal, quoted
from stormledger.functions.text import blank_to_null, fingerprint, is_blank
from stormledger.operators.columns import unpivot_columns, create_string_df
from stormledger.operators.joins import Lookup
from stormledger.workspace import materialize


def aggregate_cells(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], *aggregates: str
) -> DataFrame:
    """Aggregate multiple columns in one scan, grouped by ``column_name`` and ``by``.

    Groups and aggregates are SQL expressions, in which ``cell`` is a column's value as a string.
    """
    string_exprs = ", ".join(f"string({quoted(column)})" for column in columns)
    names = ", ".join(map(literal, columns))
    return (
        df.selectExpr("*", f"posexplode(array({string_exprs})) AS (_place, cell)")
        .groupBy("_place", *map(F.expr, by))
        .agg(*map(F.expr, aggregates))
        .selectExpr(f"array({names})[_place] AS column_name", "*")
        .drop("_place")
    )


def profile_shape(df: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def profile_schema(df: DataFrame) -> DataFrame:
    """Return each column's ordinal position, name and data type."""
    values = ", ".join(
        f"({ordinal}, {literal(name)}, {literal(dtype)})"
        for ordinal, (name, dtype) in enumerate(df.dtypes, 1)
    )
    return df.sparkSession.sql(
        f"VALUES {values} AS columns(ordinal, column_name, data_type)"
    )


def data_dictionary(df: DataFrame) -> DataFrame:
    """Return each column's type, row count, null count and sum (decimals only) in one scan."""
    stat_exprs = []
    for name, dtype in df.dtypes:
        sum_expr = f"sum({quoted(name)})" if dtype.startswith("decimal") else "NULL"
        stat_exprs.append(
            f"{literal(name)}, {literal(dtype)}, count(*), count(*) - count({quoted(name)}),"
            f" CAST({sum_expr} AS decimal(38,2))"
        )
    aliases = "column_name, data_type, row_count, null_count, amount_sum"
    return df.selectExpr(
        f"stack({len(stat_exprs)}, {', '.join(stat_exprs)}) AS ({aliases})"
    )


def preview(
    df: DataFrame, sort_keys: Sequence[str], n: int = 5, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows per ``by`` group, ordered deterministically by ``sort_keys``.

    A hash of the whole row breaks ties. Each task shuffles at most ``n`` rows per group.
    """
    window = Window.partitionBy(*by).orderBy(
        *map(F.asc_nulls_last, sort_keys), F.xxhash64("*")
    )
    return df.withColumn("row_no", F.row_number().over(window)).filter(
        F.col("row_no") <= n
    )


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's null count and percentage, without shuffling any values."""
    counts = df.selectExpr(
        "count(*) AS _rows",
        *(f"count_if({c} IS NULL) AS {c}" for c in map(quoted, columns)),
    )
    return unpivot_columns(counts, columns, keep=["_rows"]).selectExpr(
        "column_name",
        "value AS null_count",
        "try_divide(100 * value, _rows) AS null_pct",
    )


def duplicate_count(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Count rows beyond the first for each key, per ``by`` group. Null keys compare as equal."""
    key_counts = df.groupBy(*by, key).agg(F.count("*").alias("_copies"))
    return key_counts.groupBy(*by).agg(
        F.expr("coalesce(sum(_copies - 1), 0) AS duplicates")
    )


def time_range(df: DataFrame, column: str) -> DataFrame:
    """Return the minimum, maximum and null count of a timestamp column."""
    ts = quoted(column)
    return df.selectExpr(
        f"min({ts}) AS earliest",
        f"max({ts}) AS latest",
        f"count_if({ts} IS NULL) AS missing",
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact counts of each column's null, blank and distinct values.

    Long strings are replaced with fingerprints before the shuffle.
    """
    value_expr = f"IF({is_blank('cell')}, binary(cell), {fingerprint('cell')}) AS value"
    null_count = "sum(IF(value IS NULL, copies, 0))"
    return (
        aggregate_cells(df, columns, [value_expr], "count(*) AS copies")
        .transform(_with_zero_counts, "column_name", columns)
        .groupBy("column_name")
        .agg(
            F.expr("sum(copies) AS row_count"),
            F.expr(f"{null_count} AS null_count"),
            F.expr(f"try_divide(100 * {null_count}, sum(copies)) AS null_pct"),
            F.expr(f"sum(IF({is_blank('string(value)')}, copies, 0)) AS blank_count"),
            F.expr("count(value) AS distinct_count"),
        )
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact number of distinct non-null values in each column."""
    return column_profile(df, columns).select("column_name", "distinct_count")


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    in_order: Sequence[str] = (),
) -> DataFrame:
    """Count each non-null value and assign ``rank_no`` by descending frequency.

    Columns listed in ``in_order``, such as a year, are ranked by value instead. Intended for
    categorical columns; use ``top_values`` for high-cardinality ones.
    """
    frequency = F.when(~F.col("column_name").isin(list(in_order)), F.col("row_count"))
    window = Window.partitionBy(*by, "column_name").orderBy(
        frequency.desc(), "raw_value"
    )
    return (
        aggregate_cells(
            df, columns, [*by, "cell AS raw_value"], "count(*) AS row_count"
        )
        .filter("raw_value IS NOT NULL")
        .withColumn("rank_no", F.row_number().over(window))
    )


def top_values(
    df: DataFrame, columns: Sequence[str], top: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Return each column's most frequent values. Tasks apply the limit before the final ranking."""
    return value_counts(df, columns, by).filter(F.col("rank_no") <= top)


def low_information_column_report(
    df: DataFrame,
    columns: Sequence[str],
    nearly_empty_pct: float = 99,
    sparse_pct: float = 40,
) -> DataFrame:
    """Classify each column with a ``verdict``: nearly_empty, constant, sparse or keep.

    No values are shuffled. One scan finds columns whose non-blank values all have the same hash,
    and only those are rescanned to compare the actual values.
    """
    non_blank = f"FILTER (WHERE NOT {is_blank('cell')})"
    summary = materialize(
        aggregate_cells(
            df,
            columns,
            [],
            f"100 * count_if({is_blank('cell')}) / count(*) AS blank_pct",
            f"min(xxhash64(cell)) {non_blank} = max(xxhash64(cell)) {non_blank} AS looks_constant",
        )
    )
    candidates = [row.column_name for row in summary.filter("looks_constant").collect()]
    verdict_expr = f"""
        CASE WHEN blank_pct >= {nearly_empty_pct:f} THEN 'nearly_empty'
             WHEN only_value IS NOT NULL THEN 'constant'
             WHEN blank_pct >= {sparse_pct:f} THEN 'sparse'
             ELSE 'keep' END AS verdict"""
    return (
        create_string_df(df.sparkSession, "column_name", columns)
        .join(summary, "column_name", "left")
        .select(
            "column_name",
            "blank_pct",
            _constant_column_value(df, candidates).alias("only_value"),
        )
        .selectExpr("*", verdict_expr)
    )


def redundancy_report(
    df: DataFrame, pairs: Mapping[str, tuple[Sequence[str], Sequence[str]]]
) -> DataFrame:
    """Check each named pair of column groups for a functional dependency in either direction.

    One side determines the other if it has as many distinct values as both sides combined. Rows
    with a blank in any of the pair's columns are excluded.
    """

    def build_stack_args(name: str, left: Sequence[str], right: Sequence[str]) -> str:
        string_exprs = [
            [f"string({quoted(c)})" for c in side] for side in (left, right)
        ]
        has_blank = " OR ".join(
            is_blank(expr) for side in string_exprs for expr in side
        )
        values = (
            f"IF({has_blank}, NULL, array({', '.join(side)}))" for side in string_exprs
        )
        return ", ".join([literal(name), *values])

    stack_args = ", ".join(
        build_stack_args(name, *pair) for name, pair in pairs.items()
    )
    return (
        df.selectExpr(
            f"stack({len(pairs)}, {stack_args}) AS (pair_name, left_side, right_side)"
        )
        .groupBy("pair_name", "left_side", "right_side")
        .agg(F.count("*").alias("copies"))
        .transform(_with_zero_counts, "pair_name", pairs)
        .groupBy("pair_name")
        .agg(
            F.expr("sum(IF(left_side IS NULL, 0, copies)) AS compared_rows"),
            F.expr("count(DISTINCT left_side) AS left_values"),
            F.expr("count(DISTINCT right_side) AS right_values"),
            F.expr("count_if(left_side IS NOT NULL) AS pair_values"),
        )
        .selectExpr(
            "*",
            "left_values = pair_values AS left_determines_right",
            "right_values = pair_values AS right_determines_left",
        )
    )


def profile_drift(
    df: DataFrame, columns: Sequence[str], period: str = "source_year"
) -> DataFrame:
    """Compare each column's value distribution between consecutively numbered periods.

    ``shift`` is the total variation distance between the two distributions, treating null as a
    value: 0 if they are identical and 1 if they are disjoint.
    """
    counts = aggregate_cells(
        df, columns, [period, "cell AS value"], "count(*) AS count"
    )
    # Emit each count twice: as "now" for its own period and as "before" for the next one.
    stack_expr = f"stack(2, {period}, count, 0L, {period} + 1, 0L, count) AS ({period}, now, before)"
    frequencies = (
        counts.selectExpr("column_name", "value", stack_expr)
        .groupBy(period, "column_name", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    period_totals = (
        df.groupBy(period)
        .count()
        .selectExpr(stack_expr)
        .groupBy(period)
        .agg(F.sum("now").alias("rows_now"), F.sum("before").alias("rows_before"))
        .filter("rows_now > 0 AND rows_before > 0")
    )
    return (
        Lookup.of(period_totals)
        .join_to(frequencies, [period], "inner")
        .groupBy(period, "column_name")
        .agg(
            F.expr("count_if(value IS NOT NULL AND before = 0) AS new_values"),
            F.expr("count_if(value IS NOT NULL AND now = 0) AS vanished_values"),
            F.expr("sum(IF(value IS NULL, 100 * now / rows_now, 0)) AS null_pct"),
            F.expr(
                "sum(IF(value IS NULL, 100 * before / rows_before, 0)) AS previous_null_pct"
            ),
            F.expr("sum(abs(now / rows_now - before / rows_before)) / 2 AS shift"),
        )
    )


def _constant_column_value(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return the only distinct non-blank value for a ``column_name`` in ``columns``, else null."""
    if not columns:
        return F.lit(None).cast("string")
    exprs = {
        literal(column): blank_to_null(f"string({quoted(column)})")
        for column in columns
    }
    entries = (
        f"{name}, IF(min({v}) = max({v}), min({v}), NULL)" for name, v in exprs.items()
    )
    return df.selectExpr(f"map({', '.join(entries)})").scalar()[F.col("column_name")]


def _with_zero_counts(counts: DataFrame, label: str, names: Iterable[str]) -> DataFrame:
    """Append a row with ``copies = 0`` per name, so every name is reported even for empty input."""
    zeros = create_string_df(counts.sparkSession, label, names).selectExpr(
        "*", "0L AS copies"
    )
    return counts.unionByName(zeros, allowMissingColumns=True)
