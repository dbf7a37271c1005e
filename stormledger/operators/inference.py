"""Infer data types for string columns from all of their values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.numbers import is_integer, is_number, to_double
from stormledger.functions.sql import isolate_codegen, literal, is_in, quoted
from stormledger.functions.text import is_blank
from stormledger.functions.times import to_local_time
from stormledger.operators.columns import derive_columns
from stormledger.operators.profiling import aggregate_cells

# Real feeds contain a few malformed values in nearly every column.
STANDARD_TOLERANCE = 0.05

# Candidate types, narrowest first, each with the value types it accepts and its parser.
_CANDIDATE_TYPES = {
    "bigint": (
        ["integer"],
        lambda text: f"IF({is_integer(text)}, bigint({text}), NULL)",
    ),
    "double": (["integer", "decimal"], to_double),
    "timestamp_ntz": (["time"], lambda text: isolate_codegen(to_local_time(text))),
}


def profile_value_types(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count each column's integer, decimal and text values, and infer its type.

    Blank values are ignored; a column with only blanks is reported as ``empty``.
    """
    value_types = ("integer", "decimal", "text")
    counts = (
        _count_values_by_type(df, columns, by, rest="'text'")
        .groupBy(*by, "column_name")
        .agg(
            *(
                F.expr(f"sum(IF(kind = '{t}', count, 0)) AS {t}_values")
                for t in value_types
            )
        )
    )
    return counts.selectExpr(
        *by,
        "column_name",
        f"int(array_position(array({', '.join(map(literal, columns))}), column_name)) AS ordinal",
        *(f"{value_type}_values" for value_type in value_types),
        """CASE WHEN text_values > 0 THEN 'string'
                WHEN decimal_values > 0 THEN 'double'
                WHEN integer_values > 0 THEN 'bigint'
                ELSE 'empty' END AS inferred_type""",
    )


def infer_column_types(
    df: DataFrame, columns: Sequence[str], tolerance: float = STANDARD_TOLERANCE
) -> DataFrame:
    """Infer each string column's ``data_type``: bigint, double, timestamp_ntz or string.

    Picks the narrowest type that parses all but a ``tolerance`` fraction of the non-blank values.
    """
    fallback = f"IF({to_local_time('cell')} IS NULL, 'text', 'time')"
    max_failures = f"{tolerance:f} * sum(IF(kind IS NULL, NULL, count))"
    when_clauses = (
        f"WHEN sum(IF(NOT {is_in('kind', value_types)}, count, 0)) <= {max_failures} THEN '{dtype}'"
        for dtype, (value_types, _) in _CANDIDATE_TYPES.items()
    )
    data_type = F.expr(f"CASE {' '.join(when_clauses)} ELSE 'string' END AS data_type")
    return (
        _count_values_by_type(df, columns, (), fallback)
        .groupBy("column_name")
        .agg(data_type)
    )


def with_inferred_types(
    df: DataFrame, tolerance: float = 0.0, skip: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns not listed in ``skip`` to the types from ``infer_column_types``.

    By default, one unparseable value keeps a column as a string. With a ``tolerance``, such values
    become null and their original text is preserved in an ``unreadable`` map keyed by column name.
    """
    columns = [column for column in df.columns if column not in skip]
    inferred = infer_column_types(df, columns, tolerance).collect() if columns else []
    casts = {
        c: _CANDIDATE_TYPES[dtype][1](quoted(c))
        for c, dtype in sorted(inferred)
        if dtype != "string"
    }
    if not tolerance:
        return derive_columns(df, casts)
    raw_entries = ", ".join(f"{literal(column)}, {quoted(column)}" for column in casts)
    null_flags = ", ".join(
        f"{literal(column)}, {quoted(column)} IS NULL" for column in casts
    )
    typed = derive_columns(
        df, casts | {"unreadable": f"CAST(map({raw_entries}) AS map<string, string>)"}
    )
    is_malformed = f"_failed[_column] AND NOT {is_blank('_text')}"
    malformed = f"map_filter(unreadable, (_column, _text) -> {is_malformed})"
    unreadable_expr = f"transform(array(CAST(map({null_flags}) AS map<string, boolean>)), _failed -> {malformed})[0]"
    return derive_columns(typed, {"unreadable": unreadable_expr})


def _count_values_by_type(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], rest: str
) -> DataFrame:
    """Count values by type, with as few regex matches as possible.

    Numbers and timestamps start with a space, sign, decimal point or digit, all of which sort
    before ``:``. Values sorting at or after it skip the numeric and timestamp checks.
    """
    type_expr = f"""
        CASE WHEN cell = '0' THEN 'integer'
             WHEN {is_blank("cell")} THEN NULL
             WHEN cell >= ':' THEN 'text'
             WHEN NOT contains(cell, '.') AND {is_integer("cell")} THEN 'integer'
             WHEN {is_number("cell")} THEN 'decimal'
             ELSE {rest} END AS kind"""
    return aggregate_cells(df, columns, [*by, type_expr], "count(*) AS count")
