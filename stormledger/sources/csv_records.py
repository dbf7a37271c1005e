"""Parse raw CSV records into columns.

Values are returned unchanged, with empty fields as null, alongside ``source_file`` and
``bad_record``. ``bad_record`` holds the raw text of a record with the wrong field count or an
unclosed quote, and is null otherwise. A record may have any number of fields.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.sql import literal, quoted
from stormledger.operators.joins import Lookup

MAX_COLUMNS = 10_000
RESERVED_NAMES = ("source_file", "bad_record", "unreadable")

# Matches a comma and the following field. A quote only opens a quoted value at the field's start.
_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+")?+[^,]*+)'


def parse_records(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the output of ``record_texts``, mapping fields to ``columns`` by position."""
    column_exprs = (
        f"fields[{index}] AS {quoted(column)}" for index, column in enumerate(columns)
    )
    return _with_fields(records_df, str(len(columns))).selectExpr(
        *column_exprs, "source_file", "bad_record"
    )


def parse_by_header(records_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse records using the column names in the ``header`` of their ``source_file``.

    Names are lowercased, and empty, duplicate or reserved names become ``column_<n>``. Columns
    from more frequent headers come first, and columns missing from a file are null.
    """
    normalized_names_expr = f"transform({_fields('ltrim(chr_bom, header)')}, name -> lower(trim(nvl(name, ''))))"
    is_empty_or_reserved = f"name IN ('', {', '.join(map(literal, RESERVED_NAMES))})"
    unique_names_expr = f"""transform(plain, (name, at) ->
        IF({is_empty_or_reserved} OR array_position(plain, name) <= at, 'column_' || (at + 1), name))"""
    header_lookup = Lookup.of(
        headers_df.groupBy("header")
        .count()
        .withColumn("chr_bom", F.lit("\N{BYTE ORDER MARK}"))
        .withColumn("plain", F.expr(normalized_names_expr))
        .selectExpr(
            "header", "count", f"IF(header = '', array(), {unique_names_expr}) AS names"
        )
    )
    ordered_columns_df = (
        header_lookup.rows.selectExpr(
            "xxhash64(header) AS layout", "count", "posexplode(names)"
        )
        .groupBy("col")
        .agg(F.expr("min(struct(-count, layout, pos)) AS first_use"))
        .orderBy("first_use")
    )
    column_names = [row.col for row in ordered_columns_df.take(MAX_COLUMNS + 1)]
    if len(column_names) > MAX_COLUMNS:
        raise ValueError(f"the headers name more than {MAX_COLUMNS} different columns")

    names_array_expr = (
        f"CAST(array({', '.join(map(literal, column_names))}) AS array<string>)"
    )
    positions_df = header_lookup.join_to(headers_df, ["header"]).selectExpr(
        "source_file",
        "size(names) AS width",
        f"transform({names_array_expr}, name -> int(array_position(names, name)) - 1) AS places",
    )
    column_exprs = (
        F.expr(f"get(fields, places[{index}])").alias(name)
        for index, name in enumerate(column_names)
    )
    joined_df = Lookup.of(positions_df).join_to(records_df, ["source_file"])
    return _with_fields(joined_df, "width").select(
        *column_exprs, "source_file", "bad_record"
    )


def _with_fields(records_df: DataFrame, field_count_expr: str) -> DataFrame:
    is_valid = f"is_closed AND size(found) = {field_count_expr}"
    return (
        records_df.filter("text <> ''")
        .withColumn("found", F.expr(_fields("text")))
        .selectExpr(
            "*",
            f"IF({is_valid}, found, NULL) AS fields",
            f"IF({is_valid}, NULL, text) bad_record",
        )
    )


def _fields(record_expr: str) -> str:
    is_quoted = """startswith(field, '"') AND endswith(field, '"')"""
    unquoted_expr = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    value_expr = f"""CASE WHEN field IN ('', '""') THEN NULL WHEN {is_quoted} THEN {unquoted_expr}
                     ELSE field END"""
    return f"transform(regexp_extract_all(',' || {record_expr}, r'{_FIELD_PATTERN}'), field -> {value_expr})"
