"""Split CSV files with multiline quoted fields into records using built-in Spark functions.

Spark's CSV source reads each multiline file in a single task and fails on very wide records. Here,
a small file is loaded as one row and split with a regex. A large file is read with Spark's text
source, and window functions group its lines into records. Both paths produce the same records.

The output columns are ``source_file``, ``is_header``, ``text`` (without the line terminator) and
``is_closed``, which is false for an unterminated quoted field. A quote opens a quoted field only at
the start of the field, and EOF is treated as a line feed.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stormledger.operators.columns import derive_columns
from stormledger.operators.joins import Lookup
from stormledger.workspace import new_scratch_path

# Multiline records above this size are returned in fragments with is_closed set to false.
LONGEST_RECORD_BYTES = 256 * 2**20

_LITERAL_QUOTE_PATTERN = r'(?<=[^,\n])"'
_CLOSED_QUOTES_PATTERN = rf'\A(?:[^"]++|{_LITERAL_QUOTE_PATTERN}|"(?:[^"]++|"")*+")*+\z'
_QUOTED_FIELD_PATTERN = r'"(?:[^"\n]++|\n(?!\z)|"")*+"?'
_RECORD_PATTERN = rf'(?!\z)((?:[^"\r\n]++|\r(?!\n|\z)|{_LITERAL_QUOTE_PATTERN}|{_QUOTED_FIELD_PATTERN})*+)\r?\n?'

_BLOCK_KEY = ["source_file", "block"]


def split_contents_into_records(files_df: DataFrame) -> DataFrame:
    """Split the binary ``content`` of each ``source_file`` into records without a shuffle."""
    text_expr = "make_valid_utf8(string(substr(content, IF(startswith(content, X'EFBBBF'), 4, 1))))"
    records_expr = f"posexplode(regexp_extract_all({text_expr}, r'{_RECORD_PATTERN}')) AS (record_no, text)"
    return files_df.selectExpr("source_file", records_expr).selectExpr(
        "source_file",
        "record_no = 0 AS is_header",
        "text",
        f"{_has_closed_quotes('text')} AS is_closed",
    )


def read_records_in_blocks(
    spark: SparkSession, folder: str, sizes: Mapping[str, int]
) -> DataFrame:
    """Read records from the files named in ``sizes``, processing their blocks in parallel.

    Raises ``OSError`` if Spark skips a file or its size differs from the expected size.
    """
    lines_df = _stored_lines(spark, [escape_glob(f"{folder}/{name}") for name in sizes])
    block_starts = Lookup.of(_compute_block_starts(lines_df))
    actual_sizes = set(
        block_starts.rows.select("source_file", "found_size").distinct().collect()
    )
    if mismatches := sizes.items() - actual_sizes:
        raise OSError(
            f"{min(mismatches)[0]} is hidden, or changed while it was being loaded"
        )
    numbered_df = derive_columns(
        block_starts.join_to(lines_df, _BLOCK_KEY),
        {
            "record_no": "first_record + IF(starts_open, ended_if_open, ended_if_closed)",
            "is_first": "NOT IF(starts_open, before.if_open, before.if_closed)",
            "is_last": "NOT IF(starts_open, after.if_open, after.if_closed)",
        },
    )
    single_line_df = numbered_df.filter("is_first AND is_last").selectExpr(
        "source_file", "record_no", "line AS text", "true AS is_closed"
    )
    text_expr = r"IF(is_closed AND endswith(text, '\r'), left(text, length(text) - 1), text) AS text"
    return single_line_df.unionByName(
        _assemble_records(numbered_df.filter("NOT (is_first AND is_last)"))
    ).selectExpr("source_file", "record_no = 0 AS is_header", text_expr, "is_closed")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _has_closed_quotes(text: str) -> str:
    return (
        f"""(NOT contains({text}, '"') OR {text} RLIKE r'{_CLOSED_QUOTES_PATTERN}')"""
    )


def _stored_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read lines with their position in the block, for both possible initial quote states.

    ``before`` and ``after`` indicate whether a quoted field is open at each end of the line, and
    ``ended_if_*`` count the records completed earlier in the block. The result is materialized
    because a second scan could use different split boundaries.
    """
    lines_df = spark.read.text(paths, lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS source_file",
        "_metadata.file_size",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line_no",
        "make_valid_utf8(value) AS line",
    )
    closed_if_continued = _has_closed_quotes("""('"' || line)""")
    transition = F.expr(
        f"struct(NOT {_has_closed_quotes('line')} AS if_closed, NOT {closed_if_continued} AS if_open)"
    )
    preceding_window = _preceding_rows_window(_BLOCK_KEY, "line_no")
    lines_df = _accumulate_quote_state(
        lines_df.withColumn("effect", transition), preceding_window
    ).withColumns(
        {
            "ended_if_closed": F.expr("count_if(NOT after.if_closed)").over(
                preceding_window
            ),
            "ended_if_open": F.expr("count_if(NOT after.if_open)").over(
                preceding_window
            ),
        }
    )
    path = new_scratch_path(spark, "lines")
    lines_df.write.parquet(path)
    return spark.read.schema(lines_df.schema).parquet(path)


def _compute_block_starts(lines_df: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and the file-level index of its first record."""
    blocks_df = lines_df.groupBy(*_BLOCK_KEY).agg(
        F.expr("max(file_size) AS found_size"),
        F.expr(
            "struct(max_by(after.if_closed, line_no), max_by(after.if_open, line_no))"
        )
        .cast("struct<if_closed: boolean, if_open: boolean>")
        .alias("effect"),
        F.expr("count_if(NOT after.if_closed) AS ends_if_closed"),
        F.expr("count_if(NOT after.if_open) AS ends_if_open"),
    )
    preceding_window = _preceding_rows_window(["source_file"], "block")
    record_offset = F.expr(
        "sum(IF(before.if_closed, ends_if_open, ends_if_closed))"
    ).over(preceding_window)
    return _accumulate_quote_state(blocks_df, preceding_window).select(
        *_BLOCK_KEY,
        "found_size",
        F.col("before.if_closed").alias("starts_open"),
        F.coalesce(record_offset, F.lit(0)).alias("first_record"),
    )


def _preceding_rows_window(group: list[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*group)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _accumulate_quote_state(df: DataFrame, preceding_window: WindowSpec) -> DataFrame:
    """Add the cumulative quote state ``before`` and ``after`` each row (a line or a block).

    ``effect`` is a state transition: whether a quoted field is open at the end of the row for each
    initial state, ``if_closed`` and ``if_open``. A row preserves the state, toggles it, or resets
    it to a fixed value. The latest reset overrides all earlier transitions.
    """
    toggle_count = F.expr("count_if(effect.if_closed > effect.if_open)")
    reset_offset = F.expr(
        "IF(effect.if_closed = effect.if_open, int(effect.if_open) + flips, NULL)"
    )
    initial_states = {"if_closed": 0, "if_open": 1}
    before_exprs = (
        f"(coalesce(ruling, {n}) + flips) % 2 = 1 AS {state}"
        for state, n in initial_states.items()
    )
    after_exprs = (
        f"IF(before.{state}, effect.if_open, effect.if_closed) AS {state}"
        for state in initial_states
    )
    return (
        df.withColumn("flips", toggle_count.over(preceding_window))
        .withColumn(
            "ruling", F.last(reset_offset, ignorenulls=True).over(preceding_window)
        )
        .withColumn("before", F.struct(*map(F.expr, before_exprs)))
        .withColumn("after", F.struct(*map(F.expr, after_exprs)))
        .drop("effect", "flips", "ruling")
    )


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate lines into records, emitting one fragment per block for oversized records."""
    record_key = ["source_file", "record_no"]
    is_oversized = F.expr(
        f"sum(octet_length(line) + 1) > {LONGEST_RECORD_BYTES} AS is_overlong"
    )
    oversized_records = Lookup.of(
        lines_df.groupBy(*record_key).agg(is_oversized).filter("is_overlong")
    )
    sorted_lines = "sort_array(collect_list(struct(block, line_no, line))).line"
    return (
        oversized_records.join_to(lines_df, record_key)
        .groupBy(*record_key, F.expr("IF(is_overlong, block, NULL) AS piece"))
        .agg(
            F.expr(rf"array_join({sorted_lines}, '\n') AS text"),
            F.expr("any(is_last) AS has_end"),
        )
        .selectExpr(*record_key, "text", "has_end AND piece IS NULL AS is_closed")
    )
