"""Detect boilerplate in free-text narratives by exact match on the whole text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.functions.sql import quoted
from stormledger.functions.text import fingerprint, is_blank
from stormledger.operators.columns import unpivot_columns, derive_columns
from stormledger.operators.joins import Lookup
from stormledger.schemas import NARRATIVE_COLUMNS

# A narrative that appears in at least this many rows is treated as a template.
TEMPLATE_MIN_ROWS = 5


def find_repeated_narratives(
    df: DataFrame,
    columns: Sequence[str] = NARRATIVE_COLUMNS,
    min_rows: int = TEMPLATE_MIN_ROWS,
) -> DataFrame:
    """Return narratives found in at least ``min_rows`` rows, with their row and episode counts.

    Rows are counted by fingerprint, and the full text is fetched only for the few that qualify.
    """
    narratives = unpivot_columns(df, columns, keep=["episode_id"]).filter(
        f"NOT {is_blank('value')}"
    )
    fingerprinted = derive_columns(narratives, {"_text": fingerprint("value")})
    keys = ["column_name", "_text"]
    repeated = Lookup.of(
        fingerprinted.groupBy(*keys)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("episode_id").alias("episode_count"),
        )
        .filter(F.col("row_count") >= min_rows)
    )
    return (
        repeated.join_to(fingerprinted, keys, "inner")
        .groupBy(*repeated.rows.columns)
        .agg(F.first("value").alias("narrative"))
        .select("column_name", "narrative", "row_count", "episode_count")
    )


def flag_template_narratives(
    df: DataFrame, column: str = "event_narrative", min_rows: int = TEMPLATE_MIN_ROWS
) -> DataFrame:
    """Add the number of rows sharing each narrative (0 if blank) and a template flag.

    A window partitioned by text would send every copy of the most common template to one task.
    To avoid that skew, narratives are counted by fingerprint and only counts above 1 are joined
    back.
    """
    text = quoted(column)
    fingerprinted = derive_columns(
        df, {"_text": f"IF({is_blank(text)}, NULL, {fingerprint(text)})"}
    )
    repeated = Lookup.of(
        fingerprinted.groupBy("_text")
        .agg(F.count("_text").alias("_copies"))
        .filter("_copies > 1")
    )
    count_expr = "coalesce(_copies, IF(_text IS NULL, 0, 1))"
    return repeated.join_to(fingerprinted, ["_text"]).selectExpr(
        *map(quoted, df.columns),
        f"{count_expr} AS narrative_count",
        f"{count_expr} >= {min_rows:d} AS is_template_narrative",
    )
