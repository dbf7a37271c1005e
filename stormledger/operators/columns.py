"""Column and reshaping helpers shared by the other operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.sql import literal, quoted


def derive_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns, each given as a SQL expression over the input's columns."""
    return df.withColumns({name: F.expr(sql) for name, sql in expressions.items()})


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive derived columns without predicate pushdown.

    A plain ``where`` is pushed below the projection, which re-parses the string for every column
    reference. Exploding an array that is non-null only for matching rows parses it once.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(1), NULL)) AS _kept"
    ).drop("_kept")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``value``, with ``keep`` as the ID columns.

    This lets one scan and one aggregation cover any number of columns of the same type.
    """
    return df.unpivot(
        list(map(quoted, keep)), list(map(quoted, columns)), "column_name", "value"
    )


def create_string_df(
    spark: SparkSession, column: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame from the given strings."""
    values_sql = ", ".join(f"({literal(value)})" for value in values)
    return spark.sql(f"VALUES {values_sql} AS texts({quoted(column)})")


def prepend_labels(df: DataFrame, **labels: str) -> DataFrame:
    """Prepend string literal columns that identify each input of a union."""
    return df.selectExpr(
        *(f"{literal(value)} AS {name}" for name, value in labels.items()), "*"
    )
