"""Broadcast and salted joins for handling skewed join keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from stormledger.functions.sql import quoted
from stormledger.operators.columns import unique_column_name
from stormledger.workspace import materialize

BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SLICE = 1_000_000
MAX_HOT_KEYS = 10_000

_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with at most one row per key, and its measured size."""

    rows: DataFrame
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` and measure its size."""
        return cls.of_stored(materialize(df))

    @classmethod
    def of_stored(cls, df: DataFrame) -> "Lookup":
        """Measure a DataFrame that is cheap to rescan. Planner estimates can be far too low."""
        row_bytes = " + ".join(map(_field_bytes, df.schema))
        return cls(df, df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0])

    @property
    def is_empty(self) -> bool:
        return self.size_bytes == 0

    @property
    def is_small(self) -> bool:
        """Whether the lookup is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Join the lookup to ``df`` with a broadcast join if it is small, else a salted join."""
        if self.is_empty and how == "left_anti":
            return df
        if self.is_small:
            return df.join(F.broadcast(self.rows), list(keys), how)
        return salted_join(df, self.rows, keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys in ``df`` to spread them over tasks.

    Each hot key gets one salt bucket per ``ROWS_PER_SLICE`` rows, and its lookup row is replicated
    to every bucket. Only the hashes of the ``MAX_HOT_KEYS`` most frequent keys are broadcast; keys
    past that limit each hold under ``1 / MAX_HOT_KEYS`` of the rows and join unsalted. The salt
    comes from the input partition ID, so it also spreads identical rows and is stable across task
    retries.
    """
    hash_col, buckets_col, salt_col = (
        unique_column_name(df, prefix) for prefix in ("_hash", "_slices", "_salt")
    )
    key_hash = F.xxhash64(*keys)
    hot_keys = F.broadcast(
        df.groupBy(key_hash.alias(hash_col))
        .agg(F.expr(f"ceil(count(*) / {ROWS_PER_SLICE}) AS {buckets_col}"))
        .filter(f"{buckets_col} > 1")
        .orderBy(F.desc(buckets_col), hash_col)
        .limit(MAX_HOT_KEYS)
    )

    def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
        with_buckets = input_df.withColumn(hash_col, key_hash).join(
            hot_keys, hash_col, "left"
        )
        return with_buckets.withColumn(salt_col, F.expr(salt_expr)).drop(
            hash_col, buckets_col
        )

    salted_df = add_salt(df, f"pmod(spark_partition_id(), coalesce({buckets_col}, 1))")
    replicated_lookup = add_salt(
        lookup, f"explode(sequence(0L, coalesce({buckets_col}, 1) - 1))"
    )
    return salted_df.join(replicated_lookup, [*keys, salt_col], how).drop(salt_col)


def _field_bytes(field: StructField) -> str:
    value = quoted(field.name)
    if not isinstance(field.dataType, AtomicType):
        value = f"to_json({value})"
    elif not isinstance(field.dataType, (StringType, BinaryType)):
        return f"{_BYTES_PER_FIELD}L"
    return f"{_BYTES_PER_FIELD}L + coalesce(octet_length({value}), 0)"
