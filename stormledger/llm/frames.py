"""Shared DataFrame helpers. None of them run Python code on executors."""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormledger.workspace import materialize, new_scratch_path

# ``monotonically_increasing_id`` stores the partition ID above this many row-number bits.
_ROW_BITS = 33


def stored(df: DataFrame, label: str, **writer_options) -> DataFrame:
    """Materialize as Parquet in shared storage. Unlike a checkpoint, this allows column pruning."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.options(**writer_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal, sending all values to the JVM in a single call."""
    return F.from_json(
        F.lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def partition_point(
    items: Column, size: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count how many of the first ``size`` items satisfy ``predicate``, using binary search.

    All matching items must come before all non-matching items.
    """
    steps = [2**bit for bit in reversed(range(size.bit_length()))]
    return F.aggregate(
        array_literal(steps, "int"),
        F.lit(0),
        lambda acc, step: F.when(
            (acc + step <= size) & predicate(F.get(items, acc + step - 1)), acc + step
        ).otherwise(acc),
    )


def with_rank(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a consecutive, zero-based ``rank`` in sort order, avoiding a single-partition shuffle."""
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("rank", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("rank", _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_counts = (row_counts.get(i, 0) for i in range(max(row_counts, default=0)))
    offsets = array_literal(list(accumulate(ordered_counts, initial=0)), "bigint")
    return sorted_df.withColumn(
        "rank", F.get(offsets, partition_id) + F.col("rank") % 2**_ROW_BITS
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
