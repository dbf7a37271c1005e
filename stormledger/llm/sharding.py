"""Sharding by sampled splitters: shards are consecutive key ranges of nearly equal size.

Splitters are quantiles of a size-weighted sample of the keys. The ranges between them are then
measured exactly, and overfull ones are subdivided by a sample of their own. All of that reads only
keys and sizes; the records themselves are shuffled once. Only built-in functions run in tasks.
"""

import math
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate, count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from stormledger.llm.frames import (
    array_literal,
    partition_point,
    let,
    get_shuffle_partitions,
)
from stormledger.operators.columns import unique_column_name
from stormledger.workspace import materialize

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 16

# A range is overfull at this many times the mean size or row count.
_SKEW_FACTOR = 3
_MIN_SUBDIVISIONS = 16
# Rows with one key are ordered by a hash of their id, which lies below this.
_TIE_RANGE = 2**62


def assign_shards(
    rows: DataFrame,
    key: Column,
    size: Column,
    shards: int = 16,
    id_column: str = "doc_id",
    tolerance: float = 0.005,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in it: gapless from 0, ascending by ``key``.

    The key is a number, text or date; a hash of the text shuffles documents and keeps copies
    together. Each border lies within ``tolerance`` of a shard's size from its ideal place, or as
    near as whole rows allow. Rows with one key share a shard unless they are too many for that or
    for one task; then they are subdivided by ``id_column``.

    Null keys come first, and a null or non-positive size counts as 1. Rows that agree in key and
    id take neighbouring slots of one shard. Shards can be empty when rows are few or one is larger
    than a shard, and an empty table gives no rows. The result does not depend on how the input is
    partitioned.
    """
    tie = F.shiftrightunsigned(F.xxhash64(id_column), 2)
    position = F.struct(key.alias("key"), tie.alias("tie"))
    weights = materialize(
        rows.groupBy(position.alias("position")).agg(
            F.sum(F.greatest(size.cast("long"), F.lit(1))).alias("size"),
            F.count("*").alias("rows"),
        )
    )
    range_count = max(shards * RANGES_PER_SHARD, 4 * get_shuffle_partitions(rows))
    splitters = _RangeBoundaries(weights.schema["position"].dataType.simpleString())
    for attempt in count():
        ranged = weights.withColumn("range", splitters.range_of(F.col("position")))
        ranges = _collect_range_stats(ranged)
        overfull = _find_oversized_ranges(ranges, shards, range_count, tolerance)
        if not overfull:
            break
        splitters.subdivide(ranged, overfull, seed=attempt)

    shard_of, first_slot = _assign_ranges_to_shards(
        ranges, shards, splitters.range_count
    )
    name = unique_column_name(rows, "range")
    row_in_range = F.row_number().over(Window.partitionBy(name).orderBy(position)) - 1
    placed = {
        "shard": F.get(array_literal(shard_of, "int"), name),
        "slot": F.get(array_literal(first_slot, "bigint"), name) + row_in_range,
    }
    return (
        rows.withColumn(name, splitters.range_of(position))
        .withColumns(placed)
        .drop(name)
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table with one folder per shard, whose files are sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


class _RangeBoundaries:
    """The positions at which a new range begins. Their number does not grow with the rows."""

    def __init__(self, position_type: str):
        self._position_type = position_type
        self._positions: set[tuple] = set()

    @property
    def range_count(self) -> int:
        return len(self._positions) + 1

    def range_of(self, position: Column) -> Column:
        in_order = sorted(self._positions, key=lambda at: (at[0] is not None, at))
        starts = array_literal(
            [{"key": key, "tie": tie} for key, tie in in_order], self._position_type
        )
        return let(
            position,
            lambda at: partition_point(starts, len(in_order), lambda s: s <= at),
        )

    def subdivide(
        self, ranged: DataFrame, overfull: list[tuple[Row, int]], seed: int
    ) -> None:
        """Cut each range into its given number of parts, at the quantiles of a sample.

        A cut goes both before and after the key at a quantile, so a heavy key ends up alone in its
        range. Only such a range is cut between the rows of one key.
        """
        steps = [None] * self.range_count
        for full, parts in overfull:
            steps[full.range] = full.size / (parts * SAMPLES_PER_RANGE)
        step = F.get(array_literal(steps, "double"), "range")
        chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "position"), 11) / 2.0**53
        drawn = ranged.filter(chance * step < F.col("size"))
        samples = defaultdict(list)
        for row in drawn.select(
            "range", "position.*", F.greatest("size", step)
        ).collect():
            samples[row.range].append(row)

        for full, parts in overfull:
            sample = sorted(
                samples[full.range], key=lambda row: (row.key is not None, row)
            )
            weight_so_far = list(accumulate(row[-1] for row in sample))
            for part in range(1, parts if sample else 0):
                quantile = weight_so_far[-1] * part / parts
                _, key, tie, _ = sample[bisect_right(weight_so_far, quantile)]
                ties = (
                    (tie, tie + 1)
                    if full.first.key == full.last.key
                    else (0, _TIE_RANGE)
                )
                self._positions.update((key, edge) for edge in ties)


def _collect_range_stats(ranged: DataFrame) -> list[Row]:
    totals = ranged.groupBy("range").agg(
        F.sum("size").alias("size"),
        F.sum("rows").alias("rows"),
        F.min("position").alias("first"),
        F.max("position").alias("last"),
    )
    return sorted(totals.collect(), key=lambda total: total.range)


def _find_oversized_ranges(
    ranges: list[Row], shards: int, range_count: int, tolerance: float
) -> list[tuple[Row, int]]:
    """The ranges that burden a task or overflow their shard, each with a number of parts."""
    all_size = sum(r.size for r in ranges)
    all_rows = sum(r.rows for r in ranges)
    found, start = [], 0.0
    for measured in ranges:
        end = start + measured.size * shards / all_size
        overflows = math.ceil(start + tolerance) < end - tolerance
        load = range_count * max(measured.size / all_size, measured.rows / all_rows)
        if (overflows or load > _SKEW_FACTOR) and measured.first != measured.last:
            found.append((measured, max(math.ceil(load), _MIN_SUBDIVISIONS)))
        start = end
    return found


def _assign_ranges_to_shards(
    ranges: list[Row], shards: int, range_count: int
) -> tuple[list[int], list[int]]:
    """For each range, the shard that holds its middle and the slot of its first row."""
    shard_of = [0] * range_count
    first_slot = [0] * range_count
    all_size = sum(r.size for r in ranges)
    start = 0
    filled = Counter()
    for measured in ranges:
        shard = (2 * start + measured.size) * shards // (2 * all_size)
        shard_of[measured.range], first_slot[measured.range] = shard, filled[shard]
        filled[shard] += measured.rows
        start += measured.size
    return shard_of, first_slot
