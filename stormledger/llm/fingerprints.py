"""Document fingerprints: the k smallest hashes of a text's word shingles, in built-in functions.

A sketch is an ascending array of distinct hashes, a uniform sample of the set of shingles. Sketches
of parts merge into the sketch of their union, and a sketch with fewer than k hashes is the whole
set, so estimates from it are exact. All functions must be given the k that made the sketches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.llm.frames import let
from stormledger.operators.columns import unique_column_name

SKETCH_SIZE = 64

_HASH_RANGE = 2**63
_SHINGLES_PER_PART = 1024


def with_sketches(
    documents: DataFrame,
    text: str = "text",
    k: int = SKETCH_SIZE,
    shingle_words: int = 5,
) -> DataFrame:
    """Add each text's ``sketch`` and the ``distinct_shingles`` that it estimates.

    Rows are treated one by one, so repeated rows stay and an empty table gives no rows.
    """
    sketched = documents.withColumn("sketch", sketch(F.col(text), k, shingle_words))
    return sketched.withColumn(
        "distinct_shingles", distinct_shingles(F.col("sketch"), k)
    )


def sketch(text: Column, k: int = SKETCH_SIZE, shingle_words: int = 5) -> Column:
    """The sketch of a whole text, ignoring case and the kind and amount of white space.

    A text with fewer words than a shingle is one shingle. A null or wordless text has the empty
    sketch. A long text is hashed part by part, and each part merged into the sketch so far.
    """
    empty = F.array().cast("array<bigint>")

    def of_words(words: Column) -> Column:
        last = F.greatest(F.size(words) - shingle_words + 1, F.lit(1))

        def part(first: Column) -> Column:
            return F.transform(
                F.sequence(first, F.least(first + _SHINGLES_PER_PART - 1, last)),
                lambda at: F.shiftrightunsigned(
                    F.xxhash64(F.slice(words, at, shingle_words)), 1
                ),
            )

        firsts = F.sequence(F.lit(1), last, F.lit(_SHINGLES_PER_PART))
        merged = F.aggregate(
            firsts, empty, lambda so_far, first: merge(so_far, part(first), k)
        )
        return F.when(F.size(words) > 0, merged).otherwise(empty)

    return let(F.array_remove(F.split(F.lower(text), r"\s+"), ""), of_words)


def merge(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of two sets of shingles."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_sketches(
    sketched: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """The merged ``sketch`` of each group, such as a site or a document stored in parts.

    Hashes are first spread by value, and each task then passes on at most k of a group, so a group
    may be of any size. Null keys form a group, and null sketches count as empty.
    """
    place = unique_column_name(sketched, "place")
    smallest_first = Window.partitionBy(*keys).orderBy(F.asc_nulls_last("sketch"))
    return (
        sketched.select(*keys, F.explode_outer("sketch").alias("sketch"))
        .distinct()
        .withColumn(place, F.row_number().over(smallest_first))
        .filter(F.col(place) <= k)
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("sketch")).alias("sketch"))
    )


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated size of the set, with a relative error of about 1 / sqrt(k)."""
    estimate = (k - 1) * float(_HASH_RANGE) / F.get(a, k - 1)
    return F.coalesce(estimate, F.size(a).cast("double"))


def estimate_jaccard(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of all shingles that both texts have; 1 for two empty texts."""
    return _estimate_overlap(a, b, F.array_union(a, b), k)


def estimate_containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The estimated share of the first text's shingles that the second has.

    It is 1 for an empty first text, and null if the second is so much larger that its sketch says
    nothing about any hash of the first.
    """
    return _estimate_overlap(a, b, a, k)


def sketch_to_hex(a: Column) -> Column:
    """A sketch as 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(F.transform(a, lambda value: F.lpad(F.hex(value), 16, "0")), "")
    )


def _estimate_overlap(a: Column, b: Column, among: Column, k: int) -> Column:
    """Up to the smaller k-th hash both sets are known in full, so that range is a fair sample."""
    horizon = F.least(F.get(a, k - 1), F.get(b, k - 1), F.lit(_HASH_RANGE - 1))
    sampled = let(
        horizon, lambda limit: F.size(F.filter(among, lambda value: value <= limit))
    )
    share = F.try_divide(F.size(F.array_intersect(a, b)), sampled)
    return F.when(F.size(among) == 0, 1.0).otherwise(share)
