"""Deduplication and change detection across versions of the same event."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.sql import quoted
from stormledger.operators.columns import derive_columns
from stormledger.operators.joins import Lookup
from stormledger.schemas import SOURCE_COLUMNS
from stormledger.workspace import materialize

# Columns that order arrivals of the same event; greater values are newer.
ARRIVAL_VERSION_COLUMNS = ("issued_at", "arrival_id")
# Size in 64-bit words. Gives a 10% false positive rate at 50 million duplicate keys.
BLOOM_FILTER_WORDS = 2**22


def get_latest_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. Using an aggregation rather than a window means each task shuffles one row
    per key, regardless of version count. Extra ``aggregates`` are computed in the same pass.
    """
    sort_columns = [
        *order_by,
        *(c for c in df.columns if c != key and c not in order_by),
    ]
    max_row = F.expr(f"max(struct({', '.join(map(quoted, sort_columns))})) AS _row")
    latest_df = df.groupBy(quoted(key)).agg(max_row, *aggregates)
    select_exprs = (quoted(c) if c == key else f"_row.{quoted(c)}" for c in df.columns)
    return latest_df.selectExpr(*select_exprs, *map(quoted, latest_df.columns[2:]))


def dedup_events(
    raw: DataFrame, key: str = "event_id", order_by: Sequence[str] = ("loaded_at",)
) -> DataFrame:
    """Deduplicate by key, keeping the row from the newest file and the row count as ``copies``.

    Rows with a null key are not considered duplicates and are all retained.
    """
    candidates_df, unique_df = _split_duplicate_candidates(raw, key)
    latest_df = get_latest_per_key(
        candidates_df, key, order_by, F.count("*").alias("copies")
    )
    return latest_df.unionByName(unique_df.selectExpr("*", "1L AS copies"))


def split_duplicates(
    raw: DataFrame, key: str = "event_id", order_by: Sequence[str] = ("loaded_at",)
) -> tuple[DataFrame, DataFrame]:
    """Return the rows ``dedup_events`` keeps and those it drops, including exact duplicates."""
    candidates_df, unique_df = _split_duplicate_candidates(raw, key)
    candidates_df = materialize(candidates_df)
    latest_df = get_latest_per_key(candidates_df, key, order_by)
    return latest_df.unionByName(unique_df), candidates_df.exceptAll(latest_df)


def _split_duplicate_candidates(
    raw: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split the input into possible duplicates and rows that need no deduplication.

    Duplicates are usually rare, so the key column is scanned first and only candidate rows need a
    shuffle. Candidates are matched by key hash, or by a fixed-size Bloom filter if there are too
    many hashes to broadcast. False positives are resolved in that shuffle.
    """
    hashed_df = derive_columns(
        raw, {"_key": f"IF({quoted(key)} IS NULL, NULL, xxhash64({quoted(key)}))"}
    )
    duplicate_hashes = Lookup.of(
        hashed_df.groupBy("_key")
        .agg(F.count("_key").alias("n"))
        .filter("n > 1")
        .select("_key")
    )
    if duplicate_hashes.is_small:
        splits = (
            duplicate_hashes.join_to(hashed_df, ["_key"], how)
            for how in ("left_semi", "left_anti")
        )
    else:
        splits = _split_by_bloom_filter(hashed_df, duplicate_hashes.rows)
    return tuple(split_df.drop("_key") for split_df in splits)


def _split_by_bloom_filter(
    df: DataFrame, hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows by whether ``_key`` is possibly in ``hashes_df`` or definitely absent."""
    word_index = f"pmod(shiftright(_key, 18), {BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright(_key, {offset}) & 63))" for offset in (0, 6, 12)
    )
    bloom_df = hashes_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    probe_df = derive_columns(df, {"_own_word": word_index, "_own_bits": bitmask})
    might_contain = F.expr("_own_word = _word AND (_bits & _own_bits) = _own_bits")
    return tuple(
        probe_df.join(F.broadcast(bloom_df), might_contain, how).drop(
            "_own_word", "_own_bits"
        )
        for how in ("left_semi", "left_anti")
    )


def diff_revisions(raw: DataFrame, revisions_df: DataFrame) -> DataFrame:
    """Return the events each file adds, removes or changes relative to its previous revision.

    ``revisions_df`` maps each ``source_file`` to its ``feed``, ``source_year`` and ``stamp``.
    Records are compared as sets using a SHA-256 digest of all source columns, so only IDs and
    digests are shuffled and no record-level self-join is needed.
    """
    digests_df = raw.filter("event_id IS NOT NULL").selectExpr(
        "source_file",
        "event_id",
        f"unhex(sha2(to_json(array({', '.join(SOURCE_COLUMNS)})), 256)) AS digest",
    )
    revision_window = Window.partitionBy("feed", "source_year").orderBy("stamp")
    adjacent_revisions = Lookup.of(
        revisions_df.filter("feed IS NOT NULL")
        .join(digests_df.select("source_file").distinct(), "source_file")
        .select(
            "source_file",
            F.lag("source_file").over(revision_window).alias("before"),
            F.lead("source_file").over(revision_window).alias("after"),
        )
        .filter("before IS NOT NULL OR after IS NOT NULL")
    )
    comparison_df = adjacent_revisions.join_to(
        digests_df, ["source_file"], "inner"
    ).selectExpr(
        "event_id",
        "digest",
        "stack(2, source_file, before, true, after, source_file, false)"
        " AS (source_file, previous_file, is_later)",
    )
    group_columns = ["source_file", "event_id", "previous_file"]
    change_kind_expr = """
        CASE WHEN NOT any(in_earlier) THEN 'added'
             WHEN NOT any(in_later) THEN 'removed'
             WHEN any(in_earlier <> in_later) THEN 'changed' END AS change_kind"""
    return (
        comparison_df.dropna(subset=group_columns)
        .groupBy(*group_columns, "digest")
        .agg(
            F.expr("any(NOT is_later) AS in_earlier"),
            F.expr("any(is_later) AS in_later"),
        )
        .groupBy(*group_columns)
        .agg(F.expr(change_kind_expr))
        .filter("change_kind IS NOT NULL")
    )
