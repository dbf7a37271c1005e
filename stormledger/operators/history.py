"""Build SCD Type 2 event history, with changed columns and validity periods, from raw versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.text import fingerprint
from stormledger.operators.cleaning import to_silver
from stormledger.operators.columns import derive_columns
from stormledger.operators.facts import DEFAULT_WEIGHTS, RiskWeights, to_gold
from stormledger.schemas import GOLD_TYPES, NARRATIVE_COLUMNS, SOURCE_COLUMNS
from stormledger.workspace import materialize

# Version metadata stored alongside the fact columns in each history row.
PERIOD_COLUMNS = (
    "version_no",
    "arrival_id",
    "valid_from",
    "valid_to",
    "is_current",
    "changed_columns",
)

_VERSION_KEY = ["event_id", "version_no"]


def build_initial_history(
    events: DataFrame, weights: RiskWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Build history for raw events with one row each and no arrivals yet, without a shuffle."""
    null_timestamp = "CAST(NULL AS timestamp_ntz)"
    period_exprs = (
        "1",
        "bigint(NULL)",
        null_timestamp,
        null_timestamp,
        "true",
        "string(NULL)",
    )
    facts = to_gold(to_silver(events), scope="all", weights=weights)
    return derive_columns(facts, dict(zip(PERIOD_COLUMNS, period_exprs)))


def build_event_history(
    versions: DataFrame, weights: RiskWeights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Return the facts and validity period of each version that changed its event.

    ``versions`` has the source columns plus ``issued_at`` and ``arrival_id``, both null for an
    event's original version. Ties on ``issued_at`` keep the highest ``arrival_id``. A version that
    matches the previous one in all source columns is dropped. No step requires all of an event's
    versions in one task, so an event can have any number of them.
    """
    source_exprs = (
        f"{fingerprint(c)} AS {c}" if c in NARRATIVE_COLUMNS else c
        for c in SOURCE_COLUMNS
    )
    raw = derive_columns(
        versions,
        {"valid_from": "issued_at", "text": f"struct({', '.join(source_exprs)})"},
    )
    extra_columns = ["arrival_id", "valid_from", "text"]
    facts = to_gold(to_silver(raw, extra_columns), extra_columns, "all", weights)
    deduplicated = materialize(
        facts.groupBy("event_id", "valid_from")
        .agg(
            F.max_by(F.struct(*facts.columns), F.struct("arrival_id")).alias("version")
        )
        .select("version.*")
    )

    deduplicated = _with_version_number(deduplicated)
    previous = deduplicated.selectExpr(
        "event_id", "version_no + 1 AS version_no", "text AS before"
    )
    changed_names = ", ".join(
        f"IF(text.{c} <=> before.{c}, NULL, '{c}')" for c in SOURCE_COLUMNS
    )
    changes = materialize(
        deduplicated.join(previous, _VERSION_KEY, "left")
        .filter("NOT text <=> before")
        .withColumn(
            "changed_columns",
            F.expr(f"IF(version_no > 1, concat_ws(',', {changed_names}), NULL)"),
        )
        .drop("text", "before", "version_no")
    )

    changes = _with_version_number(changes)
    end_times = changes.selectExpr(
        "event_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    history = changes.join(end_times, _VERSION_KEY, "left").withColumn(
        "is_current", F.isnull("valid_to")
    )
    return history.select(*GOLD_TYPES, *PERIOD_COLUMNS)


def _with_version_number(versions: DataFrame) -> DataFrame:
    """Add ``version_no`` per event: row number in its minute bucket plus earlier buckets' counts."""
    minute = "struct(date(valid_from), hour(valid_from), minute(valid_from))"
    versions = derive_columns(versions, {"minute": minute})
    bucket_keys = ["event_id", "minute"]
    running_count = F.sum("count").over(
        Window.partitionBy("event_id").orderBy("minute")
    )
    offset = (running_count - F.col("count")).alias("earlier")
    bucket_offsets = versions.groupBy(bucket_keys).count().select(*bucket_keys, offset)
    row_number = F.row_number().over(
        Window.partitionBy(bucket_keys).orderBy("valid_from")
    )
    return (
        versions.join(bucket_offsets, bucket_keys)
        .withColumn("version_no", (F.col("earlier") + row_number).cast("int"))
        .drop("minute", "earlier")
    )
