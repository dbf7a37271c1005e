"""Optional cleaning steps. Each returns event rows without writing any tables."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.operators import cleaning, narratives, repairs, versions
from stormledger.plans.events import raw_events, silver_events
from stormledger.schemas import SOURCE_COLUMNS, TIME_COLUMNS
from stormledger.sources.inputs import read_input


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by event ID, returning the latest file's cleaned row and the number of copies."""
    return cleaning.to_silver(
        versions.dedup_events(raw_events(spark, data_dir)), ["copies"]
    )


def drop_test_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter test events out of the silver rows."""
    return cleaning.drop_test_events(silver_events(spark, data_dir))


def damage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each damage amount's unit and flags that distinguish unreported from zero damage."""
    return cleaning.add_damage_flags(raw_events(spark, data_dir))


def normalize_timezones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event's time zone to a UTC offset and convert its begin and end times to UTC."""
    return cleaning.normalize_timezones(silver_events(spark, data_dir)).selectExpr(
        "event_id",
        "cz_timezone",
        "utc_offset_hours",
        *TIME_COLUMNS,
        "begin_utc",
        "end_utc",
    )


def blanks_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank strings and the literal string ``NULL`` with nulls in all source columns."""
    return cleaning.blanks_to_null(
        raw_events(spark, data_dir).selectExpr(*SOURCE_COLUMNS)
    )


def flag_template_narratives(
    spark: SparkSession, data_dir: str, min_rows: int = narratives.TEMPLATE_MIN_ROWS
) -> DataFrame:
    """Flag events with boilerplate narratives without dropping any rows."""
    events_df = raw_events(spark, data_dir).select("event_id", "event_narrative")
    return narratives.flag_template_narratives(events_df, min_rows=min_rows)


def repair_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize state and event type labels, and recover unparseable timestamps and years."""
    label_columns = ("state", "event_type")
    lookups = {
        column: read_input(spark, data_dir, f"{column}_lookup")
        for column in label_columns
    }
    repaired_df = repairs.repair_events(raw_events(spark, data_dir), lookups)
    return repaired_df.select(
        "event_id", *label_columns, "year", *TIME_COLUMNS, "repaired_values"
    )
