"""Jobs that profile the raw records to inform the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.operators import inference, inspection, narratives, profiling, sketches
from stormledger.operators.facts import restrict_to_states
from stormledger.plans.events import raw_events
from stormledger.schemas import DAMAGE_COLUMNS, SOURCE_COLUMNS
from stormledger.sources.store import TableStore

# Pairs of raw column groups that are suspected to be redundant.
REDUNDANCY_PAIRS = {
    "state_code": (["state"], ["state_fips"]),
    "begin_split": (
        ["begin_date_time"],
        ["begin_yearmonth", "begin_day", "begin_time"],
    ),
    "end_split": (["end_date_time"], ["end_yearmonth", "end_day", "end_time"]),
    "month_name": (["begin_yearmonth"], ["month_name"]),
    "zone_kind": (["event_type"], ["cz_type"]),
}

# Raw categorical columns whose distributions should be stable from one yearly file to the next.
DRIFT_COLUMNS = (
    "state",
    "event_type",
    "month_name",
    "cz_timezone",
    "source",
    "magnitude_type",
    "flood_cause",
    "damage_property",
)


def inspect_source(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Inspect each year's source data before cleaning, and return the summary.

    Also publishes a preview, the column types, value counts and the most frequent damage
    tokens.
    """
    store = TableStore(spark, target)
    store.publish_all(inspection.inspect_source(raw_events(spark, data_dir)))
    return store.read("source_summary")


def source_preview(
    spark: SparkSession, data_dir: str, rows_per_year: int = 5
) -> DataFrame:
    """Return a deterministic preview of each year's first raw records by event ID."""
    return inspection.preview_source(raw_events(spark, data_dir), rows_per_year)


def infer_source_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each source column's type per year, with supporting value counts by type."""
    return inference.profile_value_types(
        raw_events(spark, data_dir), SOURCE_COLUMNS, ["source_year"]
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact missing and distinct value counts for every raw column."""
    return profiling.column_profile(raw_events(spark, data_dir), SOURCE_COLUMNS)


def approx_column_cardinality(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    since_year: int | None = None,
) -> DataFrame:
    """Estimate the cardinality of every raw column, per year and overall.

    A sketch per year and column is stored in ``target``. If ``since_year`` is set and sketches
    exist, only that year and later ones are scanned; earlier years reuse the stored sketches.
    """
    store = TableStore(spark, target)
    raw_df = raw_events(spark, data_dir)
    is_incremental = since_year is not None and store.has("column_sketches")
    scan_filter = F.col("source_year") >= since_year if is_incremental else F.lit(True)
    sketches_df = sketches.column_sketches(
        raw_df.filter(scan_filter), SOURCE_COLUMNS, "source_year"
    )
    if is_incremental:
        sketches_df = sketches_df.unionByName(
            store.read("column_sketches").filter(~scan_filter)
        )
    return sketches.cardinality_estimates(
        store.publish("column_sketches", sketches_df), "source_year"
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the raw event types, month names and years."""
    columns = ["event_type", "month_name", "year"]
    return profiling.value_counts(
        raw_events(spark, data_dir), columns, in_order=["year"]
    )


def top_damage_tokens(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the most frequent raw tokens for property damage and for crop damage."""
    tokens_df = profiling.top_values(raw_events(spark, data_dir), DAMAGE_COLUMNS, top)
    return tokens_df.withColumnRenamed("raw_value", "token")


def invalid_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and malformed values in each column that is cast during cleaning."""
    return inspection.invalid_value_counts(raw_events(spark, data_dir))


def junk_column_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the constant, nearly empty and sparse raw columns."""
    return profiling.low_information_column_report(
        raw_events(spark, data_dir), SOURCE_COLUMNS
    )


def redundancy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check functional dependencies between raw columns to identify redundant ones."""
    return profiling.redundancy_report(raw_events(spark, data_dir), REDUNDANCY_PAIRS)


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in raw categorical columns to detect atypical files."""
    return profiling.profile_drift(raw_events(spark, data_dir), DRIFT_COLUMNS)


def damage_token_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of each class of raw damage token."""
    return inspection.damage_token_profile(raw_events(spark, data_dir))


def damage_rounding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how damage totals change if values are rounded before the unit multiplier."""
    return inspection.damage_rounding_audit(raw_events(spark, data_dir))


def damage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing property damage in the 50 states and how zero-filling lowers the mean."""
    return inspection.damage_coverage(restrict_to_states(raw_events(spark, data_dir)))


def repeated_narratives(
    spark: SparkSession, data_dir: str, min_rows: int = narratives.TEMPLATE_MIN_ROWS
) -> DataFrame:
    """Find boilerplate narratives, with the row and episode counts for each."""
    return narratives.find_repeated_narratives(
        raw_events(spark, data_dir), min_rows=min_rows
    )


def approx_frequent_narratives(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find the most frequent boilerplate narratives without shuffling every distinct one."""
    return sketches.find_frequent_narratives(raw_events(spark, data_dir), one_in=one_in)
