"""State and event-type dimensions, and the joins that enrich facts with their attributes."""

from pyspark.sql import DataFrame, SparkSession

from stormledger.functions.sql import literal
from stormledger.operators.columns import create_string_df
from stormledger.operators.joins import Lookup
from stormledger.vocabulary import OTHER_CATEGORY, US_STATES


def build_us_states(spark: SparkSession) -> DataFrame:
    """Return the 50 US states as a DataFrame with a single ``state`` column."""
    return create_string_df(spark, "state", US_STATES)


def build_state_dimension(state_lookup: DataFrame) -> DataFrame:
    """Return one row per US state, with its postal code and region if present in the lookup."""
    return build_us_states(state_lookup.sparkSession).join(
        state_lookup, "state", "left"
    )


def build_event_type_dimension(
    gold: DataFrame, event_type_lookup: DataFrame
) -> DataFrame:
    """Return one row per event type in the fact table or the lookup, with its category."""
    observed_types = gold.select("event_type").dropna().distinct()
    return observed_types.join(event_type_lookup, "event_type", "full").fillna(
        OTHER_CATEGORY, ["event_category"]
    )


def enrich_state(df: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``state_abbr`` and ``state_region`` from a table with one row per state."""
    enriched_df = Lookup.of_stored(states).join_to(df, ["state"])
    return enriched_df.selectExpr(*df.columns, "state_abbr", "state_region")


def enrich_event_type(df: DataFrame, event_types: DataFrame) -> DataFrame:
    """Add ``event_category`` from a table with one row per type, defaulting to ``Other``."""
    enriched_df = Lookup.of_stored(event_types).join_to(df, ["event_type"])
    category_expr = (
        f"coalesce(event_category, {literal(OTHER_CATEGORY)}) AS event_category"
    )
    return enriched_df.selectExpr(*df.columns, category_expr)
