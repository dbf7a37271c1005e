"""Data quality jobs that validate the layers and report assertion violations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stormledger.functions.sql import is_in
from stormledger.operators import checks
from stormledger.operators.checks import REPORTING_YEARS, build_layer_assertions
from stormledger.operators.columns import prepend_labels, union_all
from stormledger.operators.facts import restrict_to_states
from stormledger.plans.events import (
    Landing,
    gold_events_all_areas,
    gold_events,
    open_warehouse,
    silver_events,
    resolve_landing_folder,
)
from stormledger.schemas import DAMAGE_COLUMNS, GOLD_MONEY_COLUMNS
from stormledger.sources.inputs import read_input
from stormledger.vocabulary import US_STATES


def quality_report(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORTING_YEARS
) -> DataFrame:
    """Run all assertions on the silver and gold tables and count the failures of each."""
    return checks.quality_report(
        _load_models(spark, data_dir), build_layer_assertions(years)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that violate a not-null assertion, with their source file."""
    tables = _load_models(spark, data_dir, ["source_file"])
    context_columns = ["event_id", "source_file"]
    return union_all(
        prepend_labels(
            checks.check_not_null(tables[model], assertions.not_null, context_columns),
            model=model,
        )
        for model, assertions in build_layer_assertions().items()
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate event IDs in the silver or gold table."""
    return union_all(
        prepend_labels(checks.check_unique(df, "event_id"), model=model)
        for model, df in _load_models(spark, data_dir).items()
    )


def check_accepted_values(
    spark: SparkSession, data_dir: str, years: Sequence[int] = REPORTING_YEARS
) -> DataFrame:
    """Return years, months and state types that are not among the accepted values."""
    tables = _load_models(spark, data_dir)
    return union_all(
        prepend_labels(
            checks.check_accepted_values(tables[model], assertions.accepted_values),
            model=model,
        )
        for model, assertions in build_layer_assertions(years).items()
    )


def check_relationship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event IDs in gold, or in arrivals for the 50 states, that are missing from silver."""
    tables = _load_models(spark, data_dir)
    arrivals_df = restrict_to_states(read_input(spark, data_dir, "storm_arrivals"))
    child_keys_df = union_all(
        prepend_labels(df.select("event_id"), child=child)
        for child, df in (("gold", tables["gold"]), ("arrivals", arrivals_df))
    )
    return checks.check_relationship(
        child_keys_df, tables["silver"], "event_id", by=["child"]
    )


def check_year_matches_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose year column does not match the year of their begin timestamp."""
    silver_df = silver_events(spark, data_dir, ["source_file"])
    return checks.check_year_matches_date(silver_df, keep=["event_id", "source_file"])


def check_numeric_fit(
    spark: SparkSession, data_dir: str, proposed_type: str = "decimal(10,4)"
) -> DataFrame:
    """Return monetary values in the gold table that would overflow a proposed reporting type."""
    return checks.check_numeric_overflow(
        gold_events(spark, data_dir), GOLD_MONEY_COLUMNS, proposed_type
    )


def layer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics of the gold table, for the 50 states and for all locations."""
    gold_df = gold_events_all_areas(spark, data_dir)
    layer_filters = {"gold": is_in("state", US_STATES), "gold_all_places": "true"}
    return checks.summarize_layers(gold_df, layer_filters)


def excluded_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize locations excluded from the gold table, with the reason and total risk score."""
    return checks.summarize_excluded_locations(gold_events_all_areas(spark, data_dir))


def unscored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold events with a null risk score, with their raw damage values and casualty counts.

    One unparseable damage value excludes an event's whole score from the rankings, deaths included.
    """
    context_columns = ["source_file", *DAMAGE_COLUMNS]
    return checks.check_risk_not_null(
        gold_events(spark, data_dir, context_columns), context_columns
    )


def reconcile_counts(
    spark: SparkSession,
    data_dir: str,
    landing: Landing = None,
    target: str | None = None,
) -> DataFrame:
    """Build all layers from the staged files and reconcile record counts by year."""
    warehouse = open_warehouse(spark, target)
    warehouse.raw.load_files(resolve_landing_folder(spark, data_dir, landing))
    warehouse.refresh()
    return warehouse.reconcile()


def _load_models(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ()
) -> dict[str, DataFrame]:
    return {
        "silver": silver_events(spark, data_dir, carry),
        "gold": gold_events(spark, data_dir, carry),
    }
