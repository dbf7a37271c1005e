"""Jobs that write the silver table, the gold fact table, and the dimension and detail tables.

Tables are stored under ``target``, and their views are registered in the catalog ``database``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.functions.damage import Rounding
from stormledger.layers.register import EventRegister
from stormledger.layers.warehouse import (
    SILVER_VIEW,
    Warehouse,
    repartition_by_year,
    replace_gold,
)
from stormledger.operators import details, dimensions
from stormledger.operators.checks import REPORTING_YEARS, build_layer_assertions
from stormledger.operators.cleaning import to_silver
from stormledger.operators.facts import DEFAULT_WEIGHTS, RiskWeights, to_gold
from stormledger.operators.risk import state_scorecard
from stormledger.plans.events import (
    Landing,
    file_events,
    gold_events,
    split_by_time_range,
    iter_landing_batches,
    get_latest_source_year,
    open_warehouse,
    raw_events,
    get_risk_weights,
    silver_events,
    resolve_landing_folder,
)
from stormledger.schemas import GOLD_TYPES, LINEAGE_COLUMNS, SILVER_TYPES
from stormledger.sources.inputs import read_input
from stormledger.sources.store import TableStore


def build_silver(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    rounding: Rounding = "exact",
    database: str | None = None,
) -> DataFrame:
    """Clean and cast the raw rows for all years, and publish them as ``silver_storm_events``."""
    silver_df = to_silver(raw_events(spark, data_dir), LINEAGE_COLUMNS, rounding)
    with TableStore(spark, target, database).transaction() as txn:
        txn.show(SILVER_VIEW, "silver", SILVER_TYPES)
        return txn.replace("silver", silver_df).drop(*LINEAGE_COLUMNS)


def build_gold(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    injury_usd: int = DEFAULT_WEIGHTS.injury_usd,
    death_usd: int = DEFAULT_WEIGHTS.death_usd,
    database: str | None = None,
) -> DataFrame:
    """Publish the fact table for the 50 states as ``gold_storm_events``, partitioned by year."""
    weights = RiskWeights(injury_usd, death_usd)
    silver_df = silver_events(spark, data_dir, LINEAGE_COLUMNS)
    with TableStore(spark, target, database).transaction() as txn:
        return replace_gold(
            txn, to_gold(silver_df, LINEAGE_COLUMNS, weights=weights), weights
        )


def build_gold_all_places(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    injury_usd: int = DEFAULT_WEIGHTS.injury_usd,
    death_usd: int = DEFAULT_WEIGHTS.death_usd,
) -> DataFrame:
    """Publish the fact table for all areas as ``gold_all_places``, flagging marine zones."""
    weights = RiskWeights(injury_usd, death_usd)
    gold_df = to_gold(silver_events(spark, data_dir), scope="all", weights=weights)
    return TableStore(spark, target).publish(
        "gold_all_places", repartition_by_year(gold_df), ["year"]
    )


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Publish the fact table with its state and event-type dimensions, and return their join."""
    store = TableStore(spark, target, database)
    state_lookup_df = read_input(spark, data_dir, "state_lookup")
    type_lookup_df = read_input(spark, data_dir, "event_type_lookup")
    gold_df = gold_events(spark, data_dir, LINEAGE_COLUMNS)
    with store.transaction() as txn:
        fact_df = replace_gold(txn, gold_df, get_risk_weights(spark, data_dir))
        state_dim_df = txn.replace(
            "dim_state", dimensions.build_state_dimension(state_lookup_df)
        )
        type_dim_df = dimensions.build_event_type_dimension(fact_df, type_lookup_df)
        type_dim_df = txn.replace("dim_event_type", type_dim_df)
        for dimension in ("dim_state", "dim_event_type"):
            txn.show(dimension, dimension)
    return dimensions.enrich_event_type(
        dimensions.enrich_state(fact_df, state_dim_df), type_dim_df
    )


def run_full_build(
    spark: SparkSession,
    data_dir: str,
    landing: Landing = None,
    target: str | None = None,
    injury_usd: int = DEFAULT_WEIGHTS.injury_usd,
    death_usd: int = DEFAULT_WEIGHTS.death_usd,
    years: Sequence[int] = REPORTING_YEARS,
    database: str | None = None,
) -> DataFrame:
    """Build all layers from staged files, run data quality checks, and rank the states by risk.

    The checks expect the given ``years``; their results are published as the table ``quality``.
    """
    warehouse = Warehouse(spark, target, RiskWeights(injury_usd, death_usd), database)
    warehouse.build(
        resolve_landing_folder(spark, data_dir, landing), build_layer_assertions(years)
    )
    return state_scorecard(warehouse.gold())


def absorb_new_year(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the layers from earlier years, then append the latest year without rewriting them."""
    warehouse = open_warehouse(spark, target)
    raw_df = read_input(spark, data_dir, "storm_events")
    is_new = F.col("source_year") == F.lit(get_latest_source_year(raw_df))
    for batch_df in (raw_df.filter(~is_new), raw_df.filter(is_new)):
        warehouse.raw.append_rows(batch_df)
        warehouse.refresh()
    return (
        warehouse.gold()
        .selectExpr(*GOLD_TYPES, "source_year")
        .withColumn("is_new", is_new)
    )


def refresh_revised_years(
    spark: SparkSession,
    data_dir: str,
    landing: Landing = None,
    target: str | None = None,
) -> DataFrame:
    """Load new files and overwrite only the years they revise in the silver and gold tables."""
    warehouse = open_warehouse(spark, target)
    for folder in iter_landing_batches(spark, data_dir, landing):
        warehouse.raw.load_files(folder)
        warehouse.refresh()
    return warehouse.gold().selectExpr(*GOLD_TYPES, "source_file")


def upsert_event_arrivals(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert new, late and corrected reports into a cleaned table with one row per event."""
    register = EventRegister(TableStore(spark, target))
    register.start(file_events(spark, data_dir))
    arrivals_df = read_input(spark, data_dir, "storm_arrivals")
    for batch_df in split_by_time_range(arrivals_df, "arrived_at", batches):
        register.merge(batch_df)
    return register.read()


def tornado_detail(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the sparse tornado columns as a separate table."""
    detail_df = details.tornado_detail(raw_events(spark, data_dir))
    return TableStore(spark, target).publish(
        "tornado_detail", detail_df.hint("rebalance")
    )


def flood_detail(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the sparse flood cause column as a separate table."""
    detail_df = details.flood_detail(raw_events(spark, data_dir))
    return TableStore(spark, target).publish(
        "flood_detail", detail_df.hint("rebalance")
    )


def wind_detail(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish wind speeds and their magnitude types as a typed table."""
    detail_df = details.wind_detail(raw_events(spark, data_dir))
    return TableStore(spark, target).publish("wind_detail", detail_df)


def location_detail(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the location names, distances and directions of all events as a typed table."""
    detail_df = details.location_detail(raw_events(spark, data_dir))
    return TableStore(spark, target).publish("location_detail", detail_df)
