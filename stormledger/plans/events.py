"""Shared readers for the raw, silver and gold layers of a data directory.

A materialized layer is read from storage. Otherwise it is derived on the fly from the upstream
layer, so a job scans and parses only the columns that it uses.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormledger.layers.raw import RawLayer
from stormledger.layers.warehouse import Warehouse
from stormledger.operators.cleaning import to_silver
from stormledger.operators.facts import DEFAULT_WEIGHTS, RiskWeights, to_gold
from stormledger.schemas import GOLD_TYPES, SILVER_TYPES
from stormledger.sources.inputs import read_input
from stormledger.sources.landing import LandingFolder, restore_landing_folder
from stormledger.sources.store import TableStore
from stormledger.workspace import new_scratch_path

# A landing folder or its path; None selects the files archived in the data directory.
Landing = str | LandingFolder | None


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current raw records for all years."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.raw.loads:
        return warehouse.current_rows()
    return read_input(spark, data_dir, "storm_events")


def file_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records from the yearly files, without event-level corrections."""
    raw_layer = RawLayer(TableStore(spark, data_dir))
    return (
        raw_layer.current_rows()
        if raw_layer.loads
        else read_input(spark, data_dir, "storm_events")
    )


def silver_events(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the silver rows, passing through the raw columns in ``carry``."""
    stored_df = _read_stored_table(spark, data_dir, "silver", [*SILVER_TYPES, *carry])
    return (
        to_silver(raw_events(spark, data_dir), carry)
        if stored_df is None
        else stored_df
    )


def gold_events(
    spark: SparkSession, data_dir: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the gold rows for the 50 states, passing through the raw columns in ``carry``."""
    stored_df = _read_stored_table(spark, data_dir, "gold", [*GOLD_TYPES, *carry])
    return (
        to_gold(silver_events(spark, data_dir, carry), carry)
        if stored_df is None
        else stored_df
    )


def gold_events_all_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold rows for all areas, scored with the same risk weights as the 50 states."""
    weights = get_risk_weights(spark, data_dir)
    return to_gold(silver_events(spark, data_dir), scope="all", weights=weights)


def get_risk_weights(spark: SparkSession, data_dir: str) -> RiskWeights:
    """Return the risk weights used to build the gold table, falling back to the defaults."""
    store = TableStore(spark, data_dir)
    return RiskWeights(
        *(store.mark(*default_item) for default_item in asdict(DEFAULT_WEIGHTS).items())
    )


def open_warehouse(
    spark: SparkSession, target: str | None, database: str | None = None
) -> Warehouse:
    """Open the warehouse at ``target``, reusing the risk weights it was built with."""
    weights = get_risk_weights(spark, target) if target else DEFAULT_WEIGHTS
    return Warehouse(spark, target, weights, database)


def is_layer_built(spark: SparkSession, data_dir: str, layer: str) -> bool:
    """Return whether the layer is materialized as a table in ``data_dir``."""
    return TableStore(spark, data_dir).has(layer)


def get_latest_source_year(raw_df: DataFrame) -> int | None:
    """Return the latest ``source_year``, or None if there are no rows."""
    return raw_df.agg(F.max("source_year")).first()[0]


def resolve_landing_folder(
    spark: SparkSession, data_dir: str, landing: Landing
) -> LandingFolder:
    """Return ``landing`` as a ``LandingFolder``, or restore one from archived files if None."""
    if landing is None:
        return restore_landing_folder(read_input(spark, data_dir, "landing_files"))
    return (
        landing if isinstance(landing, LandingFolder) else LandingFolder(spark, landing)
    )


def iter_landing_batches(
    spark: SparkSession, data_dir: str, landing: Landing, num_batches: int = 2
) -> Iterator[LandingFolder]:
    """Yield the landing folder after restoring each chronological batch of archived files.

    If ``landing`` is given, yield that folder once instead.
    """
    if landing is not None:
        yield resolve_landing_folder(spark, data_dir, landing)
        return
    archive_df = read_input(spark, data_dir, "landing_files")
    path = new_scratch_path(spark, "landing")
    for cumulative_df in accumulate(
        split_by_time_range(archive_df, "modified_at", num_batches),
        lambda acc, df: acc.union(df),
    ):
        yield restore_landing_folder(cumulative_df, path)


def split_by_time_range(
    df: DataFrame, time_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into equal-length ranges of a non-null timestamp column, earliest first."""
    min_ts, max_ts = df.agg(F.min(time_col), F.max(time_col)).first()
    if min_ts is None:
        return [df]
    cutoffs = (
        min_ts + (max_ts - min_ts) * i / num_batches for i in range(1, num_batches)
    )
    predicates = [
        "true",
        *(f"{time_col} > TIMESTAMP_NTZ'{cutoff}'" for cutoff in cutoffs),
        "false",
    ]
    return [
        df.filter(f"{after_start} AND NOT {after_end}")
        for after_start, after_end in pairwise(predicates)
    ]


def _read_stored_table(
    spark: SparkSession, data_dir: str, name: str, columns: list[str]
) -> DataFrame | None:
    store = TableStore(spark, data_dir)
    if not store.has(name):
        return None
    df = store.read(name)
    if missing_columns := sorted(set(columns) - set(df.columns)):
        raise LookupError(
            f"the table {name!r} in {data_dir} lacks {missing_columns}; build it again"
        )
    return df.selectExpr(*columns)
