"""Business reports for every year slice, computed from a single scan of the fact table."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormledger.operators.columns import union_all
from stormledger.operators.measures import (
    ranking_window,
    measures,
    rank_groups,
    rollup_measures,
)
from stormledger.schemas import MONEY_TOTAL
from stormledger.workspace import materialize

_SLICE_COLUMNS = ["year_slice"]


@dataclass(frozen=True)
class ReportSpec:
    """A report's grouping columns and measures. The last measure is primary and sets the rank."""

    labels: tuple[str, ...]
    measures: tuple[str, ...]
    is_ranked: bool = True
    top: int | None = None
    tiers: int | None = None
    counts_only_ids: bool = False

    def of(self, cube_df: DataFrame) -> DataFrame:
        """Build the report for every slice of the cube."""
        if self.counts_only_ids:
            cube_df = cube_df.withColumn("event_count", F.col("id_count"))
        df = cube_df.groupBy(*_SLICE_COLUMNS, *self.labels).agg(
            *rollup_measures(*self.measures)
        )
        order_by = self.measures[-1], self.labels[0]
        if self.is_ranked:
            df = rank_groups(df, *order_by, self.top, _SLICE_COLUMNS)
        if self.tiers:
            tier = F.ntile(self.tiers).over(ranking_window(*order_by, _SLICE_COLUMNS))
            df = df.withColumn("damage_tier", tier)
        return df


REPORTS = {
    "events_by_state": ReportSpec(
        ("state",), ("event_count",), top=10, counts_only_ids=True
    ),
    "events_by_type": ReportSpec(
        ("event_type",), ("event_count",), counts_only_ids=True
    ),
    "events_by_month": ReportSpec(
        ("month", "month_name"), ("event_count",), is_ranked=False
    ),
    "state_event_matrix": ReportSpec(
        ("state", "event_type"), ("event_count",), is_ranked=False
    ),
    "property_damage_by_state": ReportSpec(("state",), ("property_usd",), tiers=5),
    "crop_damage_by_state": ReportSpec(("state",), ("crops_usd",)),
    "impact_by_type": ReportSpec(
        ("event_type",), ("property_usd", "crops_usd", "impact_usd")
    ),
    "risk_by_state": ReportSpec(("state",), ("risk_score",), top=10),
}


def parse_slice_years(name: str) -> set[int]:
    """Parse a slice name like ``2022-2024``, ``2022+2025`` or ``2020-2022+2025`` into years."""
    spans = ([int(year) for year in span.split("-", 1)] for span in name.split("+"))
    return {year for span in spans for year in range(span[0], span[-1] + 1)}


def build_sliced_reports(
    gold: DataFrame, slices: Mapping[str, Collection[int]]
) -> dict[str, DataFrame]:
    """Compute each report in ``REPORTS`` independently for every ``year_slice``.

    Each year in the fact table is a slice, as is each named set of years; sets may overlap.
    Facts with a null year are excluded.
    """
    single_year_slice = F.col("year").cast("string")
    named_slices = (
        F.when(F.col("year").isin(*years), name) for name, years in slices.items()
    )
    cube_df = materialize(
        gold.groupBy("year", "state", "event_type", "month", "month_name")
        .agg(
            F.count("event_id").alias("id_count"),
            *measures(
                "event_count", "property_usd", "crops_usd", "impact_usd", "risk_score"
            ),
        )
        .withColumn(
            "year_slice",
            F.explode(F.array_distinct(F.array(single_year_slice, *named_slices))),
        )
        .dropna(subset=_SLICE_COLUMNS)
    )
    return {name: report.of(cube_df) for name, report in REPORTS.items()}


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the sliced reports into a common schema, with each primary measure as ``amount``."""
    optional_types = {
        "state": "string",
        "event_type": "string",
        "month": "int",
        "rank_no": "int",
    }

    def align_schema(name: str, df: DataFrame) -> DataFrame:
        missing_columns = {
            c: F.lit(None).cast(optional_types[c])
            for c in optional_types
            if c not in df.columns
        }
        amount = F.col(REPORTS[name].measures[-1]).cast(MONEY_TOTAL).alias("amount")
        return df.withColumns(missing_columns).select(
            *_SLICE_COLUMNS,
            F.lit(name).alias("report"),
            "state",
            "event_type",
            "month",
            amount,
            "rank_no",
        )

    return union_all(align_schema(name, df) for name, df in reports.items())
