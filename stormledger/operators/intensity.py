"""Aggregate losses by storm intensity: tornado rating, hail size and wind speed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.damage import reported_usd
from stormledger.functions.numbers import to_double
from stormledger.functions.sql import isolate_codegen, literal, matches, is_in
from stormledger.operators.cleaning import clean_counts
from stormledger.operators.columns import derive_columns
from stormledger.operators.facts import casualty_totals
from stormledger.operators.measures import measures
from stormledger.vocabulary import HAIL, TORNADO, WIND_MAGNITUDE_TYPES

_SCALE = f"""
    CASE WHEN event_type = {literal(TORNADO)} THEN 'tornado'
         WHEN event_type = {literal(HAIL)} THEN 'hail'
         WHEN {is_in("magnitude_type", WIND_MAGNITUDE_TYPES)} THEN 'wind' END"""
_INTENSITY = f"""
    CASE WHEN event_type = {literal(TORNADO)}
         THEN IF({matches("tor_f_scale", "EF[0-5]")}, double(right(tor_f_scale, 1)), NULL)
         WHEN try_cast(magnitude AS double) > 0 THEN {to_double("magnitude")} END"""


def loss_by_intensity(raw: DataFrame) -> DataFrame:
    """Aggregate frequency, casualties and property loss by ``intensity_scale`` and ``intensity``.

    ``events_at_least`` counts events at or above each intensity. The share of damaging events and
    the mean loss cover only the ``reported_count`` events with parseable damage, so unreported
    damage is not treated as zero. Rows without a scale or intensity are dropped.
    """
    rated = derive_columns(raw, {"intensity_scale": _SCALE, "intensity": _INTENSITY})
    events = derive_columns(
        casualty_totals(
            clean_counts(rated.dropna(subset=["intensity_scale", "intensity"]))
        ),
        {"reported_usd": isolate_codegen(reported_usd("damage_property"))},
    )
    stats = events.groupBy("intensity_scale", "intensity").agg(
        *measures("event_count", "injuries", "deaths"),
        F.expr("count(reported_usd) AS reported_count"),
        F.expr("avg(int(reported_usd > 0)) AS damaging_share"),
        F.expr(
            "try_divide(double(sum(reported_usd)), count(reported_usd)) AS mean_property_usd"
        ),
    )
    intensity_window = Window.partitionBy("intensity_scale").orderBy(
        F.desc("intensity")
    )
    cumulative_count = (
        F.sum("event_count").over(intensity_window).alias("events_at_least")
    )
    return stats.select(*stats.columns[:3], cumulative_count, *stats.columns[3:])
