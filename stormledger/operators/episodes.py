"""Group related events into storm episodes and tornado tracks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormledger.functions.sql import literal
from stormledger.operators.cleaning import clean_timestamps
from stormledger.operators.components import with_component_totals
from stormledger.operators.dimensions import enrich_state
from stormledger.operators.facts import casualty_totals, financial_impact
from stormledger.operators.joins import Lookup
from stormledger.operators.measures import (
    most_common_event_type,
    measures,
    rollup_measures,
)
from stormledger.schemas import TIME_COLUMNS
from stormledger.vocabulary import TORNADO
from stormledger.workspace import materialize


def summarize_episodes(silver: DataFrame) -> DataFrame:
    """Summarize each episode's counts, time range, most common type, casualties and impact.

    Events are pre-aggregated to one row per episode, state and event type, so large episodes do
    not skew the window.
    """
    events = financial_impact(casualty_totals(silver.filter("episode_id IS NOT NULL")))
    loss_measures = ("injuries", "deaths", "impact_usd")
    event_type_window = Window.partitionBy("episode_id", "event_type")
    episodes = (
        events.groupBy("episode_id", "state", "event_type")
        .agg(
            F.min("begin_date_time").alias("first_begin"),
            F.max("end_date_time").alias("last_end"),
            *measures("event_count", *loss_measures),
        )
        .repartition("episode_id")
        .withColumn("type_rows", F.sum("event_count").over(event_type_window))
        .groupBy("episode_id")
        .agg(
            F.sum("event_count").alias("row_count"),
            F.count_distinct("state").alias("distinct_states"),
            most_common_event_type("type_rows"),
            F.min("first_begin").alias("first_begin"),
            F.max("last_end").alias("last_end"),
            *rollup_measures(*loss_measures),
        )
    )
    id_counts = events.groupBy("episode_id").agg(
        F.count_distinct("event_id").alias("distinct_events")
    )
    return episodes.join(id_counts, "episode_id").select(
        "episode_id", "row_count", "distinct_events", *episodes.columns[2:]
    )


def build_tornado_tracks(raw: DataFrame, states: DataFrame) -> DataFrame:
    """Link tornado segments into tracks, using ``states`` to look up ``state_abbr``.

    A segment that crosses into another county links to the segments that begin in that county at
    its end time. All segments at a crossing connect to one representative rather than pairwise,
    so the number of edges stays linear.
    """
    tornadoes = raw.filter(f"event_type = {literal(TORNADO)} AND event_id IS NOT NULL")
    location_columns = ("state", "cz_fips", "tor_other_cz_state", "tor_other_cz_fips")
    segments = materialize(
        enrich_state(
            clean_timestamps(
                tornadoes.select("event_id", *location_columns, *TIME_COLUMNS)
            ),
            states,
        )
    )
    crossing_keys = ["state_abbr", "county", "time"]
    endpoints = segments.selectExpr(
        "event_id",
        """stack(2, tor_other_cz_state, tor_other_cz_fips, end_date_time, true,
                    state_abbr, cz_fips, begin_date_time, false)
           AS (state_abbr, county, time, leaves)""",
    ).dropna(subset=crossing_keys)
    crossings = Lookup.of(
        endpoints.groupBy(*crossing_keys)
        .agg(
            F.expr("min(event_id) AS a"),
            F.expr("any(leaves) AND any(NOT leaves) AS is_link"),
        )
        .filter("is_link")
    )
    edges = crossings.join_to(endpoints, crossing_keys, "inner").selectExpr(
        "a", "event_id AS b"
    )
    vertices = segments.groupBy("event_id").agg(
        F.min("begin_date_time").alias("begins"), F.max("end_date_time").alias("ends")
    )
    return with_component_totals(
        vertices,
        "event_id",
        edges,
        F.min("event_id").alias("track_id"),
        F.count("*").alias("track_segments"),
        F.min("begins").alias("track_begin"),
        F.max("ends").alias("track_end"),
    ).drop("begins", "ends")
