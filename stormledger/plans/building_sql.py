"""DuckDB SQL equivalents of the table-building jobs."""

from stormledger.plans.events_sql import (
    GOLD,
    SUMMARY_METRICS,
    LANDING,
    LATEST_ARRIVALS,
    LATEST_ROWS,
    SOURCE_SELECT_LIST,
    is_blank,
    build_silver_query,
    build_gold_query,
    parse_double,
)

SILVER_ROWS = build_silver_query("storm_events")

GOLD_ROWS = build_gold_query("storm_events")

GOLD_ROWS_ALL_AREAS = build_gold_query("storm_events", places="true")

ENRICHED_FACTS = f"""
    WITH {GOLD}
    SELECT gold.*, state_abbr, state_region, coalesce(event_category, 'Other') AS event_category
    FROM gold LEFT JOIN state_lookup USING (state) LEFT JOIN event_type_lookup USING (event_type)"""

STATE_SCORECARD_OF_STAGED_FILES = f"""
    WITH {LANDING}
    SELECT *, row_number() OVER (ORDER BY risk_score DESC NULLS LAST, state)::INTEGER AS rank_no
    FROM (SELECT state, {SUMMARY_METRICS} FROM ({build_gold_query("current_raw")}) GROUP BY state)"""

FACTS_WITH_NEW_YEAR = f"""
    SELECT *, source_year = (SELECT max(source_year) FROM storm_events) AS is_new
    FROM ({build_gold_query("storm_events", "source_year")})"""

FACTS_OF_CURRENT_FILES = (
    f"WITH {LANDING} {build_gold_query('current_raw', 'source_file')}"
)

MERGED_EVENTS = f"""
    WITH {LATEST_ROWS}, {LATEST_ARRIVALS},
    merged AS (
        SELECT {SOURCE_SELECT_LIST}, arrival_id,
               if(event_id IN (SELECT event_id FROM newest_rows), 'updated', 'inserted')
                   AS change_kind
        FROM newest_arrivals
        UNION ALL
        SELECT {SOURCE_SELECT_LIST}, NULL, 'kept' FROM newest_rows ANTI JOIN newest_arrivals USING (event_id))
    {build_silver_query("merged", "arrival_id, change_kind")}"""

TORNADO_DETAIL = f"""
    SELECT event_id, tor_f_scale,
           {parse_double("e.tor_length")} AS tor_length, {parse_double("e.tor_width")} AS tor_width,
           tor_other_wfo, tor_other_cz_state, tor_other_cz_fips, tor_other_cz_name
    FROM storm_events e WHERE event_type = 'Tornado'"""

FLOOD_DETAIL = f"""
    SELECT event_id, event_type, flood_cause FROM storm_events WHERE NOT {is_blank("flood_cause")}"""

WIND_DETAIL = f"""
    SELECT event_id, event_type, {parse_double("e.magnitude")} AS magnitude, magnitude_type
    FROM storm_events e WHERE magnitude_type IN ('EG', 'MG', 'MS', 'ES')"""

LOCATION_DETAIL = f"""
    SELECT event_id, {parse_double("e.begin_range")} AS begin_range, begin_azimuth, begin_location,
           {parse_double("e.end_range")} AS end_range, end_azimuth, end_location
    FROM storm_events e"""
