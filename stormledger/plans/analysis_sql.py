"""DuckDB reference queries for the analysis jobs with their default settings."""

from stormledger.plans.events_sql import (
    GOLD,
    SILVER,
    build_silver_query,
    build_gold_query,
    parse_double,
    parse_reported_damage,
    total,
)

_POINTS = """
    points AS (FROM silver WHERE begin_lat BETWEEN -90 AND 90 AND begin_lon BETWEEN -180 AND 180)"""
_IMPACT = (
    "TRY_CAST(damage_property_usd::DECIMAL(38,2) + damage_crops_usd AS DECIMAL(18,2))"
)
_MAIN_TYPE = """
    first(event_type ORDER BY type_rows DESC, event_type) FILTER (event_type IS NOT NULL)"""

RISK_WEIGHT_SENSITIVITY = f"""
    WITH {GOLD},
    by_injury AS (SELECT *, unnest([0, 100000, 500000])::BIGINT AS injury_usd FROM gold),
    by_both AS (SELECT *, unnest([0, 1000000, 10000000])::BIGINT AS death_usd FROM by_injury),
    scenarios AS (
        SELECT injury_usd, death_usd, state,
               sum(financial_impact_usd + injury_usd::HUGEINT * injuries_total
                   + death_usd::HUGEINT * deaths_total)::DECIMAL(28,2) AS risk_score,
               row_number() OVER (PARTITION BY injury_usd, death_usd
                                  ORDER BY risk_score DESC NULLS LAST, state)::INTEGER AS rank_no
        FROM by_both GROUP BY injury_usd, death_usd, state)
    SELECT s.*, usual.rank_no - s.rank_no AS places_gained
    FROM scenarios s JOIN scenarios usual USING (state)
    WHERE usual.injury_usd = 100000 AND usual.death_usd = 1000000"""

_STATE_RANKS = f"""
    SELECT state, count(*) AS events, {total("severity_risk_score")} AS risk,
           row_number() OVER (ORDER BY risk DESC NULLS LAST, state)::INTEGER AS place"""

NEW_YEAR_RANK_SHIFT = f"""
    WITH gold AS ({build_gold_query("storm_events", "source_year")}),
    a AS ({_STATE_RANKS} FROM gold GROUP BY state),
    b AS ({_STATE_RANKS} FROM gold
          WHERE source_year < (SELECT max(source_year) FROM storm_events) GROUP BY state)
    SELECT state, coalesce(b.events, 0) AS events_before, a.events AS events_after,
           b.risk AS risk_before, a.risk AS risk_after,
           b.place AS rank_before, a.place AS rank_after, b.place - a.place AS places_gained
    FROM a LEFT JOIN b USING (state)"""

COSTLIEST_EVENTS = f"""
    WITH {GOLD}
    SELECT state, year,
           row_number() OVER (PARTITION BY state, year ORDER BY severity_risk_score DESC,
                              event_id NULLS LAST, event_type NULLS LAST)::INTEGER AS rank_no,
           event_id, event_type, severity_risk_score,
           severity_risk_score::DOUBLE
               / (sum(severity_risk_score) OVER (PARTITION BY state, year))::DOUBLE AS risk_share
    FROM gold WHERE severity_risk_score > 0 QUALIFY rank_no <= 3"""

STATE_TYPE_AFFINITY = f"""
    WITH {GOLD}
    SELECT *, event_count / sum(event_count) OVER (PARTITION BY state) AS state_share,
           sum(event_count) OVER (PARTITION BY event_type) / sum(event_count) OVER ()
               AS overall_share,
           state_share / overall_share AS lift,
           rank() OVER (PARTITION BY state ORDER BY event_count DESC)::INTEGER AS rank_in_state
    FROM (SELECT state, event_type, count(*) AS event_count FROM gold GROUP BY ALL)"""

EPISODE_SUMMARY = f"""
    WITH {SILVER}
    SELECT episode_id, count(*) AS row_count, count(DISTINCT event_id) AS distinct_events,
           count(DISTINCT state) AS distinct_states, {_MAIN_TYPE} AS main_event_type,
           min(begin_date_time) AS first_begin, max(end_date_time) AS last_end,
           sum(list_sum([0, injuries_direct, injuries_indirect]))::BIGINT AS injuries,
           sum(list_sum([0, deaths_direct, deaths_indirect]))::BIGINT AS deaths,
           {total(_IMPACT)} AS impact_usd
    FROM (SELECT *, count(*) OVER (PARTITION BY episode_id, event_type) AS type_rows FROM silver)
    WHERE episode_id IS NOT NULL GROUP BY episode_id"""

TORNADO_TRACKS = f"""
    WITH RECURSIVE
    segments AS (
        FROM ({build_silver_query("storm_events", "tor_other_cz_state, tor_other_cz_fips")})
        LEFT JOIN state_lookup USING (state)
        WHERE event_type = 'Tornado' AND event_id IS NOT NULL),
    links AS (
        SELECT unnest([a.event_id, b.event_id]) AS here, unnest([b.event_id, a.event_id]) AS there
        FROM segments a JOIN segments b
          ON a.tor_other_cz_state = b.state_abbr AND a.tor_other_cz_fips = b.cz_fips
         AND a.end_date_time = b.begin_date_time),
    reach(event_id, other) AS (
        SELECT event_id, event_id FROM segments
        UNION SELECT event_id, there FROM reach JOIN links ON here = other),
    members AS (SELECT event_id, min(other) AS track_id FROM reach GROUP BY event_id),
    tracks AS (
        SELECT track_id, count(DISTINCT event_id) AS track_segments,
               min(begin_date_time) AS track_begin, max(end_date_time) AS track_end
        FROM members JOIN segments USING (event_id) GROUP BY track_id)
    FROM members JOIN tracks USING (track_id)"""

MAPPABLE_POINTS = f"""
    WITH {SILVER}, {_POINTS}
    SELECT event_id, state, event_type, begin_date_time, begin_lat, begin_lon, end_lat, end_lon
    FROM points"""

POINT_MAP_GRID = f"""
    WITH {SILVER}, {_POINTS}
    SELECT lat_cell, lon_cell, count(*) AS event_count, {total(_IMPACT)} AS impact_usd,
           {_MAIN_TYPE} AS main_event_type
    FROM (SELECT *, floor(2 * begin_lat)::INTEGER AS lat_cell,
                 floor(2 * begin_lon)::INTEGER AS lon_cell,
                 count(*) OVER (PARTITION BY lat_cell, lon_cell, event_type) AS type_rows
          FROM points)
    GROUP BY lat_cell, lon_cell"""

EVENT_HOTSPOTS = f"""
    WITH RECURSIVE {SILVER}, {_POINTS},
    cells AS (
        SELECT [floor(4 * begin_lat), floor(4 * begin_lon)]::INTEGER[] AS cell, count(*) AS events
        FROM points GROUP BY ALL),
    hot AS (FROM cells QUALIFY events * count(*) OVER () >= 2 * sum(events) OVER ()),
    around AS (
        SELECT cell AS here,
               unnest([[cell[1] + n // 3 - 1, cell[2] + n % 3 - 1] FOR n IN range(9)])::INTEGER[]
                   AS there
        FROM hot),
    links AS (FROM around SEMI JOIN hot ON cell = there),
    reach(cell, other) AS (
        SELECT cell, cell FROM hot UNION SELECT cell, there FROM reach JOIN links ON here = other),
    members AS (SELECT cell, min(other) AS anchor FROM reach GROUP BY cell)
    SELECT cell[1] AS lat_cell, cell[2] AS lon_cell, events AS event_count,
           anchor[1] AS anchor_lat_cell, anchor[2] AS anchor_lon_cell,
           count(*) OVER (PARTITION BY anchor) AS hotspot_cells,
           (sum(events) OVER (PARTITION BY anchor))::BIGINT AS hotspot_events
    FROM hot JOIN members USING (cell)"""

LOSS_BY_INTENSITY = f"""
    WITH rated AS (
        SELECT *, {parse_reported_damage("damage_property")} AS loss,
               CASE WHEN event_type IN ('Tornado', 'Hail') THEN lower(event_type)
                    WHEN magnitude_type IN ('EG', 'MG', 'MS', 'ES') THEN 'wind'
               END AS intensity_scale,
               CASE WHEN event_type = 'Tornado'
                    THEN list_position(['EF0', 'EF1', 'EF2', 'EF3', 'EF4', 'EF5'], tor_f_scale) - 1
                    ELSE nullif(greatest({parse_double("magnitude")}, 0), 0) END AS intensity
        FROM ({build_gold_query("storm_events", "damage_property, magnitude, magnitude_type, tor_f_scale")}))
    SELECT intensity_scale, intensity, count(*) AS event_count,
           (sum(count(*)) OVER (PARTITION BY intensity_scale ORDER BY intensity DESC))::BIGINT
               AS events_at_least,
           sum(injuries_total)::BIGINT AS injuries, sum(deaths_total)::BIGINT AS deaths,
           count(loss) AS reported_count,
           count(*) FILTER (loss > 0) / nullif(reported_count, 0) AS damaging_share,
           avg(loss) AS mean_property_usd
    FROM rated WHERE intensity_scale IS NOT NULL AND intensity IS NOT NULL GROUP BY 1, 2"""
