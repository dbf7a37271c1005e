"""DuckDB SQL equivalents of the data quality jobs with their default settings."""

from stormledger.plans.events_sql import (
    GOLD,
    SUMMARY_METRICS,
    US_STATE_FILTER,
    LANDING,
    is_blank,
    build_silver_query,
    render_each,
    build_gold_query,
    union,
)
from stormledger.schemas import GOLD_MONEY_COLUMNS
from stormledger.vocabulary import US_STATES

_SILVER_NOT_NULL_COLUMNS = ["event_id", "state", "year", "event_type", "is_test_event"]
_GOLD_NOT_NULL_COLUMNS = (
    _SILVER_NOT_NULL_COLUMNS
    + "state_type month month_name begin_datetime is_tornado is_flood".split()
)

_MODELS = f"""
    silver AS (SELECT 'silver' AS model, * FROM ({build_silver_query("storm_events", "source_file")})),
    gold AS (SELECT 'gold' AS model, * FROM ({build_gold_query("storm_events", "source_file")}))"""

_NULL_VIOLATION_SELECT = "SELECT model, '@' AS column_name, event_id, source_file"
NULL_VIOLATIONS = f"""
    WITH {_MODELS}
    {union(f"{_NULL_VIOLATION_SELECT} FROM silver WHERE @ IS NULL", _SILVER_NOT_NULL_COLUMNS)}
    UNION ALL {union(f"{_NULL_VIOLATION_SELECT} FROM gold WHERE @ IS NULL", _GOLD_NOT_NULL_COLUMNS)}"""

DUPLICATE_EVENT_IDS = f"""
    WITH {_MODELS}
    SELECT model, event_id, count(*) AS row_count
    FROM ({union("SELECT model, event_id FROM @", ["silver", "gold"])})
    GROUP BY ALL HAVING count(event_id) > 1"""

UNACCEPTED_VALUES = f"""
    WITH {_MODELS},
    outliers(model, column_name, bad_value) AS (
        SELECT model, 'year', year::VARCHAR FROM silver WHERE year NOT BETWEEN 2022 AND 2025
        UNION ALL SELECT model, 'year', year::VARCHAR FROM gold WHERE year NOT BETWEEN 2022 AND 2025
        UNION ALL SELECT model, 'month', month::VARCHAR FROM gold WHERE month NOT BETWEEN 1 AND 12
        UNION ALL SELECT model, 'state_type', state_type FROM gold
                  WHERE state_type NOT IN ('STATE', 'MARINE'))
    SELECT *, count(*) AS row_count FROM outliers GROUP BY ALL"""

ORPHANED_EVENT_IDS = f"""
    SELECT child, event_id, count(*) AS row_count
    FROM (SELECT 'gold' AS child, event_id, state FROM storm_events
          UNION ALL SELECT 'arrivals', event_id, state FROM storm_arrivals)
    ANTI JOIN (SELECT event_id FROM storm_events) USING (event_id)
    WHERE {US_STATE_FILTER} AND event_id IS NOT NULL GROUP BY ALL"""

QUALITY_REPORT = f"""
    WITH declared(model, column_name, check_name) AS (
        {union("SELECT 'silver', '@', 'not_null'", _SILVER_NOT_NULL_COLUMNS)}
        UNION ALL {union("SELECT 'gold', '@', 'not_null'", _GOLD_NOT_NULL_COLUMNS)}
        UNION ALL {union("SELECT '@', 'event_id', 'unique'", ["silver", "gold"])}
        UNION ALL SELECT 'silver', 'year', 'accepted_values'
        UNION ALL {union("SELECT 'gold', '@', 'accepted_values'", ["year", "month", "state_type"])}
        UNION ALL SELECT 'gold', 'event_id', 'relationships'),
    violations(model, column_name, check_name, weight) AS (
        SELECT model, column_name, 'not_null', 1 FROM ({NULL_VIOLATIONS})
        UNION ALL SELECT model, 'event_id', 'unique', 1 FROM ({DUPLICATE_EVENT_IDS})
        UNION ALL SELECT model, column_name, 'accepted_values', 1 FROM ({UNACCEPTED_VALUES})
        UNION ALL SELECT child, 'event_id', 'relationships', row_count FROM ({ORPHANED_EVENT_IDS}))
    SELECT model, column_name, check_name, coalesce(sum(weight), 0)::BIGINT AS failures,
           failures = 0 AS passed
    FROM declared LEFT JOIN violations USING (model, column_name, check_name) GROUP BY 1, 2, 3"""

YEAR_MISMATCHES = f"""
    WITH {_MODELS}
    SELECT event_id, source_file, year, begin_date_time,
           year(begin_date_time)::INTEGER AS begin_year
    FROM silver WHERE year <> begin_year"""

OVERFLOWING_AMOUNTS = f"""
    WITH {GOLD}
    FROM ({union("SELECT event_id, '@' AS column_name, @ AS amount FROM gold", GOLD_MONEY_COLUMNS)})
    WHERE abs(amount) >= 1000000"""

_SUMMARY = """
    SELECT '@' AS layer, count(*) AS row_count, count(DISTINCT event_id) AS distinct_event_ids,
           count(*) - count(event_id) AS null_event_ids,
           count(*) FILTER (is_test_event) AS test_events,
           count(*) - count(begin_datetime) AS null_begin_times,
           count(*) FILTER (state_type = 'STATE') AS state_rows,
           count(*) FILTER (state_type = 'MARINE') AS marine_rows,
           max(financial_impact_usd) AS max_impact_usd, max(severity_risk_score) AS max_risk_score,
           min(year) AS first_year, max(year) AS last_year
    FROM @"""
LAYER_SUMMARY = f"""
    WITH {GOLD}, gold_all_places AS ({build_gold_query("storm_events", places="true")})
    {union(_SUMMARY, ["gold", "gold_all_places"])}"""

EXCLUDED_AREAS = f"""
    SELECT state,
           CASE WHEN {is_blank("state")} THEN 'missing'
                WHEN state_type = 'MARINE' THEN 'marine_zone'
                WHEN replace(upper(state), ' ', '') IN ({render_each("replace('@', ' ', '')", US_STATES)})
                THEN 'misspelled_state' ELSE 'other_place' END AS reason,
           {SUMMARY_METRICS}
    FROM ({build_gold_query("storm_events", places=f"state IS NULL OR NOT {US_STATE_FILTER}")})
    GROUP BY state, state_type"""

UNSCORED_EVENTS = f"""
    SELECT event_id, state, year, event_type, injuries_total, deaths_total,
           source_file, damage_property, damage_crops
    FROM ({build_gold_query("storm_events", "source_file, damage_property, damage_crops")})
    WHERE severity_risk_score IS NULL"""

RECONCILED_COUNTS = f"""
    WITH {LANDING}
    SELECT source_year, count(*) AS accepted_files,
           (SELECT count(*) FROM records WHERE source_year = f.source_year AND len(fields) <> 51)
               AS rejected_records,
           (SELECT count(*) FROM raw WHERE source_year = f.source_year) AS raw_rows,
           (SELECT count(*) FROM raw WHERE source_year = f.source_year
               AND source_file NOT IN (SELECT source_file FROM current_raw)) AS superseded_rows,
           (SELECT count(*) FROM current_raw WHERE source_year = f.source_year) AS silver_rows,
           (SELECT count(*) FROM current_raw WHERE source_year = f.source_year
               AND (state IS NULL OR NOT {US_STATE_FILTER})) AS excluded_rows,
           (SELECT count(*) FROM current_raw WHERE source_year = f.source_year AND {US_STATE_FILTER})
               AS gold_rows,
           true AS balanced
    FROM files f WHERE status = 'loaded' GROUP BY source_year"""
