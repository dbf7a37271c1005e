"""DuckDB SQL equivalents of the streaming jobs' output after all available data is processed."""

from stormledger.plans.events_sql import (
    SUMMARY_METRICS,
    LATEST_ARRIVALS,
    build_silver_query,
    build_gold_query,
)

DELIVERED_FACTS = f"""
    SELECT DISTINCT arrival_id, issued_at, * EXCLUDE (arrival_id, issued_at)
    FROM ({build_gold_query("storm_arrivals", "arrival_id, issued_at")})"""

LATEST_EVENTS = f"""
    WITH {LATEST_ARRIVALS}
    SELECT event_id, arrival_id, issued_at, state, event_type, year, begin_datetime,
           financial_impact_usd, severity_risk_score
    FROM ({build_gold_query("newest_arrivals", "arrival_id, issued_at", places="true")})"""

STATE_RISK = f"""
    WITH {LATEST_ARRIVALS}
    SELECT state, year, {SUMMARY_METRICS} FROM ({build_gold_query("newest_arrivals")}) GROUP BY state, year"""

ARRIVAL_QUALITY = f"""
    SELECT arrived_at::DATE AS arrival_date, count(*) AS row_count,
           count(*) - count(event_id || state || event_type) AS missing_keys,
           count(*) - count(begin_date_time) AS bad_begin_times,
           count(*) FILTER (damage_property_usd IS NULL OR damage_crops_usd IS NULL) AS bad_damage,
           count(*) - count(*) FILTER (year BETWEEN 2022 AND 2026) AS unexpected_years,
           count(*) FILTER (arrived_at - issued_at > INTERVAL 24 HOURS) AS late_rows
    FROM ({build_silver_query("storm_arrivals", "issued_at, arrived_at")}) GROUP BY arrival_date"""
