"""DuckDB SQL equivalents of the reporting jobs with their default settings."""

from stormledger.plans.building_sql import ENRICHED_FACTS
from stormledger.plans.events_sql import (
    GOLD,
    SUMMARY_METRICS,
    SILVER,
    render_each,
    total,
    union,
)


def _build_ranking_query(group_column: str, aggregations: str, measure: str) -> str:
    return f"""
        WITH {GOLD}
        SELECT *, row_number() OVER (
                      ORDER BY {measure} DESC NULLS LAST, {group_column} NULLS LAST)::INTEGER AS rank_no
        FROM (SELECT {group_column}, {aggregations} FROM gold GROUP BY {group_column})"""


def _build_rollup_query(source: str, hierarchy: list[str]) -> str:
    level_queries = (
        f"""SELECT {depth} AS depth, {", ".join(hierarchy[:depth] + ["NULL"] * (3 - depth))}, {SUMMARY_METRICS}
            FROM {source} GROUP BY ({", ".join(hierarchy[:depth])}) HAVING count(*) > 0"""
        for depth in (3, 2, 1, 0)
    )
    return f"WITH {GOLD} {' UNION ALL '.join(level_queries)}"


_EVENT_COUNT = "count(event_id) AS event_count"
_PROPERTY = f"{total('damage_property_usd')} AS property_usd"
_CROPS = f"{total('damage_crops_usd')} AS crops_usd"
_IMPACT = f"{total('financial_impact_usd')} AS impact_usd"
_RISK = f"{total('severity_risk_score')} AS risk_score"

EVENTS_BY_STATE = f"{_build_ranking_query('state', _EVENT_COUNT, 'event_count')} QUALIFY rank_no <= 10"

EVENTS_BY_TYPE = _build_ranking_query("event_type", _EVENT_COUNT, "event_count")

PROPERTY_DAMAGE_BY_STATE = f"""
    SELECT *, ntile(5) OVER (ORDER BY rank_no)::INTEGER AS damage_tier
    FROM ({_build_ranking_query("state", _PROPERTY, "property_usd")})"""

CROP_DAMAGE_BY_STATE = _build_ranking_query("state", _CROPS, "crops_usd")

IMPACT_BY_TYPE = _build_ranking_query(
    "event_type", f"{_PROPERTY}, {_CROPS}, {_IMPACT}", "impact_usd"
)

RISK_BY_STATE = (
    f"{_build_ranking_query('state', _RISK, 'risk_score')} QUALIFY rank_no <= 10"
)

EVENTS_BY_MONTH = f"""
    WITH {GOLD} SELECT month, month_name, count(*) AS event_count FROM gold GROUP BY ALL"""

MONTH_YEAR_MATRIX = f"""
    WITH {GOLD}
    SELECT month, {render_each("count(*) FILTER (year = @) AS y@", range(2022, 2026))}
    FROM gold WHERE year BETWEEN 2022 AND 2025 GROUP BY month"""

YEARLY_GROWTH = f"""
    WITH {GOLD}, years AS (SELECT year, count(*) AS events FROM gold GROUP BY year)
    SELECT y.year, y.events AS event_count, p.events AS previous_count,
           100 * (y.events - p.events) / p.events AS growth_pct
    FROM years y LEFT JOIN years p ON p.year = y.year::BIGINT - 1"""

MONTHLY_TREND = f"""
    WITH {GOLD} SELECT year, month, count(*) AS event_count, {_RISK} FROM gold GROUP BY ALL"""

YEAR_COMPARISON = f"""
    WITH {GOLD},
    members AS (
        {union("SELECT '@' AS dimension, @ AS member, * FROM gold", ["state", "event_type"])}),
    amounts AS (
        SELECT dimension, member, year, unnest(['events', 'impact', 'risk']) AS measure,
               unnest([1, financial_impact_usd, severity_risk_score]) AS amount
        FROM members WHERE year IN (2024, 2025))
    SELECT dimension, member, measure,
           {total("if(year = 2024, coalesce(amount, 0), 0)")} AS base_value,
           {total("if(year = 2025, coalesce(amount, 0), 0)")} AS new_value,
           (new_value - base_value)::DECIMAL(28,2) AS difference,
           100 * difference::DOUBLE / nullif(base_value, 0)::DOUBLE AS change_pct
    FROM amounts GROUP BY dimension, member, measure"""

YEAR_TO_DATE_IMPACT = f"""
    WITH {GOLD},
    spread AS (
        SELECT state, year(begin_datetime)::INTEGER AS begin_year, month AS event_month,
               coalesce(financial_impact_usd, 0) AS impact, unnest(range(1, 13))::INTEGER AS slot
        FROM gold WHERE begin_datetime IS NOT NULL),
    months AS (
        SELECT state, begin_year, slot AS month,
               count(*) FILTER (event_month = slot) AS event_count,
               {total("if(event_month = slot, impact, 0)")} AS impact_usd,
               count(*) FILTER (event_month <= slot) AS ytd_events,
               {total("if(event_month <= slot, impact, 0)")} AS ytd_impact_usd
        FROM spread GROUP BY ALL)
    SELECT m.*, p.ytd_impact_usd AS prior_ytd_impact_usd
    FROM months m LEFT JOIN months p
      ON p.state = m.state AND p.month = m.month AND p.begin_year = m.begin_year - 1"""

STATE_EVENT_MATRIX = f"""
    WITH {GOLD} SELECT state, event_type, count(*) AS event_count FROM gold GROUP BY ALL"""

RISK_RANKING = f"""
    WITH {GOLD}
    SELECT *, rank() OVER (ORDER BY risk_score DESC NULLS LAST)::INTEGER AS risk_rank,
           risk_score::DOUBLE / event_count AS risk_per_event,
           risk_score::DOUBLE / nullif(max(risk_score) OVER (), 0)::DOUBLE AS share_of_top,
           ntile(4) OVER (ORDER BY risk_score DESC NULLS LAST, state)::INTEGER AS risk_level
    FROM (SELECT state, count(*) AS event_count, {_RISK} FROM gold GROUP BY state)"""

DRILL_DOWN = _build_rollup_query("gold", ["state", "event_type", "month"])

CALENDAR_ROLLUP = _build_rollup_query(
    """(SELECT *, year(begin_datetime)::INTEGER AS begin_year,
                  quarter(begin_datetime)::INTEGER AS quarter FROM gold)""",
    ["begin_year", "quarter", "month"],
)

REGION_CATEGORY_ROLLUP = f"""
    WITH facts AS ({ENRICHED_FACTS})
    SELECT 'both' AS grouped_by, state_region, event_category, {SUMMARY_METRICS} FROM facts GROUP BY 2, 3
    UNION ALL SELECT 'region', state_region, NULL, {SUMMARY_METRICS} FROM facts GROUP BY 2
    UNION ALL SELECT 'category', NULL, event_category, {SUMMARY_METRICS} FROM facts GROUP BY 3
    UNION ALL SELECT 'total', NULL, NULL, {SUMMARY_METRICS} FROM facts HAVING count(*) > 0"""

ZONE_BREAKDOWN = f"""
    WITH {GOLD}
    SELECT state, cz_fips, cz_name, wfo, count(*) AS event_count,
           sum(injuries_total)::BIGINT AS injuries, sum(deaths_total)::BIGINT AS deaths,
           {_IMPACT}, {_RISK}
    FROM gold GROUP BY ALL"""

DASHBOARD_FIGURES = f"""
    WITH {GOLD},
    sliced AS (
        SELECT 'all' AS year_slice, * FROM gold
        UNION ALL SELECT year::VARCHAR, * FROM gold WHERE year IS NOT NULL),
    figures AS (
        SELECT year_slice, 'state_map' AS visual, state AS label, 1 AS amount FROM sliced
        UNION ALL SELECT year_slice, 'type_bar', event_type, 1 FROM sliced
        UNION ALL SELECT year_slice, 'damage_bar', state, damage_property_usd FROM sliced
        UNION ALL SELECT year_slice, 'monthly_trend', month::VARCHAR, 1 FROM sliced
        UNION ALL SELECT year_slice, 'risk_ranking', state, severity_risk_score FROM sliced)
    SELECT year_slice, visual, label, {total("amount")} AS amount FROM figures GROUP BY ALL"""

SLICED_EVENTS = f"""
    WITH {GOLD} FROM gold
    WHERE year IN (2024, 2025) AND state IN ('TEXAS', 'OKLAHOMA', 'KANSAS', 'MISSOURI')
      AND event_type IN ('Tornado', 'Hail', 'Thunderstorm Wind', 'Flash Flood')
      AND begin_datetime >= '2024-03-01' AND begin_datetime < '2025-09-01' AND NOT is_test_event"""

EVENT_LOOKUP = f"WITH {SILVER} FROM silver WHERE event_id = '1000001'"
