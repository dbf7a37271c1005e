"""DuckDB SQL equivalents of the publishing jobs with their default settings."""

from stormledger.plans import reporting_sql
from stormledger.plans.events_sql import (
    GOLD,
    US_STATE_FILTER,
    LANDING,
    LATEST_ARRIVALS,
    LATEST_ROWS,
    SILVER,
    SOURCE_SELECT_LIST,
    render_each,
    build_gold_query,
)
from stormledger.schemas import (
    GOLD_TYPES,
    MONEY_TOTAL,
    SILVER_TYPES,
    SOURCE_COLUMNS,
    SOURCE_TYPES,
)


def _replace_report_source(report_query: str, source_query: str) -> str:
    """Replace the body of a report's ``gold`` CTE with ``source_query``."""
    return report_query.replace(GOLD, f"gold AS ({source_query})")


def _build_dictionary_query(
    layer: str, name_expr: str, from_clause: str, column_types: dict[str, str]
) -> str:
    column_stats = ", ".join(
        f"""{{'column_name': '{column}', 'data_type': '{data_type}', 'row_count': count(*),
              'null_count': count(*) - count({column}),
              'amount_sum': {f"sum({column})" if "decimal" in data_type else "NULL"}::DECIMAL(38,2)}}"""
        for column, data_type in column_types.items()
    )
    return f"""
        SELECT '{layer}' AS layer, relation_name, unnest(figures, recursive := true)
        FROM (SELECT {name_expr} AS relation_name, [{column_stats}] AS figures FROM {from_clause})"""


def _build_sliced_query(report_name: str, query: str, amount_column: str) -> str:
    slice_query = (
        "FROM all_facts WHERE year BETWEEN slices.first_year AND slices.last_year"
    )
    return f"""
        SELECT year_slice, '{report_name}' AS report, {amount_column}::DECIMAL(28,2) AS amount, own.*
        FROM slices, LATERAL ({_replace_report_source(query, slice_query)}) AS own"""


DASHBOARD_OF_CURRENT_ROWS = f"""
    WITH {LANDING}, {LATEST_ARRIVALS},
    filed AS (SELECT {SOURCE_SELECT_LIST} FROM storm_events UNION ALL SELECT {SOURCE_SELECT_LIST} FROM current_raw),
    current_rows AS (
        FROM filed ANTI JOIN newest_arrivals USING (event_id)
        UNION ALL SELECT {SOURCE_SELECT_LIST} FROM newest_arrivals)
    FROM ({_replace_report_source(reporting_sql.DASHBOARD_FIGURES, build_gold_query("current_rows"))})"""

_DASHBOARD_TYPES = dict.fromkeys(["year_slice", "visual", "label"], "string")
_YEAR_VIEW = "'bronze_storm_events_' || source_year"
DATA_DICTIONARY = f"""
    WITH {SILVER}, {GOLD}, dashboard AS ({reporting_sql.DASHBOARD_FIGURES})
    {_build_dictionary_query("bronze", _YEAR_VIEW, "storm_events GROUP BY source_year", SOURCE_TYPES)}
    UNION ALL {_build_dictionary_query("silver", "'silver_storm_events'", "silver", SILVER_TYPES)}
    UNION ALL {_build_dictionary_query("gold", "'gold_storm_events'", "gold", GOLD_TYPES)}
    UNION ALL
    {_build_dictionary_query("gold", "'dashboard'", "dashboard", _DASHBOARD_TYPES | {"amount": MONEY_TOTAL})}"""

RELEASE_OUTCOMES = f"""
    WITH numbered AS (
        SELECT *, event_id IS NOT NULL AND row_number() OVER (
                      PARTITION BY event_id
                      ORDER BY loaded_at DESC, {render_each("@ DESC NULLS LAST", SOURCE_COLUMNS)}) > 1
                  AS is_duplicate
        FROM storm_events),
    judged AS (
        SELECT *, concat_ws(',',
                      if(begin_datetime IS NULL AND {US_STATE_FILTER}, 'begin_datetime', NULL),
                      {render_each("if(@ IS NULL, '@', NULL)", ["event_id", "event_type", "state"])},
                      if(year BETWEEN 2022 AND 2025, NULL, 'year')) AS failed
        FROM ({build_gold_query("numbered", "is_duplicate", places="true")}))
    SELECT event_id, state, year, event_type, begin_datetime, severity_risk_score,
           CASE WHEN is_duplicate THEN 'duplicate' WHEN failed <> '' THEN 'quarantined'
                WHEN {US_STATE_FILTER} THEN 'released' ELSE 'out_of_scope' END AS outcome,
           if(outcome = 'quarantined', failed, NULL) AS failed_columns
    FROM judged"""

_SLICED_QUERIES = (
    _build_sliced_query(
        "events_by_state", reporting_sql.EVENTS_BY_STATE, "event_count"
    ),
    _build_sliced_query("events_by_type", reporting_sql.EVENTS_BY_TYPE, "event_count"),
    _build_sliced_query(
        "events_by_month", reporting_sql.EVENTS_BY_MONTH, "event_count"
    ),
    _build_sliced_query(
        "state_event_matrix", reporting_sql.STATE_EVENT_MATRIX, "event_count"
    ),
    _build_sliced_query(
        "property_damage_by_state",
        reporting_sql.PROPERTY_DAMAGE_BY_STATE,
        "property_usd",
    ),
    _build_sliced_query(
        "crop_damage_by_state", reporting_sql.CROP_DAMAGE_BY_STATE, "crops_usd"
    ),
    _build_sliced_query("impact_by_type", reporting_sql.IMPACT_BY_TYPE, "impact_usd"),
    _build_sliced_query("risk_by_state", reporting_sql.RISK_BY_STATE, "risk_score"),
)
SLICED_REPORTS = f"""
    WITH all_facts AS MATERIALIZED ({build_gold_query("storm_events")}),
    slices AS (
        SELECT DISTINCT year::VARCHAR AS year_slice, year AS first_year, year AS last_year
        FROM all_facts UNION ALL SELECT '2022-2024', 2022, 2024)
    SELECT year_slice, report, state, event_type, month, amount, rank_no
    FROM ({" UNION ALL BY NAME ".join(_SLICED_QUERIES)})"""

_CHANGED_COLUMNS = render_each(
    "if(@ IS DISTINCT FROM lag(@) OVER in_order, '@', NULL)", SOURCE_COLUMNS
)
_VERSION_WINDOW = (
    "WINDOW in_order AS (PARTITION BY event_id ORDER BY issued_at NULLS FIRST)"
)
EVENT_HISTORY = f"""
    WITH {LATEST_ROWS},
    versions AS (
        SELECT {SOURCE_SELECT_LIST}, arrival_id, issued_at FROM storm_arrivals WHERE event_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_id, issued_at ORDER BY arrival_id DESC) = 1
        UNION ALL SELECT {SOURCE_SELECT_LIST}, NULL, NULL FROM newest_rows),
    changes AS (
        SELECT *, if(row_number() OVER in_order > 1, concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed
        FROM versions {_VERSION_WINDOW} QUALIFY changed IS DISTINCT FROM '')
    SELECT event_id, (row_number() OVER in_order)::INTEGER AS version_no, arrival_id,
           issued_at AS valid_from, lead(issued_at) OVER in_order AS valid_to,
           valid_to IS NULL AS is_current, changed AS changed_columns,
           state, year, event_type, financial_impact_usd, severity_risk_score
    FROM ({build_gold_query("changes", "arrival_id, issued_at, changed", places="true")}) {_VERSION_WINDOW}"""
