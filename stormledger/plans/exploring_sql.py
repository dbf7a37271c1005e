"""DuckDB SQL equivalents of the profiling jobs with their default parameters."""

from stormledger.plans.events_sql import (
    US_STATE_FILTER,
    is_blank,
    clean_damage,
    render_each,
    parse_number,
    parse_double,
    parse_reported_damage,
    parse_timestamp,
    union,
    extract_damage_unit,
    parse_integer,
)
from stormledger.plans.exploring import DRIFT_COLUMNS, REDUNDANCY_PAIRS
from stormledger.schemas import (
    CASUALTY_COLUMNS,
    COORDINATE_COLUMNS,
    DAMAGE_COLUMNS,
    NARRATIVE_COLUMNS,
    SOURCE_COLUMNS,
    TIME_COLUMNS,
)


def _build_unpivot_cte(columns: tuple[str, ...]) -> str:
    return f"""
        cells AS (
            SELECT source_year, episode_id, unnest([{render_each("'@'", columns)}]) AS column_name,
                   unnest(range(1, {len(columns) + 1}))::INTEGER AS ordinal,
                   unnest([{render_each("@", columns)}]) AS v
            FROM storm_events)"""


def _build_invalid_count_query(
    columns: tuple[str, ...], parse_expr: str, clean_expr: str | None = None
) -> str:
    template = f"""
        SELECT '@' AS column_name, count(*) FILTER (@ IS NULL) AS missing_count,
               count(@) FILTER ({parse_expr} IS NULL) AS malformed_count,
               count(*) FILTER ({clean_expr or parse_expr} IS NULL) AS null_after_cleaning
        FROM storm_events"""
    return union(template, columns)


def _build_redundancy_query(pair_name: str, left: list[str], right: list[str]) -> str:
    return f"""
        SELECT '{pair_name}' AS pair_name, count(*) AS compared_rows,
               count(DISTINCT [{render_each("@", left)}]) AS left_values,
               count(DISTINCT [{render_each("@", right)}]) AS right_values,
               count(DISTINCT [{render_each("@", left + right)}]) AS pair_values,
               left_values = pair_values AS left_determines_right,
               right_values = pair_values AS right_determines_left
        FROM storm_events WHERE NOT ({render_each(is_blank("@"), left + right, " OR ")})"""


SOURCE_SUMMARY = f"""
    SELECT source_year, count(*) AS row_count, 51 AS column_count,
           {render_each("count(*) - count(@) AS missing_@", ["state", "event_type", *DAMAGE_COLUMNS])},
           count(*) - count(DISTINCT [event_id]) AS duplicate_event_ids,
           count(DISTINCT event_type) AS event_types,
           min(began) AS first_begin, max(began) AS last_begin,
           count(*) - count(began) AS invalid_begin_dates
    FROM (SELECT *, {parse_timestamp("begin_date_time")} AS began FROM storm_events) GROUP BY source_year"""

INFERRED_SOURCE_SCHEMA = rf"""
    WITH {_build_unpivot_cte(SOURCE_COLUMNS)}
    SELECT source_year, column_name, ordinal,
           count(TRY_CAST(v AS BIGINT)) FILTER (regexp_full_match(v, ' *[+-]?\d+ *'))
               AS integer_values,
           count({parse_number("v", "VARCHAR")}) - integer_values AS decimal_values,
           count(*) FILTER (NOT {is_blank("v")}) - integer_values - decimal_values AS text_values,
           CASE WHEN text_values > 0 THEN 'string' WHEN decimal_values > 0 THEN 'double'
                WHEN integer_values > 0 THEN 'bigint' ELSE 'empty' END AS inferred_type
    FROM cells GROUP BY source_year, column_name, ordinal"""

COLUMN_PROFILE = f"""
    WITH {_build_unpivot_cte(SOURCE_COLUMNS)}
    SELECT column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
           100 * null_count / row_count AS null_pct,
           count(*) FILTER ({is_blank("v")}) AS blank_count, count(DISTINCT v) AS distinct_count
    FROM cells GROUP BY column_name"""

VALUE_COUNTS = f"""
    WITH {_build_unpivot_cte(("event_type", "month_name", "year"))}
    SELECT column_name, v AS raw_value, count(*) AS row_count,
           row_number() OVER (PARTITION BY column_name
               ORDER BY if(column_name = 'year', 0, row_count) DESC, v)::INTEGER AS rank_no
    FROM cells WHERE v IS NOT NULL GROUP BY column_name, v"""

TOP_DAMAGE_TOKENS = f"""
    WITH {_build_unpivot_cte(DAMAGE_COLUMNS)}
    SELECT column_name, v AS token, count(*) AS row_count,
           row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, v)::INTEGER
               AS rank_no
    FROM cells WHERE v IS NOT NULL GROUP BY column_name, v QUALIFY rank_no <= 20"""

INVALID_VALUE_COUNTS = f"""
    {_build_invalid_count_query(("year",), parse_integer("@", "INTEGER"))}
    UNION ALL {_build_invalid_count_query(TIME_COLUMNS, parse_timestamp("@"))}
    UNION ALL {_build_invalid_count_query(CASUALTY_COLUMNS, parse_integer("@"))}
    UNION ALL {_build_invalid_count_query(DAMAGE_COLUMNS, parse_reported_damage("@"), clean_damage("@"))}
    UNION ALL {_build_invalid_count_query(COORDINATE_COLUMNS, parse_double("@"))}"""

JUNK_COLUMN_REPORT = f"""
    WITH {_build_unpivot_cte(SOURCE_COLUMNS)}
    SELECT column_name, 100 * (count(*) - count(filled)) / count(*) AS blank_pct,
           if(count(DISTINCT filled) = 1, min(filled), NULL) AS only_value,
           CASE WHEN blank_pct >= 99 THEN 'nearly_empty' WHEN only_value IS NOT NULL THEN 'constant'
                WHEN blank_pct >= 40 THEN 'sparse' ELSE 'keep' END AS verdict
    FROM (SELECT column_name, if({is_blank("v")}, NULL, v) AS filled FROM cells)
    GROUP BY column_name"""

REDUNDANCY_REPORT = " UNION ALL ".join(
    _build_redundancy_query(pair_name, left, right)
    for pair_name, (left, right) in REDUNDANCY_PAIRS.items()
)

PROFILE_DRIFT = f"""
    WITH {_build_unpivot_cte(DRIFT_COLUMNS)},
    shares AS (
        SELECT source_year, column_name, [v] AS label,
               count(*) / sum(count(*)) OVER (PARTITION BY source_year, column_name) AS part
        FROM cells GROUP BY source_year, column_name, v),
    earlier AS (SELECT * REPLACE (source_year + 1 AS source_year) FROM shares)
    SELECT source_year, column_name,
           count(label[1]) FILTER (e.part IS NULL) AS new_values,
           count(label[1]) FILTER (s.part IS NULL) AS vanished_values,
           100 * coalesce(max(s.part) FILTER (label[1] IS NULL), 0) AS null_pct,
           100 * coalesce(max(e.part) FILTER (label[1] IS NULL), 0) AS previous_null_pct,
           sum(abs(coalesce(s.part, 0) - coalesce(e.part, 0))) / 2 AS shift
    FROM shares s FULL JOIN earlier e USING (source_year, column_name, label)
    GROUP BY source_year, column_name HAVING count(s.part) > 0 AND count(e.part) > 0"""

DAMAGE_TOKEN_PROFILE = f"""
    WITH {_build_unpivot_cte(DAMAGE_COLUMNS)}
    SELECT column_name,
           CASE WHEN v IS NULL THEN 'missing' WHEN v = '0.00K' THEN 'zero_k'
                WHEN usd IS NULL THEN 'malformed' WHEN usd = 0 THEN 'other_zero'
                ELSE coalesce({extract_damage_unit("v")}, 'plain') END AS token_class,
           count(*) AS row_count, 100 * count(*) / (SELECT count(*) FROM storm_events) AS share_pct
    FROM (SELECT *, {parse_reported_damage("v")} AS usd FROM cells) GROUP BY 1, 2"""

DAMAGE_ROUNDING_AUDIT = f"""
    WITH {_build_unpivot_cte(DAMAGE_COLUMNS)}
    SELECT *, {clean_damage("token")} AS exact_usd, {clean_damage("token", decimals=0)} AS whole_usd,
           ((whole_usd - exact_usd) * row_count)::DECIMAL(28,2) AS gap_usd
    FROM (SELECT column_name, v AS token, count(*) AS row_count
          FROM cells WHERE v IS NOT NULL GROUP BY ALL)"""

DAMAGE_COVERAGE = f"""
    SELECT state, event_type, count(*) FILTER (is_missing) AS missing_count,
           count(*) FILTER (usd IS NULL AND NOT is_missing) AS malformed_count,
           count(*) FILTER (usd = 0) AS zero_count, count(*) FILTER (usd <> 0) AS nonzero_count,
           avg(usd) AS mean_reported_usd, avg(coalesce(usd, 0)) AS mean_all_usd
    FROM (SELECT *, {parse_reported_damage("damage_property")} AS usd, {is_blank("damage_property")} AS is_missing
          FROM storm_events WHERE {US_STATE_FILTER})
    GROUP BY state, event_type"""

REPEATED_NARRATIVES = f"""
    WITH {_build_unpivot_cte(NARRATIVE_COLUMNS)}
    SELECT column_name, v AS narrative, count(*) AS row_count,
           count(DISTINCT episode_id) AS episode_count
    FROM cells WHERE NOT {is_blank("v")} GROUP BY ALL HAVING count(*) >= 5"""
