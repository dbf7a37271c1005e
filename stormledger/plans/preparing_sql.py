"""DuckDB SQL equivalents of the optional cleaning steps."""

from string import ascii_lowercase, ascii_uppercase

from stormledger.plans.events_sql import (
    LATEST_ROWS,
    SILVER,
    is_blank,
    build_silver_query,
    clean_damage,
    render_each,
    parse_reported_damage,
    extract_damage_unit,
)
from stormledger.schemas import SOURCE_COLUMNS

DEDUPLICATED_EVENTS = f"""
    WITH {LATEST_ROWS},
    kept AS (FROM newest_rows UNION ALL SELECT *, 1 FROM storm_events WHERE event_id IS NULL)
    {build_silver_query("kept", "copies")}"""

EVENTS_WITHOUT_TESTS = (
    f"WITH {SILVER} FROM silver WHERE event_id IS NULL OR event_id[:3] <> '999'"
)

_FLAGS = f"""
    {clean_damage("damage_@")} AS damage_@_usd, {extract_damage_unit("damage_@")} AS @_unit,
    coalesce({parse_reported_damage("damage_@")} = 0, false) AS @_is_zero, {is_blank("damage_@")} AS @_is_missing"""
DAMAGE_FLAGS = (
    f"SELECT event_id, {render_each(_FLAGS, ['property', 'crops'])} FROM storm_events"
)

UTC_TIMES = rf"""
    WITH {SILVER}
    SELECT event_id, cz_timezone,
           CASE WHEN regexp_full_match(cz_timezone, ' *[A-Za-z]+[+-]?\d\d? *')
                THEN regexp_extract(cz_timezone, '[+-]?\d+')::INTEGER END AS utc_offset_hours,
           begin_date_time, end_date_time,
           begin_date_time - to_hours(utc_offset_hours) AS begin_utc,
           end_date_time - to_hours(utc_offset_hours) AS end_utc
    FROM silver"""

ROWS_WITHOUT_BLANKS = f"""
    SELECT {render_each(f"CASE WHEN NOT {is_blank('e.@')} THEN e.@ END AS @", SOURCE_COLUMNS)},
           len([v FOR v IN [{render_each("e.@", SOURCE_COLUMNS)}]
                IF trim(v, ' ') IN ('', 'NULL')])::INTEGER AS nulled_values
    FROM storm_events e"""

TEMPLATE_NARRATIVE_FLAGS = f"""
    SELECT event_id, event_narrative,
           if({is_blank("event_narrative")}, 0, count(*) OVER (PARTITION BY event_narrative))
               AS narrative_count,
           narrative_count >= 5 AS is_template_narrative
    FROM storm_events"""

_CASE_FOLDED = f"translate(trim({{}}.@, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"
_CANONICAL_LABEL = f"""
    coalesce((SELECT if(count(*) = 1, min(l.@), NULL) FROM @_lookup l
              WHERE {_CASE_FOLDED.format("l")} = {_CASE_FOLDED.format("e")}), e.@) AS new_@"""
_REPAIRED_TIMESTAMP = r"""
    coalesce(@_date_time, CASE
        WHEN regexp_full_match(@_yearmonth || '/' || @_day || '/' || @_time,
                               '\d{6}/\d\d?/\d{1,4}') AND @_yearmonth >= '0001'
        THEN try_strptime(@_yearmonth || lpad(@_day, 2, '0') || lpad(@_time, 4, '0'), '%Y%m%d%H%M')
    END) AS new_@"""
_TIME_PREFIXES = ("begin", "end")
REPAIRED_EVENTS = f"""
    WITH repaired AS (
        SELECT *, {render_each(_CANONICAL_LABEL, ["state", "event_type"])}, {render_each(_REPAIRED_TIMESTAMP, _TIME_PREFIXES)},
               coalesce(year, year(new_begin))::INTEGER AS new_year
        FROM ({build_silver_query("storm_events", render_each("@_yearmonth, @_day, @_time", _TIME_PREFIXES))}) e)
    SELECT event_id, {render_each("new_@ AS @", ["state", "event_type", "year"])},
           {render_each("new_@ AS @_date_time", _TIME_PREFIXES)},
           {render_each("(new_@ IS DISTINCT FROM r.@)::INTEGER", ["state", "event_type", "year"], " + ")}
           + {render_each("(new_@ IS DISTINCT FROM r.@_date_time)::INTEGER", _TIME_PREFIXES, " + ")}
               AS repaired_values
    FROM repaired r"""
