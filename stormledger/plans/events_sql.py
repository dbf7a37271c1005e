"""DuckDB CTEs for each layer and expression builders shared by the other SQL modules."""

from collections.abc import Iterable

from stormledger.schemas import CASUALTY_COLUMNS, COORDINATE_COLUMNS, SOURCE_COLUMNS
from stormledger.vocabulary import FLOOD_TYPES, MARINE_ZONES, US_STATES


def render_each(template: str, names: Iterable, separator: str = ", ") -> str:
    """Render the template for each name, substituting it for every ``@``, and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def union(template: str, names: Iterable) -> str:
    """Render the template query for each name and combine the queries with UNION ALL."""
    return render_each(template, names, "\nUNION ALL\n")


def is_blank(expr: str) -> str:
    return f"(coalesce(trim({expr}, ' '), '') IN ('', 'NULL'))"


def parse_number(expr: str, sql_type: str) -> str:
    pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"if(regexp_full_match({expr}, '{pattern}'), TRY_CAST(trim({expr}) AS {sql_type}), NULL)"


def parse_integer(expr: str, sql_type: str = "BIGINT") -> str:
    return f"TRY_CAST({parse_number(expr, 'DECIMAL(38,0)')} AS {sql_type})"


def parse_double(expr: str) -> str:
    return (
        f"nullif(nullif({parse_number(expr, 'DOUBLE')}, 'inf'::DOUBLE), '-inf'::DOUBLE)"
    )


def parse_timestamp(expr: str) -> str:
    pattern = r"\d\d-[A-Za-z]{3}-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    with_century = f"{expr}[:7] || if({expr}[8:9] < '70', '20', '19') || {expr}[8:]"
    parsed = f"try_strptime({with_century}, '%d-%b-%Y %H:%M:%S')"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN {parsed} END"


def extract_damage_unit(token: str) -> str:
    return f"nullif(upper(regexp_extract({token}, '[KMBkmb]$')), '')"


def parse_reported_damage(token: str, decimals: int = 12) -> str:
    """Return SQL that parses a damage token to USD, or null if it is missing or malformed."""
    numeric_part = (
        f"replace(upper({token}), coalesce({extract_damage_unit(token)}, ''), '')"
    )
    multiplier = f"CASE {extract_damage_unit(token)} WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END"
    value = parse_number(numeric_part, f"DECIMAL(29,{decimals})")
    return f"TRY_CAST(round({value} * ({multiplier})::INTEGER, 2) AS DECIMAL(18,2))"


def clean_damage(token: str, decimals: int = 12) -> str:
    """Return SQL for the silver damage amount; non-numeric tokens without a unit become zero."""
    defaults_to_zero = f"{extract_damage_unit(token)} IS NULL AND {parse_number(token, 'VARCHAR')} IS NULL"
    return f"CASE WHEN {defaults_to_zero} THEN 0 ELSE {parse_reported_damage(token, decimals)} END::DECIMAL(18,2)"


def total(amount: str) -> str:
    return f"sum({amount})::DECIMAL(28,2)"


def build_silver_query(source: str, extra_columns: str = "") -> str:
    """Build the silver query over the raw rows in ``source``, appending ``extra_columns``."""
    return f"""
        SELECT event_id, episode_id, state, {parse_integer("r.year", "INTEGER")} AS year, event_type,
               cz_fips, cz_name, wfo,
               {parse_timestamp("r.begin_date_time")} AS begin_date_time,
               {parse_timestamp("r.end_date_time")} AS end_date_time,
               cz_timezone,
               {render_each(parse_integer("r.@") + " AS @", CASUALTY_COLUMNS)},
               {clean_damage("damage_property")} AS damage_property_usd,
               {clean_damage("damage_crops")} AS damage_crops_usd,
               source,
               {render_each(parse_double("r.@") + " AS @", COORDINATE_COLUMNS)},
               episode_narrative, event_narrative,
               starts_with(event_id, '999') AS is_test_event, {extra_columns}
        FROM {source} AS r"""


US_STATE_FILTER = f"""state IN ({render_each("'@'", US_STATES)})"""


def build_gold_query(
    source: str, extra_columns: str = "", places: str = US_STATE_FILTER
) -> str:
    """Build the gold query over the raw rows in ``source``, appending ``extra_columns``."""
    return f"""
        SELECT event_id, state,
               if(state IN ({render_each("'@'", MARINE_ZONES)}), 'MARINE', 'STATE') AS state_type,
               year, month(begin_date_time)::INTEGER AS month,
               monthname(begin_date_time) AS month_name,
               event_type, cz_name, cz_fips, wfo,
               begin_date_time AS begin_datetime, end_date_time AS end_datetime,
               TRY_CAST(list_sum([0, injuries_direct, injuries_indirect]) AS BIGINT)
                   AS injuries_total,
               TRY_CAST(list_sum([0, deaths_direct, deaths_indirect]) AS BIGINT) AS deaths_total,
               damage_property_usd, damage_crops_usd,
               TRY_CAST(damage_property_usd::DECIMAL(38,2) + damage_crops_usd AS DECIMAL(18,2))
                   AS financial_impact_usd,
               1::BIGINT AS event_count,
               TRY_CAST(financial_impact_usd + 100000::HUGEINT * injuries_total
                        + 1000000::HUGEINT * deaths_total AS DECIMAL(18,2)) AS severity_risk_score,
               event_type = 'Tornado' AS is_tornado,
               event_type IN ({render_each("'@'", FLOOD_TYPES)}) AS is_flood,
               is_test_event, {extra_columns}
        FROM ({build_silver_query(source, extra_columns)}) WHERE {places}"""


SOURCE_SELECT_LIST = ", ".join(SOURCE_COLUMNS)
SILVER = f"silver AS ({build_silver_query('storm_events')})"
GOLD = f"gold AS ({build_gold_query('storm_events')})"
SUMMARY_METRICS = f"""
    count(*) AS event_count,
    {total("financial_impact_usd")} AS impact_usd,
    {total("severity_risk_score")} AS risk_score"""

# CTEs that parse the archived files: files, records (split into fields), raw and current_raw.
LANDING = rf"""
    files AS (
        SELECT *,
               regexp_extract(file_name, '^details_f(\d+)_d(\d{{4}})_c(\d{{8}})\.csv$',
                              ['feed', 'year', 'stamp']) AS name,
               TRY_CAST(name['year'] AS INTEGER) AS source_year,
               CASE WHEN name['feed'] = '' THEN 'bad_name'
                    WHEN regexp_matches(content, '^{",".join(SOURCE_COLUMNS).upper()}(\r?\n|$)')
                    THEN 'loaded' ELSE 'bad_header' END AS status
        FROM landing_files),
    lines AS (
        SELECT * EXCLUDE (content), strlen(content) AS file_size_bytes,
               unnest(regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS line
        FROM files WHERE status = 'loaded'),
    records AS (
        SELECT *, [nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')
                   FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS fields
        FROM lines),
    raw AS (
        SELECT {", ".join(f"fields[{n}] AS {c}" for n, c in enumerate(SOURCE_COLUMNS, 1))},
               file_name AS source_file, source_year, file_size_bytes,
               modified_at AS file_modified_at, name['feed'] AS feed, name['stamp'] AS stamp
        FROM records WHERE len(fields) = 51),
    current_raw AS (
        SELECT * FROM raw QUALIFY stamp = max(stamp) OVER (PARTITION BY feed, source_year))"""

# Deduplicate stored rows and arrivals separately, keeping the latest record per event ID.
LATEST_ROWS = f"""
    newest_rows AS (
        SELECT *, count(*) OVER (PARTITION BY event_id) AS copies
        FROM storm_events WHERE event_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY event_id
            ORDER BY loaded_at DESC, {render_each("@ DESC NULLS LAST", SOURCE_COLUMNS)}) = 1)"""
LATEST_ARRIVALS = """
    newest_arrivals AS (
        SELECT * FROM storm_arrivals WHERE event_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY event_id ORDER BY issued_at DESC, arrival_id DESC) = 1)"""
