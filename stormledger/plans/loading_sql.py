"""DuckDB SQL equivalents of the loading jobs."""

from stormledger.plans.events_sql import LANDING, SOURCE_SELECT_LIST

LOADED_RECORDS = f"WITH {LANDING} SELECT * EXCLUDE (feed, stamp) FROM raw"

LANDING_QUARANTINE = f"""
    WITH {LANDING}
    SELECT file_name, source_year, status AS reason, NULL::VARCHAR AS record
    FROM files WHERE status <> 'loaded'
    UNION ALL
    SELECT file_name, source_year, 'field_count', line FROM records WHERE len(fields) <> 51"""

LANDING_LOAD_REPORT = f"""
    WITH {LANDING}
    SELECT file_name, files.source_year, files.status,
           count(*) FILTER (len(fields) = 51) AS loaded_records,
           count(*) FILTER (len(fields) <> 51) AS rejected_records
    FROM files LEFT JOIN records USING (file_name) GROUP BY ALL"""

LANDING_INVENTORY = """
    SELECT file_name AS stage_path, strlen(content) AS file_size_bytes,
           floor(strlen(content) * 100 / 1048576 + 0.5) / 100 AS file_size_mb,
           md5(content) AS md5, modified_at AS last_modified
    FROM landing_files"""

FILE_REVISION_DIFF = f"""
    WITH {LANDING},
    versions AS (
        SELECT source_file, feed, source_year, stamp, event_id,
               list_sort(list(DISTINCT [{SOURCE_SELECT_LIST}])) AS contents
        FROM raw WHERE event_id IS NOT NULL GROUP BY ALL),
    steps AS (
        SELECT source_file,
               lag(source_file) OVER (PARTITION BY feed, source_year ORDER BY stamp)
                   AS previous_file
        FROM (SELECT DISTINCT source_file, feed, source_year, stamp FROM versions)
        QUALIFY previous_file IS NOT NULL),
    later AS (SELECT s.*, event_id, contents FROM steps s JOIN versions USING (source_file)),
    earlier AS (
        SELECT s.*, event_id, contents
        FROM steps s JOIN versions v ON v.source_file = s.previous_file)
    SELECT source_file, event_id, previous_file,
           CASE WHEN earlier.contents IS NULL THEN 'added'
                WHEN later.contents IS NULL THEN 'removed' ELSE 'changed' END AS change_kind
    FROM later FULL JOIN earlier USING (source_file, previous_file, event_id)
    WHERE later.contents IS DISTINCT FROM earlier.contents"""

BRONZE_VIEW_ROWS = f"""
    SELECT 'bronze_storm_events_' || source_year AS view_name, {SOURCE_SELECT_LIST} FROM storm_events"""
