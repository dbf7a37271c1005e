"""Tests that every job expressible in SQL matches the result of its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from stormledger.plans import (
    building,
    building_sql,
    exploring,
    exploring_sql,
    loading,
    loading_sql,
    preparing,
    preparing_sql,
    quality,
    quality_sql,
    reporting,
    reporting_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_table, run_sql

SQL_BY_JOB = {
    loading.load_landing_files: loading_sql.LOADED_RECORDS,
    loading.ingest_new_files: loading_sql.LOADED_RECORDS,
    loading.landing_quarantine: loading_sql.LANDING_QUARANTINE,
    loading.landing_load_report: loading_sql.LANDING_LOAD_REPORT,
    loading.landing_inventory: loading_sql.LANDING_INVENTORY,
    loading.file_revision_diff: loading_sql.FILE_REVISION_DIFF,
    loading.publish_bronze_views: loading_sql.BRONZE_VIEW_ROWS,
    building.build_silver: building_sql.SILVER_ROWS,
    building.build_gold: building_sql.GOLD_ROWS,
    building.build_gold_all_places: building_sql.GOLD_ROWS_ALL_AREAS,
    building.build_star_schema: building_sql.ENRICHED_FACTS,
    building.run_full_build: building_sql.STATE_SCORECARD_OF_STAGED_FILES,
    building.absorb_new_year: building_sql.FACTS_WITH_NEW_YEAR,
    building.refresh_revised_years: building_sql.FACTS_OF_CURRENT_FILES,
    building.upsert_event_arrivals: building_sql.MERGED_EVENTS,
    building.tornado_detail: building_sql.TORNADO_DETAIL,
    building.flood_detail: building_sql.FLOOD_DETAIL,
    building.wind_detail: building_sql.WIND_DETAIL,
    building.location_detail: building_sql.LOCATION_DETAIL,
    preparing.repair_event_fields: preparing_sql.REPAIRED_EVENTS,
    preparing.dedup_events: preparing_sql.DEDUPLICATED_EVENTS,
    preparing.drop_test_events: preparing_sql.EVENTS_WITHOUT_TESTS,
    preparing.damage_flags: preparing_sql.DAMAGE_FLAGS,
    preparing.normalize_timezones: preparing_sql.UTC_TIMES,
    preparing.blanks_to_null: preparing_sql.ROWS_WITHOUT_BLANKS,
    preparing.flag_template_narratives: preparing_sql.TEMPLATE_NARRATIVE_FLAGS,
    reporting.events_by_state: reporting_sql.EVENTS_BY_STATE,
    reporting.events_by_type: reporting_sql.EVENTS_BY_TYPE,
    reporting.property_damage_by_state: reporting_sql.PROPERTY_DAMAGE_BY_STATE,
    reporting.crop_damage_by_state: reporting_sql.CROP_DAMAGE_BY_STATE,
    reporting.impact_by_type: reporting_sql.IMPACT_BY_TYPE,
    reporting.events_by_month: reporting_sql.EVENTS_BY_MONTH,
    reporting.month_year_matrix: reporting_sql.MONTH_YEAR_MATRIX,
    reporting.yearly_growth: reporting_sql.YEARLY_GROWTH,
    reporting.monthly_trend: reporting_sql.MONTHLY_TREND,
    reporting.compare_years: reporting_sql.YEAR_COMPARISON,
    reporting.year_to_date_impact: reporting_sql.YEAR_TO_DATE_IMPACT,
    reporting.state_event_matrix: reporting_sql.STATE_EVENT_MATRIX,
    reporting.risk_by_state: reporting_sql.RISK_BY_STATE,
    reporting.risk_ranking: reporting_sql.RISK_RANKING,
    reporting.drill_down: reporting_sql.DRILL_DOWN,
    reporting.calendar_rollup: reporting_sql.CALENDAR_ROLLUP,
    reporting.region_category_rollup: reporting_sql.REGION_CATEGORY_ROLLUP,
    reporting.zone_breakdown: reporting_sql.ZONE_BREAKDOWN,
    reporting.publish_dashboard: reporting_sql.DASHBOARD_FIGURES,
    reporting.slice_events: reporting_sql.SLICED_EVENTS,
    reporting.lookup_event: reporting_sql.EVENT_LOOKUP,
    exploring.inspect_source: exploring_sql.SOURCE_SUMMARY,
    exploring.infer_source_schema: exploring_sql.INFERRED_SOURCE_SCHEMA,
    exploring.column_profile: exploring_sql.COLUMN_PROFILE,
    exploring.value_counts: exploring_sql.VALUE_COUNTS,
    exploring.top_damage_tokens: exploring_sql.TOP_DAMAGE_TOKENS,
    exploring.invalid_value_counts: exploring_sql.INVALID_VALUE_COUNTS,
    exploring.junk_column_report: exploring_sql.JUNK_COLUMN_REPORT,
    exploring.redundancy_report: exploring_sql.REDUNDANCY_REPORT,
    exploring.profile_drift: exploring_sql.PROFILE_DRIFT,
    exploring.damage_token_profile: exploring_sql.DAMAGE_TOKEN_PROFILE,
    exploring.damage_rounding_audit: exploring_sql.DAMAGE_ROUNDING_AUDIT,
    exploring.damage_coverage: exploring_sql.DAMAGE_COVERAGE,
    exploring.repeated_narratives: exploring_sql.REPEATED_NARRATIVES,
    quality.quality_report: quality_sql.QUALITY_REPORT,
    quality.check_not_null: quality_sql.NULL_VIOLATIONS,
    quality.check_unique: quality_sql.DUPLICATE_EVENT_IDS,
    quality.check_accepted_values: quality_sql.UNACCEPTED_VALUES,
    quality.check_relationship: quality_sql.ORPHANED_EVENT_IDS,
    quality.check_year_matches_date: quality_sql.YEAR_MISMATCHES,
    quality.check_numeric_fit: quality_sql.OVERFLOWING_AMOUNTS,
    quality.layer_summary: quality_sql.LAYER_SUMMARY,
    quality.excluded_places: quality_sql.EXCLUDED_AREAS,
    quality.unscored_events: quality_sql.UNSCORED_EVENTS,
    quality.reconcile_counts: quality_sql.RECONCILED_COUNTS,
    streams.stream_arrivals_to_gold: streams_sql.DELIVERED_FACTS,
    streams.stream_latest_events: streams_sql.LATEST_EVENTS,
    streams.stream_state_risk: streams_sql.STATE_RISK,
    streams.stream_quality_monitor: streams_sql.ARRIVAL_QUALITY,
}


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected jobs concurrently, since one job on small tables leaves most cores idle."""

    def run_job(job):
        return job(spark, data_dir).toArrow()

    tests = (test for test in request.session.items if test.module is request.module)
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run_job, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(data_dir, results, job):
    expected = run_sql(SQL_BY_JOB[job], data_dir)
    assert expected.num_rows > 0
    assert_same_table(results[job].result(), expected)
