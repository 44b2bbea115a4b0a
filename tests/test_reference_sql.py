"""Every query that plain SQL can state, checked against DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from casewait.plans import catalog_jobs, collection_jobs, order_jobs, reports
from sqlcheck import compare

# (job, reference SQL, columns the rows must be sorted by)
CASES = {
    "form_history": (reports.form_history, reports.FORM_HISTORY_SQL, ["rundate"]),
    "form_history_detailed": (
        reports.form_history_detailed, reports.FORM_HISTORY_DETAILED_SQL, ["rundate"]),
    "form_list": (reports.form_list, reports.FORM_LIST_SQL, None),
    "daily_observation_groups": (
        reports.daily_observation_groups, reports.DAILY_OBSERVATION_GROUPS_SQL,
        ["rundate", "categoryKey", "officeKey"]),
    "form_series": (reports.form_series, reports.FORM_SERIES_SQL, None),
    "latest_estimate_per_series": (
        reports.latest_estimate_per_series, reports.LATEST_ESTIMATE_PER_SERIES_SQL, None),
    "estimate_changes": (reports.estimate_changes, reports.ESTIMATE_CHANGES_SQL, None),
    "series_rolling_average": (reports.series_rolling_average, reports.SERIES_ROLLING_AVERAGE_SQL, None),
    "form_monthly_stats": (reports.form_monthly_stats, reports.FORM_MONTHLY_STATS_SQL, None),
    "office_rank_within_category": (
        reports.office_rank_within_category, reports.OFFICE_RANK_WITHIN_CATEGORY_SQL, None),
    "series_trend_verdict": (reports.series_trend_verdict, reports.SERIES_TREND_VERDICT_SQL, None),
    "series_coverage_gaps": (reports.series_coverage_gaps, reports.SERIES_COVERAGE_GAPS_SQL, None),
    "series_volatility": (reports.series_volatility, reports.SERIES_VOLATILITY_SQL, None),
    "unit_mix_report": (reports.unit_mix_report, reports.UNIT_MIX_REPORT_SQL, None),
    "publication_updates": (reports.publication_updates, reports.PUBLICATION_UPDATES_SQL, None),
    "observation_validation": (reports.observation_validation, reports.OBSERVATION_VALIDATION_SQL, None),
    "series_trend_slope": (reports.series_trend_slope, reports.SERIES_TREND_SLOPE_SQL, None),
    "estimate_anomalies": (reports.estimate_anomalies, reports.ESTIMATE_ANOMALIES_SQL, None),
    "stale_catalog_options": (reports.stale_catalog_options, reports.STALE_CATALOG_OPTIONS_SQL, None),
    "daily_coverage": (reports.daily_coverage, reports.DAILY_COVERAGE_SQL, None),
    "forecast_backtest": (reports.forecast_backtest, reports.FORECAST_BACKTEST_SQL, None),
    "series_publication_lag": (reports.series_publication_lag, reports.SERIES_PUBLICATION_LAG_SQL, None),
    "processing_time_index": (reports.processing_time_index, reports.PROCESSING_TIME_INDEX_SQL, None),
    "service_date_movement": (reports.service_date_movement, reports.SERVICE_DATE_MOVEMENT_SQL, None),
    "filing_outlook": (reports.filing_outlook, reports.FILING_OUTLOOK_SQL, None),
    "activity_report": (reports.activity_report, reports.ACTIVITY_REPORT_SQL, ["month_year"]),
    "activity_verdicts": (reports.activity_verdicts, reports.ACTIVITY_VERDICTS_SQL, None),
    "activity_scores": (reports.activity_scores, reports.ACTIVITY_SCORES_SQL, None),
    "response_parse_audit": (
        collection_jobs.response_parse_audit, collection_jobs.RESPONSE_PARSE_AUDIT_SQL, None),
    "collection_rejects": (collection_jobs.collection_rejects, collection_jobs.COLLECTION_REJECTS_SQL, None),
    "run_summary": (collection_jobs.run_summary, collection_jobs.RUN_SUMMARY_SQL, None),
    "daily_collection": (collection_jobs.daily_collection, collection_jobs.DAILY_COLLECTION_SQL, None),
    "replay_collection_day": (
        collection_jobs.replay_collection_day, collection_jobs.REPLAY_COLLECTION_DAY_SQL, None),
    "fetch_error_summary": (collection_jobs.fetch_error_summary, collection_jobs.FETCH_ERROR_SUMMARY_SQL, None),
    "duplicate_fetch_report": (
        collection_jobs.duplicate_fetch_report, collection_jobs.DUPLICATE_FETCH_REPORT_SQL, None),
    "late_response_report": (
        collection_jobs.late_response_report, collection_jobs.LATE_RESPONSE_REPORT_SQL, None),
    "option_fetch_health": (collection_jobs.option_fetch_health, collection_jobs.OPTION_FETCH_HEALTH_SQL, None),
    "option_counts": (catalog_jobs.option_counts, catalog_jobs.OPTION_COUNTS_SQL, None),
    "latest_api_request": (catalog_jobs.latest_api_request, catalog_jobs.LATEST_API_REQUEST_SQL, None),
    "estimate_url_completion": (
        catalog_jobs.estimate_url_completion, catalog_jobs.ESTIMATE_URL_COMPLETION_SQL, None),
    "catalog_url_refresh": (catalog_jobs.catalog_url_refresh, catalog_jobs.CATALOG_URL_REFRESH_SQL, None),
    "order_insert": (order_jobs.order_insert, order_jobs.ORDER_INSERT_SQL, None),
    "order_upsert": (order_jobs.order_upsert, order_jobs.ORDER_UPSERT_SQL, None),
    "order_replace": (order_jobs.order_replace, order_jobs.ORDER_REPLACE_SQL, None),
    "order_increment_subtotal": (
        order_jobs.order_increment_subtotal, order_jobs.ORDER_INCREMENT_SUBTOTAL_SQL, None),
    "order_delete": (order_jobs.order_delete, order_jobs.ORDER_DELETE_SQL, None),
    "order_expire": (order_jobs.order_expire, order_jobs.ORDER_EXPIRE_SQL, None),
    "order_point_lookup": (order_jobs.order_point_lookup, order_jobs.ORDER_POINT_LOOKUP_SQL, None),
    "order_partition_lookup": (order_jobs.order_partition_lookup, order_jobs.ORDER_PARTITION_LOOKUP_SQL, None),
    "order_first_in_partition": (
        order_jobs.order_first_in_partition, order_jobs.ORDER_FIRST_IN_PARTITION_SQL, None),
    "order_schema_union": (order_jobs.order_schema_union, order_jobs.ORDER_SCHEMA_UNION_SQL, None),
    "order_retention_purge": (order_jobs.order_retention_purge, order_jobs.ORDER_RETENTION_PURGE_SQL, None),
    "order_monthly_totals": (order_jobs.order_monthly_totals, order_jobs.ORDER_MONTHLY_TOTALS_SQL, None),
    "order_flatten": (order_jobs.order_flatten, order_jobs.ORDER_FLATTEN_SQL, None),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sf001, name):
    job, sql, ordered_by = CASES[name]
    ok, msg = compare(job(spark, sf001), sf001, sql, ordered_by)
    assert ok, f"{name}: {msg}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql_on_dirty_copy(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no dirty copy of the tables next to the test data")
    job, sql, ordered_by = CASES[name]
    ok, msg = compare(job(spark, odd), odd, sql, ordered_by)
    assert ok, f"{name}: {msg}"
