"""Lookups that find nothing return empty results with their usual columns."""

from __future__ import annotations

from casewait.plans import order_jobs, reports


def test_unknown_form_gives_empty_history(spark, sf0001):
    for job in (reports.form_history, reports.form_history_detailed, reports.form_series,
                reports.daily_observation_groups):
        known = job(spark, sf0001)
        empty = job(spark, sf0001, "No such form | at all")
        assert empty.count() == 0
        assert empty.schema == known.schema


def test_missing_document_gives_no_row(spark, sf0001):
    known = order_jobs.order_point_lookup(spark, sf0001)
    missing = order_jobs.order_point_lookup(spark, sf0001, "NoSuchAccount", "nothing")
    assert missing.count() == 0 and missing.schema == known.schema
    assert order_jobs.order_first_in_partition(spark, sf0001, "NoSuchAccount").count() == 0
