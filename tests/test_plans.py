"""Physical plans: pushdown, pruning, and Python only where the text must be decoded."""

from __future__ import annotations

from casewait.plans import collection_jobs, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_filter_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(reports.form_history(spark, sf001, "K-101 | Petition for Fiance Asylum"))
    assert "PushedFilters: [IsNotNull(formKey), EqualTo(formKey,K-101 | Petition for Fiance Asylum)]" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scan and "publication_date" not in " ".join(scan)


def test_api_path_runs_without_python(spark, sf001):
    for df in (collection_jobs.run_summary(spark, sf001), collection_jobs.response_parse_audit(spark, sf001)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_page_text_is_parsed_before_any_shuffle(spark, sf001):
    from casewait.operators.collection import text_winners
    from casewait.sources.tables import read_table

    df = text_winners(read_table(spark, sf001, "submission_options"), read_table(spark, sf001, "result_pages"))
    plan = _plan(df)
    assert "ArrowEvalPython" in plan
    # Below the parser there is only the scan: no exchange of any kind moves a page.
    lines = plan.splitlines()
    parser = max(i for i, line in enumerate(lines) if "ArrowEvalPython" in line)
    scan = next(i for i, line in enumerate(lines) if i > parser and "FileScan" in line)
    assert "html" in lines[scan] and not any("Exchange" in line for line in lines[parser:scan])


def test_series_windows_are_partitioned(spark, sf001):
    for df in (reports.estimate_changes(spark, sf001), reports.series_rolling_average(spark, sf001),
               reports.estimate_anomalies(spark, sf001), reports.series_trend_verdict(spark, sf001)):
        plan = _plan(df)
        assert "SinglePartition" not in plan
