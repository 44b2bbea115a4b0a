"""The command-line runner: finds the jobs, passes parameters and writes results."""

from __future__ import annotations

from casewait.__main__ import jobs, main


def test_runs_a_job_with_parameters(spark, sf0001, scratch):
    out = f"{scratch}/report"
    assert main(["activity_report", sf0001, "state=aaa", "actors=GOV", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["year", "month_year", "actor_type", "events_count", "norm_scale", "score"]
    assert {r["actor_type"] for r in written.collect()} <= {"GOV"}
