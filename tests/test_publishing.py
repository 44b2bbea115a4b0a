"""Daily publishing: only changed forms' charts are replaced, and a repeated run changes nothing."""

from __future__ import annotations

import glob
import json

from casewait.operators.history import changed_forms
from casewait.plans import collection_jobs


def _files(charts):
    return set(glob.glob(f"{charts}/chart=*/*.parquet"))


def test_publishes_only_changed_forms(spark, data_root, scratch):
    tables, store, charts = f"{data_root}/sf0.1", f"{scratch}/store", f"{scratch}/charts"
    first = "2025-06-14"
    collection_jobs.daily_publish(spark, tables, run_date=first, store_dir=store, charts_dir=charts)
    before, files = collection_jobs.observations_store(spark, tables, store).collect(), _files(charts)
    found = {r["formKey"]: r for r in collection_jobs.daily_publish(spark, tables, store_dir=store, charts_dir=charts).collect()}
    after = collection_jobs.observations_store(spark, tables, store)
    rows = after.collect()
    new, gone = set(rows) - set(before), set(before) - set(rows)
    assert {r["formKey"] for r in new | gone} == set(found) and found
    published = {r["formKey"]: r["payload"] for r in spark.read.parquet(charts).collect()}
    assert set(published) == {r["formKey"] for r in rows}
    for form, row in found.items():
        assert row["added"] == sum(r["formKey"] == form for r in new)
        assert row["removed"] == sum(r["formKey"] == form for r in gone)
        lines = json.loads(row["payload"])["data"]
        assert row["series"] == len(lines) and row["points"] == sum(len(line["x"]) for line in lines)
        assert row["points"] == sum(r["formKey"] == form for r in rows)
        assert published[form] == row["payload"]
    assert len(files - _files(charts)) == len(found)
    again = _files(charts)
    assert collection_jobs.daily_publish(spark, tables, store_dir=store, charts_dir=charts).count() == 0
    assert _files(charts) == again


def test_row_that_passes_to_another_form_counts_in_both(spark):
    schema = "id string, formKey string, time_val double"  # made up for the test
    before = spark.createDataFrame([("1", "A", None), ("2", "B", 1.0), ("3", "C", None)], schema)
    after = spark.createDataFrame([("1", "B", None), ("2", "B", 2.0), ("3", "C", None)], schema)
    assert {tuple(r) for r in changed_forms(before, after).collect()} == {("A", 0, 1), ("B", 2, 1)}


def test_withdraws_the_chart_of_a_form_without_rows(spark, data_root, scratch):
    tables, store, charts = f"{data_root}/sf0.001", f"{scratch}/store", f"{scratch}/charts"
    stored = collection_jobs.observations_store(spark, tables, f"{scratch}/first")
    produced = collection_jobs.replay_collection_day(spark, tables).where("rundate = '2025-06-15'").limit(1).collect()[0]
    only = stored.where("false").union(spark.createDataFrame([produced], stored.schema))
    renamed = only.selectExpr(*["'Gone' AS formKey" if c == "formKey" else c for c in only.columns])
    stored.where("rundate < '2025-06-01'").union(renamed).write.partitionBy("rundate").parquet(store)
    found = collection_jobs.daily_publish(spark, tables, store_dir=store, charts_dir=charts).collect()
    assert [tuple(r) for r in found if r["formKey"] == "Gone"] == [("Gone", 0, 1, 0, 0, None)]
    assert spark.read.parquet(charts).where("formKey = 'Gone'").count() == 0
