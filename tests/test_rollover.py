"""Catalog rollover and new observation ids against plain versions, and when run again."""

from __future__ import annotations

import os

from casewait.operators import catalog as cat
from casewait.plans import catalog_jobs
from casewait.sources.tables import OBSERVATIONS, OPTIONS, ROLLED_OPTIONS, nullable, read_table
from pyspark.sql import functions as F

KEYS = ("formKey", "categoryKey", "officeKey")


def _path(row):
    return tuple(row[k] for k in KEYS)


def _side_output(spark, job, name):
    """The newest run folder's side output of a job."""
    shared = spark.conf.get("spark.checkpoint.dir")
    runs = [os.path.join(shared, d) for d in os.listdir(shared) if d.startswith(job)]
    return spark.read.parquet(f"{max(runs, key=os.path.getmtime)}/{name}")


def _crawled(spark, tables):
    return cat.crawl_catalog(read_table(spark, tables, "dropdown_pages"), F.lit("2025-12-20 02:00:00")).collect()


def test_rollover_keeps_known_urls_and_retires_the_rest(spark, data_root, scratch):
    tables = f"{data_root}/sf0.1"
    known = {}
    for r in sorted(read_table(spark, tables, "submission_options").collect(), key=lambda r: (r["gather_date"], r["id"])):
        old = known.get(_path(r), (None, None))
        known[_path(r)] = r["id"], r["api_url"] or old[1]
    expected = {(r["id"], *_path(r), r["gather_date"], *reversed(known.get(_path(r), (None, None)))) for r in _crawled(spark, tables)}
    first = catalog_jobs.catalog_rollover(spark, tables, store_dir=f"{scratch}/catalog").collect()
    assert {tuple(r) for r in first} == expected and len(first) == len(expected)
    assert any(r["api_url"] and r["id"] != r["old_id"] for r in first)
    retired = _side_output(spark, "catalog-rollover", "retired")
    paths = {_path(r) for r in first}
    gone = [r for r in read_table(spark, tables, "submission_options").collect() if _path(r) not in paths]
    assert sorted(retired.collect(), key=str) == sorted(gone, key=str) and gone
    again = catalog_jobs.catalog_rollover(spark, tables, store_dir=f"{scratch}/catalog").collect()
    assert {(r["id"], r["api_url"]) for r in again} == {(r["id"], r["api_url"]) for r in first}
    assert all(r["old_id"] == r["id"] for r in again) and _side_output(spark, "catalog-rollover", "retired").count() == 0


def test_rollover_matches_by_latest_gathering(spark):
    import datetime as dt

    day = dt.datetime(2025, 1, 1)
    stored = spark.createDataFrame(  # made up: one path stored four times, and one that differs in case
        [("9", "F", "C", "O", day, "u9"), ("10", "F", "C", "O", day, "u10"), ("3", "F", "C", "O", day + dt.timedelta(1), None),
         ("4", "F", "C", "O", day - dt.timedelta(1), "u4"), ("5", "f", "C", "O", day + dt.timedelta(9), "u5")],
        nullable(OPTIONS),
    )
    crawled = spark.createDataFrame([("1", "F", "C", "O", day, None), ("2", "F", "C", "O", day, None)], nullable(OPTIONS))
    found = cat.roll_over(crawled, stored)
    assert found.columns == [f.name for f in ROLLED_OPTIONS.fields]
    assert {(r["id"], r["old_id"], r["api_url"]) for r in found.collect()} == {("1", "3", "u9"), ("2", "3", "u9")}


def test_rekeyed_and_archived_rows_are_the_stored_ones(spark, sf001, scratch):
    tables = sf001
    numbers = {}
    for r in _crawled(spark, tables):
        numbers[_path(r)] = min(int(r["id"]), numbers.get(_path(r), 10**9))
    stored = {r["id"]: r for r in read_table(spark, tables, "proc_observations").collect()}
    best = {}
    for r in stored.values():
        if _path(r) in numbers:
            key = (_path(r), r["rundate"])
            best[key] = max(r["id"], best.get(key, "0"), key=int)
    expected = {f"{day:%Y%m%d}{numbers[path]:04d}": tuple(stored[old])[1:] for (path, day), old in best.items()}
    found = catalog_jobs.observation_rekey(spark, tables, store_dir=f"{scratch}/obs")
    rows = found.collect()
    assert {r["id"]: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)
    archived = {r["id"]: r for r in _side_output(spark, "observation-rekey", "archive").collect()}
    assert archived == {k: stored[k] for k in stored.keys() - set(best.values())}
    again = catalog_jobs.observation_rekey(spark, tables, store_dir=f"{scratch}/obs")
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    assert _side_output(spark, "observation-rekey", "archive").count() == 0


def test_rows_of_the_same_path_and_day_keep_the_greatest_id(spark):
    import datetime as dt

    day = dt.date(2025, 6, 1)
    rows = [(i, day, "F", "C", "O", None, None, 1.0, "Months", None) for i in ("202506010009", "2025060110009", "202506010010")]
    obs = spark.createDataFrame(rows, nullable(OBSERVATIONS))  # made up for the test
    crawled = spark.createDataFrame([("12345", "F", "C", "O", None, None), ("12346", "F", "C", "O", None, None)], nullable(OPTIONS))
    found = {r["id"]: r["new_id"] for r in cat.rekeyed_observations(obs, crawled).collect()}
    assert found == {"202506010009": None, "2025060110009": "2025060112345", "202506010010": None}
