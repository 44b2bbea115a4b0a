"""Keyed writes on the partitioned observations store: replays and partial replays."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from casewait.plans import collection_jobs
from casewait.sources import store
from casewait.sources.store import ensure_table, read_stored, upsert_partitions
from casewait.sources.tables import OBSERVATIONS, nullable

SCHEMA = nullable(OBSERVATIONS)


def _row(day, option, val):
    """A made-up observation row for the test."""
    d = dt.date(2025, 6, day)
    return (f"{d:%Y%m%d}{option:04d}", d, "F", "C", f"O{option}", None, None, val, "Months", None)


def test_upsert_is_replay_safe_and_partial(spark, scratch):
    path = f"{scratch}/obs"
    ensure_table(spark, path, SCHEMA, ["rundate"],
                 seed=spark.createDataFrame([_row(1, 1, 1.0), _row(1, 2, 2.0), _row(2, 1, 3.0)], SCHEMA))
    change = spark.createDataFrame([_row(1, 1, 10.0), _row(3, 1, 30.0)], SCHEMA)
    for run in range(2):
        upsert_partitions(spark, path, SCHEMA, change, ["id"], "rundate", f"{scratch}/stage{run}")
        got = {r["id"]: r["time_val"] for r in read_stored(spark, path, SCHEMA).collect()}
        assert got == {"202506010001": 10.0, "202506010002": 2.0, "202506020001": 3.0, "202506030001": 30.0}


def test_daily_collection_rerun_changes_nothing(spark, sf0001, scratch):
    folder = f"{scratch}/store"
    first = sorted(collection_jobs.daily_collection(spark, sf0001, store_dir=folder).collect())
    second = sorted(collection_jobs.daily_collection(spark, sf0001, store_dir=folder).collect())
    assert first == second
    assert len({r["id"] for r in second}) == len(second)


def test_replay_touches_only_its_day(spark, sf0001, scratch):
    from casewait.sources.tables import read_table

    before = {r["id"]: r for r in read_table(spark, sf0001, "proc_observations").collect()}
    after = {r["id"]: r for r in collection_jobs.replay_collection_day(
        spark, sf0001, "2025-06-15", store_dir=f"{scratch}/store").collect()}
    for key, row in before.items():
        if row["rundate"] != dt.date(2025, 6, 15):
            assert after[key] == row
    assert all(r["rundate"] == dt.date(2025, 6, 15) for k, r in after.items() if k not in before)


def test_collection_of_chosen_days_equals_replays(spark, sf0001, scratch):
    days = ["2025-06-15", "2025-07-01"]
    chosen = sorted(collection_jobs.daily_collection(
        spark, sf0001, store_dir=f"{scratch}/chosen", run_dates=days).collect())
    folder = f"{scratch}/replayed"
    for day in days:
        replayed = collection_jobs.replay_collection_day(spark, sf0001, day, store_dir=folder)
    assert chosen == sorted(replayed.collect())


def _values(df):
    return sorted((r["id"], r["time_val"]) for r in df.collect())


def test_folder_of_a_failed_first_write_is_no_table(spark, scratch):
    path = f"{scratch}/obs"
    seed = spark.createDataFrame([_row(1, 1, 1.0), _row(2, 1, 2.0)], SCHEMA)
    failing = seed.withColumn("time_val", F.raise_error(F.lit("stopped for the test")).cast("double"))
    with pytest.raises(Exception, match="stopped for the test"):
        ensure_table(spark, path, SCHEMA, ["rundate"], seed=failing)
    os.makedirs(f"{path}/_temporary", exist_ok=True)
    upsert_partitions(spark, path, SCHEMA, spark.createDataFrame([_row(2, 1, 5.0)], SCHEMA), ["id"], "rundate",
                      f"{scratch}/stage", seed=seed)
    assert _values(read_stored(spark, path, SCHEMA)) == [("202506010001", 1.0), ("202506020001", 5.0)]


def test_next_open_finishes_a_publish_that_broke_off(spark, scratch, monkeypatch):
    path = f"{scratch}/obs"
    ensure_table(spark, path, SCHEMA, ["rundate"], seed=spark.createDataFrame([_row(1, 1, 1.0), _row(2, 1, 2.0)], SCHEMA))

    def broken(*_, **__):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(store, "_copy", broken)
        with pytest.raises(RuntimeError):
            upsert_partitions(spark, path, SCHEMA, spark.createDataFrame([_row(2, 1, 5.0)], SCHEMA), ["id"], "rundate",
                              f"{scratch}/stage")
    assert _values(ensure_table(spark, path, SCHEMA)) == [("202506010001", 1.0), ("202506020001", 5.0)]


def test_rewrite_removes_emptied_partitions(spark, scratch):
    path = f"{scratch}/obs"
    ensure_table(spark, path, SCHEMA, ["rundate"], seed=spark.createDataFrame([_row(1, 1, 1.0), _row(2, 1, 2.0)], SCHEMA))
    left = read_stored(spark, path, SCHEMA).where("rundate != date'2025-06-02'")
    after = store.rewrite_table(spark, path, SCHEMA, left, f"{scratch}/stage", ["rundate"])
    assert _values(after) == [("202506010001", 1.0)]


def test_upsert_leaves_other_days_files_alone(spark, scratch):
    path = f"{scratch}/obs"
    ensure_table(spark, path, SCHEMA, ["rundate"], seed=spark.createDataFrame([_row(1, 1, 1.0), _row(2, 1, 2.0)], SCHEMA))
    files = set(os.listdir(f"{path}/rundate=2025-06-01"))
    upsert_partitions(spark, path, SCHEMA, spark.createDataFrame([_row(2, 1, 5.0)], SCHEMA), ["id"], "rundate", f"{scratch}/stage")
    assert set(os.listdir(f"{path}/rundate=2025-06-01")) == files
    pruned = store.only_partitions(read_stored(spark, path, SCHEMA), "rundate", [dt.date(2025, 6, 2)])
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "= 2025-06-02" in plan.split("PartitionFilters: ")[1].split("]")[0]


def _days(df):
    return sorted((r["id"], str(r["rundate"])) for r in df.collect())


def test_an_empty_note_does_not_lock_the_table(spark, scratch):
    path = f"{scratch}/obs"
    seed = spark.createDataFrame([_row(1, 1, 1.0)], SCHEMA)
    ensure_table(spark, path, SCHEMA, ["rundate"], seed=seed)
    open(f"{path}.writing", "w").close()  # made up: a note that was created, but not filled
    assert _values(ensure_table(spark, path, SCHEMA)) == [("202506010001", 1.0)]
    upsert_partitions(spark, path, SCHEMA, spark.createDataFrame([_row(1, 1, 2.0)], SCHEMA), ["id"], "rundate", f"{scratch}/stage")
    assert _values(ensure_table(spark, path, SCHEMA)) == [("202506010001", 2.0)]
    assert not os.path.exists(f"{path}.writing")


def test_a_partitioned_table_can_be_emptied_and_filled_again(spark, scratch):
    path = f"{scratch}/obs"
    seed = spark.createDataFrame([_row(1, 1, 1.0), _row(1, 2, 1.5), _row(2, 1, 2.0)], SCHEMA)
    ensure_table(spark, path, SCHEMA, ["rundate"], seed=seed)
    nothing = spark.createDataFrame([], SCHEMA)
    for gone, left in [([_row(2, 1, None), _row(9, 9, None)], 2), ([_row(1, 1, None), _row(1, 2, None)], 0)]:
        upsert_partitions(spark, path, SCHEMA, nothing, ["id"], "rundate", f"{scratch}/stage",
                          removed=spark.createDataFrame(gone, SCHEMA))
        assert ensure_table(spark, path, SCHEMA).count() == left
    assert store.rewrite_table(spark, path, SCHEMA, nothing, f"{scratch}/stage", ["rundate"]).count() == 0
    upsert_partitions(spark, path, SCHEMA, seed, ["id"], "rundate", f"{scratch}/stage")
    assert _days(ensure_table(spark, path, SCHEMA)) == _days(seed)


def test_partition_values_keep_their_type(spark, scratch):
    schema = "id long, office string"
    rows = spark.createDataFrame([(1, "007"), (2, "1e3"), (3, "2025-01-01")], schema)
    ensure_table(spark, f"{scratch}/offices", rows.schema, ["office"], seed=rows)
    after = store.rewrite_table(spark, f"{scratch}/offices", rows.schema, rows, f"{scratch}/stage", ["office"])
    assert sorted(after.collect()) == sorted(rows.collect())
