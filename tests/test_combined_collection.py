"""API responses completed by result pages, against a plain choice between the two batch paths."""

from __future__ import annotations

import os

from casewait.operators import collection as col
from casewait.plans import collection_jobs
from casewait.sources.tables import OBSERVATION_COLUMNS, read_table
from pyspark.sql import functions as F


def _by_id(df):
    return {r["id"]: tuple(r[c] for c in OBSERVATION_COLUMNS) for r in df.collect()}


def _expected(spark, tables):
    """Stored rows, with the chosen row of each id put over them one by one."""
    options, responses = read_table(spark, tables, "submission_options"), read_table(spark, tables, "api_responses")
    api = _by_id(col.build_api_observations(col.api_winners(col.api_candidates(options, responses))))
    pages = _by_id(col.build_text_observations(col.text_winners(options, read_table(spark, tables, "result_pages"))))
    value = OBSERVATION_COLUMNS.index("time_val")
    rows = _by_id(read_table(spark, tables, "proc_observations"))
    for key in api.keys() | pages.keys():
        ranked = [r for r in (api.get(key), pages.get(key)) if r]
        rows[key] = next((r for r in ranked if r[value] is not None), ranked[0])
    return rows, api, pages


def test_combined_collection_is_a_choice_per_id(spark, sf0001, scratch):
    rows, api, pages = _expected(spark, sf0001)
    for _ in range(2):  # a rerun changes nothing
        found = collection_jobs.combined_collection(spark, sf0001, store_dir=f"{scratch}/store")
        assert _by_id(found) == rows
    assert pages.keys() - api.keys() and api.keys() & pages.keys()


def test_landing_order_does_not_matter_and_side_outputs_add_up(spark, sf0001, tmp_path):
    shuffled = tmp_path / "tables"
    shuffled.mkdir()
    for name in ("submission_options", "proc_observations"):
        os.symlink(f"{sf0001}/{name}.parquet", shuffled / f"{name}.parquet")
    for name in ("api_responses", "result_pages"):
        read_table(spark, sf0001, name).repartition(5).sortWithinPartitions(F.rand(3)).write.parquet(f"{shuffled}/{name}.parquet")
    found = collection_jobs.combined_collection(spark, str(shuffled), store_dir=f"{tmp_path}/store")
    rows, api, pages = _expected(spark, sf0001)
    assert _by_id(found) == rows
    runs = [d for d in os.listdir(spark.conf.get("spark.checkpoint.dir")) if d.startswith("combined-collection")]
    run = max((os.path.join(spark.conf.get("spark.checkpoint.dir"), d) for d in runs), key=os.path.getmtime)
    taken = spark.read.parquet(f"{run}/sources").agg(F.sum("api"), F.sum("page")).first()
    assert sum(taken) == len(api.keys() | pages.keys()) and min(taken) > 0
    rejects = {(r["option_id"], r["rundate"]) for r in spark.read.parquet(f"{run}/rejects").collect()}
    options = [r["id"] for r in read_table(spark, sf0001, "submission_options").collect()]
    landed = read_table(spark, sf0001, "api_responses").select("rundate").union(read_table(spark, sf0001, "result_pages").select("rundate"))
    valued = {k for k in api.keys() | pages.keys() if rows[k][7] is not None}
    expected = {(o, r["rundate"]) for o in options for r in landed.distinct().collect()}
    assert rejects == {(o, d) for o, d in expected if f"{d:%Y%m%d}{int(o):04d}" not in valued}
