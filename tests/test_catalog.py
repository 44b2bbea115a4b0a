"""Catalog crawl: flattening, depth-first ids, indexes and keyed refresh."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from casewait.operators import catalog as cat
from casewait.sources.store import ensure_table, merge_upsert, rewrite_table
from casewait.sources.tables import DROPDOWN_PAGES, OPTIONS, nullable


def _page(sid, *texts):
    opts = "".join(f'<option value="{i}">{t}</option>' for i, t in enumerate(texts))
    return f'<select id="{sid}"><option value="">-- Select --</option>{opts}</select>'


def _pages(spark):
    """A made-up crawl: two forms, one without a category page, and an empty office list."""
    t = dt.datetime(2025, 12, 20, 2, 0)
    rows = [
        (1, t, None, None, None, "selectForm", _page("selectForm", "A-1 | Alpha", "B-2 | Beta", "C-3 | Gamma")),
        (2, t, "A-1 | Alpha", None, None, "selectFormCategory", _page("selectFormCategory", "Cat - x", "Cat y")),
        (3, t, "B-2 | Beta", None, None, "selectFormCategory", _page("selectFormCategory", "Only")),
        (4, t, "A-1 | Alpha", "Cat - x", None, "selectOfficeOrCenter",
         _page("selectOfficeOrCenter", "San Jose Office", "San Diego Office", "Reno Hub")),
        (5, t, "A-1 | Alpha", "Cat y", None, "selectOfficeOrCenter", _page("selectOfficeOrCenter")),
        (6, t, "B-2 | Beta", "Only", None, "selectOfficeOrCenter", _page("selectOfficeOrCenter", "Old Office")),
        # A later capture of the same state replaces the earlier one.
        (7, t + dt.timedelta(days=1), "B-2 | Beta", "Only", None, "selectOfficeOrCenter",
         _page("selectOfficeOrCenter", "New  Office", "Second &amp; Last")),
    ]
    return spark.createDataFrame(rows, nullable(DROPDOWN_PAGES))


def test_crawl_numbers_paths_depth_first(spark):
    got = cat.crawl_catalog(_pages(spark), F.lit("2025-12-20 02:00:00")).orderBy(F.col("id").cast("int")).collect()
    assert [(r["id"], r["formKey"], r["categoryKey"], r["officeKey"]) for r in got] == [
        ("1", "A-1 | Alpha", "Cat - x", "San Jose Office"),
        ("2", "A-1 | Alpha", "Cat - x", "San Diego Office"),
        ("3", "A-1 | Alpha", "Cat - x", "Reno Hub"),
        ("4", "B-2 | Beta", "Only", "New Office"),
        ("5", "B-2 | Beta", "Only", "Second & Last"),
    ]
    assert all(r["api_url"] is None and r["gather_date"] == dt.datetime(2025, 12, 20, 2, 0) for r in got)


@pytest.mark.parametrize("shuffle_partitions", ["1", "3", "16"])
def test_ids_match_a_global_row_number(spark, data_root, shuffle_partitions):
    from casewait.sources.tables import read_table

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    try:
        pages = read_table(spark, f"{data_root}/sf0.1", "dropdown_pages").repartition(int(shuffle_partitions))
        paths = cat.flatten_option_tree(cat.latest_page_entries(pages))
        ours = cat.assign_option_ids(paths, F.lit("2025-12-20 02:00:00"))
        oracle = paths.select(
            F.row_number().over(Window.orderBy("form_pos", "cat_pos", "office_pos", "officeKey"))
            .cast("string").alias("id"),
            "formKey", "categoryKey", "officeKey",
        )
        assert sorted(ours.select("id", "formKey", "categoryKey", "officeKey").collect()) == sorted(oracle.collect())
        ids = sorted(int(r["id"]) for r in ours.collect())
        assert ids == list(range(1, len(ids) + 1))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_refresh_replaces_whole_rows_and_keeps_others(spark, scratch):
    stored = spark.createDataFrame(
        [("1", "A-1 | Alpha", "Cat - x", "Old", dt.datetime(2024, 1, 1), "https://example.test/api/processingtime/A-1/O"),
         ("9", "Z", "Z", "Z", dt.datetime(2024, 1, 1), None)],
        nullable(OPTIONS),
    )
    path = f"{scratch}/catalog"
    ensure_table(spark, path, nullable(OPTIONS), seed=stored)
    crawled = cat.crawl_catalog(_pages(spark), F.lit("2025-12-20 02:00:00"))
    for run in range(2):
        current = spark.read.schema(nullable(OPTIONS)).parquet(path)
        after = rewrite_table(spark, path, nullable(OPTIONS), merge_upsert(current, crawled, ["id"]),
                              f"{scratch}/staging{run}")
        rows = {r["id"]: r for r in after.collect()}
        assert sorted(rows) == ["1", "2", "3", "4", "5", "9"]
        assert rows["1"]["officeKey"] == "San Jose Office" and rows["1"]["api_url"] is None
        assert rows["9"]["formKey"] == "Z"


def test_short_key_indexes(spark):
    pages = _pages(spark)
    offices = {(r["formKey"], r["categoryKey"], r["office_key"]): (r["label"], r["pos"])
               for r in cat.office_key_index(pages).collect()}
    assert offices[("A-1 | Alpha", "Cat - x", "San")] == ("San Diego Office", 1)
    assert offices[("A-1 | Alpha", "Cat - x", "Reno")] == ("Reno Hub", 3)
    codes = {r["code"]: (r["label"], r["pos"]) for r in cat.form_code_index(pages).collect()}
    assert codes == {"A-1": ("A-1 | Alpha", 1), "B-2": ("B-2 | Beta", 2), "C-3": ("C-3 | Gamma", 3)}


def test_catalog_diff_statuses(spark):
    stored = spark.createDataFrame(
        [("7", "A-1 | Alpha", "Cat - x", "Reno Hub", dt.datetime(2024, 1, 1), None),
         ("12", "A-1 | Alpha", "Cat - x", "Reno Hub", dt.datetime(2024, 1, 1), None),
         ("3", "Gone", "Gone", "Gone", dt.datetime(2024, 1, 1), None)],
        nullable(OPTIONS),
    )
    crawled = cat.crawl_catalog(_pages(spark), F.lit("2025-12-20 02:00:00"))
    got = {(r["officeKey"]): (r["status"], r["stored_id"]) for r in cat.catalog_diff(stored, crawled).collect()}
    assert got["Reno Hub"] == ("kept", "7")
    assert got["Gone"] == ("removed", "3")
    assert got["San Jose Office"] == ("added", None)
