"""The catalog jobs on the captured pages against a plain-Python crawl of the same pages."""

from __future__ import annotations

import datetime as dt
import html
import os

import pytest

from casewait.operators.catalog import recrawl_worklist
from casewait.plans import catalog_jobs
from casewait.sources.tables import DROPDOWN_PAGES, OPTIONS, nullable, read_table
from test_pages_bruteforce import _Options

GATHERED = dt.datetime(2025, 12, 20, 2, 0)


def _folder(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def _latest_lists(spark, folder):
    latest = {}
    for p in read_table(spark, folder, "dropdown_pages").collect():
        key = (p["select_id"], p["formKey"], p["categoryKey"])
        if key not in latest or (p["captured_at"], p["page_id"]) > latest[key][0]:
            latest[key] = ((p["captured_at"], p["page_id"]), p)
    lists = {}
    for key, (_order, p) in latest.items():
        parser = _Options(p["select_id"])
        parser.feed(p["html"])
        lists[key] = [html.unescape(t) for t in parser.options[1:]]
    return lists


def _crawl(lists):
    paths = []
    forms = lists.get(("selectForm", None, None), [])
    for f in forms:
        for c in lists.get(("selectFormCategory", f, None), []):
            for o in lists.get(("selectOfficeOrCenter", f, c), []):
                paths.append((f, c, o))
    return [(str(i), f, c, o) for i, (f, c, o) in enumerate(paths, start=1)]


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_refresh_catalog_matches_plain_crawl(spark, data_root, tables):
    folder = _folder(data_root, tables)
    crawled = _crawl(_latest_lists(spark, folder))
    expected = {r["id"]: tuple(r) for r in read_table(spark, folder, "submission_options").collect()}
    for i, f, c, o in crawled:
        expected[i] = (i, f, c, o, GATHERED, None)
    got = {r["id"]: tuple(r) for r in catalog_jobs.refresh_catalog(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_indexes_and_diff_match_plain_crawl(spark, data_root, tables):
    folder = _folder(data_root, tables)
    lists = _latest_lists(spark, folder)
    codes = {}
    for pos, label in enumerate(lists.get(("selectForm", None, None), []), start=1):
        code = label.split(" | ", 1)[0]
        first = codes.get(code, (None, pos))[1]
        codes[code] = (label, min(first, pos))
    got = {r["code"]: (r["label"], r["pos"]) for r in catalog_jobs.form_code_index(spark, folder).collect()}
    assert got == codes

    offices = {}
    for (sid, f, c), entries in lists.items():
        if sid != "selectOfficeOrCenter":
            continue
        for pos, label in enumerate(entries, start=1):
            key = (f, c, label.split(" ", 1)[0])
            first = offices.get(key, (None, pos))[1]
            offices[key] = (label, min(first, pos))
    got = {(r["formKey"], r["categoryKey"], r["office_key"]): (r["label"], r["pos"])
           for r in catalog_jobs.office_key_index(spark, folder).collect()}
    assert got == offices

    stored = {}
    for r in read_table(spark, folder, "submission_options").collect():
        t = (r["formKey"], r["categoryKey"], r["officeKey"])
        stored[t] = min(stored.get(t, r["id"]), r["id"], key=int)
    crawl = {(f, c, o) for _i, f, c, o in _crawl(lists)}
    expected = {}
    for t in set(stored) | crawl:
        status = "kept" if t in stored and t in crawl else ("removed" if t in stored else "added")
        expected[t] = (status, stored.get(t))
    got = {(r["formKey"], r["categoryKey"], r["officeKey"]): (r["status"], r["stored_id"])
           for r in catalog_jobs.catalog_diff(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1", "odd"])
def test_recrawl_worklist_matches_plain_crawl(spark, data_root, tables):
    folder = _folder(data_root, tables)
    lists = _latest_lists(spark, folder)
    expected = {("selectForm", None, None)}
    for f in lists.get(("selectForm", None, None), []):
        expected.add(("selectFormCategory", f, None))
        expected |= {("selectOfficeOrCenter", f, c) for c in lists.get(("selectFormCategory", f, None), [])}
    options = read_table(spark, folder, "submission_options").collect()
    work = set()
    for key in expected:
        if not lists.get(key):
            _select, f, c = key
            below = [o for o in options if f in (None, o["formKey"]) and c in (None, o["categoryKey"])]
            work.add((f, c, "empty" if key in lists else "missing", len(below)))
    found = catalog_jobs.recrawl_worklist(spark, folder).collect()
    assert {tuple(r) for r in found} == work and len(found) == len(work)


def _page(number, select, form, category, *entries):
    listed = "".join(f"<option>{e}</option>" for e in ("choose", *entries))
    return number, GATHERED, form, category, None, select, f"<select id='{select}'>{listed}</select>"


def test_recrawl_worklist_on_made_up_pages(spark):
    options = spark.createDataFrame(
        [("1", "A", "x", "o", GATHERED, None), ("2", "A", "y", "o", GATHERED, None), ("3", "B", "x", "o", GATHERED, None)],
        nullable(OPTIONS),
    )
    pages = [
        _page(1, "selectForm", None, None, "A", "A", "B", "C"),
        _page(2, "selectFormCategory", "A", None, "x", "y", "z"),
        _page(3, "selectFormCategory", "B", None),
        _page(4, "selectOfficeOrCenter", "A", "x", "o"),
        _page(5, "selectOfficeOrCenter", "A", "y"),
        _page(6, "selectFormCategory", "unlisted", None, "x"),
    ]

    def worklist(rows):
        crawl = spark.createDataFrame(rows, nullable(DROPDOWN_PAGES))
        return sorted(map(tuple, recrawl_worklist(crawl, options).collect()), key=str)

    assert worklist(pages) == [
        ("A", "y", "empty", 1), ("A", "z", "missing", 0), ("B", None, "empty", 1), ("C", None, "missing", 0)
    ]
    assert worklist([]) == [(None, None, "missing", 3)]
    assert worklist([_page(7, "selectForm", None, None)]) == [(None, None, "empty", 3)]
