"""Page extraction checked against a full HTML parser over the captured tables."""

from __future__ import annotations

import html
import os
from html.parser import HTMLParser

import pytest

from casewait.plans import catalog_jobs, collection_jobs
from casewait.sources.tables import read_table

VOID = {"br", "img", "hr", "meta", "link", "input"}


class _RangeText(HTMLParser):
    """Visible text of the first element with class ``range`` (``<br>`` as newline)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.done = False
        self.text = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if self.depth:
            if tag == "br":
                self.text += "\n"
            elif tag not in VOID:
                self.depth += 1
            return
        classes = (dict(attrs).get("class") or "").split()
        if "range" in classes and tag not in VOID:
            self.depth, self.text = 1, ""

    def handle_endtag(self, tag):
        if self.depth and not self.done:
            self.depth -= 1
            if self.depth == 0:
                self.done = True

    def handle_data(self, data):
        if self.depth and not self.done:
            self.text += data


class _Options(HTMLParser):
    """Texts of the options of the select with a given id."""

    def __init__(self, select_id):
        super().__init__(convert_charrefs=True)
        self.select_id, self.inside, self.current, self.options = select_id, False, None, []

    def handle_starttag(self, tag, attrs):
        if tag == "select" and dict(attrs).get("id") == self.select_id:
            self.inside = True
        elif tag == "option" and self.inside:
            self.current = ""

    def handle_endtag(self, tag):
        if tag == "option" and self.current is not None:
            self.options.append(" ".join(self.current.split()))
            self.current = None
        elif tag == "select":
            self.inside = False

    def handle_data(self, data):
        if self.current is not None:
            self.current += data


def _range_text(page):
    p = _RangeText()
    p.feed(page)
    return p.text


TABLES = ["sf0.01", "odd"]


def _folder(data_root, name):
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


@pytest.mark.parametrize("tables", TABLES)
def test_range_text_matches_html_parser(spark, data_root, tables):
    folder = _folder(data_root, tables)
    pages = {r["seq"]: r["html"] for r in read_table(spark, folder, "result_pages").collect()}
    got = {r["seq"]: r["range_text"] for r in collection_jobs.result_text_parse(spark, folder).collect()}
    assert set(got) == set(pages)
    wrong = [(seq, got[seq], _range_text(h)) for seq, h in pages.items() if got[seq] != _range_text(h)]
    assert not wrong, wrong[:3]


@pytest.mark.parametrize("tables", TABLES + ["sf0.1"])
def test_dropdown_entries_match_html_parser(spark, data_root, tables):
    folder = _folder(data_root, tables)
    pages = read_table(spark, folder, "dropdown_pages").collect()
    expected = set()
    for p in pages:
        parser = _Options(p["select_id"])
        parser.feed(p["html"])
        for pos, text in enumerate(parser.options[1:], start=1):
            expected.add((p["page_id"], p["select_id"], pos, html.unescape(text)))
    got = {tuple(r) for r in catalog_jobs.dropdown_option_extract(spark, folder).collect()}
    assert got == expected
