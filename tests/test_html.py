"""Visible text from captured pages: dropdown entries and the estimate element."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from casewait.functions import html
from casewait.functions.html import range_text
from casewait.operators.catalog import dropdown_entries
from casewait.sources.tables import DROPDOWN_PAGES, nullable

DROPDOWN_PAGES = nullable(DROPDOWN_PAGES)

# Made-up pages for the test, in the shape of the captured ones.
PAGE = (
    '<html><body><select id="{sid}" class="form-control">\n'
    '  <option value="">-- Select --</option>\n{opts}</select>'
    '<select id="other"><option>x</option><option>Not me</option></select></body></html>'
)


def _page(sid, *texts):
    return PAGE.format(sid=sid, opts="".join(f'  <option value="{i}">{t}</option>\n' for i, t in enumerate(texts)))


def test_dropdown_entries(spark):
    rows = [
        (1, "selectForm", _page("selectForm", "I-1 | A &amp; B", "\n   K-2  |  Title  ", "L&#39;X")),
        (2, "selectOfficeOrCenter", _page("selectOfficeOrCenter")),
        (3, "selectFormCategory", _page("selectFormCategory", "One<!-- old -->", "Two")),
        (4, "selectFormCategory", "<html>no select here</html>"),
        (5, "selectOfficeOrCenter", '<select id="selectOfficeOrCenter"><option>--</option><option>A Hub<option>B  Hub</select>'),
        # Made up for the test: a capture cut off before the list closes.
        (6, "selectForm", '<select id="selectForm"><option>--</option><option>Z-9 | Cut'),
    ]
    df = spark.createDataFrame(
        [(pid, dt.datetime(2025, 12, 20), None, None, None, sid, html) for pid, sid, html in rows], DROPDOWN_PAGES
    )
    got = sorted(tuple(r) for r in dropdown_entries(df).collect())
    assert got == [
        (1, "selectForm", 1, "I-1 | A & B"),
        (1, "selectForm", 2, "K-2 | Title"),
        (1, "selectForm", 3, "L'X"),
        (3, "selectFormCategory", 1, "One"),
        (3, "selectFormCategory", 2, "Two"),
        (5, "selectOfficeOrCenter", 1, "A Hub"),
        (5, "selectOfficeOrCenter", 2, "B Hub"),
        (6, "selectForm", 1, "Z-9 | Cut"),
    ]


def test_range_text(spark):
    pages = [
        '<div class="result"><div class="range">7.5<br>Months</div></div>',
        '<div class="range"><span>14.7</span> <span>Months</span></div>',
        '<div class="range">2.5&nbsp;Months</div>',
        '<p class="note range-like">3 Months</p><div class="big range">5 Days</div>',
        '<div class="result">nothing</div>',
        '<div class="range"></div>',
        '<div class="range">7 </div>',
        '<div class="range"><div>12</div><div>Months</div></div><div>after</div>',
        '<section><span class="range">3<span> </span>Weeks</span><span>x</span></section>',
        '<img class="range" src="x.png"><p>4 Months</p>',
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string")
    got = [r[0] for r in df.orderBy("i").select(range_text(F.col("html"))).collect()]
    assert got == ["7.5\nMonths", "14.7 Months", "2.5 Months", "5 Days", None, "", "7 ", "12Months", "3 Weeks", ""]


def test_range_element_is_found_by_its_whole_class_attribute(spark):
    # Pages made up for the test.
    pages = [
        ('<div data-class="range">no</div><div class="range">7 Months</div>', "7 Months"),
        ('<div class="Range">no</div><div class="wide range">7 Months</div>', "7 Months"),
        ('<div title="a>b" class="range">7 Months</div>', "7 Months"),
        ('<script>var s = \'<i class="range">no</i>\';</script><div CLASS=range>7 Months</div>', "7 Months"),
        ('<div data-class="range">no</div>', None),
    ]
    df = spark.createDataFrame(pages, "html string, expected string")
    for row in df.withColumn("got", html.range_text(df["html"])).collect():
        assert row["got"] == row["expected"], row["html"]


def test_select_is_found_by_its_own_id(spark):
    # A page made up for the test.
    page = '<select data-id="s"><option>no</select><select class="a" id="s"><option>yes</select>'
    df = spark.createDataFrame([(page, "s")], "html string, id string")
    assert df.select(html.option_fragments(df["html"], df["id"])).first()[0] == ["yes"]


def test_range_is_found_past_odd_attributes_and_not_in_text_fields(spark):
    pages = [  # made-up page forms
        "<p data-x=it's class=range data-y=isn't>4 Months</p>",
        "<textarea><b class='range'>9 Days</b></textarea><b class='range'>5 Months</b>",
        "<div class=range>a<div>b</div>c</DIV>d",
    ]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, p string")
    assert [r[1] for r in sorted(rows.select("i", range_text(F.col("p"))).collect())] == ["4 Months", "5 Months", "abc"]
