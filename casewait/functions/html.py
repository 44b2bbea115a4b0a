"""Column expressions that read visible text out of captured pages.

The page is cut down on the JVM: regular expressions find the select's
options and the opening tag of the first element with class ``range``, and a
depth-tracking ``aggregate`` over the following same-name tags finds where
that element ends. Only the short fragments reach Python, where the standard
library decodes HTML entities in Arrow batches. Pages are treated as HTML,
not XML: captured pages are not well-formed XML.
"""

from __future__ import annotations

import html as _html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Comments, scripts and styles never render, and text fields show markup as text, so they are removed before anything else.
COMMENT = r"(?is)<!--.*?-->|<(script|style|textarea|title)(?=[\s/>])[^>]*>.*?</\1\s*>"
# The rest of a tag; a quoted value may hold a closing bracket.
TAG_REST = r"""(?:[^>"']|"[^"]*"|'[^']*')*+>"""


# An attribute's value; one without quotes may still hold them further on.
VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s"'>][^\s>]*)"""
# The same rest read attribute by attribute, for tags with such values.
ATTRIBUTES = rf"""(?:[\s/]++(?:[^\s"'=<>/]+(?:\s*=\s*{VALUE})?+)?+)*+>"""


def _attributes_before(name: str) -> str:
    """Whole attributes of a tag up to the first one called ``name`` (in any case), and its equals sign."""
    other = rf"""(?!(?i:{name})[\s=/>])[^\s"'=<>/]+(?:\s*=\s*{VALUE})?"""
    return rf"(?:[\s/]++(?:{other}))*+[\s/]++(?i:{name})\s*=\s*"


# Any tag, once line breaks have been turned into newlines.
TAG = r"<[^>]*>"
LINE_BREAK = r"(?i)<br\s*/?>"
# The opening tag of the first element whose class list contains "range"
# (group 1 is the tag name).
RANGE_OPEN = (
    r"<([a-zA-Z][a-zA-Z0-9]*)" + _attributes_before("class")
    + r"""(?:"(?:[^"]*\s)?range(?:\s[^"]*)?"|'(?:[^']*\s)?range(?:\s[^']*)?'|range(?=[\s>]))""" + f"(?:{ATTRIBUTES}|{TAG_REST})"
)
# HTML elements that never have content (no closing tag).
VOID_ELEMENTS = ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"]
# The entries of a select list; an entry ends at its closing tag, the next
# entry or the end of the list (HTML lets the closing tag be left out).
OPTION = r"(?is)<option\b[^>]*>(.*?)(?=</option\s*>|<option\b|$)"


@F.pandas_udf(StringType())
def decode_entities(s: pd.Series) -> pd.Series:
    """Decode HTML character references (``&amp;``, ``&#39;``, ``&nbsp;`` ...)."""
    return s.map(lambda t: _html.unescape(t) if isinstance(t, str) and "&" in t else t)


@F.pandas_udf(StringType())
def visible_label(s: pd.Series) -> pd.Series:
    """Entity-decoded text with white-space runs collapsed to one space and trimmed."""
    def norm(t):
        if not isinstance(t, str):
            return t
        if "&" in t:
            t = _html.unescape(t)
        return " ".join(t.split())
    return s.map(norm)


def strip_tags(fragment: Column) -> Column:
    """Visible text of an HTML fragment: comments dropped, ``<br>`` as newline, tags removed."""
    no_comments = F.regexp_replace(fragment, COMMENT, "")
    return F.regexp_replace(F.regexp_replace(no_comments, LINE_BREAK, "\n"), TAG, "")


def _nested_inner(rest: Column, tag: Column) -> Column:
    """Content up to the element's own closing tag, found by walking the same-name tags with a running depth."""
    pieces = F.call_function("split", rest, F.concat(F.lit("(?i)(?=</?"), tag, F.lit(r"\b)")), F.lit(-1))
    start = F.struct(F.lit(0).alias("d"), F.lit("").alias("s"), tag.alias("tag"))

    def step(acc: Column, piece: Column) -> Column:
        closes, opens = (
            F.call_function("rlike", piece, F.concat(F.lit(begin), acc["tag"], F.lit(r"\b"))) for begin in ("(?i)^</", "(?i)^<")
        )
        depth = acc["d"] + F.when(closes, -1).when(opens, 1).otherwise(0)
        # Once the depth has fallen below the element's own, nothing is added any more.
        longer = F.when(depth < 0, acc["s"]).otherwise(F.concat(acc["s"], piece))
        return F.when(acc["d"] < 0, acc).otherwise(F.struct(depth.alias("d"), longer.alias("s"), acc["tag"].alias("tag")))

    return F.aggregate(pieces, start, step)["s"]


def _opened(page: Column) -> Column:
    """A cleaned page with the opening tag of its range element (empty if it has none)."""
    return F.struct(page.alias("page"), F.regexp_extract(page, RANGE_OPEN, 0).alias("opening"))


def _behind(found: Column) -> Column:
    """The element's name and the page behind its opening tag."""
    behind = F.call_function("instr", found["page"], found["opening"]) + F.length(found["opening"])
    tag = F.lower(F.regexp_extract(found["opening"], "^<([a-zA-Z0-9]+)", 1))
    return F.struct(tag.alias("tag"), F.call_function("substring", found["page"], behind).alias("rest"))


def _simple_inner(found: Column) -> Column:
    """The same with ``inner``, the content, if no tag of the same name comes before the first closing one."""
    tag, rest = found["tag"], found["rest"]
    first = F.call_function("substring_index", rest, F.concat(F.lit("</"), tag, F.lit(">")), F.lit(1))
    same = F.call_function("rlike", first, F.concat(F.lit("(?i)</?"), tag, F.lit(r"\b")))
    none = F.when(tag.isin("", *VOID_ELEMENTS), F.lit(""))
    return F.struct(tag.alias("tag"), rest.alias("rest"), none.when((F.length(first) < F.length(rest)) & ~same, first).alias("inner"))


def range_text(page: Column) -> Column:
    """Visible text of the first element with class ``range``; NULL when there is none.

    Line breaks become newlines and entities are decoded (``&nbsp;`` is
    U+00A0). The text is not trimmed. The element ends at its own closing
    tag, so elements of the same name nested inside it are kept whole. A void
    element (``<img>``, ``<br>`` ...) has no content, so its text is empty.
    """
    # Each step works on an array of one, so its input is worked out once however often it is used.
    steps = F.array(F.regexp_replace(page, COMMENT, ""))
    for step in (_opened, _behind, _simple_inner):
        steps = F.transform(steps, step)
    found = steps[0]
    inner = F.coalesce(found["inner"], _nested_inner(found["rest"], found["tag"]))
    return F.when(found["tag"] != "", decode_entities(strip_tags(inner)))


def select_inner(page: Column, select_id: Column) -> Column:
    """Inner HTML of the ``<select>`` whose id equals ``select_id`` (empty when absent).

    A list whose closing tag is missing (a truncated capture) runs to the end of the page.
    """
    pattern = F.concat(
        F.lit(r"(?s)<(?i:select)" + _attributes_before("id") + r"""(["']?)\Q"""),
        select_id,
        F.lit(r"\E\1(?=[\s>/])" + TAG_REST + r"(.*?)(?:</(?i:select)\s*>|$)"),
    )
    return F.call_function("regexp_extract", F.regexp_replace(page, COMMENT, ""), pattern, F.lit(2))


def option_fragments(page: Column, select_id: Column) -> Column:
    """Array of the raw inner HTML of every ``<option>`` of the chosen select, in order."""
    return F.regexp_extract_all(select_inner(page, select_id), F.lit(OPTION), 1)
