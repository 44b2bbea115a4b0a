"""Inquiry dates and estimates at filing against a plain search through each case's history."""

from __future__ import annotations

import datetime as dt
import random

from casewait.operators.caseload import inquiry_dates
from casewait.sources.tables import OBSERVATIONS, nullable

START = dt.date(2025, 1, 1)
KEYS = "formKey string, categoryKey string, officeKey string"


def _date(text):
    try:
        return dt.date.fromisoformat(text) if text and len(text) == 10 else None
    except ValueError:
        return None


def test_matches_a_plain_search(spark):
    rng = random.Random(5)
    served = [None, "pending", "2025-02-30", "2025-1-05"]
    history = [  # made up, with dates that move back, messages and several rows a day
        (str(i), START + dt.timedelta(rng.randrange(40)), "F", "C", rng.choice("OP"), None,
         rng.choice([*served, *[str(START + dt.timedelta(rng.randrange(-5, 45))) for _ in range(8)]]),
         rng.choice([None, 1.0, 2.5, 7.0]), rng.choice(["Months", "Weeks"]), None)
        for i in range(60)
    ]
    cases = [(i, "F", "C", rng.choice("OPQ"), START + dt.timedelta(rng.randrange(-3, 45))) for i in range(300)]
    expected = set()
    for number, _f, _c, office, filed in cases:
        own = [r for r in history if r[4] == office]
        known = [(r[1], int(r[0]), r[7]) for r in own if r[1] <= filed and r[7] is not None and r[8] == "Months"]
        opened = [r[1] for r in own if r[1] >= filed and _date(r[6]) and _date(r[6]) > filed]
        expected.add((number, max(known)[2] if known else None, min(opened, default=None)))
    found = inquiry_dates(
        spark.createDataFrame(cases, f"case_id long, {KEYS}, filed_on date"),
        spark.createDataFrame(history, nullable(OBSERVATIONS)),
    ).select("case_id", "filed_estimate", "inquiry_from").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(cases)
    assert any(r[2] and r[1] for r in expected)
