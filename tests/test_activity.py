"""Activity scores, the year floors and trend verdicts on hand-built rows."""

from __future__ import annotations

import pytest

from casewait.operators import activity as act
from casewait.sources.tables import ACTIVITY, nullable


def _rows(spark, rows):
    """Made-up activity rows for the test, with the declared schema."""
    return spark.createDataFrame(rows, nullable(ACTIVITY))


def test_score_and_floors(spark):
    df = _rows(spark, [
        ("AAB", "GOV", "2011", "201101", 200, 50.0),
        ("AAB", "GOV", " 2014", "201402", 0, 5.0),
        ("AAB", "BUS", "2015", "201503", 10, None),
        ("AAB", "BUS", "n/a", "201504", 10, 1.0),
        ("AAB", "BUS", None, "201505", 10, 1.0),
        ("aab", "GOV", "2016", "201601", 10, 1.0),
    ])
    one = act.activity_report(df, "aab", ["GOV"]).collect()
    assert [(r["month_year"], r["score"]) for r in one] == [("201101", 25.0), ("201402", None)]
    several = act.activity_report(df, "aab", ["GOV", "BUS"]).collect()
    assert [r["month_year"] for r in several] == ["201402", "201503"]
    none = act.activity_report(df, "aab", []).collect()
    assert [r["month_year"] for r in none] == ["201503", "201402"]


@pytest.mark.parametrize("scores,verdict", [((1, 2, 2), 1), ((3, 2, 1), 0), ((1, 2), None), ((1, None, 2), 0),
                                            ((1, 2, None), 0)])
def test_verdicts(spark, scores, verdict):
    rows = [("S", "GOV", "2020", f"2020{i + 1:02d}", 100, None if s is None else float(s))
            for i, s in enumerate(scores)]
    got = act.activity_verdicts(_rows(spark, rows)).collect()
    assert ([r["verdict"] for r in got] or [None]) == [verdict]
