"""Unit normalisation, response parsing and page-text parsing on hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from casewait.functions import estimates as est


def _body(value=..., unit="Months", pub="2025-01-01", srd="2024-01-01", second=True):
    """A made-up response body shaped like the estimate endpoint's."""
    sub = {"range": [{"value": 999, "unit": "Months"}]}
    if second:
        r1 = {}
        if value is not ...:
            r1["value"] = value
        if unit is not ...:
            r1["unit"] = unit
        sub["range"].append(r1)
    if pub is not ...:
        sub["publication_date"] = pub
    if srd is not ...:
        sub["service_request_date"] = srd
    return json.dumps({"data": {"processing_time": {"subtypes": [sub]}}})


API_CASES = [
    (_body(7.5, "Months"), "ok", 7.5, "Months"),
    (_body(3, "Weeks"), "ok", 3 * 7.0 / 30.0, "Months"),
    (_body("3", "Weeks"), "ok", 3 * 7.0 / 30.0, "Months"),
    (_body(2.9, "Weeks"), "ok", 2 * 7.0 / 30.0, "Months"),
    (_body(45, "Days"), "ok", 1.5, "Months"),
    (_body(2, "Years"), "ok", 2.0, "Years"),
    (_body(2, "weeks"), "ok", 2.0, "weeks"),
    (_body(None, "Months"), "ok", None, "Months"),
    (_body("4.5", "Months"), "ok", 4.5, "Months"),
    (_body("2.5", "Weeks"), "bad_value", None, None),
    (_body(None, "Weeks"), "bad_value", None, None),
    (_body("N/A", "Months"), "bad_value", None, None),
    (_body("", "Months"), "bad_value", None, None),
    (_body(second=False), "no_estimate", None, None),
    (_body(7.5, "Months", pub=...), "no_estimate", None, None),
    (_body(7.5, "Months", srd=...), "no_estimate", None, None),
    (_body(7.5, unit=...), "no_estimate", None, None),
    (_body(value=..., unit="Months"), "no_estimate", None, None),
    (json.dumps({"data": {"processing_time": {"subtypes": []}}}), "no_estimate", None, None),
    ('{"data": {"processing_time": {"subtypes": [{"range": [', "bad_json", None, None),
    ("<html><body>Service Unavailable</body></html>", "bad_json", None, None),
    ("", "bad_json", None, None),
    (None, "no_response", None, None),
]


def test_api_estimate_rules(spark):
    rows = [(i, b) for i, (b, *_rest) in enumerate(API_CASES)]
    df = spark.createDataFrame(rows, "i int, body string")
    got = {r["i"]: r for r in est.with_api_estimate(df, "body", keep_raw=True).collect()}
    for i, (_body_text, outcome, value, unit) in enumerate(API_CASES):
        r = got[i]
        assert r["outcome"] == outcome, (i, r)
        if value is None:
            assert r["time_val"] is None, (i, r)
        else:
            assert r["time_val"] == pytest.approx(value, rel=1e-12), (i, r)
        assert r["time_units"] == unit, (i, r)


def test_api_estimate_keeps_dates_on_bad_value(spark):
    df = spark.createDataFrame([(_body("2.5", "Weeks"),)], "body string")
    r = est.with_api_estimate(df).collect()[0]
    assert (r["outcome"], r["publication_date"], r["service_request_date"]) == ("bad_value", "2025-01-01", "2024-01-01")


def test_raw_value_is_json_text(spark):
    df = spark.createDataFrame([(_body(18.0, "Days"),), (_body("2.5", "Weeks"),), (_body(None),)], "body string")
    raws = [r["raw_value"] for r in est.with_api_estimate(df, keep_raw=True).collect()]
    assert raws == ["18.0", '"2.5"', "null"]


TEXT_CASES = [
    ("7.5\nMonths", "ok", 7.5, "Months"),
    (".5 Months", "ok", 0.5, "Months"),
    ("5. Months", "ok", 5.0, "Months"),
    ("6 Weeks", "ok", 6 * 7.0 / 30.0, "Months"),
    ("45 Days", "ok", 1.5, "Months"),
    ("7 ", "ok", 7.0, ""),
    ("2.5 Weeks", "bad_value", None, None),
    ("7  Months", "unparsed_text", None, None),
    ("-1 Days", "unparsed_text", None, None),
    ("1.2.3 Months", "unparsed_text", None, None),
    ("1e3 Days", "unparsed_text", None, None),
    ("", "unparsed_text", None, None),
    (". Months", "unparsed_text", None, None),
    ("Processing times are not available.", "unparsed_text", None, None),
    ("٣ Months", "unparsed_text", None, None),
    ("7.5 Months", "unparsed_text", None, None),
    (None, "no_estimate", None, None),
]


def test_text_estimate_rules(spark):
    df = spark.createDataFrame([(i, t) for i, (t, *_r) in enumerate(TEXT_CASES)], "i int, range_text string")
    got = {r["i"]: r for r in est.with_text_estimate(df).collect()}
    for i, (text, outcome, value, unit) in enumerate(TEXT_CASES):
        r = got[i]
        assert r["outcome"] == outcome, (text, r)
        assert r["time_units"] == unit, (text, r)
        if value is None:
            assert r["time_val"] is None
        else:
            assert r["time_val"] == pytest.approx(value, rel=1e-12)
        if outcome in ("unparsed_text", "bad_value"):
            assert r["message"] == text.replace("\n", " ")
        else:
            assert r["message"] is None


def test_observation_id(spark):
    df = spark.createDataFrame(
        [(dt.date(2022, 12, 25), "14"), (dt.date(2022, 12, 25), "12345"), (dt.date(2022, 12, 25), "x")],
        "d date, o string",
    )
    ids = [r[0] for r in df.select(est.observation_id(F.col("d"), F.col("o"))).collect()]
    assert ids == ["202212250014", "2022122512345", None]
