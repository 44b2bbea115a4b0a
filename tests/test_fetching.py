"""Requests are sent once, land raw, and are read again without being sent."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import functions as F

from casewait.operators.collection import parsed_responses
from casewait.operators.fetching import due_requests, fetch_responses, land_responses
from casewait.sources.tables import OPTIONS, nullable

SITE = "https://estimates.example.test"
BODY = ('{"data":{"processing_time":{"subtypes":[{"publication_date":"a","service_request_date":"b",'
        '"range":[{"value":1,"unit":"Months"},{"value":3,"unit":"Months"}]}]}}}')  # made up for the test


def _options(spark):
    seen = dt.datetime(2025, 1, 1)
    rows = [(str(i), "F", "C", f"O{i}", seen, f"{SITE}/api/processingtime/F/O{i}" if i % 4 else None) for i in range(1, 13)]
    return spark.createDataFrame(rows, nullable(OPTIONS))


def _counting(folder):
    """An endpoint that leaves a file for every request, so requests of all workers count."""
    os.makedirs(folder, exist_ok=True)

    def fetch(request, headers):
        with open(os.path.join(folder, uuid.uuid4().hex), "w") as note:
            note.write(f"{request['api_url']} {headers['Referer']}")
        if request["option_id"] == "2":
            raise TimeoutError("no answer in time")
        return (500, None, "refused") if request["option_id"] == "3" else (200, BODY, None)

    return fetch


def _days(*days):
    return F.array(*[F.lit(f"2025-06-{d:02d}").cast("date") for d in days])


def test_each_request_is_sent_once(spark, scratch):
    fetch, landing = _counting(f"{scratch}/sent"), f"{scratch}/landed"
    first = land_responses(spark, due_requests(_options(spark), _days(1, 2)), landing, fetch=fetch, partitions=3)
    rows = sorted(first.collect())
    assert len(os.listdir(f"{scratch}/sent")) == len(rows) == 2 * 9
    assert sorted(first.collect()) == rows  # a second read
    # A retry with one more day asks for that day only, and numbers its rows on.
    again = sorted(land_responses(spark, due_requests(_options(spark), _days(1, 2, 3)), landing, fetch=fetch).collect())
    assert len(os.listdir(f"{scratch}/sent")) == len(again) == 3 * 9
    assert set(rows) < set(again) and len({r["seq"] for r in again}) == len(again)
    assert all(r["fetched_at"] is not None for r in again)
    sent = [open(f"{scratch}/sent/{name}").read().split() for name in os.listdir(f"{scratch}/sent")]
    assert {referer for _, referer in sent} == {f"{SITE}/"}


def test_failed_requests_land_and_answers_stay_as_they_are(spark, scratch):
    requests = due_requests(_options(spark), _days(1))
    landed = land_responses(spark, requests, f"{scratch}/landed", fetch=_counting(f"{scratch}/sent"))
    rows = {r["option_id"]: (r["http_status"], r["body"], r["error"]) for r in landed.collect()}
    assert rows["2"] == (None, None, "no answer in time") and rows["3"] == (500, None, "refused")
    assert rows["1"] == (200, BODY, None) and "4" not in rows
    parsed = {r["option_id"]: r["time_val"] for r in parsed_responses(landed).collect()}
    assert parsed["1"] == 3.0 and parsed["2"] is None


def test_own_headers_are_sent(spark):
    def fetch(request, headers):
        return 200, headers["Referer"] + headers["X-Made-Up"], None

    headers = {"Referer": "https://other.example.test/", "X-Made-Up": "1"}
    found = fetch_responses(due_requests(_options(spark), _days(1)), fetch, headers).select("body").distinct().collect()
    assert [r["body"] for r in found] == ["https://other.example.test/1"]
