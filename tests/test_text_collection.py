"""The page-text collection path against a plain-Python version of its rules."""

from __future__ import annotations

import re

from casewait.plans import collection_jobs
from casewait.sources.tables import read_table
from test_pages_bruteforce import _range_text

NUMBER = re.compile(r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$")


def _parse(text):
    if text is None:
        return "no_estimate", None, None, None
    flat = text.replace("\n", " ")
    tokens = flat.split(" ")
    if len(tokens) != 2 or not NUMBER.match(tokens[0]):
        return "unparsed_text", None, None, flat
    num, unit = tokens
    if unit in ("Weeks", "Days"):
        if not re.fullmatch(r"[0-9]+", num):
            return "bad_value", None, None, flat
        return "ok", int(num) * (7.0 if unit == "Weeks" else 1.0) / 30.0, "Months", None
    return "ok", float(num), unit, None


def test_daily_text_collection_matches_plain_rules(spark, sf0001, scratch):
    options = {r["id"]: r for r in read_table(spark, sf0001, "submission_options").collect()}
    stored = {r["id"]: tuple(r) for r in read_table(spark, sf0001, "proc_observations").collect()}
    latest = {}
    for p in read_table(spark, sf0001, "result_pages").collect():
        key = (p["option_id"], p["rundate"])
        if p["option_id"] in options and (key not in latest or (p["fetched_at"], p["seq"]) > latest[key][0]):
            latest[key] = ((p["fetched_at"], p["seq"]), p["html"])
    for (option_id, rundate), (_order, page) in latest.items():
        outcome, val, unit, msg = _parse(_range_text(page))
        if outcome == "no_estimate":
            continue
        o = options[option_id]
        oid = f"{rundate:%Y%m%d}{int(option_id):04d}"
        stored[oid] = (oid, rundate, o["formKey"], o["categoryKey"], o["officeKey"], None, None, val, unit, msg)
    got = {r["id"]: tuple(r) for r in collection_jobs.daily_text_collection(
        spark, sf0001, store_dir=f"{scratch}/store").collect()}
    assert got.keys() == stored.keys()
    bad = [(k, got[k], stored[k]) for k in got if got[k] != stored[k]]
    assert not bad, bad[:3]


def test_api_text_agreement_pairs_both_paths(spark, sf0001):
    rows = collection_jobs.api_text_agreement(spark, sf0001).collect()
    assert rows
    for r in rows:
        assert r["diff"] == r["api_val"] - r["text_val"]
        assert r["agree"] == (abs(r["diff"]) <= 0.05)
