"""Approximate and model-based series queries checked against exact computations."""

from __future__ import annotations

import json
import math
from collections import defaultdict

import numpy as np

from casewait.operators import series as ser
from casewait.plans import reports
from casewait.sources.tables import read_table


def _values(spark, sf):
    rows = read_table(spark, sf, "proc_observations").collect()
    per_form = defaultdict(list)
    for r in rows:
        if r["time_val"] is not None and r["time_units"] == "Months":
            per_form[r["formKey"]].append(r["time_val"])
    return rows, per_form


def test_percentiles_within_rank_tolerance(spark, sf001):
    _rows, per_form = _values(spark, sf001)
    for r in reports.approx_form_percentiles(spark, sf001).collect():
        vals = sorted(per_form[r["formKey"]])
        n = len(vals)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_distinct_series_within_five_percent(spark, sf001):
    rows, _ = _values(spark, sf001)
    exact = defaultdict(set)
    for r in rows:
        exact[r["formKey"]].add((r["categoryKey"], r["officeKey"]))
    for r in reports.approx_distinct_series(spark, sf001).collect():
        assert abs(r["series"] - len(exact[r["formKey"]])) <= 0.05 * len(exact[r["formKey"]])


def test_forecast_matches_numpy_fit(spark, sf001):
    values = defaultdict(dict)
    obs = sorted(read_table(spark, sf001, "proc_observations").collect(), key=lambda r: int(r["id"]))
    for r in obs:
        if r["time_val"] is not None and r["time_units"] == "Months":
            values[(r["formKey"], r["categoryKey"], r["officeKey"])][r["rundate"]] = r["time_val"]
    got = reports.estimate_forecast(spark, sf001).collect()
    assert {(r["formKey"], r["categoryKey"], r["officeKey"]) for r in got} == set(values)
    for r in got:
        series = values[(r["formKey"], r["categoryKey"], r["officeKey"])]
        last = max(series)
        pts = [((d - last).days, v) for d, v in series.items()]
        weights = [2 ** (x / ser.HALF_LIFE_DAYS / 2) for x, _ in pts]  # polyfit squares them
        slope = np.polyfit([x for x, _ in pts], [y for _, y in pts], 1, w=weights)[0] if len(pts) >= 2 else 0.0
        expected = max(series[last] + ser.TREND_DAMPING * slope * r["horizon_months"] * 30, 0.0)
        assert r["last_rundate"] == last and r["n_fit"] == len(pts)
        assert math.isclose(r["forecast_val"], expected, rel_tol=1e-6, abs_tol=1e-6)


def test_forecast_beats_last_value_on_held_out_days(spark, sf001):
    from pyspark.sql import functions as F

    values = ser.series_values(read_table(spark, sf001, "proc_observations"))
    cut = F.lit("2025-05-01").cast("date")
    model = ser.forecast_model(values.where(F.col("rundate") < cut))
    held = values.where(F.col("rundate") >= cut).join(model, ser.SERIES)
    ahead = F.datediff("rundate", "last_rundate")
    errors = held.select(
        F.abs(ser.predict(held, ahead) - F.col("time_val")).alias("model"),
        F.abs(F.col("last_val") - F.col("time_val")).alias("naive"),
    ).agg(F.avg("model").alias("model"), F.avg("naive").alias("naive"), F.count("*").alias("n")).first()
    assert errors["n"] > 100
    assert errors["model"] < errors["naive"]


def test_chart_payloads_round_trip_to_series(spark, sf001):
    forms = [r["formKey"] for r in reports.form_list(spark, sf001).collect()]
    payloads = {r["formKey"]: json.loads(r["payload"]) for r in reports.export_form_charts(spark, sf001).collect()}
    assert set(payloads) == set(forms)
    for form in forms:
        data = payloads[form]["data"]
        assert [d["name"] for d in data] == sorted(d["name"] for d in data)
        series = {r["name"]: r for r in reports.form_series(spark, sf001, form).collect()}
        assert {d["name"] for d in data} == set(series)
        for d in data:
            s = series[d["name"]]
            assert d["x"] == [x.isoformat() for x in s["x"]] and d["y"] == list(s["y"]) and d["type"] == "line"
        assert payloads[form]["layout"] == {
            "title": "Result", "xaxis": {"title": "Dates", "type": "category"}, "yaxis": {"title": "Times (in months)"}}


def test_activity_payloads(spark, sf001):
    rows = reports.activity_chart_export(spark, sf001).collect()
    assert rows
    for r in rows:
        p = json.loads(r["payload"])
        assert p["layout"]["xaxis"] == {"title": "Years", "type": "category"}
        for line in p["data"]:
            assert line["x"] == sorted(line["x"]) and len(line["x"]) == len(line["y"])
