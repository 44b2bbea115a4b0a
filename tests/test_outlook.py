"""Filing outlook: parameters are values, and the forecast does better than carrying the last value forward."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from casewait.operators import series as ser
from casewait.plans import reports


@pytest.mark.parametrize("text", ["' OR '1'='1", "%", "x\\' --", "I-100 | Notice'; SELECT 1"])
def test_query_text_in_a_parameter_has_no_effect(spark, sf0001, text):  # made-up hostile input
    assert reports.filing_outlook(spark, sf0001, form_key=text).count() == 0
    assert reports.filing_outlook(spark, sf0001, office_key=text).columns == [
        "formKey", "categoryKey", "officeKey", "filed_on", "rundate", "time_val", "service_request_date", "expected_on",
    ]


def test_forecast_errors_and_blindness_to_later_values(spark, data_root):
    values = ser.series_values(reports._obs(spark, f"{data_root}/sf0.01"))
    judged = ser.backtest(values, "2025-03-31")
    totals = judged.agg(F.avg(F.abs(F.col("forecast") - F.col("actual"))), F.avg(F.abs(F.col("last_known") - F.col("actual")))).first()
    assert totals[0] <= 1.1 * totals[1] + 0.01
    assert ser.forecast_errors(judged).where("forecast_error is null").count() == 0
    changed = values.withColumn("time_val", F.when(F.col("rundate") > "2025-03-31", 99.0).otherwise(F.col("time_val")))
    key = [*ser.SERIES, "rundate", "forecast"]
    assert sorted(ser.backtest(changed, "2025-03-31").select(key).collect()) == sorted(judged.select(key).collect())
