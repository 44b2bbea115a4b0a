"""Cases against the history of their office: what was estimated at filing, and when inquiries opened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewait.functions.dates import exact_date
from casewait.functions.labels import id_number
from casewait.operators.series import SERIES


def inquiry_dates(cases: DataFrame, history: DataFrame) -> DataFrame:
    """Every case with its estimate at filing and the first day on which its office took inquiries about it.

    ``cases`` has the three series keys and ``filed_on``. ``filed_estimate`` is
    the series' latest value in months on or before that day. ``inquiry_from``
    is the first stored day, not before filing, whose service request date is
    later than ``filed_on``; the office may set that date back afterwards.
    Either is NULL without such a row.

    A row stored on day ``r`` with service request date ``s`` answers the cases
    filed up to ``min(r, s - 1)``. So both columns are running values along one
    line of days per series, and cases take part only as their different
    filing days: the window's input is bounded by the calendar, however many
    cases a series has.
    """
    served = exact_date(F.col("service_request_date"))
    valued = F.col("time_val").isNotNull() & (F.col("time_units") == "Months")
    rank = F.struct(id_number(F.col("id")), "time_val")
    estimates = history.where(valued).groupBy(*SERIES, F.col("rundate").alias("day")).agg(
        F.max_by("time_val", rank).alias("estimate")
    )
    answered = F.least("rundate", F.date_sub(served, 1))
    inquiries = history.where(served.isNotNull()).groupBy(*SERIES, answered.alias("day")).agg(
        F.min("rundate").alias("inquiry")
    )
    filed = cases.select(*SERIES, F.col("filed_on").alias("day"), F.lit(True).alias("filed")).distinct()
    line = filed.unionByName(estimates, allowMissingColumns=True).unionByName(inquiries, allowMissingColumns=True)
    by_day = Window.partitionBy(*SERIES).orderBy("day")
    until = by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    since = by_day.rangeBetween(Window.currentRow, Window.unboundedFollowing)
    found = line.select(
        *SERIES,
        F.col("day").alias("filed_on"),
        "filed",
        F.last("estimate", ignorenulls=True).over(until).alias("filed_estimate"),
        F.min("inquiry").over(since).alias("inquiry_from"),
    )
    return cases.join(found.where("filed").drop("filed"), [*SERIES, "filed_on"], "left")
