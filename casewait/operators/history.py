"""Form history: one form's stored observations as rows, groups and chart series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewait.functions.labels import id_number, series_label

HISTORY_COLUMNS = ["rundate", "catg_office_key", "time_val", "time_units"]


def filter_by_form(obs: DataFrame, form_key: str) -> DataFrame:
    """Rows of one form, matched exactly (case and spaces matter); pushed to the scan."""
    return obs.where(F.col("formKey") == F.lit(form_key))


def form_history(obs: DataFrame, form_key: str) -> DataFrame:
    """Every stored day of one form with its category-office label, value and unit.

    Message rows stay, with a NULL value. Rows are ordered by run date.
    """
    return (
        filter_by_form(obs, form_key)
        .select(
            "rundate",
            series_label(F.col("categoryKey"), F.col("officeKey")).alias("catg_office_key"),
            F.col("time_val").try_cast("double").alias("time_val"),
            "time_units",
        )
        .orderBy("rundate")
    )


def form_history_detailed(obs: DataFrame, form_key: str) -> DataFrame:
    """One form's history with the form column, by date, category and office (nulls first)."""
    return (
        filter_by_form(obs, form_key)
        .orderBy(
            F.col("rundate").asc_nulls_first(),
            F.col("categoryKey").asc_nulls_first(),
            F.col("officeKey").asc_nulls_first(),
        )
        .select(
            "rundate",
            "formKey",
            series_label(F.col("categoryKey"), F.col("officeKey")).alias("catg_office_key"),
            F.col("time_val").try_cast("double").alias("time_val"),
            "time_units",
        )
    )


def distinct_forms(obs: DataFrame) -> DataFrame:
    """Forms with any stored observation (from the facts, not the catalog)."""
    return obs.select("formKey").distinct()


def group_daily_observations(obs: DataFrame, form_key: str) -> DataFrame:
    """One row per (day, form, category, office); value and unit from the greatest id.

    Value and unit are taken together from one row (message rows included),
    so a day never mixes the value of one row with the unit of another.
    """
    keys = ["rundate", "formKey", "categoryKey", "officeKey"]
    return (
        filter_by_form(obs, form_key)
        .groupBy(*keys)
        .agg(F.max_by(F.struct("time_val", "time_units"), id_number(F.col("id"))).alias("_v"))
        .select(*keys, "_v.time_val", "_v.time_units")
        .orderBy("rundate", "categoryKey", "officeKey")
    )


def series_by_label(df: DataFrame, label: str, x: str, y: str, keys: tuple[str, ...] = ()) -> DataFrame:
    """One line per label: aligned ``x`` and ``y`` arrays in ``x`` order, ``type = 'line'``.

    Points are collected as structs, so a NULL ``y`` keeps its place and the
    arrays stay the same length. Equal ``x`` values order by ``y``, NULL first.
    A label with no rows gives no series.
    """
    points = F.sort_array(F.collect_list(F.struct(F.col(x).alias("x"), F.col(y).alias("y"))))
    return (
        df.where(F.col(label).isNotNull())
        .groupBy(*keys, label)
        .agg(points.alias("_p"))
        .select(
            *keys,
            F.col(label).alias("name"),
            F.transform("_p", lambda p: p["x"]).alias("x"),
            F.transform("_p", lambda p: p["y"]).alias("y"),
            F.lit("line").alias("type"),
        )
    )


def form_series(obs: DataFrame, form_key: str) -> DataFrame:
    """One form's history as one chart line per category-office label."""
    labelled = filter_by_form(obs, form_key).select(
        "rundate",
        series_label(F.col("categoryKey"), F.col("officeKey")).alias("label"),
        F.col("time_val").try_cast("double").alias("time_val"),
    )
    return series_by_label(labelled, "label", "rundate", "time_val")


def chart_payload(series: Column, layout: Column) -> Column:
    """JSON text of ``{"data": [...series sorted by name], "layout": {...}}``; NULLs kept."""
    return F.to_json(
        F.struct(F.sort_array(series).alias("data"), layout.alias("layout")),
        {"ignoreNullFields": "false"},
    )


def chart_layout(title: str, x_title: str, y_title: str) -> Column:
    """The fixed chart layout: a title, a categorical x axis and a titled y axis."""
    return F.struct(
        F.lit(title).alias("title"),
        F.struct(F.lit(x_title).alias("title"), F.lit("category").alias("type")).alias("xaxis"),
        F.struct(F.lit(y_title).alias("title")).alias("yaxis"),
    )


def changed_forms(before: DataFrame, after: DataFrame) -> DataFrame:
    """Forms whose rows differ: ``added`` rows are found only after, ``removed`` ones only before.

    Rows are the same if all columns are, NULL equal to NULL.
    """
    both = before.withColumn("_after", F.lit(0)).unionByName(after.withColumn("_after", F.lit(1)))
    rows = both.groupBy(*before.columns).agg(F.sum("_after").alias("now"), F.sum(1 - F.col("_after")).alias("then"))
    one_sided = rows.where("now = 0 or then = 0")
    return one_sided.groupBy("formKey").agg(F.sum("now").alias("added"), F.sum("then").alias("removed"))


def form_charts(obs: DataFrame) -> DataFrame:
    """One chart per form: ``payload`` with all its category-office series, their number and that of their ``points``."""
    labelled = obs.select(
        "formKey",
        "rundate",
        series_label(F.col("categoryKey"), F.col("officeKey")).alias("label"),
        F.col("time_val").try_cast("double").alias("time_val"),
    )
    series = series_by_label(labelled, "label", "rundate", "time_val", keys=("formKey",))
    line = F.struct(
        "name",
        F.transform("x", lambda d: F.date_format(d, "yyyy-MM-dd")).alias("x"),
        "y",
        "type",
    )
    layout = chart_layout("Result", "Dates", "Times (in months)")
    return series.groupBy("formKey").agg(
        chart_payload(F.collect_list(line), layout).alias("payload"),
        F.count("*").alias("series"),
        F.sum(F.size("x")).alias("points"),
    )


def form_chart_payloads(obs: DataFrame) -> DataFrame:
    """One chart payload per form: all its category-office series and the fixed layout."""
    return form_charts(obs).select("formKey", "payload")
