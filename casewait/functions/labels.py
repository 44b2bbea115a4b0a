"""Small column expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def series_label(category: Column, office: Column) -> Column:
    """``category - office`` (the chart line name); NULL if either part is NULL."""
    return F.concat(category, F.lit(" - "), office)


def id_number(id_col: Column) -> Column:
    """An observation id read as an integer, for "greatest id wins" choices."""
    return id_col.try_cast("decimal(38,0)")


def form_code(form_label: Column) -> Column:
    """Short form code: the text before the first ``" | "`` (the whole text if absent)."""
    return F.substring_index(form_label, " | ", 1)


def first_word(label: Column) -> Column:
    """Text before the first space (the whole text if there is none)."""
    return F.substring_index(label, " ", 1)


def impact_score(norm_scale: Column, events_count: Column) -> Column:
    """(norm_scale / events_count) x 100 in true division; NULL for a zero or NULL divisor."""
    return F.try_divide(norm_scale.cast("double"), events_count.cast("double")) * F.lit(100.0)


def integer_text(text: Column) -> Column:
    """Text read as an integer after trimming; NULL unless it is an optionally signed integer."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int"))
