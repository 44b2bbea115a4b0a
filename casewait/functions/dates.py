"""Date formats the tracker reads and writes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date(d: Column) -> Column:
    """``yyyy-MM-dd``: how run dates are written in documents and charts."""
    return F.date_format(d, "yyyy-MM-dd")


def exact_date(text: Column) -> Column:
    """Date from text that is exactly a valid date written ``yyyy-MM-dd``; NULL otherwise."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))


def compact_date(d: Column) -> Column:
    """``yyyyMMdd``: the run-date prefix of observation ids."""
    return F.date_format(d, "yyyyMMdd")


def c_locale_datetime(ts: Column) -> Column:
    """C-locale ``%c`` text, e.g. ``Thu Jan  9 00:43:21 2025`` (day padded with a space)."""
    return F.concat(
        F.date_format(ts, "EEE MMM "),
        F.lpad(F.dayofmonth(ts).cast("string"), 2, " "),
        F.date_format(ts, " HH:mm:ss yyyy"),
    )


# English month, day padded with a space to two places, time and year, after any three-letter weekday.
C_LOCALE = r"^[A-Za-z]{3} ([A-Z][a-z]{2}) ([ 0-9][0-9]) ([0-9]{2}:[0-9]{2}:[0-9]{2} [0-9]{4})\z"


def parse_c_locale_datetime(text: Column) -> Column:
    """Timestamp from C-locale ``%c`` text; NULL when it is no valid date and time in that form.

    The weekday carries no information and may be wrong.
    """
    parts = [F.regexp_extract(text, C_LOCALE, i) for i in (1, 2, 3)]
    plain = F.concat_ws(" ", parts[0], F.trim(parts[1]), parts[2])
    parsed = F.try_to_timestamp(plain, F.lit("MMM d HH:mm:ss yyyy"))
    return F.when(text.rlike(C_LOCALE), parsed).cast("timestamp_ntz")
