"""Rule checks on the stored fact table and catalog freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewait.functions.estimates import MONTHS
from casewait.operators.series import SERIES


def observation_rule_checks(obs: DataFrame) -> DataFrame:
    """Every stored row with an array ``broken`` of the rules it breaks (empty when none).

    Rules:
      id_format          the id is not yyyyMMdd of its run date followed by >= 4 digits
      value_and_message  a value together with a message, or neither while the unit is NULL too
      unit_not_months    a unit other than Months
      negative_value     a negative value
    """
    day = F.date_format("rundate", "yyyyMMdd")
    id_ok = (
        F.col("id").isNotNull()
        & F.col("rundate").isNotNull()
        & (F.substring("id", 1, 8) == day)
        & F.expr("substring(id, 9)").rlike(r"^[0-9]{4,}\z")
    )
    has_val = F.col("time_val").isNotNull()
    has_msg = F.col("form_result_msg").isNotNull()
    rules = [
        ("id_format", ~id_ok),
        ("value_and_message", (has_val & has_msg) | (~has_val & ~has_msg & F.col("time_units").isNull())),
        ("unit_not_months", F.col("time_units").isNotNull() & (F.col("time_units") != F.lit(MONTHS))),
        ("negative_value", F.coalesce(F.col("time_val") < 0, F.lit(False))),
    ]
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]),
        lambda r: r.isNotNull(),
    )
    return obs.withColumn("broken", broken)


def rule_violations(checked: DataFrame) -> DataFrame:
    """One row per violating row and broken rule: ``id, rule``."""
    return checked.select("id", F.explode("broken").alias("rule"))


def quarantined_rows(checked: DataFrame) -> DataFrame:
    """The violating rows themselves, whole, with the list of rules they break."""
    return checked.where(F.size("broken") > 0)


def stale_options(options: DataFrame, obs: DataFrame, days: int = 14) -> DataFrame:
    """Catalog options with no valued observation in the last ``days`` days of the table.

    The table's last day is a scalar subquery, so it is computed once and
    never joined. ``last_rundate`` is the option's latest valued day, NULL if none.
    """
    newest = obs.select(F.max("rundate")).scalar()
    last = (
        obs.where(F.col("time_val").isNotNull())
        .groupBy(*SERIES)
        .agg(F.max("rundate").alias("last_rundate"))
    )
    return (
        options.select("id", *SERIES)
        .join(last, SERIES, "left")
        .where(F.col("last_rundate").isNull() | (F.col("last_rundate") <= F.date_sub(newest, days)))
        .select("id", *SERIES, "last_rundate")
    )


def daily_coverage(options: DataFrame, obs: DataFrame) -> DataFrame:
    """Per stored day: catalog size, options with a stored value or a message, and the covered share.

    Observations match catalog options on the exact (form, category, office)
    triple. The catalog size is a scalar subquery; the per-day counts are
    distinct-count aggregations, so no option x day grid is built.
    """
    size = options.select(F.count("*")).scalar()
    matched = obs.select(*SERIES, "rundate", "time_val", "form_result_msg").join(
        options.select("id", *SERIES), SERIES
    )
    counts = matched.groupBy("rundate").agg(
        F.count_distinct(F.when(F.col("time_val").isNotNull(), F.col("id"))).alias("valued"),
        F.count_distinct(F.when(F.col("form_result_msg").isNotNull(), F.col("id"))).alias("messages"),
    )
    days = obs.select("rundate").distinct()
    return days.join(counts, "rundate", "left").select(
        "rundate",
        size.alias("options"),
        F.coalesce(F.col("valued"), F.lit(0)).alias("valued"),
        F.coalesce(F.col("messages"), F.lit(0)).alias("messages"),
        (F.coalesce(F.col("valued"), F.lit(0)) / size).alias("coverage"),
    )
