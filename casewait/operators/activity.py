"""Monthly activity scores per state and actor type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewait.functions.labels import impact_score, integer_text
from casewait.operators.history import chart_layout, chart_payload, series_by_label

# Year floors: a report on one actor type starts in 2010, any other in 2013.
SINGLE_ACTOR_FROM = 2010
MULTI_ACTOR_FROM = 2013


def scored(activity: DataFrame) -> DataFrame:
    """Every row with its impact score; duplicates kept."""
    return activity.withColumn("score", impact_score(F.col("norm_scale"), F.col("events_count")))


def with_year(activity: DataFrame) -> DataFrame:
    """Rows whose trimmed year is an integer, with ``year`` as int and the score added."""
    return scored(activity.withColumn("year", integer_text(F.col("year"))).where(F.col("year").isNotNull()))


def filter_activity(activity: DataFrame, state: str, actors: Sequence[str] | None) -> DataFrame:
    """Rows of one state (upper-cased input) and the chosen actors, with the year floor.

    One actor: equality and year >= 2010. Several: membership and year >= 2013.
    None: every actor, year >= 2013.
    """
    actors = list(actors or [])
    rows = with_year(activity).where(F.col("action_state") == F.lit(state.upper()))
    if len(actors) == 1:
        return rows.where((F.col("actor_type") == F.lit(actors[0])) & (F.col("year") >= SINGLE_ACTOR_FROM))
    if actors:
        return rows.where(F.col("actor_type").isin(actors) & (F.col("year") >= MULTI_ACTOR_FROM))
    return rows.where(F.col("year") >= MULTI_ACTOR_FROM)


def activity_report(activity: DataFrame, state: str, actors: Sequence[str] | None) -> DataFrame:
    """Filtered rows with their score: by month ascending with actors, descending without."""
    rows = filter_activity(activity, state, actors)
    order = F.col("month_year").asc() if actors else F.col("month_year").desc()
    return rows.orderBy(order).select(
        "year", "month_year", "actor_type", "events_count", "norm_scale", "score"
    )


def activity_verdicts(activity: DataFrame) -> DataFrame:
    """Per state and actor with more than two rows: 1 if the last score >= the one before.

    Rows are ordered by month; repeats of a month are ordered by score, NULL
    lowest. A NULL score on either side gives 0. Computed with aggregations
    (count and top row per key, then the best row below the top), so a key
    with very many rows is reduced map-side rather than sorted in one task.
    """
    keys = ["action_state", "actor_type"]
    rows = with_year(activity).where(F.col("year") >= MULTI_ACTOR_FROM).select(
        *keys,
        F.struct(
            F.col("month_year").alias("m"),
            F.col("score").isNotNull().alias("has"),
            F.coalesce(F.col("score"), F.lit(0.0)).alias("s"),
        ).alias("k"),
    )
    tops = rows.groupBy(*keys).agg(F.count("*").alias("n"), F.max("k").alias("top")).where(F.col("n") > 2)
    below = rows.join(tops, keys).groupBy(*keys, "top").agg(
        F.count_if(F.col("k") == F.col("top")).alias("copies"),
        F.max(F.when(F.col("k") < F.col("top"), F.col("k"))).alias("below"),
    )
    prev = F.when(F.col("copies") >= 2, F.col("top")).otherwise(F.col("below"))
    ok = F.col("top.has") & prev["has"] & (F.col("top.s") >= prev["s"])
    return below.select(*keys, F.when(ok, 1).otherwise(0).cast("int").alias("verdict"))


def activity_chart_payloads(activity: DataFrame) -> DataFrame:
    """One chart payload per state: a score line per actor type, months as integers."""
    rows = with_year(activity).where(F.col("year") >= MULTI_ACTOR_FROM).select(
        "action_state",
        "actor_type",
        F.col("month_year").try_cast("bigint").alias("month"),
        "score",
    )
    series = series_by_label(rows, "actor_type", "month", "score", keys=("action_state",))
    layout = chart_layout("Result", "Years", "Impact score (%)")
    line = F.struct("name", "x", "y", "type")
    return series.groupBy("action_state").agg(chart_payload(F.collect_list(line), layout).alias("payload"))
