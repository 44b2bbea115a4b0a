"""Report jobs over the stored observations and activity tables.

Each job takes a Spark session and the folder holding the tables, reads what
it needs with declared schemas and returns a lazy DataFrame. Jobs that must
leave files behind (chart payloads, quarantined rows) write them under a new
folder in the session's shared folder and return what they read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewait.operators import activity as act
from casewait.operators import history as hist
from casewait.operators import series as ser
from casewait.operators import validation as val
from casewait.session import run_dir
from casewait.sources.store import query_documents
from casewait.sources.tables import read_table


def default_form(spark: SparkSession, tables_dir: str) -> str:
    """The form a history shows when none is chosen: the catalog's option ``'1'``.

    Resolved once on the driver as a single value; the history query then
    filters on a literal, which Spark pushes down to the Parquet scan.
    """
    row = read_table(spark, tables_dir, "submission_options").where(F.col("id") == "1").select("formKey").first()
    return row["formKey"] if row else ""


def _form(spark: SparkSession, tables_dir: str, form_key: str | None) -> str:
    return form_key if form_key is not None else default_form(spark, tables_dir)


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "proc_observations")


def form_history(spark: SparkSession, tables_dir: str, form_key: str | None = None) -> DataFrame:
    """One form's processing-time history: every stored day with label, value and unit."""
    return hist.form_history(_obs(spark, tables_dir), _form(spark, tables_dir, form_key))


def form_history_detailed(spark: SparkSession, tables_dir: str, form_key: str | None = None) -> DataFrame:
    """One form's history with the form column, by date, category and office."""
    return hist.form_history_detailed(_obs(spark, tables_dir), _form(spark, tables_dir, form_key))


def form_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forms with any stored observation."""
    return hist.distinct_forms(_obs(spark, tables_dir))


def daily_observation_groups(spark: SparkSession, tables_dir: str, form_key: str | None = None) -> DataFrame:
    """One form's observations collapsed to one row per day, category and office."""
    return hist.group_daily_observations(_obs(spark, tables_dir), _form(spark, tables_dir, form_key))


def form_series(spark: SparkSession, tables_dir: str, form_key: str | None = None) -> DataFrame:
    """One form's history as one chart line per category-office label."""
    return hist.form_series(_obs(spark, tables_dir), _form(spark, tables_dir, form_key))


def export_form_charts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one chart payload per form (JSON lines ``formKey, payload``) and read them back."""
    out = out_dir or run_dir(spark, "form-charts")
    hist.form_chart_payloads(_obs(spark, tables_dir)).write.json(out)
    return spark.read.schema("formKey string, payload string").json(out)


def latest_estimate_per_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current estimate of every series."""
    return ser.latest_estimate(ser.series_values(_obs(spark, tables_dir)))


def estimate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day on which a series' estimate differs from its previous stored value."""
    return ser.estimate_changes(ser.series_values(_obs(spark, tables_dir)))


def series_rolling_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing average estimate per series and day."""
    return ser.rolling_average(ser.series_values(_obs(spark, tables_dir)), 7)


def form_monthly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly minimum, maximum and mean estimate per form."""
    return ser.monthly_stats(ser.series_values(_obs(spark, tables_dir)))


def office_rank_within_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offices ranked by current estimate within each form and category."""
    return ser.office_rank(ser.series_values(_obs(spark, tables_dir)))


def series_trend_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each series' last estimate is at least its previous one."""
    return ser.trend_verdict(ser.series_values(_obs(spark, tables_dir)))


def series_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often and how far each series' estimate moves."""
    return ser.volatility(ser.series_values(_obs(spark, tables_dir)))


def series_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days missing from each series between its first and last stored day."""
    return ser.coverage_gaps(_obs(spark, tables_dir))


def unit_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per form and unit, with values and messages counted."""
    return ser.unit_mix(_obs(spark, tables_dir))


def publication_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last stored day of each form's publication date."""
    return ser.publication_updates(_obs(spark, tables_dir))


def series_trend_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares trend of each series in months per 30 days."""
    return ser.trend_slope(ser.series_values(_obs(spark, tables_dir)))


def estimate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days where a series' estimate jumps far from its prior 30 days."""
    return ser.anomalies(ser.series_values(_obs(spark, tables_dir)))


def approx_form_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile estimate per form."""
    return ser.approx_percentiles(_obs(spark, tables_dir))


def approx_distinct_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct category-office series per form."""
    return ser.approx_distinct_series(_obs(spark, tables_dir))


def estimate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of each series 1, 2 and 3 months past its latest day (last value plus damped trend)."""
    return ser.forecast(ser.series_values(_obs(spark, tables_dir)))


def forecast_backtest(spark: SparkSession, tables_dir: str, cutoff: str = "2025-03-31") -> DataFrame:
    """Forecasts made from values up to ``cutoff``, beside the values stored later.

    The mean absolute errors per form go to ``errors`` in the run folder.
    """
    judged = ser.backtest(ser.series_values(_obs(spark, tables_dir)), cutoff)
    ser.forecast_errors(judged).write.parquet(f"{run_dir(spark, 'forecast-backtest')}/errors")
    return judged


def processing_time_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly index per form over the stored and the archived history."""
    return ser.processing_time_index(_obs(spark, tables_dir).union(read_table(spark, tables_dir, "archived_observations")))


def series_publication_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between each form's publication dates and the first stored day carrying them, over all stored years."""
    return ser.publication_lag(_obs(spark, tables_dir).union(read_table(spark, tables_dir, "archived_observations")))


def service_date_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How fast each series' service request date moves forward, and how often it was set back."""
    return ser.service_date_movement(_obs(spark, tables_dir))


# The latest estimate in months of one series, and when a case filed on a given day should be done.
OUTLOOK = """
SELECT formKey, categoryKey, officeKey, CAST(:filed_on AS DATE) AS filed_on, rundate, time_val, service_request_date,
       date_add(CAST(:filed_on AS DATE), CAST(floor(time_val * 30 + 0.5D) AS INT)) AS expected_on
FROM filing_outlook_observations
WHERE formKey = :form_key AND categoryKey = :category_key AND officeKey = :office_key
  AND time_val IS NOT NULL AND time_units = 'Months'
ORDER BY rundate DESC, try_cast(id AS DECIMAL(38, 0)) DESC
LIMIT 1
"""


def filing_outlook(
    spark: SparkSession,
    tables_dir: str,
    form_key: str | None = None,
    category_key: str | None = None,
    office_key: str | None = None,
    filed_on: str = "2025-01-15",
) -> DataFrame:
    """The current estimate for one case, and the day it should be done by (months of 30 days); no row without one.

    Keys that are not given are those of the catalog's option ``'1'``. All
    parameters are bound as values, so quotes or query text in them have no
    special meaning.
    """
    first = read_table(spark, tables_dir, "submission_options").where(F.col("id") == "1").first()
    given = {"form_key": form_key, "category_key": category_key, "office_key": office_key}
    defaults = dict(zip(given, first[1:4] if first else (None,) * 3, strict=True))
    args = {k: defaults[k] if v is None else v for k, v in given.items()}
    return query_documents(spark, _obs(spark, tables_dir), "filing_outlook_observations", OUTLOOK, {**args, "filed_on": filed_on})


def observation_validation(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every violating row and broken rule; the violating rows are written to a quarantine folder."""
    checked = val.observation_rule_checks(_obs(spark, tables_dir))
    out = quarantine_dir or run_dir(spark, "observation-quarantine")
    val.quarantined_rows(checked).write.parquet(out)
    return val.rule_violations(spark.read.parquet(out))


def stale_catalog_options(spark: SparkSession, tables_dir: str, days: int = 14) -> DataFrame:
    """Catalog options with no valued observation in the table's last ``days`` days."""
    return val.stale_options(read_table(spark, tables_dir, "submission_options"), _obs(spark, tables_dir), days)


def daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored day, how many catalog options have a stored value or message, and the covered share."""
    return val.daily_coverage(read_table(spark, tables_dir, "submission_options"), _obs(spark, tables_dir))


def _activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "actor_activity")


def activity_report(
    spark: SparkSession, tables_dir: str, state: str = "aab", actors: Sequence[str] | None = ("GOV", "BUS")
) -> DataFrame:
    """Monthly activity scores for one state and a chosen set of actor types."""
    return act.activity_report(_activity(spark, tables_dir), state, actors)


def activity_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state and actor type, whether the latest score is at least the previous one."""
    return act.activity_verdicts(_activity(spark, tables_dir))


def activity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impact score of every activity row."""
    return act.scored(_activity(spark, tables_dir)).select(
        "action_state", "actor_type", "month_year", "events_count", "norm_scale", "score"
    )


def activity_chart_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one chart payload per state (JSON lines ``action_state, payload``) and read them back."""
    out = out_dir or run_dir(spark, "activity-charts")
    act.activity_chart_payloads(_activity(spark, tables_dir)).write.json(out)
    return spark.read.schema("action_state string, payload string").json(out)


# Reference SQL (DuckDB, over views named after the tables), used by the tests
# to check the jobs above on the default parameters.

_DEFAULT_FORM_SQL = "(SELECT formKey FROM submission_options WHERE id = '1')"

FORM_HISTORY_SQL = f"""
SELECT rundate, categoryKey || ' - ' || officeKey AS catg_office_key, time_val, time_units
FROM proc_observations WHERE formKey = {_DEFAULT_FORM_SQL}
ORDER BY rundate
"""

FORM_HISTORY_DETAILED_SQL = f"""
SELECT rundate, formKey, categoryKey || ' - ' || officeKey AS catg_office_key, time_val, time_units
FROM proc_observations WHERE formKey = {_DEFAULT_FORM_SQL}
ORDER BY rundate NULLS FIRST, categoryKey NULLS FIRST, officeKey NULLS FIRST
"""

FORM_LIST_SQL = "SELECT DISTINCT formKey FROM proc_observations"

DAILY_OBSERVATION_GROUPS_SQL = f"""
SELECT rundate, formKey, categoryKey, officeKey, v.time_val AS time_val, v.time_units AS time_units
FROM (
  SELECT rundate, formKey, categoryKey, officeKey,
         arg_max({{'time_val': time_val, 'time_units': time_units}}, TRY_CAST(id AS DECIMAL(38,0))) AS v
  FROM proc_observations WHERE formKey = {_DEFAULT_FORM_SQL}
  GROUP BY rundate, formKey, categoryKey, officeKey)
ORDER BY rundate, categoryKey, officeKey
"""

FORM_SERIES_SQL = f"""
SELECT name,
       list(rundate ORDER BY rundate, time_val NULLS FIRST) AS x,
       list(time_val ORDER BY rundate, time_val NULLS FIRST) AS y,
       'line' AS type
FROM (SELECT categoryKey || ' - ' || officeKey AS name, rundate, time_val
      FROM proc_observations WHERE formKey = {_DEFAULT_FORM_SQL})
WHERE name IS NOT NULL
GROUP BY name
"""

# One value per series and day: the greatest id (as an integer) wins.
SERIES_VALUES_SQL = """
series_values AS (
  SELECT formKey, categoryKey, officeKey, rundate,
         arg_max(time_val, TRY_CAST(id AS DECIMAL(38,0))) AS time_val
  FROM proc_observations
  WHERE time_val IS NOT NULL AND time_units = 'Months'
  GROUP BY formKey, categoryKey, officeKey, rundate)
"""

LATEST_ESTIMATE_PER_SERIES_SQL = f"""
WITH {SERIES_VALUES_SQL}
SELECT formKey, categoryKey, officeKey, max(rundate) AS rundate, arg_max(time_val, rundate) AS time_val
FROM series_values GROUP BY formKey, categoryKey, officeKey
"""

ESTIMATE_CHANGES_SQL = f"""
WITH {SERIES_VALUES_SQL},
lagged AS (
  SELECT *, lag(rundate) OVER w AS prev_rundate, lag(time_val) OVER w AS prev_val
  FROM series_values
  WINDOW w AS (PARTITION BY formKey, categoryKey, officeKey ORDER BY rundate))
SELECT formKey, categoryKey, officeKey, rundate, prev_rundate, prev_val, time_val, time_val - prev_val AS delta
FROM lagged WHERE prev_rundate IS NOT NULL AND time_val <> prev_val
"""

SERIES_ROLLING_AVERAGE_SQL = f"""
WITH {SERIES_VALUES_SQL}
SELECT formKey, categoryKey, officeKey, rundate,
       avg(time_val) OVER w AS avg_7d, CAST(count(time_val) OVER w AS INTEGER) AS n_points
FROM series_values
WINDOW w AS (PARTITION BY formKey, categoryKey, officeKey ORDER BY rundate
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

FORM_MONTHLY_STATS_SQL = f"""
WITH {SERIES_VALUES_SQL}
SELECT formKey, strftime(rundate, '%Y-%m') AS month, count(time_val) AS n,
       min(time_val) AS min_val, max(time_val) AS max_val, avg(time_val) AS avg_val
FROM series_values GROUP BY formKey, strftime(rundate, '%Y-%m')
"""

OFFICE_RANK_WITHIN_CATEGORY_SQL = f"""
WITH {SERIES_VALUES_SQL},
cur AS (SELECT formKey, categoryKey, officeKey, arg_max(time_val, rundate) AS time_val
        FROM series_values GROUP BY formKey, categoryKey, officeKey)
SELECT formKey, categoryKey, officeKey, time_val,
       CAST(rank() OVER (PARTITION BY formKey, categoryKey ORDER BY time_val) AS INTEGER) AS rank
FROM cur
"""

SERIES_TREND_VERDICT_SQL = f"""
WITH {SERIES_VALUES_SQL},
r AS (SELECT *, row_number() OVER w AS rn, lead(time_val) OVER w AS prev,
             count(*) OVER (PARTITION BY formKey, categoryKey, officeKey) AS n
      FROM series_values
      WINDOW w AS (PARTITION BY formKey, categoryKey, officeKey ORDER BY rundate DESC))
SELECT formKey, categoryKey, officeKey, CAST(CASE WHEN time_val >= prev THEN 1 ELSE 0 END AS INTEGER) AS verdict
FROM r WHERE rn = 1 AND n > 2
"""

SERIES_VOLATILITY_SQL = f"""
WITH {SERIES_VALUES_SQL},
lagged AS (
  SELECT *, lag(time_val) OVER (PARTITION BY formKey, categoryKey, officeKey ORDER BY rundate) AS prev
  FROM series_values),
ch AS (
  SELECT formKey, categoryKey, officeKey, count(*) AS changes, avg(abs(time_val - prev)) AS mean_abs,
         max(abs(time_val - prev)) AS max_abs
  FROM lagged WHERE prev IS NOT NULL AND time_val <> prev GROUP BY formKey, categoryKey, officeKey),
sp AS (
  SELECT formKey, categoryKey, officeKey, count(*) AS n, date_diff('day', min(rundate), max(rundate)) AS span
  FROM series_values GROUP BY formKey, categoryKey, officeKey HAVING count(*) >= 2)
SELECT sp.formKey, sp.categoryKey, sp.officeKey, sp.n, CAST(coalesce(ch.changes, 0) AS BIGINT) AS changes,
       CASE WHEN sp.span > 0 THEN coalesce(ch.changes, 0) * 30.0 / sp.span END AS changes_per_30d,
       coalesce(ch.mean_abs, 0.0) AS mean_abs_change, coalesce(ch.max_abs, 0.0) AS max_abs_change
FROM sp LEFT JOIN ch USING (formKey, categoryKey, officeKey)
"""

SERIES_COVERAGE_GAPS_SQL = """
SELECT formKey, categoryKey, officeKey, min(rundate) AS first_day, max(rundate) AS last_day,
       count(DISTINCT rundate) AS days_present,
       CAST(date_diff('day', min(rundate), max(rundate)) + 1 - count(DISTINCT rundate) AS BIGINT) AS days_missing
FROM proc_observations GROUP BY formKey, categoryKey, officeKey
"""

UNIT_MIX_REPORT_SQL = """
SELECT formKey, time_units, count(*) AS rows, count(time_val) AS with_value, count(form_result_msg) AS messages
FROM proc_observations GROUP BY formKey, time_units
"""

PUBLICATION_UPDATES_SQL = """
SELECT formKey, publication_date, min(rundate) AS first_seen, max(rundate) AS last_seen,
       count(DISTINCT {'c': categoryKey, 'o': officeKey}) AS series
FROM proc_observations WHERE publication_date IS NOT NULL
GROUP BY formKey, publication_date
"""

OBSERVATION_VALIDATION_SQL = """
SELECT id, 'id_format' AS rule FROM proc_observations
WHERE NOT coalesce(substr(id, 1, 8) = strftime(rundate, '%Y%m%d') AND regexp_full_match(substr(id, 9), '[0-9]{4,}'), false)
UNION ALL
SELECT id, 'value_and_message' FROM proc_observations
WHERE (time_val IS NOT NULL AND form_result_msg IS NOT NULL)
   OR (time_val IS NULL AND form_result_msg IS NULL AND time_units IS NULL)
UNION ALL
SELECT id, 'unit_not_months' FROM proc_observations WHERE time_units IS NOT NULL AND time_units <> 'Months'
UNION ALL
SELECT id, 'negative_value' FROM proc_observations WHERE time_val < 0
"""

SERIES_TREND_SLOPE_SQL = f"""
WITH {SERIES_VALUES_SQL},
x AS (SELECT *, CAST(date_diff('day', min(rundate) OVER (PARTITION BY formKey, categoryKey, officeKey), rundate)
                     AS DOUBLE) AS dx
      FROM series_values)
SELECT formKey, categoryKey, officeKey, count(time_val) AS n, regr_slope(time_val, dx) * 30.0 AS slope_30d
FROM x GROUP BY formKey, categoryKey, officeKey HAVING count(time_val) >= 2
"""

ESTIMATE_ANOMALIES_SQL = f"""
WITH {SERIES_VALUES_SQL},
s AS (SELECT *, count(time_val) OVER w AS n, avg(time_val) OVER w AS m, stddev_pop(time_val) OVER w AS sd
      FROM series_values
      WINDOW w AS (PARTITION BY formKey, categoryKey, officeKey ORDER BY rundate
                   RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT formKey, categoryKey, officeKey, rundate, time_val, (time_val - m) / sd AS z
FROM s WHERE n >= 7 AND sd > 0 AND abs(time_val - m) > 3 * sd
"""

STALE_CATALOG_OPTIONS_SQL = """
WITH last AS (SELECT formKey, categoryKey, officeKey, max(rundate) AS last_rundate
              FROM proc_observations WHERE time_val IS NOT NULL GROUP BY formKey, categoryKey, officeKey)
SELECT o.id, o.formKey, o.categoryKey, o.officeKey, l.last_rundate
FROM submission_options o LEFT JOIN last l
  ON o.formKey = l.formKey AND o.categoryKey = l.categoryKey AND o.officeKey = l.officeKey
WHERE l.last_rundate IS NULL
   OR l.last_rundate <= (SELECT max(rundate) FROM proc_observations) - INTERVAL 14 DAYS
"""

DAILY_COVERAGE_SQL = """
WITH j AS (
  SELECT o.id, p.rundate, p.time_val, p.form_result_msg
  FROM proc_observations p JOIN submission_options o
    ON o.formKey = p.formKey AND o.categoryKey = p.categoryKey AND o.officeKey = p.officeKey),
c AS (
  SELECT rundate, count(DISTINCT id) FILTER (WHERE time_val IS NOT NULL) AS valued,
         count(DISTINCT id) FILTER (WHERE form_result_msg IS NOT NULL) AS messages
  FROM j GROUP BY rundate),
n AS (SELECT count(*) AS options FROM submission_options)
SELECT d.rundate, n.options, coalesce(c.valued, 0) AS valued, coalesce(c.messages, 0) AS messages,
       coalesce(c.valued, 0) / n.options AS coverage
FROM (SELECT DISTINCT rundate FROM proc_observations) d CROSS JOIN n LEFT JOIN c ON c.rundate = d.rundate
"""

_ACTIVITY_ROWS_SQL = """
activity AS (
  SELECT *, CAST(trim(year) AS INTEGER) AS year_n,
         norm_scale / CAST(nullif(events_count, 0) AS DOUBLE) * 100.0 AS score
  FROM actor_activity WHERE regexp_full_match(trim(year), '[+-]?[0-9]+'))
"""

ACTIVITY_REPORT_SQL = f"""
WITH {_ACTIVITY_ROWS_SQL}
SELECT year_n AS year, month_year, actor_type, events_count, norm_scale, score
FROM activity
WHERE action_state = 'AAB' AND actor_type IN ('GOV', 'BUS') AND year_n >= 2013
ORDER BY month_year
"""

ACTIVITY_VERDICTS_SQL = f"""
WITH {_ACTIVITY_ROWS_SQL},
r AS (SELECT action_state, actor_type, score,
             row_number() OVER w AS rn, lead(score) OVER w AS prev,
             count(*) OVER (PARTITION BY action_state, actor_type) AS n
      FROM activity WHERE year_n >= 2013
      WINDOW w AS (PARTITION BY action_state, actor_type ORDER BY month_year DESC, score DESC NULLS LAST))
SELECT action_state, actor_type, CAST(CASE WHEN score >= prev THEN 1 ELSE 0 END AS INTEGER) AS verdict
FROM r WHERE rn = 1 AND n > 2
"""

ACTIVITY_SCORES_SQL = """
SELECT action_state, actor_type, month_year, events_count, norm_scale,
       norm_scale / CAST(nullif(events_count, 0) AS DOUBLE) * 100.0 AS score
FROM actor_activity
"""

FORECAST_BACKTEST_SQL = """
WITH vals AS (
  SELECT formKey, categoryKey, officeKey, rundate, arg_max(time_val, CAST(id AS HUGEINT)) AS y
  FROM proc_observations WHERE time_val IS NOT NULL AND time_units = 'Months' GROUP BY ALL),
seen AS (
  SELECT *, max(rundate) OVER s AS last_day, date_diff('day', max(rundate) OVER s, rundate) AS x
  FROM vals WHERE rundate <= DATE '2025-03-31' WINDOW s AS (PARTITION BY formKey, categoryKey, officeKey)),
sums AS (
  SELECT formKey, categoryKey, officeKey, last_day, arg_max(y, rundate) AS last_known,
         sum(w) AS sw, sum(w * x) AS sx, sum(w * y) AS sy, sum(w * x * x) AS sxx, sum(w * x * y) AS sxy, count(*) AS n
  FROM (SELECT *, pow(2.0, x / 60.0) AS w FROM seen) GROUP BY ALL)
SELECT v.formKey, v.categoryKey, v.officeKey, v.rundate, v.y AS actual, s.last_known,
       greatest(0, s.last_known + 0.5 * date_diff('day', s.last_day, v.rundate)
         * CASE WHEN n > 1 THEN (sw * sxy - sx * sy) / (sw * sxx - sx * sx) ELSE 0 END) AS forecast
FROM vals v JOIN sums s USING (formKey, categoryKey, officeKey) WHERE v.rundate > DATE '2025-03-31'
"""

SERIES_PUBLICATION_LAG_SQL = """
WITH dated AS (
  SELECT formKey, categoryKey, officeKey, rundate, try_cast(publication_date AS DATE) AS published
  FROM (SELECT * FROM proc_observations UNION ALL SELECT * FROM archived_observations)
  WHERE regexp_full_match(publication_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')),
firsts AS (
  SELECT formKey, published, categoryKey, officeKey, min(rundate) AS day FROM dated WHERE published IS NOT NULL GROUP BY ALL)
SELECT formKey, published AS publication_date, min(day) AS first_stored,
       CAST(min(date_diff('day', published, day)) AS INTEGER) AS lag_days,
       CAST(max(date_diff('day', published, day)) AS INTEGER) AS slowest_lag_days
FROM firsts GROUP BY formKey, published
"""

SERVICE_DATE_MOVEMENT_SQL = """
WITH daily AS (
  SELECT formKey, categoryKey, officeKey, rundate, arg_max(try_cast(service_request_date AS DATE), CAST(id AS HUGEINT)) AS served
  FROM proc_observations
  WHERE regexp_full_match(service_request_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(service_request_date AS DATE) IS NOT NULL
  GROUP BY ALL),
steps AS (
  SELECT *, lag(served) OVER (PARTITION BY formKey, categoryKey, officeKey ORDER BY rundate) AS prior FROM daily)
SELECT formKey, categoryKey, officeKey, min(rundate) AS first_day, max(rundate) AS last_day,
       CAST(date_diff('day', arg_min(served, rundate), arg_max(served, rundate)) AS INTEGER) AS moved_days,
       date_diff('day', arg_min(served, rundate), arg_max(served, rundate)) / date_diff('day', min(rundate), max(rundate)) AS pace,
       count(*) FILTER (WHERE served < prior) AS setbacks
FROM steps GROUP BY formKey, categoryKey, officeKey HAVING count(*) > 1
"""

FILING_OUTLOOK_SQL = """
SELECT o.formKey, o.categoryKey, o.officeKey, DATE '2025-01-15' AS filed_on, p.rundate, p.time_val, p.service_request_date,
       DATE '2025-01-15' + CAST(floor(p.time_val * 30 + 0.5) AS INTEGER) AS expected_on
FROM submission_options o JOIN proc_observations p USING (formKey, categoryKey, officeKey)
WHERE o.id = '1' AND p.time_val IS NOT NULL AND p.time_units = 'Months'
ORDER BY p.rundate DESC, CAST(p.id AS HUGEINT) DESC LIMIT 1
"""

PROCESSING_TIME_INDEX_SQL = """
WITH RECURSIVE levels AS (
  SELECT formKey, categoryKey, officeKey, CAST(date_trunc('month', rundate) AS DATE) AS month, avg(time_val) AS level
  FROM (FROM proc_observations UNION ALL FROM archived_observations)
  WHERE isfinite(time_val) AND time_units = 'Months' GROUP BY ALL),
months AS (
  SELECT l.formKey, l.month, count(b.level) AS series,
         CASE WHEN sum(b.level) > 0 THEN sum(l.level) FILTER (WHERE b.level IS NOT NULL) / sum(b.level) END AS ratio
  FROM levels l LEFT JOIN levels b ON l.formKey = b.formKey AND l.categoryKey = b.categoryKey AND l.officeKey = b.officeKey
       AND b.month = l.month - INTERVAL 1 MONTH
  GROUP BY ALL),
indexed AS (
  SELECT *, CAST(100 AS DOUBLE) AS index_value FROM months WHERE ratio IS NULL
  UNION ALL
  SELECT m.*, i.index_value * m.ratio FROM indexed i
  JOIN months m ON m.formKey = i.formKey AND m.month = i.month + INTERVAL 1 MONTH AND m.ratio IS NOT NULL)
SELECT formKey, strftime(month, '%Y-%m') AS month, series, ratio, index_value FROM indexed
"""
