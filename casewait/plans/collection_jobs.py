"""Collection jobs: landed responses and captured pages into the observations table.

The stored observations table is Parquet partitioned by ``rundate`` (writes
arrive by day) with files sorted by ``formKey`` (history reads skip row
groups). A job either works on an existing store (``store_dir``) or, for a
self-contained run, seeds a new store from the ``proc_observations`` table
first. Every run writes into its own new folder under the session's shared
folder: parsed candidates, rejects, the run summary and the upsert staging.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewait.operators import collection as col
from casewait.operators import history as hist
from casewait.operators.document_export import latest_documents, read_documents
from casewait.operators.fetching import due_requests, land_responses
from casewait.session import run_dir
from casewait.sources.store import ensure_table, merge_upsert, read_stored, upsert_partitions
from casewait.sources.tables import FORM_CHARTS, OBSERVATIONS, nullable, read_table


def observations_store(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """The partitioned observations store at ``store_dir``, seeded from the table folder if absent."""
    return ensure_table(
        spark, store_dir, OBSERVATIONS, ["rundate"], seed=read_table(spark, tables_dir, "proc_observations")
    )


def _inputs(spark: SparkSession, tables_dir: str, run_dates: Sequence[str] | None = None):
    options = read_table(spark, tables_dir, "submission_options")
    responses = read_table(spark, tables_dir, "api_responses")
    if run_dates is not None:
        days = [F.lit(d).cast("date") for d in run_dates]
        responses = responses.where(F.col("rundate").isin(days) if days else F.lit(False))
    return options, responses


def _materialise(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` in the shared folder and read it back (cuts the lineage)."""
    df.write.parquet(path)
    return spark.read.parquet(path)


def _api_rows(spark: SparkSession, tables_dir: str, run_dates: Sequence[str] | None, run: str) -> DataFrame:
    """The observations that the landed responses give; writes rejects and summary to the run folder."""
    options, responses = _inputs(spark, tables_dir, run_dates)
    cands = _materialise(spark, col.api_candidates(options, responses), f"{run}/candidates")
    reasons = _materialise(spark, col.pair_reasons(options, responses, cands), f"{run}/pair_reasons")
    col.rejects_from_reasons(reasons).write.parquet(f"{run}/rejects")
    col.summary_from_reasons(reasons).write.parquet(f"{run}/summary")
    return col.build_api_observations(col.api_winners(cands))


def _collect_api(
    spark: SparkSession, tables_dir: str, store_dir: str | None, run_dates: Sequence[str] | None, name: str
) -> DataFrame:
    run = run_dir(spark, name)
    store = store_dir or f"{run}/observations"
    produced = _api_rows(spark, tables_dir, run_dates, run)
    upsert_partitions(
        spark, store, OBSERVATIONS, produced, ["id"], "rundate", f"{run}/staging", sort_by=["formKey"],
        seed=read_table(spark, tables_dir, "proc_observations"),
    )
    return read_stored(spark, store, OBSERVATIONS)


def daily_collection(
    spark: SparkSession,
    tables_dir: str,
    store_dir: str | None = None,
    run_dates: Sequence[str] | None = None,
) -> DataFrame:
    """Turn landed API responses into observations and upsert them; returns the table after.

    ``run_dates`` limits the run to those days (the filter reaches the scan);
    by default every landed day is collected.

    Side outputs in the run folder: ``rejects`` (option, run date, reason),
    ``summary`` (per run date counts) and the ``pair_reasons`` they are
    read from. Rerunning changes nothing.
    """
    return _collect_api(spark, tables_dir, store_dir, run_dates, "daily-collection")


def replay_collection_day(
    spark: SparkSession, tables_dir: str, run_date: str = "2025-06-15", store_dir: str | None = None
) -> DataFrame:
    """Re-run the API collection for one run date; only that date's partition is rewritten.

    A store that does not exist yet is created from the stored observations first.
    """
    store_dir = store_dir or f"{run_dir(spark, 'replay-store')}/observations"
    ensure_table(spark, store_dir, OBSERVATIONS, ["rundate"], seed=read_table(spark, tables_dir, "proc_observations"))
    return _collect_api(spark, tables_dir, store_dir, [run_date], "replay-collection")


def collection_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per option and run date, why the API collection produced no usable value."""
    return col.collection_rejects(*_inputs(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, options processed, rows stored and rejects by reason."""
    return col.run_summary(*_inputs(spark, tables_dir))


def response_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response parsed on its own, with its outcome."""
    return col.response_parse_audit(read_table(spark, tables_dir, "api_responses"))


def fetch_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses by status and error per run date (each seq once)."""
    landed = col.distinct_landings(
        read_table(spark, tables_dir, "api_responses").select("seq", "option_id", "rundate", "http_status", "error")
    )
    return landed.groupBy("rundate", "http_status", "error").agg(
        F.count("*").alias("responses"), F.count_distinct("option_id").alias("options")
    )


def duplicate_fetch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Options and days fetched more than once, or with a row that landed twice."""
    landed = read_table(spark, tables_dir, "api_responses").select("seq", "option_id", "rundate", "fetched_at")
    return (
        landed.groupBy("option_id", "rundate")
        .agg(
            F.count_distinct("seq").alias("fetches"),
            F.count("*").alias("landed_rows"),
            F.min("fetched_at").alias("first_fetch"),
            F.max("fetched_at").alias("last_fetch"),
        )
        .where((F.col("fetches") > 1) | (F.col("landed_rows") > F.col("fetches")))
    )


def late_response_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, responses fetched on a later day than the day they are for."""
    landed = col.distinct_landings(
        read_table(spark, tables_dir, "api_responses").select("seq", "rundate", "fetched_at")
    )
    days = F.datediff(F.to_date("fetched_at"), F.col("rundate"))
    return (
        landed.where(days > 0)
        .groupBy("rundate")
        .agg(F.count("*").alias("late"), F.max(days).cast("int").alias("max_days_late"))
    )


def option_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog option, the share of landed fetches that gave an estimate and the top failure."""
    return col.option_fetch_health(*_inputs(spark, tables_dir))


def result_text_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every captured result page's estimate text, parsed."""
    parsed = col.result_text_parse(read_table(spark, tables_dir, "result_pages"))
    return parsed.select("seq", "option_id", "rundate", "range_text", "time_val", "time_units", "outcome")


def daily_text_collection(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Turn captured result pages into observations and upsert them; returns the table after."""
    run = run_dir(spark, "daily-text-collection")
    store = store_dir or f"{run}/observations"
    options = read_table(spark, tables_dir, "submission_options")
    pages = read_table(spark, tables_dir, "result_pages")
    parsed = _materialise(spark, col.text_winners(options, pages), f"{run}/parsed")
    col.text_rejects(parsed).write.parquet(f"{run}/rejects")
    upsert_partitions(
        spark, store, OBSERVATIONS, col.build_text_observations(parsed), ["id"], "rundate",
        f"{run}/staging", sort_by=["formKey"], seed=read_table(spark, tables_dir, "proc_observations"),
    )
    return read_stored(spark, store, OBSERVATIONS)


def combined_collection(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Collect each day from API responses, and fill options they gave no value for from result pages.

    Returns the table after the upsert. Side outputs in the run folder:
    ``rejects`` (options and days without a value from either path, with both
    reasons), ``sources`` (per run date, the rows taken from each path) and the
    ``chosen`` rows with their source. Rerunning changes nothing.
    """
    run = run_dir(spark, "combined-collection")
    store = store_dir or f"{run}/observations"
    options, responses = _inputs(spark, tables_dir)
    pages = read_table(spark, tables_dir, "result_pages")
    cands = _materialise(spark, col.api_candidates(options, responses), f"{run}/candidates")
    parsed = _materialise(spark, col.text_winners(options, pages), f"{run}/parsed")
    api = col.api_winners(cands)
    best = col.best_observations(col.build_api_observations(api), col.build_text_observations(parsed))
    chosen = _materialise(spark, best, f"{run}/chosen")
    days = col.run_dates(responses.select("rundate").union(pages.select("rundate")))
    reasons = col.pair_reasons(options, responses, cands, days)
    col.unvalued_pairs(reasons, api, parsed).write.parquet(f"{run}/rejects")
    taken = [F.count_if(F.col("source") == s).alias(s) for s in ("api", "page")]
    chosen.groupBy("rundate").agg(*taken).write.parquet(f"{run}/sources")
    upsert_partitions(
        spark, store, OBSERVATIONS, chosen.drop("source"), ["id"], "rundate", f"{run}/staging", sort_by=["formKey"],
        seed=read_table(spark, tables_dir, "proc_observations"),
    )
    return read_stored(spark, store, OBSERVATIONS)


def daily_publish(
    spark: SparkSession,
    tables_dir: str,
    run_date: str = "2025-06-15",
    store_dir: str | None = None,
    charts_dir: str | None = None,
) -> DataFrame:
    """Collect one day's API responses, store them, and republish the charts of the forms whose history changed.

    Returns one row per changed form: rows ``added`` and ``removed``, and the
    chart (``payload``, ``series``, ``points``) over the table after the run.
    The published charts are a table with a partition per form, so other
    forms' files stay untouched; the chart of a form left without rows is
    withdrawn. Charts are published before the day is stored: a run that
    breaks off in between finds the same changes when it is repeated.
    """
    run = run_dir(spark, "daily-publish")
    published = charts_dir or f"{run}/charts"
    store = store_dir or f"{run}/observations"
    stored = observations_store(spark, tables_dir, store)
    produced = _materialise(spark, _api_rows(spark, tables_dir, [run_date], run), f"{run}/produced")
    this_day = F.col("rundate") == F.lit(run_date).cast("date")
    before = stored.where(this_day)
    after = merge_upsert(before, produced, ["id"])
    changed = _materialise(spark, hist.changed_forms(before, after), f"{run}/changed")
    history = stored.where(~this_day).unionByName(after)
    charts = hist.form_charts(history.join(changed, "formKey", "left_semi"))
    charted = changed.join(charts, "formKey", "left").fillna(0, ["series", "points"])
    result = _materialise(
        spark, charted.select("formKey", "added", "removed", "series", "points", "payload"), f"{run}/result"
    )
    chart = F.sha2("formKey", 256).alias("chart")
    ensure_table(
        spark, published, FORM_CHARTS, ["chart"], seed=hist.form_chart_payloads(stored).select("formKey", "payload", chart)
    )
    upsert_partitions(
        spark, published, FORM_CHARTS, result.where("payload is not null").select("formKey", "payload", chart), ["formKey"],
        "chart", f"{run}/staging", removed=result.where("payload is null").select("formKey", chart),
    )
    upsert_partitions(spark, store, OBSERVATIONS, produced, ["id"], "rundate", f"{run}/staging", sort_by=["formKey"])
    return result


def document_store_import(spark: SparkSession, export: str, store_dir: str | None = None) -> DataFrame:
    """Import a document store's JSON export into the observations table; returns the table after.

    ``export`` holds text files with one document per line. Lines that can't
    be read go unchanged to ``quarantine`` in the run folder. Importing again
    changes nothing.
    """
    run = run_dir(spark, "document-import")
    store = store_dir or f"{run}/observations"
    lines = spark.read.option("lineSep", "\n").text(export)
    documents = _materialise(spark, read_documents(lines), f"{run}/documents")
    documents.where("not readable").select("value").write.text(f"{run}/quarantine")
    upsert_partitions(
        spark, store, nullable(OBSERVATIONS), latest_documents(documents), ["id"], "rundate", f"{run}/staging",
        sort_by=["formKey"],
    )
    return read_stored(spark, store, OBSERVATIONS)


def land_day(spark: SparkSession, tables_dir: str, run_date: str, landing: str) -> DataFrame:
    """Request every catalog option's estimate for one day and land the raw responses; returns the landed table.

    Requests that have landed before are not sent again.
    """
    day = F.array(F.lit(run_date).cast("date"))
    return land_responses(spark, due_requests(read_table(spark, tables_dir, "submission_options"), day), landing)


def api_text_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API-path and page-path estimates of the same option and day, compared."""
    options, responses = _inputs(spark, tables_dir)
    pages = read_table(spark, tables_dir, "result_pages")
    api_winning = col.api_winners(col.api_candidates(options, responses))
    return col.api_text_agreement(api_winning, col.text_winners(options, pages))


# Reference SQL (DuckDB, over views named after the tables), used by the tests
# to check the jobs above on the default parameters.

_NUMBER_TEXT_RE = r"([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def _parsed_responses_sql(where: str = "TRUE") -> str:
    """CTEs ``parsed`` (every distinct landed response with its outcome) and ``cands``."""
    return f"""
landed AS (SELECT DISTINCT ON (seq) * FROM api_responses WHERE {where}),
p1 AS (SELECT *, CASE WHEN json_valid(body) THEN body END AS j FROM landed),
p2 AS (SELECT *, json_extract(j, '$.data.processing_time.subtypes[0]') AS s FROM p1),
p3 AS (SELECT *, json_extract(s, '$.range[1]') AS r1,
              json_extract(s, '$.publication_date') AS pub, json_extract(s, '$.service_request_date') AS srd
       FROM p2),
p4 AS (SELECT *, json_extract(r1, '$.value') AS v, json_extract(r1, '$.unit') AS u,
              json_extract_string(r1, '$.unit') AS unit, json_extract_string(r1, '$.value') AS txt,
              json_type(json_extract(r1, '$.value')) AS vt
       FROM p3),
p5 AS (SELECT *,
              vt IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') AS is_num,
              coalesce(vt = 'VARCHAR', false) AS is_str,
              coalesce(unit IN ('Weeks', 'Days'), false) AS converts
       FROM p4),
p6 AS (SELECT *,
              CASE WHEN is_num THEN trunc(CAST(v AS DOUBLE))
                   WHEN is_str AND regexp_full_match(txt, '[0-9]+') THEN CAST(txt AS DOUBLE) END AS whole,
              CASE WHEN is_num THEN CAST(v AS DOUBLE)
                   WHEN is_str AND regexp_full_match(txt, '{_NUMBER_TEXT_RE}') THEN CAST(txt AS DOUBLE) END AS passed,
              coalesce(is_num OR vt = 'NULL' OR (is_str AND regexp_full_match(txt, '{_NUMBER_TEXT_RE}')), false)
                AS passes_ok
       FROM p5),
parsed AS (
  SELECT seq, option_id, rundate, fetched_at, body, v, unit,
         CASE WHEN body IS NULL THEN 'no_response'
              WHEN j IS NULL THEN 'bad_json'
              WHEN s IS NULL OR r1 IS NULL OR v IS NULL OR u IS NULL OR pub IS NULL OR srd IS NULL THEN 'no_estimate'
              WHEN converts AND whole IS NULL THEN 'bad_value'
              WHEN NOT converts AND NOT passes_ok THEN 'bad_value'
              ELSE 'ok' END AS outcome,
         CASE WHEN converts AND unit = 'Weeks' THEN whole * CAST(7 AS DOUBLE) / CAST(30 AS DOUBLE)
              WHEN converts THEN whole / CAST(30 AS DOUBLE)
              ELSE passed END AS value_any,
         CASE WHEN converts THEN 'Months' ELSE unit END AS units_any,
         json_extract_string(s, '$.publication_date') AS pub_s,
         json_extract_string(s, '$.service_request_date') AS srd_s
  FROM p6),
cands AS (
  SELECT p.*, o.formKey, o.categoryKey, o.officeKey
  FROM parsed p JOIN submission_options o ON o.id = p.option_id
  WHERE o.api_url IS NOT NULL AND p.body IS NOT NULL)
"""


def _pair_reasons_sql(where: str = "TRUE") -> str:
    return f"""
{_parsed_responses_sql(where)},
dates AS (SELECT DISTINCT rundate FROM api_responses WHERE {where}),
pairs AS (SELECT o.id AS option_id, o.api_url, d.rundate FROM submission_options o, dates d),
stats AS (
  SELECT option_id, rundate,
         arg_max(outcome, {{'f': fetched_at, 's': seq}}) FILTER (WHERE outcome IN ('ok', 'bad_value')) AS win,
         arg_max(outcome, {{'f': fetched_at, 's': seq}}) AS last
  FROM cands GROUP BY option_id, rundate),
reasons AS (
  SELECT p.option_id, p.rundate, s.win IS NOT NULL AS stored,
         CASE WHEN p.api_url IS NULL THEN 'no_url'
              WHEN s.last IS NULL THEN 'no_response'
              WHEN s.win IS NOT NULL THEN CASE WHEN s.win = 'bad_value' THEN 'bad_value' END
              ELSE s.last END AS reason
  FROM pairs p LEFT JOIN stats s ON s.option_id = p.option_id AND s.rundate = p.rundate)
"""


def _collected_table_sql(where: str = "TRUE") -> str:
    return f"""
WITH {_parsed_responses_sql(where)},
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY option_id, rundate ORDER BY fetched_at DESC, seq DESC) AS rn
    FROM cands WHERE outcome IN ('ok', 'bad_value'))
  WHERE rn = 1),
produced AS (
  SELECT strftime(rundate, '%Y%m%d') || printf('%04d', CAST(option_id AS BIGINT)) AS id,
         rundate, formKey, categoryKey, officeKey, pub_s AS publication_date, srd_s AS service_request_date,
         CASE WHEN outcome = 'ok' THEN value_any END AS time_val,
         CASE WHEN outcome = 'ok' THEN units_any END AS time_units,
         CASE WHEN outcome = 'bad_value' THEN 'Something happened' END AS form_result_msg
  FROM winners)
SELECT id, rundate, formKey, categoryKey, officeKey, publication_date, service_request_date,
       time_val, time_units, form_result_msg
FROM proc_observations o WHERE NOT EXISTS (SELECT 1 FROM produced p WHERE p.id = o.id)
UNION ALL
SELECT * FROM produced
"""


RESPONSE_PARSE_AUDIT_SQL = f"""
WITH {_parsed_responses_sql()}
SELECT seq, option_id, rundate, CAST(v AS VARCHAR) AS raw_value, unit AS raw_unit,
       CASE WHEN outcome = 'ok' THEN value_any END AS time_val,
       CASE WHEN outcome = 'ok' THEN units_any END AS time_units,
       outcome
FROM parsed
"""

COLLECTION_REJECTS_SQL = f"""
WITH {_pair_reasons_sql()}
SELECT option_id, rundate, reason AS reject_reason FROM reasons WHERE reason IS NOT NULL
"""

RUN_SUMMARY_SQL = f"""
WITH {_pair_reasons_sql()}
SELECT rundate, count(*) AS options, count(*) FILTER (WHERE stored) AS stored,
       count(*) FILTER (WHERE reason = 'bad_value') AS bad_value,
       count(*) FILTER (WHERE reason = 'no_url') AS no_url,
       count(*) FILTER (WHERE reason = 'no_response') AS no_response,
       count(*) FILTER (WHERE reason = 'bad_json') AS bad_json,
       count(*) FILTER (WHERE reason = 'no_estimate') AS no_estimate
FROM reasons GROUP BY rundate
"""

DAILY_COLLECTION_SQL = _collected_table_sql()

REPLAY_COLLECTION_DAY_SQL = _collected_table_sql("rundate = DATE '2025-06-15'")

FETCH_ERROR_SUMMARY_SQL = """
SELECT rundate, http_status, error, count(*) AS responses, count(DISTINCT option_id) AS options
FROM (SELECT DISTINCT ON (seq) * FROM api_responses)
GROUP BY rundate, http_status, error
"""

DUPLICATE_FETCH_REPORT_SQL = """
SELECT option_id, rundate, count(DISTINCT seq) AS fetches, count(*) AS landed_rows,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM api_responses GROUP BY option_id, rundate
HAVING count(DISTINCT seq) > 1 OR count(*) > count(DISTINCT seq)
"""

LATE_RESPONSE_REPORT_SQL = """
SELECT rundate, count(*) AS late, CAST(max(date_diff('day', rundate, CAST(fetched_at AS DATE))) AS INTEGER) AS max_days_late
FROM (SELECT DISTINCT ON (seq) * FROM api_responses)
WHERE CAST(fetched_at AS DATE) > rundate
GROUP BY rundate
"""

OPTION_FETCH_HEALTH_SQL = f"""
WITH {_parsed_responses_sql()},
by_outcome AS (SELECT option_id, outcome, count(*) AS n FROM parsed GROUP BY option_id, outcome),
health AS (
  SELECT option_id, sum(n) AS fetches, coalesce(sum(n) FILTER (WHERE outcome = 'ok'), 0) AS ok,
         min({{'k': -n, 'outcome': outcome, 'n': n}}) FILTER (WHERE outcome <> 'ok') AS f
  FROM by_outcome GROUP BY option_id)
SELECT h.option_id, o.formKey, o.categoryKey, o.officeKey, CAST(h.fetches AS BIGINT) AS fetches,
       CAST(h.ok AS BIGINT) AS ok, h.ok / h.fetches AS ok_share, h.f.outcome AS top_failure,
       h.f.n AS top_failure_count
FROM health h JOIN submission_options o ON o.id = h.option_id
"""
