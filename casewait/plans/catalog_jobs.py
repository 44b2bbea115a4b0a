"""Catalog jobs: rebuild the option catalog from captured pages and keep its URLs current.

The stored catalog is a small keyed table (id). A job works on an existing
catalog store (``store_dir``) or seeds a new one from ``submission_options``
inside its own run folder under the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewait.operators import catalog as cat
from casewait.session import run_dir
from casewait.sources.store import ensure_table, merge_upsert, rewrite_table
from casewait.sources.tables import OBSERVATION_COLUMNS, OBSERVATIONS, OPTIONS, ROLLED_OPTIONS, nullable, read_table


def _catalog_store(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    return ensure_table(spark, store_dir, OPTIONS, seed=read_table(spark, tables_dir, "submission_options"))


def dropdown_option_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed entry of every captured dropdown page, with its position and text."""
    return cat.dropdown_entries(read_table(spark, tables_dir, "dropdown_pages"))


def refresh_catalog(
    spark: SparkSession,
    tables_dir: str,
    gathered_at: str = "2025-12-20 02:00:00",
    store_dir: str | None = None,
) -> DataFrame:
    """Rebuild the catalog from the latest captured pages and upsert it by id.

    Each crawled id replaces its stored row whole (so a stored URL is lost,
    as in a fresh crawl); stored ids the crawl does not reach stay. Rerunning
    gives the same table.
    """
    run = run_dir(spark, "refresh-catalog")
    store = store_dir or f"{run}/catalog"
    stored = _catalog_store(spark, tables_dir, store)
    crawled = cat.crawl_catalog(read_table(spark, tables_dir, "dropdown_pages"), F.lit(gathered_at))
    return rewrite_table(spark, store, OPTIONS, merge_upsert(stored, crawled, ["id"]), f"{run}/staging")


def catalog_rollover(
    spark: SparkSession,
    tables_dir: str,
    gathered_at: str = "2025-12-20 02:00:00",
    store_dir: str | None = None,
) -> DataFrame:
    """Replace the stored catalog by the latest crawl, keeping the estimate URLs already known.

    ``old_id`` is the id a path had before. Stored rows whose path the crawl no
    longer has go to ``retired`` in the run folder. Running again keeps every
    id and URL.
    """
    run = run_dir(spark, "catalog-rollover")
    store = store_dir or f"{run}/catalog"
    seed = read_table(spark, tables_dir, "submission_options").withColumn("old_id", F.lit(None).cast("string"))
    stored = ensure_table(spark, store, ROLLED_OPTIONS, seed=seed)
    crawled = cat.crawl_catalog(read_table(spark, tables_dir, "dropdown_pages"), F.lit(gathered_at))
    retired = stored.join(crawled, cat.TRIPLE, "left_anti")
    retired.select([f.name for f in OPTIONS.fields]).write.parquet(f"{run}/retired")
    return rewrite_table(spark, store, ROLLED_OPTIONS, cat.roll_over(crawled, stored), f"{run}/staging")


def observation_rekey(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Give the stored observations the option numbers of the latest crawl; returns the table after.

    Replays then overwrite the right rows. Rows of paths that the crawl doesn't
    have, and all but one of the rows that share a path and day, go unchanged
    to ``archive`` in the run folder. Running again changes nothing.
    """
    run = run_dir(spark, "observation-rekey")
    store = store_dir or f"{run}/observations"
    seed = read_table(spark, tables_dir, "proc_observations")
    stored = ensure_table(spark, store, nullable(OBSERVATIONS), ["rundate"], seed=seed)
    crawled = cat.crawl_catalog(read_table(spark, tables_dir, "dropdown_pages"), F.lit(None))
    cat.rekeyed_observations(stored, crawled).write.parquet(f"{run}/rekeyed")
    rekeyed = spark.read.parquet(f"{run}/rekeyed")
    rekeyed.where("new_id is null").select(OBSERVATION_COLUMNS).write.parquet(f"{run}/archive")
    kept = rekeyed.where("new_id is not null").withColumn("id", F.col("new_id"))
    return rewrite_table(spark, store, nullable(OBSERVATIONS), kept, f"{run}/staging", ["rundate"], ["formKey"])


def catalog_url_refresh(
    spark: SparkSession,
    tables_dir: str,
    gathered_at: str = "2025-12-21 00:00:00",
    store_dir: str | None = None,
) -> DataFrame:
    """Attach each option's latest captured estimate URL to the stored catalog (upsert)."""
    run = run_dir(spark, "catalog-url-refresh")
    store = store_dir or f"{run}/catalog"
    stored = _catalog_store(spark, tables_dir, store)
    latest = cat.latest_api_request(read_table(spark, tables_dir, "request_log"))
    updated = cat.attach_api_url(stored, latest, F.lit(gathered_at))
    return rewrite_table(spark, store, OPTIONS, updated, f"{run}/staging")


def estimate_url_completion(
    spark: SparkSession,
    tables_dir: str,
    gathered_at: str = "2025-12-21 00:00:00",
    store_dir: str | None = None,
) -> DataFrame:
    """Give stored options without an estimate URL the one that other options of their office imply.

    Returns the whole catalog after the upsert; ``derived`` marks the rows
    completed by this run, which also stand in ``completed`` in the run
    folder. Running again changes nothing.
    """
    run = run_dir(spark, "estimate-url-completion")
    store = store_dir or f"{run}/catalog"
    stored = _catalog_store(spark, tables_dir, store)
    patterns = cat.url_patterns(stored, read_table(spark, tables_dir, "request_log"))
    cat.completed_urls(stored, patterns, F.lit(gathered_at)).write.parquet(f"{run}/completed")
    completed = spark.read.schema(nullable(OPTIONS)).parquet(f"{run}/completed")
    after = rewrite_table(spark, store, OPTIONS, merge_upsert(stored, completed, ["id"]), f"{run}/staging")
    marks = completed.select("id", F.lit(True).alias("derived")).distinct()
    return after.join(marks, "id", "left").fillna(False, ["derived"])


def recrawl_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropdowns to crawl again before the stored catalog is replaced."""
    return cat.recrawl_worklist(
        read_table(spark, tables_dir, "dropdown_pages"), read_table(spark, tables_dir, "submission_options")
    )


def latest_api_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent answered estimate request captured for each option."""
    return cat.latest_api_request(read_table(spark, tables_dir, "request_log"))


def option_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the stored catalog at each level."""
    return cat.option_counts(read_table(spark, tables_dir, "submission_options"))


def form_code_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short form code to one full form label from the latest captured form list."""
    return cat.form_code_index(read_table(spark, tables_dir, "dropdown_pages"))


def office_key_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Office first word to one office label within each form and category."""
    return cat.office_key_index(read_table(spark, tables_dir, "dropdown_pages"))


def resolve_request_form_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short form codes seen in captured estimate URLs, resolved to full form labels."""
    codes = cat.request_form_codes(read_table(spark, tables_dir, "request_log"))
    return cat.resolve_form_codes(codes, cat.form_code_index(read_table(spark, tables_dir, "dropdown_pages")))


def catalog_diff(spark: SparkSession, tables_dir: str, gathered_at: str = "2025-12-20 02:00:00") -> DataFrame:
    """Option paths the latest crawl added, removed or kept relative to the stored catalog."""
    crawled = cat.crawl_catalog(read_table(spark, tables_dir, "dropdown_pages"), F.lit(gathered_at))
    return cat.catalog_diff(read_table(spark, tables_dir, "submission_options"), crawled)


# Reference SQL (DuckDB, over views named after the tables), used by the tests
# to check the jobs above on the default parameters.

OPTION_COUNTS_SQL = """
SELECT 'forms' AS level, CAST(NULL AS VARCHAR) AS formKey, CAST(NULL AS VARCHAR) AS categoryKey,
       count(DISTINCT formKey) AS n FROM submission_options
UNION ALL
SELECT 'categories', formKey, NULL, count(DISTINCT categoryKey) FROM submission_options GROUP BY formKey
UNION ALL
SELECT 'offices', formKey, categoryKey, count(DISTINCT officeKey) FROM submission_options GROUP BY formKey, categoryKey
UNION ALL
SELECT 'options', NULL, NULL, count(*) FROM submission_options
"""

_LATEST_REQUEST_SQL = """
latest AS (
  SELECT option_id, url, ts, seq FROM (
    SELECT *, row_number() OVER (PARTITION BY option_id ORDER BY ts DESC, seq DESC) AS rn
    FROM request_log WHERE contains(url, '/api/processingtime/') AND body IS NOT NULL)
  WHERE rn = 1)
"""

LATEST_API_REQUEST_SQL = f"WITH {_LATEST_REQUEST_SQL} SELECT * FROM latest"

CATALOG_URL_REFRESH_SQL = f"""
WITH {_LATEST_REQUEST_SQL}
SELECT o.id, o.formKey, o.categoryKey, o.officeKey,
       CASE WHEN l.url IS NOT NULL THEN TIMESTAMP '2025-12-21 00:00:00' ELSE o.gather_date END AS gather_date,
       coalesce(l.url, o.api_url) AS api_url
FROM submission_options o LEFT JOIN latest l ON l.option_id = o.id
"""

ESTIMATE_URL_COMPLETION_SQL = r"""
WITH urls AS (
  SELECT id, api_url AS url FROM submission_options WHERE api_url IS NOT NULL
  UNION ALL SELECT option_id, url FROM request_log WHERE body IS NOT NULL),
parts AS (
  SELECT id, regexp_extract(url, '^(.*/api/processingtime/)[^/]+(/[^/]+)$', ['head', 'tail']) AS p FROM urls
  WHERE regexp_matches(url, '/api/processingtime/[^/]+/[^/]+$')),
counted AS (
  SELECT o.officeKey, p.head AS head, p.tail AS tail, count(DISTINCT o.id) AS n
  FROM parts JOIN submission_options o USING (id) GROUP BY ALL),
patterns AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY officeKey ORDER BY n DESC, head || tail) AS place FROM counted)
  WHERE place = 1)
SELECT o.id, o.formKey, o.categoryKey, o.officeKey,
       CASE WHEN o.api_url IS NULL AND p.head IS NOT NULL THEN TIMESTAMP '2025-12-21 00:00:00' ELSE o.gather_date END AS gather_date,
       coalesce(o.api_url, p.head || split_part(o.formKey, ' | ', 1) || p.tail) AS api_url,
       o.api_url IS NULL AND p.head IS NOT NULL AS derived
FROM submission_options o LEFT JOIN patterns p USING (officeKey)
"""
