"""Daily collection: from landed responses and captured pages to stored observations.

The API path (``build_api_observations``) and the page path
(``build_text_observations``) produce rows of the observations table under
the same replay-safe id (run date + option id), so either path, or a rerun,
replaces rows instead of adding them. Rows that cannot be stored are kept
as rejects with a reason; rows with an unusable value are stored with a
message *and* listed as rejects.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewait.functions import estimates as est
from casewait.functions.html import range_text
from casewait.sources.store import latest_per_key

PAIR = ["option_id", "rundate"]
# Why a pair has no value although its estimate was read, or no page.
NO_VALUE = "no_value"
NO_PAGE = "no_page"
REJECT_REASONS = [est.BAD_VALUE, est.NO_URL, est.NO_RESPONSE, est.BAD_JSON, est.NO_ESTIMATE]


def project_options(options: DataFrame) -> DataFrame:
    """The work list: ``id, formKey, categoryKey, officeKey, api_url``."""
    return options.select("id", "formKey", "categoryKey", "officeKey", "api_url")


def distinct_landings(responses: DataFrame) -> DataFrame:
    """Responses with each ``seq`` once.

    A row that landed twice is an identical copy, so a plain ``distinct``
    over the (already narrow) columns removes it; it plans as a hash
    aggregate with map-side combining.
    """
    return responses.distinct()


def parsed_responses(responses: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Every distinct landed response with its parse outcome and normalised estimate.

    The body is parsed where it is read (a narrow, map-side step) and dropped
    before any shuffle, so deduplicating by ``seq`` moves only small rows.
    """
    parsed = est.with_api_estimate(responses, "body", keep_raw=keep_raw)
    parsed = parsed.withColumn("has_body", F.col("body").isNotNull()).drop("body")
    return distinct_landings(parsed)


def api_candidates(options: DataFrame, responses: DataFrame) -> DataFrame:
    """Parsed responses with a body for catalog options that have an estimate URL.

    Unknown option ids drop out in the inner join. The catalog is the small
    side; Spark broadcasts it when its measured size is under the broadcast
    threshold and shuffles both sides otherwise (AQE splits a hot option). A
    response that landed twice stays twice: candidates only compete for being
    the latest, which a copy doesn't change.
    """
    polled = project_options(options).where(F.col("api_url").isNotNull())
    bodies = responses.where(F.col("body").isNotNull())
    return est.with_api_estimate(bodies, "body").drop("body").join(
        polled.withColumnRenamed("id", "option_id"), "option_id", "inner"
    )


def usable(outcome: Column) -> Column:
    """Outcomes that produce a stored row (a value, or a message for a bad value)."""
    return outcome.isin(est.OK, est.BAD_VALUE)


def api_winners(candidates: DataFrame) -> DataFrame:
    """Per (option, run date): the usable response with the greatest (fetched_at, seq).

    The usability test sits inside the aggregate (unusable rows contribute
    NULL) rather than in a filter before it: a filter on the parse outcome
    would be pushed below the parse and re-evaluate it per condition.
    """
    rest = [c for c in candidates.columns if c not in PAIR]
    ranked = F.struct(
        F.col("fetched_at").alias("_f"), F.col("seq").alias("_q"), F.struct(*rest).alias("_row")
    )
    best = F.max(F.when(usable(F.col("outcome")), ranked)).alias("_w")
    return (
        candidates.groupBy(*PAIR)
        .agg(best)
        .where(F.col("_w").isNotNull())
        .select(*PAIR, "_w._row.*")
        .select(*candidates.columns)
    )


def build_api_observations(winners: DataFrame) -> DataFrame:
    """One observations row per winning response; a bad value becomes a message row."""
    bad = F.col("outcome") == F.lit(est.BAD_VALUE)
    return winners.select(
        est.observation_id(F.col("rundate"), F.col("option_id")).alias("id"),
        "rundate",
        "formKey",
        "categoryKey",
        "officeKey",
        "publication_date",
        "service_request_date",
        F.when(~bad, F.col("time_val")).alias("time_val"),
        F.when(~bad, F.col("time_units")).alias("time_units"),
        F.when(bad, F.lit(est.API_FAILURE_MESSAGE)).alias("form_result_msg"),
    )


def run_dates(responses: DataFrame) -> Column:
    """The distinct run dates of the landed responses, as one sorted array.

    A scalar subquery: it is computed once and shipped as a value, bounded by
    the number of days collected (at most 366 per year).
    """
    return responses.select(F.array_sort(F.collect_set("rundate"))).scalar()


def option_days(options: DataFrame, days: Column) -> DataFrame:
    """Every catalog option on every day of an array of dates: ``option_id, api_url, rundate``.

    The catalog may be a single small file, so its options are dealt out to
    tasks before they are multiplied by the days.
    """
    tasks = int(options.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return options.select(F.col("id").alias("option_id"), "api_url").repartition(tasks, "option_id").select(
        "option_id", "api_url", F.explode(days).alias("rundate")
    )


def pair_reasons(
    options: DataFrame, responses: DataFrame, cands: DataFrame | None = None, days: Column | None = None
) -> DataFrame:
    """Every (catalog option, run date) pair with its outcome.

    ``reason`` is NULL for a pair that stores a value, else one of no_url,
    no_response, bad_json, no_estimate or bad_value; ``stored`` tells whether
    the pair writes a row (bad_value rows are stored as messages). ``cands``
    may be passed when the parsed candidates were already materialised, and
    ``days`` (an array) when other days than those of the responses count.

    The pairs are what a run is accountable for: each catalog option on each
    run day. They grow with the catalog times the days collected, not with
    the landed responses, and are built by exploding the (scalar) list of run
    days on each option row, with no join. The responses are reduced to one
    row per pair by aggregation before they meet the grid.
    """
    pairs = option_days(options, run_dates(responses) if days is None else days)
    if cands is None:
        cands = api_candidates(options, responses)
    latest = F.struct("fetched_at", "seq", "outcome")
    stats = cands.groupBy(*PAIR).agg(
        F.max(F.when(usable(F.col("outcome")), latest)).alias("_win"),
        F.max(latest).alias("_last"),
    )
    joined = pairs.join(stats, PAIR, "left")
    reason = (
        F.when(F.col("api_url").isNull(), F.lit(est.NO_URL))
        .when(F.col("_last").isNull(), F.lit(est.NO_RESPONSE))
        .when(F.col("_win").isNotNull(), F.when(F.col("_win.outcome") == est.BAD_VALUE, F.lit(est.BAD_VALUE)))
        .otherwise(F.col("_last.outcome"))
    )
    return joined.select(
        "option_id",
        "rundate",
        reason.alias("reason"),
        F.col("_win").isNotNull().alias("stored"),
    )


def rejects_from_reasons(reasons: DataFrame) -> DataFrame:
    """The rejected pairs of a ``pair_reasons`` table: ``option_id, rundate, reject_reason``."""
    return reasons.where(F.col("reason").isNotNull()).select(
        "option_id", "rundate", F.col("reason").alias("reject_reason")
    )


def summary_from_reasons(reasons: DataFrame) -> DataFrame:
    """Per run date counts of a ``pair_reasons`` table: options, stored rows and each reason."""
    counts = [F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REJECT_REASONS]
    return reasons.groupBy("rundate").agg(
        F.count("*").alias("options"),
        F.count_if(F.col("stored")).alias("stored"),
        *counts,
    ).select("rundate", "options", "stored", *REJECT_REASONS)


def collection_rejects(options: DataFrame, responses: DataFrame, cands: DataFrame | None = None) -> DataFrame:
    """One row per rejected (option, run date) pair with its reason."""
    return rejects_from_reasons(pair_reasons(options, responses, cands))


def run_summary(options: DataFrame, responses: DataFrame, cands: DataFrame | None = None) -> DataFrame:
    """Per run date: options processed, rows stored and rejects by reason.

    stored + no_url + no_response + bad_json + no_estimate = options.
    """
    return summary_from_reasons(pair_reasons(options, responses, cands))


def option_fetch_health(options: DataFrame, responses: DataFrame) -> DataFrame:
    """Per catalog option with landed responses: how often a fetch gave a usable estimate.

    ``fetches`` counts distinct responses, ``ok`` those with a value,
    ``ok_share`` their share, and ``top_failure`` the most frequent other
    outcome (ties: alphabetical) with its count. Options whose URL keeps
    failing stand out at the bottom of ``ok_share``.
    """
    catalog = project_options(options).drop("api_url").withColumnRenamed("id", "option_id")
    parsed = parsed_responses(responses).select("option_id", "outcome")
    by_outcome = parsed.groupBy("option_id", "outcome").agg(F.count("*").alias("n"))
    failure = F.when(F.col("outcome") != F.lit(est.OK), F.struct((-F.col("n")).alias("k"), "outcome", "n"))
    health = by_outcome.groupBy("option_id").agg(
        F.sum("n").alias("fetches"),
        F.sum(F.when(F.col("outcome") == F.lit(est.OK), F.col("n")).otherwise(0)).alias("ok"),
        F.min(failure).alias("_f"),
    )
    return health.join(catalog, "option_id", "inner").select(
        "option_id",
        "formKey",
        "categoryKey",
        "officeKey",
        "fetches",
        "ok",
        (F.col("ok") / F.col("fetches")).alias("ok_share"),
        F.col("_f.outcome").alias("top_failure"),
        F.col("_f.n").alias("top_failure_count"),
    )


def response_parse_audit(responses: DataFrame) -> DataFrame:
    """Every distinct landed response parsed on its own, with its outcome."""
    parsed = parsed_responses(responses, keep_raw=True)
    return parsed.select(
        "seq", "option_id", "rundate", "raw_value", "raw_unit", "time_val", "time_units", "outcome"
    )


def with_range_text(pages: DataFrame) -> DataFrame:
    """Replace each page's HTML by the visible text of its ``range`` element."""
    keep = [c for c in pages.columns if c != "html"]
    return pages.select(*keep, range_text(F.col("html")).alias("range_text"))


def result_text_parse(pages: DataFrame) -> DataFrame:
    """Every captured result page with its estimate text, parsed (map-side, no shuffle)."""
    texts = with_range_text(pages.select("seq", "option_id", "rundate", "fetched_at", "html"))
    return est.with_text_estimate(texts, "range_text")


def text_winners(options: DataFrame, pages: DataFrame) -> DataFrame:
    """Per catalog option and run date: the captured page with the greatest (fetched_at, seq), parsed.

    Pages are parsed where they are read, so the choice of the latest page
    shuffles short texts rather than whole pages.
    """
    catalog = project_options(options).drop("api_url").withColumnRenamed("id", "option_id")
    latest = latest_per_key(result_text_parse(pages), PAIR, ["fetched_at", "seq"])
    return latest.join(catalog, "option_id", "inner")


def build_text_observations(parsed: DataFrame) -> DataFrame:
    """Observations rows from parsed page text; pages without an estimate are not stored."""
    return parsed.where(F.col("outcome") != F.lit(est.NO_ESTIMATE)).select(
        est.observation_id(F.col("rundate"), F.col("option_id")).alias("id"),
        "rundate",
        "formKey",
        "categoryKey",
        "officeKey",
        F.lit(None).cast("string").alias("publication_date"),
        F.lit(None).cast("string").alias("service_request_date"),
        "time_val",
        "time_units",
        F.col("message").alias("form_result_msg"),
    )


def text_rejects(parsed: DataFrame) -> DataFrame:
    """Pages of a text run that gave no value: unparsed_text, bad_value or no_estimate."""
    return parsed.where(F.col("outcome") != F.lit(est.OK)).select(
        "option_id", "rundate", F.col("outcome").alias("reject_reason")
    )


def best_observations(api: DataFrame, pages: DataFrame) -> DataFrame:
    """One row per id out of both paths' observations, with ``source`` ('api' or 'page').

    A row with a value comes before one without, then the API's before the
    page's. The chosen row is taken whole. It is a maximum per id, so the order
    in which the sources landed doesn't matter.
    """
    both = api.withColumn("source", F.lit("api")).unionByName(pages.withColumn("source", F.lit("page")))
    rank = F.struct(F.col("time_val").isNotNull(), F.col("source") == F.lit("api"))
    return latest_per_key(both, ["id"], [rank])


def unvalued_pairs(reasons: DataFrame, api: DataFrame, pages: DataFrame) -> DataFrame:
    """Options and days without a value from either path: ``option_id, rundate, api_reason, page_reason``.

    ``reasons`` are the API path's ``pair_reasons`` over all days of both
    paths, ``api`` and ``pages`` the winning rows of each path. An estimate
    that was given as null has the reason ``no_value``.
    """
    valued = api.where("time_val is not null").select(*PAIR).union(pages.where("time_val is not null").select(*PAIR))
    found = pages.select(*PAIR, F.when(F.col("outcome") == est.OK, NO_VALUE).otherwise(F.col("outcome")).alias("page_reason"))
    return (
        reasons.join(valued, PAIR, "left_anti")
        .join(found, PAIR, "left")
        .select(*PAIR, F.coalesce("reason", F.lit(NO_VALUE)).alias("api_reason"), F.coalesce("page_reason", F.lit(NO_PAGE)).alias("page_reason"))
    )


def api_text_agreement(api_winning: DataFrame, text_winning: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """API and page estimates of the same option and day side by side.

    Inputs are the winning rows of each path before storing (``api_winners``
    and ``text_winners``); only pairs with a value on both sides appear.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.where((F.col("outcome") == F.lit(est.OK)) & F.col("time_val").isNotNull()).select(
            *PAIR, F.col("time_val").alias(name)
        )

    both = side(api_winning, "api_val").join(side(text_winning, "text_val"), PAIR, "inner")
    diff = F.col("api_val") - F.col("text_val")
    return both.select(
        *PAIR, "api_val", "text_val", diff.alias("diff"), (F.abs(diff) <= F.lit(tolerance)).alias("agree")
    )
