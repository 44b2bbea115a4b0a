"""The option catalog: crawl pages into (form, category, office) paths and keep it current.

A crawl captures one page per dropdown state: the form list, each form's
category list and each (form, category)'s office list. The catalog is the
set of complete paths through these lists, numbered depth-first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewait.functions.estimates import observation_id
from casewait.functions.html import option_fragments, strip_tags, visible_label
from casewait.functions.labels import first_word, form_code, id_number
from casewait.sources.store import latest_per_key

FORM_SELECT = "selectForm"
CATEGORY_SELECT = "selectFormCategory"
OFFICE_SELECT = "selectOfficeOrCenter"

# The path segment that marks an estimate request in captured traffic.
ESTIMATE_PATH = "/api/processingtime/"

PAGE_KEY = ["select_id", "formKey", "categoryKey"]
TRIPLE = ["formKey", "categoryKey", "officeKey"]


def page_lists(pages: DataFrame) -> DataFrame:
    """Each page's listed entries (placeholder dropped) as an array of visible texts.

    Runs where the pages are read; the HTML is dropped before any shuffle.
    """
    meta = ["page_id", "captured_at", "formKey", "categoryKey", "officeKey", "select_id"]
    frags = option_fragments(F.col("html"), F.col("select_id"))
    return pages.select(*meta, F.slice(frags, 2, F.greatest(F.size(frags) - 1, F.lit(0))).alias("_frags"))


def page_entries(lists: DataFrame) -> DataFrame:
    """One row per page and listed entry: ``pos`` from 1 after the placeholder, ``text``."""
    exploded = lists.select(
        *[c for c in lists.columns if c != "_frags"],
        F.posexplode("_frags").alias("_p", "_frag"),
    )
    return exploded.select(
        *[c for c in lists.columns if c != "_frags"],
        (F.col("_p") + 1).cast("int").alias("pos"),
        visible_label(strip_tags(F.col("_frag"))).alias("text"),
    )


def dropdown_entries(pages: DataFrame) -> DataFrame:
    """Every listed entry of every captured page: ``page_id, select_id, pos, text``."""
    return page_entries(page_lists(pages)).select("page_id", "select_id", "pos", "text")


def latest_page_entries(pages: DataFrame) -> DataFrame:
    """Entries of only the latest capture of each dropdown state.

    The latest page per (select_id, formKey, categoryKey) is the one with the
    greatest (captured_at, page_id).
    """
    lists = page_lists(pages)
    latest = latest_per_key(lists, PAGE_KEY, ["captured_at", "page_id"])
    return page_entries(latest)


def flatten_option_tree(entries: DataFrame) -> DataFrame:
    """Complete (form, category, office) paths with the position at each level.

    Inner joins on the parent path: a parent without a captured child list,
    or with an empty one, gives no path.
    """
    forms = entries.where(
        (F.col("select_id") == FORM_SELECT) & F.col("formKey").isNull()
    ).select(F.col("text").alias("formKey"), F.col("pos").alias("form_pos"))
    cats = entries.where(F.col("select_id") == CATEGORY_SELECT).select(
        "formKey", F.col("text").alias("categoryKey"), F.col("pos").alias("cat_pos")
    )
    offices = entries.where(F.col("select_id") == OFFICE_SELECT).select(
        "formKey", "categoryKey", F.col("text").alias("officeKey"), F.col("pos").alias("office_pos")
    )
    return forms.join(cats, "formKey").join(offices, ["formKey", "categoryKey"])


def assign_option_ids(paths: DataFrame, gathered_at: Column) -> DataFrame:
    """Number paths 1, 2, ... without gaps, depth-first, and stamp ``gather_date``.

    Offices are numbered within their (form, category) group; each group's
    offset is a running sum over the group sizes. Only the small table of
    groups is ordered globally, never the paths themselves.
    """
    group = ["form_pos", "cat_pos"]
    sizes = paths.groupBy(*group).agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        *group,
        (F.sum("_n").over(Window.orderBy(*group).rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    in_group = Window.partitionBy(*group).orderBy("office_pos", "officeKey")
    numbered = paths.join(offsets, group).withColumn(
        "_k", F.col("_off") + F.row_number().over(in_group)
    )
    return numbered.select(
        F.col("_k").cast("string").alias("id"),
        *TRIPLE,
        gathered_at.cast("timestamp_ntz").alias("gather_date"),
        F.lit(None).cast("string").alias("api_url"),
    )


def crawl_catalog(pages: DataFrame, gathered_at: Column) -> DataFrame:
    """The catalog a crawl describes: numbered paths of the latest captured pages."""
    return assign_option_ids(flatten_option_tree(latest_page_entries(pages)), gathered_at)


def index_by_short_key(entries: DataFrame, parent: list[str], key: Column) -> DataFrame:
    """One label per short key within ``parent``: the label of the greatest position wins,
    and the key keeps the smallest position."""
    keyed = entries.select(*parent, key.alias("_key"), "text", "pos")
    return keyed.groupBy(*parent, "_key").agg(
        F.max_by("text", "pos").alias("label"), F.min("pos").cast("int").alias("pos")
    )


def form_code_index(pages: DataFrame) -> DataFrame:
    """Short form code (text before the first ``" | "``) to one full form label."""
    forms = latest_page_entries(pages).where(
        (F.col("select_id") == FORM_SELECT) & F.col("formKey").isNull()
    )
    idx = index_by_short_key(forms, [], form_code(F.col("text")))
    return idx.select(F.col("_key").alias("code"), "label", "pos")


def office_key_index(pages: DataFrame) -> DataFrame:
    """Office first word to one office label within each form and category."""
    offices = latest_page_entries(pages).where(F.col("select_id") == OFFICE_SELECT)
    idx = index_by_short_key(offices, ["formKey", "categoryKey"], first_word(F.col("text")))
    return idx.select("formKey", "categoryKey", F.col("_key").alias("office_key"), "label", "pos")


def option_counts(options: DataFrame) -> DataFrame:
    """Catalog size: forms, categories per form, offices per category and total options."""
    null = F.lit(None).cast("string")
    forms = options.agg(F.count_distinct("formKey").alias("n")).select(
        F.lit("forms").alias("level"), null.alias("formKey"), null.alias("categoryKey"), "n"
    )
    cats = options.groupBy("formKey").agg(F.count_distinct("categoryKey").alias("n")).select(
        F.lit("categories").alias("level"), "formKey", null.alias("categoryKey"), "n"
    )
    offices = options.groupBy("formKey", "categoryKey").agg(F.count_distinct("officeKey").alias("n")).select(
        F.lit("offices").alias("level"), "formKey", "categoryKey", "n"
    )
    total = options.agg(F.count("*").alias("n")).select(
        F.lit("options").alias("level"), null.alias("formKey"), null.alias("categoryKey"), "n"
    )
    return forms.unionByName(cats).unionByName(offices).unionByName(total)


def catalog_diff(stored: DataFrame, crawled: DataFrame) -> DataFrame:
    """Option paths added by the crawl, removed from it, or kept; with the smallest stored id."""
    old = stored.groupBy(*TRIPLE).agg(F.min_by("id", id_number(F.col("id"))).alias("stored_id"))
    new = crawled.select(*TRIPLE).distinct().withColumn("_crawled", F.lit(True))
    both = old.withColumn("_stored", F.lit(True)).join(new, TRIPLE, "full_outer")
    status = (
        F.when(F.col("_stored").isNull(), F.lit("added"))
        .when(F.col("_crawled").isNull(), F.lit("removed"))
        .otherwise(F.lit("kept"))
    )
    return both.select(*TRIPLE, status.alias("status"), "stored_id")


def estimate_requests(log: DataFrame, answered_only: bool = True) -> DataFrame:
    """Captured requests to the estimate endpoint (optionally only those with a response)."""
    rows = log.where(F.col("url").contains(ESTIMATE_PATH))
    if answered_only:
        rows = rows.where(F.col("body").isNotNull())
    return rows


def latest_api_request(log: DataFrame) -> DataFrame:
    """Per option, the most recent answered estimate request (greatest ts, then seq)."""
    answered = estimate_requests(log).select("option_id", "url", "ts", "seq")
    return latest_per_key(answered, ["option_id"], ["ts", "seq"])


def attach_api_url(options: DataFrame, latest: DataFrame, gathered_at: Column) -> DataFrame:
    """Catalog rows with the latest captured URL set and ``gather_date`` refreshed where matched."""
    matched = latest.select(F.col("option_id").alias("id"), F.col("url").alias("_url"))
    joined = options.join(matched, "id", "left")
    hit = F.col("_url").isNotNull()
    return joined.select(
        "id",
        *TRIPLE,
        F.when(hit, gathered_at.cast("timestamp_ntz")).otherwise(F.col("gather_date")).alias("gather_date"),
        F.when(hit, F.col("_url")).otherwise(F.col("api_url")).alias("api_url"),
    )


def request_form_codes(log: DataFrame) -> DataFrame:
    """Distinct short form codes named in captured estimate URLs (empty codes skipped)."""
    code = F.regexp_extract(F.col("url"), r"/api/processingtime/([^/]*)", 1)
    return (
        estimate_requests(log, answered_only=False)
        .select(code.alias("code"))
        .where(F.col("code") != "")
        .distinct()
    )


def resolve_form_codes(codes: DataFrame, index: DataFrame) -> DataFrame:
    """Each code with its full form label; an unknown code gives NULL."""
    return codes.join(index.select("code", "label"), "code", "left")


def roll_over(crawled: DataFrame, stored: DataFrame) -> DataFrame:
    """The crawled catalog with what the stored one knew of the same paths: ``api_url`` and ``old_id``.

    Paths match by their three keys, never by id. Of several stored matches
    the latest gathered one (then the greatest id) gives ``old_id``, and the
    first with a URL in that order gives ``api_url``.
    """
    rank = F.struct("gather_date", "id")
    known = stored.groupBy(*TRIPLE).agg(
        F.max_by("id", rank).alias("old_id"),
        F.max_by("api_url", F.when(F.col("api_url").isNotNull(), rank)).alias("_url"),
    )
    return crawled.drop("api_url").join(known, TRIPLE, "left").select(
        "id", *TRIPLE, "gather_date", F.col("_url").alias("api_url"), "old_id"
    )


def rekeyed_observations(obs: DataFrame, crawled: DataFrame) -> DataFrame:
    """Stored observations with ``new_id``, the id that the crawl's numbering gives them; NULL for rows to archive.

    A row belongs to the crawled path with its three keys (the smallest number,
    if the path was crawled more than once). Per path and day only the row
    with the greatest id gets a new one.
    """
    numbers = crawled.groupBy(*TRIPLE).agg(F.min(id_number(F.col("id"))).cast("string").alias("_number"))
    same_day = Window.partitionBy(*TRIPLE, "rundate").orderBy(F.desc_nulls_last(id_number(F.col("id"))), F.desc("id"))
    ranked = obs.withColumn("_place", F.row_number().over(same_day)).join(numbers, TRIPLE, "left")
    new_id = F.when(F.col("_place") == 1, observation_id(F.col("rundate"), F.col("_number")))
    return ranked.select(*obs.columns, new_id.alias("new_id"))


def url_patterns(options: DataFrame, log: DataFrame) -> DataFrame:
    """Per office, its usual estimate URL around the form code: the text before it (``head``) and after it (``tail``).

    Stored URLs and answered requests count, each for the catalog option it
    belongs to. The pattern found for most options wins (ties: the first in
    code-point order).
    """
    stored = options.where("api_url is not null").select("id", F.col("api_url").alias("url"))
    asked = estimate_requests(log).select(F.col("option_id").alias("id"), "url")
    ends = rf"(?s)^(.*{ESTIMATE_PATH})[^/]+(/[^/]+)\z"
    parts = [F.regexp_extract("url", ends, i).alias(name) for i, name in ((1, "head"), (2, "tail"))]
    seen = stored.union(asked).select("id", *parts).where(F.col("head") != "").distinct()
    offices = options.select("id", "officeKey").distinct()
    found = seen.join(offices, "id").groupBy("officeKey", "head", "tail").agg(F.count_distinct("id").alias("n"))
    first = F.struct(-F.col("n"), F.concat("head", "tail"))
    return found.groupBy("officeKey").agg(F.min_by(F.struct("head", "tail"), first).alias("p")).select("officeKey", "p.*")


def completed_urls(options: DataFrame, patterns: DataFrame, gathered_at: Column) -> DataFrame:
    """The options without an estimate URL whose office has a pattern, with the URL it implies."""
    url = F.concat("head", form_code(F.col("formKey")), "tail")
    return options.where("api_url is null").join(patterns, "officeKey").select(
        "id", *TRIPLE, gathered_at.cast("timestamp_ntz").alias("gather_date"), url.alias("api_url")
    )


def expected_dropdowns(entries: DataFrame) -> DataFrame:
    """The dropdowns a complete crawl has: the form list, each form's category list and each category's office list."""
    null = F.lit(None).cast("string")
    form_list = entries.sparkSession.range(1).select(
        F.lit(FORM_SELECT).alias("select_id"), null.alias("formKey"), null.alias("categoryKey")
    )
    listed = entries.where("categoryKey is null")
    forms = listed.where((F.col("select_id") == FORM_SELECT) & F.col("formKey").isNull())
    forms = forms.select(F.col("text").alias("formKey"))
    categories = listed.where(F.col("select_id") == CATEGORY_SELECT).join(forms, "formKey", "left_semi")
    return (
        form_list.union(forms.select(F.lit(CATEGORY_SELECT), "formKey", null))
        .union(categories.select(F.lit(OFFICE_SELECT), "formKey", "text"))
        .distinct()
    )


def recrawl_worklist(pages: DataFrame, options: DataFrame) -> DataFrame:
    """Dropdowns that the latest crawl missed or found empty, with the number of stored options below them.

    Nothing is expected below a dropdown without entries.
    """
    latest = latest_per_key(page_lists(pages), PAGE_KEY, ["captured_at", "page_id"])
    expected = expected_dropdowns(page_entries(latest)).alias("e")

    def same(side: str) -> Column:
        form, category = (F.col(f"e.{k}").eqNullSafe(F.col(f"{side}.{k}")) for k in ("formKey", "categoryKey"))
        return (F.col("e.select_id") == F.col(f"{side}.select_id")) & form & category

    # A dropdown stands above all options, those of its form, or those of its form and category.
    counted = options.rollup("formKey", "categoryKey").agg(F.grouping_id().alias("level"), F.count("*").alias("n"))
    select = F.when(F.col("level") == 3, FORM_SELECT).when(F.col("level") == 1, CATEGORY_SELECT).otherwise(OFFICE_SELECT)
    below = counted.select(select.alias("select_id"), "formKey", "categoryKey", "n").alias("b")
    seen = latest.select(*PAGE_KEY, F.size("_frags").alias("listed")).alias("p")
    problem = F.when(F.col("listed").isNull(), "missing").when(F.col("listed") <= 0, "empty")
    return (
        expected.join(seen, same("p"), "left")
        .join(below, same("b"), "left")
        .select("e.formKey", "e.categoryKey", problem.alias("problem"), F.coalesce("n", F.lit(0)).alias("options_at_stake"))
        .where("problem is not null")
    )
