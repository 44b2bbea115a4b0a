"""Order documents: keyed document operations on a table of nested records.

A document is identified by (partitionKey, id). Changes come from a log of
requests (insert, upsert, replace, increment, delete) ordered by
``update_seq``. Every operation is a join or an aggregation by key, so a key
with many changes is reduced map-side instead of gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewait.functions.dates import parse_c_locale_datetime
from casewait.sources.store import (
    earliest_per_key,
    increment_field,
    latest_per_key,
    merge_delete,
    merge_insert,
    merge_replace,
    merge_upsert,
)
from casewait.sources.tables import ORDER_COLUMNS, ORDER_KEY

AMOUNTS = ["subtotal", "tax_amount", "freight", "total_due"]
DOC_FIELDS = [c for c in ORDER_COLUMNS if c not in ORDER_KEY]
V2_ITEM_FIELDS = ["product_code", "product_name", "currency_symbol", "currency_code"]


def changes(updates: DataFrame, op: str) -> DataFrame:
    """Change requests of one kind, with the document columns and ``update_seq``."""
    return updates.where(F.col("op") == F.lit(op)).select("update_seq", *ORDER_COLUMNS)


def _docs(df: DataFrame) -> DataFrame:
    return df.select(*ORDER_COLUMNS)


def insert_orders(docs: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add inserted documents (earliest request per key); returns (table after, conflicts).

    A key that is already stored is a conflict and changes nothing.
    """
    new = _docs(earliest_per_key(changes(updates, "insert"), ORDER_KEY, ["update_seq"]))
    after, conflicts = merge_insert(docs, new, ORDER_KEY)
    return after, conflicts.select(*ORDER_KEY)


def upsert_orders(docs: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert or wholly replace by key; the latest request per key wins."""
    new = _docs(latest_per_key(changes(updates, "upsert"), ORDER_KEY, ["update_seq"]))
    return merge_upsert(docs, new, ORDER_KEY)


def replace_orders(docs: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Replace stored documents only (latest request per key); returns (table after, missing keys)."""
    new = _docs(latest_per_key(changes(updates, "replace"), ORDER_KEY, ["update_seq"]))
    after, missing = merge_replace(docs, new, ORDER_KEY)
    return after, missing.select(*ORDER_KEY)


def increment_subtotals(docs: DataFrame, updates: DataFrame) -> DataFrame:
    """Add the summed ``subtotal_delta`` of increment requests (NULL counts as 1) to stored documents."""
    deltas = updates.where(F.col("op") == "increment").select(
        *ORDER_KEY, F.coalesce(F.col("subtotal_delta"), F.lit(1.0)).alias("delta")
    )
    return increment_field(docs.select(*ORDER_COLUMNS), deltas, ORDER_KEY, "subtotal")


def delete_orders(docs: DataFrame, updates: DataFrame) -> DataFrame:
    """Remove every document whose key has a delete request."""
    return merge_delete(docs, updates.where(F.col("op") == "delete"), ORDER_KEY)


def in_buckets(docs: DataFrame, buckets: int) -> DataFrame:
    """Documents with the ``bucket`` that their key falls into; the layout of the stored table.

    The number of folders stays the same however many accounts there are, and
    a large account is spread over all of them.
    """
    return docs.withColumn("bucket", F.pmod(F.xxhash64(*ORDER_KEY), F.lit(buckets)).cast("int"))


def purged_documents(docs: DataFrame, updates: DataFrame, as_of: str) -> DataFrame:
    """Keys and buckets of documents to purge, with the reason: 'deleted' on request, else 'expired' at ``as_of``."""
    asked = updates.where(F.col("op") == "delete").select(*ORDER_KEY).distinct().withColumn("_asked", F.lit(True))
    expired = F.expr("timestampadd(SECOND, ttl, written_at)") <= F.lit(as_of).cast("timestamp_ntz")
    reason = F.when(F.col("_asked"), "deleted").when(expired, "expired")
    marked = docs.select(*ORDER_KEY, "bucket", "ttl", "written_at").join(asked, ORDER_KEY, "left")
    return marked.select(*ORDER_KEY, "bucket", reason.alias("reason")).where("reason is not null")


def expire_orders(docs: DataFrame, as_of: str) -> DataFrame:
    """Documents still alive at ``as_of``: no ttl, or last write plus ttl seconds after it."""
    expires = F.expr("timestampadd(SECOND, ttl, written_at)")
    return docs.where(F.col("ttl").isNull() | (expires > F.lit(as_of).cast("timestamp_ntz")))


def point_lookup(docs: DataFrame, partition: str, doc_id: str) -> DataFrame:
    """The one document with this partition key and id (zero or one row)."""
    return docs.where((F.col("partitionKey") == F.lit(partition)) & (F.col("id") == F.lit(doc_id)))


def partition_lookup(docs: DataFrame, partition: str) -> DataFrame:
    """Every document of one partition key (exact, case-sensitive)."""
    return docs.where(F.col("partitionKey") == F.lit(partition))


def first_in_partition(docs: DataFrame, partition: str) -> DataFrame:
    """The document of a partition with the smallest id in text order."""
    return partition_lookup(docs, partition).orderBy("id").limit(1)


def schema_shape(docs: DataFrame) -> DataFrame:
    """Which document shape each row has ('v1' or 'v2') and how many items it lists."""
    item_v2 = F.exists(
        F.coalesce(F.col("items"), F.array()),
        lambda it: F.greatest(*[it[f].isNotNull() for f in V2_ITEM_FIELDS]),
    )
    header_v2 = F.col("due_date").isNotNull() | F.col("shipped_date").isNotNull() | F.col("discount_amt").isNotNull()
    return docs.select(
        "partitionKey",
        "id",
        F.when(header_v2 | item_v2, F.lit("v2")).otherwise(F.lit("v1")).alias("shape"),
        F.coalesce(F.size("items"), F.lit(0)).cast("int").alias("n_items"),
    )


def flatten_documents(docs: DataFrame) -> DataFrame:
    """Top-level fields as columns; nested objects as dotted names, lists kept whole.

    Driven by the schema: a struct field becomes one column per leaf named
    ``parent.child``; arrays (the item list) stay as they are.
    """
    def leaves(prefix: str, dtype, path):
        from pyspark.sql.types import StructType

        if isinstance(dtype, StructType):
            out = []
            for f in dtype.fields:
                out += leaves(f"{prefix}.{f.name}", f.dataType, path[f.name])
            return out
        return [path.alias(prefix)]

    cols = []
    for f in docs.schema.fields:
        cols += leaves(f.name, f.dataType, F.col(f"`{f.name}`"))
    return docs.select(*cols)


def nest_order_items(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Documents rebuilt from header rows and item rows (key, ``position`` from 1, item fields).

    Items are gathered per document in position order; a header without
    lines gets an empty list. A document's list is bounded by its own lines.
    """
    item_fields = [f for f in lines.columns if f not in ORDER_KEY + ["position"]]
    grouped = lines.groupBy(*ORDER_KEY).agg(
        F.sort_array(F.collect_list(F.struct("position", F.struct(*item_fields).alias("item")))).alias("_l")
    )
    joined = headers.join(grouped, ORDER_KEY, "left")
    items = F.coalesce(F.transform("_l", lambda e: e["item"]), F.array())
    return joined.withColumn("items", items).select(*ORDER_COLUMNS)


def _last_struct(cond, *fields) -> F.Column:
    return F.max(F.when(cond, F.struct(*fields)))


def _first_struct(cond, *fields) -> F.Column:
    return F.min(F.when(cond, F.struct(*fields)))


def apply_change_log(docs: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply every change in ``update_seq`` order and return the documents after.

    insert adds only an absent key; upsert adds or replaces whole; replace
    only touches a present key; increment adds ``subtotal_delta`` (NULL as 1)
    to a present key; delete removes. Instead of folding each key's changes
    one by one, the result is read off three aggregations per key:

    1. the last delete or upsert fixes the state from which the rest follows
       (present with the upserted document, or absent); without one the
       stored document (or its absence) is the starting state;
    2. after that point, a present key takes the last replace; an absent key
       becomes present at its first insert and then takes any later replace;
    3. increments after the change that set the final content are summed.

    Each step is a grouped aggregation (partial aggregation map-side) or a
    join on the key, which AQE splits when one key holds many changes.
    """
    doc = F.struct(*DOC_FIELDS).alias("doc")
    ups = updates.select(*ORDER_KEY, "update_seq", "op", "subtotal_delta", doc)

    resets = ups.groupBy(*ORDER_KEY).agg(
        _last_struct(F.col("op").isin("delete", "upsert"), "update_seq", "op", "doc").alias("_reset")
    )
    after_reset = ups.join(resets, ORDER_KEY, "left").where(
        F.col("_reset").isNull() | (F.col("update_seq") > F.col("_reset.update_seq"))
    )
    later = after_reset.groupBy(*ORDER_KEY).agg(
        _first_struct(F.col("op") == "insert", "update_seq", "doc").alias("_ins"),
        _last_struct(F.col("op") == "replace", "update_seq", "doc").alias("_rep"),
    )
    stored = docs.select(*ORDER_KEY, F.struct(*DOC_FIELDS).alias("_stored"))
    plan = (
        resets.join(later, ORDER_KEY, "left")
        .join(stored, ORDER_KEY, "full_outer")
    )
    reset_op = F.col("_reset.op")
    base_present = (reset_op == "upsert") | (reset_op.isNull() & F.col("_stored").isNotNull())
    base_doc = F.when(reset_op == "upsert", F.col("_reset.doc")).otherwise(F.col("_stored"))
    base_seq = F.when(reset_op == "upsert", F.col("_reset.update_seq"))
    ins_seq = F.col("_ins.update_seq")
    rep_seq = F.col("_rep.update_seq")
    rep_after_ins = F.col("_rep").isNotNull() & (rep_seq > ins_seq)
    present = base_present | F.col("_ins").isNotNull()
    content = (
        F.when(base_present, F.when(F.col("_rep").isNotNull(), F.col("_rep.doc")).otherwise(base_doc))
        .otherwise(F.when(rep_after_ins, F.col("_rep.doc")).otherwise(F.col("_ins.doc")))
    )
    content_seq = (
        F.when(base_present, F.coalesce(rep_seq, base_seq))
        .otherwise(F.when(rep_after_ins, rep_seq).otherwise(ins_seq))
    )
    final = plan.where(present).select(*ORDER_KEY, content.alias("_doc"), content_seq.alias("_cseq"))

    incs = (
        ups.where(F.col("op") == "increment")
        .join(final.select(*ORDER_KEY, "_cseq"), ORDER_KEY, "inner")
        .where(F.col("_cseq").isNull() | (F.col("update_seq") > F.col("_cseq")))
        .groupBy(*ORDER_KEY)
        .agg(F.sum(F.coalesce(F.col("subtotal_delta"), F.lit(1.0))).alias("_inc"))
    )
    out = final.join(incs, ORDER_KEY, "left").select(*ORDER_KEY, "_doc.*", "_inc")
    out = out.withColumn(
        "subtotal", F.when(F.col("_inc").isNotNull(), F.col("subtotal") + F.col("_inc")).otherwise(F.col("subtotal"))
    )
    return out.select(*ORDER_COLUMNS)


def monthly_totals(docs: DataFrame) -> DataFrame:
    """Orders, sums and shipping times per month (``yyyy-MM``) of the order date text.

    Documents whose order date is no valid date and time count under month
    NULL. Shipping takes the calendar days from order date to shipped date,
    averaged over documents where both are valid.
    """
    ordered, shipped = parse_c_locale_datetime(F.col("order_date")), parse_c_locale_datetime(F.col("shipped_date"))
    dated = docs.select(*AMOUNTS, ordered.alias("ordered"), shipped.alias("shipped"))
    return dated.groupBy(F.date_format("ordered", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("orders"),
        *[F.sum(a).alias(a) for a in AMOUNTS],
        F.count("shipped").alias("shipped"),
        F.avg(F.datediff("shipped", "ordered")).alias("avg_ship_days"),
    )
