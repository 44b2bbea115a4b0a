"""Order document jobs: keyed changes, lookups and shape handling.

The document table is keyed by (partitionKey, id). The change jobs read the
requested changes from ``order_updates`` and return the table after the
change; side outputs (conflicts, missing keys) and the table written by
``order_updates_apply`` go to a new folder under the session's shared
folder. A stored copy is partitioned by ``partitionKey``, so lookups of one
partition read one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewait.operators import orders as ops
from casewait.session import run_dir
from casewait.sources.store import ensure_table, read_stored, upsert_partitions, write_table
from casewait.sources.tables import ORDER_DOCUMENTS, ORDER_KEY, STORED_ORDERS, nullable, read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "order_documents"), read_table(spark, tables_dir, "order_updates")


def order_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add new documents; stored keys conflict (written to ``conflicts``) and are never overwritten."""
    after, conflicts = ops.insert_orders(*_inputs(spark, tables_dir))
    conflicts.write.parquet(f"{run_dir(spark, 'order-insert')}/conflicts")
    return after


def order_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert or wholly replace documents by key; the last requested write wins."""
    return ops.upsert_orders(*_inputs(spark, tables_dir))


def order_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace existing documents only; keys not found are written to ``missing``."""
    after, missing = ops.replace_orders(*_inputs(spark, tables_dir))
    missing.write.parquet(f"{run_dir(spark, 'order-replace')}/missing")
    return after


def order_increment_subtotal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add requested amounts to the subtotal of existing documents."""
    return ops.increment_subtotals(*_inputs(spark, tables_dir))


def order_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove documents by partition key and id."""
    return ops.delete_orders(*_inputs(spark, tables_dir))


def order_expire(spark: SparkSession, tables_dir: str, as_of: str = "2025-12-31 00:00:00") -> DataFrame:
    """Documents whose time-to-live has not passed at ``as_of``."""
    return ops.expire_orders(read_table(spark, tables_dir, "order_documents"), as_of)


def order_point_lookup(
    spark: SparkSession, tables_dir: str, partition: str | None = None, doc_id: str | None = None
) -> DataFrame:
    """The single document with a given partition key and id.

    Without a key, the document with the smallest id (ties: smallest
    partition key) is looked up; that key is resolved once as one value.
    """
    docs = read_table(spark, tables_dir, "order_documents")
    if partition is None or doc_id is None:
        first = docs.select(F.min(F.struct("id", "partitionKey")).alias("k")).first()["k"]
        if first is None:
            return docs.limit(0)
        doc_id, partition = first["id"], first["partitionKey"]
    return ops.point_lookup(docs, partition, doc_id)


def order_partition_lookup(spark: SparkSession, tables_dir: str, partition: str = "Account0") -> DataFrame:
    """All documents of one partition key."""
    return ops.partition_lookup(read_table(spark, tables_dir, "order_documents"), partition)


def order_first_in_partition(spark: SparkSession, tables_dir: str, partition: str = "Account0") -> DataFrame:
    """The first document of one partition, by id."""
    return ops.first_in_partition(read_table(spark, tables_dir, "order_documents"), partition)


def order_schema_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of both shapes read as one table, with the shape of each."""
    return ops.schema_shape(read_table(spark, tables_dir, "order_documents"))


def order_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as flat columns, the item list kept whole."""
    return ops.flatten_documents(read_table(spark, tables_dir, "order_documents"))


def order_updates_apply(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the whole change log in request order; writes and returns the resulting table."""
    out = out_dir or f"{run_dir(spark, 'order-updates-apply')}/order_documents"
    result = ops.apply_change_log(*_inputs(spark, tables_dir))
    write_table(result, out, ["partitionKey"], mode="errorifexists")
    return read_stored(spark, out, nullable(ORDER_DOCUMENTS))


def order_retention_purge(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = "2025-12-21 00:00:00",
    store_dir: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """Purge deleted and expired documents from the stored table; returns what each account lost.

    One row per account: documents ``stored`` before, ``deleted`` on request,
    ``expired`` by their time-to-live at ``as_of``, and ``remaining`` when the
    purged table is read back. The stored table is dealt into ``buckets`` by
    key, and only buckets that lose a document are rewritten. A store that
    does not exist yet is created from the order documents first. A second
    run removes nothing.
    """
    run = run_dir(spark, "order-retention-purge")
    store = store_dir or f"{run}/order_documents"
    docs, updates = _inputs(spark, tables_dir)
    seed = ops.in_buckets(docs.dropDuplicates(ORDER_KEY), buckets)
    stored = ensure_table(spark, store, STORED_ORDERS, ["bucket"], seed=seed)
    # Written first: the table they are read from changes.
    stored.groupBy("partitionKey").agg(F.count("*").alias("stored")).write.parquet(f"{run}/accounts")
    ops.purged_documents(stored, updates, as_of).write.parquet(f"{run}/purged")
    purged = spark.read.parquet(f"{run}/purged")
    upsert_partitions(
        spark, store, STORED_ORDERS, spark.createDataFrame([], STORED_ORDERS), ORDER_KEY, "bucket", f"{run}/staging",
        removed=purged,
    )
    lost = purged.groupBy("partitionKey").agg(*[F.count_if(F.col("reason") == r).alias(r) for r in ("deleted", "expired")])
    left = read_stored(spark, store, STORED_ORDERS).groupBy("partitionKey").agg(F.count("*").alias("remaining"))
    accounts = spark.read.parquet(f"{run}/accounts").join(lost, "partitionKey", "left").join(left, "partitionKey", "left")
    return accounts.na.fill(0).select("partitionKey", "stored", "deleted", "expired", "remaining")


def order_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly order totals and shipping times, read from the date text of the order documents."""
    return ops.monthly_totals(read_table(spark, tables_dir, "order_documents"))


# Reference SQL (DuckDB, over views named after the tables), used by the tests
# to check the jobs above on the default parameters.

_DOC_COLUMNS_SQL = (
    "id, partitionKey, purchase_order_number, order_date, subtotal, tax_amount, freight, total_due, "
    "ttl, due_date, shipped_date, discount_amt, items, written_at"
)

ORDER_INSERT_SQL = f"""
WITH ins AS (
  SELECT {_DOC_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY partitionKey, id ORDER BY update_seq) AS rn
    FROM order_updates WHERE op = 'insert') WHERE rn = 1)
SELECT {_DOC_COLUMNS_SQL} FROM order_documents
UNION ALL
SELECT {_DOC_COLUMNS_SQL} FROM ins i
WHERE NOT EXISTS (SELECT 1 FROM order_documents d WHERE d.partitionKey = i.partitionKey AND d.id = i.id)
"""

_LATEST_CHANGE_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY partitionKey, id ORDER BY update_seq DESC) AS rn
  FROM order_updates WHERE op = '{op}') WHERE rn = 1
"""

ORDER_UPSERT_SQL = f"""
WITH up AS ({_LATEST_CHANGE_SQL.format(op="upsert")})
SELECT {_DOC_COLUMNS_SQL} FROM order_documents d
WHERE NOT EXISTS (SELECT 1 FROM up u WHERE u.partitionKey = d.partitionKey AND u.id = d.id)
UNION ALL
SELECT {_DOC_COLUMNS_SQL} FROM up
"""

ORDER_REPLACE_SQL = f"""
WITH rep AS ({_LATEST_CHANGE_SQL.format(op="replace")})
SELECT {_DOC_COLUMNS_SQL} FROM order_documents d
WHERE NOT EXISTS (SELECT 1 FROM rep r WHERE r.partitionKey = d.partitionKey AND r.id = d.id)
UNION ALL
SELECT {_DOC_COLUMNS_SQL} FROM rep r
WHERE EXISTS (SELECT 1 FROM order_documents d WHERE d.partitionKey = r.partitionKey AND d.id = r.id)
"""

ORDER_INCREMENT_SUBTOTAL_SQL = f"""
WITH inc AS (
  SELECT partitionKey, id, sum(coalesce(subtotal_delta, 1.0)) AS d
  FROM order_updates WHERE op = 'increment' GROUP BY partitionKey, id)
SELECT {_DOC_COLUMNS_SQL.replace("subtotal,", "coalesce(subtotal + inc.d, subtotal) AS subtotal,")
        .replace("id,", "doc.id,", 1).replace("partitionKey,", "doc.partitionKey,", 1)}
FROM order_documents doc LEFT JOIN inc ON inc.partitionKey = doc.partitionKey AND inc.id = doc.id
"""

ORDER_DELETE_SQL = f"""
SELECT {_DOC_COLUMNS_SQL} FROM order_documents d
WHERE NOT EXISTS (SELECT 1 FROM order_updates u
                  WHERE u.op = 'delete' AND u.partitionKey = d.partitionKey AND u.id = d.id)
"""

ORDER_EXPIRE_SQL = f"""
SELECT {_DOC_COLUMNS_SQL} FROM order_documents
WHERE ttl IS NULL OR written_at + to_seconds(ttl) > TIMESTAMP '2025-12-31 00:00:00'
"""

ORDER_POINT_LOOKUP_SQL = f"""
SELECT {_DOC_COLUMNS_SQL} FROM order_documents
WHERE (id, partitionKey) = (SELECT (id, partitionKey) FROM order_documents ORDER BY id, partitionKey LIMIT 1)
"""

ORDER_PARTITION_LOOKUP_SQL = f"SELECT {_DOC_COLUMNS_SQL} FROM order_documents WHERE partitionKey = 'Account0'"

ORDER_FIRST_IN_PARTITION_SQL = f"""
SELECT {_DOC_COLUMNS_SQL} FROM order_documents WHERE partitionKey = 'Account0' ORDER BY id LIMIT 1
"""

ORDER_SCHEMA_UNION_SQL = """
SELECT partitionKey, id,
       CASE WHEN due_date IS NOT NULL OR shipped_date IS NOT NULL OR discount_amt IS NOT NULL
              OR len(list_filter(items, lambda it: it.product_code IS NOT NULL OR it.product_name IS NOT NULL
                                       OR it.currency_symbol IS NOT NULL OR it.currency_code IS NOT NULL)) > 0
            THEN 'v2' ELSE 'v1' END AS shape,
       CAST(coalesce(len(items), 0) AS INTEGER) AS n_items
FROM order_documents
"""

ORDER_FLATTEN_SQL = f"SELECT {_DOC_COLUMNS_SQL} FROM order_documents"

ORDER_RETENTION_PURGE_SQL = """
WITH marked AS (
  SELECT d.partitionKey,
         EXISTS (SELECT 1 FROM order_updates u WHERE u.op = 'delete' AND u.partitionKey = d.partitionKey AND u.id = d.id)
           AS deleted,
         coalesce(written_at + to_seconds(ttl) <= TIMESTAMP '2025-12-21 00:00:00', false) AS due
  FROM (SELECT DISTINCT ON (partitionKey, id) * FROM order_documents) d)
SELECT partitionKey, count(*) AS stored, count(*) FILTER (WHERE deleted) AS deleted,
       count(*) FILTER (WHERE due AND NOT deleted) AS expired, count(*) FILTER (WHERE NOT due AND NOT deleted) AS remaining
FROM marked GROUP BY partitionKey
"""

_DATE_TEXT_SQL = """try_strptime(CASE WHEN regexp_full_match({0}, '[A-Za-z]{{3}} [A-Z][a-z]{{2}} [ 0-9][0-9] [0-9:]{{8}} [0-9]{{4}}')
  THEN replace(substr({0}, 5), '  ', ' ') END, '%b %-d %H:%M:%S %Y')"""

ORDER_MONTHLY_TOTALS_SQL = f"""
WITH dated AS (
  SELECT *, {_DATE_TEXT_SQL.format("order_date")} AS ordered, {_DATE_TEXT_SQL.format("shipped_date")} AS sent
  FROM order_documents)
SELECT strftime(ordered, '%Y-%m') AS month, count(*) AS orders, sum(subtotal) AS subtotal, sum(tax_amount) AS tax_amount,
       sum(freight) AS freight, sum(total_due) AS total_due, count(sent) AS shipped,
       avg(date_diff('day', CAST(ordered AS DATE), CAST(sent AS DATE))) AS avg_ship_days
FROM dated GROUP BY 1
"""
