"""Order documents: the change log against a brute-force sequential fold, and the rebuild law."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from casewait.operators import orders as ops
from casewait.sources.tables import ORDER_COLUMNS, ORDER_DOCUMENTS, ORDER_UPDATES, nullable

KEYS = [("Account0", "a"), ("Account0", "b"), ("Account1", "a")]
T0 = dt.datetime(2025, 1, 1)


def _doc(key, subtotal):
    """A made-up order document for the test."""
    pk, i = key
    item = (1, 7, None, None, None, None, 2.0, 2.0)
    return (i, pk, f"PO-{i}", "Wed Jan  1 00:00:00 2025", subtotal, 1.0, 1.0, subtotal + 2,
            2592000, None, None, None, [item], T0)


def fold(stored, log):
    state = {(d[1], d[0]): list(d) for d in stored}
    sub = ORDER_COLUMNS.index("subtotal")
    for seq, op, key, value, delta in sorted(log):
        if op == "insert" and key not in state:
            state[key] = list(_doc(key, value))
        elif op == "upsert":
            state[key] = list(_doc(key, value))
        elif op == "replace" and key in state:
            state[key] = list(_doc(key, value))
        elif op == "increment" and key in state:
            state[key][sub] += 1.0 if delta is None else delta
        elif op == "delete":
            state.pop(key, None)
    return {k: v[sub] for k, v in state.items()}


changes = st.lists(
    st.tuples(
        st.sampled_from(["insert", "upsert", "replace", "increment", "delete"]),
        st.sampled_from(KEYS),
        st.integers(1, 50).map(float),
        st.one_of(st.none(), st.integers(-3, 3).map(float)),
    ),
    max_size=14,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored_keys=st.sets(st.sampled_from(KEYS)), log=changes)
def test_change_log_equals_sequential_fold(spark, stored_keys, log):
    stored = [_doc(k, 100.0) for k in sorted(stored_keys)]
    numbered = [(seq, op, key, value, delta) for seq, (op, key, value, delta) in enumerate(log)]
    ups = []
    for seq, op, key, value, delta in numbered:
        doc = _doc(key, value) if op in ("insert", "upsert", "replace") else (key[1], key[0]) + (None,) * 12
        ups.append((seq, op, T0) + tuple(doc) + (delta,))
    docs_df = spark.createDataFrame(stored, nullable(ORDER_DOCUMENTS))
    ups_df = spark.createDataFrame(ups, nullable(ORDER_UPDATES))
    got = {(r["partitionKey"], r["id"]): r["subtotal"] for r in ops.apply_change_log(docs_df, ups_df).collect()}
    assert got == fold(stored, numbered)


def test_nest_items_rebuilds_documents(spark, sf001):
    from casewait.sources.tables import read_table
    from pyspark.sql import functions as F

    docs = read_table(spark, sf001, "order_documents")
    headers = docs.drop("items")
    lines = docs.select("partitionKey", "id", F.posexplode("items").alias("p", "it")).select(
        "partitionKey", "id", (F.col("p") + 1).alias("position"), "it.*")
    rebuilt = ops.nest_order_items(headers, lines)
    assert rebuilt.exceptAll(docs.select(*ORDER_COLUMNS)).count() == 0
    assert docs.select(*ORDER_COLUMNS).exceptAll(rebuilt).count() == 0


def test_shape_and_expiry(spark):
    v2_item = (1, None, "P-1", "Pen", "$", "USD", 1.0, 1.0)
    rows = [
        ("1", "A", "PO", "x", 1.0, 1.0, 1.0, 1.0, 10, None, None, None, [], T0),
        ("2", "A", "PO", "x", 1.0, 1.0, 1.0, 1.0, None, None, None, None, [v2_item], T0),
        ("3", "A", "PO", "x", 1.0, 1.0, 1.0, 1.0, 2592000, None, None, 5.0, [], T0),
    ]
    df = spark.createDataFrame(rows, nullable(ORDER_DOCUMENTS))
    shapes = {r["id"]: (r["shape"], r["n_items"]) for r in ops.schema_shape(df).collect()}
    assert shapes == {"1": ("v1", 0), "2": ("v2", 1), "3": ("v2", 0)}
    alive = sorted(r["id"] for r in ops.expire_orders(df, "2025-01-02 00:00:00").collect())
    assert alive == ["2", "3"]


def test_purge_empties_an_account_and_then_the_whole_table(spark, sf0001, scratch):
    from casewait.plans.order_jobs import order_retention_purge
    from casewait.sources.store import read_stored
    from casewait.sources.tables import STORED_ORDERS, read_table

    store = f"{scratch}/orders"
    first = {r["partitionKey"]: r for r in order_retention_purge(spark, sf0001, store_dir=store).collect()}
    assert all(r["stored"] == r["deleted"] + r["expired"] + r["remaining"] for r in first.values())
    assert sum(r["remaining"] for r in first.values()) == read_stored(spark, store, STORED_ORDERS).count()
    kept = {(r["partitionKey"], r["id"]): r for r in read_stored(spark, store, STORED_ORDERS).drop("bucket").collect()}
    stored = {(r["partitionKey"], r["id"]): r for r in read_table(spark, sf0001, "order_documents").collect()}
    assert all(stored[k].asDict() == r.asDict() for k, r in kept.items()) and kept
    again = order_retention_purge(spark, sf0001, store_dir=store).collect()
    assert all(r["deleted"] == r["expired"] == 0 for r in again)
    # All documents with a time-to-live are due by then; the rest are given one in a copy of the table.
    due = {r["partitionKey"]: r for r in order_retention_purge(spark, sf0001, "2099-01-01 00:00:00", store).collect()}
    lasting = sum(1 for k in kept if stored[k]["ttl"] is None)
    assert sum(r["remaining"] for r in due.values()) == lasting
    assert sum(r["stored"] for r in due.values()) == len(kept)


def test_purged_table_can_be_empty_and_is_read_back(spark, scratch):
    from pyspark.sql import functions as F

    from casewait.plans.order_jobs import order_retention_purge
    from casewait.sources.store import read_stored
    from casewait.sources.tables import ORDER_DOCUMENTS, ORDER_UPDATES, STORED_ORDERS, nullable

    blank = [f.name for f in ORDER_DOCUMENTS.fields]
    rows = spark.range(20).select(F.col("id").cast("string").alias("id"), F.concat(F.lit("A"), F.col("id") % 3).alias("partitionKey"))
    docs = rows.select(*[F.col(c) if c in rows.columns else F.lit(None).cast(ORDER_DOCUMENTS[c].dataType).alias(c) for c in blank])
    docs.write.parquet(f"{scratch}/order_documents.parquet")
    asked = rows.withColumn("op", F.lit("delete"))
    updates = asked.select(*[F.col(f.name) if f.name in asked.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in nullable(ORDER_UPDATES).fields])
    updates.where("partitionKey = 'A1'").write.parquet(f"{scratch}/order_updates.parquet")
    found = {r["partitionKey"]: tuple(r)[1:] for r in order_retention_purge(spark, scratch, store_dir=f"{scratch}/s").collect()}
    assert found == {"A0": (7, 0, 0, 7), "A1": (7, 7, 0, 0), "A2": (6, 0, 0, 6)}
    updates.write.mode("overwrite").parquet(f"{scratch}/order_updates.parquet")
    found = {r["partitionKey"]: tuple(r)[1:] for r in order_retention_purge(spark, scratch, store_dir=f"{scratch}/s").collect()}
    assert found == {"A0": (7, 7, 0, 0), "A2": (6, 6, 0, 0)}
    assert read_stored(spark, f"{scratch}/s", STORED_ORDERS).count() == 0
    assert order_retention_purge(spark, scratch, store_dir=f"{scratch}/s").count() == 0
