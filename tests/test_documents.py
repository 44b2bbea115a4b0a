"""Document helpers: shape unions, parameterised SQL, and date formats."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from casewait.functions.dates import c_locale_datetime, compact_date, iso_date, parse_c_locale_datetime
from casewait.sources.store import query_documents, union_schema_versions
from casewait.sources.tables import OPTIONS, nullable


def test_union_of_two_shapes(spark):
    v1 = spark.createDataFrame([("1", [(2, 7)])], "id string, items array<struct<order_qty:bigint,product_id:bigint>>")
    v2 = spark.createDataFrame(
        [("2", "2025-01-01", [(1, "P-1")])],
        "id string, due_date string, items array<struct<order_qty:bigint,product_code:string>>",
    )
    rows = {r["id"]: r for r in union_schema_versions(v1, v2).collect()}
    assert rows["1"]["due_date"] is None and rows["1"]["items"][0]["product_code"] is None
    assert rows["2"]["items"][0]["product_id"] is None and rows["2"]["items"][0]["product_code"] == "P-1"


def test_query_with_bound_parameters(spark):
    docs = spark.createDataFrame([("Account0", "a"), ("Account1", "b")], "partitionKey string, id string")
    got = query_documents(spark, docs, "docs", "SELECT id FROM docs WHERE partitionKey = :pk", {"pk": "Account1"})
    assert [r["id"] for r in got.collect()] == ["b"]
    injected = query_documents(spark, docs, "docs", "SELECT id FROM docs WHERE partitionKey = :pk",
                               {"pk": "x' OR '1'='1"})
    assert injected.count() == 0


def test_date_formats(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 9, 0, 43, 21),)], "ts timestamp_ntz")
    r = df.select(iso_date(F.col("ts")), compact_date(F.col("ts")), c_locale_datetime(F.col("ts"))).first()
    assert tuple(r) == ("2025-01-09", "20250109", "Thu Jan  9 00:43:21 2025")
    text = spark.createDataFrame([("Thu Jan  9 00:43:21 2025",), ("Fri Oct 31 11:19:20 2025",), ("junk",)], "t string")
    parsed = [r[0] for r in text.select(parse_c_locale_datetime(F.col("t"))).collect()]
    assert parsed == [dt.datetime(2025, 1, 9, 0, 43, 21), dt.datetime(2025, 10, 31, 11, 19, 20), None]
