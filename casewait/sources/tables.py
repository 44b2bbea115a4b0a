"""Declared schemas of the tracker's tables and schema-first readers.

Every reader passes an explicit schema, so a missing optional field reads as
NULL instead of changing the inferred shape, and Parquet scans prune to the
columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampNTZType()

OPTIONS = T.StructType([
    T.StructField("id", S, False),
    T.StructField("formKey", S, False),
    T.StructField("categoryKey", S, False),
    T.StructField("officeKey", S, False),
    T.StructField("gather_date", TS, False),
    T.StructField("api_url", S, True),
])

DROPDOWN_PAGES = T.StructType([
    T.StructField("page_id", T.LongType(), False),
    T.StructField("captured_at", TS, False),
    T.StructField("formKey", S, True),
    T.StructField("categoryKey", S, True),
    T.StructField("officeKey", S, True),
    T.StructField("select_id", S, False),
    T.StructField("html", S, False),
])

API_RESPONSES = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("option_id", S, False),
    T.StructField("rundate", T.DateType(), False),
    T.StructField("fetched_at", TS, False),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("body", S, True),
    T.StructField("error", S, True),
])

RESULT_PAGES = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("option_id", S, False),
    T.StructField("rundate", T.DateType(), False),
    T.StructField("fetched_at", TS, False),
    T.StructField("html", S, False),
])

REQUEST_LOG = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("option_id", S, False),
    T.StructField("ts", TS, False),
    T.StructField("url", S, False),
    T.StructField("body", T.BinaryType(), True),
])

OBSERVATIONS = T.StructType([
    T.StructField("id", S, False),
    T.StructField("rundate", T.DateType(), False),
    T.StructField("formKey", S, False),
    T.StructField("categoryKey", S, False),
    T.StructField("officeKey", S, False),
    T.StructField("publication_date", S, True),
    T.StructField("service_request_date", S, True),
    T.StructField("time_val", T.DoubleType(), True),
    T.StructField("time_units", S, True),
    T.StructField("form_result_msg", S, True),
])

OBSERVATION_COLUMNS = [f.name for f in OBSERVATIONS.fields]

ACTIVITY = T.StructType([
    T.StructField("action_state", S, False),
    T.StructField("actor_type", S, False),
    T.StructField("year", S, True),
    T.StructField("month_year", S, False),
    T.StructField("events_count", T.LongType(), False),
    T.StructField("norm_scale", T.DoubleType(), True),
])

ORDER_ITEM = T.StructType([
    T.StructField("order_qty", T.LongType(), True),
    T.StructField("product_id", T.LongType(), True),
    T.StructField("product_code", S, True),
    T.StructField("product_name", S, True),
    T.StructField("currency_symbol", S, True),
    T.StructField("currency_code", S, True),
    T.StructField("unit_price", T.DoubleType(), True),
    T.StructField("line_price", T.DoubleType(), True),
])

ORDER_DOCUMENTS = T.StructType([
    T.StructField("id", S, False),
    T.StructField("partitionKey", S, False),
    T.StructField("purchase_order_number", S, False),
    T.StructField("order_date", S, False),
    T.StructField("subtotal", T.DoubleType(), False),
    T.StructField("tax_amount", T.DoubleType(), False),
    T.StructField("freight", T.DoubleType(), False),
    T.StructField("total_due", T.DoubleType(), False),
    T.StructField("ttl", T.LongType(), True),
    T.StructField("due_date", S, True),
    T.StructField("shipped_date", S, True),
    T.StructField("discount_amt", T.DoubleType(), True),
    T.StructField("items", T.ArrayType(ORDER_ITEM), False),
    T.StructField("written_at", TS, False),
])

# Order documents as stored: dealt into a fixed number of buckets by key.
STORED_ORDERS = T.StructType([
    *[T.StructField(f.name, f.dataType, True) for f in ORDER_DOCUMENTS.fields],
    T.StructField("bucket", T.IntegerType(), True),
])

# The catalog after a rollover: each option with the id it had before.
ROLLED_OPTIONS = T.StructType([
    *[T.StructField(f.name, f.dataType, True) for f in OPTIONS.fields],
    T.StructField("old_id", S, True),
])

# Published form charts, a partition per form; ``chart`` is a name that is safe in a path.
FORM_CHARTS = T.StructType([
    T.StructField("formKey", S, True),
    T.StructField("payload", S, True),
    T.StructField("chart", S, True),
])

ORDER_COLUMNS = [f.name for f in ORDER_DOCUMENTS.fields]
ORDER_KEY = ["partitionKey", "id"]

ORDER_UPDATES = T.StructType(
    [
        T.StructField("update_seq", T.LongType(), False),
        T.StructField("op", S, False),
        T.StructField("requested_at", TS, False),
    ]
    + [T.StructField(f.name, f.dataType, True) for f in ORDER_DOCUMENTS.fields]
    + [T.StructField("subtotal_delta", T.DoubleType(), True)]
)

SCHEMAS = {
    "submission_options": OPTIONS,
    "dropdown_pages": DROPDOWN_PAGES,
    "api_responses": API_RESPONSES,
    "result_pages": RESULT_PAGES,
    "result_recaptures": RESULT_PAGES,
    "request_log": REQUEST_LOG,
    "proc_observations": OBSERVATIONS,
    "archived_observations": OBSERVATIONS,
    "actor_activity": ACTIVITY,
    "order_documents": ORDER_DOCUMENTS,
    "order_updates": ORDER_UPDATES,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def nullable(schema: T.StructType) -> T.StructType:
    """The same schema with every top-level field nullable.

    Parquet readers never enforce non-null, and declaring the stored columns
    nullable keeps unions and joins from asserting what the files do not.
    """
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the tracker's tables with its declared schema."""
    return spark.read.schema(nullable(SCHEMAS[name])).parquet(table_path(tables_dir, name))
