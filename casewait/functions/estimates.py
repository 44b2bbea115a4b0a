"""Column expressions that turn raw estimates into normalised observations.

Everything here is a JVM-side expression (no Python per row), so it runs
inside whole-stage code generation next to the scan that feeds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Outcomes of parsing one landed response or one captured result page.
OK = "ok"
BAD_VALUE = "bad_value"
BAD_JSON = "bad_json"
NO_ESTIMATE = "no_estimate"
NO_RESPONSE = "no_response"
NO_URL = "no_url"
UNPARSED_TEXT = "unparsed_text"

# Message stored on API rows whose value cannot be converted.
API_FAILURE_MESSAGE = "Something happened"

# Units converted to months, with their length in days (30-day months).
WEEKS = "Weeks"
DAYS = "Days"
MONTHS = "Months"

# ASCII digits with at most one dot, at least one digit ("7", "7.5", ".5", "5.").
NUMBER_TEXT = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# ASCII digits only: the text a whole number of weeks or days must have.
WHOLE_TEXT = r"^[0-9]+\z"

# Where the estimate lives inside a response body.
SUBTYPE_PATH = "$.data.processing_time.subtypes[0]"


def observation_id(rundate: Column, option_id: Column) -> Column:
    """``yyyyMMdd`` of the run date followed by the option id padded to >= 4 digits.

    2022-12-25 with option 14 gives ``202212250014``; option 12345 gives
    ``2022122512345``. A non-numeric option id gives NULL.
    """
    num = option_id.try_cast("bigint")
    return F.when(
        num.isNotNull() & rundate.isNotNull(),
        F.concat(F.date_format(rundate, "yyyyMMdd"), F.format_string("%04d", num)),
    )


def to_months(whole: Column, unit: Column) -> Column:
    """Weeks and days, already truncated to whole numbers, expressed in months."""
    w = whole.cast("double")
    return F.when(unit == F.lit(WEEKS), w * F.lit(7.0) / F.lit(30.0)).otherwise(w / F.lit(30.0))


def _is_number_type(vtype: Column) -> Column:
    return vtype.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")


def with_api_estimate(df: DataFrame, body: str = "body", keep_raw: bool = False) -> DataFrame:
    """Parse a response body and add the estimate columns.

    Adds ``outcome`` (ok, bad_value, bad_json, no_estimate, no_response),
    ``publication_date``, ``service_request_date``, ``time_val`` and
    ``time_units`` (set only when the outcome is ok), and with ``keep_raw``
    also ``raw_value`` (the value's JSON text) and ``raw_unit``.

    Rules: the estimate is ``range[1]`` of the first subtype. Weeks and days
    are truncated to whole numbers (a digits-only string counts as a whole
    number, anything else is a bad value) and converted to months. Any other
    unit keeps its value; a string value must be digits with at most one dot.
    A missing subtype, ``range[1]``, value, unit or date key means there is
    no estimate.
    """
    helpers = ["_v", "_s", "_r1", "_val", "_unit_v", "_pub_v", "_srd_v", "_vtype", "_unit",
               "_num", "_text", "_whole", "_passed", "_passes", "_converts", "_outcome"]
    base = [c for c in df.columns if c not in
            {"outcome", "publication_date", "service_request_date", "time_val", "time_units"}]
    # Each stage references the previous one's columns, so every piece of the
    # variant is computed once per row.
    v = df.withColumn("_v", F.try_parse_json(F.col(body)))
    v = v.withColumn("_s", F.try_variant_get(F.col("_v"), SUBTYPE_PATH, "variant"))
    v = v.withColumn("_r1", F.try_variant_get(F.col("_s"), "$.range[1]", "variant"))
    v = v.select(
        "*",
        F.try_variant_get(F.col("_r1"), "$.value", "variant").alias("_val"),
        F.try_variant_get(F.col("_r1"), "$.unit", "variant").alias("_unit_v"),
        F.try_variant_get(F.col("_s"), "$.publication_date", "variant").alias("_pub_v"),
        F.try_variant_get(F.col("_s"), "$.service_request_date", "variant").alias("_srd_v"),
    )
    v = v.select(
        "*",
        F.schema_of_variant(F.col("_val")).alias("_vtype"),
        F.try_variant_get(F.col("_unit_v"), "$", "string").alias("_unit"),
        F.try_variant_get(F.col("_val"), "$", "double").alias("_num"),
        F.try_variant_get(F.col("_val"), "$", "string").alias("_text"),
    )
    is_num = _is_number_type(F.col("_vtype"))
    is_str = F.col("_vtype") == F.lit("STRING")
    text_number = is_str & F.col("_text").rlike(NUMBER_TEXT)
    v = v.select(
        "*",
        F.when(is_num, F.col("_num").try_cast("bigint"))
        .when(is_str & F.col("_text").rlike(WHOLE_TEXT), F.col("_text").try_cast("bigint"))
        .alias("_whole"),
        F.when(is_num, F.col("_num")).when(text_number, F.col("_text").try_cast("double")).alias("_passed"),
        (is_num | (F.col("_vtype") == F.lit("VOID")) | text_number).alias("_passes"),
        F.coalesce(F.col("_unit").isin(WEEKS, DAYS), F.lit(False)).alias("_converts"),
    )
    converts = F.col("_converts")
    v = v.withColumn(
        "_outcome",
        F.when(F.col(body).isNull(), F.lit(NO_RESPONSE))
        .when(F.col("_v").isNull(), F.lit(BAD_JSON))
        .when(
            F.col("_s").isNull()
            | F.col("_r1").isNull()
            | F.col("_val").isNull()
            | F.col("_unit_v").isNull()
            | F.col("_pub_v").isNull()
            | F.col("_srd_v").isNull(),
            F.lit(NO_ESTIMATE),
        )
        .when(converts & F.col("_whole").isNull(), F.lit(BAD_VALUE))
        .when(~converts & ~F.col("_passes"), F.lit(BAD_VALUE))
        .otherwise(F.lit(OK)),
    )
    is_ok = F.col("_outcome") == F.lit(OK)
    dated = F.col("_outcome").isin(OK, BAD_VALUE)
    cols = [
        F.col("_outcome").alias("outcome"),
        F.when(dated, F.try_variant_get(F.col("_pub_v"), "$", "string")).alias("publication_date"),
        F.when(dated, F.try_variant_get(F.col("_srd_v"), "$", "string")).alias("service_request_date"),
        F.when(is_ok, F.when(converts, to_months(F.col("_whole"), F.col("_unit"))).otherwise(F.col("_passed")))
        .alias("time_val"),
        F.when(is_ok, F.when(converts, F.lit(MONTHS)).otherwise(F.col("_unit"))).alias("time_units"),
    ]
    if keep_raw:
        raw_number = F.get_json_object(
            F.col(body), "$.data.processing_time.subtypes[0].range[1].value"
        )
        cols += [
            F.when(is_num, raw_number).otherwise(F.to_json(F.col("_val"))).alias("raw_value"),
            F.col("_unit").alias("raw_unit"),
        ]
    return v.select(*[c for c in base if c not in helpers], *cols)


def with_text_estimate(df: DataFrame, text: str = "range_text") -> DataFrame:
    """Parse the visible estimate text of a result page.

    Line ends (also CR LF) become spaces and the text is split on single spaces. It is valid
    when there are exactly two tokens and the first is ASCII digits with at
    most one dot. Weeks and days must be whole numbers and become months;
    other units keep the number. Adds ``outcome`` (ok, unparsed_text,
    bad_value, no_estimate when the text is NULL), ``time_val``,
    ``time_units`` (set when ok) and ``message`` (the text with newlines as
    spaces, set when the text was found but is not a usable value).
    """
    flat = F.regexp_replace(F.col(text), r"\r\n?|\n", " ")
    tokens = F.split(flat, " ", -1)
    first = F.get(tokens, 0)
    unit = F.get(tokens, 1)
    valid = (F.size(tokens) == 2) & first.rlike(NUMBER_TEXT)
    converts = unit.isin(WEEKS, DAYS)
    outcome = (
        F.when(F.col(text).isNull(), F.lit(NO_ESTIMATE))
        .when(~valid, F.lit(UNPARSED_TEXT))
        .when(converts & ~first.rlike(WHOLE_TEXT), F.lit(BAD_VALUE))
        .otherwise(F.lit(OK))
    )
    is_ok = outcome == F.lit(OK)
    value = F.when(converts, to_months(first.try_cast("bigint"), unit)).otherwise(
        first.try_cast("double")
    )
    return df.select(
        "*",
        outcome.alias("outcome"),
        F.when(is_ok, value).alias("time_val"),
        F.when(is_ok, F.when(converts, F.lit(MONTHS)).otherwise(unit)).alias("time_units"),
        F.when(outcome.isin(UNPARSED_TEXT, BAD_VALUE), flat).alias("message"),
    )
