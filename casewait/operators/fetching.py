"""Fetching estimates: one request per option and day, landed raw before anything parses it.

A request is a side effect, so its answer is kept as soon as it is there.
``land_responses`` sends only the requests that have not landed yet and appends
their answers to the landed table in one commit. Reading that table, or
landing the same days again, sends nothing. If a run breaks off, its
uncommitted answers are lost and asked for again; a retried task likewise
repeats the requests of its own rows.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casewait.operators.collection import PAIR, option_days
from casewait.sources.store import ensure_table, read_stored
from casewait.sources.tables import API_RESPONSES, nullable

Answer = tuple[int | None, str | None, str | None]
#: Seconds to wait for an answer.
TIMEOUT = 30


def http_get(request: dict, headers: dict) -> Answer:
    """GET the request's ``api_url``; returns (status, body, error)."""
    sent = urllib.request.Request(request["api_url"], headers=headers)
    try:
        with urllib.request.urlopen(sent, timeout=TIMEOUT) as answer:
            return answer.status, answer.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as refused:
        return refused.code, refused.read().decode("utf-8", "replace"), str(refused.reason)


def due_requests(options: DataFrame, days: Column) -> DataFrame:
    """One request per catalog option with an estimate URL and day: ``option_id, rundate, api_url``."""
    return option_days(options.where(F.col("api_url").isNotNull()), days).select(*PAIR, "api_url")


def fetch_responses(
    requests: DataFrame,
    fetch: Callable[[dict, dict], Answer] = http_get,
    headers: dict | None = None,
    partitions: int = 8,
    first_seq: int = 0,
    clock: Callable[[], pd.Timestamp] = lambda: pd.Timestamp.now("UTC").tz_localize(None).floor("us"),
) -> DataFrame:
    """Send every request (option_id, rundate, api_url, ...) on the executors; gives rows of the landed table.

    ``fetch`` gets the request's columns and the headers; a ``Referer`` naming
    the site of the URL is added if there is none. A request that raises
    becomes a row with the error's text, and the others go on. ``partitions``
    bounds how many requests run at once. ``seq`` starts at ``first_seq`` and is
    different in every row. Every action on the result sends the requests
    again: write it first (``land_responses``).
    """
    headers = dict(headers or {})

    def ask(request: dict) -> Answer:
        site = urlsplit(request["api_url"])
        try:
            return fetch(request, {"Referer": f"{site.scheme}://{site.netloc}/", **headers})
        except Exception as failed:
            return None, None, str(failed) or type(failed).__name__

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            asked = [(clock(), ask(request)) for request in batch.drop(columns="seq").to_dict("records")]
            yield pd.DataFrame({
                "seq": batch["seq"],
                "option_id": batch["option_id"],
                "rundate": batch["rundate"],
                "fetched_at": [at for at, _ in asked],
                "http_status": pd.array([status for _, (status, _, _) in asked], dtype="Int32"),
                "body": [body for _, (_, body, _) in asked],
                "error": [error for _, (_, _, error) in asked],
            })

    # Numbered after the shuffle, in the task that sends: only one attempt of it is ever committed.
    dealt = requests.repartitionByRange(partitions, "rundate", "option_id")
    numbered = dealt.withColumn("seq", F.lit(first_seq) + F.monotonically_increasing_id())
    return numbered.mapInPandas(send, nullable(API_RESPONSES))


def land_responses(spark: SparkSession, requests: DataFrame, landing: str, **how) -> DataFrame:
    """Send the requests whose option and day have not landed yet; returns the landed table at ``landing``.

    The table has a folder per run date. ``how`` is passed to ``fetch_responses``.
    """
    landed = ensure_table(spark, landing, nullable(API_RESPONSES), ["rundate"])
    last = landed.agg(F.max("seq")).first()[0]
    pending = requests.join(landed.select(*PAIR), PAIR, "left_anti")
    answers = fetch_responses(pending, first_seq=0 if last is None else last + 1, **how)
    answers.write.mode("append").partitionBy("rundate").parquet(landing)
    return read_stored(spark, landing, nullable(API_RESPONSES))
