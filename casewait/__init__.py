"""casewait: a Spark-native tracker of published case processing times.

The library flattens a crawled hierarchy of forms, categories and offices into an
option catalog, turns landed API responses and captured result pages into
unit-normalised daily observations, stores them with replay-safe keyed writes
(batch or Structured Streaming), and answers history, series, trend and
activity questions with the DataFrame API.

Layout:
  sources/    declared table schemas, readers and keyed writes on Parquet
  functions/  column expressions (ids, unit normalisation, JSON and HTML parsing)
  operators/  DataFrame -> DataFrame building blocks
  plans/      runnable jobs: read tables, compose operators, write results
  streaming/  the incremental (Structured Streaming) variants of the jobs
"""

__version__ = "0.1.0"
