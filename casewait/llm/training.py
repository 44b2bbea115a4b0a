"""Training a model on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def fit_in_one_task(sample: DataFrame, fit: Callable[[list[tuple]], dict], schema: str) -> dict:
    """Run ``fit`` over a bounded sample in one task, and return the model that it gives.

    Only the model reaches the driver; a lost executor costs one retry. The
    first two columns of the sample order its rows, so reruns agree. ``fit``
    gets the rows as tuples and returns a dictionary of ``schema``; it must
    also accept an empty list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        model = fit(sorted(rows, key=lambda row: row[:2]))
        yield pa.RecordBatch.from_pydict({name: [value] for name, value in model.items()})

    # An empty sample may be planned without any task.
    found = sample.repartition(1).mapInArrow(run, schema).collect()
    return found[0].asDict() if found else fit([])
