"""Exact top-k search over whole-number vectors by distributed histogram selection.

Every query is scored against every candidate, in blocks of queries. The k-th
best score of each query is located by refining a global histogram: tasks
count their scores in coarse bins, Spark sums the counts, and the bin holding
the k-th score is split again until it is a single value. A last pass returns
only what lies above that value, and ties at it by smallest id. So a task sends
a few rows per query, and no ranking of all scores is ever made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewait.llm.common import Staging, number_rows, read_table

#: Queries scored at a time. Only one block is ever on the driver.
QUERY_BLOCK = 1024
#: A histogram has 2 to the power of this many bins.
BIN_BITS = 13
#: Scores computed at a time in a task.
CELLS = 1 << 22


def whole_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Rows (vec_id, v) with components floor(scale * x).

    Vectors that are null, empty or hold null, NaN or infinite components are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where("vec_id is not null and size(embedding) > 0").where(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")
    )


class QueryBlock:
    """Some queries as one matrix per vector length, with their numbers in the block."""

    def __init__(self, rows: list, largest: int):
        self.ids = np.array([r["vec_id"] for r in rows], np.int64)
        lengths = np.array([len(r["v"]) for r in rows])
        self.by_length = {}
        for n in np.unique(lengths).tolist():
            numbers = np.flatnonzero(lengths == n)
            # Products of doubles are exact below 2**53, and much faster than those of integers.
            kind = np.float64 if largest * largest * n < 2**53 else np.int64
            self.by_length[n] = numbers, np.array([rows[i]["v"] for i in numbers], kind)

    def scores(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield query numbers, candidate ids, their scores, and which of them count (a query is not its own candidate)."""
        for batch in batches:
            ids, lists = batch.column(0).to_numpy(), batch.column(1)
            lengths, flat = lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            starts = np.cumsum(lengths) - lengths
            for n, (numbers, queries) in self.by_length.items():
                rows = np.flatnonzero(lengths == n)
                step = max(1, CELLS // len(numbers))
                for i in range(0, len(rows), step):
                    some = rows[i : i + step]
                    candidates = flat[starts[some][:, None] + np.arange(n)].astype(queries.dtype)
                    scores = (queries @ candidates.T).astype(np.int64)
                    yield numbers, ids[some], scores, self.ids[numbers][:, None] != ids[some]


def _counter(block: QueryBlock, floor: int, shift: int, inside: np.ndarray | None, need: np.ndarray) -> Callable:
    """A task's part of the histogram: only the upper bins that can hold the ``need``-th score of a query."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = np.zeros((len(block.ids), 1 << BIN_BITS), np.int64)
        for numbers, _, scores, counts in block.scores(batches):
            at = (scores - floor) >> shift
            if inside is not None:
                counts &= (at >> BIN_BITS) == inside[numbers][:, None]
            at = (at & ((1 << BIN_BITS) - 1)) + (np.arange(len(numbers)) << BIN_BITS)[:, None]
            bins[numbers] += np.bincount(at[counts], minlength=len(numbers) << BIN_BITS).reshape(len(numbers), -1)
        above = np.cumsum(bins[:, ::-1], axis=1)[:, ::-1] - bins
        query, found = np.nonzero((bins > 0) & (above < need[:, None]))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(found), pa.array(bins[query, found])], ["q", "bin", "n"])

    return count


def _kth_scores(candidates: DataFrame, block: QueryBlock, k: int, bound: int) -> np.ndarray:
    """The k-th best score of each query of the block, or the least possible one if it has fewer candidates."""
    bits = max(1, (2 * bound).bit_length())
    rounds = -(-bits // BIN_BITS)
    inside, need = None, np.full(len(block.ids), k, np.int64)
    so_far = Window.partitionBy("q").orderBy(F.desc("bin"))
    for i in range(rounds):
        counted = candidates.mapInArrow(
            _counter(block, -bound, (rounds - 1 - i) * BIN_BITS, inside, need), "q long, bin long, n long"
        )
        missing = F.element_at(F.array(*map(F.lit, need.tolist())), (F.col("q") + 1).cast("int"))
        rows = (
            counted.groupBy("q", "bin")
            .agg(F.sum("n").alias("n"))
            .withColumn("above", F.sum("n").over(so_far) - F.col("n"))
            .where(F.col("above") < missing)
            .groupBy("q")
            .agg(F.min("bin").alias("bin"), F.max("above").alias("above"))
            .collect()
        )
        found = np.zeros(len(block.ids), np.int64)
        for r in rows:
            found[r["q"]] = r["bin"]
            need[r["q"]] -= r["above"]
        inside = found if inside is None else (inside << BIN_BITS) + found
    return inside - bound


def _selector(block: QueryBlock, kth: np.ndarray, k: int) -> Callable:
    """A task's candidates above the k-th score, and its k smallest ids at it."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, ids, scores, counts in block.scores(batches):
            limit = kth[numbers][:, None]
            query, row = np.nonzero(counts & (scores > limit))
            tied, at = np.nonzero(counts & (scores == limit))
            order = np.lexsort((ids[at], tied))
            tied, at = tied[order], at[order]
            place = np.arange(len(tied)) - np.searchsorted(tied, tied)
            query, row = np.append(query, tied[place < k]), np.append(row, at[place < k])
            columns = [block.ids[numbers[query]], ids[row], scores[query, row]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return select


def nearest(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query, ranked from 1.

    Both tables hold ``vec_id`` and whole-number vectors ``v``. Ties go to
    smaller ids; a query is not its own candidate. Candidates of another
    length than the query don't count. Without queries or candidates the
    result is empty.
    """
    staging = Staging(queries.sparkSession, "vector-search")
    candidates = staging.write(candidates.select("vec_id", "v"), "candidates")
    numbered = number_rows(
        staging.write(queries.select("vec_id", "v").withColumn("all", F.lit(0)), "queries"),
        "number", ["all"], F.xxhash64("vec_id"), [F.col("vec_id"), F.col("v")],
    )
    numbered = staging.write(numbered.withColumn("block", F.floor(F.col("number") / QUERY_BLOCK)), "numbered")
    size = F.array_max(F.transform("v", lambda x: F.abs(x)))
    largest, longest = candidates.unionByName(numbered.select("vec_id", "v")).agg(F.max(size), F.max(F.size("v"))).first()
    blocks = numbered.agg(F.max("block")).first()[0]
    schema, folder = "query_id long, vec_id long, score long", f"{staging.folder}/found"
    queries.sparkSession.createDataFrame([], schema).write.parquet(f"{folder}/block=-1")
    for i in range(0 if blocks is None else blocks + 1):
        rows = numbered.where(F.col("block") == i).select("vec_id", "v").orderBy("vec_id").collect()
        block = QueryBlock(rows, largest)
        kth = _kth_scores(candidates, block, k, largest * largest * longest + 1)
        candidates.mapInArrow(_selector(block, kth, k), schema).write.parquet(f"{folder}/block={i}")
    found = queries.sparkSession.read.schema(schema).parquet(folder)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str, k: int = 10, every: int = 100) -> DataFrame:
    """The nearest embeddings of every embedding whose id is divisible by ``every``."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    return nearest(vectors.where(F.col("vec_id") % every == 0), vectors, k)
