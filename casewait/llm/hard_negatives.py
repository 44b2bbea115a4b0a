"""Hard negatives by vertical scans (branch and bound on decomposed vectors).

For an anchor, its positives are the rows of the same label with the highest
scores (inner products of whole-number vectors). A positive's hard negatives
are rows of other labels that score somewhat lower than it: high enough to
mislead, too low to be a match that is just labelled otherwise.

Every task keeps its candidates by column, one array per dimension. An anchor
reads the dimensions in the order of its own largest components and adds up
partial scores. The smallest and largest value of each unread dimension bound
what is still to come, so after every few dimensions the candidates shrink to
those that can still be among the best, or inside a positive's score window.
The survivors' scores are exact in the end.

Anchors are a stated part of the rows. They are read in blocks against all
rows, and a task returns only a few rows per anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewait.llm.common import Staging, matrix_of, number_rows, usable_vectors

#: Anchors read at a time. Only one block is ever on the driver.
ANCHOR_BLOCK = 1024
#: Dimensions read between two looks at the bounds.
STRIDE = 8


def labelled_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Rows (vec_id, label, v) with components floor(scale * x) of the usable vectors that have a label."""
    return usable_vectors(vectors.where("vec_id is not null and label is not null")).select(
        "vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")
    )


class Columns:
    """Candidate vectors by dimension, with each dimension's smallest and largest value."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels = ids, labels
        # Sums of products of doubles are exact below 2**53, and much faster than those of integers.
        peak = float(np.abs(vectors).max(initial=0))
        self.by_dimension = np.ascontiguousarray(vectors.T, np.float64 if peak**2 * vectors.shape[1] < 2**52 else np.int64)
        self.low, self.high = self.by_dimension.min(axis=1), self.by_dimension.max(axis=1)

    def scan(
        self, anchor: np.ndarray, candidates: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow the candidate rows down by ``keep(lowest, highest possible scores)``; returns rows and exact scores."""
        anchor = anchor.astype(self.by_dimension.dtype)
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])[:, order]
        unread = np.cumsum(np.stack([ends.min(axis=0), ends.max(axis=0)])[:, ::-1], axis=1)[:, ::-1]
        unread = np.hstack([unread, np.zeros((2, 1), unread.dtype)])
        partial = np.zeros(len(candidates), self.by_dimension.dtype)
        for start in range(0, len(order), STRIDE):
            if not len(candidates):
                break
            some = order[start : start + STRIDE]
            partial = partial + anchor[some] @ self.by_dimension[some[:, None], candidates]
            least, most = unread[:, min(start + STRIDE, len(order))]
            alive = keep(partial + least, partial + most)
            candidates, partial = candidates[alive], partial[alive]
        return candidates, partial.astype(np.int64)


def _top(scores: np.ndarray, k: int) -> float:
    """The k-th largest score, or minus infinity if there are fewer."""
    return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smallest id."""
    return np.lexsort((ids, -scores))[:k]


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        if batch.num_rows:
            yield Columns(batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix_of(batch.column(2)))


class Anchors:
    """One block of anchors, with what their scans have found so far."""

    def __init__(self, ids: list[int], labels: list[int], vectors: list[list[int]]):
        self.ids, self.labels, self.vectors = ids, labels, np.array(vectors, np.int64)

    def positives(self, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """A task's ``k`` best rows of each anchor's label: (anchor_id, positive_id, score)."""

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in self.ids]
            for columns in _batches(batches):
                for i, own in enumerate(self.ids):
                    ids, scores = found[i]
                    reached = _top(scores, k)
                    rows = np.flatnonzero((columns.labels == self.labels[i]) & (columns.ids != own))
                    rows, new = columns.scan(
                        self.vectors[i], rows, lambda low, high, reached=reached: high >= max(reached, _top(low, k))
                    )
                    ids, scores = np.append(ids, columns.ids[rows]), np.append(scores, new)
                    first = _best(ids, scores, k)
                    found[i] = ids[first], scores[first]
            yield _rows(["anchor_id", "positive_id", "score"], [(np.full(len(s), a), p, s) for a, (p, s) in zip(self.ids, found, strict=True)])

        return find

    def negatives(
        self, positives: dict[int, list[tuple[int, int]]], k: int, window: tuple[int, int]
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """A task's ``k`` best rows of other labels in each positive's window.

        ``positives`` lists (id, score) per anchor; the window is in percent of
        that score. Gives (anchor_id, positive_id, positive_score, negative_id, score).
        """

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = {(a, p): (np.zeros(0, np.int64), np.zeros(0, np.int64)) for a, ps in positives.items() for p, _ in ps}
            for columns in _batches(batches):
                for i, own in enumerate(self.ids):
                    if own not in positives:
                        continue
                    # Whole scores in a window: 100 * score between the two shares of the positive's score.
                    limits = [(-(-window[0] * s // 100), window[1] * s // 100) for _, s in positives[own]]
                    reached = [_top(found[own, p][1], k) for p, _ in positives[own]]

                    def keep(low: np.ndarray, high: np.ndarray, limits: list = limits, reached: list = reached) -> np.ndarray:
                        alive = np.zeros(len(low), bool)
                        for (least, most), bar in zip(limits, reached, strict=True):
                            surely = low[(low >= least) & (high <= most)]
                            alive |= (low <= most) & (high >= max(least, bar, _top(surely, k)))
                        return alive

                    rows, scores = columns.scan(self.vectors[i], np.flatnonzero(columns.labels != self.labels[i]), keep)
                    for (p, _), (least, most) in zip(positives[own], limits, strict=True):
                        inside = (scores >= least) & (scores <= most)
                        ids = np.append(found[own, p][0], columns.ids[rows[inside]])
                        all_scores = np.append(found[own, p][1], scores[inside])
                        first = _best(ids, all_scores, k)
                        found[own, p] = ids[first], all_scores[first]
            score_of = {(a, p): s for a, ps in positives.items() for p, s in ps}
            yield _rows(
                ["anchor_id", "positive_id", "positive_score", "negative_id", "score"],
                [(np.full(len(s), a), np.full(len(s), p), np.full(len(s), score_of[a, p]), n, s) for (a, p), (n, s) in found.items()],
            )

        return find


def _rows(names: list[str], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = zip(*parts, strict=True) if parts else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *c]), pa.int64()) for c in columns], names)


def _ranked(found: DataFrame, group: list[str], tie: str, k: int) -> DataFrame:
    """The ``k`` best rows of each group over all tasks, numbered from 1 in ``rank``."""
    place = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), tie))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)
) -> DataFrame:
    """Hard negatives of every anchor and positive, from rows (vec_id, label, v) with whole-number vectors of equal length.

    An anchor's positives are the first ``positives`` other rows of its label;
    each gets the first ``negatives`` rows of other labels that score between
    the ``window`` shares (in percent) of the positive's score. "First" means
    by highest inner product with the anchor, ties by smallest vec_id. Where
    there are fewer rows, all are returned; an anchor alone in its label, and
    an empty table, give none. Of rows with the same vec_id only the smallest
    (by label, then vector) counts. Other columns are ignored.
    """
    staging = Staging(vectors.sparkSession, "hard-negatives")
    one_each = vectors.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("_row")).select("vec_id", "_row.*")
    rows = staging.write(one_each.select("vec_id", "label", "v"), "rows")
    anchors = staging.write(rows.where(is_anchor).withColumn("all", F.lit(0)), "anchors")
    numbered = number_rows(anchors, "number", ["all"], F.xxhash64("vec_id"), [F.col("vec_id")])
    numbered = staging.write(numbered.withColumn("block", F.floor(F.col("number") / ANCHOR_BLOCK)), "numbered")
    last = numbered.agg(F.max("block")).first()[0]
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, score long"
    folder = f"{staging.folder}/found"
    vectors.sparkSession.createDataFrame([], schema).write.parquet(f"{folder}/block=-1")
    for b in range(0 if last is None else last + 1):
        chosen = numbered.where(F.col("block") == b).select("vec_id", "label", "v").orderBy("vec_id").collect()
        block = Anchors(*(list(c) for c in zip(*chosen, strict=True)))
        near = _ranked(
            rows.mapInArrow(block.positives(positives), "anchor_id long, positive_id long, score long"),
            ["anchor_id"], "positive_id", positives,
        )
        of_anchor: dict[int, list[tuple[int, int]]] = {}
        for r in near.collect():  # a few rows per anchor of the block
            of_anchor.setdefault(r["anchor_id"], []).append((r["positive_id"], r["score"]))
        hard = rows.mapInArrow(block.negatives(of_anchor, negatives, window), schema)
        hard.write.parquet(f"{folder}/block={b}")
    found = vectors.sparkSession.read.schema(schema).parquet(folder)
    return _ranked(found, ["anchor_id", "positive_id"], "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")
    )
