"""Quality classifier on learned subword embeddings.

A document is the average of learned vectors of its words and of the
character n-grams inside them. Both are hashed into a fixed number of
buckets, so any text in any language has a vector. A softmax layer turns the
average into the probability of good quality. Vectors and layer are trained
together by stochastic gradient descent in numpy.

Training takes a bounded sample of labelled documents (``TrainingPlan.documents``)
and runs in one task; only the model reaches the driver. Scoring covers the whole text
of every document. Since the softmax of two classes depends only on the
difference of their scores, which is linear in the averaged vectors, a
trained model scores with one number per bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewait.llm.common import read_table
from casewait.llm.subwords import bucket_counts, text_buckets
from casewait.llm.training import fit_in_one_task

#: A document counts as good from this score on.
ACCEPT_AT = 0.7

COUNTED = T.StructType([T.StructField("buckets", T.BinaryType()), T.StructField("counts", T.BinaryType())])


@dataclass(frozen=True)
class TrainingPlan:
    """How a model is trained; ``documents`` bounds the labelled sample."""

    documents: int = 4000
    bucket_bits: int = 15
    dimensions: int = 8
    steps: int = 20_000
    rate: float = 1.0
    seed: int = 17


@F.pandas_udf(COUNTED)
def _counted(texts: pd.Series, bits: pd.Series) -> pd.DataFrame:
    """Buckets and their counts of each text, as packed 32-bit integers."""
    rows = [[a.astype(np.uint32).tobytes() for a in bucket_counts(t, b)] for t, b in zip(texts, bits, strict=True)]
    return pd.DataFrame(rows, columns=["buckets", "counts"])


@dataclass(frozen=True)
class SubwordModel:
    """A trained model: each bucket's share in the score difference of the two classes, and its offset."""

    weights: np.ndarray
    offset: float

    @property
    def bits(self) -> int:
        return len(self.weights).bit_length() - 1

    def probability(self, text: str | None) -> float:
        """Probability that the text is good; a text without words gets the base rate."""
        total, n = 0.0, 0
        for found in text_buckets(text, self.bits):
            total += float(self.weights[found].sum(dtype=np.float64))
            n += len(found)
        return float(1 / (1 + np.exp(-np.clip(total / max(n, 1) + self.offset, -50, 50))))

    def score(self, text: Column) -> Column:
        """The probability of a text column as a column."""

        @F.pandas_udf(T.DoubleType())
        def probabilities(texts: pd.Series) -> pd.Series:
            return pd.Series([self.probability(t) for t in texts], dtype="float64")

        return probabilities(text)


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], plan: TrainingPlan) -> SubwordModel:
    """Train on (buckets, counts, label) examples by stochastic gradient descent.

    Labels are 0 or 1. With one class only, or no example, the model returns
    that class's smoothed share for every text.
    """
    random = np.random.default_rng(plan.seed)
    vectors = random.uniform(-0.5, 0.5, (1 << plan.bucket_bits, plan.dimensions)).astype(np.float32)
    layer = np.zeros((2, plan.dimensions), np.float32)
    good = sum(label for _, _, label in examples)
    share = (good + 1) / (len(examples) + 2)
    bias = np.log(np.array([1 - share, share], np.float32))
    examples = [(b, c / c.sum(), label) for b, c, label in examples if len(b)]
    if 0 < good < len(examples):
        for step in range(plan.steps):
            if step % len(examples) == 0:
                order = random.permutation(len(examples))
            rate = np.float32(plan.rate * (1 - step / plan.steps))
            buckets, part, label = examples[order[step % len(examples)]]
            part = part.astype(np.float32)
            average = part @ vectors[buckets]
            scores = layer @ average + bias
            wrong = np.exp(scores - scores.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            back = wrong @ layer
            layer -= rate * np.outer(wrong, average)
            bias -= rate * np.float32(0.1) * wrong
            # Sums of shares are 1, so the step is spread over the document's buckets as it is averaged.
            vectors[buckets] -= (rate * len(buckets) ** 0.5) * part[:, None] * back
    return SubwordModel((vectors @ (layer[1] - layer[0])).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, plan: TrainingPlan = TrainingPlan()) -> SubwordModel:
    """Train on the texts of ``docs`` (doc_id, text) labelled by ``labels`` (doc_id, quality).

    The sample is the ``plan.documents`` labelled rows whose ids hash lowest,
    so reruns agree. Null labels are ignored.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(plan.documents)
    )
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # at most plan.documents rows
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "quality", _counted("text", F.lit(plan.bucket_bits)).alias("found"))
    )

    def trained(rows: list[tuple]) -> dict:
        examples = [(np.frombuffer(b, np.uint32), np.frombuffer(c, np.uint32), int(q)) for _, q, b, c in rows]
        model = fit(examples, plan)
        return {"weights": model.weights.tobytes(), "offset": model.offset}

    found = fit_in_one_task(sample.select("doc_id", "quality", "found.*"), trained, "weights binary, offset double")
    return SubwordModel(np.frombuffer(found["weights"], np.float32), found["offset"])


def held_out() -> Column:
    """Whether a document is kept out of training: a quarter of all ids, by checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``ACCEPT_AT`` on)."""
    scored = docs.withColumn("score", model.score(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_AT).cast("int"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    scored = score_documents(docs, train(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
