"""Language identification on learned subword embeddings, with calibrated rejection.

A text is the average of learned vectors of its hashed words and character
n-grams; a linear softmax layer turns the average into one probability per
language. Vectors and layer are trained together by stochastic gradient
descent in numpy, on whole documents and on short spans of them, so that a
text of two words is judged as soundly as one of a thousand.

Part of the labelled sample is kept back from training. On it the softmax is
calibrated (one temperature), and the score is found from which on the wanted
share of predictions is right. Texts below that score are rejected: they keep
their likeliest language, but ``accepted`` is false.

Training takes a bounded sample of labelled documents
(``TrainingPlan.documents``) and runs in one task; prediction covers the whole text of every row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewait.llm.common import read_table
from casewait.llm.quality_classifier import held_out
from casewait.llm.subwords import bucket_counts
from casewait.llm.training import fit_in_one_task

#: Prediction for texts without a letter.
UNDETERMINED = "und"
#: Words in the short spans that a training document gives besides its whole text.
SPANS = (1, 2, 4, 16)
PREDICTION = T.StructType([T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType())])
MODEL = "languages array<string>, weights binary, offsets binary, temperature double, accept_at double"
COUNTED = T.ArrayType(T.StructType([T.StructField("buckets", T.BinaryType()), T.StructField("counts", T.BinaryType())]))


@dataclass(frozen=True)
class TrainingPlan:
    """How a model is trained.

    ``documents`` bounds the labelled sample, dealt out evenly to the
    languages. Every ``kept_back``-th of its documents is
    for calibration only. ``precision`` is the wanted share of right
    predictions among the accepted.
    """

    documents: int = 2400
    bucket_bits: int = 15
    dimensions: int = 16
    epochs: int = 6
    rate: float = 0.5
    seed: int = 5
    kept_back: int = 5
    precision: float = 0.98


Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: each bucket's share in every language's score, the languages' offsets and the calibration."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray
    temperature: float = 1.0
    accept_at: float = 0.0

    def scores(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Uncalibrated softmax inputs of a text; one without words gets the offsets."""
        if not len(buckets):
            return self.offsets.astype(np.float64)
        return counts @ self.weights[buckets].astype(np.float64) / counts.sum() + self.offsets

    def predict(self, text: Column) -> Column:
        """Likeliest language of a text column and its calibrated probability, as a struct."""
        bits = len(self.weights).bit_length() - 1

        @F.pandas_udf(PREDICTION)
        def predicted(texts: pd.Series) -> pd.DataFrame:
            rows = []
            for t in texts:
                chances = softmax(self.scores(*bucket_counts(t, bits)) / self.temperature)
                rows.append((self.languages[chances.argmax()], float(chances.max())))
            return pd.DataFrame(rows, columns=["language", "score"])

        return predicted(text)


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def _descend(examples: list[Example], languages: list[str], plan: TrainingPlan) -> LanguageModel:
    """Stochastic gradient descent over the examples, one at a time, with a falling rate."""
    random = np.random.default_rng(plan.seed)
    vectors = random.normal(0, 0.1, (1 << plan.bucket_bits, plan.dimensions)).astype(np.float32)
    layer = np.zeros((plan.dimensions, len(languages)), np.float32)
    offsets = np.zeros(len(languages), np.float32)
    steps = plan.epochs * len(examples)
    for step in range(steps):
        if step % len(examples) == 0:
            order = random.permutation(len(examples))
        buckets, counts, language = examples[order[step % len(examples)]]
        rate = np.float32(plan.rate * (1 - step / steps))
        part = (counts / counts.sum()).astype(np.float32)
        average = part @ vectors[buckets]
        error = softmax(average @ layer + offsets)
        error[language] -= 1
        back = layer @ error
        layer -= rate * np.outer(average, error)
        offsets -= rate * np.float32(0.01) * error
        # Shares sum to 1; scaling by their own size keeps long texts' buckets learning as fast as short ones'.
        vectors[buckets] -= (rate / np.float32(part.max())) * np.outer(part, back)
    return LanguageModel(languages, vectors @ layer, offsets)


def _calibrated(model: LanguageModel, examples: list[Example], precision: float) -> LanguageModel:
    """Choose the temperature of least log loss, then the lowest score from which on predictions are precise enough."""
    if not examples:
        return model
    scores = np.array([model.scores(b, c) for b, c, _ in examples])
    truth = np.array([language for _, _, language in examples])
    each = np.arange(len(truth))
    temperatures = 2.0 ** np.arange(-4, 6.25, 0.25)
    losses = [-np.log(softmax(scores / t)[each, truth] + 1e-12).mean() for t in temperatures]
    best = float(temperatures[int(np.argmin(losses))])
    chances = softmax(scores / best)
    order = np.argsort(-chances.max(axis=1), kind="stable")
    right = np.cumsum(chances.argmax(axis=1)[order] == truth[order]) / (each + 1)
    precise = np.flatnonzero(right >= precision)
    accept_at = float(chances.max(axis=1)[order[precise[-1]]]) if len(precise) else 1.0
    return LanguageModel(model.languages, model.weights, model.offsets, best, accept_at)


def fit(documents: list[tuple[str, list[tuple[np.ndarray, np.ndarray]]]], plan: TrainingPlan) -> LanguageModel:
    """Train and calibrate on documents given as (language, bucket counts of the whole text and of its spans)."""
    languages = sorted({language for language, _ in documents})
    groups = [[(b, c, languages.index(language)) for b, c in counted if len(b)] for language, counted in documents]
    kept = [e for i, g in enumerate(groups) if i % plan.kept_back == 0 for e in g]
    used = [e for i, g in enumerate(groups) if i % plan.kept_back for e in g] or kept
    if not used:
        return LanguageModel(languages, np.zeros((1 << plan.bucket_bits, len(languages)), np.float32), np.zeros(len(languages)))
    return _calibrated(_descend(used, languages, plan), kept, plan.precision)


def spans(text: str) -> list[str]:
    """The whole text and one short span per length in ``SPANS``, each from another part of the text."""
    words = text.split()
    starts = [(i + 1) * len(words) // (len(SPANS) + 1) for i in range(len(SPANS))]
    return [text] + [" ".join(words[s : s + n]) for s, n in zip(starts, SPANS, strict=True) if len(words) > n]


@F.pandas_udf(COUNTED)
def _counted(texts: pd.Series, bits: pd.Series) -> pd.Series:
    """Bucket counts of each text and its spans, as packed 32-bit integers."""
    return pd.Series([
        [tuple(a.astype(np.uint32).tobytes() for a in bucket_counts(s, b)) for s in spans(text)]
        for text, b in zip(texts, bits, strict=True)
    ])


def train(docs: DataFrame, plan: TrainingPlan = TrainingPlan()) -> LanguageModel | None:
    """Train on the rows of ``docs`` (doc_id, text, lang) that have a language and a letter in their text.

    Of each language a repeatable choice of rows is taken, by the hash of
    their ids. Without such rows there is no model.
    """
    labelled = docs.where("lang is not null").where(_has_letter("text"))
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("_rows"))
    languages = sizes.count()
    if not languages:
        return None
    wanted = max(1, plan.documents // languages)
    # About twice as many rows as wanted pass this test, so no task ranks a whole language.
    low = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.lit(2 * wanted) / F.col("_rows") * (1 << 40)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", F.md5("text")))
    chosen = labelled.join(sizes, "lang").where(low).select("lang", "text", place.alias("place"))
    chosen = chosen.where(F.col("place") <= wanted)

    def trained(rows: list[tuple]) -> dict:
        model = fit([(lang, [_unpacked(e) for e in counted]) for _, lang, counted in rows], plan)
        return {
            "languages": model.languages, "weights": model.weights.astype(np.float32).tobytes(),
            "offsets": model.offsets.astype(np.float32).tobytes(),
            "temperature": model.temperature, "accept_at": model.accept_at,
        }

    sample = chosen.select("place", "lang", _counted("text", F.lit(plan.bucket_bits)).alias("counted"))
    found = fit_in_one_task(sample, trained, MODEL)
    weights = np.frombuffer(found["weights"], np.float32).reshape(1 << plan.bucket_bits, -1)
    offsets = np.frombuffer(found["offsets"], np.float32)
    return LanguageModel(found["languages"], weights, offsets, found["temperature"], found["accept_at"])


def _unpacked(example: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(example["buckets"], np.uint32), np.frombuffer(example["counts"], np.uint32).astype(np.int64)


def _has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, its probability ``score`` and ``accepted`` to rows with a ``text``.

    Null texts and those without a letter are ``und`` with score 0 and not
    accepted; so is every text if there is no model. Columns of these names
    are replaced, all others are kept.
    """
    own = [c for c in docs.columns if c not in ("lang_pred", "score", "accepted")]
    if model is None:
        found = F.lit(None).cast(PREDICTION)
        accept_at = 1.0
    else:
        found, accept_at = F.when(_has_letter("text"), model.predict(F.col("text"))), model.accept_at
    score = F.coalesce("_found.score", F.lit(0.0))
    return docs.select(*own, found.alias("_found")).select(
        *own,
        F.coalesce("_found.language", F.lit(UNDETERMINED)).alias("lang_pred"),
        score.alias("score"),
        (F.col("_found").isNotNull() & (score >= accept_at)).alias("accepted"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the languages given outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = identify(docs.drop("lang"), train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
