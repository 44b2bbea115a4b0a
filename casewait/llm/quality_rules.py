"""Quality rules by robust multivariate outliers of text statistics.

Each document gets a vector of transformed text statistics. For each language
and source, the minimum covariance determinant (MCD) method estimates where
ordinary vectors lie, from the half of them that lies closest together. A
document whose Mahalanobis distance from there is too large is rejected.
Each estimate is blended with the wider one, of the language or of all
documents, which counts the more the fewer vectors the group has.

The estimates are refined by concentration steps over all groups at once:
measure every vector's distance, keep the nearer half of each group, and take
mean and covariance of that half. Each step is one aggregation; only sums
per group are shuffled. Equal vectors count once, so a group of copies, however
large, does not become the norm.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewait.llm.common import Staging, read_table

SYMBOLS = "#*$%&|<>"
#: Fewest words, and largest share of repeated words in percent, of a document that passes the base rules.
MIN_WORDS, MAX_REPEATED = 50, 50

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
COUNTS = T.StructType([T.StructField(name, T.LongType()) for name in STATISTICS])

#: The transformed statistics, with the least standard deviation each is given. The floors
#: keep a statistic that is nearly constant in a group from making small differences count.
FEATURES = {
    "length": ("ln(n_words + 1)", 1.0),
    "word_length": ("ln(word_chars / greatest(n_words, 1))", 0.08),
    "symbols": ("sqrt(n_symbols / greatest(n_words, 1))", 0.06),
    "repeated_lines": ("sqrt(n_dup_lines / sqrt(n_words + 1))", 0.12),
    "repeated_words": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.10),
}
#: Squared distance from which a vector is rejected: a chi-squared variable with five degrees
#: of freedom practically never gets there; the margin is for the long tails of short texts.
CUTOFF = 60.0
#: The wider estimate counts as much as this many different vectors of the group's own.
WIDER_WEIGHT = 100
#: An estimate has settled when its center moves by less than this part of the least deviations. The part
#: grows by a tenth with every step, so the steps end.
SETTLED = 0.02


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and repeated words of a text; a null text has none.

    Words are parted by ASCII white space. A repeated line has a word and
    equals an earlier line. A repeated word lies in a run of three words that
    occurs twice or more.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes are split at ASCII white space only
    spaces = sum(map(text.count, " \t\n\v\f\r"))
    lines = Counter(line for line in text.split("\n") if line.strip(" \t\n\v\f\r"))
    runs = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(runs)) < len(runs):
        times = Counter(runs)
        covered = 0  # words before this one are counted
        for i, run in enumerate(runs):
            if times[run] > 1:
                repeated += i + 3 - max(covered, i)
                covered = i + 3
    return (
        len(words),
        len(text) - spaces,
        sum(map(text.count, SYMBOLS)),
        sum(lines.values()) - len(lines),
        repeated,
    )


@F.pandas_udf(COUNTS)
def _counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=STATISTICS, dtype="int64")


# Spark repeats a deterministic function in each filter on its result, which would read every text twice.
_counts = _counts.asNondeterministic()


def base_failed() -> Column:
    """Whether a document is too short or repeats most of its words."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def _distance(center: str, inverse: str) -> Column:
    """Squared Mahalanobis distance of ``x`` with the flattened inverse covariance."""
    p = len(FEATURES)
    off = [F.col("x")[i] - F.col(center)[i] for i in range(p)]
    terms = [off[i] * off[j] * F.col(inverse)[i * p + j] for i in range(p) for j in range(p)]
    return sum(terms[1:], terms[0])


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _inverse(covariances: pd.Series) -> pd.Series:
    """Flattened inverses of flattened covariances, with the least deviations added."""
    floors = np.array([floor for _, floor in FEATURES.values()])
    # The nearer half of normal data is narrower than all of it; 2 makes up for that.
    return pd.Series([np.linalg.inv(2 * c.reshape(len(floors), -1) + np.diag(floors**2)).ravel() for c in covariances])


def _estimate(vectors: DataFrame) -> DataFrame:
    """Center and flattened covariance of the vectors of each unit."""
    p = len(FEATURES)
    sums = [F.avg(F.col("x")[i]).alias(f"m{i}") for i in range(p)]
    sums += [F.avg(F.col("x")[i] * F.col("x")[j]).alias(f"s{i}_{j}") for i in range(p) for j in range(i, p)]
    covariance = [F.col(f"s{min(i, j)}_{max(i, j)}") - F.col(f"m{i}") * F.col(f"m{j}") for i in range(p) for j in range(p)]
    means = F.array(*[f"m{i}" for i in range(p)])
    return vectors.groupBy("unit").agg(*sums).select("unit", means.alias("center"), F.array(*covariance).alias("covariance"))


def _blended(estimate: DataFrame) -> DataFrame:
    """Blend the estimates (unit, wider, n, center, covariance) with those of their wider units, the widest first."""
    share = F.col("n") / (F.col("n") + WIDER_WEIGHT)

    def blend(name: str) -> Column:
        return F.zip_with(name, f"_{name}", lambda own, wide: share * own + (1 - share) * wide).alias(name)

    level = estimate.where("wider is null").select("unit", "center", "covariance")
    blended = level
    for _ in range(len(_units()) - 1):
        wide = level.select(*[F.col(c).alias(f"_{c}") for c in level.columns])
        level = estimate.join(wide, F.col("wider") == F.col("_unit")).select("unit", blend("center"), blend("covariance"))
        blended = blended.unionByName(level)
    return blended.select("unit", "center", _inverse("covariance").alias("inverse"))


def _units() -> list[Column]:
    """Keys of the groups a document belongs to, the narrowest first: language and source, language, all."""
    lang, source = F.col("lang").alias("lang"), F.col("source").alias("source")
    return [F.to_json(F.struct(*[F.lit(i).alias("wide"), *own])) for i, own in enumerate([(lang, source), (lang,), ()])]


def robust_estimates(vectors: DataFrame, staging: Staging) -> DataFrame:
    """Blended MCD center and inverse covariance of each unit.

    ``vectors`` holds the different vectors ``x`` of each ``unit``, with the
    ``wider`` unit around it. The first half of a unit is the one nearest to
    its medians. Concentration steps are repeated until no center moves.
    """
    p = len(FEATURES)
    medians = vectors.groupBy("unit").agg(
        F.count("*").alias("n"), *[F.percentile_approx(F.col("x")[i], 0.5).alias(f"m{i}") for i in range(p)]
    )
    scale = np.diag([1 / floor**2 for _, floor in FEATURES.values()]).ravel().tolist()
    start = medians.select(
        "unit", F.array(*[f"m{i}" for i in range(p)]).alias("center"), F.array(*map(F.lit, scale)).alias("inverse")
    )
    estimate = staging.write(start, "estimate0")
    floors = F.array(*[F.lit(floor) for _, floor in FEATURES.values()])
    step, settled = 0, False
    while not settled:
        step += 1
        measured = vectors.join(estimate, "unit").select("unit", "x", _distance("center", "inverse").alias("d"))
        # Staged, so that Spark sees how small it is: one unit may hold every vector.
        middle = staging.write(measured.groupBy("unit").agg(F.percentile_approx("d", 0.5, 1000).alias("half")), f"middle{step}")
        nearer = measured.join(middle, "unit").where("d <= half").select("unit", "x")
        found = _estimate(nearer).select("*", _inverse("covariance").alias("inverse"))
        found = staging.write(found, f"estimate{step}")
        steps = F.zip_with(found["center"], estimate["center"], lambda new, old: F.abs(new - old))
        moved = F.exists(F.zip_with(steps, floors, lambda by, floor: by / floor), lambda by: by > SETTLED * 1.1**step)
        settled = found.join(estimate, "unit").where(moved).isEmpty()
        estimate = found
        staging.drop(f"estimate{step - 1}")
        staging.drop(f"middle{step}")
    sizes = vectors.groupBy("unit", "wider").agg(F.count("*").alias("n"))
    return staging.write(_blended(staging.write(estimate.join(sizes, "unit"), "sized")), "blended")


def apply_rules(docs: DataFrame) -> DataFrame:
    """Add the text statistics, ``base_failed``, ``distance`` and ``kept`` to documents (text, lang, source).

    Null languages and sources are groups of their own. Columns of these
    names in ``docs`` are replaced.
    """
    staging = Staging(docs.sparkSession, "quality-rules")
    added = [*STATISTICS, "base_failed", "distance", "kept"]
    own = [c for c in docs.columns if c not in added]
    counted = docs.select(*own, _counts("text").alias("_counts")).select(*own, "_counts.*")
    vector = F.transform(F.array(*[F.expr(f) for f, _ in FEATURES.values()]), lambda v: F.round(v, 6)).alias("x")
    narrow = counted.where(~base_failed()).select("lang", "source", vector)
    units = _units()
    nested = [F.struct(u.alias("unit"), w.alias("wider")) for u, w in zip(units, [*units[1:], F.lit(None).cast("string")])]
    vectors = narrow.select(F.explode(F.array(*nested)).alias("_u"), "x").select("_u.*", "x").distinct()
    estimate = robust_estimates(staging.write(vectors, "vectors"), staging)
    judged = counted.withColumn("x", vector)
    for i, unit in enumerate(units):
        own_estimate = estimate.select(F.col("unit").alias(f"_unit{i}"), F.struct("center", "inverse").alias(f"_e{i}"))
        judged = judged.join(own_estimate, unit == F.col(f"_unit{i}"), "left")
    judged = judged.withColumn("_e", F.coalesce("_e0", "_e1", "_e2"))
    return judged.select(
        *own,
        *STATISTICS,
        base_failed().alias("base_failed"),
        _distance("_e.center", "_e.inverse").alias("distance"),
    ).withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= CUTOFF, F.lit(True)))


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and verdict of the quality rules for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return apply_rules(docs).select("doc_id", *STATISTICS, "base_failed", "kept", "distance")
