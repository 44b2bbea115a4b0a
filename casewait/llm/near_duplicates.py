"""Near-duplicate documents by b-bit MinHash.

1. Each text becomes a set of word shingles and a sketch of it: band values
   that are likely equal for similar sets, and the low bits of 128 minima.
   Documents with equal sets are one node from here on.
2. Nodes that share a band value are candidates. The share of equal low bits,
   corrected for chance, estimates their similarity; pairs that are clearly
   too different are dropped.
3. The others are confirmed on the full shingle sets.

Large groups are never listed as pairs. First every node of a band value is
compared with one hub. What that connects needs no further comparison. Last,
the nodes outside the largest component of a band value are compared with all
nodes of other components there, so no link between components is missed. In a
large group of texts that are just not similar enough, the estimate would let
most of these pairs pass; parity maps of the full sets rule them out.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from casewait.llm import shingles
from casewait.llm.common import Staging, read_table, with_ids
from casewait.llm.components import smallest_reachable

SKETCH = T.StructType(
    [
        T.StructField("n", T.LongType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("bits", T.ArrayType(T.LongType())),
    ]
)
FULL_SET = T.StructType([T.StructField("set", T.BinaryType()), T.StructField("parity", T.ArrayType(T.LongType()))])
#: Rounds in which each band value gets a new hub.
HUB_ROUNDS = 3
#: Standard errors by which an estimate may miss the wanted similarity.
MARGIN = 5


@F.pandas_udf(SKETCH)
def _sketches(texts: pd.Series, words: pd.Series) -> pd.DataFrame:
    rows = [shingles.sketch(shingles.shingle_set(t, w)) for t, w in zip(texts, words, strict=True)]
    return pd.DataFrame(rows, columns=SKETCH.names)


@F.pandas_udf(FULL_SET)
def _sets(texts: pd.Series, words: pd.Series) -> pd.DataFrame:
    sets = [shingles.shingle_set(t, w) for t, w in zip(texts, words, strict=True)]
    return pd.DataFrame([(s.tobytes(), shingles.parity(s)) for s in sets], columns=FULL_SET.names)


@F.pandas_udf(T.BooleanType())
def _similar(a: pd.Series, b: pd.Series, percent: pd.Series) -> pd.Series:
    return pd.Series([shingles.similar(x, y, p) for x, y, p in zip(a, b, percent, strict=True)], dtype=bool)


def _promising(percent: int) -> Column:
    """Whether nodes x and y may be similar enough, by their sizes and the low bits of their minima."""
    words = shingles.MINIMA // 64
    differs = [
        F.bit_count(_any_bit([F.col("x.bits")[w + p * words].bitwiseXOR(F.col("y.bits")[w + p * words]) for p in range(shingles.KEPT_BITS)]))
        for w in range(words)
    ]
    chance = 0.5**shingles.KEPT_BITS
    equal = chance + (1 - chance) * percent / 100
    least = shingles.MINIMA * equal - MARGIN * (shingles.MINIMA * equal * (1 - equal)) ** 0.5
    sizes = 100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")
    return sizes & (F.lit(shingles.MINIMA) - sum(differs[1:], differs[0]) >= least)


def _few_differences(percent: int) -> Column:
    """Whether the parity maps of x and y differ in no more places than those of similar sets can."""
    places = shingles.PARITY_BITS
    differ = [F.bit_count(F.col("x.parity")[i].bitwiseXOR(F.col("y.parity")[i])) for i in range(places // 64)]
    most = (F.col("x.n") + F.col("y.n")) * ((100 - percent) / (100 + percent))
    # In large sets many differences share a place, so fewer places differ than shingles.
    likely = places / 2 * (1 - F.exp(-2 * most / places)) + MARGIN * places**0.5 / 2
    return sum(differ[1:], differ[0]) <= F.least(most + 1e-6, likely)


def _any_bit(values: list[Column]) -> Column:
    """Bitwise or of the values."""
    result = values[0]
    for value in values[1:]:
        result = result.bitwiseOR(value)
    return result


def _hub_pairs(members: DataFrame, round_: int, percent: int) -> DataFrame:
    """Each member of a band value with its hub: the smallest id first, then a random one."""
    order = F.col("id") if round_ == 0 else F.xxhash64("id", "band", F.lit(round_))
    hubs = members.groupBy("band").agg(F.min_by(F.struct("id", "n", "bits", "component"), order).alias("y"))
    pairs = members.select("band", F.struct("id", "n", "bits", "component").alias("x")).join(hubs, "band")
    return pairs.where("x.component != y.component").where(_promising(percent))


def _all_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Members outside the largest component of their band value, with those of other components there."""
    members = members.join(sets.select("id", "parity").distinct(), "id")
    sizes = members.groupBy("band", "component").count()
    main = sizes.groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    node = F.struct("id", "n", "bits", "parity", "component")
    outside = members.join(main, "band").where("component != main").select("band", node.alias("x"))
    same = (F.col("o.band") == F.col("m.band")) & (F.col("x.component") != F.col("y.component"))
    others = members.select("band", node.alias("y")).alias("m")
    return outside.alias("o").join(others, same & _promising(percent) & _few_differences(percent))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components (a, b) of the pairs whose full sets are similar enough."""
    ends = pairs.select(
        F.least("x.id", "y.id").alias("_a"),
        F.greatest("x.id", "y.id").alias("_b"),
        F.least("x.component", "y.component").alias("a"),
        F.greatest("x.component", "y.component").alias("b"),
    ).distinct()
    one = sets.select(F.col("id").alias("_a"), F.col("set").alias("_one"))
    other = sets.select(F.col("id").alias("_b"), F.col("set").alias("_other"))
    full = ends.join(one, "_a").join(other, "_b")
    return full.where(_similar("_one", "_other", F.lit(percent))).select("a", "b")


def link_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of similar documents: (doc_id, n_shingles, component_id), one row per row of ``docs``.

    Documents are linked if their sets of ``words``-word shingles share at
    least ``percent`` percent of their union. ``component_id`` is the smallest
    doc_id that links lead to. A null or empty text has no shingles and links
    to nothing; a text with fewer words is one shingle. Rows that repeat a
    doc_id count as one document with several texts.
    """
    staging = Staging(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text")
    sketched = staging.write(
        docs.select("doc_id", _sketches("text", F.lit(words)).alias("s")).select("doc_id", "s.*"), "sketches"
    )
    nodes = (
        sketched.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("id"), F.min(F.struct("n", "bands", "bits")).alias("s"))
    )
    nodes = staging.write(nodes.select("digest", "id", "s.*"), "nodes")

    banded = nodes.select(F.explode("bands").alias("band"), "id")
    shared = banded.groupBy("band").agg(F.count("*").alias("c")).where("c > 1").select("band")
    members = banded.join(shared, "band").join(nodes.select("id", "n", "bits"), "id")
    members = staging.write(members.select("band", "id", "n", "bits", F.col("id").alias("component")), "members0")
    texts = with_ids(docs, members.select(F.col("id").alias("doc_id")).distinct(), "doc_id")
    sets = staging.write(texts.select(F.col("doc_id").alias("id"), _sets("text", F.lit(words)).alias("s")).select("id", "s.*"), "sets")
    labels = nodes.select("id", F.col("id").alias("component")).distinct()
    for round_ in range(HUB_ROUNDS + 1):
        pairs = _hub_pairs(members, round_, percent) if round_ < HUB_ROUNDS else _all_pairs(members, sets, percent)
        merged = smallest_reachable(_confirmed(pairs, sets, percent), staging, f"round{round_}")
        merged = merged.select(F.col("id").alias("component"), F.col("component").alias("_into"))
        into = F.coalesce("_into", "component").alias("component")
        labels = staging.write(labels.join(merged, "component", "left").select("id", into), f"labels{round_}")
        if round_ < HUB_ROUNDS:
            moved = members.join(merged, "component", "left").select("band", "id", "n", "bits", into)
            open_bands = moved.groupBy("band").agg(F.min("component").alias("l"), F.max("component").alias("h")).where("l < h")
            members = staging.write(moved.join(open_bands.select("band"), "band"), f"members{round_ + 1}")
            staging.drop(f"members{round_}")
    staging.drop("sets")

    of_set = staging.write(nodes.join(labels, "id").select("digest", "component"), "components")
    return sketched.join(of_set, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate components of all documents by two-word shingles; the smallest id of each is kept."""
    linked = link_near_duplicates(read_table(spark, tables_dir, "documents"), words=2)
    return linked.withColumn("kept", F.col("doc_id") == F.col("component_id"))
