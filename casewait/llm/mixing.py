"""Mixing document sources to target weights by entropy balancing.

Each source gets a share of the mix by its weight, in words. Entropy balancing
finds the document rates that stay closest to "every document once" while the
source's words add up to its target. They are exponentials of the document's
size, ``min(limit, exp(tilt * size))``, with one tilt per source: a source that
must shrink loses words where that costs the fewest documents.

The tilts solve a convex dual problem. All sources are solved together by
Newton steps in Spark, over the number of documents of each source and size.
The rates are then rounded to whole copies, from the largest size to the
smallest, so that small documents make up for what large ones leave.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewait.llm.common import WORD_PATTERN, Staging, number_rows, read_table

#: Newton steps before the tilts are only halved in, which always ends, and the relative error at which they are done.
NEWTON_STEPS, TOLERANCE = 40, 1e-5


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, limit: int) -> DataFrame:
    """Target words of each source from rows (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words. No target passes ``limit`` times the source's
    words; the excess is shared again among the others. This is water filling:
    the level is the largest one that the sources below their limit could have.
    The table has one row per source.
    """
    order = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    table = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * limit)
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    whole = Window.partitionBy()
    full = F.sum("most").over(by_room) - F.col("most")
    open_weight = F.sum("weight").over(whole) - F.sum("weight").over(by_room) + F.col("weight")
    table = table.withColumn("level", (F.sum("source_size").over(whole) * share - full) / open_weight)
    target = F.least(F.col("most"), F.max("level").over(whole) * F.col("weight")).cast("double")
    return table.select("source", "source_size", target.alias("target"))


def _solve(classes: DataFrame, targets: DataFrame, limit: int, staging: Staging) -> DataFrame:
    """The tilt of each source, by safeguarded Newton steps on the dual problem of all sources at once."""
    state = targets.where((F.col("target") > 0) & (F.col("target") < F.col("source_size") * limit)).select(
        F.col("source").alias("_s"), "target", F.lit(0.0).alias("tilt"),
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"), F.lit(1.0).alias("off"),
    )
    state = staging.write(state, "tilt0")
    scaled = classes.where("size > 0")
    for step in count(1):
        power = F.col("tilt") * F.col("x")
        rate = F.exp(F.least(power, F.log(F.lit(float(limit)))))
        words = F.col("n") * F.col("size") * rate
        slope = F.when(power < F.log(F.lit(float(limit))), words * F.col("x")).otherwise(0.0)
        now = (
            scaled.join(state, F.col("source").eqNullSafe(F.col("_s")))
            .groupBy("_s", "target", "tilt", "low", "high")
            .agg(F.sum(words).alias("words"), F.sum(slope).alias("slope"))
            .withColumn("off", F.abs(F.col("words") - F.col("target")) / F.col("target"))
            .withColumn("low", F.when(F.col("words") < F.col("target"), F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("words") >= F.col("target"), F.col("tilt")).otherwise(F.col("high")))
            .withColumn("newton", F.expr("tilt + (target - words) / nullif(slope, 0)"))
        )
        middle = F.coalesce((F.col("low") + F.col("high")) / 2, F.col("low") * 2 + 1, F.col("high") * 2 - 1)
        within = (F.col("newton") > F.coalesce("low", F.col("newton") - 1)) & (
            F.col("newton") < F.coalesce("high", F.col("newton") + 1)
        )
        far = F.abs(F.col("newton") - F.col("tilt")) > 10 * (1 + F.abs(F.col("tilt")))
        following = F.when(F.col("off") <= TOLERANCE, F.col("tilt")).when(within & ~far & F.lit(step <= NEWTON_STEPS), F.col("newton")).otherwise(middle)
        state = staging.write(now.select("_s", "target", following.alias("tilt"), "low", "high", "off"), f"tilt{step}")
        staging.drop(f"tilt{step - 1}")
        if (state.agg(F.max("off")).first()[0] or 0) <= TOLERANCE:
            break
    return state.select("_s", "tilt")


def _pick() -> Column:
    """A repeatable pseudo-random number of a document, not negative."""
    return F.xxhash64("doc_id").bitwiseAND(F.lit(2**63 - 1))


def _rounded(limit: int):
    """Copies for all documents of each size of one source: at most one row per size."""

    def copies(classes: pd.DataFrame) -> pd.DataFrame:
        classes = classes.sort_values("size", ascending=False)
        wanted, taken, result = 0.0, 0, []
        for size, n, rate in classes[["size", "n", "rate"]].itertuples(index=False):
            wanted += size * n * rate
            k = n if size == 0 else int(np.clip(round((wanted - taken) / size), 0, limit * n))
            taken += k * size
            result.append(k)
        return classes.assign(copies=result)[["source", "size", "n", "copies"]]

    return copies


def mix_documents(
    docs: DataFrame, weights: Sequence[int] = (3, 1, 2), share: float = 1.5, limit: int = 2
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to documents (doc_id, source, text).

    ``copies`` (0 to ``limit``) says how often the mix takes the document.
    Documents without words are taken once; they don't count. A null source is
    a source of its own. Existing columns of these names are replaced.
    """
    staging = Staging(docs.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "copies")]
    narrow = staging.write(docs.select("source", size.alias("size"), _pick().alias("_pick")), "sizes")

    classes = narrow.groupBy("source", "size").agg(F.count("*").alias("n"))
    sums = classes.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("all"))
    targets = staging.write(source_targets(sums.drop("all"), weights, share, limit), "targets")
    means = sums.select(F.col("source").alias("_m"), (F.col("source_size") / F.col("all")).alias("mean"))
    classes = classes.join(means, F.col("source").eqNullSafe(F.col("_m")))
    classes = staging.write(classes.select("source", "size", "n", F.expr("size / nullif(mean, 0)").alias("x")), "classes")

    tilts = _solve(classes, targets, limit, staging)
    # Sources without a tilt are taken whole, as often as the limit says.
    rate = F.coalesce(F.least(F.exp(F.least(F.col("tilt") * F.col("x"), F.lit(50.0))), F.lit(float(limit))), F.lit(float(limit)))
    rated = classes.join(tilts, F.col("source").eqNullSafe(F.col("_s")), "left").select("source", "size", "n", rate.alias("rate"))
    kind = docs.schema["source"].dataType.simpleString()
    copies = staging.write(
        rated.groupBy("source").applyInPandas(_rounded(limit), f"source {kind}, size long, n long, copies long"), "copies"
    )

    # In each class the documents with the lowest hashes get the copies that don't divide evenly.
    # Numbering by the leading bits first keeps the order of the hashes.
    numbered = number_rows(narrow, "_number", ["source", "size"], F.shiftright("_pick", 57), [F.col("_pick")])
    same = F.col("a.source").eqNullSafe(F.col("b.source")) & (F.col("a.size") == F.col("b.size"))
    deals = staging.write(
        numbered.alias("a").join(copies.alias("b"), same).where("_number = copies % n").select(
            F.col("a.source").alias("_source"), F.col("a.size").alias("_size"), F.expr("copies div n").alias("_each"),
            F.col("_pick").alias("_bound"),
        ),
        "deals",
    )
    sized = docs.select(*own, size.alias("size"))
    found = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    of_source = targets.select(F.col("source").alias("_s"), "source_size", "target")
    return (
        sized.join(deals, found)
        .join(of_source, F.col("source").eqNullSafe(F.col("_s")))
        .select(
            *own, "size", "source_size", "target",
            (F.col("_each") + (_pick() < F.col("_bound")).cast("int")).cast("int").alias("copies"),
        )
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's target."""
    mixed = mix_documents(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")
