"""Connected components of links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewait.llm.common import Staging


def _relabelled(table: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """The table with ``column`` replaced by its parent where it has one."""
    found = parents.select(F.col("id").alias("_id"), F.col("parent").alias("_parent"))
    joined = table.join(found, F.col(column) == F.col("_id"), "left")
    return joined.withColumn(column, F.coalesce("_parent", column)).select(*table.columns)


def smallest_reachable(links: DataFrame, staging: Staging, label: str) -> DataFrame:
    """For each id in links (a, b), the smallest id it is connected with: rows (id, component).

    Every id joins its smallest neighbour, chains of such steps are shortened,
    and the links are drawn again between what is left. The links shrink by a
    large factor each time, so a few repeats do.
    """
    links = staging.write(links.where("a != b").select("a", "b").distinct(), f"{label}-links0")
    ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    labels = staging.write(ids.select("id", F.col("id").alias("component")), f"{label}-labels0")
    step = 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("parent")).where("parent < id")
        parents = staging.write(parents, f"{label}-parents{step}")
        higher = _relabelled(parents, "parent", parents)
        higher = staging.write(_relabelled(higher, "parent", higher), f"{label}-higher{step}")
        labels = staging.write(_relabelled(labels, "component", higher), f"{label}-labels{step + 1}")
        drawn = _relabelled(_relabelled(links, "a", higher), "b", higher)
        links = staging.write(drawn.where("a != b").distinct(), f"{label}-links{step + 1}")
        for old in ("parents", "higher", "labels", "links"):
            staging.drop(f"{label}-{old}{step}")
        step += 1
    return labels
