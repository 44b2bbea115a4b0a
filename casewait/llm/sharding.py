"""Balanced sharding that keeps linked documents together.

Documents that share a link value (by default: equal texts) are linked.
Balanced label propagation moves them: every document starts in a random
shard, and in each iteration a link's documents go to the shard that most of
them are in already, within the room it has. Iterations go on until nothing
moves. Unlinked documents then even the shards out: shard sizes differ by at
most one row.

Links are never listed as pairs. All documents of a link are neighbours of
each other, so the iterations move counts: one row per link, with its number
of documents in each shard. Room goes to large links first. A link that finds
a shard taken by larger ones moves on in the next iteration, and one larger
than any room left fills as few shards as it can.

Everything is DataFrame code: aggregations, joins and windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewait.llm.common import Staging, number_rows, read_table

#: A link with more rows than this part of a shard has its own turn when room is given out.
LARGE_PART = 64
#: Turns that the smaller links are dealt into.
SMALL_TURNS = 256
#: Iterations after which links that still move are left to the final levelling.
ITERATIONS = 12


def _spread(*columns: str | Column) -> Column:
    """A repeatable pseudo-random number from the given columns."""
    return F.xxhash64(*columns)


def _shard_size(shard: Column, total: int, shards: int) -> Column:
    """Rows that belong into a shard: the first ones take what is left over by an even division."""
    return F.lit(total // shards) + (shard < total % shards).cast("long")


def _links(cells: DataFrame, shards: int, large: int) -> DataFrame:
    """One row per link of several rows: their number (``whole``) and place (``held``, a count per shard), and its turn.

    At most ``LARGE_PART`` links per shard are large enough for a turn of their own.
    """
    counts = F.map_from_entries(F.collect_list(F.struct("home", "n")))
    every = F.sequence(F.lit(0), F.lit(shards - 1))
    links = cells.groupBy("link").agg(F.sum("n").alias("whole"), counts.alias("counts")).where("whole > 1")
    held = F.transform(every, lambda shard: F.coalesce(F.try_element_at("counts", shard), F.lit(0).cast("long")))
    links = links.select("link", "whole", held.alias("held"))
    by_size = Window.orderBy(F.desc("whole"), "link")
    own_turn = links.where(F.col("whole") > large).withColumn("turn", F.row_number().over(by_size))
    shared_turn = F.lit(LARGE_PART * shards + 1) + F.pmod(_spread("link"), F.lit(SMALL_TURNS)).cast("int")
    return own_turn.unionByName(links.where(F.col("whole") <= large).withColumn("turn", shared_turn))


def _taken(links: DataFrame, shards: int) -> DataFrame:
    """Per turn, the rows that links of this and earlier turns have in each shard; a few hundred rows per shard at most."""
    held = [F.sum(F.col("held")[shard]).alias(f"s{shard}") for shard in range(shards)]
    so_far = Window.orderBy("turn")
    sums = [F.sum(f"s{shard}").over(so_far) for shard in range(shards)]
    return links.groupBy("turn").agg(*held).select("turn", F.array(*sums).alias("taken"))


def _one_iteration(links: DataFrame, total: int, shards: int) -> DataFrame:
    """Move every link to the shard with room for all of it that holds most of it; ``moved`` tells if it changed.

    If no shard has that much room, the link fills those with the most.
    """

    def offer(shard: Column) -> Column:
        held = F.get("held", shard)
        room = F.greatest(_shard_size(shard, total, shards) - F.get("taken", shard) + held, F.lit(0))
        fits = room >= F.col("whole")
        return F.struct(
            fits.alias("fits"), F.when(~fits, room).alias("rest"), held.alias("held"), _spread("link", shard).alias("tie"),
            shard.alias("shard"), room.alias("room"),
        )

    every = F.sequence(F.lit(0), F.lit(shards - 1))
    offered = links.join(F.broadcast(_taken(links, shards)), "turn").withColumn("offers", F.transform(every, offer))
    best = F.array_max("offers")

    def filled(own: Column) -> Column:
        better = F.filter("offers", lambda other: other > own)
        ahead = F.aggregate(better, F.lit(0).cast("long"), lambda rows, other: rows + other["room"])
        return F.greatest(F.least(own["room"], F.col("whole") - ahead), F.lit(0))

    united = F.transform("offers", lambda own: F.when(own["shard"] == F.col("best.shard"), F.col("whole")).otherwise(0))
    placed = F.when(F.col("best.fits"), united).otherwise(F.transform("offers", filled))
    now = offered.withColumn("best", best).select("link", "whole", "turn", "held", placed.alias("now"))
    return now.select("link", "whole", "turn", F.col("now").alias("held"), (F.col("now") != F.col("held")).alias("moved"))


def assign_shards(rows: DataFrame, link: str, tie: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Rows with equal ``link`` are linked; a null link links to nothing. Shard
    sizes differ by at most one row. ``tie`` is a column that tells rows
    apart, so reruns agree. An empty table gives an empty result. Columns
    named ``shard`` or ``slot`` in the input are replaced.
    """
    staging = Staging(rows.sparkSession, "shards")
    rows = rows.drop("shard", "slot")
    own = rows.columns
    home = F.pmod(_spread(tie, link), F.lit(shards)).cast("int")
    placed = staging.write(rows.withColumn("_home", home), "rows")
    total = placed.count()
    cells = placed.where(F.col(link).isNotNull()).groupBy(F.col(link).alias("link"), F.col("_home").alias("home"))
    cells = staging.write(cells.agg(F.count("*").alias("n")), "cells")
    links = staging.write(_links(cells, shards, total // (LARGE_PART * shards)), "links")
    for i in range(ITERATIONS):
        links = staging.write(_one_iteration(links, total, shards), f"links{i}")
        if links.where("moved").isEmpty():
            break

    # Joined by link and first shard, so that the rows of a large link are spread over tasks.
    united = F.array_max("held") == F.col("whole")
    target = F.when(united, F.array_position("held", F.col("whole")) - 1).cast("int")
    homes = cells.join(links.select("link", target.alias("_target")), "link").select(
        F.col("link").alias(link), F.col("home").alias("_home"), "_target", F.lit(True).alias("_linked")
    )
    linked = staging.write(placed.join(homes, [link, "_home"], "left"), "linked")
    whole = linked.where("_linked is null or _target is not null").select(
        *own, F.coalesce("_target", "_home").alias("_wanted"), F.col("_linked").isNull().alias("_free")
    )
    parts = links.where(~united).select(F.col("link").alias(link), "held", F.posexplode("held").alias("_wanted", "_n"))
    first = F.aggregate(F.slice("held", F.lit(1), F.col("_wanted")), F.lit(0).cast("long"), lambda rows, n: rows + n)
    parts = staging.write(parts.where("_n > 0").select(link, "_wanted", "_n", first.alias("_first")), "parts")
    divided = linked.where("_linked and _target is null").select(*own)
    numbered = number_rows(divided, "_rank", [link], _spread(tie, link), [F.col(tie)])
    cut = numbered.join(parts, link).where("_rank >= _first and _rank < _first + _n")
    cut = cut.select(*own, "_wanted", F.lit(False).alias("_free"))
    return _level(staging, staging.write(whole.unionByName(cut), "wanted"), own, link, tie, shards, total)


def _level(
    staging: Staging, wanted: DataFrame, own: list[str], link: str, tie: str, shards: int, total: int
) -> DataFrame:
    """Make shard sizes even: rows beyond a shard's size, unlinked ones first, fill the others' open slots."""
    half = 64
    # Linked rows take the lower buckets, so they stay and unlinked rows leave.
    bucket = F.pmod(_spread(link, tie), F.lit(half)) + F.when(F.col("_free"), F.lit(half)).otherwise(0)
    numbered = number_rows(wanted, "_rank", ["_wanted"], bucket, [F.col(tie), F.col(link)], 2 * half)
    numbered = staging.write(numbered, "numbered")
    stays = F.col("_rank") < _shard_size(F.col("_wanted"), total, shards)

    kept = numbered.where(stays).select(*own, F.col("_wanted").alias("shard"), F.col("_rank").alias("slot"))
    leaving = number_rows(
        numbered.where(~stays).withColumn("_all", F.lit(0)), "_queue", ["_all"], _spread(link), [F.col(link), F.col(tie)]
    )
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    held = numbered.where(stays).groupBy(F.col("_wanted").alias("shard")).agg(F.count("*").alias("held"))
    open_slots = (  # one row per shard
        rows_of(staging, shards)
        .join(held, "shard", "left")
        .withColumn("held", F.coalesce("held", F.lit(0)))
        .withColumn("open", _shard_size(F.col("shard"), total, shards) - F.col("held"))
        .withColumn("first", F.coalesce(F.sum("open").over(earlier), F.lit(0)))
        .where("open > 0")
    )
    found = (F.col("_queue") >= F.col("first")) & (F.col("_queue") < F.col("first") + F.col("open"))
    filled = leaving.join(F.broadcast(open_slots), found).select(
        *own, "shard", (F.col("held") + F.col("_queue") - F.col("first")).alias("slot")
    )
    return kept.unionByName(filled)


def rows_of(staging: Staging, shards: int) -> DataFrame:
    """The shard numbers as a table."""
    return staging.spark.range(shards).select(F.col("id").cast("int").alias("shard"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """All documents in shards of equal row counts, equal texts together where they fit.

    ``size`` is the text's UTF-8 bytes plus 8. A null text counts as empty.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(data) + 8).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"),
        F.md5(data).alias("text_digest"),
    )
    return assign_shards(docs, "text_digest", "doc_id", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
