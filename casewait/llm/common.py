"""Helpers the corpus operators share: reading tables, staging results, numbering rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewait.session import run_dir

#: Words are runs of anything but the ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
#: Spark's setting for the size of the batches that go to Python.
BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Bitmaps that mark ids, and the bits in each of them, as Spark's bitmap functions make them: 8 MB together.
BITMAPS, BITMAP_BITS = 2048, 32768


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession, size: str = "4m") -> None:
    """Send rows to Python in batches of about ``size`` from now on, unless the session has a size of its own.

    An executor holds a batch several times for each of its tasks, so Spark's
    default takes much memory once texts are long.
    """
    if spark.conf.get(BATCH_SIZE, None) is None:
        spark.conf.set(BATCH_SIZE, size)


class Staging:
    """Intermediate tables of one run, written as Parquet under the shared folder.

    A staged table cuts the lineage: a lost executor costs a re-read, not a
    recomputation. Spark also knows its size from the files, so it broadcasts
    a staged table in a join only if it really is small. ``drop`` removes a
    table that a later one has replaced.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.folder = run_dir(spark, name)
        self._written: dict[str, str] = {}

    def write(self, df: DataFrame, label: str) -> DataFrame:
        path = f"{self.folder}/{label}"
        df.write.parquet(path)
        self._written[label] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, label: str) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(label))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def _marked(table: DataFrame, ids: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """The table's rows that may have one of the ids, and those that surely have none, each where it is.

    A join alone would send every row through a shuffle once there are many
    ids, whole texts included. So each id first sets a bit chosen by its hash,
    and all tasks get these bits. Rows whose bit is set are those with an id
    and a few more; only they need a join.
    """
    hashed = F.xxhash64(column)
    bitmap, place = F.pmod(hashed, F.lit(BITMAPS)), F.pmod(F.shiftright(hashed, 32), F.lit(BITMAP_BITS))
    # Dealt out by bitmap first, so that each one is made in one place only.
    marks = ids.select(bitmap.alias("_bitmap"), place.alias("_place")).repartition("_bitmap")
    marks = F.broadcast(marks.groupBy("_bitmap").agg(F.bitmap_construct_agg("_place").alias("_bits")))
    byte = F.conv(F.hex(F.substring("_bits", (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = (bitmap == F.col("_bitmap")) & (F.getbit(byte, place.bitwiseAND(F.lit(7)).cast("int")) == 1)
    return table.join(marks, found, "left_semi"), table.join(marks, found, "left_anti")


def with_ids(table: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of the table whose ``column`` is in the column of that name in ``ids``; few others are moved.

    The ids are read twice: stage them first if they are expensive.
    """
    return _marked(table, ids, column)[0].join(ids, column, "left_semi").select(table.columns)


def without_ids(table: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """Rows of the table whose ``column`` is not in the column of that name in ``ids``; most stay where they are.

    Both inputs are read twice: stage them first if they are expensive.
    """
    possible, others = _marked(table, ids, column)
    return others.union(possible.join(ids, column, "left_anti").select(table.columns))


def number_rows(
    df: DataFrame, into: str, group: Sequence[str], spread: Column, order: Sequence[Column], buckets: int = 64
) -> DataFrame:
    """Give the rows of each group the gapless numbers 0, 1, 2, ... in column ``into``.

    Rows are dealt into ``buckets`` by the integer ``spread``, numbered inside
    each (group, bucket) in the given order, and moved up by the rows of the
    earlier buckets. So no task holds a whole group, and only one count per
    (group, bucket) is summed across buckets. ``df`` is read twice: stage it
    first if it is expensive.
    """
    dealt = df.withColumn("_bucket", F.pmod(spread, F.lit(buckets)).cast("int"))
    earlier = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*group, "_bucket")
        .count()
        .select(
            *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
            F.col("_bucket").alias("_b"),
            F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"),
        )
    )
    same = F.col("_bucket") == F.col("_b")
    for i, g in enumerate(group):
        same &= F.col(g).eqNullSafe(F.col(f"_g{i}"))
    own = Window.partitionBy(*group, "_bucket").orderBy(*order)
    return (
        dealt.withColumn("_own", F.row_number().over(own) - 1)
        .join(starts, same)
        .withColumn(into, (F.col("_start") + F.col("_own")).cast("long"))
        .select(*df.columns, into)
    )


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is not null or empty, holds no null, NaN or infinite component, and has the usual length.

    That is the length most of the usable vectors have (ties: the longest).
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = vectors.where(F.size(column) > 0).where(finite)
    usual = found.groupBy(F.size(column).alias("n")).count().agg(F.max(F.struct("count", "n"))["n"]).first()[0]
    return found.where(F.size(column) == F.lit(usual))


def matrix_of(lists: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix with one row per list."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
