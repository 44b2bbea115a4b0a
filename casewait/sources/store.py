"""Keyed writes on Parquet tables: create, insert, upsert, replace, delete.

Parquet has no MERGE, so a keyed write is expressed as joins and rewrites of
only the partitions a change touches:

1. the changes are reduced to one row per key (the latest by a given order),
2. the stored rows of the touched partitions are read (partition pruning keeps
   the rest of the table out of the plan),
3. stored rows whose key is changed are removed with a ``left_anti`` join and
   the changes are added with ``unionByName``,
4. the merged rows are written to a staging folder and then published
   with dynamic partition overwrite, which replaces exactly those partitions.

The table is always read and written by Spark; the staging step exists
because a job cannot overwrite the files it is reading. Writers are assumed
to be single (one job per table at a time).

While a table is created or staged content is published, a note beside the
table says so. A note appears under its name only when it is complete. A table
whose creation broke off does not count as present and is created again; a
publish that broke off is finished by whoever opens the table next. So a failed
run neither loses stored rows nor leaves half a change.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fresh_folder(parent: str) -> str:
    """A new, uniquely named folder under ``parent`` for one staging copy."""
    return f"{parent.rstrip('/')}/{uuid.uuid4().hex}"


def _file(spark: SparkSession, path: str):
    """A path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _note(path: str) -> str:
    """Where it is noted that the table is being written."""
    return f"{path.rstrip('/')}.writing"


def _take_note(spark: SparkSession, path: str, **what) -> None:
    """Write the note under another name first, then rename it."""
    draft, fs = _file(spark, f"{_note(path)}-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(json.dumps(what).encode())
    out.close()
    note, _ = _file(spark, _note(path))
    # What may stand there is the note of a creation that broke off and starts again, or an empty one.
    if fs.exists(note):
        fs.delete(note, False)
    if not fs.rename(draft, note):
        raise OSError(f"could not write {_note(path)}")


def _read_note(spark: SparkSession, path: str) -> dict | None:
    """What is noted about the table; an empty note says nothing, since no write begins before its note is complete."""
    note, fs = _file(spark, _note(path))
    if not fs.exists(note):
        return None
    noted = fs.open(note)
    text = bytes(noted.readAllBytes()).decode()
    noted.close()
    return json.loads(text) if text else None


def _end_note(spark: SparkSession, path: str) -> None:
    note, fs = _file(spark, _note(path))
    fs.delete(note, False)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a completely written table; finishes a publish that broke off."""
    noted = _read_note(spark, path)
    if noted and noted["what"] == "create":
        return False
    if noted:
        _copy(spark, path, **noted["publish"])
        _end_note(spark, path)
    folder, fs = _file(spark, path)
    names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    return any(name == "_SUCCESS" or name[0] not in "._" for name in names)


def create_table(
    spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()
) -> None:
    """Write a table that does not exist yet, over what a broken first write may have left."""
    _take_note(spark, path, what="create")
    write_table(df, path, partition_by, sort_by, partitions="static")
    _end_note(spark, path)


def _copy(
    spark: SparkSession, path: str, staging: str, schema: str, partition_by: list[str], sort_by: list[str], mode: str,
    emptied: list[str],
) -> None:
    """Write the staged content over the table; ``emptied`` names partitions that have no rows left."""
    declared = T.StructType.fromJson(json.loads(schema))
    write_table(spark.read.schema(declared).parquet(staging), path, partition_by, sort_by, partitions=mode)
    for partition in emptied:
        nothing = spark.createDataFrame([], declared).drop(*partition_by)
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{partition}")


def publish(
    spark: SparkSession,
    staging: str,
    path: str,
    schema: T.StructType,
    partition_by: Sequence[str],
    sort_by: Sequence[str],
    mode: str,
    emptied: Sequence[str] = (),
) -> None:
    """Copy a staged table over ``path``: whole (``static``) or the partitions it holds (``dynamic``).

    The staged copy is plain files; only the published one is laid out in
    partitions, which costs a folder each. A partition without rows is not in the staged copy, so a dynamic publish
    is told which ones were ``emptied`` (as ``column=value``). The staging
    folder, written by this run, is removed afterwards.
    """
    what = {
        "staging": staging, "schema": schema.json(), "partition_by": list(partition_by),
        "sort_by": list(sort_by), "mode": mode, "emptied": list(emptied),
    }
    _take_note(spark, path, what="publish", publish=what)
    _copy(spark, path, **what)
    _end_note(spark, path)
    folder, fs = _file(spark, staging)
    fs.delete(folder, True)


def touched_values(df: DataFrame, column: str) -> list:
    """The different values of a partition column, such as run dates; their number is bounded by the calendar."""
    return [r[0] for r in df.select(column).distinct().collect()]


def only_partitions(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows of the given partitions; literal values let Spark skip all others before reading."""
    return df.where(F.col(column).isin(list(values)) if values else F.lit(False))


def ensure_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    partition_by: Sequence[str] = (),
    seed: DataFrame | None = None,
) -> DataFrame:
    """Create the table if it is absent (optionally from ``seed``); leave existing data alone."""
    if not table_exists(spark, path):
        df = seed if seed is not None else spark.createDataFrame([], schema)
        create_table(spark, df.select([f.name for f in schema.fields]), path, partition_by)
    return read_stored(spark, path, schema)


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored table with its declared schema, columns in declared order."""
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df.select([f.name for f in schema.fields])


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    mode: str = "overwrite",
    partitions: str = "dynamic",
) -> None:
    """Write a whole table (or, with dynamic overwrite, the partitions present in ``df``).

    A partitioned write is rebalanced on the partition columns first: AQE
    then splits a large partition over several tasks (one file each) and
    coalesces small ones, instead of one task per partition value or many
    tiny files per folder.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        # Partition columns lead, so the writer's own grouping by partition
        # keeps this order and each file comes out sorted by ``sort_by``.
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", partitions)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    Written as an aggregation (``max_by`` over a struct), so it is computed
    with a map-side partial aggregate and a hot key never gathers all its
    rows in one task.
    """
    cols = [c for c in df.columns if c not in key]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (
        df.groupBy(*key)
        .agg(F.max_by(F.struct(*cols), order_struct).alias("_row"))
        .select(*key, "_row.*")
        .select(*df.columns)
    )


def earliest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple (see ``latest_per_key``)."""
    cols = [c for c in df.columns if c not in key]
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    return (
        df.groupBy(*key)
        .agg(F.min_by(F.struct(*cols), order_struct).alias("_row"))
        .select(*key, "_row.*")
        .select(*df.columns)
    )


def merge_upsert(stored: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Stored rows with every changed key replaced whole by its change (others kept)."""
    changes = changes.select(*stored.columns)
    kept = stored.join(changes.select(*key), list(key), "left_anti").select(*stored.columns)
    return kept.unionByName(changes)


def merge_insert(stored: DataFrame, new: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Add rows whose key is not stored; returns (table after, conflicting rows)."""
    new = new.select(*stored.columns)
    conflicts = new.join(stored.select(*key), list(key), "left_semi")
    added = new.join(stored.select(*key), list(key), "left_anti")
    return stored.unionByName(added), conflicts


def merge_replace(stored: DataFrame, changes: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Replace stored rows only; returns (table after, change rows whose key is missing)."""
    changes = changes.select(*stored.columns)
    present = changes.join(stored.select(*key), list(key), "left_semi")
    missing = changes.join(stored.select(*key), list(key), "left_anti")
    return merge_upsert(stored, present, key), missing


def increment_field(
    stored: DataFrame, deltas: DataFrame, key: Sequence[str], column: str, delta: str = "delta"
) -> DataFrame:
    """Add the summed ``delta`` of each key to ``column`` of the stored rows with that key.

    Read-modify-write as one join: deltas are summed per key first (map-side),
    keys that are not stored are ignored, other rows and columns are unchanged.
    """
    sums = deltas.groupBy(*key).agg(F.sum(delta).alias("_d"))
    joined = stored.join(sums, list(key), "left")
    bumped = F.when(F.col("_d").isNotNull(), F.col(column) + F.col("_d")).otherwise(F.col(column))
    return joined.withColumn(column, bumped).select(*stored.columns)


def merge_delete(stored: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Stored rows whose key is not listed."""
    return stored.join(keys.select(*key).distinct(), list(key), "left_anti").select(*stored.columns)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored table, or an empty one with the schema when it does not exist yet."""
    if table_exists(spark, path):
        return read_stored(spark, path, schema)
    return spark.createDataFrame([], schema)


def upsert_partitions(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    changes: DataFrame,
    key: Sequence[str],
    partition_col: str,
    staging_path: str,
    sort_by: Sequence[str] = (),
    seed: DataFrame | None = None,
    removed: DataFrame | None = None,
) -> None:
    """Upsert ``changes`` (one row per key) into the partitioned table at ``path``, and delete the ``removed`` keys.

    Only partitions holding a change are read and rewritten: their values are
    put into the filter as literals. Each key must map to one partition value
    (the partition column is derived from the key), which holds for
    observations, whose id starts with the run date. ``removed`` holds the key
    and the partition column, which then must be a date or a number; a key
    that is not stored does nothing.

    When the table does not exist yet, it is created in one write as
    ``seed`` (if given) upserted with the changes, the same content as
    creating it from the seed and then upserting.
    """
    columns = [f.name for f in schema.fields]

    def merged(stored: DataFrame) -> DataFrame:
        if removed is not None:
            stored = merge_delete(stored, removed, key)
        return merge_upsert(stored, changes, key)

    if not table_exists(spark, path):
        base = seed if seed is not None else spark.createDataFrame([], schema)
        create_table(spark, merged(base.select(columns)), path, [partition_col], sort_by)
        return
    changes = changes.select(columns).persist()
    try:
        places = changes.select(partition_col)
        touched = touched_values(places if removed is None else places.union(removed.select(partition_col)), partition_col)
        if not touched:
            return
        stored = only_partitions(read_stored(spark, path, schema), partition_col, touched)
        staging = fresh_folder(staging_path)
        merged(stored).write.parquet(staging)
        left = touched if removed is None else touched_values(read_stored(spark, staging, schema), partition_col)
        emptied = [f"{partition_col}={value}" for value in set(touched) - set(left)]
        publish(spark, staging, path, schema, [partition_col], sort_by, "dynamic", emptied)
    finally:
        changes.unpersist()


def rewrite_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    new_content: DataFrame,
    staging_path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Publish ``new_content`` (which may be derived from the table itself) as the table.

    The content is first written to ``staging_path``, so the job never
    overwrites files it is still reading, then copied over the table.
    Partitions that the new content no longer has are removed.
    """
    staging = fresh_folder(staging_path)
    new_content.select([f.name for f in schema.fields]).write.parquet(staging)
    publish(spark, staging, path, schema, partition_by, sort_by, "static")
    return read_stored(spark, path, schema)


def union_schema_versions(*dfs: DataFrame) -> DataFrame:
    """Documents of different shapes as one table: missing fields (also inside arrays) read as NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def query_documents(spark: SparkSession, docs: DataFrame, view: str, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL text over a table exposed as a temporary view, with named ``:param`` markers.

    Values are bound as parameters, never pasted into the text.
    """
    docs.createOrReplaceTempView(view)
    return spark.sql(sql, args=args or {})
