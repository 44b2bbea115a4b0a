"""All stages of the corpus pipeline on a small made-up corpus, with the rows that each one keeps."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from casewait.llm import common
from casewait.llm.common import BATCH_SIZE, bound_batches, read_table

ALPHABET = ["ka", "lo", "mi", "ne", "su", "ta", "ri", "vo"]


def _text(rng, n):
    return " ".join("".join(rng.choices(ALPHABET, k=3)) for _ in range(n))


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rng = random.Random(8)
    good = {i: _text(rng, rng.randint(80, 200)) for i in range(120)}
    bad = {i: " ".join(f"buy{rng.choice('xyz')} click{rng.randint(0, 9)}" for _ in range(60)) for i in range(200, 260)}
    noisy = {300: " ".join(w + "####" for w in good[5].split()[:80])}
    copies = {400: good[7], 401: good[7] + " more", 402: good[8]}
    odd = {500: None, 501: ""}
    rows = [(i, t, "en", "ab"[i % 2], 0 if t is None else len(t)) for d in (good, bad, noisy, copies, odd) for i, t in d.items()]
    labels = [(i, 1, 0) for i in good] + [(i, 0, 0) for i in bad]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept, docs = {}, read_table(spark, str(tmp_path), "documents")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{number}")
        docs = spark.read.parquet(f"{tmp_path}/stage{number}")
        kept[name] = {r["doc_id"] for r in docs.collect()}
    clean = set(good) | set(copies)
    assert clean <= kept["quality classifier"] and not kept["quality classifier"] & set(bad)
    assert clean == kept["quality rules"]
    assert kept["near-duplicates"] == set(good)
    assert kept["source mix"] <= set(good) and len(kept["source mix"]) > len(good) / 2
    assert kept["sequence packing"] == kept["source mix"]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.collect()} == kept["sequence packing"]


def test_dropping_copies_leaves_the_other_texts_where_they_are(spark):
    words = "transform(sequence(1, 40), i -> concat('w', pmod(hash(id % 190, i), 100000)))"
    docs = spark.range(0, 200, 1, 4).selectExpr("id as doc_id", f"array_join({words}, ' ') as text")
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as if there were too many copies to send to every task
    try:
        kept = corpus_pipeline.distinct_documents(spark, docs, "").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(threshold, before)
    assert sorted(r["doc_id"] for r in kept) == list(range(190))
    origins = {}
    for r in kept:
        origins.setdefault(r["task"], []).append(r["doc_id"] // 50)
    assert sum(len(found) for found in origins.values() if len(set(found)) == 1) >= 185


def test_rows_with_and_without_ids_are_those_of_plain_joins(spark, monkeypatch):
    monkeypatch.setattr(common, "BITMAPS", 1)  # many rows share a bit with an id
    rows = spark.range(0, 60000, 1, 3).selectExpr("nullif(id % 50000, 7) as k", "id as v")
    ids = spark.range(0, 90000, 3).selectExpr("nullif(id, 9) as k")
    for select, kind in ((common.with_ids, "left_semi"), (common.without_ids, "left_anti")):
        found, expected = select(rows, ids, "k"), rows.join(ids, "k", kind).select("k", "v")
        assert found.columns == ["k", "v"]
        assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()
    assert common.without_ids(rows, ids.limit(0), "k").count() == 60000


def test_long_texts_reach_python_in_small_batches(spark):
    before = spark.conf.get(BATCH_SIZE, None)
    spark.conf.unset(BATCH_SIZE)
    try:
        bound_batches(spark)
        texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('abcdefgh', 500) as text")
        sizes = texts.mapInArrow(lambda batches: (b.from_pydict({"bytes": [b.nbytes]}) for b in batches), "bytes long")
        found = [r["bytes"] for r in sizes.collect()]
        assert sum(found) >= 3000 * 4000 and max(found) < 5_000_000
        bound_batches(spark, "1m")
        assert spark.conf.get(BATCH_SIZE) == "4m"
    finally:
        spark.conf.unset(BATCH_SIZE)
        if before:
            spark.conf.set(BATCH_SIZE, before)
