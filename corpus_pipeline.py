"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes the session, the documents its predecessor kept and the
tables folder, and returns documents; the last one returns packed pieces.
``run`` writes each stage's result to the shared folder and reads it again,
so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewait.llm import mixing, near_duplicates, packing, quality_classifier, quality_rules
from casewait.llm.common import Staging, bound_batches, read_table, without_ids


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, learned from the labelled ones among them."""
    bound_batches(spark)
    labels = read_table(spark, tables_dir, "labels").where(~quality_classifier.held_out())
    model = quality_classifier.train(docs, labels)
    return docs.where(model.score(F.col("text")) >= quality_classifier.ACCEPT_AT)


def regular_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    bound_batches(spark)
    return quality_rules.apply_rules(docs).where("kept").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    bound_batches(spark)
    linked = near_duplicates.link_near_duplicates(docs)
    copies = linked.where("doc_id != component_id").select("doc_id").distinct()
    return without_ids(docs, Staging(spark, "distinct-documents").write(copies, "copies"), "doc_id")


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    taken = F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("_copy")
    return mixing.mix_documents(docs).select(*docs.columns, taken).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces with their sequence and place in it."""
    bound_batches(spark)
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", regular_documents),
    ("near-duplicates", distinct_documents),
    ("source mix", mixed_documents),
    ("sequence packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    staging = Staging(spark, "pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = staging.write(stage(spark, docs, tables_dir), f"stage{i}")
    return docs
