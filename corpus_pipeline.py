"""Prepare a text corpus for training: filter, deduplicate, mix and pack.

``STAGES`` lists the steps in order. Each takes (spark, docs, table_dir) and returns a DataFrame; all but
the last return documents with the columns they came with. ``run`` writes every stage's result to
the shared folder and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featureflow.llm.fuzzy_lines import drop_similar_lines
from featureflow.llm.mixing import mixed_documents
from featureflow.llm.packing import pack_documents
from featureflow.llm.simhash import one_of_each_group
from featureflow.llm.toxicity import drop_toxic
from featureflow.session import job_folder, read_table


def without_toxic(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that the labelled examples don't mark as toxic."""
    return drop_toxic(docs, read_table(spark, table_dir, "labels"))


def without_similar_lines(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents without lines that earlier ones already hold; ``n_chars`` follows the text."""
    rows = drop_similar_lines(docs)
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return rows.select(*[new.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return one_of_each_group(docs)


def mixed(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents in the order of the training stream, small sources repeated to meet their weight."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Token sequences of fixed length, and each document's places in them."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_similar_lines),
    ("simhash near-dedup", without_near_duplicates),
    ("source mixing", mixed),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, table_dir, "documents")
    folder = job_folder(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, table_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
