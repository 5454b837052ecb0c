"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes all documents that the stage before it kept, as written to Parquet, and returns the columns of
``documents``; the last returns the places of all token pieces. Run it on a folder of landed tables:

    spark-submit corpus_pipeline.py /data/landed /data/out/packed
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from feedframe.llm.packing import packed_documents
from feedframe.llm.secret_spans import train_field, without_secrets
from feedframe.llm.simhash import keep_one_of_each_group
from feedframe.llm.suffix_dedup import without_repeats
from feedframe.llm.texts import FEW_KNOWN
from feedframe.llm.toxicity import train_classifier, without_toxic
from feedframe.session import read_table, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Reject documents that the toxicity classifier, fitted on the table of labels, marks as toxic."""
    return without_toxic(docs, train_classifier(docs, read_table(spark, tables_dir, "labels")), FEW_KNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose SimHash fingerprints link at three or fewer bits."""
    return keep_one_of_each_group(spark, docs, words=3, bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that occur more than once in what is left."""
    return without_repeats(spark, docs, length=200)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens by a mark."""
    return without_secrets(docs, train_field(docs), known=FEW_KNOWN)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the token pieces of all documents in sequences of 4096 tokens."""
    return packed_documents(spark, docs, capacity=4096, known=FEW_KNOWN)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each written to the shared work folder before the next reads it."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


if __name__ == "__main__":
    session = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(session, sys.argv[1]).write.parquet(sys.argv[2])
