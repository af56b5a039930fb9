"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before it kept, and the folder of
tables for what else it needs, and returns documents with the same columns; the
last one returns packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgcube.llm.decontaminate import drop_contaminated
from kgcube.llm.jobs import tokenizer_path
from kgcube.llm.packing import pack_powers_of_two
from kgcube.llm.quality import drop_rejected
from kgcube.llm.secrets import mask_secrets
from kgcube.llm.simhash import first_of_each_group
from kgcube.plans.workspace import new_run_dir, read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality classifier rejects as poor or toxic."""
    return drop_rejected(docs, read_table(spark, tables, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return first_of_each_group(docs, words=4, most_bits=4)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials in texts by a mask."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut the documents' tokens into sequences of power-of-two lengths up to 2,048."""
    return pack_powers_of_two(docs, tokenizer_path("word_bpe_49k.json"), end_id=1)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicate documents", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("secret scan", mask_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored before the next stage reads it."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES:
        path = new_run_dir(spark, "corpus-stage")
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
