"""Ready-made corpus jobs over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgcube.llm.decontaminate import find_passages
from kgcube.llm.divergence import judge_texts
from kgcube.llm.filter_audit import audit_text_filters
from kgcube.llm.lattice import score_texts
from kgcube.llm.packing import pack_powers_of_two
from kgcube.llm.quality import judge_documents
from kgcube.llm.repeated_text import remove_repeated_text
from kgcube.llm.secrets import find_secrets
from kgcube.llm.simhash import simhash_groups
from kgcube.llm.token_files import read_token_files, write_token_files
from kgcube.llm.url_filter import judge_urls
from kgcube.llm.vectors import near_vectors
from kgcube.plans.workspace import new_run_dir, read_table

URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every place where a document holds a benchmark passage, with up to 5% of it edited."""
    return find_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probabilities of each document under a subword model that learns from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, tables, "documents"), held_out, tokenizer_path("piece_bpe_32k.model"))


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """What each document loses when text that an earlier document has is removed, and a digest of the rest."""
    lengths = F.transform("removed", lambda s: s.end - s.start)
    return remove_repeated_text(read_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("long"), lambda a, b: a + b).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every document in training sequences of power-of-two lengths up to 2,048, with a checksum of each piece's ids."""
    packed = pack_powers_of_two(read_table(spark, tables, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Every document written to flat token files and read back: its place and a checksum of its ids."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, tables, "documents"), tokenizer_path("byte_bpe_50k.json"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each document is rejected as poor or toxic, with the evidence of its text and of its site."""
    judged = judge_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"), columns=["doc_id"])
    return judged.select("doc_id", "text_odds", "site_odds", "rejected")


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Vectors of one label with a cosine of at least 0.98, grouped."""
    return near_vectors(read_table(spark, tables, "embeddings"), cosine=0.98)


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    return judge_urls(read_table(spark, tables, "pages"), URL_RULES)


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in each document: counts by kind, a digest of the pattern findings, and all spans."""
    found = find_secrets(read_table(spark, tables, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(F.filter("spans", lambda s: s.kind != "entropy")), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def simhash_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate documents: fingerprints of 4-word shingles that differ in at most 4 bits."""
    groups = simhash_groups(read_table(spark, tables, "documents"), words=4, most_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def filter_orders(spark: SparkSession, tables: str) -> DataFrame:
    """What five text filters remove from each source, for each order in which they can run."""
    return audit_text_filters(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def text_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are long, varied and distributed like the texts of their language."""
    return judge_texts(read_table(spark, tables, "documents"))
