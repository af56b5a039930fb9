"""Where jobs read their tables and write their outputs.

Jobs take a folder of Parquet tables as an argument.  Outputs go under a
shared folder: the session's ``spark.checkpoint.dir``, which on a cluster
names storage every executor can reach.  Only a local session without that
setting gets a fresh temporary folder, so tests run anywhere.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions only."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="kgcube-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name under the shared folder that no earlier run used."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def spread_documents(docs: DataFrame) -> DataFrame:
    """Documents dealt out evenly for a costly parser, as a few long files may hold most of the text."""
    return docs.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
