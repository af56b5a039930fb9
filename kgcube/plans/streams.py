"""Streaming jobs run over a folder of tables until the input is drained.

Each job reads its table as a file stream, runs with an ``availableNow``
trigger (process everything present, then stop) and returns its final
output as a batch DataFrame.  The same start functions in
``kgcube.streaming.feeds`` run continuously with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kgcube.plans.workspace import new_run_dir
from kgcube.streaming import feeds


def _table(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def nquads_stream_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Arriving N-Quads lines appended as parsed quads, malformed lines quarantined."""
    out = new_run_dir(spark, "nquads-stream")
    feeds.run_to_end(feeds.start_nquads_ingest(feeds.read_line_stream(spark, _table(tables, "nq_lines")), out))
    return feeds.nquads_ingest_result(spark, out)


def stream_wingspan_sum(spark: SparkSession, tables: str) -> DataFrame:
    """A running wingspan sum and count per subject and context."""
    out = new_run_dir(spark, "wingspan-stream")
    feeds.run_to_end(feeds.start_wingspan_sum(feeds.read_line_stream(spark, _table(tables, "nq_lines")), out))
    return feeds.wingspan_sum_result(spark, out)


def daily_feed_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Valid and malformed lines and files per issue day of the feed."""
    out = new_run_dir(spark, "daily-counts")
    feeds.run_to_end(feeds.start_daily_counts(feeds.read_line_stream(spark, _table(tables, "nq_lines")), out))
    return feeds.daily_counts_result(spark, out)


def trig_stream_convert(spark: SparkSession, tables: str) -> DataFrame:
    """Arriving TriG documents converted to distinct N-Quads lines."""
    out = new_run_dir(spark, "trig-stream")
    feeds.run_to_end(feeds.start_trig_convert(feeds.read_trig_stream(spark, _table(tables, "trig_files")), out))
    return feeds.trig_convert_result(spark, out)
