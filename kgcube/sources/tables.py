"""Writing Parquet tables in bounded memory and disk.

Graph tables compress to a few bytes a row, so a task that gets the usual 64 or 128 MB of them holds gigabytes
once it sorts or aggregates its rows.  Tables are therefore written from small partitions, in row groups that
can be split as finely again.  The more input there is, the more partitions its joins and aggregates are dealt
over, so that none of them grows.  A write's shuffle files go as soon as it ends, not when the session collects garbage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# Compressed bytes that one task gets, and encoded bytes of a row group.
PART_BYTES = 16 << 20
# Compressed bytes of input for each partition of a join or aggregate.
SHUFFLE_BYTES = 4 << 20

_WHILE_WRITING = {
    "spark.sql.files.maxPartitionBytes": str(PART_BYTES),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PART_BYTES),
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def _input_bytes(table: DataFrame) -> int:
    """The size of all files that ``table`` is computed from."""
    jvm, conf = table.sparkSession.sparkContext._jvm, table.sparkSession.sparkContext._jsc.hadoopConfiguration()
    paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)) for file in table.inputFiles()]
    return sum(path.getFileSystem(conf).getFileStatus(path).getLen() for path in paths)


def write_table(table: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``table`` as Parquet under ``path``, which must not exist; returns it read back."""
    conf = table.sparkSession.conf
    writer = table.write.mode("errorifexists").option("compression", "zstd").option("parquet.block.size", PART_BYTES)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    partitions = max(int(conf.get("spark.sql.shuffle.partitions")), _input_bytes(table) // SHUFFLE_BYTES)
    while_writing = {**_WHILE_WRITING, "spark.sql.shuffle.partitions": str(partitions)}
    before = {name: conf.get(name, None) for name in while_writing}
    try:
        for name, value in while_writing.items():
            conf.set(name, value)
        writer.parquet(path)
    finally:
        for name, value in before.items():
            conf.unset(name) if value is None else conf.set(name, value)
    return table.sparkSession.read.parquet(path)


def write_edges(edges: DataFrame, path: str, partition_by_context: bool = False) -> DataFrame:
    """``write_table`` for edges, sorted by context and predicate within each part file.

    They are dealt out evenly first, as a scan task may have any number of rows to sort.  One context may hold most
    edges, and so may one subject of a grouped graph, so the key takes in both ends.
    """
    ordered = edges.hint("rebalance", "g", "s", "o").sortWithinPartitions("g", "p")
    return write_table(ordered, path, "g" if partition_by_context else None)
