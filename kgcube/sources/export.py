"""Quad tables to N-Quads text.

Every line is assembled with JVM string functions and written with the text
writer, one part file per task, so export scales with the cluster.  Literal
text escapes only backslash, double quote, line feed and carriage return,
which is enough for the N-Quads reader to give back the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgcube.functions.terms import nquads_line, nquads_object, nquads_resource, percent_encode
from kgcube.operators.lookup import lookup_table


def nquads_lines(quads: DataFrame, *keep: str) -> DataFrame:
    """One ``line`` per quad row, repeats kept, after the columns named in ``keep``."""
    obj = nquads_object(F.col("o"), F.col("o_kind"), F.col("datatype"), F.col("lang"))
    return quads.select(*keep, nquads_line(F.col("s"), F.col("p"), obj, F.col("g")).alias("line"))


def encoded_node(text: Column, base: str) -> Column:
    """A node that is not an IRI, written as an IRI under ``base`` with its bytes percent-encoded."""
    return F.concat(F.lit("<" + base), percent_encode(text), F.lit(">"))


def nquads_lines_encoding(quads: DataFrame, nodes: DataFrame, base: str = "urn:ex:node:") -> DataFrame:
    """N-Quads lines where the texts listed in ``nodes`` (column ``value``) are encoded IRIs.

    Generated nodes such as ``Open-Group`` are not valid IRIs; they are
    written as ``<base + percent-encoded text>`` in subject and object position.
    """
    names = lookup_table(nodes.select(F.col("value").alias("_n")).distinct(), "_n")
    sn = names.select(F.col("_n").alias("_sn"))
    on = names.select(F.col("_n").alias("_on"))
    marked = quads.join(sn, quads["s"] == sn["_sn"], "left")
    marked = marked.join(on, marked["o"] == on["_on"], "left")
    subj = F.when(F.col("_sn").isNotNull(), encoded_node(F.col("s"), base)).otherwise(nquads_resource(F.col("s")))
    obj = F.when(F.col("_on").isNotNull(), encoded_node(F.col("o"), base)).otherwise(
        nquads_object(F.col("o"), F.col("o_kind"), F.col("datatype"), F.col("lang"))
    )
    return marked.select(nquads_line(F.col("s"), F.col("p"), obj, F.col("g"), subject_term=subj).alias("line"))


def write_lines(lines: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a ``line`` column as text files; fails if ``path`` exists."""
    writer = lines.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)
