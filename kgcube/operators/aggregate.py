"""Value-generating operator: aggregate one property per subject and context.

The inputs are the edges whose predicate equals the property exactly (so
``wingspan`` stays apart from ``wingspanInterpretation``) in the selected
contexts.  One result edge per ``(s, g)`` replaces the inputs it
summarises.  The aggregation is a two-phase hash aggregate: partial results
are combined on the map side, so a hot subject or context costs one row per
task in the shuffle, not one row per input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgcube.functions.terms import long_total, strict_long, whole_sum
from kgcube.operators import scope
from kgcube.operators.scope import Contexts
from kgcube.schema import EDGE_COLUMNS, LITERAL, XSD_LONG

FUNCTIONS = ("SUM", "COUNT", "AVG", "MIN", "MAX")


def _checked_fn(fn: str) -> str:
    name = fn.upper() if isinstance(fn, str) else fn
    if name not in FUNCTIONS:
        raise ValueError(f"aggregate function must be one of {FUNCTIONS}, not {fn!r}")
    return name


def aggregate_values(edges: DataFrame, predicate: str, fn: str, contexts: Contexts = None) -> DataFrame:
    """``(s, g, value)`` with ``value`` the 64-bit aggregate of each subject's inputs.

    COUNT counts input edges (repeats included) and parses nothing.  The
    other functions require every input object to be an optional sign and
    digits inside the 64-bit range and stop the job otherwise.  SUM stops if
    the total overflows; AVG is the exact mean truncated toward zero (-3 and -4 give -3).
    """
    name = _checked_fn(fn)
    inputs = scope.restrict(edges.filter(F.col("p") == F.lit(predicate)), contexts)
    grouped = inputs.groupBy("s", "g")
    if name == "COUNT":
        return grouped.agg(F.count(F.lit(1)).alias("value"))
    v = strict_long(F.col("o"), what=f"value of {predicate}")
    if name == "SUM":
        return grouped.agg(whole_sum(v).alias("_sum")).select("s", "g", long_total(F.col("_sum"), predicate).alias("value"))
    if name == "AVG":
        out = grouped.agg(whole_sum(v).alias("_sum"), F.count(F.lit(1)).alias("_n"))
        return out.select("s", "g", F.expr("_sum div _n").cast("bigint").alias("value"))
    if name == "MIN":
        return grouped.agg(F.min(v).alias("value"))
    return grouped.agg(F.max(v).alias("value"))


def aggregate(edges: DataFrame, predicate: str, fn: str, contexts: Contexts = None) -> DataFrame:
    """Edges with each subject's inputs replaced by one aggregate edge per context.

    Result objects are ``xsd:long`` literals written in decimal without
    ``+`` or leading zeros.  Every edge that was not an input is kept.  The
    edges are read by two branches of one plan: the inputs, aggregated, and
    everything else, passed through.
    """
    flagged = scope.flag(edges, contexts).withColumn("_input", (F.col("p") == F.lit(predicate)) & F.col("_in"))
    kept = flagged.filter(~F.col("_input")).select(*EDGE_COLUMNS)
    values = aggregate_values(flagged.filter(F.col("_input")).select(*EDGE_COLUMNS), predicate, fn)
    results = values.select(
        "s",
        F.lit(predicate).alias("p"),
        F.col("value").cast("string").alias("o"),
        "g",
        F.lit(LITERAL).alias("o_kind"),
        F.lit(XSD_LONG).alias("datatype"),
        F.lit(None).cast("string").alias("lang"),
    )
    return kept.unionByName(results)
