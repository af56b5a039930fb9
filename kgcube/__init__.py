"""kgcube: OLAP operators over contextualized RDF graphs on Spark.

Statements ``(subject, predicate, object, context)`` are held in DataFrames
and transformed by five graph-to-graph operators (group by property,
replace by grouping, aggregate property values, pivot, reify), each over
the whole graph or a selection of contexts.  Readers and writers cover
N-Quads, TriG and Parquet.
"""

from kgcube.graph import QuadGraph

__all__ = ["QuadGraph"]
