"""``QuadGraph``: an immutable graph of lazy DataFrames with OLAP operators.

A graph holds its ``edges`` (non-type statements, a bag), its ``types``
(type assertions) and the lineage of vertex uses.  Every operator returns a
new graph and triggers no Spark job; the plan runs when the caller acts on
``edges`` or ``vertices``.

No operator removes a vertex: a vertex that loses all its edges stays in
``vertices`` as an orphan, as in a property-graph store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgcube.operators import aggregate as agg_ops
from kgcube.operators import grouping, pivot as pivot_ops, reify as reify_ops, vertices as vx
from kgcube.operators.scope import Contexts
from kgcube.schema import EDGE_COLUMNS, RDF_OBJECT, RDF_SUBJECT, RESOURCE
from kgcube.sources.tables import write_edges


class QuadGraph:
    """A contextualized RDF graph: edges, type assertions and vertex uses."""

    def __init__(self, edges: DataFrame, types: DataFrame, uses: list[DataFrame] | None = None, own_uses: bool | None = None):
        """``uses`` are vertex uses of earlier states; ``own_uses`` (by default without them) adds those of ``edges``."""
        self.edges = edges.select(*EDGE_COLUMNS)
        self.types = types.select("s", "type", "g")
        self._earlier = uses or []
        self._own = uses is None if own_uses is None else own_uses

    @property
    def _uses(self) -> list[DataFrame]:
        return self._earlier + ([vx.vertex_uses(self.edges, self.types)] if self._own else [])

    def read_from(self, edges: DataFrame, types: DataFrame) -> "QuadGraph":
        """The same graph over stored copies of its tables, so that nothing is computed again."""
        return QuadGraph(edges, types, self._earlier, self._own)

    # ----------------------------------------------------------------- build
    @classmethod
    def from_quads(cls, quads: DataFrame) -> "QuadGraph":
        """Split type assertions off a quad table."""
        return cls(vx.graph_edges(quads), vx.type_assertions(quads))

    @classmethod
    def from_tables(cls, edges: DataFrame, types: DataFrame, vertices: DataFrame | None = None) -> "QuadGraph":
        """Rebuild a graph from saved tables; saved vertices keep their orphans."""
        uses = [vx.vertex_uses(edges.select(*EDGE_COLUMNS), types)]
        if vertices is not None:
            uses.append(vertices.select("value", (F.col("kind") == F.lit(RESOURCE)).alias("_res")))
        return cls(edges, types, uses)

    def _derive(self, edges: DataFrame, extra: DataFrame | None = None) -> "QuadGraph":
        return QuadGraph(edges, self.types, self._uses + ([] if extra is None else [extra]), own_uses=True)

    # ----------------------------------------------------------- projections
    @property
    def vertices(self) -> DataFrame:
        """``(value, kind, type)``, one row per text ever used as a vertex."""
        return vx.vertex_table(reduce(DataFrame.unionByName, self._uses), self.types)

    def triplets(self) -> DataFrame:
        return vx.triplets(self.edges, self.types)

    def edge_ids(self) -> DataFrame:
        return vx.edge_ids(self.edges)

    def vertex_ids(self) -> DataFrame:
        return vx.with_vertex_ids(self.vertices)

    def orphans(self) -> DataFrame:
        """Vertices that no edge and no type assertion touches."""
        return vx.orphans(self.vertices.select("value"), self.edges, self.types)

    # ------------------------------------------------------------- operators
    def group_by_property(
        self,
        predicate: str,
        link_predicate: str,
        contexts: Contexts = None,
        match: str = "contains",
        keep_out_of_scope: bool = False,
    ) -> "QuadGraph":
        out = grouping.group_by_property(self.edges, predicate, link_predicate, contexts, match, keep_out_of_scope)
        return self._derive(out)

    def replace_by_grouping(
        self,
        subject_type: str | None,
        predicate: str,
        contexts: Contexts = None,
        match: str = "contains",
        redirect_inbound: bool = False,
    ) -> "QuadGraph":
        out = grouping.replace_by_grouping(
            self.edges, self.types, subject_type, predicate, contexts, match, redirect_inbound
        )
        return QuadGraph(out, self.types, self._uses)

    def aggregate(self, predicate: str, fn: str, contexts: Contexts = None) -> "QuadGraph":
        return self._derive(agg_ops.aggregate(self.edges, predicate, fn, contexts))

    def aggregate_values(self, predicate: str, fn: str, contexts: Contexts = None) -> DataFrame:
        """``(s, g, value)`` as 64-bit numbers, without building the result graph."""
        return agg_ops.aggregate_values(self.edges, predicate, fn, contexts)

    def pivot(
        self,
        dimension: str,
        output_predicate: str,
        subject_type: str | None,
        contexts: Contexts = None,
        match: str = "contains",
        on_missing: str = "skip",
    ) -> "QuadGraph":
        new = pivot_ops.pivot_edges(
            self.edges, self.types, dimension, output_predicate, subject_type, contexts, match, on_missing
        )
        return self._derive(self.edges.unionByName(new))

    def missing_dimensions(
        self, dimension: str, subject_type: str | None, contexts: Contexts = None, match: str = "contains"
    ) -> DataFrame:
        return pivot_ops.missing_dimensions(self.edges, self.types, dimension, subject_type, contexts, match)

    def reify(
        self,
        *,
        predicate: str,
        type_iri: str,
        subject_predicate: str = RDF_SUBJECT,
        object_predicate: str = RDF_OBJECT,
        contexts: Contexts = None,
        match: str = "contains",
    ) -> "QuadGraph":
        new = reify_ops.reify_edges(
            self.edges, predicate=predicate, type_iri=type_iri, subject_predicate=subject_predicate,
            object_predicate=object_predicate, contexts=contexts, match=match,
        )
        type_vertex = self.edges.sparkSession.range(1).select(F.lit(type_iri).alias("value"), F.lit(True).alias("_res"))
        return self._derive(self.edges.unionByName(new), extra=type_vertex)

    def relabel_contexts(self, renames: DataFrame) -> "QuadGraph":
        from kgcube.operators.relabel import relabel_contexts

        return self._derive(relabel_contexts(self.edges, renames))

    # ------------------------------------------------------------ lifecycle
    def persist(self, storage_level=None) -> "QuadGraph":
        """Persist edges and types; useful before branching a long chain."""
        if storage_level is None:
            return QuadGraph(self.edges.persist(), self.types.persist(), self._uses)
        return QuadGraph(self.edges.persist(storage_level), self.types.persist(storage_level), self._uses)

    def materialize(self, path: str) -> "QuadGraph":
        """Write the edges as Parquet under ``path`` (which must not exist) and continue from there.

        This cuts the lineage like ``checkpoint`` but computes the edges once,
        and later steps read a columnar table with filter pushdown.
        """
        edges = write_edges(self.edges, path).select(*EDGE_COLUMNS)
        return QuadGraph(edges, self.types, self._uses + [vx.vertex_uses(edges)])

    def checkpoint(self, include_vertices: bool = False) -> "QuadGraph":
        """Materialise the edges in ``spark.checkpoint.dir`` and cut their lineage.

        Operators refer to their input several times, so the plan of a long
        chain grows quickly; checkpointing between steps keeps every step
        reading one stored table.  With ``include_vertices`` the vertex
        lineage is folded into a stored table as well.
        """
        cached = self.edges.persist()
        edges = cached.checkpoint()
        cached.unpersist()
        if not include_vertices:
            return QuadGraph(edges, self.types, self._uses + [vx.vertex_uses(edges)])
        uses = reduce(DataFrame.unionByName, self._uses).groupBy("value").agg(F.max("_res").alias("_res")).checkpoint()
        return QuadGraph(edges, self.types, [uses])
