"""Individual-generating and triple-generating operators.

``group_by_property`` merges individuals that share a value of a property
into a new group node ``<value>-Group``; ``replace_by_grouping`` moves the
statements of typed individuals onto an existing node they point to.

Both build a mapping with one row per subject (the greatest value wins, so
the result does not depend on row order) and rewrite edges with left joins
against it.  Edges stay on the left of every join: a hot subject or object
then only makes a big partition on the streamed side, which adaptive
execution splits, and a small mapping is broadcast at run time instead of
being forced into memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgcube.functions.terms import text_match
from kgcube.operators import scope
from kgcube.operators.lookup import lookup_table
from kgcube.operators.scope import Contexts
from kgcube.schema import EDGE_COLUMNS, GROUP_SUFFIX, RESOURCE


def _null():
    return F.lit(None).cast("string")


def group_mapping(members: DataFrame) -> DataFrame:
    """One row per member subject: ``_key`` and its group node ``_group``."""
    mapping = members.groupBy("s").agg(F.max("o").alias("_value")).select(
        F.col("s").alias("_key"), F.concat(F.col("_value"), F.lit(GROUP_SUFFIX)).alias("_group")
    )
    return lookup_table(mapping, "_key")


def _term(s, p, o, g, kind, datatype, lang):
    return F.struct(s.alias("s"), p.alias("p"), o.alias("o"), g.alias("g"), kind.alias("o_kind"),
                    datatype.alias("datatype"), lang.alias("lang"))


def group_by_property(
    edges: DataFrame,
    predicate: str,
    link_predicate: str,
    contexts: Contexts = None,
    match: str = "contains",
    keep_out_of_scope: bool = False,
) -> DataFrame:
    """Group individuals by their value of ``predicate``.

    Members are the in-scope edges whose predicate matches.  Each member
    subject maps to ``<greatest value>-Group``, whatever the member's
    context.  Members stay unchanged; every other in-scope edge has its
    subject replaced when mapped, otherwise its object.  One link
    ``(s, link_predicate, value-Group, g)`` is added per member edge.
    Out-of-scope edges are dropped unless ``keep_out_of_scope``.

    Only non-member in-scope edges go through the two lookups (subject,
    then object where the subject stayed); rows that need no object lookup
    are keyed by their subject, so they never pile up on a frequent value.
    Members and their links come from a separate branch, so a later filter
    on the predicate still reaches the scan.
    """
    keep = keep_out_of_scope and contexts is not None
    flagged = scope.flag(edges, contexts) if keep else scope.restrict(edges, contexts).withColumn("_in", F.lit(True))
    member = text_match(F.col("p"), predicate, match) & F.col("_in")
    members = flagged.filter(member)
    mapping = group_mapping(members)
    by_s = mapping.select(F.col("_key").alias("_ks"), F.col("_group").alias("_gs"))
    by_o = mapping.select(F.col("_key").alias("_ko"), F.col("_group").alias("_go"))

    others = flagged.filter(F.col("_in") & ~member)
    step = others.join(by_s, others["s"] == by_s["_ks"], "left")
    step = step.withColumn("_need_o", step["_gs"].isNull())
    step = step.withColumn("_ok_key", F.when(F.col("_need_o"), F.col("o")).otherwise(F.col("s")))
    step = step.join(by_o, (step["_ok_key"] == by_o["_ko"]) & step["_need_o"], "left")
    hit_o = F.col("_go").isNotNull()
    null = _null()
    rewritten = step.select(
        F.coalesce(F.col("_gs"), F.col("s")).alias("s"),
        "p",
        F.coalesce(F.col("_go"), F.col("o")).alias("o"),
        "g",
        F.when(hit_o, F.lit(RESOURCE)).otherwise(F.col("o_kind")).alias("o_kind"),
        F.when(hit_o, null).otherwise(F.col("datatype")).alias("datatype"),
        F.when(hit_o, null).otherwise(F.col("lang")).alias("lang"),
    )
    kept = _term(F.col("s"), F.col("p"), F.col("o"), F.col("g"), F.col("o_kind"), F.col("datatype"), F.col("lang"))
    link = _term(F.col("s"), F.lit(link_predicate), F.concat(F.col("o"), F.lit(GROUP_SUFFIX)), F.col("g"),
                 F.lit(RESOURCE), null, null)
    with_links = members.select(F.explode(F.array(kept, link)).alias("_e")).select(
        *[F.col(f"_e.{c}").alias(c) for c in EDGE_COLUMNS])
    result = rewritten.unionByName(with_links)
    if keep:
        result = result.unionByName(flagged.filter(~F.col("_in")).select(*EDGE_COLUMNS))
    return result


def typed_subjects(types: DataFrame, subject_type: str | None, match: str = "contains") -> DataFrame:
    """Distinct subjects with at least one type matching ``subject_type``.

    Untyped subjects never match; ``None`` selects every typed subject.
    """
    chosen = types if subject_type is None else types.filter(text_match(F.col("type"), subject_type, match))
    return lookup_table(chosen.select("s").distinct(), "s")


def replacement_mapping(flagged: DataFrame, types: DataFrame, subject_type: str | None, is_prop, match: str) -> DataFrame:
    """One row per typed subject: its greatest in-scope value of the property, as a full term."""
    values = flagged.filter(F.col("_in") & is_prop).join(typed_subjects(types, subject_type, match), "s", "left_semi")
    best = values.groupBy("s").agg(F.max(F.struct("o", "o_kind", "datatype", "lang")).alias("_t"))
    mapping = best.select(
        F.col("s").alias("_key"),
        F.col("_t.o").alias("_to"),
        F.col("_t.o_kind").alias("_to_kind"),
        F.col("_t.datatype").alias("_to_dt"),
        F.col("_t.lang").alias("_to_lang"),
    )
    return lookup_table(mapping, "_key")


def replace_by_grouping(
    edges: DataFrame,
    types: DataFrame,
    subject_type: str | None,
    predicate: str,
    contexts: Contexts = None,
    match: str = "contains",
    redirect_inbound: bool = False,
) -> DataFrame:
    """Replace typed individuals by their value of ``predicate``.

    ``M[s]`` is the greatest value of ``predicate`` of a subject whose type
    matches ``subject_type``, taken from in-scope edges.  For in-scope edges:
    a mapped subject is replaced when the predicate does not match;
    otherwise a mapped object is replaced when the predicate matches (or,
    with ``redirect_inbound``, when it does not).  Everything else passes
    unchanged, so the edge count never changes.  The mapping is applied
    once, not transitively.

    By default the edges are read once and shuffled once: each edge looks
    up the one end that may change (the subject, or for edges of the
    property the object), and rows that cannot change are keyed by their
    subject and never match.
    """
    flagged = scope.flag(edges, contexts)
    is_prop = text_match(F.col("p"), predicate, match)
    mapping = replacement_mapping(flagged, types, subject_type, is_prop, match)
    flagged = flagged.withColumn("_subj", F.col("_in") & ~is_prop).withColumn("_obj", F.col("_in") & is_prop)
    if not redirect_inbound:
        keyed = flagged.withColumn("_jk", F.when(F.col("_obj"), F.col("o")).otherwise(F.col("s")))
        step = keyed.join(mapping, (keyed["_jk"] == mapping["_key"]) & keyed["_in"], "left")
        hit = F.col("_key").isNotNull()
        s_hit, o_hit = hit & F.col("_subj"), hit & F.col("_obj")
        return step.select(
            F.when(s_hit, F.col("_to")).otherwise(F.col("s")).alias("s"),
            "p",
            F.when(o_hit, F.col("_to")).otherwise(F.col("o")).alias("o"),
            "g",
            F.when(o_hit, F.col("_to_kind")).otherwise(F.col("o_kind")).alias("o_kind"),
            F.when(o_hit, F.col("_to_dt")).otherwise(F.col("datatype")).alias("datatype"),
            F.when(o_hit, F.col("_to_lang")).otherwise(F.col("lang")).alias("lang"),
        )
    by_s = mapping.select(F.col("_key").alias("_ks"), F.col("_to").alias("_ts"))
    step = flagged.join(by_s, (flagged["s"] == by_s["_ks"]) & flagged["_subj"], "left")
    step = step.withColumn("_need_o", F.col("_subj") & F.col("_ts").isNull())
    step = step.withColumn("_ok_key", F.when(F.col("_need_o"), F.col("o")).otherwise(F.col("s")))
    step = step.join(mapping, (step["_ok_key"] == mapping["_key"]) & step["_need_o"], "left")
    o_hit = F.col("_key").isNotNull()
    return step.select(
        F.coalesce(F.col("_ts"), F.col("s")).alias("s"),
        "p",
        F.when(o_hit, F.col("_to")).otherwise(F.col("o")).alias("o"),
        "g",
        F.when(o_hit, F.col("_to_kind")).otherwise(F.col("o_kind")).alias("o_kind"),
        F.when(o_hit, F.col("_to_dt")).otherwise(F.col("datatype")).alias("datatype"),
        F.when(o_hit, F.col("_to_lang")).otherwise(F.col("lang")).alias("lang"),
    )
