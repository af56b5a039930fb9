"""Column expressions for terms as TriG documents write them: prefixed names, relative IRIs, quoted text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kgcube.functions.terms import unescape
from kgcube.schema import LITERAL, RDF, RESOURCE, XSD

# Scheme, authority, path, query and fragment of an IRI (RFC 3986, appendix B), each with its own mark.
_IRI_PARTS = r"(?s)\A([A-Za-z][A-Za-z0-9+.\-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?\z"


def _without_dots(path: Column) -> Column:
    """A path without its ``.`` and ``..`` segments (RFC 3986, section 5.2.4)."""
    segments = F.split(path, "/", -1)

    def step(kept: Column, segment: Column) -> Column:
        shorter = F.when(F.size(kept) > 1, F.slice(kept, 1, F.size(kept) - 1)).when(F.size(kept) == 1, F.array(F.lit(""))).otherwise(kept)
        return F.when(segment == ".", kept).when(segment == "..", shorter).otherwise(F.array_append(kept, segment))

    kept = F.aggregate(segments, F.array().cast("array<string>"), step)
    ends_in_dots = F.element_at(segments, -1).isin(".", "..")
    return F.array_join(F.when(ends_in_dots, F.array_append(kept, F.lit(""))).otherwise(kept), "/")


def resolved_iri(base: Column, ref: Column) -> Column:
    """``ref`` resolved against ``base`` (RFC 3986, section 5.2); unchanged without a base or with a scheme of its own."""
    _, authority, path, query, fragment = (F.regexp_extract(ref, _IRI_PARTS, i) for i in range(1, 6))
    scheme, base_authority, base_path, base_query, _ = (F.regexp_extract(base, _IRI_PARTS, i) for i in range(1, 6))
    same_path = (authority == "") & (path == "")
    folder = F.when((base_authority != "") & (base_path == ""), F.lit("/")).otherwise(F.regexp_replace(base_path, r"[^/]*\z", ""))
    full = F.when((authority != "") | path.startswith("/"), path).otherwise(F.concat(folder, path))
    resolved = F.concat(
        scheme, F.when(authority != "", authority).otherwise(base_authority),
        F.when(same_path, base_path).otherwise(_without_dots(full)),
        F.when(same_path & (query == ""), base_query).otherwise(query), fragment)
    return F.when(base.isNull() | ref.rlike(r"\A[A-Za-z][A-Za-z0-9+.\-]*:"), ref).otherwise(resolved)


def _inner(text: Column, marks: int = 1) -> Column:
    """Text without its ``marks`` opening and closing characters, escapes decoded."""
    return unescape(text.substr(F.lit(marks + 1), F.length(text) - 2 * marks))


def names_in_force(declared: Column) -> Column:
    """``base`` and ``prefixes`` after all declarations ``(prefix, iri)``; each one may be relative to the base before it.

    ``folder`` is what stands before a plain relative path under that base.
    """
    start = F.struct(F.lit(None).cast("string").alias("base"), F.create_map().cast("map<string,string>").alias("prefixes"))

    def step(so_far: Column, new: Column) -> Column:
        iri, is_base = resolved_iri(so_far["base"], _inner(new["iri"])), new["prefix"].isNull()
        others = F.map_filter(so_far["prefixes"], lambda prefix, _: prefix != new["prefix"])
        added = F.map_concat(others, F.create_map(F.coalesce(new["prefix"], F.lit("")), iri))
        return F.struct(F.when(is_base, iri).otherwise(so_far["base"]).alias("base"),
                        F.when(is_base, so_far["prefixes"]).otherwise(added).alias("prefixes"))

    return F.aggregate(declared, start, step, lambda last: F.struct(
        last["base"].alias("base"), last["prefixes"].alias("prefixes"), resolved_iri(last["base"], F.lit(".")).alias("folder")))


def _named_iri(ref: Column, names: Column) -> Column:
    """``ref`` resolved against the base in force; a path that only goes down from the base's folder is appended to it."""
    plain = names["base"].isNotNull() & ref.rlike(r"\A[^/?#.:][^:]*\z") & ~ref.contains("/.")
    return F.when(plain, F.concat(names["folder"], ref)).otherwise(resolved_iri(names["base"], ref))


def resource(term: Column, names: Column, doc_id: Column) -> Column:
    """The IRI or blank node that a written term stands for; nodes carry the document's id, so that none is shared."""
    prefix = F.substring_index(term, ":", 1)
    local = F.substring(term, F.length(prefix) + 2, F.length(term))
    local = F.when(F.instr(local, "\\") > 0, F.regexp_replace(local, r"\\(.)", "$1")).otherwise(local)
    return (
        F.when(term == "", term)
        .when(term.startswith("<"), _named_iri(_inner(term), names))
        .when(term.startswith("_:"), F.concat(F.lit("_:d"), doc_id, F.lit("_"), term.substr(F.lit(3), F.length(term))))
        .when(term.startswith("["), F.concat(F.lit("_:d"), doc_id, F.lit("-a"), term.substr(F.lit(2), F.length(term))))
        .otherwise(F.concat(names["prefixes"][prefix], local))
    )


def _is_literal(text: Column) -> Column:
    return text.rlike("\\A[-+.0-9\"']") | text.isin("true", "false")


def term_iris(written: Column, names: Column, doc_id: Column) -> Column:
    """For each written term ``(text, lang, datatype)`` the resource it names; for a literal that of its datatype."""
    # Both go through one expression, which keeps the plan small.
    return F.transform(written, lambda term: resource(
        F.when(_is_literal(term["text"]), term["datatype"]).otherwise(term["text"]), names, doc_id))


def stands_for(written: Column, iris: Column) -> Column:
    """``(value, o_kind, datatype, lang)`` of each written term, given their ``term_iris``.

    ``iris`` should be a column worked out in an earlier step, as it is used for several parts of a term.
    """
    def term(new: Column, i: Column) -> Column:
        text, lang, iri = new["text"], new["lang"], iris[i]
        quoted, is_literal = text.rlike("\\A[\"']"), _is_literal(text)
        value = F.when(text.rlike("\\A(\"\"\"|''')"), _inner(text, 3)).when(quoted, _inner(text)).otherwise(text)
        datatype = (
            F.when(~is_literal, F.lit(None))
            .when(lang.isNotNull(), F.lit(RDF + "langString"))
            .when(new["datatype"].isNotNull(), iri)
            .when(quoted, F.lit(XSD + "string")).when(text.isin("true", "false"), F.lit(XSD + "boolean"))
            .when(text.rlike("[eE]"), F.lit(XSD + "double")).when(text.contains("."), F.lit(XSD + "decimal"))
            .otherwise(F.lit(XSD + "integer"))
        )
        return F.struct(
            F.when(is_literal, value).otherwise(iri).alias("value"),
            F.when(is_literal, F.lit(LITERAL)).otherwise(F.lit(RESOURCE)).alias("o_kind"), datatype.alias("datatype"), lang.alias("lang"))

    return F.transform(written, term)
