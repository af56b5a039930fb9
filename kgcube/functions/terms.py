"""Column expressions over RDF terms.

Everything here builds JVM-side Spark expressions, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kgcube.schema import LITERAL, RESOURCE, XSD_STRING

# A whole 64-bit integer as text: optional sign, ASCII digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def text_match(col: Column, text: str, match: str = "contains") -> Column:
    """Case-sensitive literal match of a string column against ``text``.

    ``contains`` is a substring test (so ``#usage`` also matches
    ``#usageType``); ``exact`` is equality.  Neither treats ``_``, ``%`` or
    ``.`` specially, unlike LIKE or regular expressions.
    """
    if match == "contains":
        return col.contains(F.lit(text))
    if match == "exact":
        return col == F.lit(text)
    raise ValueError(f"match must be 'contains' or 'exact', not {match!r}")


def strict_long(text: Column, what: str = "value") -> Column:
    """Parse text that must be an optional sign and digits into a long.

    Any other text, or a number outside the signed 64-bit range, stops the
    job with an error naming the offending value.  The check does not depend
    on the session's ANSI setting.
    """
    parsed = text.try_cast("bigint")
    return (
        F.when(text.rlike(INTEGER_PATTERN) & parsed.isNotNull(), parsed)
        .otherwise(F.raise_error(F.concat(F.lit(f"{what} is not a 64-bit integer: '"), text, F.lit("'"))))
    )


def whole_sum(values: Column) -> Column:
    """The sum of 64-bit integers as a decimal, which no order of rows and no number of them can overflow."""
    return F.sum(values.cast("decimal(20,0)"))


def long_total(total: Column, what: str) -> Column:
    """A decimal total as a long; a total outside the signed 64-bit range stops the job."""
    fits = total.between(F.lit(str(-(2**63))).cast("decimal(20,0)"), F.lit(str(2**63 - 1)).cast("decimal(20,0)"))
    return F.when(fits | total.isNull(), total.cast("bigint")).otherwise(F.raise_error(F.lit(f"SUM overflows 64 bits: {what}")))


def is_long_text(text: Column) -> Column:
    """True when ``text`` is an optional sign and digits inside the 64-bit range."""
    return text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()


def vertex_id(value: Column) -> Column:
    """64-bit vertex id of a text: the high half of its name-based MD5 UUID.

    The MD5 digest of the UTF-8 bytes has the high nibble of byte 6 set to
    ``0011`` and bytes 0 to 7 are read as a big-endian signed long.  The two
    32-bit halves are combined with bit operations so that no cast overflows.
    """
    digest = F.md5(F.encode(value, "UTF-8"))
    hi = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    lo = F.conv(F.substring(digest, 9, 8), 16, 10).cast("bigint")
    return F.shiftleft(hi, 32).bitwiseOR(lo.bitwiseAND(F.lit(0xFFFF0FFF))).bitwiseOR(F.lit(0x3000))


def uuid_urn(*parts: Column) -> Column:
    """A deterministic ``urn:uuid:`` name for the given columns.

    The columns are packed into JSON (unambiguous: quoted, escaped, nulls
    omitted by field name) and hashed with MD5; the digest is laid out as a
    version-3 UUID.
    """
    packed = F.to_json(F.struct(*[p.alias(f"f{i}") for i, p in enumerate(parts)]))
    h = F.md5(F.encode(packed, "UTF-8"))
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat(
        F.lit("urn:uuid:"),
        F.substring(h, 1, 8), F.lit("-"),
        F.substring(h, 9, 4), F.lit("-3"),
        F.substring(h, 14, 3), F.lit("-"),
        variant, F.substring(h, 18, 3), F.lit("-"),
        F.substring(h, 21, 12),
    )


def escape_literal(text: Column) -> Column:
    """Escape literal text for N-Quads: backslash, quote, line feed, carriage return."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    out = F.replace(out, F.lit('"'), F.lit('\\"'))
    out = F.replace(out, F.lit("\n"), F.lit("\\n"))
    return F.replace(out, F.lit("\r"), F.lit("\\r"))


def percent_encode(text: Column) -> Column:
    """Percent-encode the UTF-8 bytes of ``text``, keeping only A-Z a-z 0-9 - . _ ~.

    ``url_encode`` follows HTML form encoding (space as ``+``, ``*`` kept,
    ``~`` encoded), so those three cases are corrected afterwards.  A ``+`` in
    its output can only come from a space, since a real ``+`` is ``%2B``.
    """
    out = F.url_encode(text)
    out = F.replace(out, F.lit("+"), F.lit("%20"))
    out = F.replace(out, F.lit("*"), F.lit("%2A"))
    return F.replace(out, F.lit("%7E"), F.lit("~"))


def nquads_resource(text: Column) -> Column:
    """Write a resource term: blank nodes as is, IRIs in angle brackets."""
    return F.when(text.startswith("_:"), text).otherwise(F.concat(F.lit("<"), text, F.lit(">")))


def nquads_object(o: Column, o_kind: Column, datatype: Column, lang: Column) -> Column:
    """Write an object term, resource or literal, in N-Quads syntax."""
    quoted = F.concat(F.lit('"'), escape_literal(o), F.lit('"'))
    literal = (
        F.when(lang.isNotNull(), F.concat(quoted, F.lit("@"), lang))
        .when(datatype.isNull() | (datatype == F.lit(XSD_STRING)), quoted)
        .otherwise(F.concat(quoted, F.lit("^^<"), datatype, F.lit(">")))
    )
    return F.when(o_kind == F.lit(LITERAL), literal).otherwise(nquads_resource(o))


def nquads_line(s: Column, p: Column, obj_term: Column, g: Column, subject_term: Column | None = None) -> Column:
    """Assemble one N-Quads line from already written terms."""
    subj = nquads_resource(s) if subject_term is None else subject_term
    graph = F.when(g == F.lit(""), F.lit("")).otherwise(F.concat(F.lit(" "), nquads_resource(g)))
    return F.concat(subj, F.lit(" <"), p, F.lit("> "), obj_term, graph, F.lit(" ."))


# Tokens of already validated escaped text: an eight-digit escape, a run of
# four-digit escapes, a one-character
# escape, or a run of text without backslashes.
_ESCAPE_TOKEN = r"(\\U[0-9A-Fa-f]{8}|(?:\\u[0-9A-Fa-f]{4})++|\\[tbnrf\"'\\]|[^\\]++)"

# One-character escapes of the N-Triples family and what they stand for.
_SIMPLE_ESCAPES = {"\\t": "\t", "\\b": "\b", "\\n": "\n", "\\r": "\r", "\\f": "\f",
                   '\\"': '"', "\\'": "'", "\\\\": "\\"}


def _decode_token(t: Column) -> Column:
    expr = F.when(t.startswith("\\U"), F.decode(F.unhex(F.substring(t, 3, 8)), "UTF-32"))
    expr = expr.when(t.startswith("\\u"), F.decode(F.unhex(F.replace(t, F.lit("\\u"), F.lit(""))), "UTF-16BE"))
    for esc, char in _SIMPLE_ESCAPES.items():
        expr = expr.when(t == F.lit(esc), F.lit(char))
    return expr.otherwise(t)


def unescape(text: Column) -> Column:
    """Decode N-Triples escapes (``\\t \\b \\n \\r \\f \\" \\' \\\\ \\uXXXX \\UXXXXXXXX``).

    Text without a backslash is returned as is and never tokenised.
    """
    tokens = F.regexp_extract_all(text, F.lit(_ESCAPE_TOKEN), 1)
    decoded = F.array_join(F.transform(tokens, _decode_token), "")
    return F.when(F.instr(text, "\\") > 0, decoded).otherwise(text)


def resource_kind(o_kind: Column) -> Column:
    """True for resource objects."""
    return o_kind == F.lit(RESOURCE)
