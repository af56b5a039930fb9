"""N-Quads lines to quad rows, entirely with JVM string expressions.

One regular expression, written after the W3C N-Quads grammar, validates a
line and rewrites it into its terms joined by line feeds in the same pass;
a valid line cannot contain a raw line feed, so splitting on it is safe,
and a line that holds one anyway is malformed.  Blank,
white-space-only and comment lines are skipped; any other line that does
not match is malformed and goes to the quarantine.

Literal text uses possessive runs so that literals of hundreds of thousands
of characters neither backtrack nor overflow the regex engine's stack.
Escapes are decoded only for terms that contain a backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgcube.functions.terms import unescape
from kgcube.schema import LITERAL, RDF_LANG_STRING, RESOURCE, XSD_STRING

_HEX = "[0-9A-Fa-f]"
# An escaped code point: up to 10FFFF and no surrogate, as neither is a character.
_PLANE_0 = f"(?![Dd][89A-Fa-f]){_HEX}{{4}}"
_UCHAR = rf"\\u{_PLANE_0}|\\U(?:0000{_PLANE_0}|00(?:0[1-9A-Fa-f]|10){_HEX}{{4}})"
# IRIREF: no controls, space, <>"{}|^` or backslash unless part of a \u escape.
_IRI = rf"<((?:[^\x00-\x20<>\"{{}}|^`\\]++|{_UCHAR})*+)>"
_PN_BASE = (
    "A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C-\u200D"
    "\u2070-\u218F\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\\x{10000}-\\x{EFFFF}"
)
_PN_U = _PN_BASE + "_:"
_PN = _PN_U + "\\-0-9\u00B7\u0300-\u036F\u203F-\u2040"
_BNODE = rf"(_:[{_PN_U}0-9](?:[{_PN}.]*[{_PN}])?)"
_STRING = rf"(\")((?:[^\"\\\n\r]++|\\[tbnrf\"'\\]|{_UCHAR})*+)\""
_LANG = r"@([a-zA-Z]+(?:-[a-zA-Z0-9]+)*+)"
_WS = r"[ \t]*+"

# Groups: 1-2 subject, 3 predicate, 4-9 object, 10-11 graph label.
STATEMENT = (
    rf"^{_WS}(?:{_IRI}|{_BNODE}){_WS}{_IRI}{_WS}"
    rf"(?:{_IRI}|{_BNODE}|{_STRING}(?:\^\^{_IRI}|{_LANG})?){_WS}"
    rf"(?:(?:{_IRI}|{_BNODE}){_WS})?\.{_WS}(?:#[^\n\r]*+)?\z"
)
_FIELDS = "$1$2\n$3\n$4$5\n$6\n$7\n$8\n$9\n$10$11"
_N_FIELDS = 8

SKIPPED = r"(?s)^[\s\p{Z}]*+(?:#.*)?\z"


def _without_one_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``_status`` (``skip``, ``ok`` or ``bad``) and ``_f``, the split terms of valid lines.

    ``lines`` needs a ``line`` column; all other columns are carried along.
    """
    text = _without_one_cr(F.col("line"))
    fields = F.split(F.regexp_replace(text, F.lit(STATEMENT), F.lit(_FIELDS)), "\n")
    status = (
        F.when(text.rlike(SKIPPED), F.lit("skip"))
        .when((F.size(F.col("_f")) == _N_FIELDS) & ~text.contains("\n"), F.lit("ok"))
        .otherwise(F.lit("bad"))
    )
    return lines.withColumn("_f", fields).withColumn("_status", status)


def _term_exprs(f: Column) -> list[tuple[str, Column]]:
    s, p, o_res, quote, lex, dt, lang, g = (f.getItem(i) for i in range(_N_FIELDS))
    is_lit = quote == F.lit('"')
    return [
        ("s", unescape(s)),
        ("p", unescape(p)),
        ("o", F.when(is_lit, unescape(lex)).otherwise(unescape(o_res))),
        ("g", unescape(g)),
        ("o_kind", F.when(is_lit, F.lit(LITERAL)).otherwise(F.lit(RESOURCE))),
        ("datatype", F.when(~is_lit, F.lit(None).cast("string"))
            .when(lang != F.lit(""), F.lit(RDF_LANG_STRING))
            .when(dt != F.lit(""), unescape(dt))
            .otherwise(F.lit(XSD_STRING))),
        ("lang", F.when(is_lit & (lang != F.lit("")), lang)),
    ]


def _terms(f: Column) -> list[Column]:
    return [expr.alias(name) for name, expr in _term_exprs(f)]


def split_lines(classified: DataFrame, keys: list[str]) -> DataFrame:
    """Valid and malformed lines side by side, for one write partitioned by ``part``.

    ``part`` is ``quads`` for a valid line (its quad columns filled) and
    ``quarantine`` for a malformed one (its ``line`` kept); skipped lines
    are dropped.
    """
    ok = F.col("_status") == F.lit("ok")
    kept = classified.filter(F.col("_status") != F.lit("skip"))
    terms = [F.when(ok, expr).alias(name) for name, expr in _term_exprs(F.col("_f"))]
    return kept.select(
        *keys,
        F.when(ok, F.lit("quads")).otherwise(F.lit("quarantine")).alias("part"),
        F.when(~ok, F.col("line")).alias("line"),
        *terms,
    )


def quads_of_classified(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Quad rows of the lines ``classify_lines`` found valid, ``keep`` columns in front."""
    valid = classified.filter(F.col("_status") == F.lit("ok"))
    return valid.select(*(keep or []), *_terms(F.col("_f")))


def parse_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Quad rows of the valid lines, with the ``keep`` columns in front."""
    return quads_of_classified(classify_lines(lines), keep)


def malformed_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The input rows that are neither skippable nor a valid statement."""
    cols = keep or [c for c in lines.columns]
    return classify_lines(lines).filter(F.col("_status") == F.lit("bad")).select(*cols)


def read_nquads_text(spark, path: str) -> DataFrame:
    """``(file, line)`` from N-Quads text files; large files are split across tasks."""
    raw = spark.read.text(path)
    return raw.select(F.input_file_name().alias("file"), F.col("value").alias("line"))


def parse_nquads(lines: DataFrame, on_error: str = "raise", keep: list[str] | None = None) -> DataFrame:
    """Quads from a DataFrame of lines.

    ``on_error='skip'`` drops malformed lines silently; ``'raise'`` makes the
    job fail on the first malformed line, naming it.
    """
    if on_error not in ("raise", "skip"):
        raise ValueError("on_error must be 'raise' or 'skip'")
    keep = keep or []
    classified = classify_lines(lines)
    if on_error == "raise":
        classified = classified.withColumn(
            "_status",
            F.when(F.col("_status") == F.lit("bad"), F.raise_error(F.concat(F.lit("malformed N-Quads line: "), F.col("line"))))
            .otherwise(F.col("_status")),
        )
    valid = classified.filter(F.col("_status") == F.lit("ok"))
    return valid.select(*keep, *_terms(F.col("_f")))
