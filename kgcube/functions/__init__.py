"""Column expressions: term matching, ids, escaping and literal values."""

from kgcube.functions.literals import canonical_literals
from kgcube.functions.terms import (
    escape_literal,
    is_long_text,
    nquads_line,
    nquads_object,
    nquads_resource,
    percent_encode,
    strict_long,
    text_match,
    unescape,
    uuid_urn,
    vertex_id,
)

__all__ = [
    "canonical_literals",
    "escape_literal",
    "is_long_text",
    "nquads_line",
    "nquads_object",
    "nquads_resource",
    "percent_encode",
    "strict_long",
    "text_match",
    "unescape",
    "uuid_urn",
    "vertex_id",
]
