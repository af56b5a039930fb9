"""The statements of one TriG (RDF 1.1) document, with every term as written.

Only the nesting of a document needs a walk from its top, so that is all that happens here.
What the terms stand for is worked out by Spark, in ``kgcube.functions.trig_terms``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

RDF = "http://www.w3.org/1999/02/22-rdf-syntax-ns#"

# Character classes and terminals of the TriG grammar.
_BASE = ("A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u02FF\u0370-\u037D\u037F-\u1FFF\u200C-\u200D"
         "\u2070-\u218F\u2C00-\u2FEF\u3001-\uD7FF\uF900-\uFDCF\uFDF0-\uFFFD\U00010000-\U000EFFFF")
_CHARS = _BASE + "_\\-0-9\u00B7\u0300-\u036F\u203F-\u2040"
_SPACE = r"(?:[ \t\r\n]++|#[^\r\n]*+)*+"
_CODE = r"\\u(?![dD][89a-fA-F])[0-9A-Fa-f]{4}|\\U(?:0010|000[1-9A-Fa-f]|0000(?![dD][89a-fA-F]))[0-9A-Fa-f]{4}"
_ESCAPE = rf"\\[tbnrf\"'\\]|{_CODE}"
_IRI = rf"<(?:[^\x00-\x20<>\"{{}}|^`\\]|{_CODE})*>"
_PREFIX = f"(?:[{_BASE}](?:[{_CHARS}.]*[{_CHARS}])?)?:"
_PLX = r"%[0-9A-Fa-f]{2}|\\[_~.\-!$&'()*+,;=/?#@%]"
_NAME = rf"{_PREFIX}(?:(?:[{_BASE}_:0-9]|{_PLX})(?:(?:[{_CHARS}.:]|{_PLX})*(?:[{_CHARS}:]|{_PLX}))?)?"
_STRING = "|".join([
    rf'"""(?:"{{0,2}}(?:[^"\\]|{_ESCAPE}))*"""', rf"'''(?:'{{0,2}}(?:[^'\\]|{_ESCAPE}))*'''",
    rf'"(?:[^"\\\n\r]|{_ESCAPE})*"', rf"'(?:[^'\\\n\r]|{_ESCAPE})*'"])
_LANG = r"@(?!(?:prefix|base)(?![-a-zA-Z0-9]))(?P<lang>[a-zA-Z]+(?:-[a-zA-Z0-9]+)*)"
_TOKEN = re.compile(_SPACE + "(?:" + "|".join([
    rf"(?P<declare>(?:(?P<at>@(?=prefix|base))|(?=[A-Za-z]+[ \t\r\n#<]))"
    rf"(?:(?i:prefix){_SPACE}(?P<prefix>{_PREFIX})|(?i:base)){_SPACE}(?P<declared>{_IRI})(?(at){_SPACE}\.))",
    rf"(?P<iri>{_IRI})",
    rf"(?P<literal>(?P<text>{_STRING})(?:{_SPACE}(?:{_LANG}|\^\^{_SPACE}(?P<datatype>{_IRI}|{_NAME})))?)",
    rf"(?P<node>_:[{_BASE}_0-9](?:[{_CHARS}.]*[{_CHARS}])?)",
    rf"(?P<anon>\[{_SPACE}\])",
    rf"(?P<nil>\({_SPACE}\))",
    r"(?P<number>[+-]?(?:(?:[0-9]+\.[0-9]*|\.?[0-9]+)[eE][+-]?[0-9]+|[0-9]*\.[0-9]+|[0-9]+))",
    rf"(?P<name>{_NAME})",
    r"(?P<word>(?:true|false|a|(?i:graph))(?![A-Za-z]))",
    r"(?P<mark>[{}()\[\];,.])",
    r"(?P<end>\Z)",
]) + ")")


class TrigSyntaxError(ValueError):
    """The document is not valid TriG."""


@dataclass(slots=True)
class _Part:
    """A statement, property list or collection that is still open, and what may come next in it."""

    subject: str = ""
    verb: str = ""
    next: str = "subject"


# What may come next: the kinds of token that can stand there.
_FITTING = {
    "subject": ("iri", "name", "node", "anon", "nil", "[", "("),
    "label": ("iri", "name", "node", "anon"),
    "verb": ("iri", "name", "a"), "verb or end": ("iri", "name", "a"),
    "verb or {": ("iri", "name", "a"), "verb after ;": ("iri", "name", "a"),
}
for _object in ("object", "first item", "item"):
    _FITTING[_object] = ("iri", "name", "node", "anon", "nil", "[", "(", "literal")
_COMPLETE = ("more", "verb after ;", "verb or end")


class _Document:
    def __init__(self):
        self.sections, self.declared, self.known = [], [], set()
        self.parts, self.graph, self.in_block, self.n_nodes = [_Part()], "", False, 0

    def between_statements(self) -> bool:
        return len(self.parts) == 1 and self.parts[0].next == "subject"

    def new_node(self) -> str:
        self.n_nodes += 1
        return f"[{self.n_nodes}"

    def add(self, s: str, p: str, o: str, lang: str | None = None, datatype: str | None = None):
        self.sections[-1][1].append((s, p, o, self.graph, lang, datatype))

    def declare(self, prefix: str | None, iri: str) -> bool:
        """Later statements start a new section, as names may mean something else there."""
        if prefix is not None:
            self.known.add(prefix)
        self.declared.append((prefix and prefix[:-1], iri))
        self.sections.append((list(self.declared), []))
        return True

    def place(self, kind: str, term: str, lang: str | None = None, datatype: str | None = None) -> bool:
        """Put a term where the innermost open part wants one; False if it does not fit there."""
        part = self.parts[-1]
        for name in (term if kind == "name" else None, datatype):
            if name and name[0] != "<" and name[:name.index(":") + 1] not in self.known:
                return False
        if kind not in _FITTING.get(part.next, ()):
            return False
        if part.next == "object":
            self.add(part.subject, part.verb, term, lang, datatype)
            part.next = "more"
        elif part.next == "subject":
            part.subject = term
            part.next = {"[": "verb or end", "(": "verb", "nil": "verb"}.get(kind, "verb or {")
        elif part.next == "label":
            part.subject, part.next = term, "{"
        elif part.next.startswith("verb"):
            part.verb, part.next = term, "object"
        else:
            if part.next == "item":
                cell = self.new_node()
                self.add(part.subject, f"<{RDF}rest>", cell)
                part.subject = cell
            self.add(part.subject, f"<{RDF}first>", term, lang, datatype)
            part.next = "item"
        return True

    def punctuate(self, mark: str) -> bool:
        """Open, continue or close a part; False if the mark may not come here."""
        part, nested = self.parts[-1], len(self.parts) > 1
        if mark in "[(":
            node = self.new_node()
            fits = self.place(mark, node)
            self.parts.append(_Part(node, next="verb" if mark == "[" else "first item"))
            return fits
        if mark == "," and part.next == "more":
            part.next = "object"
        elif mark == ";" and part.next in ("more", "verb after ;"):
            part.next = "verb after ;"
        elif mark == "]" and nested and part.next in _COMPLETE:
            self.parts.pop()
        elif mark == ")" and part.next == "item":
            self.add(part.subject, f"<{RDF}rest>", f"<{RDF}nil>")
            self.parts.pop()
        elif mark == "." and not nested and part.next in _COMPLETE:
            self.parts = [_Part()]
        elif mark == "{" and not nested and not self.in_block and part.next in ("subject", "verb or {", "{"):
            self.graph, self.in_block, self.parts = part.subject, True, [_Part()]
        elif mark == "}" and not nested and self.in_block and part.next in ("subject", *_COMPLETE):
            self.graph, self.in_block, self.parts = "", False, [_Part()]
        else:
            return False
        return True

    def take(self, token: re.Match) -> bool:
        kind, text = token.lastgroup, token[token.lastgroup]
        if kind == "mark":
            return self.punctuate(text)
        if kind == "literal":
            return self.place(kind, token["text"], token["lang"], token["datatype"])
        if kind == "number" or text in ("true", "false"):
            return self.place("literal", text)
        if kind == "anon":
            return self.place(kind, self.new_node())
        if kind == "nil":
            return self.place(kind, f"<{RDF}nil>")
        if text == "a":
            return self.place("a", f"<{RDF}type>")
        if kind in ("iri", "name", "node"):
            return self.place(kind, text)
        if not self.between_statements() or self.in_block:
            return False
        if kind == "declare":
            return self.declare(token["prefix"], token["declared"])
        if kind == "word":
            self.parts[0].next = "label"
        return True


def read_document(text: str) -> list[tuple[list[tuple], list[tuple]]]:
    """Sections ``(declarations so far, statements)`` of a document; any syntax error rejects all of it.

    A declaration is ``(prefix, IRI)``, with no prefix for a base.  A statement is ``(s, p, o, g, lang, datatype)``;
    nodes without a label are numbered ``[1``, ``[2`` and so on.
    """
    doc, position = _Document(), 0
    doc.sections.append(([], []))
    while True:
        token = _TOKEN.match(text, position)
        if token is None or not doc.take(token):
            raise TrigSyntaxError(f"unexpected text at offset {position}: {text[position:position + 20]!r}")
        if token.lastgroup == "end":
            return [section for section in doc.sections if section[1]]
        position = token.end()
