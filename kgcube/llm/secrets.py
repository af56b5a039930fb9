"""Finding and masking credentials in texts.

Fixed patterns find assigned passwords, access keys and long hexadecimal
runs.  A sliding-window entropy test adds random-looking strings that follow
no fixed pattern, unless an allow-list knows them as harmless.  Letters of one
case have too few symbols for that test: long words reach the entropy of random
letters.  Keys of such letters show by neighbours that seldom meet in words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate
from math import log2
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of findings in their order of output.
KINDS = ("assign", "access", "hex", "entropy")
PATTERNS = {
    "assign": re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
    "access": re.compile(r"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Character classes from narrow to wide, each with the entropy in bits that a window of random characters
#: reaches and that of running text, numbers and names stays below; None where entropy does not tell them apart.
CLASSES = (
    (re.compile(r"[0-9]+"), None),
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 3.0),
    (re.compile(r"[a-z]+|[A-Z]+|[A-Z][a-z]+"), None),
    (re.compile(r"[A-Za-z0-9]+"), 3.8),
    (re.compile(r".+"), 4.0),
)
#: Paths and hyphenated names, whose entropy says nothing; their long runs of letters are still judged by pairs.
NAMES = re.compile(r"[/_=+-]*+([A-Za-z]?[a-z]*|[A-Z]*|[0-9]{1,8})([/_=+-]++([A-Za-z]?[a-z]*|[A-Z]*|[0-9]{1,8}))*")
LETTERS = re.compile(r"[A-Za-z][a-z]{%d,}|[A-Z]{%d,}" % (WINDOW - 1, WINDOW))
#: Letters that often follow a, b, c and so on in English, French, German and Spanish words: half of all pairs,
#: but 98% of those in words.
FOLLOWERS = ("abcdefghiklmnoprstuvwyz abeilorsuy acehiklorstuy abdeghilnorstuwy abcdefghiklmnopqrstuvwxyz aefilortu aeghilnorstuy "
             "abcehilnorstuwy abcdefghiklmnoprstvz aeou aeilosy adeiklmostuvy abeimopsuy abcdefghiklmnopqrstuvwy abcdfgiklmnoprstuvwy "
             "aefhiloprstu u abcdefghiklmnoprstuvwy abcdehiklmnoprstuwy abcehilnorstuwyz abcdeghilmnoprstx aeio aehinos ip aehilmnost aeiu")
COMMON_PAIRS = {a + b for a, after in zip(ascii_lowercase, FOLLOWERS.split(), strict=True) for b in after}
#: Other pairs in a window of random letters: about 9 of 19 are expected, and joined words rarely have more than 4.
LEAST_UNCOMMON = 6
#: Below this entropy letters repeat too much for a key, as in rulers and gene sequences.
LEAST_LETTER_BITS = 3.0
#: Harmless strings of high entropy: UUIDs.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",)
#: Harmless parts of strings: ten or more digits or letters in their natural order.
RULERS = re.compile("|".join(s[:10] + "".join(f"(?:{c}" for c in s[10:]) + ")?" * len(s[10:]) for s in (digits, ascii_lowercase, ascii_uppercase)))
_N_LOG_N = [0.0] + [n * log2(n) for n in range(1, WINDOW + 1)]


def random_runs(text: str, least_bits: float) -> Iterator[tuple[int, int]]:
    """Maximal stretches of ``text`` covered by windows whose Shannon entropy reaches ``least_bits``."""
    most = WINDOW * (log2(WINDOW) - least_bits)
    counts: dict[str, int] = {}
    total, start, end = 0.0, 0, 0
    for i, new in enumerate(text):
        n = counts.get(new, 0)
        counts[new] = n + 1
        total += _N_LOG_N[n + 1] - _N_LOG_N[n] if n < WINDOW else 0
        if i >= WINDOW - 1:
            if total <= most + 1e-9:
                first = i - WINDOW + 1
                if first > end and end:
                    yield start, end
                    end = 0
                if not end:
                    start = first
                end = i + 1
            old = text[i - WINDOW + 1]
            n = counts[old]
            counts[old] = n - 1
            total -= _N_LOG_N[n] - _N_LOG_N[n - 1]
    if end:
        yield start, end


def unlikely_runs(letters: str) -> list[tuple[int, int]]:
    """Maximal stretches of ``letters`` covered by windows with too many uncommon pairs for words."""
    low = letters.lower()
    uncommon = [0, *accumulate(low[i:i + 2] not in COMMON_PAIRS for i in range(len(low) - 1))]
    return _joined((i, i + WINDOW) for i in range(len(low) - WINDOW + 1) if uncommon[i + WINDOW - 1] - uncommon[i] >= LEAST_UNCOMMON)


def _joined(runs: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, end in sorted(runs):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def _random_parts(text: str) -> list[tuple[int, int]]:
    """The stretches of ``text``, a string without spaces, that look random by entropy or by pairs of letters.

    Rulers are passed over; what stands before and behind them is judged by itself.
    """
    if rulers := [end for m in RULERS.finditer(text) for end in m.span()]:
        parts = zip([0, *rulers[1::2]], [*rulers[::2], len(text)])
        return [(a + start, a + end) for a, b in parts if b - a >= WINDOW for start, end in _random_parts(text[a:b])]
    bits = next(bits for chars, bits in CLASSES if chars.fullmatch(text))
    runs = [] if bits is None else list(random_runs(text, bits))
    if runs and NAMES.fullmatch(text):
        runs = []
    for m in LETTERS.finditer(text):
        for start, end in random_runs(m[0], LEAST_LETTER_BITS):
            runs += [(m.start() + start + a, m.start() + start + b) for a, b in unlikely_runs(m[0][start:end])]
    return _joined(runs)


def find_spans(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every finding in code points, by start and then kind."""
    found = [("assign", m.start(), m.end()) for m in PATTERNS["assign"].finditer(text) if m.end(1) - m.start(1) >= 6]
    found += [(kind, m.start(), m.end()) for kind in ("access", "hex") for m in PATTERNS[kind].finditer(text)]
    for m in CANDIDATE.finditer(text):
        if (runs := _random_parts(m[0])) and not allowed.fullmatch(m[0]):
            found += [("entropy", m.start() + a, m.start() + b) for a, b in runs]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _allow_pattern(allow: Iterable[str]) -> str:
    return "|".join(f"(?:{p})" for p in (*ALLOWED, *allow))


def secret_spans(text: Column, allow: Iterable[str] = ()) -> Column:
    """The findings in ``text``; ``allow`` adds patterns of strings that the entropy test must pass over."""
    pattern = _allow_pattern(allow)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        allowed = re.compile(pattern, re.DOTALL)
        return pa.array([[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "", allowed)] for t in texts],
                        pa.list_(span))
    return spans(text)


def find_secrets(docs: DataFrame, allow: Iterable[str] = ()) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``, in place and without a shuffle.

    A null or empty text has no spans.  Repeated rows each give a row, a null
    ``doc_id`` stays null, and other columns are ignored.
    """
    return docs.select("doc_id", secret_spans(F.col("text"), allow).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[secret]", allow: Iterable[str] = ()) -> DataFrame:
    """``docs`` with every finding replaced by ``mask``; overlapping findings become one mask.

    All other columns and rows stay as they are; a null text stays null.
    """
    pattern = _allow_pattern(allow)

    def masked(text: str, allowed: re.Pattern) -> str:
        parts, at, open_end = [], 0, -1
        for _, start, end in find_spans(text, allowed):
            if start >= open_end:
                parts += [text[at:start], mask]
            open_end = at = max(open_end, end)
        return "".join(parts) + text[at:]

    @F.arrow_udf("string")
    def mask_text(texts: pa.Array) -> pa.Array:
        allowed = re.compile(pattern, re.DOTALL)
        return pa.array([None if (s := t.as_py()) is None else masked(s, allowed) for t in texts], pa.string())
    return docs.withColumn("text", mask_text("text"))
