"""Plain Python versions of the corpus operators, for comparison on small inputs."""

import re
import zlib

import numpy as np
import xxhash

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, first=0):
    """A documents table with one row for each text; ids count up from ``first``."""
    rows = [(first + i, t, "en", f"src{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def components(nodes, linked):
    """The smallest node reachable from each node, by repeated passes over all pairs."""
    root = {n: n for n in nodes}
    pairs = [(a, b) for a in nodes for b in nodes if a < b and linked(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def simhash(text, words):
    tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(tokens[i:i + words]) for i in range(max(1, len(tokens) - words + 1))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def ids_checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())
