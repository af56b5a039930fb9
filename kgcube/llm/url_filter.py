"""Blocking and allowing URLs by host and path rules, held in Bloom filter cascades.

The first level of a cascade is a Bloom filter of the listed keys.  The second
encodes those keys of the corpus that pass the first level although nobody
listed them, the third the listed keys that pass the second, and so on until no
key is left over.  Over all keys of the corpus the cascade then answers exactly,
without a join and with a few bits per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgcube.llm.common import checkpointed

HASHES = 4
#: Bits for each key of a level, and the most keys a rule list may hold: what a cascade sends to executors is bounded by both.
BITS_PER_KEY = 12
MOST_RULES = 1_000_000


def url_host(url: Column) -> Column:
    """The host after the first ``://`` in lower case (ASCII letters only); empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """The path behind the host, up to ``?`` or ``#``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(HASHES)]


class BloomLevel:
    """One Bloom filter, as an array of 32-bit words in expressions."""

    def __init__(self, keys: DataFrame, level: int):
        """Encode column ``key`` of ``keys``."""
        self.level = level
        self.keys = keys.count()
        self.bits = max(64, BITS_PER_KEY * self.keys)
        set_bits = keys.select(F.explode(F.array(*_positions(F.col("key"), level, self.bits))).alias("bit"))
        words = (set_bits.groupBy(F.expr("bit div 32").alias("word"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 32))")).alias("bits")).collect())
        self._words = [0] * (self.bits // 32 + 1)
        for w in words:
            self._words[w.word] = w.bits

    def has(self, key: Column) -> Column:
        """Whether ``key`` may be among the encoded keys."""
        words = F.lit(self._words)
        tests = [F.get(words, F.floor(p / 32).cast("int")).bitwiseAND(F.expr("1L") * F.pow(F.lit(2), p % 32).cast("long")) != 0
                 for p in _positions(key, self.level, self.bits)]
        return tests[0] & tests[1] & tests[2] & tests[3]


class BloomCascade:
    """Exact membership of ``listed`` for every key in ``universe`` (column ``key`` each)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        listed = checkpointed(listed.select("key").distinct())
        self.levels: list[BloomLevel] = []
        self._add(listed)
        left = checkpointed(universe.select("key").filter(self.levels[0].has(F.col("key"))).distinct()
                            .join(listed, "key", "left_anti"))
        here, there = left, listed
        while self._add(here):
            here, there = checkpointed(there.filter(self.levels[-1].has(F.col("key")))), here

    def _add(self, keys: DataFrame) -> bool:
        level = BloomLevel(keys, len(self.levels))
        if level.keys or not self.levels:
            self.levels.append(level)
        return level.keys > 0

    def has(self, key: Column) -> Column:
        """Whether ``key`` is listed: the first level that rejects it decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(self.levels):
            answer = F.when(level.has(key), answer).otherwise(F.lit(level.level % 2 == 1))
        return answer


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    ``rules`` are (``block`` or ``allow``, host, path start).  A rule fits its
    host and all subdomains if the URL's path begins with the rule's; of several
    the longest decides, the longer host first on a tie.  ``rule`` is host and
    path of the deciding rule; without one it is null and ``default`` holds.  A
    null URL, or one without ``://``, has an empty host and path.  Repeated rows
    each give a row; other columns are ignored.
    """
    if len(rules) > MOST_RULES:
        raise ValueError(f"more than {MOST_RULES} rules")
    spark = pages.sparkSession
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # A URL's keys: its host cut to as many labels, and its path to as many characters, as some rule has.
    shapes = sorted({(host.count(".") + 1, len(path), ) for _, host, path in rules}, reverse=True)
    keys = [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)) for labels, length in shapes]
    if not rules:
        return parts.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    universe = parts.select("host", "path").distinct().select(F.explode(F.array(*keys)).alias("key"))
    listed = {verdict: spark.createDataFrame([(h + p,) for v, h, p in rules if v == verdict], "key string")
              for verdict in dict.fromkeys(v for v, _, _ in rules)}
    cascades = {verdict: BloomCascade(keys_of, universe) for verdict, keys_of in listed.items()}
    verdict_of = lambda key: F.coalesce(*[F.when(c.has(key), F.lit(v)) for v, c in cascades.items()])
    fits = F.array(*[F.struct(F.length(k).alias("size"), F.lit(labels).alias("labels"), k.alias("rule"), verdict_of(k).alias("verdict"))
                     for k, (labels, _) in zip(keys, shapes)])
    best = F.array_max(F.filter(fits, lambda f: f.verdict.isNotNull()))
    return (parts.withColumn("best", best)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
