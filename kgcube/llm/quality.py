"""Rejecting poor or toxic documents with a text classifier and the record of their sites.

A text's own evidence is the log odds of two logistic regressions over its
words and its shape.  Sites and their sections add what all their documents
show: the share of rejects at each level is shrunk toward the level above it,
the more the fewer documents it has and the less sites differ from each other
(hierarchical empirical Bayes).  A site with few documents thus counts like an
average one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgcube.plans.workspace import new_run_dir

#: Words are hashed to so many features.
FEATURES = 1 << 18
#: Most labelled documents used to fit the classifier.
TRAINING_DOCUMENTS = 20_000
#: Most weight, in documents, that a level gives to the level above it.
MOST_WEIGHT = 1e6
#: Features are used if at least so many labelled documents have them and their share of bad ones
#: lies so many standard deviations from the average.
LEAST_DOCUMENTS, LEAST_DEVIATIONS = 5, 3.5
_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LETTERS = b"0123456789" + _CAPITALS.lower() + bytes(range(128, 256))
_SIGNS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def text_features(text: bytes) -> list[int]:
    """Hashed features of a text: its distinct words in lower case and their beginnings, signs at word ends, and its shape.

    The shape is the length and, in tenths, the shares of capitals, of signs,
    of different words, of the most frequent word and of words said twice in a row.
    """
    lower = text.lower()
    words = lower.split()
    counts, n, size = Counter(words), max(1, len(words)), max(1, len(text))
    length, bare = int(log2(n)), {w.strip(_SIGNS) for w in counts}
    shape = (f"words {length}", f"capitals {10 * (size - len(text.translate(None, _CAPITALS))) // size}",
             f"signs {10 * (size - len(text.translate(None, _SIGNS))) // size}", f"different {10 * len(counts) // n} {min(length, 8)}",
             f"frequent {10 * max(counts.values(), default=0) // n} {min(length, 8)}", f"twice {10 * sum(map(bytes.__eq__, words, words[1:])) // n}")
    marks = bare | {b"\1" + w[:5] for w in bare} | {b"\2" + w[-3:].strip(_LETTERS) for w in counts} | {b"\3" + s.encode() for s in shape}
    return list({m % FEATURES for m in map(crc32, marks)})


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, rounds: int = 150, penalty: float = 3e-5) -> np.ndarray:
    """Weights of a logistic regression over sets of features, and last the intercept, by Adam on all rows."""
    owner, feature = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r) for r in rows]), np.concatenate(rows)
    rate = min(max(labels.mean(), 1e-3), 1 - 1e-3)
    seen, bad = np.bincount(feature, minlength=FEATURES), np.bincount(feature, labels[owner], FEATURES)
    telling = (seen >= LEAST_DOCUMENTS) & (np.abs(bad - rate * seen) > LEAST_DEVIATIONS * np.sqrt(seen * rate * (1 - rate)))
    owner, feature = owner[telling[feature]], feature[telling[feature]]
    known, feature = np.unique(feature, return_inverse=True)
    small = np.append(np.zeros(len(known)), np.log(rate / (1 - rate)))
    mean, square = np.zeros_like(small), np.zeros_like(small)
    for i in range(1, rounds + 1):
        odds = np.bincount(owner, small[feature], len(rows)) + small[-1]
        error = (1 / (1 + np.exp(-odds)) - labels) / len(rows)
        slope = np.append(np.bincount(feature, error[owner], len(known)) + penalty * small[:-1], error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        small -= 0.05 * (mean / (1 - 0.9 ** i)) / (np.sqrt(square / (1 - 0.99 ** i)) + 1e-8)
    weights = np.zeros(FEATURES + 1)
    weights[known], weights[-1] = small[:-1], small[-1]
    return weights


class TextClassifier:
    """Log odds that a text is poor or toxic, learned from labelled documents."""

    def __init__(self, docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS):
        """``labels`` has ``doc_id, quality, toxic`` (0 or 1).

        Learns from ``training_documents`` of them at most, chosen by a hash of
        ``doc_id``; only their features reach the Spark driver.  Null labels
        teach nothing.
        """
        chosen = (labels.select("doc_id", "quality", "toxic").dropDuplicates(["doc_id"])
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_documents))

        @F.arrow_udf("array<int>")
        def features(texts: pa.Array) -> pa.Array:
            own = [np.empty(0, np.int32), *(np.array(text_features(t.as_py()), np.int32) for t in texts)]
            return pa.ListArray.from_arrays(np.cumsum([len(x) for x in own]).astype(np.int32), np.concatenate(own))

        taught = (docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
                  .join(F.broadcast(chosen), "doc_id").select(features("text").alias("features"), "quality", "toxic").toArrow())
        rows = [np.asarray(r.values) for r in taught["features"]]
        self._weights = []
        for column, bad in (("quality", 0), ("toxic", 1)):
            known = [i for i, v in enumerate(taught[column].to_pylist()) if v is not None]
            is_bad = np.array([taught[column][i].as_py() == bad for i in known], float)
            if 0 < is_bad.sum() < len(known):
                self._weights.append(fit_weights([rows[i] for i in known], is_bad).astype(np.float32))

    def log_odds(self, text: Column) -> Column:
        """The larger log odds of the two; 0 (undecided) if the labels taught nothing."""
        if not self._weights:
            return F.lit(0.0)
        weights = self._weights

        @F.arrow_udf("double")
        def odds(texts: pa.Array) -> pa.Array:
            return pa.array([max(float(w[own].sum() + w[-1]) for w in weights) for own in (text_features(t.as_py()) for t in texts)], pa.float64())
        return odds(F.coalesce(text, F.lit("")).cast("binary"))


def _log_odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def _weight(groups: DataFrame, share: str, above: str) -> float:
    """How many documents the level above counts for, from how far shares of groups differ beyond chance."""
    p, q, n = F.col(share), F.col(above), F.col("n")
    got = groups.filter("n > 1").agg(
        F.sum(n * (p - q) ** 2).alias("seen"), F.sum(q * (1 - q)).alias("chance"), F.sum(n * q * (1 - q)).alias("whole")).first()
    if not got.whole or got.seen <= got.chance:
        return MOST_WEIGHT
    return min(MOST_WEIGHT, max(1.0, got.whole / (got.seen - got.chance)))


def site_evidence(scores: DataFrame) -> DataFrame:
    """``site, section, evidence``: how much the log odds of a section's documents lie above the average.

    ``scores`` has ``site, section, odds`` for every document.  Only sums per
    section are shuffled.  A null site or section is a group like any other.
    """
    sections = scores.groupBy("site", "section").agg(
        F.sum(1 / (1 + F.exp(-F.col("odds")))).alias("rejects"), F.count("*").alias("n"))
    total = sections.agg(F.sum("rejects").alias("rejects"), F.sum("n").alias("n")).first()
    average = min(max((total.rejects or 0) / max(total.n or 0, 1), 1e-6), 1 - 1e-6)
    sites = (sections.groupBy("site").agg(F.sum("rejects").alias("site_rejects"), F.sum("n").alias("site_n"))
             .withColumn("average", F.lit(average)))
    weight = _weight(sites.select((F.col("site_rejects") / F.col("site_n")).alias("share"), "average", F.col("site_n").alias("n")), "share", "average")
    sites = sites.withColumn("site_share", (F.col("site_rejects") + weight * average) / (F.col("site_n") + weight)).select("site", "site_share")
    both = sections.join(sites, sections.site.eqNullSafe(sites.site)).drop(sites.site)
    weight = _weight(both.withColumn("share", F.col("rejects") / F.col("n")), "share", "site_share")
    share = (F.col("rejects") + weight * F.col("site_share")) / (F.col("n") + weight)
    return both.select("site", "section", (_log_odds(share) - _log_odds(F.lit(average))).alias("evidence"))


def _judged(docs: DataFrame, labels: DataFrame, site: str, section: str, training_documents: int, columns: Sequence[str]) -> DataFrame:
    """``doc`` (a struct of ``columns``), ``text_odds, site_odds, rejected``.

    Every site's evidence needs all scores first, so scored rows are stored in
    the cluster's shared folder and no text is scored twice.
    """
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "scored-documents")
    odds = TextClassifier(docs, labels, training_documents).log_odds(F.col("text"))
    docs.select(F.struct(*columns).alias("doc"), F.col(site).alias("site"), F.col(section).alias("section"), odds.alias("odds")).write.parquet(path)
    scored = spark.read.parquet(path)
    sites = site_evidence(scored).withColumnsRenamed({"site": "its_site", "section": "its_section"})
    return (scored.join(sites, F.col("site").eqNullSafe(F.col("its_site")) & F.col("section").eqNullSafe(F.col("its_section")), "left")
            .select("doc", F.col("odds").alias("text_odds"), F.col("evidence").alias("site_odds"), (F.col("odds") + F.col("evidence") > 0).alias("rejected")))


def judge_documents(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang",
                    training_documents: int = TRAINING_DOCUMENTS, columns: Sequence[str] | None = None) -> DataFrame:
    """``docs`` (or only ``columns`` of it) with ``text_odds``, ``site_odds`` and ``rejected``.

    A document is rejected if the sum of its text's log odds and its site's
    evidence is above zero.  Null and empty texts are judged as texts without
    words.  Repeated rows count and are judged each time.  Without usable labels
    nothing is rejected.  Columns of ``docs`` with the names of the three new
    ones are replaced.
    """
    new = ["text_odds", "site_odds", "rejected"]
    kept = [c for c in columns or docs.columns if c not in new]
    return _judged(docs, labels, site, section, training_documents, kept).select("doc.*", *new)


def drop_rejected(docs: DataFrame, labels: DataFrame, site: str = "source", section: str = "lang",
                  training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """The rows of ``docs`` that are not rejected, with all their own columns."""
    return _judged(docs, labels, site, section, training_documents, docs.columns).filter(~F.col("rejected")).select("doc.*")
