"""The quality judgement on made-up documents: held-out accuracy, site evidence and odd inputs."""

import random

from pyspark.sql import functions as F

from kgcube.llm.quality import drop_rejected, judge_documents, site_evidence
from tests.llm.brute import DOCUMENTS, documents


def corpus(spark, n=1500):
    """Half plain prose, a quarter shouting junk, a quarter prose with an invented swear word; every third is labelled."""
    rng = random.Random(11)
    words = [f"word{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(n):
        text, kind = rng.choices(words, k=rng.randint(20, 120)), i % 4
        if kind == 2:
            text = [w.upper() + "!!" for w in text]
        if kind == 3:
            text[rng.randrange(len(text))] = "grumblefitz"
        rows.append((i, " ".join(text), "en", f"src{i % 7}", 0))
        if i % 3 == 0:
            labels.append((i, int(kind != 2), int(kind == 3)))
    return spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_held_out_documents_are_judged_right(spark):
    docs, labels = corpus(spark)
    rows = judge_documents(docs, labels).join(labels, "doc_id", "left_anti").select("doc_id", "rejected").collect()
    right = sum(r.rejected == (r.doc_id % 4 > 1) for r in rows)
    assert right >= 0.98 * len(rows) == 0.98 * 1000


def test_sites_with_few_documents_count_like_the_average(spark):
    rows = [("bad", "a", 3.0)] * 400 + [("good", "a", -3.0)] * 400 + [("mixed", s, o) for s in "ab" for o in (-3.0, 3.0) * 100]
    rows += [("new", "a", 3.0), (None, None, 3.0)]
    got = {(r.site, r.section): r.evidence for r in site_evidence(spark.createDataFrame(rows, "site string, section string, odds double")).collect()}
    assert got["bad", "a"] > 1.5 and got["good", "a"] < -1.5 and abs(got["mixed", "a"]) < 0.2
    assert 0 < got["new", "a"] < got["bad", "a"] / 2 and got[None, None] == got["new", "a"]


def test_odd_inputs(spark):
    docs, labels = corpus(spark, 300)
    odd = documents(spark, [None, "", " ", "word1 " * 100_000], first=5000).withColumn("source", F.lit(None).cast("string"))
    kept = drop_rejected(docs.union(odd).union(odd), labels)
    assert kept.columns == docs.columns
    clashing = docs.withColumns({c: F.lit("x") for c in ("site", "section", "odds", "rejected", "quality", "doc")})
    assert drop_rejected(clashing, labels).columns == clashing.columns
    assert drop_rejected(clashing, labels).count() == drop_rejected(docs, labels).count()
    assert judge_documents(clashing, labels).schema["rejected"].dataType.simpleString() == "boolean"
    assert drop_rejected(docs.limit(0), labels).count() == 0
    assert drop_rejected(docs, labels.limit(0)).count() == 300
    assert drop_rejected(docs, labels.select("doc_id", F.lit(None).cast("int").alias("quality"), F.lit(0).alias("toxic"))).count() == 300
