"""URL verdicts against a plain loop over the rules, and exact cascades over large key sets."""

import random
import re

from pyspark.sql import functions as F

from kgcube.llm.url_filter import BloomCascade, judge_urls

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
URLS = ["http://a.example.net/en/1", "http://example.net/de/", "HTTPS://Example.NET/en/x?u=http://b.org/fr/", "http://badexample.com/de/1", "http://x.example.com/de/1#top",
        "http://x.example.com/DE/1", "http://a.org/fr/", "http://a.org/fr", "http://net", "http://net/", "http://net./", "no scheme", "", None, "://org/fr/x", "http://a.org/fr/\n?x",
        "http://a.org:80/fr/", "http:///de/", "http://a.net?x/", "http://É.net/ü", "x" * 50_000 + "://net/a", "http://" + "a." * 20_000 + "net/" + "b/" * 20_000]


def judged(url, rules):
    host, path = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "").groups() if "://" in (url or "") else ("", "")
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fits = [r for r in rules if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
    return host, path, best and best[1] + best[2], best[0] if best else "allow"


def test_verdicts_match_a_loop_over_the_rules(spark):
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rows = judge_urls(pages.union(pages), RULES).collect()
    assert {tuple(r) for r in rows} == {(i, *judged(u, RULES)) for i, u in enumerate(URLS)}
    assert len(rows) == 2 * len(URLS)
    assert judge_urls(pages.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} == {"allow"}


def test_cascade_is_exact_over_its_universe_and_native(spark):
    keys = spark.range(40_000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = keys.filter("xxhash64(key) % 7 = 0")
    cascade = BloomCascade(listed, keys)
    assert len(cascade.levels) > 2
    found = keys.filter(cascade.has(F.col("key")))
    assert {r.key for r in found.collect()} == {r.key for r in listed.collect()}
    plan = found._jdf.queryExecution().toString()
    assert "Join" not in plan and "Python" not in plan


def test_many_random_rules(spark):
    rng = random.Random(4)
    hosts = [".".join(rng.choices(["a", "b", "example", "com", "net"], k=rng.randint(1, 4))) for _ in range(60)]
    paths = ["/", "/en/", "/en/x", "/de/"]
    rules = list({(h, p): (rng.choice(["allow", "block"]), h, p) for h in hosts for p in paths if rng.random() < 0.4}.values())
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}{rng.randint(0, 9)}" for _ in range(500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    want = {i: judged(u, rules) for i, u in enumerate(urls)}
    for r in judge_urls(pages, rules).collect():
        host, path, rule, verdict = want[r.page_id]
        assert (r.host, r.path, len(r.rule or "")) == (host, path, len(rule or ""))
        assert r.rule != rule or r.verdict == verdict
