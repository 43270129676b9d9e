import re

from pyspark.sql import functions as F

from ledgerlens.llm.url_filter import CORPUS_RULES, Cascade, Rule, corpus_url_verdicts, judge_urls
from ledgerlens.llm.tables import read_corpus


def verdict(url, rules):
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fitting = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fitting, key=lambda r: (len(r.key), len(r.host)), default=None)
    return host, path, best and best.key, best.verdict if best else "allow"


URLS = [
    None, "", "no scheme/net/", "http://", "http://net/", "http://a.NET/x?y", "http://a.net", "http://a.net?x=/", "http://xnet/", "https://example.net/en/a",
    "https://www.Example.net/en/", "https://example.net/en", "https://notexample.net/en/", "http://a.example.com/de/x#f", "http://example.com/fr/",
    "http://b.org/fr/", "http://b.org/fr", "ftp://x.org//fr/", "http://a.net/://b.org/fr/", "http://ünï.net/é", "http://....net/", "http://net./",
]


def test_every_rule_and_odd_urls(spark):
    rules = (*CORPUS_RULES, Rule("block", "b.example.net", "/en/"), Rule("allow", "www.example.net", "/e"))
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(URLS)], "page_id int, url string, rule string, key string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules).collect()}
    assert got == {i: verdict(u, rules) for i, u in enumerate(URLS)}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, ()).collect()} == {"allow"}


def test_cascade_is_exact_for_its_universe(spark):
    universe = spark.range(20_000).select(F.concat(F.lit("key"), "id").alias("key"))
    listed = universe.where("crc32(key) % 50 = 0")
    cascade = Cascade.of(listed, universe)
    assert len(cascade.filters) > 1
    assert universe.where(cascade.has(F.col("key")) != F.expr("crc32(key) % 50 = 0")).count() == 0


def test_corpus(spark, sf001):
    urls = {r.page_id: r.url for r in read_corpus(spark, sf001, "pages").select("page_id", "url").collect()}
    got = {r.page_id: tuple(r)[1:] for r in corpus_url_verdicts(spark, sf001).collect()}
    assert got == {i: verdict(u, CORPUS_RULES) for i, u in urls.items()}
