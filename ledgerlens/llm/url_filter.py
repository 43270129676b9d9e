"""Judge URLs by a list of host and path rules, without joining the list.

A URL is looked up under every key that could be a rule for it: a domain it lies in
and the start of its path. Which keys are listed is told by a cascade of Bloom
filters: the first holds the listed keys; the second those of all keys in the corpus
that pass the first without being listed; the third the listed ones that pass the
second; and so on until nothing passes wrongly. As the cascade knows every key that is
ever asked for, its answers are exact. Filters are constants in the query plan.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.exact_dedup import ascii_lower
from ledgerlens.llm.tables import read_corpus, stored


@dataclass(frozen=True)
class Rule:
    """A verdict on the urls of a domain whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def key(self) -> str:
        return self.host + self.path


CORPUS_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


@dataclass(frozen=True)
class _Filter:
    """A Bloom filter as 64-bit words, with the number of places each key sets."""

    words: tuple[int, ...]
    places: int
    seed: int

    @staticmethod
    def of(keys: DataFrame, count: int, chance: float, seed: int) -> _Filter:
        """A filter of `keys` that another key passes with about this chance."""
        places = max(1, math.ceil(-math.log2(chance)))
        size = max(1, math.ceil(1.5 * count * places / 64))
        place = _places(F.col("key"), places, size, seed)
        bits = keys.select(F.explode(place).alias("place")).groupBy(F.expr("place div 64").alias("word"))
        words = [0] * size
        for r in bits.agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).collect():
            words[r.word] = r.bits
        return _Filter(tuple(words), places, seed)

    def passes(self, key: Column) -> Column:
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        places = _places(key, self.places, len(self.words), self.seed)
        return F.forall(places, lambda p: F.getbit(F.get(words, F.shiftright(p, 6).cast("int")), (p % 64).cast("int")) == 1)


def _places(key: Column, places: int, size: int, seed: int) -> Column:
    return F.array(*(F.pmod(F.xxhash64(key, F.lit(1000 * seed + k)), F.lit(64 * size).cast("bigint")) for k in range(places)))


@dataclass(frozen=True)
class Cascade:
    """Exact membership in a list for every key of a known universe."""

    filters: tuple[_Filter, ...]

    @staticmethod
    def of(listed: DataFrame, universe: DataFrame) -> Cascade:
        """Both tables have one column, `key`; `universe` may repeat keys."""
        inside, outside = listed.distinct(), universe.join(listed, "key", "left_anti")
        filters: list[_Filter] = []
        count, others = inside.count(), outside.count()
        while count:
            # the first filter lets about as many others pass as there are listed keys
            chance = min(0.5, count / max(others, 1))
            filters.append(_Filter.of(inside, count, chance, len(filters)))
            passing = outside.where(filters[-1].passes(F.col("key"))).distinct()
            inside, outside, others = passing, inside, count
            count = inside.count()
        return Cascade(tuple(filters))

    def has(self, key: Column) -> Column:
        """A key that stops at the second, fourth ... filter, or passes an odd number
        of them all, is listed."""
        listed = F.lit(len(self.filters) % 2 == 1)
        for k in reversed(range(len(self.filters))):
            listed = F.when(self.filters[k].passes(key), listed).otherwise(F.lit(k % 2 == 1))
        return listed


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without `://`."""
    scheme = F.instr(url, "://")
    rest = F.when(scheme > 0, F.substr(url, scheme + 3)).otherwise("")
    return ascii_lower(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _keys(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The keys a url could be listed under: as many labels of its host and as many
    characters of its path as some rule has."""
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})
    labels = F.size(F.split(host, r"\."))
    each = [
        F.when((labels >= n) & (F.char_length(path) >= size), F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, size)))
        for n, size in shapes
    ]
    return F.array_compact(F.array(*each))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """`pages` with host, path, rule and verdict for each url.

    A rule fits its host and all subdomains if the path starts with the rule's; the
    longest fitting rule wins, at equal length the one with more of the host. Urls
    that no rule fits, null and malformed ones included, get the verdict `otherwise`
    and a null rule. Columns of these names in `pages` are replaced.
    """
    host, path = url_parts(F.col(url).cast("string"))
    keys = pages.select(F.explode(_keys(host, path, rules)).alias("key"))
    universe = stored(keys.distinct(), "url-keys")
    one_row = pages.sparkSession.range(1)
    table = lambda verdicts: one_row.select(F.explode(F.array(*(F.lit(r.key) for r in rules if r.verdict in verdicts)).cast("array<string>")).alias("key"))
    every = table({"allow", "block"})
    listed = Cascade.of(every, universe)
    allowed = Cascade.of(table({"allow"}), every)
    fitting = F.filter(_keys(F.col("host"), F.col("path"), rules), listed.has)
    longest = F.array_max(F.transform(fitting, lambda k: F.struct(F.char_length(k).alias("size"), F.instr(k, "/").alias("host_size"), k.alias("key"))))
    judged = pages.withColumns({"host": host, "path": path}).withColumn("rule", longest["key"])
    verdict = F.when(F.col("rule").isNull(), otherwise).when(allowed.has(F.col("rule")), "allow").otherwise("block")
    return judged.withColumn("verdict", verdict)


def corpus_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the corpus rules on every crawled page."""
    return judge_urls(read_corpus(spark, folder, "pages").select("page_id", "url"), CORPUS_RULES).select("page_id", "host", "path", "rule", "verdict")
