import random
import re
import string
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm.components import components
from ledgerlens.llm.jaccard_join import corpus_near_duplicates, drop_near_duplicates, near_duplicates
from ledgerlens.llm.tables import read_corpus

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def roots(nodes, links):
    """The least node that links reach, for each node."""
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            parent[n] = parent[parent[n]]
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {n: find(n) for n in nodes}


def expected(rows, words, percent):
    """(doc_id, set size, component) of each (doc_id, text) by comparing sets that share a shingle."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    holders = defaultdict(list)
    for k, s in enumerate(sets):
        for x in s:
            holders[x].append(k)
    links, tried = [], set()
    for own in holders.values():
        for i, a in enumerate(own):
            for b in own[i + 1 :]:
                if (a, b) not in tried:
                    tried.add((a, b))
                    if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                        links.append((a, b))
    ids = lambda k: (rows[k][0] is None, rows[k][0] or 0)
    order = sorted(range(len(rows)), key=ids)
    rank = {k: n for n, k in enumerate(order)}
    root = roots(range(len(rows)), [(rank[a], rank[b]) for a, b in links])
    return Counter((d, len(sets[k]), rows[order[root[rank[k]]]][0]) for k, (d, _) in enumerate(rows))


def near_copies(seed):
    """Texts made up for the test: groups of edited copies, with and without the
    original, chains, a passage that many share, and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnop") + rng.choice("aeiou") + rng.choice("rstlnm")
    passage = [word() for _ in range(12)]
    texts = []
    for group in range(12):
        base = [word() for _ in range(rng.randint(5, 60))] + passage * (group % 3 == 0)
        for _ in range(rng.choice([1, 2, 8])):
            copy = base[:]
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
            if group % 4 == 0:
                base = copy  # each copy is made of the one before
    texts += [None, "", " \n", "one two", "ONE two", "one", "É a b c d", "é a b c d", "same " * 5000, "same " * 70, texts[1].upper(), texts[1]]
    rng.shuffle(texts)
    return [*enumerate(texts), (None, texts[0]), (None, "nothing like it at all"), (None, "or like this one here"), (2, texts[5])]


@pytest.mark.parametrize("words, percent, seed", [(4, 85, 1), (2, 60, 2), (1, 50, 3), (5, 80, 4)])
def test_equals_brute_force(spark, words, percent, seed):
    rows = near_copies(seed)
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id bigint, text string, set string, size int").repartition(3)
    found = near_duplicates(docs, words, percent).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected(rows, words, percent)
    kept = drop_near_duplicates(docs, words, percent)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.first for r in found)
    assert all(r.doc_id == r.component_id for r in found if r.first)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_components(spark):
    rng = random.Random(3)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(k, k + 1) for k in range(1000, 1100)]
    found = {r.a: r.b for r in components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    root = roots({n for link in links for n in link}, links)
    assert found == {n: r for n, r in root.items() if n != r}


def test_corpus(spark, sf001):
    rows = [(r.doc_id, r.text) for r in read_corpus(spark, sf001).select("doc_id", "text").collect()]
    assert Counter(tuple(r) for r in corpus_near_duplicates(spark, sf001).collect()) == expected(rows, 4, 85)
