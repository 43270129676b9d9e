import math
import re
from collections import Counter, defaultdict

import pytest

from ledgerlens.llm.mixing import corpus_mixture, mix_documents, mixture, source_targets
from ledgerlens.llm.tables import read_corpus


def targets(sizes, weights, share, most):
    """Share by weight, cap, and share the excess again, until none is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    got, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * unit > most * sizes[s] + 1e-9}
        if not over:
            return got | {s: weight[s] * unit for s in free}
        got |= {s: most * sizes[s] for s in over}
        left -= sum(most * sizes[s] for s in over)
        free -= over
    return got


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 900, "é": 5, None: 40, "Z": 0}, {None: 7}, {"a": 0, "b": 0}, {f"s{i}": i * i for i in range(30)}])
def test_targets(spark, sizes):
    table = spark.createDataFrame([*sizes.items()], "source string, source_size bigint")
    got = {r.source: r.target for r in source_targets(table).collect()}
    assert got == pytest.approx(targets(sizes, (5, 2, 1), 1.5, 2.0))


def test_corpus(spark, sf001):
    docs = {r.doc_id: r for r in read_corpus(spark, sf001).select("doc_id", "source", "text").collect()}
    size = {d: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for d, r in docs.items()}
    by_source = defaultdict(int)
    for d, r in docs.items():
        by_source[r.source] += size[d]
    expected = targets(by_source, (5, 2, 1), 1.5, 2.0)
    mix = corpus_mixture(spark, sf001).collect()
    taken = Counter()
    for r in mix:
        source = docs[r.doc_id].source
        assert (r.size, r.source_size) == (size[r.doc_id], by_source[source])
        assert r.target == pytest.approx(expected[source])
        assert r.taken <= 2 * r.size and (not r.size or r.taken % r.size == 0)
        taken[source] += r.taken
    assert len(mix) == len(docs)
    for s, t in expected.items():  # independent draws: within five standard deviations
        chance = t / by_source[s] % 1
        spread = math.sqrt(chance * (1 - chance) * sum(size[d] ** 2 for d, r in docs.items() if r.source == s))
        assert abs(taken[s] - t) <= 5 * spread + 1e-6 * t
    assert sorted(mix) == sorted(corpus_mixture(spark, sf001).collect())


def test_odd_rows_and_copies(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, None, "x"), (3, "", None), (None, "one " * 5000, None), (4, " \n", "empty")]
    docs = spark.createDataFrame([(*r, 9) for r in rows], "doc_id bigint, text string, source string, size int")
    found = mixture(docs).collect()
    assert sorted(r.size for r in found) == [0, 0, 0, 3, 3, 5000]
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("doc_id is null").count() == sum(r.copies for r in found if r.doc_id is None)
    assert mix_documents(docs.limit(0)).count() == 0
