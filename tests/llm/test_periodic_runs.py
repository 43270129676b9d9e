import random
import re

import numpy as np
import pytest

from ledgerlens.llm.grammar import Grammar
from ledgerlens.llm.periodic_runs import collapse_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_by_trying(words, exponent, least):
    """Every maximal stretch of each period, smallest period first."""
    found = {}
    for q in range(1, len(words) // exponent + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(least, exponent * q):
                found.setdefault((start, i + q), q)
            i += 1
    return sorted((s, e - s, q) for (s, e), q in found.items())


def test_agreement_is_exact():
    rng = np.random.default_rng(5)
    for kinds in (1, 2, 3, 40):
        values = np.concatenate([[101], rng.integers(0, kinds, 700), np.tile(rng.integers(0, kinds, 23), 20), [102]]).astype(np.uint64)
        a, b = np.sort(rng.integers(1, len(values), (2, 900)), axis=0)
        a, b = a[a < b], b[a < b]
        ends, starts = Grammar(values).agree_until(a, b), Grammar(values).agree_since(a, b)
        for i, j, end, start in zip(a, b, ends, starts):
            onwards = next(k for k in range(len(values)) if values[i + k] != values[j + k])
            back = next(k for k in range(len(values)) if values[i - k - 1] != values[j - k - 1])
            assert (end - i, i - start) == (onwards, back)


@pytest.mark.parametrize("exponent, least", [(4, 6), (2, 1), (3, 9)])
def test_runs_match_trying_all(spark, exponent, least):
    # texts made up for the test
    rng = random.Random(exponent)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x " * 5000, "a b " * 3 + "a", "é é é é é é  é"]
    for _ in range(120):
        kinds = rng.choice([1, 2, 3, 9])
        piece = lambda n: [rng.choice("a b c çd e f g h i".split()[:kinds]) for _ in range(n)]
        words = piece(rng.randint(0, 30)) + piece(rng.randint(1, 12)) * rng.randint(1, 9) + piece(rng.randint(0, 30)) + piece(3) * rng.randint(1, 5)
        texts.append("".join(w + rng.choice([" ", "\n", "\t \x0b"]) for w in words))
    rows = [(i % 100, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string").repartition(3)
    expected = []
    for doc_id, text, _ in rows:
        words = WORD.findall(text or "")
        runs = runs_by_trying(words, exponent, least)
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        expected.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(docs, exponent, least).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert collapse_runs(docs.limit(0)).collect() == []
