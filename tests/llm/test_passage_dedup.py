import hashlib
import random
import re

import numpy as np
import pytest

from ledgerlens.llm.passage_dedup import documents_without_repeated_passages, recompressed, remove_repeated_passages
from ledgerlens.llm.tables import read_corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def without_repeats(docs, window):
    """(doc_id, text) rows -> (words, removed, remaining text) of each."""
    docs = [((1 << 63) - 1 if d is None else d, WORD.findall(t or "")) for d, t in docs]
    first = {}
    for d, words in docs:
        for i in range(len(words) - window + 1):
            run = tuple(words[i : i + window])
            first[run] = min(first.get(run, d), d)
    out = []
    for d, words in docs:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < d:
                gone.update(range(i, i + window))
        out.append((len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return out


def invented_documents(seed):
    """Texts made up for the test: shared passages, runs, odd white space, nulls, copies."""
    rng = random.Random(seed)
    words = lambda n, kinds: [rng.choice("a b çé d e f g h".split()[:kinds]) for _ in range(n)]
    shared = [words(rng.randint(8, 40), 8) for _ in range(6)]
    texts = []
    for _ in range(80):
        parts = words(rng.randint(0, 20), 8) + rng.choice(shared)[rng.randint(0, 4) :] + words(rng.randint(0, 9), 2) + rng.choice(shared)
        texts.append("".join(w + rng.choice([" ", "\n", " \t ", "\x0b"]) for w in parts))
    texts += [None, "", " \n ", "a " * 60, "a b " * 40, texts[3], "end"]
    return [*enumerate(texts), (None, texts[5]), (None, texts[5]), (7, texts[9])]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_brute_force(spark, seed):
    rows = invented_documents(seed)
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id bigint, text string, place string").repartition(3)
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in remove_repeated_passages(docs, 10).collect())
    assert got == sorted((d is None, d or 0, *x) for (d, _), x in zip(rows, without_repeats(rows, 10)))


def test_equal_windows_share_their_name_wherever_they_stand():
    rng = np.random.default_rng(5)
    words = rng.integers(1, 1 << 60, 6, dtype=np.uint64)[rng.integers(0, 6, 6000)]
    words[3000:3400] = words[100:500]
    window = 20
    entry, names = recompressed(words, np.array([0, 2000, 6000]), window)
    by_window = {}
    for s in [*range(0, 2000 - window), *range(2000, 6000 - window)]:
        by_window.setdefault(words[s : s + window].tobytes(), set()).add(names[s])
    assert all(len(x) == 1 for x in by_window.values())


def test_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_corpus(spark, sf001):
    docs = [(r.doc_id, r.text) for r in read_corpus(spark, sf001).select("doc_id", "text").collect()]
    expected = {d: (n, gone, hashlib.sha256(kept.encode()).hexdigest()) for (d, _), (n, gone, kept) in zip(docs, without_repeats(docs, 50))}
    assert {r.doc_id: tuple(r)[1:] for r in documents_without_repeated_passages(spark, sf001).collect()} == expected
