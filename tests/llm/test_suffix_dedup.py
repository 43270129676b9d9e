import hashlib
import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.suffix_dedup import documents_without_repeated_strings, remove_repeated_strings
from ledgerlens.llm.suffix_sort import suffix_order
from ledgerlens.llm.tables import read_corpus


@settings(max_examples=500, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_suffix_order(symbols):
    assert suffix_order(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def without_repeats(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def invented_texts(seed):
    """Texts made up for the test: shared passages with odd edges, runs, nulls, copies."""
    rng = random.Random(seed)
    word = lambda n, letters: "".join(rng.choice(letters) for _ in range(n))
    shared = [word(rng.randint(10, 60), "abç") for _ in range(6)]
    texts = [word(rng.randint(0, 30), "abcdé") + rng.choice(shared)[rng.randint(0, 9) :] + word(rng.randint(0, 30), "ab") + rng.choice(shared) for _ in range(60)]
    return texts + [None, "", "a" * 200, "xy" * 60, texts[0], texts[0], "short"]


def test_equals_brute_force_also_when_anchors_are_shared_out(spark):
    for seed, passages in ((1, 4096), (2, 3)):
        texts = invented_texts(seed)
        docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, key string").repartition(3)
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(docs, 16, passages).collect()}
        assert [got[i] for i in range(len(texts))] == without_repeats(texts, 16)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id bigint, text string"
    assert remove_repeated_strings(spark.createDataFrame([], schema), 16).count() == 0
    rows = [(None, "z" + "abcdefgh" * 2 + "y")] * 2 + [(3, None)]
    got = remove_repeated_strings(spark.createDataFrame(rows, schema), 16).collect()
    assert sorted((r.n_bytes, r.n_removed) for r in got) == [(0, 0), (18, 18), (18, 18)]


def test_corpus(spark, sf001):
    docs = read_corpus(spark, sf001).select("doc_id", "text").collect()
    expected = {
        d.doc_id: (n, removed, runs, hashlib.sha256(kept).hexdigest())
        for d, (n, removed, runs, kept) in zip(docs, without_repeats([d.text for d in docs], 400))
    }
    got = documents_without_repeated_strings(spark, sf001).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected
