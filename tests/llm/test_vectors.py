import hashlib
import math
import random

import numpy as np
import pytest

from ledgerlens.llm.tables import read_corpus
from ledgerlens.llm.vector_codes import Codebook, compress_vectors, corpus_vector_codes
from ledgerlens.llm.vector_search import corpus_vector_neighbours, highest_products


def whole(embedding, scale):
    if not embedding or any(x is None or not math.isfinite(x) for x in embedding):
        return None
    return np.array([math.floor(scale * x) for x in embedding], dtype=np.int64)


def nearest(points, entries):
    apart = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


def codes_by_trying(rows):
    rows = sorted((vec_id, whole(e, 1024), label) for vec_id, e, label in rows if whole(e, 1024) is not None)
    vectors = np.array([v for _, v, _ in rows])
    parts = np.split(vectors, 4, axis=1)
    books = [p[:256].copy() for p in parts]
    for _ in range(4):
        for part, book in zip(parts, books):
            entry, _ = nearest(part, book)
            for k in set(entry.tolist()):
                book[k] = part[entry == k].sum(axis=0) // (entry == k).sum()
    found = [nearest(part, book) for part, book in zip(parts, books)]
    error = sum(d for _, d in found)
    by_label = {}
    for (_, _, label), e in zip(rows, error.tolist()):
        by_label[label] = by_label.get(label, 0) + e
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    codes = ["".join(f"{entry[i]:02x}" for entry, _ in found) for i in range(len(rows))]
    return [(r[0], c, e, by_label[r[2]], digest) for r, c, e in zip(rows, codes, error.tolist())]


def test_search_finds_the_first_nearest_entry():
    rng = np.random.default_rng(3)
    for spread in (2, 9, 500):  # few values make many ties and equal entries
        entries, points = rng.integers(-spread, spread, (200, 5)), rng.integers(-spread, spread, (3000, 5))
        for found, expected in zip(Codebook(entries).nearest(points), nearest(points, entries)):
            assert (found == expected).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_codes_match_trying_all_entries(spark, data_root, folder):
    rows = [tuple(r) for r in read_corpus(spark, f"{data_root}/{folder}", "embeddings").select("vec_id", "embedding", "label").collect()]
    assert sorted(map(tuple, corpus_vector_codes(spark, f"{data_root}/{folder}").collect())) == codes_by_trying(rows)


def products_by_trying(rows, queries, top):
    vectors = {i: whole(e, 256) for i, e in rows if i is not None and whole(e, 256) is not None}
    out = []
    for q in sorted(i for i in vectors if queries(i)):
        scores = sorted((-int(vectors[q] @ v), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:top], 1)]
    return out


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_products_match_trying_all(spark, data_root, folder):
    rows = [tuple(r) for r in read_corpus(spark, f"{data_root}/{folder}", "embeddings").select("vec_id", "embedding").collect()]
    found = sorted(map(tuple, corpus_vector_neighbours(spark, f"{data_root}/{folder}").collect()))
    assert found == products_by_trying(rows, lambda i: i % 50 == 0, 5)


def test_odd_vectors(spark):
    # vectors made up for the test
    rng = random.Random(2)
    some = lambda n: [rng.choice([-1.0, -0.5, 0.0, 0.25, 900.0]) for _ in range(n)]
    rows = [(i, some(8), i % 2 or None) for i in range(90)] + [(100 + i, [0.5] * 8, 7) for i in range(40)]
    rows += [(-3, None, 1), (-2, [1.0, None] * 4, 1), (-1, [math.nan] + [0.0] * 7, 1), (200, [math.inf] * 8, 1), (201, [], 1), (202, [1.0] * 3, 1), (203, [2.0] * 3, 1)]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id bigint, embedding array<float>, label int, vector string").repartition(5)
    products = highest_products(table, table.where("vec_id % 3 = 1"), 4)
    assert sorted(map(tuple, products.collect())) == products_by_trying([r[:2] for r in rows], lambda i: i % 3 == 1, 4)
    codes, _ = compress_vectors(table)
    expected = codes_by_trying([r for r in rows if r[1] is None or len(r[1]) == 8])
    assert sorted((r.vec_id, r.code.hex(), r.error) for r in codes.collect()) == [r[:3] for r in expected]
    assert compress_vectors(table.limit(0))[0].collect() == highest_products(table.limit(0), table).collect() == []
