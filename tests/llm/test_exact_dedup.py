import hashlib
import string
from collections import defaultdict

import pytest

from ledgerlens.llm.exact_dedup import corpus_duplicates, drop_exact_duplicates, exact_duplicates
from ledgerlens.llm.tables import read_corpus

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(rows):
    groups = defaultdict(list)
    for d, t in rows:
        groups[(t or "").translate(LOWER)].append(d)
    keep = lambda ids: max(ids, key=lambda d: (d is not None, d))
    return {(d, keep(groups[k]), len(groups[k]), hashlib.sha256(k.encode()).hexdigest()) for d, t in rows for k in [(t or "").translate(LOWER)]}


def test_odd_rows_and_small_filters(spark):
    texts = ["Same", "same", "SAME", "Été", "été", "ÉTÉ", "", None, "a" * 100_000, "A" * 100_000, "only", "İ", "i̇"]
    rows = [*enumerate(texts), (3, "Été"), (None, "same"), (None, "alone"), (50, "x"), (50, "x")]
    docs = spark.createDataFrame([(d, t, 1, b"") for d, t in rows], "doc_id bigint, text string, row int, digest binary")
    for bits in (64, 1 << 20):
        found = exact_duplicates(docs, filter_bits=bits).collect()
        assert {(r.doc_id, r.keep_id, r.group_size, r.digest.hex()) for r in found} == expected(rows)
        assert len(found) == len(rows)
        assert sum(r.kept for r in found) == len({k for *_, k in expected(rows)})
    kept = drop_exact_duplicates(docs.withColumnRenamed("row", "row_number"))
    assert kept.columns == ["doc_id", "text", "row_number", "digest"]
    assert sorted((r.text or "").translate(LOWER) for r in kept.collect()) == sorted({(t or "").translate(LOWER) for _, t in rows})


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_corpus(spark, sf001):
    rows = [(r.doc_id, r.text) for r in read_corpus(spark, sf001).select("doc_id", "text").collect()]
    found = corpus_duplicates(spark, sf001).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found} == expected(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in found)


@pytest.mark.parametrize("plan_part", ["Python", "Arrow", "Pandas"])
def test_stays_in_the_jvm(spark, sf001, plan_part):
    assert plan_part not in corpus_duplicates(spark, sf001)._jdf.queryExecution().toString()
